"""Token ids against the tokenizer itself, and packings against the rules of packing."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablemill.llm.packing import crossover, evolve, pack_documents
from tablemill.llm.tokens import WordEncoder
from tablemill.llm.wordhash import text_blocks

ODD = [None, "", " \n", "İstanbul ΟΔΥΣΣΕΥΣ", "a\xa0b c d", "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
       "é é ́x", "it's I'LL don't", "123 4½ ²", "日本語 テキスト", "a\x00b\x1cc", "x" * 3000, "×÷ß ŉ ǅ ſs ﬁ"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_tokenizers(vocabulary):
    rng = random.Random(6)
    texts = ODD + ["".join(rng.choice("aAbé 'sSt1.,\n!ßΣ") for _ in range(rng.randrange(60))) for _ in range(800)]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts)})
    tokenizer = Tokenizer.from_file(vocabulary)
    for block, data, offsets in text_blocks(iter([batch])):
        for text, ids in zip(block["text"].to_pylist(), WordEncoder(vocabulary).texts(data, offsets)):
            assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_new_words_of_a_block_are_split_together(vocabulary):
    encoder, calls = WordEncoder(vocabulary), []
    normalize = encoder._normalize
    encoder._normalize = lambda words: calls.append(words) or normalize(words)
    texts = [f"first{k} \t“odd{k}” last{k}, " for k in range(300)]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts)})
    found = [ids.tolist() for _, data, offsets in text_blocks(iter([batch])) for ids in encoder.texts(data, offsets)]
    tokenizer = Tokenizer.from_file(vocabulary)
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert len(calls) == 1


def test_every_piece_has_one_place_without_gaps(spark, vocabulary):
    rng = random.Random(7)
    texts = ODD + [" ".join(["word"] * rng.randrange(150)) for _ in range(200)]
    frame = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    rows = pack_documents(frame.repartition(3), vocabulary, capacity=100).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(vocabulary), defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        got = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in pieces[doc_id])
        assert got == [(k, s, len(ids[s:s + 100]), zlib.crc32(ids[s:s + 100].tobytes()))
                       for k, s in enumerate(range(0, len(ids), 100))]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    assert len(sequences) <= 1.01 * sum(r.length for r in rows) / 100 + 1
    assert pack_documents(frame.limit(0), vocabulary).count() == 0


def test_evolution_keeps_every_item_and_does_not_lose_ground():
    rng = random.Random(9)
    sizes = [rng.randrange(25, 55) for _ in range(400)]
    valid = lambda bins: sorted(x for b in bins for x in b) == list(range(400)) and all(
        sum(sizes[x] for x in b) <= 100 for b in bins)
    first, second = evolve(sizes, 100, 0, []), evolve(sizes, 100, 1, [])
    child = crossover(first, second, sizes, 100, rng)
    assert valid(first) and valid(second) and valid(child)
    assert len(evolve(sizes, 100, 2, [first])) <= len(first)
