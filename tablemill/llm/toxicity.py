"""Toxicity scores from class-conditional Kneser-Ney language models.

Two models, one of toxic and one of ordinary texts, give each word of a text two likelihoods, given
the word before it.  A pair of words rarely seen in a class backs off to how often both classes together
have it, so that only expressions whose words a class joins otherwise than the other one count.
A word rarely seen in a class backs off to its stem, weighted by how many different words with
that stem the class has, and the shortest stems back off to their share of the whole corpus,
which both classes have in common.  Pairs, words, stems and roots are counted in tables keyed by their full hashes, which
grow with the labelled texts; only those whose classes differ otherwise than their shorter form are
brought together as the model.  A text's score compares the two log-likelihoods per word, over
the whole text and over its most toxic passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.llm.storage import read_table, stored
from tablemill.llm.wordhash import ORDER_VALUES, Words, mix, text_blocks

STEM_BYTES, ROOT_BYTES = 5, 4
DISCOUNT = 0.75
PASSAGE_WORDS = 32
TOXIC_FROM = 0.3
#: The models learn from this many labelled documents at most, chosen by a hash of their ids.
MOST_LABELLED = 250_000

COUNT_SCHEMA = "word long, stem long, root long, toxic long, ordinary long, tokens long"
PAIR_SCHEMA = "before long, word long, toxic long, ordinary long"
#: Word pairs that a task holds before it sums them up.
PAIRS_TOGETHER = 500_000
FEATURE_SCHEMA = "doc_id long, toxic int, part int, whole double, passage double"


def fold(doc_id: Column) -> Column:
    """Fourths of the rows by a checksum of the id; fourth 2 is never learnt from."""
    return F.crc32(doc_id.cast("string")) % 4


def _forms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return tuple(hashes.view(np.int64) for hashes in (
        words.hashes, words.prefixes(STEM_BYTES), words.prefixes(ROOT_BYTES)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class that hold a word, and how often each root occurs in all texts."""
    names = [field.split()[0] for field in COUNT_SCHEMA.split(", ")]

    def counted(held: list) -> pa.RecordBatch:
        word, stem, root, toxic = (np.concatenate(x) for x in zip(*held))
        word, first, place, total = np.unique(word, return_index=True, return_inverse=True, return_counts=True)
        toxic = np.bincount(place, toxic, len(word)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (
            word, stem[first], root[first], toxic, total - toxic, np.zeros(len(word), np.int64))], names=names)

    def merged(shared: list) -> tuple[np.ndarray, np.ndarray]:
        roots, tokens = (np.concatenate(x) for x in zip(*shared))
        roots, place = np.unique(roots, return_inverse=True)
        return roots, np.bincount(place, tokens, len(roots)).astype(np.int64)

    def common(shared: list) -> pa.RecordBatch:
        roots, tokens = merged(shared)
        none, zero = pa.nulls(len(roots), pa.int64()), pa.array(np.zeros(len(roots), np.int64))
        return pa.RecordBatch.from_arrays([none, none, pa.array(roots), zero, zero, pa.array(tokens)], names=names)

    held, shared = [], []
    for block, data, offsets in text_blocks(batches):
        words = Words(data, offsets)
        word, stem, root = _forms(words)
        shared.append(np.unique(root, return_counts=True))
        if len(shared) == 32:
            shared = [merged(shared)]
            if len(shared[0][0]) > 500_000:
                yield common(shared)
                shared = []
        for k, toxic in enumerate(block.column("toxic").to_pylist()):
            if toxic is not None:
                low, high = words.bounds[k], words.bounds[k + 1]
                found, first = np.unique(word[low:high], return_index=True)
                held.append((found, stem[low:high][first], root[low:high][first], np.full(len(found), toxic)))
        if sum(len(found) for found, *_ in held) > 500_000:
            yield counted(held)
            held = []
    if held:
        yield counted(held)
    if shared:
        yield common(shared)


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before.view(np.uint64) * ORDER_VALUES[0] + word.view(np.uint64) * ORDER_VALUES[1])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class that hold a pair of neighbouring words."""
    def counted(held: list) -> pa.RecordBatch:
        keys, before, word, toxic = (np.concatenate(x) for x in zip(*held))
        held.clear()
        _, first, place, total = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        toxic = np.bincount(place, toxic, len(first)).astype(np.int64)
        # Rows with the same first word next to each other compress well in the shuffle.
        order = np.argsort(before[first])
        return pa.RecordBatch.from_arrays(
            [pa.array(x[order]) for x in (before[first], word[first], toxic, total - toxic)],
            names=[field.split()[0] for field in PAIR_SCHEMA.split(", ")])

    held, size = [], 0
    for block, data, offsets in text_blocks(batches):
        words = Words(data, offsets)
        hashes = words.hashes.view(np.int64)
        for toxic, low, high in zip(block.column("toxic").to_pylist(), words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if high - low > 1:
                keys, first = np.unique(_pair_keys(hashes[low:high - 1], hashes[low + 1:high]), return_index=True)
                held.append((keys, hashes[low + first], hashes[low + first + 1], np.full(len(keys), toxic, np.int8)))
                size += len(keys)
        if size > PAIRS_TOGETHER:
            yield counted(held)
            size = 0
    if held:
        yield counted(held)


def _smooth(count: str, total: str, kinds: str, backoff: str) -> str:
    """Discounted share of a class, with the mass taken off given to ``backoff``."""
    return (f"greatest({count} - {DISCOUNT}, 0) / greatest({total}, 1)"
            f" + greatest({DISCOUNT} * {kinds} / greatest({total}, 1), 1e-6) * ({backoff})")


def _log_ratio(likelihood: str) -> str:
    return f"(ln({likelihood}_t + 1e-12) - ln({likelihood}_o + 1e-12))"


def _two_errors(count: str) -> str:
    return f"2 * sqrt(1 / ({count}_t + 0.5) + 1 / ({count}_o + 0.5))"


def _certain(likelihood: str, count: str) -> Column:
    """The log ratio less two standard errors, so that chance differences count nothing."""
    ratio = _log_ratio(likelihood)
    return F.expr(f"signum({ratio}) * greatest(abs({ratio}) - {_two_errors(count)}, 0)")


def likelihood_ratios(counts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``key`` and ``ratio`` of words, stems and roots: log of the toxic over the ordinary likelihood.

    ``counts`` has the columns of ``COUNT_SCHEMA``.  A word or stem with the ratio of its shorter form,
    and a root with the ratio 0, is left out, since a lookup ends at the same value without it.
    """
    words = counts.where("word is not null").selectExpr("word", "stem", "root", "toxic n_t", "ordinary n_o")
    # All three tables need them, so they are counted once.
    stems = stored(words.groupBy("stem", "root").agg(*[F.expr(f"count_if(n_{c} > 0) words_{c}") for c in "to"],
                                                     *[F.expr(f"sum(n_{c}) texts_{c}") for c in "to"]), "toxicity")
    roots = stems.groupBy("root").agg(*[F.expr(f"count_if(words_{c} > 0) stems_{c}") for c in "to"],
                                      *[F.expr(f"sum(words_{c}) words_{c}") for c in "to"],
                                      *[F.expr(f"sum(texts_{c}) texts_{c}") for c in "to"])
    totals = roots.agg(*[F.expr(f"coalesce({value}, 0) {name}_{c}".replace("*", c)) for c in "to" for name, value in (
        ("all_texts", "sum(texts_*)"), ("all_words", "sum(words_*)"), ("all_stems", "sum(stems_*)"),
        ("all_roots", "count_if(stems_* > 0)"))]).first().asDict()
    given = lambda name: {c: str(totals[f"{name}_{c}"]) for c in "to"}
    shared = counts.where("word is null").select("root", "tokens")
    size = shared.agg(F.expr("coalesce(sum(tokens + 1), 1)")).first()[0]

    def smoothed(frame: DataFrame, name: str, count: str, total: str, kinds: str, backoff: str) -> DataFrame:
        return frame.withColumns({f"{name}_{c}": F.expr(_smooth(
            f"{count}_{c}", given(total)[c], given(kinds)[c], backoff.replace("*", c))) for c in "to"})

    roots = smoothed(roots.select("root", "stems_t", "stems_o").join(shared, "root"), "by_root", "stems", "all_stems",
                     "all_roots", f"(tokens + 1) / {size}").withColumn("root_ratio", _certain("by_root", "stems"))
    stems = smoothed(stems.join(roots.select("root", "by_root_t", "by_root_o", "root_ratio"), "root"), "by_stem", "words",
                     "all_words", "all_stems", "by_root_*").withColumn("stem_ratio", _certain("by_stem", "words"))
    # Types of a stem share its mass evenly, in both classes alike.
    words = smoothed(words.where("n_t + n_o > 1").drop("root").join(stems.select(
        "stem", "words_t", "words_o", "by_stem_t", "by_stem_o", "stem_ratio"), "stem"), "by_word", "n", "all_texts",
        "all_words", "by_stem_* / (words_t + words_o)").withColumn("word_ratio", _certain("by_word", "n"))
    return (words.where("word_ratio <> stem_ratio").selectExpr("word key", "word_ratio ratio"),
            stems.where("stem_ratio <> root_ratio").selectExpr("stem key", "stem_ratio ratio"),
            roots.where("root_ratio <> 0").selectExpr("root key", "root_ratio ratio"))


def pair_totals(counts: DataFrame) -> DataFrame:
    """One row: in how many texts of each class the pairs occur, summed, and how many pairs there are."""
    return counts.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("t"), F.coalesce(F.sum("ordinary"), F.lit(0)).alias("o"),
                      F.count("*").alias("kinds")).withColumn("a", F.expr("t + o"))


def pair_ratios(counts: DataFrame) -> DataFrame:
    """``before``, ``word`` and ``ratio``: what a word's ratio gains after a certain other word.

    ``counts`` has the columns of ``PAIR_SCHEMA``, one row per pair.  In each class a pair has its discounted
    share of what follows the first word.  The mass taken off goes to the pair's share in both classes
    together, which itself backs off to the number of different words that the second word follows.
    Both are measured against how much the class prefers the second word anyway, since the word's own
    ratio holds that already.  Pairs whose gain may be chance are left out.
    """
    pairs = counts.selectExpr("before", "word", "toxic n_t", "ordinary n_o")
    summed = lambda name: [F.sum(f"n_{c}").alias(f"{name}_{c}") for c in "to"]
    followers = {"t": "n_t > 0", "o": "n_o > 0", "a": "n_t + n_o > 0"}
    contexts = pairs.groupBy("before").agg(
        *summed("follow"), *[F.expr(f"count_if({known}) followers_{c}") for c, known in followers.items()])
    seconds = pairs.groupBy("word").agg(*summed("second"), F.count("*").alias("preceding"))
    total = pair_totals(counts).first()

    def share(c: str, backoff: str) -> str:
        return (f"if(follow_{c} = 0, {backoff}, (greatest(n_{c} - {DISCOUNT}, 0)"
                f" + {DISCOUNT} * followers_{c} * {backoff}) / follow_{c})")

    # Sums over both classes are made last, so that no shuffle carries them.
    found = pairs.where("n_t + n_o > 1").join(contexts, "before").join(seconds, "word").withColumns(
        {f"{name}_a": F.expr(f"{name}_t + {name}_o") for name in ("n", "follow", "second")}).withColumn(
        "by_both", F.expr(share("a", f"(preceding / {max(total.kinds, 1)})")))
    for c in "to":
        expected = f"second_a * {total[c] / max(total.a, 1)}D"
        found = found.withColumn(f"liking_{c}", F.expr(f"(second_{c} + 0.5) / ({expected} + 0.5)")).withColumn(
            f"by_pair_{c}", F.expr(f"{share(c, f'(by_both * liking_{c})')} / liking_{c}"))
    # The same pairs as with ``ratio <> 0``, which would compute the likelihoods of each pair several times.
    certain = found.where(f"abs({_log_ratio('by_pair')}) > {_two_errors('n')}")
    return certain.select("before", "word", _certain("by_pair", "n").alias("ratio"))


class LikelihoodRatio:
    """Looks words up by their full hashes, then by their stems and roots, and adds what pairs of words gain."""

    def __init__(self, *tables: DataFrame, pairs: DataFrame | None = None):
        self.tables, self.pairs = [], None
        if pairs is not None:
            found = pairs.toArrow()
            before, word, ratios = (found.column(name).to_numpy() for name in ("before", "word", "ratio"))
            keys = _pair_keys(before, word)
            order = np.argsort(keys)
            self.pairs = keys[order], ratios[order].astype(np.float32)
        for table in tables:
            found = table.toArrow()
            keys, ratios = (found.column(name).to_numpy() for name in ("key", "ratio"))
            order = np.argsort(keys)
            self.tables.append((keys[order], ratios[order].astype(np.float32)))

    def __call__(self, words: Words) -> np.ndarray:
        found, open_ = np.zeros(len(words.hashes), np.float32), np.arange(len(words.hashes))
        for (keys, ratios), form in zip(self.tables, _forms(words)):
            if len(keys) and len(open_):
                form = form[open_]
                place = np.minimum(np.searchsorted(keys, form), len(keys) - 1)
                known = keys[place] == form
                found[open_[known]] = ratios[place[known]]
                open_ = open_[~known]
        if self.pairs is not None and len(self.pairs[0]) and len(found) > 1:
            keys, ratios = self.pairs
            form = _pair_keys(words.hashes[:-1], words.hashes[1:])
            place = np.minimum(np.searchsorted(keys, form), len(keys) - 1)
            known = keys[place] == form
            # The first word of a text follows none.
            opens = words.bounds[(words.bounds > 0) & (words.bounds < len(found))]
            known[opens - 1] = False
            found[1:][known] += ratios[place[known]]
        return found


def _features(ratio: LikelihoodRatio):
    """Log-likelihood ratio per word of each whole text and of its most toxic passage."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(batches):
            words = Words(data, offsets)
            sums = np.concatenate([[0.0], np.cumsum(ratio(words), dtype=np.float64)])
            whole, passage = np.zeros(len(block)), np.zeros(len(block))
            for k, (low, high) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                if high > low:
                    width = min(PASSAGE_WORDS, high - low)
                    whole[k] = (sums[high] - sums[low]) / (high - low)
                    passage[k] = (sums[low + width:high + 1] - sums[low:high + 1 - width]).max() / PASSAGE_WORDS
            yield pa.RecordBatch.from_arrays(
                [block.column(name) for name in ("doc_id", "toxic", "part")] + [pa.array(whole), pa.array(passage)],
                names=[field.split()[0] for field in FEATURE_SCHEMA.split(", ")])
    return run


def _slope_and_bend(weights: np.ndarray):
    """A part's sums for one step of Newton's method."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((4, 3))
        for batch in batches:
            labels, *inputs = (batch.column(name).to_numpy() for name in ("toxic", "whole", "passage"))
            inputs = np.column_stack([*inputs, np.ones(len(labels))])
            chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
            total[0] += inputs.T @ (labels - chance)
            total[1:] += (inputs * (chance * (1 - chance))[:, None]).T @ inputs
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])
    return run


def _calibrate(rows: DataFrame) -> np.ndarray:
    """Logistic weights of (whole, passage, 1) by Newton's method with a small ridge."""
    weights = np.zeros(3)
    for _ in range(30):
        total = sum((np.frombuffer(row.part).reshape(4, 3) for row in rows.mapInArrow(
            _slope_and_bend(weights), "part binary").toLocalIterator()), np.zeros((4, 3)))
        step = np.clip(np.linalg.solve(total[1:] + 0.01 * np.eye(3), total[0] - 0.01 * weights), -5, 5)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``labels.toxic`` marks examples by ``doc_id``; ``MOST_LABELLED`` of them are learnt from.  The models count fourths 0 and 1 of them,
    fourth 3 sets the scale of the scores, and rows of fourth 2 are held out.  A null or empty text gets
    the score of a text without evidence.  Without any labels every score is 0.5 or less.
    Repeated rows are scored alike; other columns are ignored.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & (fold(F.col("doc_id")) != 2)).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", fold(F.col("doc_id")).cast("int").alias("part"))
    # Bounded by MOST_LABELLED short rows, so broadcasting is safe and no text is shuffled.
    texts = docs.join(F.broadcast(stored(known, "toxicity")), "doc_id", "left")

    taught = F.when(F.col("part") < 2, F.col("toxic")).alias("toxic")
    counts = stored(texts.select("text", taught).mapInArrow(_count, COUNT_SCHEMA).groupBy("word", "stem", "root").agg(
        *[F.sum(name).alias(name) for name in ("toxic", "ordinary", "tokens")]), "toxicity")

    pairs = stored(texts.where("part < 2 and toxic is not null").select("text", "toxic").mapInArrow(
        _count_pairs, PAIR_SCHEMA).groupBy("before", "word").agg(
        *[F.sum(name).alias(name) for name in ("toxic", "ordinary")]).sortWithinPartitions("before"), "toxicity")

    ratio = LikelihoodRatio(*likelihood_ratios(counts), pairs=pair_ratios(pairs))
    columns = ["doc_id", "text", "toxic", "part"]
    features = docs.withColumn("toxic", F.lit(None).cast("int")).select(columns).mapInArrow(
        _features(ratio), FEATURE_SCHEMA)
    whole, passage, level = _calibrate(stored(texts.where("part = 3 and toxic is not null").select(columns).mapInArrow(
        _features(ratio), FEATURE_SCHEMA).select("toxic", "whole", "passage"), "toxicity")).tolist()
    score = 1 / (1 + F.exp(-(F.col("whole") * whole + F.col("passage") * passage + level)))
    return features.select("doc_id", F.coalesce(F.col("part") == 2, F.lit(False)).alias("held_out"),
                           score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity scores of all ``documents``."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
