"""Token ids of whole texts, encoding each distinct word once per worker."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer

from tablemill.llm.wordhash import Words

#: Words of these characters are split by the pattern below; others go through the tokenizer whole.
PLAIN = regex.compile(r"[!-~À-ſ]*")
ODD = regex.compile(r"[^ -~À-ſ\n]|<\|")
#: The parts of words, and the ends of lines between the words.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+|\n")
#: Known words are forgotten beyond these counts, which bounds a worker's memory.
MOST_WORDS, MOST_PARTS = 1_000_000, 200_000
#: Stands for the end of a word among token ids.
WORD_END = (1 << 32) - 1
#: Puts all white space into spaces.
SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {byte: chr(byte) for byte in shown} | {byte: chr(256 + k) for k, byte in enumerate(hidden)}


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and never joins words across it.

    Every word then has the same ids wherever it stands, so a text is the
    concatenation of its words' ids.  ``vocabulary`` is the path of such a tokenizer file
    with a byte-level BPE model and word ends.
    """

    _loaded: dict[str, "WordEncoder"] = {}

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        # Most vocabularies only put these characters into lower case, which Python does faster.
        normalize = self._tokenizer.normalizer.normalize_str
        plain = [character for character in map(chr, range(33, 384)) if PLAIN.fullmatch(character)]
        self._normalize = str.lower if all(normalize(each) == each.lower() for each in plain) else normalize
        self._forget()

    @classmethod
    def load(cls, vocabulary: str) -> "WordEncoder":
        """The worker's encoder for this file, with the words it already knows."""
        if vocabulary not in cls._loaded:
            cls._loaded[vocabulary] = cls(vocabulary)
        return cls._loaded[vocabulary]

    def _forget(self) -> None:
        # Sorted hashes of the known words, and where each one's ids lie: a dictionary takes ten times the memory.
        self._hashes, self._slots = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._forget_parts()
        self._starts, self._ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _forget_parts(self) -> None:
        self._parts = {"\n": np.uint32(WORD_END).tobytes()}

    def _encode(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words that each end a line, and where each word's ids end."""
        whole: dict[int, list[int]] = {}
        if ODD.search(words):
            lines = words.split("\n")
            for k, word in enumerate(lines):
                word = word.rstrip(" ")
                if not PLAIN.fullmatch(word) or "<|" in word:
                    whole[k] = self._tokenizer.encode(word, add_special_tokens=False).ids
                    lines[k] = ""
            words = "\n".join(lines)
        found, known = PARTS.findall(self._normalize(words)), self._parts
        for part in set(found).difference(known):
            letters = part.encode().decode("latin-1").translate(self._letters)
            known[part] = array("I", [token.id for token in self._model.tokenize(letters)]).tobytes()
        ids = np.frombuffer(b"".join(map(known.__getitem__, found)), np.uint32)
        ends = np.flatnonzero(ids == WORD_END)
        ids, ends = np.delete(ids, ends), ends - np.arange(len(ends))
        if whole:
            places, lengths = np.array(list(whole)), np.array([len(x) for x in whole.values()])
            ids = np.insert(ids, np.repeat(ends[places], lengths),
                            np.fromiter(chain.from_iterable(whole.values()), np.uint32))
            more = np.zeros(len(ends), np.int64)
            more[places] = lengths
            ends = ends + np.cumsum(more)
        return ids, ends

    def _learn(self, hashes: np.ndarray, words: str) -> None:
        ids, ends = self._encode(words)
        places = np.searchsorted(self._hashes, hashes)
        slots = np.arange(len(self._slots), len(self._slots) + len(hashes), dtype=np.int32)
        self._hashes = np.insert(self._hashes, places, hashes)
        self._slots = np.insert(self._slots, places, slots)
        self._starts = np.append(self._starts, self._starts[-1] + ends)
        self._ids = np.append(self._ids, ids)

    def texts(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Token ids of each text of a block."""
        words = Words(data, offsets, fold_case=False)
        if len(self._slots) > MOST_WORDS:
            self._forget()
        if len(self._parts) > MOST_PARTS:
            self._forget_parts()
        found, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        slots = np.full(len(found), -1, np.int64)
        if len(self._slots):
            places = np.minimum(np.searchsorted(self._hashes, found), len(self._hashes) - 1)
            known = self._hashes[places] == found
            slots[known] = self._slots[places[known]]
        new = np.flatnonzero(slots < 0)
        if len(new):
            raw = data.tobytes().translate(SPACES)
            first_slot = len(self._slots)
            self._learn(found[new], b"\n".join([*(raw[a:b] for a, b in words.spans(first[new])), b""]).decode())
            slots[new] = np.arange(first_slot, first_slot + len(new))
        starts, lengths = self._starts[slots], self._starts[slots + 1] - self._starts[slots]
        lengths = lengths[place]
        stops = np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths)])
        ids = self._ids[np.repeat(starts[place] - stops[:-1], lengths) + np.arange(stops[-1])]
        edges = stops[words.bounds].tolist()
        for low, high in zip(edges[:-1], edges[1:]):
            yield ids[low:high]
