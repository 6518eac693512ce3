"""Byte-level BPE encoding and decoding with a given vocabulary of ranked tokens.

A text is cut into pre-tokens.  One that is a token itself, as most words are,
is resolved by a minimal perfect hash: one slot per token and one comparison.
Only the others are merged from their bytes, with a heap of the adjacent pairs
over a linked list, so that very long runs take n log n steps.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain, count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tripyard.llm.tables import add_columns

# The pre-token pattern that belongs to the rank files.  Words come first because they are
# the most frequent; no other alternative can start where a word starts.
PATTERN = r""" ?\p{L}++|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
# The same for texts of ASCII alone, where the plain and faster engine can tell letters.
ASCII_PATTERN = r""" ?[A-Za-z]++|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]++| ?[^\t-\r 0-9A-Za-z]++|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""
# Pre-tokens whose tokens a worker remembers, and the longest that it remembers.
REMEMBERED, REMEMBERED_LENGTH = 500_000, 40
# Characters or tokens worked on at once, so that one very long text needs little memory.
STRETCH = 1 << 16
# No pre-token holds a space after another character, so a text can be cut there.
WORD_END = re.compile(r"\w(?= )")
_PRIME, _NONE = (1 << 31) - 1, -1


class PerfectHash:
    """Gives each of n known keys a slot of its own below n.

    Keys fall into small buckets, and each bucket stores the displacement that
    sends its keys to free slots.  A bucket of one key stores its slot, as -1 - slot.
    """

    def __init__(self, keys: list[bytes]):
        self.n = n = len(keys)
        self.displacement = array("q", [0]) * (n // 4 + 1)
        buckets = defaultdict(list)
        for key in keys:
            bucket, start, step = self._hash(key)
            buckets[bucket].append((start, step))
        free, alone = np.ones(n, bool), []
        tries = np.arange(1024, dtype=np.uint64)[:, None]
        for bucket, members in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(members) == 1:
                alone.append(bucket)
                continue
            start, step = np.array(members, np.uint64).T
            for first in count(0, len(tries)):
                slots = self._slot(start, step, tries + np.uint64(first)).astype(np.int64)
                fits = free[slots].all(1)
                for i in np.flatnonzero(fits):
                    if len(set(slots[i].tolist())) == len(members):
                        break
                else:
                    continue
                break
            self.displacement[bucket] = first + int(i)
            free[slots[i]] = False
        for bucket, slot in zip(alone, np.flatnonzero(free).tolist()):
            self.displacement[bucket] = -1 - slot

    def _hash(self, key: bytes) -> tuple[int, int, int]:
        h = int.from_bytes(blake2b(key, digest_size=12).digest(), "little")
        return (h & 0xFFFFFFFF) % len(self.displacement), h >> 32 & 0xFFFFFFFF, h >> 64 | 1

    def _slot(self, start, step, d):
        """Works on numbers and on arrays; the sum stays below 2^63 for any displacement in use."""
        return (start + d * step) % _PRIME % self.n

    def slot(self, key: bytes) -> int:
        bucket, start, step = self._hash(key)
        d = self.displacement[bucket]
        return -1 - d if d < 0 else self._slot(start, step, d)


class Vocabulary:
    """Tokens with their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        inverse = {rank: token for token, rank in ranks.items()}
        tokens = [inverse.get(i, b"") for i in range(max(inverse, default=-1) + 1)]
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.hash = PerfectHash(list(ranks))
        self.slots: list[tuple[bytes, int]] = [(b"", -1)] * len(ranks)
        for token, rank in ranks.items():
            self.slots[self.hash.slot(token)] = token, rank
        self._start()

    def _start(self) -> None:
        self._any, self._ascii = regex.compile(PATTERN).findall, re.compile(ASCII_PATTERN).findall
        self.known = _Known(self)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_any", "_ascii", "known")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file: a token in base64 and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def split(self, text: str) -> list[str]:
        return self._ascii(text) if text.isascii() else self._any(text)

    def whole(self, piece: bytes) -> int | None:
        """The id of a piece that is one token."""
        token, rank = self.slots[self.hash.slot(piece)]
        return rank if token == piece else None

    def merge(self, piece: bytes) -> list[int]:
        """Join the adjacent pair of the lowest rank, the leftmost first, until none is left."""
        n, rank = len(piece), self.ranks.get
        after, before = [*range(1, n + 1)], [*range(-1, n)]
        pair = [rank(piece[i : i + 2], _NONE) for i in range(n)]  # of the part at i and the next
        pair[-1] = _NONE
        heap = [r * n + i for i, r in enumerate(pair) if r != _NONE]
        heapq.heapify(heap)
        while heap:
            r, i = divmod(heapq.heappop(heap), n)
            if pair[i] != r:  # one of the two was joined to another part since
                continue
            middle = after[i]
            end = after[i] = after[middle]
            before[end], pair[middle] = i, _NONE
            pair[i] = r = rank(piece[i : after[end]], _NONE) if end < n else _NONE
            if r != _NONE:
                heapq.heappush(heap, r * n + i)
            if i:
                left = before[i]
                pair[left] = r = rank(piece[left:end], _NONE)
                if r != _NONE:
                    heapq.heappush(heap, r * n + left)
        ids, i = [], 0
        while i < n:
            ids.append(rank(piece[i : after[i]]))
            i = after[i]
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, each pre-token on its own."""
        stretches = (b"".join(map(self.known.__getitem__, self.split(part))) for part in _stretches(text))
        return np.frombuffer(b"".join(stretches), np.int32)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens one after the other."""
        return np.concatenate([self.bytes[:0], *(self._decode(ids[i : i + STRETCH]) for i in range(0, len(ids), STRETCH))])

    def _decode(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        shift = self.starts[ids] - (ends - lengths)
        return self.bytes[np.repeat(shift, lengths) + np.arange(ends[-1])]


def _stretches(text: str) -> Iterator[str]:
    """Consecutive parts of a text, cut only between pre-tokens."""
    start = 0
    while len(text) - start > STRETCH and (end := WORD_END.search(text, start + STRETCH)):
        yield text[start : end.end()]
        start = end.end()
    yield text[start:]


class _Known(dict):
    """Pre-tokens met before, each with its ids as 32-bit numbers; others are resolved when asked for."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        piece = word.encode()
        one = self.vocabulary.whole(piece)
        ids = array("i", self.vocabulary.merge(piece) if one is None else (one,)).tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in a folder of tokenizers; the folder defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _ids(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    rows = [vocabulary.encode(text.as_py() or "") for text in texts]
    ends = np.cumsum([0] + [len(r) for r in rows])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))


def _bytes(vocabulary: Vocabulary, rows: pa.Array) -> pa.Array:
    return pa.array((vocabulary.decode(ids.values.to_numpy()).tobytes() if ids.is_valid else b"" for ids in rows), pa.binary())


def encode(docs: DataFrame, vocabulary, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as ``array<int>``.

    ``vocabulary`` is a broadcast ``Vocabulary``.  Special tokens in a text are
    ordinary text.  A null or empty text has no tokens.
    """
    return add_columns(docs, text_col, f"`{ids_col}` array<int>", lambda texts: [_ids(vocabulary.value, texts)])


def decode(docs: DataFrame, vocabulary, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids stand for; null ids give no bytes."""
    return add_columns(docs, ids_col, f"`{bytes_col}` binary", lambda rows: [_bytes(vocabulary.value, rows)])


def encode_and_decode(docs: DataFrame, vocabulary, text_col: str = "text", ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the token ids of each whole text and the bytes they decode to.

    The same as ``encode`` and then ``decode``, but one Python process for each
    task does both, so that the vocabulary is held once.
    """

    def both(texts: pa.Array) -> list[pa.Array]:
        ids = _ids(vocabulary.value, texts)
        return [ids, _bytes(vocabulary.value, ids)]

    return add_columns(docs, text_col, f"`{ids_col}` array<int>, `{bytes_col}` binary", both)


def load_vocabulary(spark: SparkSession, path: str | None = None):
    """Read a rank file once and send it to the executors; its size does not depend on the texts."""
    return spark.sparkContext.broadcast(Vocabulary.read(path or vocabulary_path()))
