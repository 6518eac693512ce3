"""Word and n-gram arrays over Arrow string columns, computed without per-word Python.

Texts are read straight from an Arrow array's buffers.  Every word becomes a
64-bit hash of its bytes, so later steps work on integer arrays.  All helpers
take whole texts; ``slices`` only bounds how much is in memory at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
# The bytes that separate words: space and the control characters tab to carriage return.
WHITE_BYTES = np.array([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D], np.uint8)
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[WHITE_BYTES] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
# Bytes of letters, in lower case for A-Z; everything else is 0.
_LETTER = np.zeros(256, np.uint8)
_LETTER[0x80:] = np.arange(0x80, 0x100)
_LETTER[ord("a") : ord("z") + 1] = _LETTER[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that each bit depends on all."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 1 << 30) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive runs of rows as (first row, end row, bytes, row offsets).

    A run holds at most ``max_rows`` and ``max_bytes`` of text, or one longer text.  Null texts
    count as empty.  Offsets start at 0 and have one entry more than rows.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        end = min(max(end, first + 1), first + max_rows, len(texts))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, ASCII letters in lower case, and each row's first word.

    The second array has one entry more than rows, so row i owns the words
    ``first[i]`` to ``first[i + 1]``.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = np.zeros(n + 1, bool)
    inside[:n] = _WORD_BYTE[data]
    begins = inside[:n].copy()
    begins[1:] &= ~inside[: n - 1]
    cuts = offsets[:-1][offsets[:-1] < n]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    ends = inside[:n] & ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = inside[last]
    ends = np.flatnonzero(ends) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[_LOWER[data]] * powers(_BASE, n), out=total[1:])
    hashes = (total[ends] - total[starts]) * powers(_BASE_INVERSE, n)[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct runs of ``width`` words as sorted hashes, and each row's first one.

    A row with fewer words has its whole sequence as one shingle; a row
    without words has none.
    """
    rows, n = len(first) - 1, np.diff(first)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    whole = np.concatenate([words, np.zeros(width, np.uint64)])
    run = np.zeros(len(words), np.uint64)
    for k in range(width):
        run += whole[k : k + len(words)] * factors[k]
    owner = np.repeat(np.arange(rows), n)
    kept = np.arange(len(words)) <= first[1:][owner] - width
    for i in np.flatnonzero((n > 0) & (n < width)):
        a = first[i]
        kept[a] = True
        run[a] = (words[a : first[i + 1]] * factors[: n[i]]).sum() + np.uint64(n[i])
    run, owner = mix(run[kept]), owner[kept]
    order = np.lexsort((run, owner)) if rows > 1 else np.argsort(run)
    run, owner = run[order], owner[order]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (owner[1:] != owner[:-1])
    run, owner = run[new], owner[new]
    return run, np.searchsorted(owner, np.arange(rows + 1))


def letter_ngrams(
    data: np.ndarray, offsets: np.ndarray, sizes: range, bits: int
) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Runs of letter bytes within words, a word's two ends counting as one byte each.

    Returns each row's first position and, for each size, the positions where a
    run starts with its number below ``2 ** bits``.
    """
    rows, n = len(offsets) - 1, len(data)
    padded = np.zeros(n + rows + max(sizes) + 1, np.uint32)
    padded[np.arange(1, n + 1) + np.repeat(np.arange(rows), np.diff(offsets))] = _LETTER[data]
    starts = offsets + np.arange(rows + 1)

    def runs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        length = n + rows + 1
        letter = padded != 0
        h, inside = padded[:length].copy(), None
        for size in range(2, max(sizes) + 1):
            h = h * np.uint32(0x01000193) + padded[size - 1 : size - 1 + length]
            if size == 2:
                whole = letter[:length] | letter[1 : length + 1]
            else:
                more = letter[size - 2 : size - 2 + length]
                whole = inside = more if inside is None else inside & more
            if size in sizes:
                at = np.flatnonzero(whole)
                yield at, ((h[at] ^ np.uint32(size)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)

    return starts, runs()
