"""Toxic text by averaged subword vectors under a linear softmax.

Every run of three to six letters has a vector, found by its hash, so a
misspelt insult shares most of its vectors with the known one.  A passage is
the average of its vectors, and a softmax over that average gives its chance of
being toxic.  A document is as toxic as its worst passage, so a long text does
not dilute one abusive paragraph.  Vectors and softmax are learned together.

The average and the softmax's input are both linear, so a trained model scores
a text with one number per run of letters.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripyard.llm.tables import add_columns
from tripyard.llm.textarrays import letter_ngrams, slices

SIZES, BITS = range(3, 7), 18
# Passages are two neighbouring halves of so many bytes; a passage counts as having at least LEAST runs.
HALF, LEAST = 200, 600
# Subwords that get a vector: those whose share of toxic and other texts differs most.
VECTORS, DIMENSIONS = 6000, 8
SCALE = 100.0


class ToxicityModel:
    """Numbers for all subword hashes and an intercept, summed up from the trained vectors."""

    def __init__(self, weights: np.ndarray, intercept: float):
        self.weights, self.intercept = weights.astype(np.float32), intercept

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance, 0 to 1, that each text's worst passage is toxic."""
        out = [np.zeros(0)]
        for _, _, data, offsets in slices(texts):
            starts, runs = letter_ngrams(data, offsets, SIZES, BITS)
            total, count = np.zeros(starts[-1] + 1, np.float32), np.zeros(starts[-1] + 1, np.float32)
            for at, gram in runs:
                total[at] += self.weights[gram]
                count[at] += 1
            halves, first = _halves(starts)
            total, count = np.add.reduceat(total, halves), np.add.reduceat(count, halves)
            more = np.ones(len(halves), bool)
            more[first[1:] - 1] = False
            total[:-1] += total[1:] * more[:-1]
            count[:-1] += count[1:] * more[:-1]
            worst = np.maximum.reduceat(total / np.maximum(count, LEAST), first[:-1])
            out.append(1 / (1 + np.exp(-np.clip(SCALE * worst.astype(float) + self.intercept, -30, 30))))
        return np.concatenate(out)


def _halves(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where half passages begin, and the first one of each row with an end mark."""
    n = -(-np.diff(starts) // HALF)
    first = np.concatenate([[0], np.cumsum(n)])
    return np.repeat(starts[:-1], n) + HALF * (np.arange(first[-1]) - np.repeat(first[:-1], n)), first


class _Passages(NamedTuple):
    """The chosen subwords of some texts, by half passage in order."""

    half: np.ndarray
    subword: np.ndarray
    begin: np.ndarray  # where the subwords of each half start
    first: np.ndarray  # the first half of each text, and the end
    last: np.ndarray  # whether a half is its text's last one
    size: np.ndarray  # all runs of letters in a half and the next one

    @classmethod
    def of(cls, number: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> _Passages:
        starts, runs = letter_ngrams(data, offsets, SIZES, BITS)
        halves, first = _halves(starts)
        half_of, subword, count = [], [], np.zeros(len(halves), np.int64)
        for at, gram in runs:
            half = (np.searchsorted(halves, at, "right") - 1).astype(np.int32)
            count += np.bincount(half, minlength=len(halves))
            kept = number[gram] >= 0
            half_of.append(half[kept])
            subword.append(number[gram[kept]].astype(np.int16))
        half_of, subword = np.concatenate(half_of), np.concatenate(subword)
        order = np.argsort(half_of, kind="stable")
        half_of, subword = half_of[order], subword[order]
        last = np.zeros(len(halves), bool)
        last[first[1:] - 1] = True
        size = count + np.where(last, 0, np.append(count[1:], 0))
        return cls(half_of, subword, np.searchsorted(half_of, np.arange(len(halves) + 1)), first, last, size)

    def fill_worst(self, lead: np.ndarray, bags: np.ndarray) -> int:
        """Write the average subwords of each text's worst passage to its row; returns the number of texts."""
        single = np.bincount(self.half, lead[self.subword], minlength=len(self.last))
        both = (single + np.where(self.last, 0, np.append(single[1:], 0))) / np.maximum(self.size, LEAST)
        for row, (a, b) in enumerate(zip(self.first[:-1], self.first[1:])):
            top = a + np.argmax(both[a:b])
            words = self.subword[self.begin[top] : self.begin[top + 1 if self.last[top] else top + 2]]
            bags[row] = np.bincount(words, minlength=bags.shape[1]) * (SCALE / max(self.size[top], LEAST))
        return len(self.first) - 1


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 60, rounds: int = 3) -> ToxicityModel:
    """Learn from whole texts with 0/1 labels; without both labels, every text scores below one half.

    Which passage of a toxic text is the toxic one is not known, so each round
    learns from every text's worst passage under the model of the round before.
    """
    toxic = np.asarray(labels) == 1
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(1 << BITS), -3.0)
    seen = np.zeros((2, 1 << BITS))
    mask = (1 << BITS) - 1
    for first_row, _, data, offsets in slices(texts):
        starts, runs = letter_ngrams(data, offsets, SIZES, BITS)
        for at, gram in runs:
            row = np.minimum(np.searchsorted(starts, at, "right") - 1, len(starts) - 2)
            pair = np.unique(row.astype(np.int64) << BITS | gram)
            of_toxic = toxic[first_row + (pair >> BITS)]
            seen[0] += np.bincount(pair[~of_toxic] & mask, minlength=1 << BITS)
            seen[1] += np.bincount(pair[of_toxic] & mask, minlength=1 << BITS)
    texts_of = np.array([(~toxic).sum(), toxic.sum()], float)[:, None]
    share = (seen + 0.5) / (texts_of + 1)
    average = np.minimum(share.mean(0), 0.99)
    deviation = (share[1] - share[0]) / np.sqrt(average * (1 - average) * (1 / texts_of).sum())
    chosen = np.argsort(-np.abs(deviation), kind="stable")[:VECTORS]
    number = np.full(1 << BITS, -1, np.int32)
    number[chosen] = np.arange(len(chosen))

    parts = [_Passages.of(number, data, offsets) for _, _, data, offsets in slices(texts)]

    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.01, (len(chosen), DIMENSIONS))
    softmax, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    vectors += 0.02 * np.outer(deviation[chosen], softmax[:, 1] - softmax[:, 0])
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, softmax, bias)]
    target = np.eye(2)[toxic.astype(int)]
    weight = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (~toxic).mean())[:, None] / len(toxic)
    time = 0
    for _ in range(rounds):
        lead = vectors @ (softmax[:, 1] - softmax[:, 0])
        bags, row = np.zeros((len(toxic), len(chosen)), np.float32), 0
        for part in parts:
            row += part.fill_worst(lead, bags[row:])
        for _ in range(steps):
            time += 1
            hidden = bags @ vectors.astype(np.float32)
            logits = hidden @ softmax + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            error = (chance - target) * weight
            slopes = (bags.T @ (error @ softmax.T).astype(np.float32) + 1e-5 * vectors, hidden.T @ error, error.sum(0))
            for value, slope, (mean, square) in zip((vectors, softmax, bias), slopes, state):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value -= 0.05 * (mean / (1 - 0.9**time)) / (np.sqrt(square / (1 - 0.99**time)) + 1e-8)
    weights = np.zeros(1 << BITS)
    weights[chosen] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each whole text's toxicity, 0 to 1.  Null, empty and letterless texts get the model's base score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, text_col, f"`{score_col}` double", lambda texts: [pa.array(shared.value.scores(texts))])
