"""Text quality learned from pairs: in each pair, one text is preferred to the other.

Under the Bradley-Terry model the chance that text a is preferred to text b is
the logistic function of the difference of their scores.  A score is a weighted
sum of features that describe form, not content: how kinds of characters follow
each other, how often words and lines repeat, and the length.  The threshold is
a quantile of the scores: as large a share of texts lies below it as is poor.

:func:`learn` learns from a whole table of labelled texts.  Only their features
are kept; they are dealt into groups in which every text is paired, and each step
of the fit adds up small sums from all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import add_columns, stored
from tripyard.llm.textarrays import slices, word_hashes
from tripyard.llm.vectors import matrix
from tripyard.session import small

# Preference pairs drawn from each group of texts, and the weight of the penalty on large weights.
PAIRS, PENALTY = 40_000, 1.0
# About so many texts of each label share a group, so each is in two pairs or more.
GROUP = 20_000
# Scores of a table's texts are counted in steps of this size.
STEP = 0.001
# The score that the threshold is mapped to.
AT_THRESHOLD = 0.3

_KINDS = 8
_KIND = np.full(256, 6, np.uint8)  # other marks
_KIND[ord("a") : ord("z") + 1] = 0
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[ord("0") : ord("9") + 1] = 2
_KIND[[0x20, 0x09]] = 3
_KIND[[0x0A, 0x0B, 0x0C, 0x0D]] = 4
_KIND[[ord(c) for c in ".,;:?'\"()-"]] = 5
_KIND[0x80:] = 7
FEATURES = _KINDS * _KINDS + 3


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each whole text; an empty text has zeros."""
    out = [np.zeros((0, FEATURES))]
    for _, _, data, offsets in slices(texts, max_rows=4096):
        rows, length = len(offsets) - 1, np.diff(offsets)
        kind = _KIND[data].astype(np.int64)
        row = np.repeat(np.arange(rows), length)
        step = row[:-1] * _KINDS**2 + kind[:-1] * _KINDS + kind[1:]
        steps = np.bincount(step[row[:-1] == row[1:]], minlength=rows * _KINDS**2).reshape(rows, -1)
        words, first = word_hashes(data, offsets)
        count = np.diff(first)
        owner = np.repeat(np.arange(rows), count)
        same = np.zeros(len(words), bool)
        same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        order = np.lexsort((words, owner))
        again = np.zeros(len(words), bool)
        again[1:] = (words[order][1:] == words[order][:-1]) & (owner[1:] == owner[:-1])
        per = np.maximum(count, 1)
        repeated = [np.bincount(owner, same, rows) / per, np.bincount(owner, again, rows) / np.sqrt(per)]
        shares = np.sqrt(steps / np.maximum(length - 1, 1)[:, None])
        out.append(np.column_stack([shares, *repeated, np.log1p(length) / 10]))
    return np.concatenate(out)


class QualityModel:
    def __init__(self, weights: np.ndarray, threshold: float, spread: float):
        self.weights, self.threshold, self.spread = weights, threshold, spread

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Quality from 0 to 1: ``AT_THRESHOLD`` at the threshold, more for better texts."""
        above = (features(texts) @ self.weights - self.threshold) / self.spread
        base = np.log(AT_THRESHOLD / (1 - AT_THRESHOLD))
        score = 1 / (1 + np.exp(-np.clip(above + base, -30, 30)))
        return np.where(above >= 0, np.maximum(score, AT_THRESHOLD), np.minimum(score, np.nextafter(AT_THRESHOLD, 0)))


def _differences(known: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Features of a good text less those of a poor one for ``PAIRS`` pairs, each text as often as the others of its label."""
    rng = np.random.default_rng(11)

    def drawn(rows: np.ndarray) -> np.ndarray:
        return np.concatenate([rng.permutation(rows) for _ in range(-(-max(PAIRS, len(known)) // len(rows)))])

    pairs = max(PAIRS, good.sum(), (~good).sum())
    return known[drawn(np.flatnonzero(good))[:pairs]] - known[drawn(np.flatnonzero(~good))[:pairs]]


def _sums(differ: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Curvature and, in the last column, slope of the logistic loss of some differences."""
    chance = 1 / (1 + np.exp(-np.clip(differ @ weights, -30, 30)))
    return np.column_stack([(differ * (chance * (1 - chance))[:, None]).T @ differ, differ.T @ (1 - chance)])


def _newton(sums: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The weights with the least penalized loss; ``sums`` gives :func:`_sums` of all pairs for some weights."""
    weights = np.zeros(FEATURES)
    for _ in range(12):
        total = sums(weights)
        step = np.linalg.solve(total[:, :-1] + PENALTY * np.eye(FEATURES), total[:, -1] - PENALTY * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _model(weights: np.ndarray, score: np.ndarray, share: np.ndarray, poor_share: float) -> QualityModel:
    """Put the threshold where the lowest scores make up the share of poor texts; ``share`` is what each score stands for."""
    order = np.argsort(score)
    reached = min(np.searchsorted(np.cumsum(share[order]), poor_share - 1e-12), len(order) - 2)
    threshold = (score[order[reached]] + score[order[reached + 1]]) / 2
    spread = np.sqrt(np.average((score - np.average(score, weights=share)) ** 2, weights=share))
    return QualityModel(weights, float(threshold), float(max(spread / 4, 1e-9)))


def fit(texts: pa.Array, labels: np.ndarray, poor_share: float) -> QualityModel:
    """Learn from texts at hand that are labelled 1 (good) or 0 (poor).

    ``poor_share`` is the share of poor texts among those to be scored, which the
    labelled ones need not keep.  Without both labels every text scores above the threshold.
    """
    known, good = features(texts), np.asarray(labels) == 1
    if good.all() or not good.any():
        return QualityModel(np.zeros(FEATURES), -1.0, 1.0)
    differ = _differences(known, good)
    weights = _newton(lambda weights: _sums(differ, weights))
    share = np.where(good, (1 - poor_share) / good.sum(), poor_share / (~good).sum())
    return _model(weights, known @ weights, share, poor_share)


def learn(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from every text of ``docs`` (doc_id, text) that ``labels`` (doc_id, label) calls 1 (good) or 0 (poor).

    Without both labels every text scores above the threshold.
    """
    as_lists = lambda rows: pa.FixedSizeListArray.from_arrays(pa.array(rows.astype(np.float32).ravel()), FEATURES)
    listed = lambda texts: [as_lists(features(texts)).cast(pa.list_(pa.float32()))]
    described = add_columns(docs.select("doc_id", "text"), "text", "text array<float>", listed)
    marked = small(labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int").alias("label")))
    known = stored(described.withColumnRenamed("text", "features").join(marked, "doc_id"), "quality-features")
    count = dict(known.groupBy("label").count().collect())
    if len(count) < 2:
        return QualityModel(np.zeros(FEATURES), -1.0, 1.0)

    # The rarer label's texts go to several groups, so that every group has about as many of both.
    most = max(count.values())
    groups = -(-most // GROUP)
    copies = {label: min(groups, -(-most // n)) for label, n in count.items()}
    copy = F.explode(F.sequence(F.lit(1), F.when(F.col("label") == 1, copies[1]).otherwise(copies[0])))
    dealt = known.select("*", copy.alias("copy")).withColumn("group", F.pmod(F.xxhash64("doc_id") + F.col("copy"), F.lit(groups)))

    def paired(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        good = group["label"].to_numpy() == 1
        if good.all() or not good.any():
            return pa.table({"difference": pa.array([], pa.list_(pa.float32()))})
        return pa.table({"difference": as_lists(_differences(matrix(group["features"]), good)).cast(pa.list_(pa.float32()))})

    pairs = stored(dealt.groupBy("group").applyInArrow(paired, "difference array<float>"), "quality-pairs")

    def sums(weights: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((FEATURES, FEATURES + 1))
            for batch in batches:
                if batch.num_rows:
                    total += _sums(matrix(batch.column(0)), weights)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

        parts = pairs.mapInArrow(run, "sums binary").collect()  # 36 KB from each task
        return sum(np.frombuffer(part["sums"]) for part in parts).reshape(FEATURES, FEATURES + 1)

    weights = _newton(sums)
    place = lambda lists: [pa.array(np.rint(matrix(lists) @ weights / STEP).astype(np.int64))]
    places = add_columns(known.select("features"), "features", "place long", place).groupBy("place").count().toArrow()
    score, share = places["place"].to_numpy() * STEP, places["count"].to_numpy() / sum(count.values())
    return _model(weights, score, share, count[0] / sum(count.values()))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each whole text's quality, 0 to 1; null and empty texts score as texts without any feature."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, text_col, f"`{score_col}` double", lambda texts: [pa.array(shared.value.scores(texts))])
