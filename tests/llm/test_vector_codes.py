"""Vector codes and hard negatives against brute force."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from tripyard.llm.balls import assign, grow
from tripyard.llm.hard_negatives import hard_negatives
from tripyard.llm.vector_codes import compress, restore

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 32))
    rows = [(i, (centres[i % 12] / 4 + rng.normal(size=32) * 0.1).astype(np.float32).tolist(), i % 5, "x") for i in range(700)]
    rows += [(700 + k, rows[7][1], k % 2, "x") for k in range(40)]
    odd = [None, [], [None] * 32, [float("nan")] * 32, [float("inf")] * 32]
    return rows + [(800 + i, v, 1, "x") for i, v in enumerate(odd)] + [(900, rows[3][1], None, "x")]


def whole(rows, scale=256):
    good = [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all()]
    return good, np.floor(scale * np.array([r[1] for r in good], float)).astype(int)


@pytest.mark.parametrize("n,spread", [(1, 9), (500, 2), (500, 60)])
def test_trees_assign_as_brute_force_does(n, spread):
    rng = np.random.default_rng(n + spread)
    points = np.floor(rng.normal(size=(n, 3)) * spread).astype(np.int64)
    centres = points[rng.integers(0, n, 20)]  # repeated centres among them
    tree = grow(points)
    owner, sums, counts = assign(tree, centres)
    want = ((points[:, None] - centres) ** 2).sum(-1).argmin(1)
    assert (want[tree.order] == owner).all() and (np.bincount(want, minlength=20) == counts).all()
    assert all((points[want == i].sum(0) == sums[i]).all() for i in range(20))


def test_codes_equal_brute_force(spark, rows):
    coded, books = compress(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=8, entries=20, rounds=2)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    good, x = whole(rows)
    codes, error = [], 0
    for part in range(8):
        mine = x[:, part * 4 : part * 4 + 4]
        book = mine[:20].copy()
        nearest = lambda: ((mine[:, None] - book) ** 2).sum(-1).argmin(1)
        for _ in range(2):
            at = nearest()
            for entry in set(at.tolist()):
                book[entry] = mine[at == entry].sum(0) // (at == entry).sum()
        assert (book == books[part]).all()
        codes.append(nearest())
        error = error + ((mine - book[codes[-1]]) ** 2).sum(1)
    found = {r.vec_id: (list(r.code), r.error) for r in coded.collect()}
    assert found == {r[0]: (list(c), e) for r, c, e in zip(good, zip(*codes), error)}
    back = {r.vec_id: np.array(r.embedding) for r in restore(coded, books).collect()}
    assert all(((256 * back[r[0]] - 0.5 - v) ** 2).sum().round() == e for r, v, e in zip(good, x, error))


def test_no_vectors_give_no_codes(spark):
    coded, _ = compress(spark.createDataFrame([(1, None, 1, "x")], SCHEMA), parts=4)
    assert coded.collect() == []


def negatives(rows, every, positives, most):
    good, x = whole([r for r in rows if r[2] is not None])
    ids, labels = np.array([r[0] for r in good]), np.array([r[2] for r in good])
    for anchor in np.flatnonzero(ids % every == 0):
        scores = x @ x[anchor]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[anchor] and i != anchor][:positives]:
            inside = [i for i in order if labels[i] != labels[anchor] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            for rank, i in enumerate(inside[:most]):
                yield ids[anchor], ids[p], rank + 1, ids[i], scores[p], scores[i]


def test_hard_negatives_equal_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr("tripyard.llm.hard_negatives.ROWS", 150)
    monkeypatch.setattr("tripyard.llm.hard_negatives.ANCHORS", 7)
    doubled = rows + rows[:30]  # repeated rows count once
    found = hard_negatives(spark.createDataFrame(doubled, SCHEMA), F.col("vec_id") % 20 == 0, positives=4, negatives=6)
    got = [tuple(r) for r in found.collect()]
    assert len(got) > 500 and sorted(got) == sorted(tuple(map(int, r)) for r in negatives(rows, 20, 4, 6))


def test_no_anchors_give_no_negatives(spark, rows):
    some = spark.createDataFrame(rows, SCHEMA)
    for table, anchors in ((some, F.col("vec_id") < 0), (some.where("false"), F.lit(True)), (some.where("vec_id = 3"), F.lit(True))):
        assert hard_negatives(table, anchors).collect() == []
