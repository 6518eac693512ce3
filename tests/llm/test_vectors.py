"""Vector joins and searches against brute force."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from tripyard.llm.nearest_vectors import top_inner_products
from tripyard.llm.similar_vectors import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 32))
    rows = [(i, (centres[i % 60] + rng.normal(size=32) * (0.05, 0.3, 0.4)[i % 3]).astype(np.float32).tolist(), i % 2) for i in range(400)]
    rows += [(400 + k, rows[7][1], 1) for k in range(5)]
    return rows + [(500, None, 1), (501, [0.0] * 32, 1), (502, [float("nan")] * 32, 1), (503, rows[7][1], None), (504, [None] * 32, 1)]


def test_links_equal_brute_force(spark, rows):
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, SCHEMA), 0.93).collect()}
    good = [r for r in rows if r[0] < 500]
    ids, x, label = np.array([r[0] for r in good]), np.array([r[1] for r in good], float), np.array([r[2] for r in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    least = ids.copy()
    for _ in range(20):
        least = np.array([min(least[i], *least[linked[i]], least[i]) for i in range(len(ids))])
    assert [found[i].n_links for i in ids] == linked.sum(1).tolist()
    assert [found[i].component_id for i in ids] == least.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(500, 505)) and len(found) == len(rows)


def test_search_equals_brute_force(spark, rows):
    found = top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, most=7, scale=64)
    got = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {r[0]: np.floor(64 * np.array(r[1], float)).astype(int) for r in rows if r[0] not in (500, 502, 504)}
    for query in [i for i in whole if i % 20 == 0]:
        scores = sorted((-int(v @ whole[query]), i) for i, v in whole.items() if i != query)[:7]
        assert got[query] == [(i, -s) for s, i in scores]
