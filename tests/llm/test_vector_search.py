"""Top-k search against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tiffin.llm.vector_search import nearest

KIND = "vec_id long, embedding array<double>, score int, name int"


@pytest.mark.parametrize("scale", [256.0, 3.0, 1e6])
def test_equals_scoring_every_pair(spark, scale):
    rng = np.random.default_rng(8)
    rows = [(i, (rng.normal(size=12) * 10.0 ** int(rng.integers(-1, 2))).tolist(), 0, 0) for i in range(400)]
    rows += [(400 + i, rows[i][1], 0, 0) for i in range(30)] + [(900, [0.0] * 12, 0, 0)]
    odd = [(901, None, 0, 0), (902, [], 0, 0), (903, [math.nan] * 12, 0, 0), (904, [math.inf] + [0.0] * 11, 0, 0), (905, [None] * 12, 0, 0), (None, [1.0] * 12, 0, 0), (907, [1.0], 0, 0), (908, [2.0], 0, 0)]
    table = spark.createDataFrame(rows + odd, KIND).repartition(5)
    got: dict = {}
    for r in nearest(table, table.where("vec_id % 3 = 0 or vec_id = 907"), scale=scale, block=50).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: [math.floor(scale * x) for x in v] for i, v, *_ in rows}
    want = {
        q: sorted(((i, sum(a * b for a, b in zip(v, whole[q]))) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:5]
        for q in whole
        if q % 3 == 0
    }
    want[907] = [(908, math.floor(scale * 2) * math.floor(scale))]
    assert got == want


def test_empty_table(spark):
    empty = spark.createDataFrame([], KIND)
    assert nearest(empty, empty).collect() == []
