"""Top-k search against brute force on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from canopy.llm import nearest


@pytest.mark.parametrize("block", [4096, 2])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", block)
    rng = np.random.default_rng(1)
    table = rng.normal(size=(300, 6)).astype(np.float32)
    table[100:160] = table[7]  # many ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(table)]
    odd = [(1000, None), (1050, [None] * 6), (1100, [float("nan")] * 6), (1101, [float("inf")] * 6), (None, rows[0][1]), rows[3]]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, score int").repartition(3)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest.top_k(spark, df, F.col("vec_id") % 50 == 0).collect()}
    whole = np.floor(256 * table.astype(float)).astype(int)
    want = {}
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, k + 1): (i, scores[i]) for k, i in enumerate(order)}
    assert got == want
    assert nearest.top_k(spark, df.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    assert nearest.top_k(spark, df.where("vec_id < 3"), F.col("vec_id") % 50 == 0).count() == 2


def test_copies_of_a_neighbour_take_one_place(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [9.0, 0.0])] * 6 + [(i, [9.0 - i, 1.0]) for i in range(2, 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    got = nearest.top_k(spark, df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in got] == [(i, i) for i in range(1, 6)]
