"""Exact search against all inner products."""

from __future__ import annotations

import math
import random

import pytest

from flowlane.llm import maxscore
from flowlane.llm.queries import nearest_vectors


def expected(rows, queries, k):
    vectors = [(i, [math.floor(x * 1024) for x in v]) for i, v in rows
               if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, own in vectors:
        if q in queries:
            scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in vectors if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_a_whole_table(spark, small):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    found = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in nearest_vectors(spark, small).collect())
    assert found == expected(rows, {i for i, _ in rows if i % 100 == 0}, 10)


@pytest.mark.parametrize("shard", [8192, 20])
def test_ties_odd_vectors_and_several_shards(spark, monkeypatch, shard):
    monkeypatch.setattr(maxscore, "SHARD_VECTORS", shard)
    monkeypatch.setattr(maxscore, "BLOCK_QUERIES", 7)
    rng = random.Random(shard)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(6)]) for i in range(150)]
    rows += [(900, None), (901, [None] * 6), (902, [math.nan] * 6), (903, [math.inf] * 6), (904, [0.0] * 6)]
    df = maxscore.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = maxscore.top_k(df, df.where("id % 3 = 0"), 10)
    assert sorted(map(tuple, found.collect())) == expected(rows, {i for i, _ in rows if i % 3 == 0}, 10)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    three = maxscore.integer_vectors(spark.createDataFrame([(i, [1.0, i / 4]) for i in range(3)], schema))
    assert maxscore.top_k(three, three).count() == 6
    none = maxscore.integer_vectors(spark.createDataFrame([], schema))
    assert maxscore.top_k(none, none).count() == 0


def test_queries_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(maxscore, "SHARD_VECTORS", 20)
    df = maxscore.integer_vectors(spark.createDataFrame(
        [(i, [i / 8, 1.0]) for i in range(200)], "vec_id long, embedding array<float>"))
    found = maxscore.top_k(df, df.where("id % 3 = 0"), 10)
    assert len(found.collect()) == 670
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
