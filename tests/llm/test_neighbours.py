"""Nearest vectors against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.llm import neighbours


def test_recall_and_exact_scores(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    rows = df.orderBy("vec_id").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    # Ties: copies of one vector, and vectors that take no part.
    extra = [(10_000 + i, [float(v) for v in x[0]]) for i in range(30)] + [
        (20_000, None), (20_020, [0.0] * 64), (20_040, [float("nan")] * 64), (20_060, [1.0]), (20_080, [None] * 64)]
    both = df.select("vec_id", "embedding").union(spark.createDataFrame(extra, "vec_id long, embedding array<float>"))
    found = neighbours.nearest(both, F.col("vec_id") % 20 == 0).collect()
    ids = np.concatenate([ids, np.arange(10_000, 10_030)])
    x = np.concatenate([x, np.repeat(x[:1], 30, axis=0)])
    hits = total = 0
    for query in ids[ids % 20 == 0]:
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        scores = x @ x[ids == query][0]
        order = [i for i in np.lexsort((ids, -np.round(scores, 12))) if ids[i] != query][:20]
        hits += len({r.vec_id for r in own} & set(ids[order].tolist()))
        total += 20
        for r in own:
            assert abs(r.score - scores[ids == r.vec_id][0]) < 1e-12
    assert hits / total >= 0.9
    assert {r.query_id for r in found} == set(ids[ids % 20 == 0].tolist())


def test_probing_finds_most_neighbours():
    draw = np.random.default_rng(8)
    x = draw.normal(size=(6000, 24))
    tables = neighbours.ProbeTables(x[:2000], np.arange(2000), float(np.linalg.norm(x, axis=1).max()), 20)
    seen = np.logical_or.reduce([tables.visits(t, x[:100], np.arange(100))[:, tables.buckets(t, x)] for t in range(neighbours.TABLES)])
    true = np.argsort(-(x[:100] @ x.T), axis=1)[:, :21]
    assert np.take_along_axis(seen, true, 1).mean() >= 0.9 and seen.mean() < 0.95


def skewed_vectors(kind):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(5000, 64))
    if kind == "copies":
        x[:1650], x[1650:2150], x[2150:2650] = x[0], x[1650], x[2150]
        return x[draw.permutation(len(x))]
    x[7] *= 50
    return x


@pytest.mark.parametrize("kind", ["copies", "one long vector"])
def test_recall_on_skewed_tables(spark, kind):
    x = skewed_vectors(kind)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id") % 50 == 0).toPandas().groupby("query_id")["score"]
    recall = []
    for query in range(0, len(x), 50):
        scores = x @ x[query]
        scores[query] = -np.inf
        own = found.get_group(query)
        assert len(own) == 20
        recall.append((own >= np.sort(scores)[-20] - 1e-9).mean())
    assert np.mean(recall) >= 0.9 and min(recall) >= 0.5


def test_blocks_of_queries_are_not_kept(spark, sf0001, monkeypatch):
    df = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    whole = neighbours.nearest(df, F.col("vec_id") % 20 == 0)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 10)
    blocks = neighbours.nearest(df, F.col("vec_id") % 20 == 0)
    assert "MapInArrow" not in blocks._jdf.queryExecution().toString()
    assert sorted(blocks.collect()) == sorted(whole.collect())


def test_few_or_no_vectors(spark):
    some = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    rows = neighbours.nearest(some, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in rows] == [(1, 2.0), (2, -1.0)]
    assert neighbours.nearest(some.where("false"), F.lit(True)).collect() == []
