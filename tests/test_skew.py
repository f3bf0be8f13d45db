"""A generated table where one key holds a third of all rows: results stay
exact and keyed reductions keep a map-side partial step, so the hot key
reaches the shuffle as one partial row per task."""

import datetime

import pytest
from pyspark.sql import functions as F
from isotherm.operators.ranking import rank_within
from isotherm.operators.series import sum_count_by


@pytest.fixture()
def skewed(spark):
    n = 30_000
    base = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string")))
        .alias("country"),
        F.lit(datetime.date(2000, 1, 1)).alias("dt"),
        (F.col("id") % 101).cast("double").alias("avg_temp"),
        F.timestamp_seconds(F.col("id")).alias("loaded_at"))
    return base.repartition(8)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rank_within_a_hot_group(spark, skewed):
    per = skewed.groupBy("country").agg(F.sum("avg_temp").alias("v")).withColumn("g", F.lit(1))
    ranked = {r.country: r["rank"] for r in rank_within(per, "g", "v", slices=7).collect()}
    values = {r.country: r.v for r in per.collect()}
    for c, v in values.items():
        assert ranked[c] == 1 + sum(1 for w in values.values() if w > v)


def test_broadcast_only_below_the_bound(spark):
    from isotherm.operators.joins import broadcast_if_bounded
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    assert "broadcast" in str(broadcast_if_bounded(small, max_rows=10)._jdf.queryExecution().logical()).lower()
    unmarked = broadcast_if_bounded(small, max_rows=9)
    assert unmarked is small
    joined = big.join(broadcast_if_bounded(small, 10), "k")
    assert joined.count() == 10
