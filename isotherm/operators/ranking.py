"""Ranking within groups without gathering a group into one task.

``rank() OVER (PARTITION BY g ORDER BY v DESC)`` sends every row of a group
to one task. ``rank_within`` instead range-partitions the rows by (g, v
descending) across many tasks, ranks each task's slice locally, and adds the
number of the group's rows held by earlier slices. Range partitioning sends
equal (g, v) keys to the same slice, so ties never straddle slices and the
result equals the windowed rank exactly.

The sliced rows are checkpointed once (into ``spark.checkpoint.dir``)
before they are read twice, for the local ranks and for the slice sizes:
range bounds come from sampling, so recomputing the slicing could assign
rows differently the second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.session import ensure_checkpoint_dir


def rank_within(df: DataFrame, group: str, value: str, name: str = "rank",
                slices: int | None = None) -> DataFrame:
    """Add ``name`` = 1 + number of rows in the same group with a strictly
    larger ``value`` (ties share a rank). ``value`` must not be NULL or NaN."""
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(df.sparkSession)
    sliced = df.repartitionByRange(n, F.col(group), F.col(value).desc()).withColumn(
        "_slice", F.spark_partition_id()).checkpoint()
    local = sliced.withColumn(
        "_local", F.rank().over(Window.partitionBy(group, "_slice").orderBy(F.col(value).desc())))
    sizes = sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One offset row per (group, slice): at most groups x slices rows.
    ranked = local.join(offsets, [group, "_slice"])
    return ranked.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")).drop(
        "_slice", "_local", "_offset")
