"""Aligning a panel-mean series with a baseline and ranking the deviations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.columns import abs_gap, exceeds


def align(baseline: DataFrame, means: DataFrame, on: str = "dt") -> DataFrame:
    """Inner equi-join of (dt, baseline_value) rows with (dt, panel_mean) rows.

    The baseline is not deduplicated: a date given twice yields two pairs.
    Both sides are per-date series, so their size is bounded by the number of
    months; adaptive execution turns the join into a broadcast once the
    aggregated side's runtime size is known to be small.
    """
    return baseline.join(means, on, "inner").select(on, "baseline_value", "panel_mean")


def deviations(paired: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Pairs whose absolute gap is strictly above the threshold, NaN gaps dropped."""
    gap = abs_gap("baseline_value", "panel_mean")
    return paired.withColumn("gap", gap).where(exceeds("gap", threshold))


def nonzero_pairs(df: DataFrame) -> DataFrame:
    """Rows where neither value is the 0.0 placeholder."""
    return df.where((F.col("baseline_value") != 0.0) & (F.col("panel_mean") != 0.0))


def largest(devs: DataFrame, exclude_zero: bool = True) -> DataFrame:
    """Zero or one row: the widest gap, ties to the later date, then the larger
    baseline value. Sort plus limit plans as a per-partition top-1
    (TakeOrderedAndProject), so no full sort and no single-key shuffle."""
    if exclude_zero:
        devs = nonzero_pairs(devs)
    return (devs.orderBy(F.col("gap").desc(), F.col("dt").desc(), F.col("baseline_value").desc())
            .limit(1)
            .select("dt", "baseline_value", "panel_mean"))


def deviation_counts(baseline: DataFrame, means: DataFrame, threshold: float = 5.0,
                     on: str = "dt") -> DataFrame:
    """One row: number of baseline rows beside the number of deviating pairs.

    Means are unique per date, so a left join keeps exactly one row per
    baseline row and both counts come out of a single aggregation.
    """
    joined = baseline.join(means, on, "left")
    gap = abs_gap("baseline_value", "panel_mean")
    return joined.agg(
        F.count(F.lit(1)).alias("baseline_rows"),
        F.count_if(F.coalesce(exceeds(gap, threshold), F.lit(False))).alias("deviations"),
    )
