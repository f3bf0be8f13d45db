"""Turning a panel (entity x date x measure) into a dated series.

Two policies decide what an empty reading means:

* ``"zero"`` - an empty reading is 0.0 and counts in the denominator. This is
  the historical behaviour of the deviation analysis and the default.
* ``"skip"`` - empty readings are left out; a date with no reading has no mean.

A NaN reading makes the mean of its date NaN under both policies.
All aggregations are plain ``groupBy().agg()`` so Spark combines partial
sums map-side before the shuffle; a hot date costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.columns import zero_if_null

MISSING_POLICIES = ("zero", "skip")


def _check_policy(missing: str) -> None:
    if missing not in MISSING_POLICIES:
        raise ValueError(f"missing must be one of {MISSING_POLICIES}, got {missing!r}")


def sum_by(df: DataFrame, keys, measure: str = "avg_temp", name: str = "total") -> DataFrame:
    """Sum of the measure per key, empty readings as 0.0."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.sum(zero_if_null(measure)).alias(name))


def sum_count_by(df: DataFrame, keys, measure: str = "avg_temp") -> DataFrame:
    """Mergeable (total, n) state per key: total of readings with NULL as 0.0,
    n = number of rows. States of any split of the rows add up to the state of
    the whole; total / n is the mean under the ``"zero"`` policy."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(
        F.sum(zero_if_null(measure)).alias("total"),
        F.count(F.lit(1)).alias("n"),
    )


def merge_sum_count(states: DataFrame, keys) -> DataFrame:
    """Add up partial (total, n) states per key."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return states.groupBy(*keys).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def mean_by(df: DataFrame, keys, measure: str = "avg_temp", missing: str = "zero",
            name: str = "panel_mean") -> DataFrame:
    """Mean of the measure per key under a missing-value policy."""
    _check_policy(missing)
    keys = [keys] if isinstance(keys, str) else list(keys)
    value = zero_if_null(measure) if missing == "zero" else F.col(measure)
    out = df.groupBy(*keys).agg(F.avg(value).alias(name))
    if missing == "skip":
        out = out.where(F.col(name).isNotNull())
    return out


def panel_means(panel: DataFrame, measure: str = "avg_temp", missing: str = "zero",
                key: str = "dt") -> DataFrame:
    """One mean per date over every row of the panel (all entities, repeats and
    revisions counting)."""
    return mean_by(panel.select(key, measure), key, measure, missing)


def baseline_values(baseline: DataFrame, measure: str = "land_avg_temp", missing: str = "zero",
                    key: str = "dt") -> DataFrame:
    """The baseline as (dt, baseline_value), one row per input row, no merging.
    Under ``"zero"`` an empty value is 0.0; under ``"skip"`` such rows drop out."""
    _check_policy(missing)
    if missing == "zero":
        return baseline.select(key, zero_if_null(measure).alias("baseline_value"))
    return baseline.where(F.col(measure).isNotNull()).select(
        key, F.col(measure).alias("baseline_value"))
