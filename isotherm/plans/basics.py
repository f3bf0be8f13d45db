"""Everyday operations on the country panel and its per-month mean series:
counts, repeated records, previews, samples, labels and user functions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.columns import prefix_label as prefix_label_col
from isotherm.functions.columns import zero_if_null
from isotherm.operators import custom, series
from isotherm.operators import tables as ops
from isotherm.sources import tables

RECORD = ["dt", "avg_temp", "avg_temp_uncertainty", "country"]
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.country_temps(spark, data_dir)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the panel and months of its mean series, in one pass."""
    panel = _panel(spark, data_dir)
    return panel.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("dt").alias("months"))


COUNT_ROWS_SQL = "SELECT count(*) AS rows, count(DISTINCT dt) AS months FROM country_temps"


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per month, missing readings included."""
    return ops.count_by(_panel(spark, data_dir).select("dt"), "dt")


COUNT_BY_KEY_SQL = "SELECT dt, count(*) AS n FROM country_temps GROUP BY dt"


def count_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each whole record (loaded_at ignored)."""
    return ops.value_counts(_panel(spark, data_dir).select(*RECORD))


COUNT_BY_VALUE_SQL = """
SELECT dt, avg_temp, avg_temp_uncertainty, country, count(*) AS n FROM country_temps GROUP BY ALL
"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct record once (loaded_at ignored)."""
    return ops.distinct_records(_panel(spark, data_dir), RECORD)


DISTINCT_ROWS_SQL = "SELECT DISTINCT dt, avg_temp, avg_temp_uncertainty, country FROM country_temps"


def _mean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.panel_means(_panel(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n months of the panel mean series, in date order."""
    return ops.preview(_mean_series(spark, data_dir), n, "dt")


PREVIEW_ROWS_SQL = """
SELECT dt, avg(coalesce(avg_temp, 0.0)) AS panel_mean FROM country_temps
GROUP BY dt ORDER BY dt LIMIT 10
"""


def sample_bernoulli(spark: SparkSession, data_dir: str) -> DataFrame:
    """About a tenth of the mean series, each month kept independently
    (seed 42); the draw is a hash of the seed and the month, so it is the
    same on any layout."""
    return ops.bernoulli_sample(_mean_series(spark, data_dir), SAMPLE_FRACTION, SAMPLE_SEED, ["dt"])


def sample_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """About a tenth of the mean series with replacement (seed 42): each month
    appears a Poisson-distributed number of times with mean 0.1."""
    return ops.poisson_sample(_mean_series(spark, data_dir), SAMPLE_FRACTION, SAMPLE_SEED, ["dt"])


def _draw_sql(seed: int, key: str) -> str:
    return f"CAST(('0x' || substr(md5('{seed}|' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0"


SAMPLE_BERNOULLI_SQL = f"""
WITH s AS (SELECT dt, avg(coalesce(avg_temp, 0.0)) AS panel_mean FROM country_temps GROUP BY dt)
SELECT dt, panel_mean FROM s WHERE {_draw_sql(SAMPLE_SEED, 'dt')} < {SAMPLE_FRACTION!r}
"""


def _copies_sql(seed: int, key: str, fraction: float) -> str:
    steps = ops.poisson_cdf(fraction)
    cases = " ".join(f"WHEN u < {c!r} THEN {k}" for k, c in enumerate(steps))
    return f"CASE {cases} ELSE {len(steps)} END"


SAMPLE_WITH_REPLACEMENT_SQL = f"""
WITH s AS (SELECT dt, avg(coalesce(avg_temp, 0.0)) AS panel_mean FROM country_temps GROUP BY dt),
d AS (SELECT dt, panel_mean, {_draw_sql(SAMPLE_SEED, 'dt')} AS u FROM s),
c AS (SELECT dt, panel_mean, {_copies_sql(SAMPLE_SEED, 'dt', SAMPLE_FRACTION)} AS copies FROM d)
SELECT dt, panel_mean FROM c, range(c.copies) r
"""


def sample_size_bound(n: int, fraction: float = SAMPLE_FRACTION, replacement: bool = False) -> float:
    """Allowed distance of a sample size from fraction * n (four standard deviations plus one)."""
    var = fraction * n if replacement else fraction * (1 - fraction) * n
    return 4 * math.sqrt(var) + 1


def prefix_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row's month labelled with a fixed prefix."""
    return _panel(spark, data_dir).select(prefix_label_col("dt").alias("label"))


PREFIX_LABEL_SQL = "SELECT 'Datas: ' || strftime(dt, '%Y-%m-%d') AS label FROM country_temps"


def keep_deviating_pair(row: dict, threshold: float = 5.0):
    """The deviation rule as a user function: keep the pair when its absolute
    gap exceeds the threshold, else reject it (a NaN gap is rejected)."""
    gap = abs(row["baseline_value"] - row["panel_mean"])
    if gap > threshold:
        return (row["dt"], row["baseline_value"], row["panel_mean"])
    return None


def apply_row_function(spark: SparkSession, data_dir: str, f=keep_deviating_pair) -> DataFrame:
    """A user function applied to every (baseline row, panel mean) pair; rows
    it rejects are dropped, the others are output as returned."""
    means = series.panel_means(_panel(spark, data_dir))
    base = series.baseline_values(tables.global_temps(spark, data_dir))
    pairs = base.join(means, "dt").select("dt", "baseline_value", "panel_mean")
    return custom.apply_rows(pairs, f, "dt date, baseline_value double, panel_mean double")


APPLY_ROW_FUNCTION_SQL = """
WITH means AS (SELECT dt, avg(coalesce(avg_temp, 0.0)) AS panel_mean FROM country_temps GROUP BY dt)
SELECT g.dt, coalesce(g.land_avg_temp, 0.0) AS baseline_value, m.panel_mean
FROM global_temps g JOIN means m ON g.dt = m.dt
WHERE abs(coalesce(g.land_avg_temp, 0.0) - m.panel_mean) > 5
  AND NOT isnan(abs(coalesce(g.land_avg_temp, 0.0) - m.panel_mean))
"""


def add_pairs(a: tuple, b: tuple) -> tuple:
    """Element-wise sum of (total, count) pairs."""
    return (a[0] + b[0], a[1] + b[1])


def reduce_by_key_function(spark: SparkSession, data_dir: str, f=add_pairs) -> DataFrame:
    """A user's associative, commutative function folded over each country's
    (reading, 1) pairs, empty readings as 0.0."""
    values = _panel(spark, data_dir).select(
        "country", zero_if_null("avg_temp").alias("total"), F.lit(1).cast("long").alias("n"))
    return custom.reduce_by_key(values, ["country"], ["total", "n"], f,
                                "country string, total double, n long")


REDUCE_BY_KEY_FUNCTION_SQL = """
SELECT country, sum(coalesce(avg_temp, 0.0)) AS total, count(*) AS n FROM country_temps GROUP BY country
"""
