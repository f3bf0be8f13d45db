"""The deviation analysis: which month's all-country mean differs most from the
global land series.

The panel mean per month is aligned with the baseline on the month, pairs with
an absolute gap strictly above a threshold are deviations, and the widest
deviation between two non-zero values is the answer. Variants run the same
plan on current data only (latest load per key), on the city panel, or with
missing readings skipped instead of read as zero.

Each job is a function ``(spark, data_dir) -> DataFrame``; the ``*_SQL``
constants state the same results in SQL over the tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators import compare, series
from isotherm.operators.latest import latest_per_key
from isotherm.sources import tables

THRESHOLD = 5.0


def largest_deviation_of(panel: DataFrame, baseline: DataFrame, threshold: float = THRESHOLD,
                         missing: str = "zero", measure: str = "avg_temp") -> DataFrame:
    """Zero or one row (dt, baseline_value, panel_mean) for any panel and baseline.

    Under ``missing="zero"`` pairs holding a 0.0 are excluded only from the
    final choice (they still count as deviations); under ``"skip"`` zeros are
    real values and may win.
    """
    means = series.panel_means(panel, measure=measure, missing=missing)
    base = series.baseline_values(baseline, missing=missing)
    devs = compare.deviations(compare.align(base, means), threshold)
    return compare.largest(devs, exclude_zero=(missing == "zero"))


def largest_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month whose all-country mean differs most from the global land mean."""
    return largest_deviation_of(tables.country_temps(spark, data_dir),
                                tables.global_temps(spark, data_dir))


def largest_deviation_skip_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same question with missing readings left out instead of read as zero."""
    return largest_deviation_of(tables.country_temps(spark, data_dir),
                                tables.global_temps(spark, data_dir), missing="skip")


def largest_deviation_city_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deviation analysis with the city panel in place of the country panel."""
    return largest_deviation_of(tables.city_temps(spark, data_dir),
                                tables.global_temps(spark, data_dir))


def current_panel(panel: DataFrame) -> DataFrame:
    """Latest loaded version of each (country, dt), ties to the larger reading."""
    return latest_per_key(panel, ["country", "dt"], ["loaded_at", "avg_temp"],
                          ["avg_temp", "loaded_at"])


def current_baseline(baseline: DataFrame) -> DataFrame:
    """Latest loaded version of each baseline month, ties to the larger land mean."""
    cols = [c for c in baseline.columns if c != "dt"]
    return latest_per_key(baseline, "dt", ["loaded_at", "land_avg_temp"], cols)


def largest_deviation_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deviation answer after reducing both inputs to their current versions."""
    panel = current_panel(tables.country_temps(spark, data_dir))
    baseline = current_baseline(tables.global_temps(spark, data_dir))
    return largest_deviation_of(panel, baseline)


def revision_impact_on_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month present in both the panel and the global series: the
    all-country mean from the first-loaded versions (earliest load, ties to
    the smaller reading) and from the current versions (latest load, ties to
    the larger reading), empty readings as zero; the change between them,
    averaged per country-month so unrevised months change by exactly zero;
    and each mean's gap to the current global land value (empty as zero).
    Shows how much later revisions move the deviation analysis.

    Both versions of every country-month come out of one keyed aggregation
    (a struct minimum and maximum), so no join of the panel with itself.
    """
    panel = tables.country_temps(spark, data_dir)
    versions = panel.groupBy("country", "dt").agg(
        F.min(F.struct("loaded_at", "avg_temp")).alias("first"),
        F.max(F.struct("loaded_at", "avg_temp")).alias("current"))
    f = F.coalesce(F.col("first.avg_temp"), F.lit(0.0))
    c = F.coalesce(F.col("current.avg_temp"), F.lit(0.0))
    means = versions.groupBy("dt").agg(
        F.avg(f).alias("first_mean"), F.avg(c).alias("current_mean"), F.avg(c - f).alias("mean_change"))
    base = series.baseline_values(current_baseline(tables.global_temps(spark, data_dir)))
    return base.join(means, "dt").select(
        "dt", "baseline_value", "first_mean", "current_mean", "mean_change",
        F.abs(F.col("baseline_value") - F.col("first_mean")).alias("first_gap"),
        F.abs(F.col("baseline_value") - F.col("current_mean")).alias("current_gap"))


REVISION_IMPACT_ON_DEVIATION_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country, dt
             ORDER BY loaded_at, avg_temp NULLS FIRST) AS rn FROM country_temps) WHERE rn = 1),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country, dt
             ORDER BY loaded_at DESC, avg_temp DESC NULLS LAST) AS rn FROM country_temps) WHERE rn = 1),
g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dt
             ORDER BY loaded_at DESC, land_avg_temp DESC NULLS LAST) AS rn FROM global_temps) WHERE rn = 1),
m AS (SELECT f.dt, avg(coalesce(f.avg_temp, 0.0)) AS first_mean, avg(coalesce(c.avg_temp, 0.0)) AS current_mean,
             avg(coalesce(c.avg_temp, 0.0) - coalesce(f.avg_temp, 0.0)) AS mean_change
      FROM f JOIN c ON f.country = c.country AND f.dt = c.dt GROUP BY f.dt)
SELECT g.dt, coalesce(g.land_avg_temp, 0.0) AS baseline_value, first_mean, current_mean, mean_change,
       abs(coalesce(g.land_avg_temp, 0.0) - first_mean) AS first_gap,
       abs(coalesce(g.land_avg_temp, 0.0) - current_mean) AS current_gap
FROM g JOIN m ON g.dt = m.dt
"""


def deviation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month where the global value and the all-country mean differ by
    more than the threshold, zeros kept, in date order."""
    means = series.panel_means(tables.country_temps(spark, data_dir))
    base = series.baseline_values(tables.global_temps(spark, data_dir))
    devs = compare.deviations(compare.align(base, means), THRESHOLD)
    return devs.select("dt", "baseline_value", "panel_mean", "gap").orderBy("dt")


def deviation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline row count beside the number of deviating pairs (zeros counted)."""
    means = series.panel_means(tables.country_temps(spark, data_dir))
    base = series.baseline_values(tables.global_temps(spark, data_dir))
    return compare.deviation_counts(base, means, THRESHOLD)


def panel_mean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean per month over all countries, empty readings as zero, by date."""
    return series.panel_means(tables.country_temps(spark, data_dir)).orderBy("dt")


def baseline_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global land mean as a dated series, one row per input row, by date."""
    return series.baseline_values(tables.global_temps(spark, data_dir)).orderBy("dt")


def sum_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mergeable (total, n) state per month behind every panel mean."""
    panel = tables.country_temps(spark, data_dir).select("dt", "avg_temp")
    return series.sum_count_by(panel, "dt")


PANEL_MEANS_SQL = """
SELECT dt, avg(coalesce(avg_temp, 0.0)) AS panel_mean FROM country_temps GROUP BY dt
"""

DEVIATIONS_SQL = f"""
WITH means AS ({PANEL_MEANS_SQL}),
base AS (SELECT dt, coalesce(land_avg_temp, 0.0) AS baseline_value FROM global_temps)
SELECT b.dt, b.baseline_value, m.panel_mean, abs(b.baseline_value - m.panel_mean) AS gap
FROM base b JOIN means m ON b.dt = m.dt
WHERE abs(b.baseline_value - m.panel_mean) > 5 AND NOT isnan(abs(b.baseline_value - m.panel_mean))
"""

LARGEST_DEVIATION_SQL = f"""
SELECT dt, baseline_value, panel_mean FROM ({DEVIATIONS_SQL}) d
WHERE baseline_value <> 0 AND panel_mean <> 0
ORDER BY gap DESC, dt DESC, baseline_value DESC LIMIT 1
"""

LARGEST_DEVIATION_SKIP_MISSING_SQL = """
WITH means AS (
  SELECT dt, avg(avg_temp) AS panel_mean FROM country_temps GROUP BY dt HAVING count(avg_temp) > 0
), base AS (
  SELECT dt, land_avg_temp AS baseline_value FROM global_temps WHERE land_avg_temp IS NOT NULL
), d AS (
  SELECT b.dt, baseline_value, panel_mean, abs(baseline_value - panel_mean) AS gap
  FROM base b JOIN means m ON b.dt = m.dt
)
SELECT dt, baseline_value, panel_mean FROM d WHERE gap > 5 AND NOT isnan(gap)
ORDER BY gap DESC, dt DESC, baseline_value DESC LIMIT 1
"""

LARGEST_DEVIATION_CITY_PANEL_SQL = LARGEST_DEVIATION_SQL.replace(
    "FROM country_temps GROUP BY dt", "FROM city_temps GROUP BY dt")

LARGEST_DEVIATION_CURRENT_SQL = """
WITH panel AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY country, dt
      ORDER BY loaded_at DESC, avg_temp DESC NULLS LAST) AS rn FROM country_temps) WHERE rn = 1
), baseline AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dt
      ORDER BY loaded_at DESC, land_avg_temp DESC NULLS LAST) AS rn FROM global_temps) WHERE rn = 1
), means AS (
  SELECT dt, avg(coalesce(avg_temp, 0.0)) AS panel_mean FROM panel GROUP BY dt
), d AS (
  SELECT b.dt, coalesce(b.land_avg_temp, 0.0) AS baseline_value, m.panel_mean,
         abs(coalesce(b.land_avg_temp, 0.0) - m.panel_mean) AS gap
  FROM baseline b JOIN means m ON b.dt = m.dt
)
SELECT dt, baseline_value, panel_mean FROM d
WHERE gap > 5 AND NOT isnan(gap) AND baseline_value <> 0 AND panel_mean <> 0
ORDER BY gap DESC, dt DESC, baseline_value DESC LIMIT 1
"""

DEVIATION_REPORT_SQL = DEVIATIONS_SQL + " ORDER BY dt"

DEVIATION_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM global_temps) AS baseline_rows,
       (SELECT count(*) FROM ({DEVIATIONS_SQL}) d) AS deviations
"""

PANEL_MEAN_SERIES_SQL = PANEL_MEANS_SQL + " ORDER BY dt"

BASELINE_SERIES_SQL = """
SELECT dt, coalesce(land_avg_temp, 0.0) AS baseline_value FROM global_temps ORDER BY dt
"""

SUM_COUNT_BY_KEY_SQL = """
SELECT dt, sum(coalesce(avg_temp, 0.0)) AS total, count(*) AS n FROM country_temps GROUP BY dt
"""


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of readings per month over all countries, empty readings as zero."""
    panel = tables.country_temps(spark, data_dir).select("dt", "avg_temp")
    return series.sum_by(panel, "dt")


SUM_BY_KEY_SQL = """
SELECT dt, sum(coalesce(avg_temp, 0.0)) AS total FROM country_temps GROUP BY dt
"""


def join_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every baseline row paired with the panel mean of its month (inner
    join; repeated baseline months give repeated pairs)."""
    means = series.panel_means(tables.country_temps(spark, data_dir))
    base = series.baseline_values(tables.global_temps(spark, data_dir))
    return compare.align(base, means)


JOIN_SERIES_SQL = """
WITH means AS (SELECT dt, avg(coalesce(avg_temp, 0.0)) AS panel_mean FROM country_temps GROUP BY dt)
SELECT g.dt, coalesce(g.land_avg_temp, 0.0) AS baseline_value, m.panel_mean
FROM global_temps g JOIN means m ON g.dt = m.dt
"""
