"""Data-quality and versioning jobs for the panels: coverage, missing months,
conflicting and revised readings, and keeping the current version per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.columns import is_usable
from isotherm.operators import climate
from isotherm.operators.latest import latest_per_key
from isotherm.session import scratch_path
from isotherm.sources import sinks, tables

PANEL_KEY = ["country", "dt"]
# Version order of a panel row: latest load, then larger reading, then larger uncertainty.
PANEL_VERSION_ORDER = ["loaded_at", "avg_temp", "avg_temp_uncertainty"]


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.country_temps(spark, data_dir)


def coverage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, completeness and missing readings of each country's series.
    Rows are first reduced per (country, dt), so distinct months need no
    separate distinct aggregation."""
    per_month = _panel(spark, data_dir).groupBy("country", "dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~is_usable("avg_temp")).alias("missing"))
    out = per_month.groupBy("country").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("months"),
        F.sum("missing").alias("missing_readings"))
    span = (F.year("last_dt") * 12 + F.month("last_dt")) - (F.year("first_dt") * 12 + F.month("first_dt")) + 1
    return out.select("country", "first_dt", "last_dt", "rows", "months",
                      span.cast("long").alias("span_months"), "missing_readings")


COVERAGE_BY_COUNTRY_SQL = """
SELECT country, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS rows, count(DISTINCT dt) AS months,
       (year(max(dt)) * 12 + month(max(dt))) - (year(min(dt)) * 12 + month(min(dt))) + 1 AS span_months,
       count(*) FILTER (WHERE avg_temp IS NULL OR isnan(avg_temp)) AS missing_readings
FROM country_temps GROUP BY country
"""


def missing_months_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months absent from each country's series between its first and last
    month. Only gaps are expanded: each present month looks at the next one."""
    present = _panel(spark, data_dir).select("country", "dt").distinct()
    gaps = climate.month_gaps(present)
    return gaps.select("country", F.explode(
        climate.months_between_exclusive("prev_dt", "next_dt")).alias("dt"))


MISSING_MONTHS_BY_COUNTRY_SQL = """
WITH b AS (SELECT country, min(dt) AS lo, max(dt) AS hi FROM country_temps GROUP BY country),
a AS (SELECT country, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS dt FROM b)
SELECT country, dt FROM a
WHERE NOT EXISTS (SELECT 1 FROM country_temps c WHERE c.country = a.country AND c.dt = a.dt)
"""


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-months reported with two or more different usable readings.
    Readings are deduplicated per value first, then counted per key."""
    per_value = _panel(spark, data_dir).groupBy("country", "dt", "avg_temp").agg(
        F.count(F.lit(1)).alias("rows"))
    usable = is_usable("avg_temp")
    out = per_value.groupBy("country", "dt").agg(
        F.sum("rows").alias("n_rows"),
        F.count_if(usable).alias("n_values"),
        F.min(F.when(usable, F.col("avg_temp"))).alias("min_temp"),
        F.max(F.when(usable, F.col("avg_temp"))).alias("max_temp"))
    return out.where(F.col("n_values") >= 2)


CONFLICTING_READINGS_SQL = """
SELECT country, dt, count(*) AS n_rows,
       count(DISTINCT avg_temp) FILTER (WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp)) AS n_values,
       min(avg_temp) FILTER (WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp)) AS min_temp,
       max(avg_temp) FILTER (WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp)) AS max_temp
FROM country_temps GROUP BY country, dt
HAVING count(DISTINCT avg_temp) FILTER (WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp)) >= 2
"""


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each country-month loaded more than once, in load
    order (then reading ascending, NULL first, NaN last)."""
    panel = _panel(spark, data_dir)
    out = panel.groupBy("country", "dt").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct("loaded_at", "avg_temp"))).alias("versions"))
    return out.where(F.col("n") >= 2).select("country", "dt", "versions")


REVISION_HISTORY_SQL = """
SELECT country, dt,
       list({'loaded_at': loaded_at, 'avg_temp': avg_temp} ORDER BY loaded_at, avg_temp NULLS FIRST) AS versions
FROM country_temps GROUP BY country, dt HAVING count(*) >= 2
"""


def latest_panel(panel: DataFrame) -> DataFrame:
    """One current row per (country, dt): latest load, then larger reading
    (NULL lowest, NaN highest), then larger uncertainty (NULL lowest)."""
    return latest_per_key(panel, PANEL_KEY, PANEL_VERSION_ORDER,
                          ["avg_temp", "avg_temp_uncertainty", "loaded_at"])


def latest_reading_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the country panel into a keyed table of current readings and
    return the stored table. The merge keeps a maximum under a total order,
    so any batching or replay of the input yields the same table."""
    path = table_path or scratch_path(spark, "current_readings")
    stored = sinks.merge_into_table(
        spark, path, _panel(spark, data_dir).select(
            "dt", "avg_temp", "avg_temp_uncertainty", "country", "loaded_at"),
        lambda both: latest_panel(both))
    return stored.select("dt", "avg_temp", "avg_temp_uncertainty", "country", "loaded_at")


LATEST_READING_UPSERT_SQL = """
SELECT dt, avg_temp, avg_temp_uncertainty, country, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY country, dt
    ORDER BY loaded_at DESC, avg_temp DESC NULLS LAST, avg_temp_uncertainty DESC NULLS LAST) AS rn
  FROM country_temps) WHERE rn = 1
"""


def global_baseline_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per month of the global series, latest load winning,
    ties to the larger land mean."""
    g = tables.global_temps(spark, data_dir)
    return latest_per_key(g, "dt", ["loaded_at", "land_avg_temp"], [c for c in g.columns if c != "dt"])


GLOBAL_BASELINE_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY dt ORDER BY loaded_at DESC, land_avg_temp DESC NULLS LAST) AS rn
  FROM global_temps) WHERE rn = 1
"""


def revision_delay_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: country-months, how many were loaded more than once, their
    share, and the median and largest delay in days between a month's first
    and last load. Rows are reduced per (country, dt) first."""
    per_key = _panel(spark, data_dir).groupBy("country", "dt").agg(
        F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("last_load"),
        F.count(F.lit(1)).alias("rows"))
    delay = (F.unix_micros("last_load") - F.unix_micros("first_load")) / 86_400_000_000.0
    revised = per_key.withColumn("delay_days", F.when(F.col("last_load") > F.col("first_load"), delay))
    return revised.groupBy("country").agg(
        F.count(F.lit(1)).alias("months"),
        F.count("delay_days").alias("revised_months"),
        (F.count("delay_days") / F.count(F.lit(1))).alias("revised_share"),
        F.percentile_approx("delay_days", 0.5, 10000).alias("median_delay_days"),
        F.max("delay_days").alias("max_delay_days"))


def global_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global-series rows whose columns contradict each other: the mean land
    maximum below the minimum, the land mean outside [minimum, maximum], or a
    negative uncertainty. One row per (dt, loaded_at, check)."""
    g = tables.global_temps(spark, data_dir)
    uncertainties = [c for c in g.columns if c.endswith("_uncertainty")]
    checks = [
        ("max_below_min", F.col("land_max_temp") < F.col("land_min_temp")),
        ("mean_outside_min_max", (F.col("land_avg_temp") < F.col("land_min_temp"))
         | (F.col("land_avg_temp") > F.col("land_max_temp"))),
        ("negative_uncertainty", F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in uncertainties])),
    ]
    flagged = g.select("dt", "loaded_at", F.explode(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])).alias("check"))
    return flagged.where(F.col("check").isNotNull())


GLOBAL_CONSISTENCY_CHECKS_SQL = """
SELECT dt, loaded_at, 'max_below_min' AS "check" FROM global_temps WHERE land_max_temp < land_min_temp
UNION ALL
SELECT dt, loaded_at, 'mean_outside_min_max' FROM global_temps
WHERE land_avg_temp < land_min_temp OR land_avg_temp > land_max_temp
UNION ALL
SELECT dt, loaded_at, 'negative_uncertainty' FROM global_temps
WHERE land_avg_temp_uncertainty < 0 OR land_max_temp_uncertainty < 0 OR land_min_temp_uncertainty < 0
   OR land_ocean_avg_temp_uncertainty < 0
"""
