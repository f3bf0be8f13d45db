"""Keeping the stored panel, baseline and deviation report up to date with
deliveries, and telling how the report changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators import compare, series
from isotherm.operators.latest import latest_per_key
from isotherm.plans.deviation import THRESHOLD
from isotherm.plans.landing import GLOBAL_INGEST_QUARANTINE_SQL, LANDING_MERGE_INTO_PANEL_SQL, landing_merge_into_panel
from isotherm.plans.quality import LATEST_READING_UPSERT_SQL, global_baseline_latest, latest_panel
from isotherm.schemas import GLOBAL_MEASURES
from isotherm.session import scratch_path
from isotherm.sources import landing, sinks, tables

# Gaps closer than this are the same.
NEGLIGIBLE = 1e-9
BASELINE_ORDER = ["priority", "ts", "name", "line_no", "value"]


def merge_baseline(baseline: DataFrame, landing_lines: DataFrame, table_path: str) -> DataFrame:
    """Merge the valid delivered lines of global files into the stored baseline
    and return it. The latest delivery (arrival, then file name, then line
    number) replaces a month's row; without one the latest load stays. A rerun
    changes nothing."""
    lines = landing.parse_global_lines(landing_lines).where("valid")
    delivered = lines.select("dt", F.lit(1).alias("priority"), F.col("arrived_at").alias("ts"), F.col("file_name").alias("name"),
                             "line_no", F.lit(None).cast("double").alias("value"), *GLOBAL_MEASURES)
    loaded = baseline.select(
        "dt", F.lit(0).alias("priority"), F.col("loaded_at").alias("ts"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("long").alias("line_no"), F.col("land_avg_temp").alias("value"), *GLOBAL_MEASURES)
    return sinks.merge_into_table(baseline.sparkSession, table_path, delivered.unionByName(loaded),
                                  lambda both: latest_per_key(both, "dt", BASELINE_ORDER))


def report_of(panel: DataFrame, baseline: DataFrame) -> DataFrame:
    """The deviation report of a panel and a baseline: ``dt`` and ``gap``."""
    return compare.deviations(compare.align(series.baseline_values(baseline), series.panel_means(panel)), THRESHOLD).select("dt", "gap")


def compared_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per month of either report, with what happened to it."""
    both = old.select("dt", F.col("gap").alias("old_gap")).join(new.select("dt", F.col("gap").alias("new_gap")), "dt", "full")
    status = (F.when(F.col("old_gap").isNull(), "new").when(F.col("new_gap").isNull(), "gone")
              .when(F.abs(F.col("old_gap") - F.col("new_gap")) > NEGLIGIBLE, "changed").otherwise("same"))
    return both.select("dt", status.alias("status"), "old_gap", "new_gap")


def deviation_report_refresh(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Bring panel, baseline and deviation report under ``folder`` up to date with
    all deliveries, and return which months the report gained, lost, changed or kept.

    The first run stores the report as it was before any delivery. Every table is
    replaced by a new snapshot, so a run stopped midway leaves the former ones,
    and the next run completes it; running again changes nothing."""
    folder = folder or scratch_path(spark, "deviation_refresh")
    report = f"{folder}/report"
    if sinks.current_snapshot(spark, report) is None:
        sinks.write_snapshot(report_of(latest_panel(tables.country_temps(spark, data_dir)), global_baseline_latest(spark, data_dir)), report)
    old = sinks.read_current(spark, report)
    panel = landing_merge_into_panel(spark, data_dir, f"{folder}/panel")
    baseline = merge_baseline(tables.global_temps(spark, data_dir), tables.landing_lines(spark, data_dir), f"{folder}/baseline")
    new = spark.read.parquet(sinks.write_snapshot(report_of(panel, baseline), report))
    return compared_reports(old, new)


DEVIATION_REPORT_REFRESH_SQL = f"""
WITH old_panel AS ({LATEST_READING_UPSERT_SQL.strip()}),
new_panel AS ({LANDING_MERGE_INTO_PANEL_SQL.strip()}),
old_base AS (SELECT dt, land_avg_temp AS v FROM (SELECT *, row_number() OVER (
               PARTITION BY dt ORDER BY loaded_at DESC, land_avg_temp DESC NULLS LAST) AS rn FROM global_temps) WHERE rn = 1),
delivered AS (
  SELECT dt, land_avg_temp AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY dt ORDER BY arrived_at DESC, file_name DESC, line_no DESC) AS rn
    FROM ({GLOBAL_INGEST_QUARANTINE_SQL.strip()})
    JOIN (SELECT file_name, max(arrived_at) AS arrived_at FROM landing_lines GROUP BY 1) USING (file_name)
    WHERE valid) WHERE rn = 1),
new_base AS (SELECT * FROM delivered UNION ALL SELECT * FROM old_base WHERE dt NOT IN (SELECT dt FROM delivered)),
old_report AS (
  SELECT dt, abs(coalesce(v, 0) - avg(coalesce(avg_temp, 0))) AS old_gap
  FROM old_base JOIN old_panel USING (dt) GROUP BY dt, v HAVING old_gap > {THRESHOLD} AND NOT isnan(old_gap)),
new_report AS (
  SELECT dt, abs(coalesce(v, 0) - avg(coalesce(avg_temp, 0))) AS new_gap
  FROM new_base JOIN new_panel USING (dt) GROUP BY dt, v HAVING new_gap > {THRESHOLD} AND NOT isnan(new_gap))
SELECT dt, CASE WHEN old_gap IS NULL THEN 'new' WHEN new_gap IS NULL THEN 'gone'
                WHEN abs(old_gap - new_gap) > {NEGLIGIBLE} THEN 'changed' ELSE 'same' END AS status, old_gap, new_gap
FROM old_report FULL JOIN new_report USING (dt)
"""
