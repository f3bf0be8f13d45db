"""Single steps of the deviation analysis, each runnable on the tables:
removing repeated header lines, splitting delivered lines into fields, and
keeping aligned pairs where neither value is the zero placeholder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.columns import split_fields as split_fields_col
from isotherm.operators import compare, series
from isotherm.operators.joins import broadcast_if_bounded
from isotherm.sources import tables


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines without every line equal to its file's first line (the
    header), wherever it repeats; compared exactly as delivered."""
    lines = tables.landing_lines(spark, data_dir).select("file_name", "line_no", "line")
    headers = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    return lines.join(broadcast_if_bounded(headers), "file_name", "left").where(
        ~F.col("line").eqNullSafe(F.col("header"))).select("file_name", "line_no", "line")


DROP_HEADER_ROWS_SQL = """
SELECT l.file_name, l.line_no, l.line
FROM landing_lines l LEFT JOIN (SELECT file_name, line AS header FROM landing_lines WHERE line_no = 1) h
  ON l.file_name = h.file_name
WHERE l.line IS DISTINCT FROM h.header
"""


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line cut at each comma, empty fields kept."""
    lines = tables.landing_lines(spark, data_dir)
    return lines.select("file_name", "line_no", split_fields_col("line").alias("fields"))


SPLIT_FIELDS_SQL = """
SELECT file_name, line_no, string_split(line, ',') AS fields FROM landing_lines
"""


def filter_nonzero_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned (baseline row, month mean) pairs where neither value is 0.0,
    the placeholder an empty reading becomes."""
    means = series.panel_means(tables.country_temps(spark, data_dir))
    base = series.baseline_values(tables.global_temps(spark, data_dir))
    return compare.nonzero_pairs(compare.align(base, means))


FILTER_NONZERO_PAIRS_SQL = """
WITH means AS (SELECT dt, avg(coalesce(avg_temp, 0.0)) AS panel_mean FROM country_temps GROUP BY dt)
SELECT g.dt, coalesce(g.land_avg_temp, 0.0) AS baseline_value, m.panel_mean
FROM global_temps g JOIN means m ON g.dt = m.dt
WHERE coalesce(g.land_avg_temp, 0.0) <> 0 AND m.panel_mean <> 0
"""
