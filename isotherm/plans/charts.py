"""Chart-ready tables for the panel-mean and baseline line charts.

Rendering is left to the caller; these jobs produce the points with their
axis and value labels, and the axis ranges with one tick per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.columns import date_label, epoch_seconds, value_label, year_label
from isotherm.operators import series
from isotherm.sources import tables


def chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """(series, dt, value) for the 'panel' mean series and the 'baseline' series."""
    panel = series.panel_means(tables.country_temps(spark, data_dir)).select(
        F.lit("panel").alias("series"), "dt", F.col("panel_mean").alias("value"))
    base = series.baseline_values(tables.global_temps(spark, data_dir)).select(
        F.lit("baseline").alias("series"), "dt", F.col("baseline_value").alias("value"))
    return panel.unionByName(base)


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-ordered points of both charts with epoch seconds, year and date
    labels, and the value rounded to two decimals."""
    pts = chart_points(spark, data_dir)
    return pts.select(
        "series", "dt", "value",
        epoch_seconds("dt").alias("epoch_seconds"),
        year_label("dt").alias("year_label"),
        date_label("dt").alias("date_label"),
        value_label("value").alias("value_label"),
    ).orderBy("series", "dt")


CHART_SERIES_SQL = """
WITH p AS (
  SELECT 'panel' AS series, dt, avg(coalesce(avg_temp, 0.0)) AS value FROM country_temps GROUP BY dt
  UNION ALL
  SELECT 'baseline', dt, coalesce(land_avg_temp, 0.0) FROM global_temps)
SELECT series, dt, value, CAST(date_diff('day', DATE '1970-01-01', dt) AS BIGINT) * 86400 AS epoch_seconds,
       strftime(dt, '%Y') AS year_label, strftime(dt, '%Y-%m-%d') AS date_label,
       CASE WHEN isnan(value) THEN 'NaN'
            ELSE CAST(CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 2)) AS VARCHAR) END AS value_label
FROM p ORDER BY series, dt
"""


def axes_of(points: DataFrame) -> DataFrame:
    """Per series of (series, dt, value) points: date and value ranges (NaN
    left out) and one tick per January 1 from the first year to the last."""
    ranges = points.groupBy("series").agg(
        F.min("dt").alias("x_min"), F.max("dt").alias("x_max"),
        F.min(F.when(~F.isnan("value"), F.col("value"))).alias("y_min"),
        F.max(F.when(~F.isnan("value"), F.col("value"))).alias("y_max"))
    ticks = F.sequence(F.make_date(F.year("x_min"), F.lit(1), F.lit(1)),
                       F.make_date(F.year("x_max"), F.lit(1), F.lit(1)),
                       F.expr("INTERVAL 1 YEAR"))
    return ranges.select("series", F.explode(ticks).alias("tick"), "x_min", "x_max", "y_min", "y_max")


def chart_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: date and value ranges (NaN left out) and one tick per
    January 1 from the first year to the last."""
    return axes_of(chart_points(spark, data_dir))


CHART_AXES_SQL = """
WITH p AS (
  SELECT 'panel' AS series, dt, avg(coalesce(avg_temp, 0.0)) AS value FROM country_temps GROUP BY dt
  UNION ALL
  SELECT 'baseline', dt, coalesce(land_avg_temp, 0.0) FROM global_temps),
r AS (SELECT series, min(dt) AS x_min, max(dt) AS x_max,
             min(value) FILTER (WHERE NOT isnan(value)) AS y_min,
             max(value) FILTER (WHERE NOT isnan(value)) AS y_max FROM p GROUP BY series)
SELECT series, CAST(unnest(generate_series(make_date(year(x_min), 1, 1), make_date(year(x_max), 1, 1),
       INTERVAL 1 YEAR)) AS DATE) AS tick, x_min, x_max, y_min, y_max FROM r
"""
