"""Land temperature on a grid of five-degree cells: an area-weighted monthly
anomaly, hot spells that spread over cells and months, and the pattern shared by
most of the year-to-year variation.

City readings are reduced to one anomaly per cell and month first. A grid has
2,592 cells at most, so everything after that is bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.columns import in_reference_period, is_usable, month_index, signed_coordinate
from isotherm.operators import climate
from isotherm.operators.components import connected_components
from isotherm.plans.quality import global_baseline_latest
from isotherm.plans.spatial import USABLE, with_normals
from isotherm.session import ensure_checkpoint_dir
from isotherm.sources import tables

CELL_DEGREES = 5
# A month is hot beyond this many standard deviations of its cell's anomalies.
HOT_DEVIATIONS = 2.0
NEGLIGIBLE = 1e-9
PATTERN_YEARS = range(1951, 2013)


def cell_corner(lat_deg: Column, lon_deg: Column) -> tuple[Column, Column]:
    """The south-west corner of a place's cell. A place on an edge belongs to the
    north or east, the north pole to the south; 180 degrees east is west."""
    lat = F.least(F.floor(lat_deg / CELL_DEGREES) * CELL_DEGREES, F.lit(90 - CELL_DEGREES))
    lon = F.pmod(F.floor(lon_deg / CELL_DEGREES) * CELL_DEGREES + 180, F.lit(360)) - 180
    return lat.cast("int"), lon.cast("int")


def cell_weight(lat: str = "lat") -> Column:
    """A cell's share of the area: the cosine of its middle latitude."""
    return F.cos(F.radians(F.col(lat) + CELL_DEGREES / 2))


def cell_months(city: DataFrame) -> DataFrame:
    """Mean anomaly of all city readings in a cell (``lat``, ``lon``) and month,
    each against its city's 1951-1980 normal for the calendar month."""
    lat, lon = cell_corner(signed_coordinate("latitude"), signed_coordinate("longitude"))
    rows = with_normals(climate.usable(city), lat.alias("lat"), lon.alias("lon")).dropna(subset=["lat", "lon"])
    return rows.groupBy("lat", "lon", "dt").agg(F.avg(F.col("avg_temp") - F.col("normal")).alias("anomaly"))


def gridded_land_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the area-weighted mean anomaly over all cells with city
    readings, beside the anomaly of the global land series and their gap."""
    cells = cell_months(tables.city_temps(spark, data_dir))
    grid = cells.groupBy("dt").agg(
        F.count(F.lit(1)).alias("cells"),
        (F.sum(F.col("anomaly") * cell_weight()) / F.sum(cell_weight())).alias("grid_anomaly"))
    base = global_baseline_latest(spark, data_dir).where(is_usable("land_avg_temp")).select("dt", "land_avg_temp")
    normals = base.where(in_reference_period("dt")).groupBy(F.month("dt").alias("month")).agg(
        F.avg("land_avg_temp").alias("normal"))
    base = base.join(normals, F.month("dt") == F.col("month")).select(
        "dt", (F.col("land_avg_temp") - F.col("normal")).alias("baseline_anomaly"))
    return grid.join(base, "dt", "left").select(
        "dt", "cells", "grid_anomaly", "baseline_anomaly",
        (F.col("grid_anomaly") - F.col("baseline_anomaly")).alias("gap"))


def _degrees(text: str) -> str:
    return (f"(CASE WHEN regexp_matches({text}, '^[0-9]+\\.[0-9]+[A-Za-z]$') THEN "
            f"(CASE WHEN right({text}, 1) IN ('S', 'W') THEN -1 ELSE 1 END)"
            f" * CAST(left({text}, length({text}) - 1) AS DOUBLE) END)")


CELL_MONTHS_SQL = f"""
u AS (SELECT *, {_degrees('latitude')} AS la, {_degrees('longitude')} AS lo FROM city_temps WHERE {USABLE}),
normals AS (SELECT city, latitude, longitude, month(dt) AS m, avg(avg_temp) AS normal FROM u
            WHERE dt BETWEEN DATE '1951-01-01' AND DATE '1980-12-01' GROUP BY ALL),
cell_months AS (
  SELECT CAST(CASE WHEN la = 90 THEN 85 ELSE floor(la / 5) * 5 END AS INTEGER) AS lat,
         CAST(CASE WHEN lo = 180 THEN -180 ELSE floor(lo / 5) * 5 END AS INTEGER) AS lon, dt,
         avg(avg_temp - normal) AS anomaly
  FROM u JOIN normals c ON u.city = c.city AND u.latitude = c.latitude AND u.longitude = c.longitude
    AND month(dt) = c.m
  WHERE la IS NOT NULL AND lo IS NOT NULL GROUP BY 1, 2, 3)"""

GRIDDED_LAND_ANOMALY_SQL = f"""
WITH {CELL_MONTHS_SQL.strip()},
grid AS (SELECT dt, count(*) AS cells, sum(anomaly * cos(radians(lat + 2.5))) / sum(cos(radians(lat + 2.5))) AS g
         FROM cell_months GROUP BY dt),
latest AS (SELECT dt, land_avg_temp AS v FROM (SELECT *, row_number() OVER (
             PARTITION BY dt ORDER BY loaded_at DESC, land_avg_temp DESC NULLS LAST) AS rn FROM global_temps)
           WHERE rn = 1 AND land_avg_temp IS NOT NULL AND NOT isnan(land_avg_temp)),
base AS (SELECT dt, v - normal AS b FROM latest JOIN (
           SELECT month(dt) AS m, avg(v) AS normal FROM latest
           WHERE dt BETWEEN DATE '1951-01-01' AND DATE '1980-12-01' GROUP BY 1) ON month(dt) = m)
SELECT dt, cells, g AS grid_anomaly, b AS baseline_anomaly, g - b AS gap FROM grid LEFT JOIN base USING (dt)
"""


def hot_cell_months(cells: DataFrame) -> DataFrame:
    """Cell-months whose anomaly exceeds twice the standard deviation of the
    cell's monthly anomalies of 1951-1980; cells without variation have none."""
    spread = cells.where(in_reference_period("dt")).groupBy("lat", "lon").agg(
        F.stddev_pop("anomaly").alias("spread")).where(F.col("spread") >= NEGLIGIBLE)
    return cells.join(spread, ["lat", "lon"]).where(F.col("anomaly") > HOT_DEVIATIONS * F.col("spread")).drop("spread")


def heat_event_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusually hot spells as they spread: hot cell-months that share an edge in
    one month, or follow each other in one cell, belong to one event. Returns each
    event's span, first cell, extent and peak. Cells meet across 180 degrees of
    longitude, but not across a pole."""
    ensure_checkpoint_dir(spark)
    columns = 360 // CELL_DEGREES
    cells = hot_cell_months(cell_months(tables.city_temps(spark, data_dir)))
    row, column = (F.col("lat") + 90) / CELL_DEGREES, (F.col("lon") + 180) / CELL_DEGREES

    def node(month: Column, row: Column, column: Column) -> Column:
        return ((month * (180 // CELL_DEGREES) + row) * columns + column).cast("long")

    month = month_index("dt")
    hot = cells.select("dt", "lat", "lon", "anomaly", node(month, row, column).alias("id"), F.array(
        node(month + 1, row, column), node(month, row, F.pmod(column + 1, F.lit(columns))),
        F.when(row + 1 < 180 // CELL_DEGREES, node(month, row + 1, column))).alias("next")).checkpoint()
    edges = hot.select(F.col("id").alias("a"), F.explode("next").alias("b")).join(
        hot.select(F.col("id").alias("b")), "b").select("a", "b")
    labels = connected_components(edges)
    events = hot.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("event", F.coalesce("component", "id"))
    return events.groupBy("event").agg(
        F.min(F.struct("dt", "lat", "lon")).alias("start"), F.max("dt").alias("end_dt"),
        F.count_distinct("lat", "lon").alias("cells"), F.count(F.lit(1)).alias("cell_months"),
        F.max("anomaly").alias("peak_anomaly")).select(
        F.col("start.dt").alias("start_dt"), F.col("start.lat").alias("start_lat"),
        F.col("start.lon").alias("start_lon"), "end_dt", "cells", "cell_months", "peak_anomaly")


def _leading_pattern(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strongest pattern of all cells' yearly values, from the small
    years-by-years matrix of their weighted products."""
    rows = [(r["lat"], r["lon"], r["weight"], r["values"]) for b in batches for r in b.to_pylist()]
    if not rows:
        return
    lat, lon, weight = (np.array(c) for c in list(zip(*rows))[:3])
    values = np.array([r[3] for r in rows])
    values = values - values.mean(axis=1, keepdims=True)
    total = float((weight[:, None] * values * values).sum())
    if total <= NEGLIGIBLE ** 2:
        return
    _, vectors = np.linalg.eigh(values.T @ (weight[:, None] * values))
    index = vectors[:, -1] * np.sqrt(values.shape[1])
    strength = values @ index / values.shape[1]
    if (weight * strength).sum() < 0:
        index, strength = -index, -strength
    rest = values - strength[:, None] * index
    explained = 1 - float((weight[:, None] * rest * rest).sum()) / total
    yield pa.record_batch({"lat": pa.array(lat, pa.int32()), "lon": pa.array(lon, pa.int32()),
                           "strength": pa.array(strength), "explained": pa.array(np.full(len(lat), explained))})


def leading_temperature_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each cell follows the one yearly index (mean 0, variance 1)
    that explains most of the variation of land temperature from 1951 to 2012,
    and the share it explains. Cells count by area and only with a value in every
    year. One task solves it: the grid bounds its input to 2,592 rows of 62
    values."""
    cells = cell_months(tables.city_temps(spark, data_dir))
    years = F.year("dt").between(PATTERN_YEARS[0], PATTERN_YEARS[-1])
    yearly = cells.where(years).groupBy("lat", "lon", F.year("dt").alias("year")).agg(F.avg("anomaly").alias("value"))
    series = yearly.groupBy("lat", "lon").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("year", "value"))), lambda v: v["value"]).alias("values")
    ).where(F.size("values") == len(PATTERN_YEARS))
    return series.select("lat", "lon", cell_weight().alias("weight"), "values").repartition(1).mapInArrow(
        _leading_pattern, "lat int, lon int, strength double, explained double")
