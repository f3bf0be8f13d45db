"""What the set of reporting countries does to the all-country mean: the parts of
each deviation from the global series, and a monthly series free of that effect.

Readings are first reduced to one sum per country and month. What follows is
bounded by the number of countries and the calendar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions.columns import abs_gap, exceeds, is_usable, zero_if_null
from isotherm.operators import climate
from isotherm.plans.deviation import PANEL_MEANS_SQL, THRESHOLD
from isotherm.sources import tables


def month_composition(panel: DataFrame) -> DataFrame:
    """Per month: ``panel_mean`` with empty readings as zero, ``number_mean`` of
    the readings that are numbers, ``usual_mean`` of their countries' usual values
    for the calendar month, and ``all_usual``, the mean usual value of all
    countries that have one. The last three are NULL without a number."""
    number = F.when(is_usable("avg_temp"), F.col("avg_temp"))
    cells = panel.groupBy("country", "dt").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(zero_if_null("avg_temp")).alias("row_total"),
        F.count(number).alias("n"), F.sum(number).alias("total"))
    one = Window.partitionBy("country", F.month("dt"))
    cells = cells.withColumns({
        "usual": F.try_divide(F.sum("total").over(one), F.sum("n").over(one)),
        # A country's months share one vote in the mean over all countries.
        "vote": F.when(F.col("n") > 0, F.try_divide(F.lit(1.0), F.count_if(F.col("n") > 0).over(one)))})
    months = cells.groupBy("dt").agg(
        (F.sum("row_total") / F.sum("rows")).alias("panel_mean"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("number_mean"),
        F.try_divide(F.sum(F.col("n") * F.col("usual")), F.sum(F.when(F.col("usual").isNotNull(), F.col("n")))).alias("usual_mean"),
        F.sum(F.col("vote") * F.col("usual")).alias("votes_total"), F.sum("vote").alias("votes"))
    same = Window.partitionBy(F.month("dt"))
    return months.withColumn("all_usual", F.try_divide(F.sum("votes_total").over(same), F.sum("votes").over(same))).drop(
        "votes_total", "votes")


def deviation_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month of the deviation report with its gap taken apart: what reading
    empty values as zero adds, what the choice of reporting countries adds, and
    what is left to the temperatures."""
    base = tables.global_temps(spark, data_dir).select(
        "dt", zero_if_null("land_avg_temp").alias("baseline_value"), F.col("land_avg_temp").isNull().alias("baseline_empty"))
    found = base.join(month_composition(tables.country_temps(spark, data_dir)), "dt").where(
        exceeds(abs_gap("baseline_value", "panel_mean"), THRESHOLD))
    empty = F.col("panel_mean") - F.col("number_mean")
    mix = F.when(F.col("number_mean").isNotNull(), F.col("usual_mean") - F.col("all_usual"))
    return found.select("dt", "baseline_value", "panel_mean", "baseline_empty", empty.alias("empty_effect"),
                        mix.alias("mix_effect"),
                        (F.col("panel_mean") - F.col("baseline_value") - empty - mix).alias("temperature_effect"))


DEVIATION_CAUSES_SQL = f"""
WITH numbers AS (SELECT country, dt, month(dt) AS m, avg_temp AS v FROM country_temps
                 WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp)),
usual AS (SELECT country, m, avg(v) AS u FROM numbers GROUP BY ALL),
everyone AS (SELECT m, avg(u) AS all_usual FROM usual GROUP BY m),
months AS (SELECT dt, avg(v) AS number_mean, avg(u) - any_value(all_usual) AS mix_effect
           FROM numbers JOIN usual USING (country, m) JOIN everyone USING (m) GROUP BY dt),
report AS (
  SELECT dt, coalesce(land_avg_temp, 0.0) AS baseline_value, panel_mean, land_avg_temp IS NULL AS baseline_empty
  FROM global_temps JOIN ({PANEL_MEANS_SQL.strip()}) USING (dt)
  WHERE abs(coalesce(land_avg_temp, 0.0) - panel_mean) > {THRESHOLD}
    AND NOT isnan(coalesce(land_avg_temp, 0.0) - panel_mean))
SELECT dt, baseline_value, panel_mean, baseline_empty, panel_mean - number_mean AS empty_effect, mix_effect,
       number_mean - baseline_value - mix_effect AS temperature_effect
FROM report LEFT JOIN months USING (dt)
"""


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What some countries' series say about each pair of months: how strongly they
    tie the two together (``weight``), and on a month's own row its difference from
    the countries' levels (``rest``) and the number of countries."""
    for batch in batches:
        series = batch.column("series")
        owner = np.repeat(np.arange(batch.num_rows), np.diff(series.offsets.to_numpy()))
        cells = series.flatten()
        day, n, total = (cells.field(i).to_numpy(zero_copy_only=False) for i in range(3))
        month = batch.column("month").to_numpy()[owner]
        level = np.bincount(owner, total) / np.bincount(owner, n)
        for m in np.unique(month):
            pick = month == m
            days, at = np.unique(day[pick], return_inverse=True)
            _, country = np.unique(owner[pick], return_inverse=True)
            counts = np.zeros((country.max() + 1, len(days)))
            counts[country, at] = n[pick]
            weight = counts.T @ (counts / counts.sum(axis=1, keepdims=True))
            rest = np.diag(np.bincount(at, total[pick] - n[pick] * level[owner[pick]], len(days)))
            countries = np.diag(np.bincount(at, minlength=len(days)))
            a, b = np.nonzero(weight)
            yield pa.record_batch({
                "month": pa.array(np.full(len(a), m), pa.int32()), "day": pa.array(days[a], pa.int32()),
                "other": pa.array(days[b], pa.int32()), "weight": pa.array(weight[a, b]),
                "rest": pa.array(rest[a, b]), "countries": pa.array(countries[a, b], pa.int64())})


def _common_values(links: pd.DataFrame) -> pd.DataFrame:
    """Solve one calendar month. Months without a chain of shared countries
    between them are solved apart, each set averaging zero."""
    days, a = np.unique(links["day"], return_inverse=True)
    b = np.searchsorted(days, links["other"])
    weight = np.zeros((len(days), len(days)))
    weight[a, b] = links["weight"]
    np.fill_diagonal(weight, 0)
    own = links[links["day"] == links["other"]].sort_values("day")
    rest, value = own["rest"].to_numpy(), np.zeros(len(days))
    left = np.ones(len(days), bool)
    while left.any():
        linked = np.arange(len(days)) == np.argmax(left)
        while True:
            wider = linked | (weight[linked] > 0).any(axis=0)
            if (wider == linked).all():
                break
            linked = wider
        part = weight[np.ix_(linked, linked)]
        # The added constant fixes the average at zero and changes nothing else.
        ties = np.diag(part.sum(axis=1)) - part + max(part.max(), 1.0)
        value[linked] = np.linalg.solve(ties, rest[linked])
        left &= ~linked
    value[np.abs(value) < 1e-12] = 0.0
    return pd.DataFrame({"day": days, "countries": own["countries"].to_numpy(), "common_value": value})


def common_country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """How warm each month was across all countries, undistorted by countries that
    join, leave or skip months.

    Every reading is taken as its country's level for the calendar month, plus a
    value common to all countries, plus a rest; least squares gives levels and
    common values. The levels drop out of the equations, which leaves one small
    system per calendar month, with a row per year. Its entries are sums over
    countries, added up where the countries' series lie."""
    cells = climate.usable(tables.country_temps(spark, data_dir)).groupBy("country", "dt").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("avg_temp").alias("total"))
    series = cells.groupBy("country", F.month("dt").alias("month")).agg(
        F.collect_list(F.struct(F.unix_date("dt").alias("day"), "n", "total")).alias("series")).select("month", "series")
    links = series.mapInArrow(_links, "month int, day int, other int, weight double, rest double, countries long")
    links = links.groupBy("month", "day", "other").agg(
        F.sum("weight").alias("weight"), F.sum("rest").alias("rest"), F.sum("countries").alias("countries"))
    solved = links.groupBy("month").applyInPandas(_common_values, "day int, countries long, common_value double")
    return solved.select(F.date_from_unix_date("day").alias("dt"), "countries", "common_value")
