"""Per-country climate summaries: yearly and monthly means, climatologies,
anomalies, trends, records, rankings and streaks.

Every job reads the country panel with its declared schema and uses only
usable readings (neither NULL nor NaN) unless stated otherwise; repeated rows
and revisions count as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions.columns import decade_of, is_usable
from isotherm.operators import climate
from isotherm.operators.ranking import rank_within
from isotherm.plans.deviation import current_baseline
from isotherm.sources import tables

USABLE = "avg_temp IS NOT NULL AND NOT isnan(avg_temp)"
REFERENCE = "dt BETWEEN DATE '1951-01-01' AND DATE '1980-12-01'"


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.country_temps(spark, data_dir)


def annual_mean_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean temperature per country with its number of readings."""
    out = climate.yearly_means(_panel(spark, data_dir))
    return out.select("country", F.col("year").cast("int").alias("year"), "n", "mean_temp")


ANNUAL_MEAN_BY_COUNTRY_SQL = f"""
SELECT country, CAST(year(dt) AS INTEGER) AS year, count(*) AS n, avg(avg_temp) AS mean_temp
FROM country_temps WHERE {USABLE} GROUP BY 1, 2
"""


def monthly_climatology_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and calendar month, the mean over the 1951-1980 reference period."""
    out = climate.climatology(_panel(spark, data_dir))
    return out.select("country", F.col("month").cast("int").alias("month"), "n", "climatology")


MONTHLY_CLIMATOLOGY_BY_COUNTRY_SQL = f"""
SELECT country, CAST(month(dt) AS INTEGER) AS month, count(*) AS n, avg(avg_temp) AS climatology
FROM country_temps WHERE {USABLE} AND {REFERENCE} GROUP BY 1, 2
"""


def anomaly_vs_reference_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable reading as its difference from the country's reference
    mean for that calendar month. The climatology side is one row per
    (country, month); adaptive execution broadcasts it once its size is known."""
    panel = _panel(spark, data_dir)
    normals = climate.climatology(panel).select("country", "month", "climatology")
    rows = climate.usable(panel).select("country", "dt", "avg_temp",
                                        F.month("dt").alias("month"))
    return rows.join(normals, ["country", "month"]).select(
        "country", "dt", "avg_temp", (F.col("avg_temp") - F.col("climatology")).alias("anomaly"))


ANOMALY_VS_REFERENCE_PERIOD_SQL = f"""
WITH c AS (SELECT country, month(dt) AS m, avg(avg_temp) AS clim FROM country_temps
           WHERE {USABLE} AND {REFERENCE} GROUP BY 1, 2)
SELECT t.country, t.dt, t.avg_temp, t.avg_temp - c.clim AS anomaly
FROM country_temps t JOIN c ON t.country = c.country AND month(t.dt) = c.m
WHERE t.avg_temp IS NOT NULL AND NOT isnan(t.avg_temp)
"""


def annual_anomaly_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and year, the mean difference of its usable readings from
    the country's 1951-1980 normal for each reading's calendar month, with
    the number of readings behind it (months without a normal are left out).
    Readings are first reduced to sums and counts per (country, year, month),
    map-side combined, so only those partial rows meet the normals."""
    panel = _panel(spark, data_dir)
    normals = climate.climatology(panel).select("country", "month", "climatology")
    partial = climate.usable(panel).groupBy("country", F.year("dt").alias("year"), F.month("dt").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("avg_temp").alias("total"))
    joined = partial.join(normals, ["country", "month"])
    return joined.groupBy("country", F.col("year").cast("int").alias("year")).agg(
        F.sum("n").alias("n"),
        (F.sum(F.col("total") - F.col("n") * F.col("climatology")) / F.sum("n")).alias("mean_anomaly"))


ANNUAL_ANOMALY_BY_COUNTRY_SQL = f"""
WITH c AS (SELECT country, month(dt) AS m, avg(avg_temp) AS clim FROM country_temps
           WHERE {USABLE} AND {REFERENCE} GROUP BY 1, 2),
p AS (SELECT country, year(dt) AS yr, month(dt) AS m, count(*) AS n, sum(avg_temp) AS total
      FROM country_temps WHERE {USABLE} GROUP BY 1, 2, 3)
SELECT p.country, CAST(yr AS INTEGER) AS year, sum(n) AS n, sum(total - n * clim) / sum(n) AS mean_anomaly
FROM p JOIN c ON p.country = c.country AND p.m = c.m
GROUP BY 1, 2
"""


def global_anomaly_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the mean difference of the global land average from its
    1951-1980 normal for each calendar month, over the current version of
    each month (latest load, ties to the larger value), with the number of
    months behind it."""
    g = current_baseline(tables.global_temps(spark, data_dir)).select("dt", F.col("land_avg_temp").alias("avg_temp"))
    # The global series is a panel with a single entity.
    g = g.withColumn("series", F.lit("global"))
    normals = climate.climatology(g, entity="series").select("month", "climatology")
    rows = climate.usable(g).select(F.year("dt").alias("year"), F.month("dt").alias("month"), "avg_temp")
    return rows.join(normals, "month").groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("months"), F.avg(F.col("avg_temp") - F.col("climatology")).alias("mean_anomaly"))


GLOBAL_ANOMALY_BY_YEAR_SQL = f"""
WITH g AS (SELECT dt, land_avg_temp AS avg_temp FROM (
             SELECT *, row_number() OVER (PARTITION BY dt ORDER BY loaded_at DESC, land_avg_temp DESC NULLS LAST) AS rn
             FROM global_temps) WHERE rn = 1),
c AS (SELECT month(dt) AS m, avg(avg_temp) AS clim FROM g WHERE {USABLE} AND {REFERENCE} GROUP BY 1)
SELECT CAST(year(g.dt) AS INTEGER) AS year, count(*) AS months, avg(g.avg_temp - c.clim) AS mean_anomaly
FROM g JOIN c ON month(g.dt) = c.m
WHERE g.avg_temp IS NOT NULL AND NOT isnan(g.avg_temp)
GROUP BY 1
"""


def warming_trend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of yearly means since 1900, in degrees per century."""
    panel = _panel(spark, data_dir).where(
        (F.col("dt") >= F.lit("1900-01-01").cast("date")) & (F.col("dt") < F.lit("2014-01-01").cast("date")))
    yearly = climate.yearly_means(panel)
    return yearly.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_years"),
        (F.regr_slope("mean_temp", "year") * 100).alias("slope_per_century"),
    ).where(F.col("n_years") >= 2)


WARMING_TREND_BY_COUNTRY_SQL = f"""
WITH y AS (SELECT country, year(dt) AS yr, avg(avg_temp) AS m FROM country_temps
           WHERE {USABLE} AND year(dt) BETWEEN 1900 AND 2013 GROUP BY 1, 2)
SELECT country, count(*) AS n_years, 100 * regr_slope(m, yr) AS slope_per_century
FROM y GROUP BY country HAVING count(*) >= 2
"""


def uncertainty_weighted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country since 1900, the warming rate in degrees per century from a
    weighted least-squares line through inverse-variance weighted yearly
    means: each reading weighs 1 / uncertainty^2, each year weighs the sum of
    its readings' weights. Readings need a usable value and a positive
    uncertainty; countries need two such years. Computed from weighted sums
    per (country, year), then per country, with years counted from 1900 to
    keep the sums well conditioned."""
    panel = _panel(spark, data_dir).where(F.col("dt") >= F.lit("1900-01-01").cast("date"))
    rows = climate.usable(panel).where(is_usable("avg_temp_uncertainty") & (F.col("avg_temp_uncertainty") > 0))
    w = 1.0 / (F.col("avg_temp_uncertainty") * F.col("avg_temp_uncertainty"))
    yearly = rows.groupBy("country", (F.year("dt") - 1900).alias("x")).agg(
        F.sum(w).alias("w"), F.sum(w * F.col("avg_temp")).alias("wy"))
    yearly = yearly.select("country", "x", "w", (F.col("wy") / F.col("w")).alias("y"))
    # Centred two-pass form: weighted means per country first, then centred
    # cross-products, which avoids the cancellation of the one-pass formula.
    means = yearly.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_years"),
        (F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("mx"),
        (F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("my"))
    centred = yearly.join(means.where(F.col("n_years") >= 2), "country")
    dx = F.col("x") - F.col("mx")
    sums = centred.groupBy("country", "n_years").agg(
        F.sum(F.col("w") * dx * (F.col("y") - F.col("my"))).alias("sxy"),
        F.sum(F.col("w") * dx * dx).alias("sxx"))
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    return sums.select("country", "n_years", (slope * 100).alias("slope_per_century")).where(
        F.col("slope_per_century").isNotNull())


UNCERTAINTY_WEIGHTED_TREND_SQL = f"""
WITH r AS (SELECT country, year(dt) - 1900 AS x, 1.0 / (avg_temp_uncertainty * avg_temp_uncertainty) AS w, avg_temp
           FROM country_temps
           WHERE {USABLE} AND avg_temp_uncertainty IS NOT NULL AND NOT isnan(avg_temp_uncertainty)
             AND avg_temp_uncertainty > 0 AND dt >= DATE '1900-01-01'),
y AS (SELECT country, x, sum(w) AS w, sum(w * avg_temp) / sum(w) AS y FROM r GROUP BY 1, 2),
m AS (SELECT country, count(*) AS n_years, sum(w * x) / sum(w) AS mx, sum(w * y) / sum(w) AS my
      FROM y GROUP BY country HAVING count(*) >= 2),
s AS (SELECT y.country, m.n_years, sum(w * (x - mx) * (y - my)) AS sxy, sum(w * (x - mx) * (x - mx)) AS sxx
      FROM y JOIN m ON y.country = m.country GROUP BY 1, 2)
SELECT country, n_years, 100 * sxy / sxx AS slope_per_century FROM s WHERE sxx <> 0
"""


def hottest_year_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the complete year (all twelve months present) with the
    highest mean; ties to the later year. Completeness is a bitmask of months
    OR-ed in the same hash aggregation as the mean, so no distinct count."""
    rows = climate.usable(_panel(spark, data_dir))
    per_year = rows.groupBy("country", F.year("dt").alias("year")).agg(
        F.avg("avg_temp").alias("mean_temp"),
        F.bit_or(F.expr("shiftleft(1, month(dt) - 1)")).alias("months_mask"))
    complete = per_year.where(F.col("months_mask") == 4095)
    best = complete.groupBy("country").agg(F.max(F.struct("mean_temp", "year")).alias("b"))
    return best.select("country", F.col("b.year").cast("int").alias("year"), "b.mean_temp")


HOTTEST_YEAR_BY_COUNTRY_SQL = f"""
WITH y AS (SELECT country, year(dt) AS yr, count(DISTINCT month(dt)) AS months, avg(avg_temp) AS mean_temp
           FROM country_temps WHERE {USABLE} GROUP BY 1, 2)
SELECT country, CAST(yr AS INTEGER) AS year, mean_temp FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY mean_temp DESC, yr DESC) AS rn
  FROM y WHERE months = 12) WHERE rn = 1
"""


def record_high_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a country beat every earlier month's value (the largest
    usable reading of the month). The running maximum before a record is the
    previous record's value."""
    values = climate.monthly_values(_panel(spark, data_dir), how="max")
    w = Window.partitionBy("country").orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    running = values.withColumn("previous_record", F.max("value").over(w))
    return running.where(F.col("previous_record").isNull() | (F.col("value") > F.col("previous_record"))) \
        .select("country", "dt", F.col("value").alias("avg_temp"), "previous_record")


RECORD_HIGH_MONTHS_SQL = f"""
WITH v AS (SELECT country, dt, max(avg_temp) AS value FROM country_temps WHERE {USABLE} GROUP BY 1, 2),
r AS (SELECT *, max(value) OVER (PARTITION BY country ORDER BY dt
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM v)
SELECT country, dt, value AS avg_temp, prev AS previous_record FROM r
WHERE prev IS NULL OR value > prev
"""


def seasonal_amplitude_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warmest minus coldest calendar-month climatology per country (all twelve
    months needed); ties to the smaller month number."""
    clim = climate.climatology(_panel(spark, data_dir))
    out = clim.groupBy("country").agg(
        F.count(F.lit(1)).alias("months"),
        F.max(F.struct(F.col("climatology"), (-F.col("month")).alias("neg_month"))).alias("hi"),
        F.min(F.struct("climatology", "month")).alias("lo"),
    ).where(F.col("months") == 12)
    return out.select(
        "country", (F.col("hi.climatology") - F.col("lo.climatology")).alias("amplitude"),
        (-F.col("hi.neg_month")).cast("int").alias("warmest_month"),
        F.col("lo.month").cast("int").alias("coldest_month"))


SEASONAL_AMPLITUDE_BY_COUNTRY_SQL = f"""
WITH c AS (SELECT country, month(dt) AS m, avg(avg_temp) AS clim FROM country_temps
           WHERE {USABLE} AND {REFERENCE} GROUP BY 1, 2),
k AS (SELECT country FROM c GROUP BY country HAVING count(*) = 12),
hi AS (SELECT country, m, clim FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY clim DESC, m) rn FROM c) WHERE rn = 1),
lo AS (SELECT country, m, clim FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY clim, m) rn FROM c) WHERE rn = 1)
SELECT k.country, hi.clim - lo.clim AS amplitude, CAST(hi.m AS INTEGER) AS warmest_month,
       CAST(lo.m AS INTEGER) AS coldest_month
FROM k JOIN hi ON k.country = hi.country JOIN lo ON k.country = lo.country
"""


def decade_country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked by mean temperature within each decade (ties share a
    rank). Rows are reduced to one per (decade, country) first; the rank is
    computed over range-partitioned slices, so a decade with very many
    countries is not ranked in a single task."""
    rows = climate.usable(_panel(spark, data_dir))
    per = rows.groupBy(decade_of("dt").alias("decade"), "country").agg(
        F.count(F.lit(1)).alias("n"), F.avg("avg_temp").alias("mean_temp"))
    return rank_within(per, "decade", "mean_temp").select("decade", "country", "n", "mean_temp", "rank")


DECADE_COUNTRY_RANKING_SQL = f"""
WITH d AS (SELECT CAST(floor(year(dt) / 10) * 10 AS INTEGER) AS decade, country, count(*) AS n,
                  avg(avg_temp) AS mean_temp FROM country_temps WHERE {USABLE} GROUP BY 1, 2)
SELECT decade, country, n, mean_temp,
       CAST(rank() OVER (PARTITION BY decade ORDER BY mean_temp DESC) AS INTEGER) AS rank FROM d
"""


def extreme_months_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k hottest country-months: a per-partition top-k merged once
    (TakeOrderedAndProject), then numbered."""
    rows = climate.usable(_panel(spark, data_dir)).select("country", "dt", "avg_temp")
    order = [F.col("avg_temp").desc(), F.col("dt").desc(), F.col("country").asc()]
    top = rows.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    # The window runs over the k rows that survive the limit only.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "country", "dt", "avg_temp")


EXTREME_MONTHS_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_temp DESC, dt DESC, country) AS INTEGER) AS rank,
       country, dt, avg_temp
FROM country_temps WHERE {USABLE}
ORDER BY avg_temp DESC, dt DESC, country LIMIT 10
"""


def uncertainty_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum reported uncertainty per decade."""
    rows = _panel(spark, data_dir).where(is_usable("avg_temp_uncertainty"))
    return rows.groupBy(decade_of("dt").alias("decade")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("avg_temp_uncertainty").alias("mean_uncertainty"),
        F.max("avg_temp_uncertainty").alias("max_uncertainty"))


UNCERTAINTY_BY_DECADE_SQL = """
SELECT CAST(floor(year(dt) / 10) * 10 AS INTEGER) AS decade, count(*) AS n,
       avg(avg_temp_uncertainty) AS mean_uncertainty, max(avg_temp_uncertainty) AS max_uncertainty
FROM country_temps WHERE avg_temp_uncertainty IS NOT NULL AND NOT isnan(avg_temp_uncertainty)
GROUP BY 1
"""


def uncertainty_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly all-country mean weighting each reading by 1 / uncertainty^2."""
    rows = climate.usable(_panel(spark, data_dir)).where(
        is_usable("avg_temp_uncertainty") & (F.col("avg_temp_uncertainty") > 0))
    w = 1.0 / (F.col("avg_temp_uncertainty") * F.col("avg_temp_uncertainty"))
    per = rows.groupBy("dt").agg(
        F.count(F.lit(1)).alias("n"), F.sum(w * F.col("avg_temp")).alias("swx"), F.sum(w).alias("sw"))
    return per.select("dt", "n", (F.col("swx") / F.col("sw")).alias("weighted_mean"),
                      (1.0 / F.sqrt("sw")).alias("weighted_uncertainty"))


UNCERTAINTY_WEIGHTED_MEAN_SQL = f"""
SELECT dt, count(*) AS n,
       sum(avg_temp / (avg_temp_uncertainty * avg_temp_uncertainty))
         / sum(1.0 / (avg_temp_uncertainty * avg_temp_uncertainty)) AS weighted_mean,
       1.0 / sqrt(sum(1.0 / (avg_temp_uncertainty * avg_temp_uncertainty))) AS weighted_uncertainty
FROM country_temps
WHERE {USABLE} AND avg_temp_uncertainty IS NOT NULL AND NOT isnan(avg_temp_uncertainty)
  AND avg_temp_uncertainty > 0
GROUP BY dt
"""


def cold_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the longest run of consecutive months below the month's
    1951-1980 normal; ties to the later start."""
    return climate.cold_streaks(_panel(spark, data_dir))


COLD_STREAKS_SQL = f"""
WITH v AS (SELECT country, dt, avg(avg_temp) AS value FROM country_temps WHERE {USABLE} GROUP BY 1, 2),
c AS (SELECT country, month(dt) AS m, avg(avg_temp) AS clim FROM country_temps
      WHERE {USABLE} AND {REFERENCE} GROUP BY 1, 2),
cold AS (SELECT v.country, v.dt FROM v JOIN c ON v.country = c.country AND month(v.dt) = c.m
         WHERE v.value < c.clim),
r AS (SELECT country, dt, year(dt) * 12 + month(dt)
             - row_number() OVER (PARTITION BY country ORDER BY dt) AS grp FROM cold),
s AS (SELECT country, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS months FROM r GROUP BY country, grp)
SELECT country, start_dt, end_dt, CAST(months AS INTEGER) AS months FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY months DESC, start_dt DESC) AS rn FROM s)
WHERE rn = 1
"""


def gap_fill_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear interpolation for each month without a usable reading between a
    country's first and last valued months."""
    return climate.interpolate_gaps(_panel(spark, data_dir))


GAP_FILL_INTERPOLATION_SQL = f"""
WITH v AS (SELECT country, dt, avg(avg_temp) AS value FROM country_temps WHERE {USABLE} GROUP BY 1, 2),
p AS (SELECT country, dt, value,
             lead(dt) OVER (PARTITION BY country ORDER BY dt) AS ndt,
             lead(value) OVER (PARTITION BY country ORDER BY dt) AS nv FROM v),
g AS (SELECT country, dt, value, ndt, nv,
             unnest(generate_series(dt + INTERVAL 1 MONTH, ndt - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS fdt
      FROM p WHERE ndt > dt + INTERVAL 1 MONTH)
SELECT country, CAST(fdt AS DATE) AS dt,
       value + (nv - value) * ((year(fdt) * 12 + month(fdt)) - (year(dt) * 12 + month(dt)))
             / ((year(ndt) * 12 + month(ndt)) - (year(dt) * 12 + month(dt))) AS filled_temp
FROM g
"""


def seasonal_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country since 1900: a + b*t + twelve monthly offsets summing to zero,
    fitted by least squares from per-month moments."""
    return climate.seasonal_trend(_panel(spark, data_dir))


SEASONAL_TREND_FIT_SQL = f"""
WITH r AS (SELECT country, month(dt) AS m, (year(dt) - 1900) + (month(dt) - 1) / 12.0 AS t, avg_temp AS y
           FROM country_temps WHERE {USABLE} AND dt >= DATE '1900-01-01'),
pm AS (SELECT country, m, count(*) AS n, avg(t) AS mt, avg(y) AS my,
              var_pop(t) * count(*) AS sxx, covar_pop(t, y) * count(*) AS sxy, var_pop(y) * count(*) AS syy
       FROM r GROUP BY 1, 2),
b AS (SELECT country, sum(sxy) / sum(sxx) AS b FROM pm GROUP BY country HAVING count(*) = 12 AND sum(sxx) > 0),
f AS (SELECT pm.country, b.b, sum(n) AS n, avg(my - b.b * mt) AS a,
             list(my - b.b * mt ORDER BY m) AS cs,
             sum(syy - 2 * b.b * sxy + b.b * b.b * sxx) AS ssr
      FROM pm JOIN b ON pm.country = b.country GROUP BY pm.country, b.b)
SELECT country, n, a AS intercept, 100 * b AS slope_per_century,
       list_transform(cs, lambda x: x - a) AS month_effects, sqrt(greatest(ssr, 0) / n) AS residual_std
FROM f
"""


def forecast_after_series(panel: DataFrame, horizon: int = 12, since_year: int = 1900) -> DataFrame:
    """Per country, the ``horizon`` months after the last month of its series
    predicted by its seasonal trend fit: a + b*t + s(month), with a 95% band
    of +/- 1.96 residual standard deviations. Countries the fit leaves out
    (a calendar month without readings) get no forecast."""
    fit = climate.seasonal_trend(panel, since_year=since_year)
    last = panel.groupBy("country").agg(F.max("dt").alias("last_dt"))
    steps = F.sequence(F.lit(1), F.lit(horizon))
    months = last.select("country", F.explode(steps).alias("step"), "last_dt").select(
        "country", F.add_months("last_dt", F.col("step")).alias("dt"))
    t = (F.year("dt") - since_year) + (F.month("dt") - 1) / 12.0
    joined = months.join(fit, "country")
    forecast = (F.col("intercept") + F.col("slope_per_century") / 100 * t
                + F.element_at("month_effects", F.month("dt")))
    band = 1.96 * F.col("residual_std")
    return joined.select("country", "dt", forecast.alias("forecast_temp"),
                         (forecast - band).alias("lower"), (forecast + band).alias("upper"))


def temperature_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Forecast each country's monthly temperatures for the year after its
    series ends (country, dt, forecast_temp, lower, upper)."""
    return forecast_after_series(_panel(spark, data_dir), horizon)


def approx_median_by_country(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median per country from a mergeable quantile sketch
    (rank error about n / accuracy), with the exact reading count."""
    rows = climate.usable(_panel(spark, data_dir))
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("avg_temp", 0.5, accuracy).alias("median_temp"))
