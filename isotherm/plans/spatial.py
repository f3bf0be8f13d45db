"""Comparisons across panel levels and places: cities and states against
their country, countries against the global series, hemispheres and
latitude bands, and approximate distribution statistics of the city panel.

The city panel is the largest table and one country holds a large share of
its rows. Joins with the country panel are keyed on (country, dt), which
spreads even that country over every month; adaptive execution splits any
partition that is still skewed. Where only means are compared, both sides
are aggregated per (country, dt) before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions.columns import (abs_gap, decade_of, hemisphere, in_reference_period,
                                        is_usable, signed_coordinate)
from isotherm.operators import climate
from isotherm.operators.joins import broadcast_if_bounded
from isotherm.sources import tables

USABLE = "avg_temp IS NOT NULL AND NOT isnan(avg_temp)"
CITY_KEY = ["city", "latitude", "longitude"]
# Deciles reported by approx_quantiles_global.
DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def top_warming_cities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k cities whose 1984-2013 mean exceeds their 1951-1980 mean the most.
    Both period means come out of one aggregation; the top-k is a
    per-partition top-k merged once."""
    city = tables.city_temps(spark, data_dir)
    rows = climate.usable(city).where(
        (F.col("dt") >= F.lit("1951-01-01").cast("date")) & (F.col("dt") <= F.lit("2013-12-01").cast("date")))
    early = in_reference_period("dt", 1951, 1980)
    late = in_reference_period("dt", 1984, 2013)
    per_city = rows.groupBy(*CITY_KEY).agg(
        F.min("country").alias("country"),
        F.avg(F.when(early, F.col("avg_temp"))).alias("early"),
        F.avg(F.when(late, F.col("avg_temp"))).alias("late"),
    ).where(F.col("early").isNotNull() & F.col("late").isNotNull())
    ranked = per_city.select(*CITY_KEY, "country", (F.col("late") - F.col("early")).alias("warming"))
    order = [F.col("warming").desc(), F.col("city"), F.col("latitude"), F.col("longitude")]
    top = ranked.orderBy(*order).limit(k)
    # The window runs over the k rows that survive the limit only.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "city", "latitude", "longitude", "country", "warming")


TOP_WARMING_CITIES_SQL = f"""
WITH c AS (
  SELECT city, latitude, longitude, min(country) AS country,
         avg(CASE WHEN dt BETWEEN DATE '1951-01-01' AND DATE '1980-12-01' THEN avg_temp END) AS early,
         avg(CASE WHEN dt BETWEEN DATE '1984-01-01' AND DATE '2013-12-01' THEN avg_temp END) AS late
  FROM city_temps WHERE {USABLE} GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY late - early DESC, city, latitude, longitude) AS INTEGER) AS rank,
       city, latitude, longitude, country, late - early AS warming
FROM c WHERE early IS NOT NULL AND late IS NOT NULL
ORDER BY warming DESC, city, latitude, longitude LIMIT 10
"""


def with_normals(city: DataFrame, *places: Column) -> DataFrame:
    """City readings, each with its city's 1951-1980 ``normal`` for the calendar
    month; readings without one are left out. ``places`` are further columns made
    from the city's key, once a city.

    The normals are one row per city. Within its bounds that table is sent to the
    readings, which stay where they are.
    """
    monthly = [F.avg(F.when(F.month("dt") == m, F.col("avg_temp"))) for m in range(1, 13)]
    normals = city.where(in_reference_period("dt", 1951, 1980)).groupBy(*CITY_KEY).agg(
        F.array(*monthly).alias("normals")).select("*", *places).withColumnsRenamed({c: f"_{c}" for c in CITY_KEY})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CITY_KEY]
    return city.join(broadcast_if_bounded(normals), same).withColumn(
        "normal", F.get("normals", F.month("dt") - 1)).where("normal IS NOT NULL").drop(
        "normals", *[f"_{c}" for c in CITY_KEY])


def month_sums(city: DataFrame, *groups: Column | str) -> DataFrame:
    """City readings as sums (``total``) and counts (``n``) per city, calendar
    month and further groups, each with its city's 1951-1980 ``normal`` for that
    month; rows without a normal are left out.

    One scan suffices, since every sum carries its share of the normal. The
    mean anomaly of any rows is sum(total - n * normal) / sum(n).
    """
    reference = F.when(in_reference_period("dt", 1951, 1980), F.col("avg_temp"))
    partial = city.groupBy(*CITY_KEY, F.month("dt").alias("month"), *groups).agg(
        F.count(F.lit(1)).alias("n"), F.sum("avg_temp").alias("total"),
        F.count(reference).alias("normal_n"), F.sum(reference).alias("normal_total"))
    # A window holds the groups of one city and month, not its readings.
    months = Window.partitionBy(*CITY_KEY, "month")
    normal = F.try_divide(F.sum("normal_total").over(months), F.sum("normal_n").over(months))
    return partial.withColumn("normal", normal).where("normal IS NOT NULL").drop("normal_n", "normal_total")


def city_anomaly_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and decade, the mean difference of its usable readings from
    the city's own 1951-1980 normal for each reading's calendar month, with
    the number of readings behind it (months without a normal left out)."""
    city = climate.usable(tables.city_temps(spark, data_dir)).dropna(subset=CITY_KEY)
    return month_sums(city, "country", decade_of("dt").alias("decade")).groupBy(*CITY_KEY, "decade").agg(
        F.min("country").alias("country"), F.sum("n").alias("n"),
        (F.sum(F.col("total") - F.col("n") * F.col("normal")) / F.sum("n")).alias("mean_anomaly")).select(
        *CITY_KEY, "country", "decade", "n", "mean_anomaly")


CITY_ANOMALY_BY_DECADE_SQL = f"""
WITH u AS (SELECT * FROM city_temps WHERE {USABLE}),
c AS (SELECT city, latitude, longitude, month(dt) AS m, avg(avg_temp) AS normal FROM u
      WHERE dt BETWEEN DATE '1951-01-01' AND DATE '1980-12-01' GROUP BY 1, 2, 3, 4),
p AS (SELECT city, latitude, longitude, CAST(floor(year(dt) / 10) * 10 AS INTEGER) AS decade, month(dt) AS m,
             min(country) AS country, count(*) AS n, sum(avg_temp) AS total FROM u GROUP BY 1, 2, 3, 4, 5)
SELECT p.city, p.latitude, p.longitude, min(country) AS country, decade, sum(n) AS n,
       sum(total - n * normal) / sum(n) AS mean_anomaly
FROM p JOIN c ON p.city = c.city AND p.latitude = c.latitude AND p.longitude = c.longitude AND p.m = c.m
GROUP BY 1, 2, 3, 5
"""


def band_warming_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ten-degree latitude band and decade, the mean difference of city
    readings from each city's own 1951-1980 normal for their calendar month,
    with the cities and readings behind it. Readings without a normal and
    places without a readable latitude are left out."""
    city = climate.usable(tables.city_temps(spark, data_dir))
    city = city.withColumn("lat_deg", signed_coordinate("latitude")).where("lat_deg IS NOT NULL")
    band = (F.floor(F.col("lat_deg") / 10) * 10).cast("int").alias("band")
    per_city = month_sums(city, band, decade_of("dt").alias("decade")).groupBy(*CITY_KEY, "band", "decade").agg(
        F.sum("n").alias("n"), F.sum(F.col("total") - F.col("n") * F.col("normal")).alias("gap"))
    return per_city.groupBy("band", "decade").agg(
        F.count(F.lit(1)).alias("cities"), F.sum("n").alias("n"), (F.sum("gap") / F.sum("n")).alias("mean_anomaly"))


BAND_WARMING_BY_DECADE_SQL = f"""
WITH u AS (
  SELECT *, (CASE WHEN right(latitude, 1) IN ('S', 'W') THEN -1 ELSE 1 END)
         * TRY_CAST(left(latitude, length(latitude) - 1) AS DOUBLE) AS lat_deg
  FROM city_temps WHERE {USABLE} AND regexp_matches(latitude, '^[0-9]+\\.[0-9]+[A-Za-z]$')),
c AS (SELECT city, latitude, longitude, month(dt) AS m, avg(avg_temp) AS normal FROM u
      WHERE dt BETWEEN DATE '1951-01-01' AND DATE '1980-12-01' GROUP BY 1, 2, 3, 4),
a AS (
  SELECT {{'city': u.city, 'latitude': u.latitude, 'longitude': u.longitude}} AS place,
         CAST(floor(lat_deg / 10) * 10 AS INTEGER) AS band,
         CAST(floor(year(dt) / 10) * 10 AS INTEGER) AS decade, avg_temp - normal AS anomaly
  FROM u JOIN c ON u.city IS NOT DISTINCT FROM c.city AND u.latitude = c.latitude
    AND u.longitude IS NOT DISTINCT FROM c.longitude AND month(dt) = c.m)
SELECT band, decade, count(DISTINCT place) AS cities, count(*) AS n, avg(anomaly) AS mean_anomaly
FROM a GROUP BY 1, 2
"""


def hemisphere_anomaly_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hemisphere ('N' or 'S') and year, the mean difference of usable
    city readings from each city's own 1951-1980 normal for the reading's
    calendar month, with the number of readings behind it."""
    city = climate.usable(tables.city_temps(spark, data_dir)).dropna(subset=CITY_KEY)
    rows = with_normals(city.where(hemisphere("latitude").isNotNull()))
    return rows.groupBy(hemisphere("latitude").alias("hemisphere"), F.year("dt").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("avg_temp") - F.col("normal")).alias("mean_anomaly"))


HEMISPHERE_ANOMALY_BY_YEAR_SQL = f"""
WITH u AS (SELECT * FROM city_temps WHERE {USABLE} AND right(latitude, 1) IN ('N', 'S')),
c AS (SELECT city, latitude, longitude, month(dt) AS m, avg(avg_temp) AS normal FROM u
      WHERE dt BETWEEN DATE '1951-01-01' AND DATE '1980-12-01' GROUP BY 1, 2, 3, 4),
p AS (SELECT city, latitude, longitude, year(dt) AS yr, month(dt) AS m, count(*) AS n, sum(avg_temp) AS total
      FROM u GROUP BY 1, 2, 3, 4, 5)
SELECT right(p.latitude, 1) AS hemisphere, CAST(yr AS INTEGER) AS year, sum(n) AS n,
       sum(total - n * normal) / sum(n) AS mean_anomaly
FROM p JOIN c ON p.city = c.city AND p.latitude = c.latitude AND p.longitude = c.longitude AND p.m = c.m
GROUP BY 1, 2
"""


def state_anomaly_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year, the mean difference of its usable readings from the
    state's own 1951-1980 normal for each reading's calendar month, beside the
    same measure for its country, and the difference between the two
    (regional departure). Both panels are reduced to sums and counts per
    (entity, year, month) before they meet their normals."""
    def anomalies(panel: DataFrame, keys: list[str], name: str) -> DataFrame:
        rows = climate.usable(panel)
        month = F.month("dt")
        normals = rows.where(in_reference_period("dt", 1951, 1980)).groupBy(*keys, month.alias("month")).agg(
            F.avg("avg_temp").alias("normal"))
        partial = rows.groupBy(*keys, F.year("dt").alias("year"), month.alias("month")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("avg_temp").alias("total"))
        return partial.join(normals, [*keys, "month"]).groupBy(*keys, "year").agg(
            F.sum("n").alias(f"{name}_n"),
            (F.sum(F.col("total") - F.col("n") * F.col("normal")) / F.sum("n")).alias(f"{name}_anomaly"))

    state = anomalies(tables.state_temps(spark, data_dir), ["state", "country"], "state")
    country = anomalies(tables.country_temps(spark, data_dir), ["country"], "country")
    joined = state.join(country, ["country", "year"], "left")
    return joined.select(
        "state", "country", F.col("year").cast("int").alias("year"), F.col("state_n").alias("n"),
        "state_anomaly", "country_anomaly",
        (F.col("state_anomaly") - F.col("country_anomaly")).alias("departure"))


def _anomaly_sql(table: str, keys: str, prefix: str) -> str:
    return f"""
  {prefix}_c AS (SELECT {keys}, month(dt) AS m, avg(avg_temp) AS normal FROM {table}
         WHERE {USABLE} AND dt BETWEEN DATE '1951-01-01' AND DATE '1980-12-01' GROUP BY ALL),
  {prefix}_p AS (SELECT {keys}, year(dt) AS yr, month(dt) AS m, count(*) AS n, sum(avg_temp) AS total
         FROM {table} WHERE {USABLE} GROUP BY ALL),
  {prefix}_a AS (SELECT {", ".join(f"p.{k.strip()}" for k in keys.split(","))}, yr, sum(n) AS n,
                sum(total - n * normal) / sum(n) AS anomaly
         FROM {prefix}_p p JOIN {prefix}_c c USING ({keys}, m) GROUP BY ALL)"""


STATE_ANOMALY_BY_YEAR_SQL = f"""
WITH {_anomaly_sql("state_temps", "state, country", "s").strip()},
{_anomaly_sql("country_temps", "country", "k").strip()}
SELECT s.state, s.country, CAST(s.yr AS INTEGER) AS year, s.n, s.anomaly AS state_anomaly,
       k.anomaly AS country_anomaly, s.anomaly - k.anomaly AS departure
FROM s_a s LEFT JOIN k_a k ON s.country = k.country AND s.yr = k.yr
"""


def largest_deviation_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the reading farthest from the global land mean of its
    month; ties to the later month, then larger reading, then larger
    baseline. The global series (one row per month) is broadcast after a
    size check, and the winner per country is a struct maximum, reduced
    map-side."""
    panel = climate.usable(tables.country_temps(spark, data_dir)).select("country", "dt", "avg_temp")
    base = tables.global_temps(spark, data_dir).where(is_usable("land_avg_temp")).select(
        "dt", F.col("land_avg_temp").alias("baseline_value"))
    pairs = panel.join(broadcast_if_bounded(base), "dt").withColumn(
        "gap", abs_gap("avg_temp", "baseline_value"))
    best = pairs.groupBy("country").agg(
        F.max(F.struct("gap", "dt", "avg_temp", "baseline_value")).alias("b"))
    return best.select("country", "b.dt", "b.avg_temp", "b.baseline_value", "b.gap")


LARGEST_DEVIATION_BY_COUNTRY_SQL = """
WITH p AS (
  SELECT c.country, c.dt, c.avg_temp, g.land_avg_temp AS baseline_value,
         abs(c.avg_temp - g.land_avg_temp) AS gap
  FROM country_temps c JOIN global_temps g ON c.dt = g.dt
  WHERE c.avg_temp IS NOT NULL AND NOT isnan(c.avg_temp)
    AND g.land_avg_temp IS NOT NULL AND NOT isnan(g.land_avg_temp))
SELECT country, dt, avg_temp, baseline_value, gap FROM (
  SELECT *, row_number() OVER (PARTITION BY country
    ORDER BY gap DESC, dt DESC, avg_temp DESC, baseline_value DESC) AS rn FROM p) WHERE rn = 1
"""


def city_vs_country_deviation(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Every (city reading, country reading) pair of the same country and
    month differing by more than the threshold; repeated rows on either side
    give repeated pairs."""
    city = climate.usable(tables.city_temps(spark, data_dir)).select(
        *CITY_KEY, "country", "dt", F.col("avg_temp").alias("city_temp"))
    country = climate.usable(tables.country_temps(spark, data_dir)).select(
        "country", "dt", F.col("avg_temp").alias("country_temp"))
    pairs = city.join(country, ["country", "dt"]).withColumn("gap", abs_gap("city_temp", "country_temp"))
    return pairs.where(F.col("gap") > threshold).select(
        *CITY_KEY, "country", "dt", "city_temp", "country_temp", "gap")


CITY_VS_COUNTRY_DEVIATION_SQL = """
SELECT ci.city, ci.latitude, ci.longitude, ci.country, ci.dt, ci.avg_temp AS city_temp,
       co.avg_temp AS country_temp, abs(ci.avg_temp - co.avg_temp) AS gap
FROM city_temps ci JOIN country_temps co ON ci.country = co.country AND ci.dt = co.dt
WHERE ci.avg_temp IS NOT NULL AND NOT isnan(ci.avg_temp)
  AND co.avg_temp IS NOT NULL AND NOT isnan(co.avg_temp)
  AND abs(ci.avg_temp - co.avg_temp) > 5
"""


def state_vs_country_deviation(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Per (state, country): pairs with the country's reading of the same month,
    how many differ by more than the threshold, and the widest gap."""
    state = climate.usable(tables.state_temps(spark, data_dir)).select(
        "state", "country", "dt", F.col("avg_temp").alias("state_temp"))
    country = climate.usable(tables.country_temps(spark, data_dir)).select(
        "country", "dt", F.col("avg_temp").alias("country_temp"))
    gap = abs_gap("state_temp", "country_temp")
    return state.join(country, ["country", "dt"]).groupBy("state", "country").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(gap > threshold).alias("deviating"),
        F.max(gap).alias("max_gap"))


STATE_VS_COUNTRY_DEVIATION_SQL = """
SELECT s.state, s.country, count(*) AS pairs,
       count(*) FILTER (WHERE abs(s.avg_temp - c.avg_temp) > 5) AS deviating,
       max(abs(s.avg_temp - c.avg_temp)) AS max_gap
FROM state_temps s JOIN country_temps c ON s.country = c.country AND s.dt = c.dt
WHERE s.avg_temp IS NOT NULL AND NOT isnan(s.avg_temp)
  AND c.avg_temp IS NOT NULL AND NOT isnan(c.avg_temp)
GROUP BY 1, 2
"""


def city_mean_vs_country_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (country, month), the mean of its cities' readings beside the
    country's own mean. Both sides are reduced to one row per (country, dt)
    before they meet."""
    city = climate.usable(tables.city_temps(spark, data_dir)).groupBy("country", "dt").agg(
        F.avg("avg_temp").alias("city_mean"), F.count(F.lit(1)).alias("city_rows"))
    country = climate.usable(tables.country_temps(spark, data_dir)).groupBy("country", "dt").agg(
        F.avg("avg_temp").alias("country_mean"))
    return city.join(country, ["country", "dt"]).select(
        "country", "dt", "city_mean", "city_rows", "country_mean",
        (F.col("city_mean") - F.col("country_mean")).alias("diff"))


CITY_MEAN_VS_COUNTRY_MEAN_SQL = f"""
WITH ci AS (SELECT country, dt, avg(avg_temp) AS city_mean, count(*) AS city_rows
            FROM city_temps WHERE {USABLE} GROUP BY 1, 2),
co AS (SELECT country, dt, avg(avg_temp) AS country_mean FROM country_temps WHERE {USABLE} GROUP BY 1, 2)
SELECT ci.country, ci.dt, city_mean, city_rows, country_mean, city_mean - country_mean AS diff
FROM ci JOIN co ON ci.country = co.country AND ci.dt = co.dt
"""


def hemisphere_mean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean city temperature per hemisphere ('N' or 'S' by the
    latitude's letter)."""
    rows = climate.usable(tables.city_temps(spark, data_dir)).select(
        "dt", hemisphere("latitude").alias("hemisphere"), "avg_temp").where(
        F.col("hemisphere").isNotNull())
    return rows.groupBy("dt", "hemisphere").agg(
        F.count(F.lit(1)).alias("n"), F.avg("avg_temp").alias("mean_temp"))


HEMISPHERE_MEAN_SERIES_SQL = f"""
SELECT dt, right(latitude, 1) AS hemisphere, count(*) AS n, avg(avg_temp) AS mean_temp
FROM city_temps WHERE {USABLE} AND right(latitude, 1) IN ('N', 'S') GROUP BY 1, 2
"""


def latitude_band_decade_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean city temperature per decade and ten-degree band of signed latitude.

    Readings are first reduced per (decade, latitude text) to a sum and a
    count, so the coordinate text is parsed once per distinct latitude and
    decade rather than once per reading; the partial states are then merged
    per band."""
    rows = climate.usable(tables.city_temps(spark, data_dir))
    per_lat = rows.groupBy(decade_of("dt").alias("decade"), "latitude").agg(
        F.count(F.lit(1)).alias("n"), F.sum("avg_temp").alias("total"))
    banded = per_lat.select(
        "decade", (F.floor(signed_coordinate("latitude") / 10) * 10).cast("int").alias("band"),
        "n", "total").where(F.col("band").isNotNull())
    return banded.groupBy("decade", "band").agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_temp"))


LATITUDE_BAND_DECADE_MEANS_SQL = f"""
WITH r AS (
  SELECT CAST(floor(year(dt) / 10) * 10 AS INTEGER) AS decade,
         CAST(floor((CASE WHEN right(latitude, 1) = 'S' THEN -1 ELSE 1 END)
              * CAST(regexp_extract(latitude, '^([0-9]+\\.[0-9]+)[A-Za-z]$', 1) AS DOUBLE) / 10) * 10 AS INTEGER) AS band,
         avg_temp
  FROM city_temps WHERE {USABLE} AND regexp_matches(latitude, '^[0-9]+\\.[0-9]+[A-Za-z]$'))
SELECT decade, band, count(*) AS n, avg(avg_temp) AS mean_temp FROM r GROUP BY 1, 2
"""


def land_vs_ocean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean of land-only minus land-and-sea global averages."""
    g = tables.global_temps(spark, data_dir).where(
        is_usable("land_avg_temp") & is_usable("land_ocean_avg_temp"))
    return g.groupBy(F.year("dt").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.col("land_avg_temp") - F.col("land_ocean_avg_temp")).alias("mean_gap"))


LAND_VS_OCEAN_GAP_SQL = """
SELECT CAST(year(dt) AS INTEGER) AS year, count(*) AS months,
       avg(land_avg_temp - land_ocean_avg_temp) AS mean_gap
FROM global_temps
WHERE land_avg_temp IS NOT NULL AND NOT isnan(land_avg_temp)
  AND land_ocean_avg_temp IS NOT NULL AND NOT isnan(land_ocean_avg_temp)
GROUP BY 1
"""


def diurnal_range_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean of the global land daily range, maximum minus minimum."""
    g = tables.global_temps(spark, data_dir).where(
        is_usable("land_max_temp") & is_usable("land_min_temp"))
    return g.groupBy(F.year("dt").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(F.col("land_max_temp") - F.col("land_min_temp")).alias("mean_range"))


DIURNAL_RANGE_BY_YEAR_SQL = """
SELECT CAST(year(dt) AS INTEGER) AS year, count(*) AS months,
       avg(land_max_temp - land_min_temp) AS mean_range
FROM global_temps
WHERE land_max_temp IS NOT NULL AND NOT isnan(land_max_temp)
  AND land_min_temp IS NOT NULL AND NOT isnan(land_min_temp)
GROUP BY 1
"""


def approx_quantiles_global(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Deciles of every usable city reading from one mergeable quantile sketch
    (rank error about n / accuracy)."""
    rows = climate.usable(tables.city_temps(spark, data_dir))
    qs = F.array(*[F.lit(q) for q in DECILES])
    sketch = rows.agg(F.percentile_approx("avg_temp", qs, accuracy).alias("values"))
    return sketch.select(F.posexplode("values").alias("i", "value")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), "value")


def approx_city_count_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: exact row count and the number of distinct cities.

    Cities are counted from a map-side deduplicated (country, city) key set:
    there are thousands of cities against millions of rows, so shipping the
    distinct keys is smaller than shipping one cardinality sketch per country
    per task, and the count it gives is exact.
    """
    city = tables.city_temps(spark, data_dir)
    per_city = city.groupBy("country", *CITY_KEY).agg(F.count(F.lit(1)).alias("rows"))
    return per_city.groupBy("country").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("cities"))


APPROX_CITY_COUNT_BY_COUNTRY_SQL = """
SELECT country, count(*) AS rows, count(DISTINCT (city, latitude, longitude)) AS cities
FROM city_temps GROUP BY country
"""


def duplicate_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names shared by several locations, with their countries sorted."""
    city = tables.city_temps(spark, data_dir)
    places = city.groupBy("city", "latitude", "longitude").agg(
        F.collect_set("country").alias("countries"))
    names = places.groupBy("city").agg(
        F.count(F.lit(1)).alias("locations"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("countries")))).alias("countries"))
    return names.where(F.col("locations") >= 2)


DUPLICATE_CITY_NAMES_SQL = """
SELECT city, count(DISTINCT (latitude, longitude)) AS locations,
       list_sort(list(DISTINCT country)) AS countries
FROM city_temps GROUP BY city HAVING count(DISTINCT (latitude, longitude)) >= 2
"""


def parse_city_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city list with signed decimal coordinates and its row count."""
    city = tables.city_temps(spark, data_dir)
    places = city.groupBy("city", "latitude", "longitude", "country").agg(
        F.count(F.lit(1)).alias("rows"))
    return places.select("city", "latitude", "longitude", "country",
                         signed_coordinate("latitude").alias("lat_deg"),
                         signed_coordinate("longitude").alias("lon_deg"), "rows")


PARSE_CITY_COORDINATES_SQL = """
SELECT city, latitude, longitude, country,
       CASE WHEN regexp_matches(latitude, '^[0-9]+\\.[0-9]+[A-Za-z]$') THEN
         (CASE WHEN right(latitude, 1) IN ('S', 'W') THEN -1 ELSE 1 END)
         * CAST(left(latitude, length(latitude) - 1) AS DOUBLE) END AS lat_deg,
       CASE WHEN regexp_matches(longitude, '^[0-9]+\\.[0-9]+[A-Za-z]$') THEN
         (CASE WHEN right(longitude, 1) IN ('S', 'W') THEN -1 ELSE 1 END)
         * CAST(left(longitude, length(longitude) - 1) AS DOUBLE) END AS lon_deg,
       count(*) AS rows
FROM city_temps GROUP BY 1, 2, 3, 4
"""


def unified_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country, state and city panels stacked into one long table with a
    level column; a union of scans, no shuffle."""
    cols = ["dt", "avg_temp", "avg_temp_uncertainty", "loaded_at"]

    def level(df: DataFrame, name: str, entity: str) -> DataFrame:
        return df.select(F.lit(name).alias("level"), F.col(entity).alias("entity"), "country",
                         *cols)

    return (level(tables.country_temps(spark, data_dir), "country", "country")
            .unionByName(level(tables.state_temps(spark, data_dir), "state", "state"))
            .unionByName(level(tables.city_temps(spark, data_dir), "city", "city")))


UNIFIED_PANEL_SQL = """
SELECT 'country' AS level, country AS entity, country, dt, avg_temp, avg_temp_uncertainty, loaded_at FROM country_temps
UNION ALL
SELECT 'state', state, country, dt, avg_temp, avg_temp_uncertainty, loaded_at FROM state_temps
UNION ALL
SELECT 'city', city, country, dt, avg_temp, avg_temp_uncertainty, loaded_at FROM city_temps
"""
