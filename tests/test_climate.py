import math

import pytest

from isotherm.plans import climate as cl
from tests.conftest import check_against_sql, duck_rows

CASES = [
    (cl.annual_mean_by_country, cl.ANNUAL_MEAN_BY_COUNTRY_SQL, 9),
    (cl.monthly_climatology_by_country, cl.MONTHLY_CLIMATOLOGY_BY_COUNTRY_SQL, 9),
    (cl.anomaly_vs_reference_period, cl.ANOMALY_VS_REFERENCE_PERIOD_SQL, 9),
    (cl.warming_trend_by_country, cl.WARMING_TREND_BY_COUNTRY_SQL, 6),
    (cl.hottest_year_by_country, cl.HOTTEST_YEAR_BY_COUNTRY_SQL, 9),
    (cl.record_high_months, cl.RECORD_HIGH_MONTHS_SQL, 9),
    (cl.seasonal_amplitude_by_country, cl.SEASONAL_AMPLITUDE_BY_COUNTRY_SQL, 9),
    (cl.decade_country_ranking, cl.DECADE_COUNTRY_RANKING_SQL, 9),
    (cl.extreme_months_top_k, cl.EXTREME_MONTHS_TOP_K_SQL, 9),
    (cl.uncertainty_by_decade, cl.UNCERTAINTY_BY_DECADE_SQL, 9),
    (cl.uncertainty_weighted_mean, cl.UNCERTAINTY_WEIGHTED_MEAN_SQL, 9),
    (cl.cold_streaks, cl.COLD_STREAKS_SQL, 9),
    (cl.gap_fill_interpolation, cl.GAP_FILL_INTERPOLATION_SQL, 9),
    (cl.seasonal_trend_fit, cl.SEASONAL_TREND_FIT_SQL, 5),
    (cl.uncertainty_weighted_trend, cl.UNCERTAINTY_WEIGHTED_TREND_SQL, 6),
    (cl.annual_anomaly_by_country, cl.ANNUAL_ANOMALY_BY_COUNTRY_SQL, 9),
    (cl.global_anomaly_by_year, cl.GLOBAL_ANOMALY_BY_YEAR_SQL, 9),
]


@pytest.mark.parametrize("job,sql,digits", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql, digits):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), sql, data_dir, digits=digits)


def test_extreme_months_ranked_in_order(spark, sf001):
    rows = cl.extreme_months_top_k(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    temps = [r.avg_temp for r in rows]
    assert temps == sorted(temps, reverse=True)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_median_rank_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.country: (r.n, r.median_temp) for r in cl.approx_median_by_country(spark, data_dir).collect()}
    exact = duck_rows(
        "SELECT country, list(avg_temp ORDER BY avg_temp) FROM country_temps "
        "WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp) GROUP BY country", data_dir)
    assert len(got) == len(exact)
    for country, values in exact:
        n, median = got[country]
        assert n == len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == median]
        assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1


def test_forecast_follows_series_end(spark, sf001):
    fc = cl.temperature_forecast(spark, sf001)
    rows = fc.collect()
    fitted = {r.country for r in cl.seasonal_trend_fit(spark, sf001).collect()}
    assert {r.country for r in rows} == fitted
    assert len(rows) == 12 * len(fitted)
    for r in rows:
        assert r.lower <= r.forecast_temp <= r.upper
        assert not math.isnan(r.forecast_temp)


@pytest.mark.parametrize("slices", [1, 3, 16])
def test_rank_within_equals_window_rank(spark, slices):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from isotherm.operators.ranking import rank_within
    rows = [(g, float(v)) for g in range(4) for v in [5, 3, 3, 9, 1, 9, 2, 2, 2, 7][g:]]
    df = spark.createDataFrame(rows, "g int, v double")
    got = sorted(tuple(r) for r in rank_within(df, "g", "v", slices=slices).collect())
    expected = sorted(tuple(r) for r in df.withColumn(
        "rank", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())).cast("int")).collect())
    assert got == expected


def test_seasonal_fit_skips_unidentifiable_slope(spark):
    """Made-up series: one reading per calendar month cannot fix a slope."""
    import datetime
    from isotherm.operators.climate import seasonal_trend
    rows = [(datetime.date(1950, m, 1), float(m), "Solo") for m in range(1, 13)]
    rows += [(datetime.date(y, m, 1), float(m + (y - 1950) * 0.1), "Many") for y in range(1950, 1953)
             for m in range(1, 13)]
    df = spark.createDataFrame(rows, "dt date, avg_temp double, country string")
    got = {r.country: r for r in seasonal_trend(df).collect()}
    assert set(got) == {"Many"}
    assert got["Many"].slope_per_century == pytest.approx(10.0)
