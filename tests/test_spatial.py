import pytest

from isotherm.plans import spatial as sp
from tests.conftest import check_against_sql, duck_rows

CASES = [
    (sp.top_warming_cities, sp.TOP_WARMING_CITIES_SQL),
    (sp.band_warming_by_decade, sp.BAND_WARMING_BY_DECADE_SQL),
    (sp.largest_deviation_by_country, sp.LARGEST_DEVIATION_BY_COUNTRY_SQL),
    (sp.city_vs_country_deviation, sp.CITY_VS_COUNTRY_DEVIATION_SQL),
    (sp.state_vs_country_deviation, sp.STATE_VS_COUNTRY_DEVIATION_SQL),
    (sp.city_mean_vs_country_mean, sp.CITY_MEAN_VS_COUNTRY_MEAN_SQL),
    (sp.hemisphere_mean_series, sp.HEMISPHERE_MEAN_SERIES_SQL),
    (sp.latitude_band_decade_means, sp.LATITUDE_BAND_DECADE_MEANS_SQL),
    (sp.land_vs_ocean_gap, sp.LAND_VS_OCEAN_GAP_SQL),
    (sp.diurnal_range_by_year, sp.DIURNAL_RANGE_BY_YEAR_SQL),
    (sp.approx_city_count_by_country, sp.APPROX_CITY_COUNT_BY_COUNTRY_SQL),
    (sp.duplicate_city_names, sp.DUPLICATE_CITY_NAMES_SQL),
    (sp.parse_city_coordinates, sp.PARSE_CITY_COORDINATES_SQL),
    (sp.unified_panel, sp.UNIFIED_PANEL_SQL),
    (sp.city_anomaly_by_decade, sp.CITY_ANOMALY_BY_DECADE_SQL),
    (sp.state_anomaly_by_year, sp.STATE_ANOMALY_BY_YEAR_SQL),
    (sp.hemisphere_anomaly_by_year, sp.HEMISPHERE_ANOMALY_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_deciles_within_rank_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = sp.approx_quantiles_global(spark, data_dir).orderBy("q").collect()
    assert [r.q for r in rows] == sp.DECILES
    values = [v for (v,) in duck_rows(
        "SELECT avg_temp FROM city_temps WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp) "
        "ORDER BY avg_temp", data_dir)]
    n = len(values)
    got = [r.value for r in rows]
    assert got == sorted(got)
    for r in rows:
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert min(abs(k - r.q * n) for k in ranks) <= 0.005 * n + 1


def test_signed_coordinates(spark):
    from isotherm.functions.columns import signed_coordinate
    df = spark.createDataFrame([("39.69N",), ("51.11S",), ("138.17W",), ("8.5E",), ("12N",), ("x",), ("1.5N\n",)], "t string")
    got = [r[0] for r in df.select(signed_coordinate("t")).collect()]
    assert got == [39.69, -51.11, -138.17, 8.5, None, None, None]
