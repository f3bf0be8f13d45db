"""The parts of each deviation and the common country series, against SQL and a
plain least-squares fit; the refreshed report against SQL and a second run."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.plans import composition, refresh
from tests.conftest import assert_close_rows, duck_rows

FOLDERS = pytest.mark.parametrize("folder", ["sf001", "odd"])


@FOLDERS
def test_causes_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = composition.deviation_causes(spark, data_dir).collect()
    assert rows
    assert_close_rows(rows, duck_rows(composition.DEVIATION_CAUSES_SQL, data_dir))


def _fit(readings):
    """Common values by a least-squares fit with a column per country and month."""
    found = {}
    for m in range(1, 13):
        rows = [r for r in readings if r[1].month == m]
        days, countries = sorted({r[1] for r in rows}), sorted({r[0] for r in rows})
        if not days:
            continue
        a = np.zeros((len(rows), len(days) + len(countries)))
        for i, (country, dt, _) in enumerate(rows):
            a[i, days.index(dt)] = a[i, len(days) + countries.index(country)] = 1
        x = np.linalg.lstsq(a, np.array([r[2] for r in rows]), rcond=None)[0]
        group = {d: {d} for d in days}
        for c in countries:
            joined = set().union(*(group[r[1]] for r in rows if r[0] == c))
            group.update(dict.fromkeys(joined, joined))
        for i, d in enumerate(days):
            found[d] = (len({r[0] for r in rows if r[1] == d}), x[i] - np.mean([x[days.index(o)] for o in group[d]]))
    return found


def _check_common(rows, readings):
    want = _fit(readings)
    assert sorted(r.dt for r in rows) == sorted(want)
    for r in rows:
        assert r.countries == want[r.dt][0] and abs(r.common_value - want[r.dt][1]) < 1e-7


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_common_series_is_the_least_squares_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    readings = duck_rows("SELECT country, dt, avg_temp FROM country_temps WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp)", data_dir)
    _check_common(composition.common_country_series(spark, data_dir).collect(), readings)


def test_common_series_of_separate_sets(spark, tmp_path):
    """Made-up countries: two linked through a third, one apart, one month alone,
    a repeated reading and a constant added to one country."""
    def january(country, years, level):
        return [(country, date(y, 1, 1), level + (y % 7) * 0.5) for y in years]

    readings = (january("a", [1900, 1901], 3.0) + january("b", [1901, 1902], 20.0) + january("c", [1902, 1903, 1902], -5.0)
                + january("d", [1910, 1912], 1.0) + january("e", [1920], 7.0))
    results = []
    for shift in (0.0, 1000.0):
        path = str(tmp_path / f"s{shift:.0f}")
        spark.createDataFrame(readings, "country string, dt date, avg_temp double").select(
            "dt", (F.col("avg_temp") + F.when(F.col("country") == "b", shift).otherwise(0.0)).alias("avg_temp"),
            F.lit(0.1).alias("avg_temp_uncertainty"), "country", F.current_timestamp().alias("loaded_at")).write.parquet(
            f"{path}/country_temps.parquet")
        results.append(sorted(composition.common_country_series(spark, path).collect()))
        _check_common(results[-1], readings)
    assert_close_rows(*results)


@FOLDERS
def test_refresh_matches_sql_and_a_second_run_changes_nothing(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    rows = refresh.deviation_report_refresh(spark, data_dir, str(tmp_path / "store")).collect()
    assert rows
    assert_close_rows(rows, duck_rows(refresh.DEVIATION_REPORT_REFRESH_SQL, data_dir))
    again = refresh.deviation_report_refresh(spark, data_dir, str(tmp_path / "store")).collect()
    assert {r.status for r in again} == {"same"}
    assert {r.dt for r in again} == {r.dt for r in rows if r.new_gap is not None}
