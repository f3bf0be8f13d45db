"""Checks that do not share the jobs' formulation: a direct least-squares
solve, a plain-Python deviation search over delivered lines, and partition
reads of the stored panel."""

import math
from collections import defaultdict

import numpy as np
import pytest

from isotherm.plans import climate
from isotherm.sources.tables import landing_lines
from tests.conftest import duck_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_seasonal_fit_equals_lstsq(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = duck_rows("SELECT country, dt, avg_temp FROM country_temps WHERE avg_temp IS NOT NULL "
                     "AND NOT isnan(avg_temp) AND dt >= DATE '1900-01-01'", data_dir)
    by_country = defaultdict(list)
    for c, d, v in rows:
        by_country[c].append((d, v))
    got = {r.country: r for r in climate.seasonal_trend_fit(spark, data_dir).collect()}
    checked = 0
    for c, pts in by_country.items():
        months = {d.month for d, _ in pts}
        if len(months) < 12:
            assert c not in got
            continue
        # Columns: intercept, slope, and eleven offsets with December = -(sum of the others).
        x = np.zeros((len(pts), 13))
        y = np.array([v for _, v in pts])
        for i, (d, _) in enumerate(pts):
            x[i, 0] = 1.0
            x[i, 1] = (d.year - 1900) + (d.month - 1) / 12
            if d.month < 12:
                x[i, 1 + d.month] = 1.0
            else:
                x[i, 2:13] = -1.0
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        effects = list(beta[2:13]) + [-sum(beta[2:13])]
        resid = y - x @ beta
        r = got[c]
        assert r.n == len(pts)
        assert r.intercept == pytest.approx(beta[0], abs=1e-6)
        assert r.slope_per_century == pytest.approx(100 * beta[1], abs=1e-6)
        assert r.month_effects == pytest.approx(effects, abs=1e-6)
        assert r.residual_std == pytest.approx(math.sqrt(np.mean(resid ** 2)), abs=1e-6)
        checked += 1
    assert checked > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecast_beats_flat_mean_on_held_out_year(spark, request, folder):
    from pyspark.sql import functions as F
    from isotherm.sources.tables import country_temps
    data_dir = request.getfixturevalue(folder)
    panel = country_temps(spark, data_dir)
    train = panel.where(F.col("dt") <= F.lit("2012-09-01").cast("date"))
    fc = {(r.country, r.dt): r.forecast_temp for r in climate.forecast_after_series(train).collect()}
    actual = duck_rows("SELECT country, dt, avg(avg_temp) FROM country_temps WHERE avg_temp IS NOT NULL "
                       "AND NOT isnan(avg_temp) AND dt > DATE '2012-09-01' GROUP BY 1, 2", data_dir)
    flat = dict(duck_rows("SELECT country, avg(avg_temp) FROM country_temps WHERE avg_temp IS NOT NULL "
                          "AND NOT isnan(avg_temp) AND dt <= DATE '2012-09-01' AND dt >= DATE '1900-01-01' "
                          "GROUP BY 1", data_dir))
    pairs = [(fc[(c, d)], flat[c], v) for c, d, v in actual if (c, d) in fc]
    assert len(pairs) >= 12
    model_err = sum(abs(f - v) for f, _, v in pairs) / len(pairs)
    flat_err = sum(abs(m - v) for _, m, v in pairs) / len(pairs)
    assert model_err < flat_err


def test_weighted_trend_equals_numpy_weighted_fit(spark, sf001):
    rows = duck_rows("SELECT country, year(dt), avg_temp, avg_temp_uncertainty FROM country_temps "
                     "WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp) AND avg_temp_uncertainty > 0 "
                     "AND NOT isnan(avg_temp_uncertainty) AND year(dt) BETWEEN 1900 AND 2013", sf001)
    per = defaultdict(lambda: defaultdict(lambda: [0.0, 0.0]))
    for c, yr, v, u in rows:
        w = 1.0 / (u * u)
        per[c][yr][0] += w
        per[c][yr][1] += w * v
    got = {r.country: r for r in climate.uncertainty_weighted_trend(spark, sf001).collect()}
    checked = 0
    for c, years in per.items():
        if len(years) < 2:
            continue
        xs = np.array(sorted(years), dtype=float)
        ws = np.array([years[y][0] for y in sorted(years)])
        ys = np.array([years[y][1] / years[y][0] for y in sorted(years)])
        slope = np.polyfit(xs, ys, 1, w=np.sqrt(ws))[0]
        assert got[c].n_years == len(years)
        assert got[c].slope_per_century == pytest.approx(100 * slope, rel=1e-6, abs=1e-6)
        checked += 1
    assert checked > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_city_anomaly_equals_per_reading_mean(spark, request, folder):
    from isotherm.plans import spatial
    data_dir = request.getfixturevalue(folder)
    expected = duck_rows("""
        WITH u AS (SELECT * FROM city_temps WHERE avg_temp IS NOT NULL AND NOT isnan(avg_temp)),
        c AS (SELECT city, latitude, longitude, month(dt) AS m, avg(avg_temp) AS normal FROM u
              WHERE dt BETWEEN DATE '1951-01-01' AND DATE '1980-12-01' GROUP BY 1, 2, 3, 4)
        SELECT u.city, u.latitude, u.longitude, CAST(floor(year(dt) / 10) * 10 AS INTEGER), count(*),
               avg(avg_temp - normal)
        FROM u JOIN c ON u.city = c.city AND u.latitude = c.latitude AND u.longitude = c.longitude
                      AND month(u.dt) = c.m
        GROUP BY 1, 2, 3, 4""", data_dir)
    got = {(r.city, r.latitude, r.longitude, r.decade): (r.n, r.mean_anomaly)
           for r in spatial.city_anomaly_by_decade(spark, data_dir).collect()}
    assert len(got) == len(expected)
    for city, lat, lon, decade, n, mean in expected:
        gn, gmean = got[(city, lat, lon, decade)]
        assert gn == n and gmean == pytest.approx(mean, rel=1e-9, abs=1e-9)
