"""Grid jobs against SQL, a plain search for connected cells, and numpy."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.plans import grids
from isotherm.plans.spatial import hemisphere_anomaly_by_year
from isotherm.sources import tables
from tests.conftest import assert_close_rows, duck_rows


def _cell_months(data_dir):
    return duck_rows(f"WITH {grids.CELL_MONTHS_SQL} SELECT lat, lon, dt, anomaly FROM cell_months", data_dir)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_grid_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_close_rows(grids.gridded_land_anomaly(spark, data_dir).collect(),
                      duck_rows(grids.GRIDDED_LAND_ANOMALY_SQL, data_dir))


def test_readings_meet_their_normals_in_place(spark, sf001):
    """No task sorts or shuffles readings by city; what is grouped is bounded by
    the grid, the hemispheres and the calendar."""
    for df in (grids.cell_months(tables.city_temps(spark, sf001)), hemisphere_anomaly_by_year(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan
        assert "Window" not in plan and "SortMergeJoin" not in plan


def test_places_on_cell_edges(spark):
    places = [(90.0, 0.0, 85, 0), (0.0, 180.0, 0, -180), (-5.0, -180.0, -5, -180), (4.99, -0.01, 0, -5), (-90.0, 5.0, -90, 5)]
    df = spark.createDataFrame(places, "la double, lo double, lat int, lon int")
    lat, lon = grids.cell_corner(F.col("la"), F.col("lo"))
    assert df.where((lat != F.col("lat")) | (lon != F.col("lon"))).count() == 0


def _events(cells):
    spread = {}
    for lat, lon, dt, anomaly in cells:
        if date(1951, 1, 1) <= dt <= date(1980, 12, 1):
            spread.setdefault((lat, lon), []).append(anomaly)
    hot = {(dt.year * 12 + dt.month, lat, lon): (dt, anomaly) for lat, lon, dt, anomaly in cells
           if (lat, lon) in spread and np.std(spread[lat, lon]) >= 1e-9 and anomaly > 2 * np.std(spread[lat, lon])}
    left, events = set(hot), []
    while left:
        todo = [left.pop()]
        event = []
        while todo:
            m, lat, lon = node = todo.pop()
            event.append(node)
            for near in [(m + 1, lat, lon), (m - 1, lat, lon), (m, lat + 5, lon), (m, lat - 5, lon),
                         (m, lat, (lon + 185) % 360 - 180), (m, lat, (lon + 175) % 360 - 180)]:
                if near in left:
                    left.remove(near)
                    todo.append(near)
        first = min(event)
        events.append((hot[first][0], first[1], first[2], max(hot[n][0] for n in event), len({n[1:] for n in event}),
                       len(event), max(hot[n][1] for n in event)))
    return events


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_heat_events_match_a_plain_search(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = _events(_cell_months(data_dir))
    assert any(e[4] > 1 for e in expected) or len(expected) > 10
    assert_close_rows(grids.heat_event_tracking(spark, data_dir).collect(), expected)


def test_leading_pattern_matches_a_decomposition(spark, sf001):
    yearly = {}
    for lat, lon, dt, anomaly in _cell_months(sf001):
        if 1951 <= dt.year <= 2012:
            yearly.setdefault((lat, lon), {}).setdefault(dt.year, []).append(anomaly)
    cells = sorted(c for c, years in yearly.items() if len(years) == 62)
    values = np.array([[np.mean(yearly[c][y]) for y in range(1951, 2013)] for c in cells])
    values -= values.mean(axis=1, keepdims=True)
    weight = np.array([math.cos(math.radians(lat + 2.5)) for lat, _ in cells])
    left, size, _ = np.linalg.svd(np.sqrt(weight)[:, None] * values, full_matrices=False)
    strength = left[:, 0] * size[0] / np.sqrt(62) / np.sqrt(weight)
    strength *= np.sign((weight * strength).sum())
    got = grids.leading_temperature_pattern(spark, sf001).collect()
    assert_close_rows(got, [(*c, s, size[0] ** 2 / (size ** 2).sum()) for c, s in zip(cells, strength.tolist())], 1e-6)
