import math
from decimal import ROUND_HALF_UP, Decimal

import pytest

from isotherm.plans import basics as ba
from isotherm.plans import charts as ch
from isotherm.plans import quality as qu
from tests.conftest import check_against_sql, duck_rows

CASES = [
    (ba.count_rows, ba.COUNT_ROWS_SQL),
    (ba.count_by_key, ba.COUNT_BY_KEY_SQL),
    (ba.count_by_value, ba.COUNT_BY_VALUE_SQL),
    (ba.distinct_rows, ba.DISTINCT_ROWS_SQL),
    (ba.preview_rows, ba.PREVIEW_ROWS_SQL),
    (ba.prefix_label, ba.PREFIX_LABEL_SQL),
    (ba.apply_row_function, ba.APPLY_ROW_FUNCTION_SQL),
    (ba.reduce_by_key_function, ba.REDUCE_BY_KEY_FUNCTION_SQL),
    (ba.sample_bernoulli, ba.SAMPLE_BERNOULLI_SQL),
    (ba.sample_with_replacement, ba.SAMPLE_WITH_REPLACEMENT_SQL),
    (qu.coverage_by_country, qu.COVERAGE_BY_COUNTRY_SQL),
    (qu.missing_months_by_country, qu.MISSING_MONTHS_BY_COUNTRY_SQL),
    (qu.conflicting_readings, qu.CONFLICTING_READINGS_SQL),
    (qu.revision_history, qu.REVISION_HISTORY_SQL),
    (qu.latest_reading_upsert, qu.LATEST_READING_UPSERT_SQL),
    (qu.global_baseline_latest, qu.GLOBAL_BASELINE_LATEST_SQL),
    (ch.chart_series, ch.CHART_SERIES_SQL),
    (ch.chart_axes, ch.CHART_AXES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), sql, data_dir)


def test_preview_and_chart_order(spark, odd):
    dts = [r.dt for r in ba.preview_rows(spark, odd).collect()]
    assert dts == sorted(dts) and len(dts) == 10
    rows = ch.chart_series(spark, odd).collect()
    keys = [(r.series, r.dt) for r in rows]
    assert keys == sorted(keys)


def _series(spark, data_dir):
    return {r.dt: r.panel_mean for r in ba._mean_series(spark, data_dir).collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bernoulli_sample(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    full = _series(spark, data_dir)
    got = ba.sample_bernoulli(spark, data_dir).collect()
    n, k = len(full), len(got)
    assert abs(k - 0.1 * n) <= ba.sample_size_bound(n)
    assert len({r.dt for r in got}) == k
    for r in got:
        assert r.panel_mean == full[r.dt] or (math.isnan(r.panel_mean) and math.isnan(full[r.dt]))
    again = ba.sample_bernoulli(spark, data_dir).collect()
    assert sorted(r.dt for r in again) == sorted(r.dt for r in got)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sample_with_replacement(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    full = _series(spark, data_dir)
    got = ba.sample_with_replacement(spark, data_dir).collect()
    n, k = len(full), len(got)
    assert abs(k - 0.1 * n) <= ba.sample_size_bound(n, replacement=True)
    assert all(r.dt in full for r in got)


def test_sample_is_layout_independent(spark, sf001):
    from isotherm.operators.tables import bernoulli_sample
    series = ba._mean_series(spark, sf001)
    a = sorted(r.dt for r in bernoulli_sample(series.repartition(1), 0.1, 42, ["dt"]).collect())
    b = sorted(r.dt for r in bernoulli_sample(series.repartition(7), 0.1, 42, ["dt"]).collect())
    assert a == b


def test_count_by_key_sums_to_rows(spark, odd):
    total = sum(r.n for r in ba.count_by_key(spark, odd).collect())
    assert total == ba.count_rows(spark, odd).collect()[0].rows


def test_reduce_by_key_independent_of_partitioning(spark):
    from isotherm.operators.custom import reduce_by_key
    rows = [("a", 1.5, 1), ("b", 2.0, 1), ("a", None, 1), ("a", 3.0, 1), ("c", float("nan"), 1)]
    df = spark.createDataFrame(rows, "k string, v double, n long").fillna(0.0, ["v"]).where("k != 'c'")
    for parts in (1, 3):
        out = reduce_by_key(df.repartition(parts), ["k"], ["v", "n"], ba.add_pairs,
                            "k string, v double, n long").collect()
        assert sorted(map(tuple, out)) == [("a", 4.5, 3), ("b", 2.0, 1)]


def test_apply_rows_can_drop_and_change(spark):
    from isotherm.operators.custom import apply_rows
    df = spark.createDataFrame([(1, 2.0), (2, -1.0), (3, None)], "id int, x double")
    out = apply_rows(df, lambda r: None if r["x"] is None or r["x"] != r["x"] or r["x"] < 0
                     else (r["id"], r["x"] * 10), "id int, y double").collect()
    assert [tuple(r) for r in out] == [(1, 20.0)]


def test_value_label_rounds_half_away_from_zero(spark):
    from isotherm.functions.columns import value_label
    vals = [2.675, 0.125, -6.0, -2.675, 1e-05, 12345678.125, 0.0, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(value_label("v")).collect()]
    expected = []
    for v in vals:
        if math.isnan(v):
            expected.append("NaN")
        else:
            expected.append(str(Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)))
    assert got == expected


def test_epoch_seconds_before_1970(spark):
    from isotherm.functions.columns import epoch_seconds
    df = spark.sql("SELECT DATE'1743-11-01' AS d")
    assert df.select(epoch_seconds("d")).collect()[0][0] == -7137158400


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_global_consistency_checks(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(qu.global_consistency_checks(spark, data_dir), qu.GLOBAL_CONSISTENCY_CHECKS_SQL, data_dir)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_revision_delays(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = duck_rows("SELECT country, min(loaded_at), max(loaded_at) FROM country_temps GROUP BY country, dt",
                     data_dir)
    per = {}
    for c, lo, hi in rows:
        per.setdefault(c, []).append((hi - lo).total_seconds() / 86400 if hi > lo else None)
    got = {r.country: r for r in qu.revision_delay_by_country(spark, data_dir).collect()}
    assert set(got) == set(per)
    for c, delays in per.items():
        r = got[c]
        revised = sorted(d for d in delays if d is not None)
        assert (r.months, r.revised_months) == (len(delays), len(revised))
        if revised:
            assert r.max_delay_days == pytest.approx(revised[-1])
            ranks = [i + 1 for i, d in enumerate(revised) if d == pytest.approx(r.median_delay_days)]
            assert ranks and min(abs(k - len(revised) / 2) for k in ranks) <= 0.01 * len(revised) + 1
        else:
            assert r.median_delay_days is None


def test_value_label_has_no_intermediate_rounding(spark):
    vals = [1.1649999999999998, -0.9349999999999999, 2.0749999999999997, 1.165, -1.165]
    from isotherm.functions.columns import value_label
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "v double").select(value_label("v")).collect()]
    assert got == ["1.16", "-0.93", "2.07", "1.17", "-1.17"]
