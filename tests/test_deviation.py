import pytest

from isotherm.plans import deviation as dv
from tests.conftest import check_against_sql

CASES = [
    (dv.largest_deviation, dv.LARGEST_DEVIATION_SQL, False),
    (dv.largest_deviation_skip_missing, dv.LARGEST_DEVIATION_SKIP_MISSING_SQL, False),
    (dv.largest_deviation_city_panel, dv.LARGEST_DEVIATION_CITY_PANEL_SQL, False),
    (dv.largest_deviation_current, dv.LARGEST_DEVIATION_CURRENT_SQL, False),
    (dv.deviation_report, dv.DEVIATION_REPORT_SQL, False),
    (dv.deviation_counts, dv.DEVIATION_COUNTS_SQL, False),
    (dv.panel_mean_series, dv.PANEL_MEAN_SERIES_SQL, True),
    (dv.baseline_series, None, False),
    (dv.sum_count_by_key, dv.SUM_COUNT_BY_KEY_SQL, False),
    (dv.sum_by_key, dv.SUM_BY_KEY_SQL, False),
    (dv.join_series, dv.JOIN_SERIES_SQL, False),
    (dv.revision_impact_on_deviation, dv.REVISION_IMPACT_ON_DEVIATION_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    if sql is None:
        sql = dv.BASELINE_SERIES_SQL
    check_against_sql(job(spark, data_dir), sql, data_dir, ordered=ordered)


def test_flagship_has_at_most_one_row(spark, sf0001):
    rows = dv.largest_deviation(spark, sf0001).collect()
    assert len(rows) <= 1


def test_report_sorted_by_date(spark, sf001):
    dts = [r.dt for r in dv.deviation_report(spark, sf001).collect()]
    assert dts == sorted(dts)


def test_baseline_series_sorted(spark, odd):
    dts = [r.dt for r in dv.baseline_series(spark, odd).collect()]
    assert dts == sorted(dts)


def test_flagship_plan_is_top1_not_full_sort(spark, sf001):
    plan = dv.largest_deviation(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_steps_match_sql(spark, sf001, odd):
    from isotherm.plans import steps
    for data_dir in (sf001, odd):
        check_against_sql(steps.drop_header_rows(spark, data_dir), steps.DROP_HEADER_ROWS_SQL, data_dir)
        check_against_sql(steps.split_fields(spark, data_dir), steps.SPLIT_FIELDS_SQL, data_dir)
        check_against_sql(steps.filter_nonzero_pairs(spark, data_dir), steps.FILTER_NONZERO_PAIRS_SQL, data_dir)
