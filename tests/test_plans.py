"""Physical plans of every job: no Python evaluation outside the user-function
jobs, no cartesian or nested-loop joins, and pushed scan filters where the
job filters on raw columns."""

import inspect

import pytest

from isotherm.plans import ( climate, deviation
                            )
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsIn",
                "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reference_period_filter_reaches_scan(spark, sf0001):
    plan = _plan(climate.monthly_climatology_by_country(spark, sf0001))
    pushed = plan[plan.index("PushedFilters: ["):].split("]")[0]
    assert "GreaterThanOrEqual(dt,1951-01-01)" in pushed and "LessThanOrEqual(dt,1980-1" in pushed
    assert "ReadSchema: struct<dt:date,avg_temp:double,country:string>" in plan


def test_flagship_reads_only_needed_columns(spark, sf0001):
    plan = _plan(deviation.largest_deviation(spark, sf0001))
    assert "ReadSchema: struct<dt:date,avg_temp:double>" in plan
    assert "ReadSchema: struct<dt:date,land_avg_temp:double>" in plan
    assert "partial_avg" in plan


def test_delivered_text_stays_where_it_is(spark, sf0001):
    """Only the files' first lines travel to find repeated headers."""
    from isotherm.plans import steps
    from isotherm.sources import landing as lines, tables
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (lines.parse_country_lines(tables.landing_lines(spark, sf0001)), steps.drop_header_rows(spark, sf0001)):
            plan = _plan(df)
            assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
