"""Readers and shaping steps on the small CSV pair built by the tests.

The rows are made up for the test: a deliberately repeated header, a
duplicate row, empty readings and a quoted name holding a comma.
"""

import pytest

from isotherm.operators import compare, series
from isotherm.operators import tables as ops
from isotherm.sources import landing, text

PANEL = """dt,AverageTemperature,AverageTemperatureUncertainty,Country
1743-11-01,4.5,2.25,Åland
1750-01-01,10.0,1.0,Åland
1750-01-01,20.0,1.0,Brazil
1750-02-01,,,Åland
1750-02-01,24.0,0.5,Brazil
dt,AverageTemperature,AverageTemperatureUncertainty,Country
1750-03-01,,,Åland
1750-03-01,,,Brazil
1750-04-01,30.0,0.5,"Isles, Outer"
1750-05-01,-6.0,1.0,Åland
1750-05-01,-6.0,1.0,Åland
1750-06-01,-3.0,1.0,Åland
1750-06-01,3.0,1.0,Brazil
"""

BASELINE = """dt,reading,extra
1750-07-01,14.0,x
1750-01-01,10.0,x
1750-02-01,20.0,x
1750-03-01,9.0,x
1750-04-01,,x
1750-05-01,2.0,x
1750-06-01,11.0,x
"""


@pytest.fixture()
def files(tmp_path):
    root = tmp_path / "in"
    (root / "landing" / "by_country" / "d").mkdir(parents=True)
    (root / "landing" / "global" / "d").mkdir(parents=True)
    (root / "landing" / "by_country" / "d" / "panel.csv").write_text(PANEL, encoding="utf-8")
    (root / "landing" / "global" / "d" / "baseline.csv").write_text(BASELINE, encoding="utf-8")
    return str(root)


def _panel_and_baseline(spark, root):
    from pyspark.sql import functions as F
    panel = text.read_delimited(spark, root + "/landing/by_country/d/panel.csv")
    panel = text.drop_header_rows(panel).select(
        F.to_date("dt", "yyyy-M-d").alias("dt"), F.col("AverageTemperature").cast("double").alias("avg_temp"),
        "Country")
    base = text.read_delimited(spark, root + "/landing/global/d/baseline.csv")
    base = base.select(F.to_date("dt", "yyyy-M-d").alias("dt"), F.col("reading").cast("double").alias("land_avg_temp"))
    return panel, base


def test_golden_pair_zero_policy(spark, files):
    panel, base = _panel_and_baseline(spark, files)
    assert panel.count() == 12
    assert ops.distinct_records(panel).count() == 11
    means = series.panel_means(panel)
    paired = compare.align(series.baseline_values(base), means)
    assert paired.count() == 6
    counts = compare.deviation_counts(series.baseline_values(base), means).collect()[0]
    assert (counts.baseline_rows, counts.deviations) == (7, 5)
    best = compare.largest(compare.deviations(paired)).collect()
    assert [tuple(r) for r in best] == [(__import__("datetime").date(1750, 5, 1), 2.0, -6.0)]


def test_golden_pair_skip_policy_and_threshold(spark, files):
    import datetime
    panel, base = _panel_and_baseline(spark, files)
    means = series.panel_means(panel, missing="skip")
    paired = compare.align(series.baseline_values(base, missing="skip"), means)
    devs = compare.deviations(paired)
    best = compare.largest(devs, exclude_zero=False).collect()
    assert [tuple(r) for r in best] == [(datetime.date(1750, 6, 1), 11.0, 0.0)]
    zero_means = series.panel_means(panel)
    strict = compare.deviations(compare.align(series.baseline_values(base), zero_means), 8.0)
    assert strict.count() == 3
    assert compare.largest(strict).count() == 0


def test_shaping_helpers(spark):
    df = spark.createDataFrame([("a", "1", "x"), ("dt", "v", "w"), ("b", None, "y")], "_c0 string, _c1 string, _c2 string")
    named = text.table_from_schema(df, ["dt", "v", "w"])
    assert named.columns == ["dt", "v", "w"]
    assert text.drop_header_rows(named).count() == 2
    assert text.project_positions(named, [0, 2]).columns == ["dt", "w"]
    assert ops.drop_null_records(named).count() == 2
    nested = ops.nest(named, ["dt"])
    assert ops.unnest(nested).columns == ["dt", "v", "w"]


def test_line_numbers_across_many_splits(spark, tmp_path):
    """A file far larger than the split size keeps exact line numbers; the
    lines are made up for the test, with carriage returns and a blank line."""
    from isotherm.sources.landing import read_text_files
    root = tmp_path / "big" / "landing" / "by_country" / "d"
    root.mkdir(parents=True)
    lines = [f"{i},{'x' * (i % 37)}" + ("\r" if i % 5 == 0 else "") for i in range(3000)]
    lines[17] = ""
    (root / "a.csv").write_text("\n".join(lines), encoding="utf-8")
    (root / "b.csv").write_text("h\n1\n2\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_files(spark, str(tmp_path / "big"))
        assert df.rdd.getNumPartitions() > 5
        got = {(r.file_name, r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = {("landing/by_country/d/a.csv", i + 1): text for i, text in enumerate(lines)}
    expected.update({("landing/by_country/d/b.csv", 1): "h", ("landing/by_country/d/b.csv", 2): "1",
                     ("landing/by_country/d/b.csv", 3): "2"})
    assert got == expected


def test_strict_parsing_fails_on_bad_input(spark):
    import datetime

    from pyspark.errors import PySparkException
    from pyspark.sql import functions as F
    from isotherm.functions.columns import field_at, split_fields, strict_date, strict_measure
    ok = spark.createDataFrame([("1e2", "1743-1-1", "a,,"), (" 1.5 ", "2000-02-29", "x,y,z"), ("", "1750-1-31", "1,2,3")],
                               "m string, d string, line string")
    rows = ok.select(strict_measure("m").alias("v"), strict_date("d").alias("d"),
                     F.size(split_fields("line")).alias("n"), field_at(split_fields("line"), 2, strict=True).alias("f")).collect()
    assert [r.v for r in rows] == [100.0, 1.5, 0.0]
    assert rows[0].d == datetime.date(1743, 1, 1) and [r.n for r in rows] == [3, 3, 3]
    nan = spark.createDataFrame([("nan",)], "m string").select(strict_measure("m")).collect()[0][0]
    assert nan != nan
    for bad in [("abc",), (" ",)]:
        with pytest.raises(PySparkException):
            spark.createDataFrame([bad], "m string").select(strict_measure("m")).collect()
    with pytest.raises(PySparkException):
        spark.createDataFrame([("1900-02-29",)], "d string").select(strict_date("d")).collect()
    with pytest.raises(PySparkException):
        spark.createDataFrame([("a,b",)], "line string").select(field_at(split_fields("line"), 3, strict=True)).collect()
    short = spark.createDataFrame([("a,b",)], "line string").select(field_at(split_fields("line"), 3)).collect()
    assert short[0][0] is None


def test_golden_pair_chart_axes(spark, files):
    from pyspark.sql import functions as F
    from isotherm.plans.charts import axes_of
    panel, _ = _panel_and_baseline(spark, files)
    points = series.panel_means(panel).select(F.lit("panel").alias("series"), "dt",
                                              F.col("panel_mean").alias("value"))
    rows = axes_of(points).orderBy("tick").collect()
    assert len(rows) == 8
    assert (rows[0].tick.year, rows[-1].tick.year) == (1743, 1750)
    assert (rows[0].y_min, rows[0].y_max) == (-6.0, 30.0)
