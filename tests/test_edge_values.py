"""Edge values of parsing, sampling and clipping."""

from datetime import date

from isotherm.functions import columns
from isotherm.operators import tables


def test_a_trailing_line_break_is_no_number_or_date(spark):
    df = spark.createDataFrame([("5.2\r",), ("5.2\n",), (" 5.2 ",), ("nan\n",)], "t string")
    assert [r[0] for r in df.select(columns.parse_measure_text("t")).collect()] == [None, None, 5.2, None]


def test_many_copies(spark):
    df = spark.range(40)
    n = tables.poisson_sample(df, 1000.0, 7).count()
    assert abs(n - 40_000) < 1500
    assert tables.poisson_sample(df, 0.0, 7).count() == 0
