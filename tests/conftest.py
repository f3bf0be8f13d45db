import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime

import duckdb
import pytest

from isotherm.session import local_session

TABLE_NAMES = ["global_temps", "country_temps", "city_temps", "state_temps", "landing_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="isotherm-tests-")
    session = local_session("local[4]", shuffle_partitions=8, checkpoint_dir=scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def norm_rows(rows, digits=9):
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def assert_same_rows(actual, expected, ordered=False, digits=9):
    a, e = norm_rows(actual, digits), norm_rows(expected, digits)
    if ordered:
        assert a == e
    else:
        ca, ce = Counter(a), Counter(e)
        missing = list((ce - ca).elements())[:5]
        extra = list((ca - ce).elements())[:5]
        assert ca == ce, f"{len(a)} vs {len(e)} rows; missing {missing}; extra {extra}"


def check_against_sql(df, sql, data_dir, ordered=False, digits=9):
    actual = df.collect()
    expected = duck_rows(sql, data_dir)
    assert_same_rows(actual, expected, ordered=ordered, digits=digits)
    return actual


def assert_close_rows(actual, expected, tolerance=1e-9):
    """Same rows, decimals within a tolerance. Columns that aren't decimals must
    tell the rows apart, or repeated ones be equal."""
    def key(row):
        return tuple(repr(v) for v in row if not isinstance(v, float)), tuple(
            round(v, 6) for v in row if isinstance(v, float))

    actual, expected = (sorted((tuple(r) for r in rows), key=key) for rows in (actual, expected))
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            assert x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=tolerance, abs_tol=tolerance)), (a, e)
