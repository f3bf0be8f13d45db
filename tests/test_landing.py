"""Landing jobs checked against a plain-Python reading of the same lines."""

import datetime as dt
import math
import re

import pytest
from isotherm.sources import landing as src
from tests.conftest import  duck_rows

NUMBER = re.compile(r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *")
NAN = re.compile(r" *nan *")
DATE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def py_clean(line):
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("\ufeff"):
        line = line[1:]
    return line


def py_split_quoted(text):
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def py_date(text):
    m = DATE.fullmatch(text or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def py_measure(text):
    """(ok, value)"""
    if text == "":
        return True, None
    if NUMBER.fullmatch(text):
        return True, float(text.strip())
    if NAN.fullmatch(text):
        return True, float("nan")
    return False, None


def py_lines(data_dir):
    rows = duck_rows("SELECT file_name, line_no, line, arrived_at FROM landing_lines", data_dir)
    firsts = {f: py_clean(l) for f, n, l, _ in rows if n == 1}
    out = []
    for f, n, line, arrived in rows:
        text = py_clean(line)
        if text == "" or text == firsts.get(f):
            continue
        kind = re.search(r"(^|/)landing/([^/]+)/", f)
        out.append((f, n, text, kind.group(2) if kind else "", arrived))
    return out


def py_country(data_dir):
    res = []
    for f, n, text, kind, _ in py_lines(data_dir):
        if kind != "by_country":
            continue
        fl = py_split_quoted(text)
        ok = len(fl) >= 4 and py_date(fl[0]) is not None
        m1, m2 = (py_measure(fl[1]), py_measure(fl[2])) if ok else ((False, None), (False, None))
        ok = ok and m1[0] and m2[0] and fl[3] != ""
        res.append((f, n, ok, py_date(fl[0]) if ok else None, m1[1] if ok else None,
                    m2[1] if ok else None, fl[3] if ok else None))
    return res


def test_split_quoted_edge_cases(spark):
    texts = ['a,b', '"Isles, Outer",x', 'a,,', '"open, never closed', '""', 'x"y,z"w,v']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(src.split_quoted("t")).collect()]
    assert got == [py_split_quoted(t) for t in texts]


def test_parse_dates_and_measures(spark):
    from isotherm.functions.columns import parse_date_text, parse_measure_text, is_measure_text
    dates = ["1743-1-1", "1900-02-29", "1995-13-01", "2000-02-29", "95-1-1", " 1995-01-01"]
    df = spark.createDataFrame([(d,) for d in dates], "t string")
    assert [r[0] for r in df.select(parse_date_text("t")).collect()] == [py_date(d) for d in dates]
    measures = ["1e2", " 1.5 ", "nan", "abc", " ", "", "N/A", "-.5", "+3.", "1e", "inf"]
    df = spark.createDataFrame([(m,) for m in measures], "t string")
    got = df.select(is_measure_text("t"), parse_measure_text("t")).collect()
    for (ok, v), m in zip(got, measures):
        pok, pv = py_measure(m)
        assert ok == pok
        if pok and pv is not None:
            assert (math.isnan(v) and math.isnan(pv)) or v == pv
