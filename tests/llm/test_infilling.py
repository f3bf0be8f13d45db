import hashlib
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from isotherm.llm.boundaries import BoundarySet
from isotherm.llm.infilling import fill_in_middle, infilling_documents, restored


@pytest.mark.parametrize("positions,kinds", [
    ([], []),
    ([5], ["array"]),
    (range(10, 70000), ["runs", "runs"]),
    (range(0, 65536, 3), ["bitmap"]),
    ([*range(1, 200000, 1000), *range(1 << 20, (1 << 20) + 20000, 2), *range(1 << 22, (1 << 22) + 900)], None),
])
def test_select_finds_every_position(positions, kinds):
    positions = np.array(positions, np.int64)
    found = BoundarySet(positions)
    assert len(found) == len(positions)
    assert found.select(np.arange(len(positions))).tolist() == positions.tolist()
    if kinds is not None:
        assert [c[0] for c in found.containers] == kinds


def _expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or re.search("<[PSM]>", text):
        return doc_id, n, "plain", None, None, text
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_odd_texts(spark):
    """Made-up texts: missing, empty, only line feeds, marks inside, many
    short lines, and characters of several bytes."""
    texts = [None, "", "\n", "\n\n\n", "a", "a\nb", "é\n€\n𝄞\n", "x<S>\ny", "<\n<\nP>\n", "a\r\nb\r\n", "\n" * 70000,
             "ü\n" * 50000, "\n".join("word " * 50 for _ in range(3000))]
    rows = [(i, t, "x") for i, t in enumerate(texts * 3)] + [(3, texts[5], "x"), (None, "a\nb\nc", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, form string")
    from pyspark.sql import functions as F
    got = fill_in_middle(df).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:-1] for r in got), key=repr) == sorted((_expected(i, t) for i, t, _ in rows), key=repr)
    assert sorted(r.back for r in got) == sorted(t or "" for _, t, _ in rows)
    assert fill_in_middle(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_all_documents(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    documents = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"]).to_pylist()

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for d in documents:
        *head, output = _expected(d["doc_id"], d["text"])
        expected.append((*head, sha(output), sha(d["text"] or "")))
    assert sorted((tuple(r) for r in infilling_documents(spark, data_dir).collect()), key=repr) == sorted(expected, key=repr)


def test_rates(spark):
    df = spark.createDataFrame([(i, "a\nb\n") for i in range(400)], "doc_id long, text string")
    forms = [r.form for r in fill_in_middle(df, rate=50, backward=0).collect()]
    assert set(forms) == {"plain", "psm"} and 120 < forms.count("plain") < 280
