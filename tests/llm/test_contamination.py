"""Benchmark passages against a plain search for every window."""

import random
import re

from isotherm.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            size = min(10, len(p))
            windows = {tuple(p[i:i + size]) for i in range(len(p) - size + 1)} if p else set()
            for i in range(len(w) - size + 1 if p else 0):
                if tuple(w[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(item)
        out[doc] = (len(w), sorted(hit), sorted(str(i) for i in found if i is not None))
    return out


def test_matches_a_plain_search(spark):
    pick = random.Random(11)
    run = lambda n: " ".join(pick.choice(["al", "Be", "ça", "d9", "eff", "gu"]) for _ in range(n))
    items = [(i, run(pick.randrange(1, 30))) for i in range(3, 40)] + [(1, None), (2, "... !"), (None, run(25)), (7, "solo")]
    docs = []
    for i in range(80):
        parts = [run(pick.randrange(0, 12)), pick.choice(items)[1] or "", run(5), pick.choice(items)[1] or ""]
        docs.append((i, pick.choice([" ", " -- ", "\n"]).join(parts)))
    docs += [(100, None), (101, ""), (102, "solo"), (103, " ".join([items[5][1]] * 300))]
    documents = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = plain(docs, items)
    for pass_bytes in (1 << 20, 2000):
        rows = contamination.find_items(documents, benchmark, pass_bytes=pass_bytes).collect()
        got = {r.doc_id: (r.n_words, [k for p in r.passages for k in range(p["first"], p["last"])], r.items) for r in rows}
        assert got == expected
    clean = contamination.clean_documents(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, x in expected.items() if not x[1]}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_items(none, items).collect() == []
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = contamination.find_items(some, items).first()
    assert (row.n_words, row.passages, row["items"]) == (2, [], [])
