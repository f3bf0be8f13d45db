"""Repeat removal against a plain loop over every window."""

import random
import re

from pyspark.sql import functions as F

from isotherm.llm import repeats

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def plain(docs, window):
    words = {i: SPLIT.findall(t or "") for i, t in docs}
    seen, out = set(), {}
    for i in sorted(words):
        gone = set()
        for s in range(len(words[i]) - window + 1):
            key = tuple(words[i][s:s + window])
            if key in seen:
                gone |= set(range(s, s + window))
            seen.add(key)
        out[i] = (len(words[i]), len(gone), " ".join(w for k, w in enumerate(words[i]) if k not in gone))
    return out


def made_up_documents(seed):
    """Random word runs that share passages of many lengths, plus odd rows."""
    pick = random.Random(seed)
    runs = [[pick.choice("ab cd éf gh ij k".split()) + str(pick.randrange(40)) for _ in range(pick.randrange(5, 70))]
            for _ in range(12)]
    docs = []
    for i in range(60):
        words = [w for _ in range(pick.randrange(1, 5)) for w in pick.choice(runs)[pick.randrange(3):]]
        docs.append((i * 3, pick.choice([" ", "\n", " \t "]).join(words)))
    return docs + [(1, None), (4, ""), (7, " \n "), (10, "same " * 45), (1000, docs[0][1]), (1001, docs[0][1])]


def test_matches_the_plain_loop_across_chunks(spark):
    docs = made_up_documents(5)
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    for chunk_bytes in (1 << 20, 2000):
        got = {r[0]: tuple(r[1:]) for r in repeats.remove_repeats(df, chunk_bytes=chunk_bytes).collect()}
        assert got == plain(docs, 20)


def test_shorter_window(spark):
    docs = made_up_documents(6)
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r[0]: tuple(r[1:]) for r in repeats.remove_repeats(df, window=6, chunk_bytes=3000).collect()}
    assert got == plain(docs, 6)


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(df).collect() == []
