"""Toxicity scores on held-back rows, and odd inputs."""

import random

import pytest
from pyspark.sql import functions as F

from isotherm.llm import toxicity


@pytest.fixture(scope="module")
def documents(spark):
    # Made-up texts: "grumf" and its forms mark the toxic ones.
    pick = random.Random(4)
    rows = []
    for i in range(900):
        words = [pick.choice("la mo ri te su no pe ka".split()) + str(pick.randrange(30)) for _ in range(60)]
        if i % 3 == 0:
            words[pick.randrange(60)] = "grumf" + pick.choice(["", "s", "er"])
        rows.append((i, " ".join(words), pick.choice(["en", "de", None]), int(i % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")


def test_learns_from_labels(documents):
    labels = documents.where("doc_id < 600").select("doc_id", "toxic")
    kept = toxicity.clean_documents(documents, labels)
    assert kept.columns == documents.columns
    rows = kept.where("doc_id >= 600").collect()
    assert sum(r.toxic for r in rows) <= 5 and sum(1 - r.toxic for r in rows) >= 190


def test_odd_rows_and_missing_labels(spark, documents):
    odd = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "x" * 3_000_000, "fr")], "doc_id long, text string, lang string")
    model = toxicity.train(documents, documents.select("doc_id", "toxic"))
    assert all(0 <= r[0] <= 1 for r in odd.select(model.score(odd.text)).collect())
    none = documents.select("doc_id", "toxic").where("false")
    assert toxicity.clean_documents(odd, none).count() == 3
    assert toxicity.clean_documents(odd.where("false"), none).count() == 0


def test_every_label_is_learnt_from(spark, monkeypatch):
    """Made-up texts, more than one task learns from at a time."""
    number = F.col("id") % 30
    documents = spark.range(9000).select(
        F.col("id").alias("doc_id"), F.concat_ws(" ", *[F.concat(F.lit(w), number) for w in ("la", "mo", "ri")], F.when(
            F.col("id") % 2 == 1, "grumf")).alias("text"), F.lit("en").alias("lang"), (F.col("id") % 2).alias("toxic"))
    learnt, taught = [], toxicity._taught
    monkeypatch.setattr(toxicity, "_taught", lambda net, lessons, *a, **k: learnt.append(lessons.count()) or taught(net, lessons, *a, **k))
    model = toxicity.train(documents, documents.select("doc_id", "toxic"), shard_bytes=50_000)
    # All but the fifth that is held back for the thresholds.
    assert 7000 < learnt[-1] < 7400
    wrong = (model.score(F.col("text")) >= model.threshold(F.col("lang"))).cast("int") != F.col("toxic")
    assert documents.where(wrong).count() == 0
