"""Toxicity scores from a convolutional text classifier trained on labels.

The classifier learns from all labelled documents and sees their texts only.
They are dealt into shards of bounded size by a hash of their id. The first shard
gives a start, then every shard trains a copy of that and the copies are averaged.
A fifth of the documents is held back to set one decision threshold for each
language; a language with few examples uses the threshold of all.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.convnet import SEPARATORS, ConvNet
from isotherm.llm.words import WordSplitter, frugal
from isotherm.operators.joins import broadcast_if_bounded
from isotherm.session import scratch_path
from isotherm.sources.tables import table_path

# Text that one task learns from at a time.
SHARD_BYTES = 16 << 20
# Pieces in which the classifier's weights are averaged.
WEIGHT_PARTS = 64
# No language's threshold falls below this, so that few examples cannot make the
# classifier reject clean text.
LEAST_THRESHOLD = 0.3
# Held-back rows of either label that a language needs for its own threshold.
LEAST_EXAMPLES = 15


@dataclass
class ToxicityModel:
    """``net`` is None if the labelled rows were not of both kinds; every score
    is then ``share``, the share of toxic ones (0 without labels)."""

    net: ConvNet | None
    share: float
    thresholds: dict[str | None, float]

    def score(self, text: Column) -> Column:
        """The probability, 0 to 1, that a text is toxic. NULL counts as empty."""
        net, share = self.net, self.share
        if net is None:
            return F.lit(float(share))

        @F.arrow_udf("double")
        @frugal
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            splitter = WordSplitter(SEPARATORS, lower=True)
            for texts in batches:
                yield pa.array(net.scores(texts, splitter), pa.float64())

        return scores(text)

    def threshold(self, language: Column) -> Column:
        """The score from which a text in this language counts as toxic."""
        own = [x for k, v in self.thresholds.items() if k is not None for x in (F.lit(k), F.lit(v))]
        known = F.create_map(*own)[language] if own else F.lit(None).cast("double")
        return F.coalesce(known, F.lit(self.thresholds[None]))


def train(documents: DataFrame, labels: DataFrame, shard_bytes: int = SHARD_BYTES) -> ToxicityModel:
    """Learns from all ``labels`` (doc_id, toxic) and the texts and languages of
    ``documents``. Labels other than 0 and 1, and labels without a document,
    are left out; of repeated labels for one id the largest counts."""
    spark = documents.sparkSession
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    path = scratch_path(spark, "labelled")
    documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang").join(
        broadcast_if_bounded(known), "doc_id").withColumn(
        "held_back", F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(5)) == 0).write.parquet(path)
    rows = spark.read.parquet(path)
    size = rows.agg(F.avg("toxic").alias("share"), F.sum(F.octet_length("text")).alias("bytes")).first()
    if size.share in (None, 0.0, 1.0):
        return ToxicityModel(None, size.share or 0.0, {None: 0.5})
    shards = size.bytes // shard_bytes + 1
    lessons = rows.where("NOT held_back").select(
        "doc_id", "text", "toxic", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"))
    net = _taught(ConvNet(), lessons.where("shard = 0"), size.share)
    if shards > 1:
        net = _taught(net, lessons, size.share, steps=0, rate=0.005)
    return ToxicityModel(net, size.share, _thresholds(net, rows.where("held_back")))


def _taught(net: ConvNet, lessons: DataFrame, share: float, **pace: float) -> ConvNet:
    """``net`` after every shard of ``lessons`` has trained a copy of it. A weight
    moves by the mean over the shards that moved it, so that words found in few
    shards count in full."""
    @frugal
    def learn(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        own = copy.deepcopy(net)
        own.fit(pa.concat_arrays(shard["text"].chunks), shard["toxic"].to_numpy().astype(float), share, **pace)
        parts = np.array_split(own.flat() - net.flat(), WEIGHT_PARTS)
        return pa.table({"part": pa.array(range(WEIGHT_PARTS), pa.int32()),
                         "moves": pa.array(list(parts), pa.list_(pa.float32()))})

    def mean(part: pa.Table) -> pa.Table:
        moves = pa.concat_arrays(part["moves"].chunks).flatten().to_numpy().reshape(len(part), -1).astype(np.float64)
        # In a fixed order, so that sums don't depend on which shard came first.
        total = np.sort(moves, axis=0).sum(axis=0) / np.maximum((moves != 0).sum(axis=0), 1)
        return pa.table({"part": part["part"][:1], "moves": pa.array([total], pa.list_(pa.float64()))})

    moved = lessons.groupBy("shard").applyInArrow(learn, "part int, moves array<float>").groupBy("part").applyInArrow(
        mean, "part int, moves array<double>").orderBy("part").collect()
    return net.moved(np.concatenate([r.moves for r in moved])) if moved else net


def _thresholds(net: ConvNet, rows: DataFrame) -> dict[str | None, float]:
    """The threshold of all ``rows`` (None) and of each language with enough of
    them. Scores are counted by thousandths."""
    score = F.round(ToxicityModel(net, 0.0, {}).score(F.col("text")), 3)
    counts = rows.select("lang", "toxic", score.alias("score")).groupBy("lang", "score").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).collect()
    languages = np.array([r.lang for r in counts], object)
    table = np.array([(r.score, r.toxic, r.clean) for r in counts], float).reshape(-1, 3)
    thresholds = {None: _threshold(*table.T)}
    for language in {r.lang for r in counts if r.lang is not None}:
        own = table[languages == language]
        if own[:, 1:].sum(axis=0).min() >= LEAST_EXAMPLES:
            thresholds[language] = _threshold(*own.T)
    return thresholds


def _threshold(scores: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The middle of the widest range of thresholds with the fewest errors,
    each label weighing the same. ``toxic`` and ``clean`` texts have each score."""
    if not toxic.sum() or not clean.sum():
        return 0.5
    levels, place = np.unique(np.concatenate(([0.0, 1.0], scores)), return_inverse=True)
    missed = np.cumsum(np.bincount(place[2:], toxic, len(levels)))[:-1] / toxic.sum()
    spared = np.cumsum(np.bincount(place[2:], clean, len(levels)))[:-1] / clean.sum()
    errors = missed + 1 - spared
    width = np.where(errors <= errors.min() + 1e-12, np.diff(levels), -1)
    best = width.argmax()
    return max(float(levels[best] + levels[best + 1]) / 2, LEAST_THRESHOLD)


def clean_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score stays below their language's threshold,
    columns unchanged."""
    model = train(documents, labels)
    return documents.where(model.score(F.col("text")) < model.threshold(F.col("lang")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents. A fixed quarter of the ids is held out from
    training, so that its labels measure the classifier."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"),
                              model.threshold(F.col("lang")).alias("language_threshold"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
