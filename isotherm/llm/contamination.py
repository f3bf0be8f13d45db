"""Finds benchmark passages inside documents.

Words are compared after lower-casing A-Z and dropping ASCII punctuation. Every
run of ``window`` consecutive item words is searched for; an item with fewer
words is searched for whole. The benchmark is a bounded set: it is split by
bytes into passes of at most ``pass_bytes``, and each pass searches all
documents where they lie, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.shifts import ShiftTable
from isotherm.llm.words import WordSplitter, blocks, frugal
from isotherm.session import ensure_checkpoint_dir
from isotherm.sources.tables import table_path

WINDOW_WORDS = 10
PASS_BYTES = 8 << 20
SEPARATORS = bytes(range(0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80))


def find_items(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", window: int = WINDOW_WORDS, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``documents`` with three more columns: ``n_words``, ``passages`` (disjoint
    ``(first, last)`` word ranges inside occurrences, ``last`` exclusive) and
    ``items`` (sorted ids, as text, of the items that occur).

    NULL texts have no words. Items without words occur nowhere; an item whose
    id is NULL marks its passages but is not listed. Input columns with the
    names of the new ones are replaced.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    passes = max(1, -(-total // pass_bytes))
    kept = [c for c in documents.columns if c not in ("n_words", "passages", "items")]
    found = documents.select(*kept, F.lit(0).cast("long").alias("n_words"),
                             F.array().cast("array<struct<first:int,last:int>>").alias("passages"),
                             F.array().cast("array<string>").alias("items"))
    for number in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).collect()
        found = _search(found, [r.item for r in rows], [r.text for r in rows], text_column, window)
        if number + 1 < passes:
            ensure_checkpoint_dir(documents.sparkSession)
            found = found.checkpoint()
    return found


def _search(documents: DataFrame, items: list[str | None], texts: list[str], text_column: str, window: int) -> DataFrame:
    """One pass: adds these items' occurrences to what earlier passes found."""

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(SEPARATORS, lower=True)
        searches = _tables(splitter.split(pa.array(texts, pa.string())), window)
        for batch in batches:
            column = batch.column(text_column)
            for first, last in blocks(column):
                words = splitter.split(column.slice(first, last - first))
                part = batch.slice(first, last - first)
                yield _marked(part, words, searches, items)

    return documents.mapInArrow(run, documents.schema)


def _tables(words, window: int) -> list[tuple[ShiftTable, np.ndarray, np.ndarray]]:
    """For each pattern length: the search, and each pattern's items as ranges
    of one list."""
    counts, out = words.counts, []
    for length in sorted({min(int(n), window) for n in counts if n}):
        own = np.flatnonzero(np.minimum(counts, window) == length)
        starts = [np.arange(words.bounds[i], words.bounds[i + 1] - length + 1) for i in own]
        rows = words.hashes[np.concatenate(starts)[:, None] + np.arange(length)]
        item = np.repeat(own, [len(s) for s in starts])
        patterns, which = np.unique(rows, axis=0, return_inverse=True)
        order = np.argsort(which.ravel(), kind="stable")
        edges = np.searchsorted(which.ravel()[order], np.arange(len(patterns) + 1))
        out.append((ShiftTable(patterns), item[order], edges))
    return out


def _marked(part: pa.RecordBatch, words, searches, items) -> pa.RecordBatch:
    depth, hits = np.zeros(len(words.hashes) + 1, np.int64), set()
    text = words.texts()
    for table, of_pattern, edges in searches:
        at, which = table.find(words)
        np.add.at(depth, at, 1)
        np.add.at(depth, at + table.length, -1)
        for row, pattern in set(zip(text[at].tolist(), which.tolist())):
            hits.update((row, i) for i in of_pattern[edges[pattern]:edges[pattern + 1]].tolist())
    names: dict[int, set] = {}
    for row, i in hits:
        names.setdefault(row, set()).add(items[i])
    inside = np.cumsum(depth)[:-1] > 0
    spans: dict[int, list] = {}
    # A range ends where the words or the text end.
    edge = np.zeros(len(inside) + 1, bool)
    edge[words.bounds] = True
    begins = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1
    for a, b in zip(begins.tolist(), ends.tolist()):
        row = int(text[a])
        spans.setdefault(row, []).append((a - int(words.bounds[row]), b - int(words.bounds[row])))
    old = zip(part.column("passages").to_pylist(), part.column("items").to_pylist())
    passages, found = [], []
    for row, (was, had) in enumerate(old):
        passages.append(_merged([(x["first"], x["last"]) for x in was] + spans.get(row, [])))
        found.append(sorted(({*had} | names.get(row, set())) - {None}))
    at = part.schema.get_field_index
    columns = list(part.columns)
    columns[at("n_words")] = pa.array(words.counts.astype(np.int64))
    columns[at("passages")] = pa.array([[{"first": a, "last": b} for a, b in p] for p in passages], part.schema.field("passages").type)
    columns[at("items")] = pa.array(found, part.schema.field("items").type)
    return pa.RecordBatch.from_arrays(columns, schema=part.schema)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, columns unchanged."""
    others = [c for c in documents.columns if c != "text"]
    found = find_items(documents.select("text", F.struct(F.lit(0), *others).alias("others")), benchmark)
    return found.where(F.size("passages") == 0).select(
        *[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in documents.columns])


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many words lie inside benchmark passages, and which
    items they come from."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = find_items(documents, spark.read.parquet(table_path(data_dir, "benchmark")))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("passages") > 0).alias("contaminated"))
