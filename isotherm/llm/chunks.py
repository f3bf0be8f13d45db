"""Documents in ordered chunks, and which keys recur between chunks.

Operators that look for repeated content read every document more than once.
``chunked`` deals the documents out by ranges of their id into chunks of a
bounded number of text bytes; Spark shuffles them once per query and reuses
that exchange for every pass.

Between two passes the chunks learn which of their keys (hashes of word runs)
also occur elsewhere. Each chunk sends its distinct keys, sorted and packed
into one binary value per key range, about four bytes a key; a task per range
compares the chunks' keys and answers each chunk with those of its own keys
that recur. A key in a third of all documents arrives once per chunk, and what
a range task holds depends on the number of ranges, which grows with the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.words import frugal, runs

CHUNK_BYTES = 16 << 20
# Keys that one range task compares at a time, about.
RANGE_KEYS = 1 << 21

PACKED = "range int, chunk int, keys binary"
# Bits of a key beyond those of its range; two more bits hold the flags.
SHORT_BITS = 30
ANCHOR, SEVERAL = 1, 2


def chunked(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
            chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """``(chunk, id, text)`` with chunk numbers rising with the id, and the
    number of text bytes. NULL texts are empty; NULL ids go to the first chunk.
    """
    docs = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // chunk_bytes)
    splits: list[float] = []
    if parts > 1:
        steps = [i / parts for i in range(1, parts)]
        splits = sorted(set(docs.approxQuantile("id", steps, 0.25 / parts)))
    if not splits:
        return docs.select(F.lit(0).alias("chunk"), "id", "text"), total
    edges = [-float("inf"), *splits, float("inf")]
    placed = Bucketizer(splits=edges, inputCol="at", outputCol="part", handleInvalid="keep").transform(
        docs.withColumn("at", F.coalesce(F.col("id").cast("double"), F.lit(-float("inf")))))
    return placed.select(F.col("part").cast("int").alias("chunk"), "id", "text"), total


def range_bits(keys: int) -> int:
    """Bits that number the key ranges when about ``keys`` keys are compared."""
    return max(4, int(max(keys, 1) / RANGE_KEYS).bit_length())


def column(table: pa.Table, name: str) -> pa.Array:
    """One Arrow array of a table's column."""
    parts = table.column(name).chunks
    return pa.concat_arrays(parts) if parts else pa.array([], table.schema.field(name).type)


def shorten(keys: np.ndarray, bits: int) -> np.ndarray:
    """The leading bits of each key that are sent: its range and 30 more."""
    return keys >> np.uint64(64 - bits - SHORT_BITS)


def may_repeat(keys: np.ndarray) -> np.ndarray:
    """Marks every key that occurs more than once, and some others: those that
    share a slot of a table about twice as long as the input."""
    bits = max(8, (2 * len(keys)).bit_length())
    slot = (keys & np.uint64((1 << bits) - 1)).astype(np.int64)
    at = np.arange(len(keys), dtype=np.int32)
    last = np.zeros(1 << bits, np.int32)
    last[slot] = at
    shared = np.zeros(1 << bits, bool)
    shared[slot[last[slot] != at]] = True
    return shared[slot]


def send(short: np.ndarray, anchor: np.ndarray | None, chunk: int) -> pa.Table:
    """A chunk's distinct shortened keys, one row per range. A key is marked if
    it occurs several times here and if any occurrence is an anchor (all are,
    when ``anchor`` is None)."""
    plain = ~anchor if anchor is not None else np.zeros(len(short), bool)
    twice = may_repeat(short)
    again = np.sort(short[twice] << np.uint64(1) | plain[twice])
    first = runs(again >> np.uint64(1))
    several = np.diff(np.append(first, len(again))) > 1
    keys = np.concatenate([short[~twice], again[first] >> np.uint64(1)])
    plain = np.concatenate([plain[~twice], (again[first] & np.uint64(1)).astype(bool)])
    flags = np.where(plain, 0, ANCHOR)
    flags[len(flags) - len(several):] |= np.where(several, SEVERAL, 0)
    packed = (keys & np.uint64((1 << SHORT_BITS) - 1)) << np.uint64(2) | flags.astype(np.uint64)
    return _rows(packed.astype("<u4"), keys >> np.uint64(SHORT_BITS), chunk)


def send_whole(keys: np.ndarray, bits: int, chunk: int) -> pa.Table:
    """A chunk's distinct keys in full, one row per range."""
    twice = may_repeat(keys)
    keys = np.concatenate([keys[~twice], np.unique(keys[twice])])
    return _rows(keys.astype("<u8"), keys >> np.uint64(64 - bits), chunk)


def _rows(packed: np.ndarray, ranges: np.ndarray, chunk: int) -> pa.Table:
    order = np.argsort(ranges.astype(np.uint16 if not len(ranges) or ranges.max() < 65536 else np.int64), kind="stable")
    packed, ranges = packed[order], ranges[order]
    first = runs(ranges)
    last = np.append(first, len(ranges))[1:]
    return pa.table({"range": pa.array(ranges[first].astype(np.int32)),
                     "chunk": pa.array(np.full(len(first), chunk, np.int32)),
                     "keys": pa.array([packed[a:b].tobytes() for a, b in zip(first, last)], pa.binary())})


def received(answers: pa.Table, whole: bool = False) -> np.ndarray:
    """A chunk's answered keys, ascending, as ``shorten`` or the full hash gives them."""
    parts = [np.zeros(0, np.uint64)]
    for place, keys in zip(answers.column("range").to_pylist(), answers.column("keys").to_pylist()):
        if whole:
            parts.append(np.frombuffer(keys, "<u8"))
        else:
            parts.append(np.frombuffer(keys, "<u4").astype(np.uint64) >> np.uint64(2) | np.uint64(place << SHORT_BITS))
    return np.sort(np.concatenate(parts))


def member(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Which values occur in an ascending array. A table of the low bits rules
    most values out before the search."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    low = np.uint64((1 << max(8, (4 * len(ascending)).bit_length())) - 1)
    table = np.zeros(int(low) + 1, bool)
    table[(ascending & low).astype(np.int64)] = True
    found = table[(values & low).astype(np.int64)]
    maybe = np.flatnonzero(found)
    at = np.searchsorted(ascending, values[maybe])
    at[at == len(ascending)] = 0
    found[maybe] = ascending[at] == values[maybe]
    return found


def not_first(keys: np.ndarray) -> np.ndarray:
    """Marks each key that occurs at an earlier place of the array as well."""
    twice = np.flatnonzero(may_repeat(keys))
    order = twice[np.argsort(keys[twice], kind="stable")]
    again = np.ones(len(order), bool)
    again[runs(keys[order])] = False
    found = np.zeros(len(keys), bool)
    found[order] = again
    return found


def recurring(sent: DataFrame) -> DataFrame:
    """Answers each chunk with its keys that occur at least twice overall, at
    least once as an anchor."""

    @frugal
    def compare(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, "<u4") for x in table.column("keys").to_pylist()]
        packed = np.concatenate(parts).astype(np.uint64)
        twice = np.flatnonzero(may_repeat(packed >> np.uint64(2)) | (packed & np.uint64(SEVERAL) > 0))
        order = twice[np.argsort(packed[twice] >> np.uint64(2), kind="stable")]
        first = runs(packed[order] >> np.uint64(2))
        size = np.diff(np.append(first, len(order)))
        flags = np.bitwise_or.reduceat(packed[order], first) if len(first) else packed[:0]
        keep = ((size > 1) | (flags & np.uint64(SEVERAL) > 0)) & (flags & np.uint64(ANCHOR) > 0)
        kept = np.zeros(len(packed), bool)
        kept[order] = np.repeat(keep, size)
        return _answers(table, parts, kept)

    return sent.groupBy("range").applyInArrow(compare, PACKED)


def seen_earlier(sent: DataFrame) -> DataFrame:
    """Answers each chunk with its full keys that a lower-numbered chunk has too."""

    @frugal
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        parts = [np.frombuffer(x, "<u8") for x in table.column("keys").to_pylist()]
        keys = np.concatenate(parts)
        kept = not_first(keys)
        return _answers(table, parts, kept)

    return sent.groupBy("range").applyInArrow(compare, PACKED)


def _answers(table: pa.Table, parts: list[np.ndarray], kept: np.ndarray) -> pa.Table:
    edges = np.cumsum([0, *map(len, parts)])
    found = [part[kept[a:b]].tobytes() for part, a, b in zip(parts, edges, edges[1:])]
    return table.select(["range", "chunk"]).append_column("keys", pa.array(found, pa.binary()))
