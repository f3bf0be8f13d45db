"""Rearranges documents so that a model learns to fill in their middle.

A document is cut at two line boundaries into prefix, middle and suffix. The
middle moves to the end, behind marks: either prefix, suffix, middle (``psm``) or
suffix, prefix, middle (``spm``). All boundaries of a block of documents form one
compressed set; the cuts are the positions at two ranks in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.boundaries import BoundarySet
from isotherm.llm.words import blocks, text_bytes
from isotherm.sources.tables import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINE_FEED = 10


def _line_ends(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where lines end in a block of texts, and how many lines each text has. A
    last line without a line feed ends with its text."""
    ends = np.flatnonzero(data == LINE_FEED) + 1
    filled = at[1:] > at[:-1]
    ends = np.union1d(ends, at[1:][filled])
    return ends, np.searchsorted(ends, at[1:], side="right") - np.searchsorted(ends, at[:-1], side="right")


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
    for batch in batches:
        for a, b in blocks(batch.column("text")):
            rows = batch.slice(a, b - a)
            data, at = text_bytes(rows.column("text"))
            ends, lines = _line_ends(data, at)
            boundaries = BoundarySet(ends)
            before = np.searchsorted(ends, at[:-1], side="right")
            picks = [rows.column(c).to_numpy() % (lines + 1) for c in ("h1", "h2")]
            cuts = []
            for chosen in (np.minimum(*picks), np.maximum(*picks)):
                # No line chosen: the cut lies at the text's beginning.
                inside = chosen > 0
                cut = at[:-1].copy()
                cut[inside] = boundaries.select(before[inside] + chosen[inside] - 1)
                cuts.append(cut)
            forms, outputs, prefixes, middles = [], [], [], []
            plain, backward = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("plain", "backward"))
            for i in range(len(rows)):
                whole = data[at[i]:at[i + 1]].tobytes()
                if plain[i] or not whole or p in whole or s in whole or m in whole:
                    forms.append("plain")
                    outputs.append(whole)
                    prefixes.append(None)
                    middles.append(None)
                    continue
                x, y = int(cuts[0][i] - at[i]), int(cuts[1][i] - at[i])
                forms.append("spm" if backward[i] else "psm")
                outputs.append(b"".join((s, whole[y:], p, whole[:x], m, whole[x:y]) if backward[i]
                                        else (p, whole[:x], s, whole[y:], m, whole[x:y])))
                prefixes.append(_characters(data[at[i]:cuts[0][i]]))
                middles.append(_characters(data[cuts[0][i]:cuts[1][i]]))
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"), "n": pa.array(lines, pa.int64()), "form": pa.array(forms, pa.string()),
                "prefix_chars": pa.array(prefixes, pa.int64()), "middle_chars": pa.array(middles, pa.int64()),
                "output": pa.array(outputs, pa.binary()).cast(pa.string())})


def fill_in_middle(documents: DataFrame, seed: int = 7, rate: int = 100, backward: int = 50) -> DataFrame:
    """``doc_id``, number of lines ``n``, ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output`` of every document (``doc_id``, ``text``).

    ``rate`` per cent of documents are rearranged, ``backward`` per cent of these
    as ``spm``. Choices depend on the seed and the document's id alone, so any run
    repeats them. A text that is empty or NULL, or that holds a mark, stays
    ``plain``. Repeated rows are treated alike; a missing id counts as an empty
    one; other columns are ignored."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = documents.select(
        "doc_id", "text", numbers[0].alias("h1"), numbers[1].alias("h2"), (numbers[2] % 100 >= rate).alias("plain"),
        (numbers[3] % 100 < backward).alias("backward"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_rearrange, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged document."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rearranged: sizes and form, a hash of the result, and one of
    the text rebuilt from it."""
    found = fill_in_middle(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
