"""Removes passages that repeat earlier text word for word.

A window is ``window`` consecutive words. Every word covered by a window whose
word sequence also starts earlier (in a smaller document id, or earlier in the
same document) is removed; windows are judged on the input.

Half a window is a block. Blocks that start at every half-window position of
each text are reference anchors: whatever the offset of a repeated window, its
earlier copy holds one whole anchor. All rolling blocks are probed against the
anchors. Only around hits are whole windows compared, which extends each hit
to the maximal repeat, because consecutive repeated windows overlap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm import chunks
from isotherm.llm.words import Words, WordSplitter, blocks
from isotherm.sources.tables import table_path

WINDOW_WORDS = 20


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   window: int = WINDOW_WORDS, chunk_bytes: int = chunks.CHUNK_BYTES) -> DataFrame:
    """``(id_column, n_words, n_removed, text_column)``, one row per document,
    the text being its kept words joined by one space.

    NULL and blank texts have no words and give an empty text. Texts shorter
    than a window keep all words. Documents sharing an id count as ordered by
    text. Other columns of the input are ignored.
    """
    docs, total = chunks.chunked(documents, id_column, text_column, chunk_bytes)
    by_chunk = docs.groupBy("chunk")
    bits = chunks.range_bits(total // 6)
    block = window // 2

    def probe(table: pa.Table) -> pa.Table:
        splitter, keys, anchors = WordSplitter(), [], []
        for _, _, words in _in_order(table, splitter):
            grams, at = words.grams(block)
            keys.append(chunks.shorten(grams, bits))
            anchors.append((at - words.bounds[words.texts()[at]]) % block == 0)
        return chunks.send(np.concatenate(keys), np.concatenate(anchors), table.column("chunk")[0].as_py())

    def extend(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table) or not len(answers):
            return chunks.send_whole(np.zeros(0, np.uint64), bits, 0)
        splitter, found, hits = WordSplitter(), [], chunks.received(answers)
        for _, _, words in _in_order(table, splitter):
            grams, at = words.grams(block)
            hit = np.zeros(len(words.hashes) + 1, np.int64)
            hit[at[chunks.member(chunks.shorten(grams, bits), hits)] + 1] = 1
            hit = np.cumsum(hit)
            whole, start = words.grams(window)
            found.append(whole[hit[start + window - block + 1] > hit[start]])
        return chunks.send_whole(np.concatenate(found), bits, table.column("chunk")[0].as_py())

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        splitter, seen = WordSplitter(), chunks.received(answers, whole=True)
        parts = list(_in_order(table, splitter)) if len(table) else []
        whole = [words.grams(window) for _, _, words in parts]
        keys = np.concatenate([g for g, _ in whole]) if whole else seen[:0]
        repeated = chunks.not_first(keys) | chunks.member(keys, seen)
        out, used = [], 0
        for (ids, _, words), (grams, at) in zip(parts, whole):
            again = at[repeated[used:used + len(grams)]]
            used += len(grams)
            depth = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(depth, again, 1)
            np.add.at(depth, again + window, -1)
            kept = np.cumsum(depth)[:-1] == 0
            n_kept = np.diff(np.concatenate(([0], np.cumsum(kept)))[words.bounds])
            out.append(pa.table({id_column: ids, "n_words": pa.array(words.counts.astype(np.int64)),
                                 "n_removed": pa.array((words.counts - n_kept).astype(np.int64)),
                                 text_column: joined(words, kept)}))
        return pa.concat_tables(out) if out else schema.empty_table()

    id_type = documents.schema[id_column].dataType
    out_schema = f"`{id_column}` {id_type.simpleString()}, n_words long, n_removed long, `{text_column}` string"
    from pyspark.sql.pandas.types import to_arrow_type
    schema = pa.schema([(id_column, to_arrow_type(id_type)), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        (text_column, pa.string())])
    hits = chunks.recurring(by_chunk.applyInArrow(probe, chunks.PACKED))
    windows = by_chunk.cogroup(hits.groupBy("chunk")).applyInArrow(extend, chunks.PACKED)
    return by_chunk.cogroup(chunks.seen_earlier(windows).groupBy("chunk")).applyInArrow(cut, out_schema)


def _in_order(table: pa.Table, splitter: WordSplitter):
    """The chunk's ids, texts and words in blocks, by id and then text."""
    table = table.sort_by([("id", "ascending"), ("text", "ascending")])
    ids, texts = chunks.column(table, "id"), chunks.column(table, "text")
    for first, last in blocks(texts):
        part = texts.slice(first, last - first)
        yield ids.slice(first, last - first), part, splitter.split(part)


def joined(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words joined by one blank, assembled in one buffer."""
    at = np.flatnonzero(kept)
    text = words.texts()[at]
    more = np.append(text[1:] == text[:-1], False)[:len(at)]
    sizes = words.ends[at] - words.starts[at] + more
    stops = np.cumsum(sizes)
    source = np.repeat(words.starts[at] - (stops - sizes), sizes) + np.arange(stops[-1] if len(stops) else 0)
    data = words.data[np.minimum(source, len(words.data) - 1)] if len(source) else np.zeros(0, np.uint8)
    data[stops[more] - 1] = 32
    ends = np.append(0, stops)[np.searchsorted(text, np.arange(len(words.bounds)))]
    return pa.Array.from_buffers(pa.string(), len(words.bounds) - 1,
                                 [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier 20-word window, and
    the SHA-256 of the text that is left."""
    found = remove_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
