"""Packs tokenised documents into training sequences of a fixed length.

Each document becomes its token ids plus one end id. Documents longer than a
sequence are cut into full pieces and a rest; nothing else is cut. The pieces
are dealt into groups that tasks pack on their own, longest piece first, by the
sum-of-squares rule. A group of some thousand pieces wastes well under one per
cent of its sequences, so groups need not know of each other.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.squares import SquaresPacker
from isotherm.llm.words import blocks, frugal
from isotherm.sources.tables import table_path

SEQUENCE_TOKENS = 2048
GROUP_DOCUMENTS = 16_000
# Distinct words whose ids a task remembers, about. Those not used for long go.
REMEMBERED_WORDS = 400_000
# An ASCII control character that is one token of its own between blanks.
MARK = "\x01"
# Lower-case Latin letters, then ASCII punctuation without apostrophes.
PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class WordEncoder:
    """Token ids, as bytes, for byte-level BPE tokenizers with word ends that
    drop white space, fold case and split letters from punctuation.

    Such a tokenizer treats every run between blanks on its own, so each
    distinct run is encoded once. Most runs are plain letters with punctuation
    behind them; for these, normalising and splitting change nothing, and the
    BPE model alone encodes the two parts. Other new runs are encoded in one
    call, set apart by a marker token. A text that may hold a special token's
    string is encoded as a whole, since case matters in those.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.bare = Tokenizer(self.tokenizer.model)
        self.bare.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        # Tokens that end a word.
        self.final = np.zeros(max(vocabulary.values()) + 1, bool)
        self.final[[i for token, i in vocabulary.items() if token.endswith(self.bare.model.end_of_word_suffix)]] = True
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.mark = self._ids(MARK)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.parts = {"": b""}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)

    def encode(self, texts: list[str], end: int) -> list[bytes]:
        """The ids of each text followed by ``end``."""
        whole = {row for row, text in enumerate(texts) if "<|" in text}
        split = [[] if row in whole else text.encode().lower().split() for row, text in enumerate(texts)]
        if len(self.known) > REMEMBERED_WORDS // 2:
            self.older, self.known = self.known, {}
            self.parts = {"": b""}
        new = set().union(*split).difference(self.known)
        again = new.intersection(self.older)
        self.known.update([(word, self.older[word]) for word in again])
        self._learn(new - again)
        last = np.array([end], self.kind).tobytes()
        return [(self._ids(texts[row]).tobytes() if row in whole else b"".join(map(self.known.__getitem__, words)))
                + last for row, words in enumerate(split)]

    def _learn(self, new: set[bytes]) -> None:
        words = list(new)
        matches = list(map(PLAIN.fullmatch, b" ".join(words).decode().split(" "))) if words else []
        plain = [(word, *match.groups()) for word, match in zip(words, matches) if match]
        parts = list({part for _, *both in plain for part in both}.difference(self.parts))
        if parts:
            ids = np.array(self.bare.encode_batch_fast([" ".join(parts)], add_special_tokens=False)[0].ids, self.kind)
            self.parts.update(zip(parts, self._cut(ids, np.flatnonzero(self.final[ids]) + 1), strict=True))
        known = self.parts
        self.known.update([(word, known[letters] + known[signs]) for word, letters, signs in plain])
        self._learn_marked([word for word, match in zip(words, matches) if not match])

    def _learn_marked(self, words: list[bytes]) -> None:
        # A run with the marker itself is encoded alone.
        joined = [w for w in words if MARK.encode() not in w] if len(self.mark) == 1 else []
        for word in set(words).difference(joined):
            self.known[word] = self._ids(word.decode()).tobytes()
        if not joined:
            return
        ids = self._ids(f" {MARK} ".join(w.decode() for w in joined))
        stops = np.append(np.flatnonzero(ids == self.mark[0]), len(ids))
        # Each stop is a marker, which belongs to no run.
        parts = self._cut(ids, stops, gap=1)
        self.known.update(zip(joined, parts, strict=True))

    @staticmethod
    def _cut(ids: np.ndarray, stops: np.ndarray, gap: int = 0) -> list[bytes]:
        """The ids before each stop, ``gap`` ids left out after it."""
        raw = ids.tobytes()
        ends = stops * ids.itemsize
        starts = np.append(0, ends[:-1] + gap * ids.itemsize)
        return [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text",
                   group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """One row per piece: the document's id, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length``, ``tokens`` (little-endian unsigned
    32-bit ids), and its place: ``sequence_id`` and ``offset``.

    ``tokenizer_file`` describes a tokenizer of the kind ``WordEncoder`` takes;
    every executor must be able to read it. A NULL or blank text is its
    end id alone. Every input row is packed, repeated ids included; other
    columns are ignored.
    """

    @frugal
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        for batch in batches:
            for first, last in blocks(batch.column(1)):
                texts = batch.column(1).slice(first, last - first).to_pylist()
                rows, pieces, starts, tokens = [], [], [], []
                width = np.dtype(encoder.kind).itemsize
                for row, raw in enumerate(encoder.encode(texts, end_id), first):
                    for piece, start in enumerate(range(0, len(raw), capacity * width)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start // width)
                        tokens.append(raw[start:start + capacity * width])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(t) // width for t in tokens], pa.int64()), pa.array(tokens, pa.binary())],
                    [id_column, "piece", "start", "length", "tokens"])

    @frugal
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SquaresPacker(capacity)
        base = TaskContext.get().partitionId() << 33
        for batch in batches:
            sizes = batch.column("length").to_pylist()
            places = [packer.place(size) for size in sizes]
            tokens = [np.frombuffer(t, "<u2").astype("<u4").tobytes() if len(t) == 2 * n else t
                      for t, n in zip(batch.column("tokens").to_pylist(), sizes)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(tokens, pa.binary()), pa.array([base + p[0] for p in places], pa.int64()),
                 pa.array([p[1] for p in places], pa.int64())],
                [*batch.schema.names[:4], "tokens", "sequence_id", "offset"])

    texts = documents.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    groups = max(1, -(-texts.count() // group_documents))
    row = f"`{id_column}` {documents.schema[id_column].dataType.simpleString()}, piece int, start long, length long, tokens binary"
    pieces = texts.mapInArrow(tokenize, row)
    return (pieces.repartition(groups, id_column, "piece")
            .sortWithinPartitions(F.desc("length"), id_column, "piece")
            .mapInArrow(pack, f"{row}, sequence_id long, offset long"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of
    each piece's ids. The tokenizer comes from the folder TOKENIZER_DIR names."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    packed = pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
