"""Formats conversations for training, with a mask of the text to learn.

A turn becomes ``<|im_start|>role``, a line feed, its text, ``<|im_end|>`` and a
line feed. Control strings inside a text are escaped by a backslash after their
``<``, one more if there are some already, so that ``unescape`` restores every
text exactly. The formatted bytes of a whole batch are assembled column-wise:
segment lengths give offsets, offsets give the place of every byte, and headers
and texts are copied into one buffer that becomes the Arrow column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.words import blocks, runs, text_bytes

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(roles: pa.Array) -> pa.Array:
    """Roles end at a line feed, so theirs are spelt out."""
    spelt = pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n")
    return escape(spelt)


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all turns in one buffer; each turn's offset (one more at the
    end), and where its text begins and ends."""
    names = roles.dictionary_encode()
    heads = pc.binary_join_element_wise(START, escape_role(names.dictionary), "\n", "").take(names.indices)
    head, head_at = text_bytes(heads)
    body, body_at = text_bytes(escape(texts))
    foot = np.frombuffer(END.encode(), np.uint8)
    head_sizes, body_sizes = np.diff(head_at), np.diff(body_at)
    at = np.concatenate(([0], np.cumsum(head_sizes + body_sizes + len(foot))))
    out = np.empty(at[-1], np.uint8)
    begin = at[:-1] + head_sizes
    out[np.repeat(at[:-1] - head_at[:-1], head_sizes) + np.arange(len(head))] = head
    out[np.repeat(begin - body_at[:-1], body_sizes) + np.arange(len(body))] = body
    out[(begin + body_sizes)[:, None] + np.arange(len(foot))] = foot
    return out, at, begin, begin + body_sizes


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, part, text, learn)`` from ``(conv_id, turn, role, text)``.

    ``learn`` holds the code-point ranges of assistant texts. Turns follow their
    number (NULL first), then role and text; NULL texts and roles are empty, and
    repeated turns stay. A conversation is one row unless it is long: it then
    continues in further parts, cut between turns, so that none has to fit into
    memory. The rows of a partition are in order, by conversation and part.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = None, -1
        for batch in batches:
            for a, b in blocks(batch.column("text")):
                rows = batch.slice(a, b - a)
                ids, roles = rows.column("conv_id"), rows.column("role")
                data, at, begin, end = assemble(roles, rows.column("text"))
                same = pc.equal(ids[1:], ids[:-1]).fill_null(False).to_numpy(zero_copy_only=False) | (
                    pc.is_null(ids[1:]).to_numpy(zero_copy_only=False) & pc.is_null(ids[:-1]).to_numpy(zero_copy_only=False))
                first = np.flatnonzero(np.concatenate(([True], ~same)))
                points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                learn, parts = [], []
                answers = pc.equal(roles, "assistant").to_numpy(zero_copy_only=False)
                for x, y in zip(first, np.append(first, len(rows))[1:]):
                    own = np.arange(x, y)[answers[x:y]]
                    origin = points[at[x]]
                    learn.append([{"start": int(points[begin[i]] - origin), "end": int(points[end[i]] - origin)} for i in own])
                    name = (ids[int(x)].as_py(),)
                    part = part + 1 if name == last else 0
                    last = name
                    parts.append(part)
                offsets = np.append(at[first], at[-1]).astype(np.int32)
                text = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(first)), pa.array(parts, pa.int32()), text,
                     pa.array(learn, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    ["conv_id", "part", "text", "learn"])

    empty = F.lit("")
    rows = turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, f"conv_id {kind}, part int, text string, learn array<struct<start:int,end:int>>"))


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation or part."""
    turns = [turn.removeprefix(START).partition("\n") for turn in text.split(END)[:-1]]
    return [(unescape_role(role), unescape(body)) for role, _, body in turns]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back: per conversation its turns and a hash
    of them, the text to learn (code points and hash) and the formatted length.
    Parts are hashed as they stream by."""
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", id_type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        state: list | None = None

        def done(rows: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, [r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]])) for r in rows], schema)

        for batch in batches:
            ended = []
            for row in batch.to_pylist():
                if row["part"] == 0:
                    if state:
                        ended.append(state)
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = row["text"]
                for role, body in read_turns(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{body}\n".encode())
                for span in row["learn"]:
                    body = unescape(text[span["start"]:span["end"]])
                    state[3] += len(body)
                    state[4].update(body.encode())
                state[5] += len(text)
            yield done(ended)
        if state:
            yield done([state])

    from pyspark.sql.pandas.types import to_arrow_type
    id_type = to_arrow_type(formatted.schema["conv_id"].dataType)
    return formatted.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
