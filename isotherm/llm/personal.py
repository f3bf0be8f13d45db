"""Finds and removes personal data, and terms that give it away.

E-mail and IP addresses, card and phone numbers are found by their form. A term
can disclose such a value without showing it: if the corpus uses the term nearly
only next to that value, the term identifies it. Disclosure is the pointwise
mutual information of term and value over documents, as a share of the value's
own information. It nears 1 if every document with the term holds the value too.
Terms of at least ``DISCLOSURE`` are removed from documents that hold the value.

One meeting is no evidence, as every document has words that are used nowhere
else; it is taken off the count, which weighs the less the more often the two
meet. Copies of one passage, told by the words around the value, are one piece of
evidence. So nothing but the value itself is removed if one passage alone has it.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from isotherm.llm.words import frugal
from isotherm.operators.joins import broadcast_if_bounded
from isotherm.session import ensure_checkpoint_dir
from isotherm.sources.tables import table_path

DISCLOSURE = 0.8
# Words on either side of a value that tell its passage from others.
NEAR_WORDS = 5
KINDS = ["email", "ip", "card", "phone", "term"]

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")

SPANS = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer"))
MENTIONS = ArrayType(StructType().add("value", "string").add("context", "string"))


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def find_values(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start and then kind."""
    found, at, free = [], text.find("@"), 0
    while at >= 0:
        domain, start = DOMAIN.match(text, at), at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if domain and start < at:
            found.append(("email", start, domain.end()))
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _candidates(texts: pa.Array) -> np.ndarray:
    """Rows that hold an ``@`` or a digit."""
    return np.flatnonzero(pc.match_substring_regex(texts, "[@0-9]").fill_null(False).to_numpy(zero_copy_only=False))


@F.arrow_udf(MENTIONS)
@frugal
def _mentions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each different value with the words around it."""
    kind = pa.list_(pa.struct([("value", pa.string()), ("context", pa.string())]))
    for texts in batches:
        out: list[list] = [[] for _ in range(len(texts))]
        for row in _candidates(texts).tolist():
            text, contexts = texts[row].as_py(), {}
            values = find_values(text)
            words = [(m.start(), m.end(), m[0].lower()) for m in TERM.finditer(text)] if values else []
            for _, start, end in values:
                before = bisect_right(words, start, key=lambda w: w[1])
                after = bisect_left(words, end, key=lambda w: w[0])
                near = [*words[max(0, before - NEAR_WORDS):before], (0, 0, "|"), *words[after:after + NEAR_WORDS]]
                context = " ".join(w[2] for w in near)
                value = text[start:end]
                contexts[value] = min(context, contexts.get(value, context))
            out[row] = [{"value": v, "context": c} for v, c in contexts.items()]
        yield pa.array(out, kind)


@F.arrow_udf(ArrayType(StringType()))
@frugal
def _terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The different terms of each text outside its values."""
    for texts in batches:
        out = []
        for text in texts.to_pylist():
            at, parts = 0, []
            for _, start, end in find_values(text):
                parts.append(text[at:max(start, at)])
                at = max(end, at)
            out.append(sorted(set(TERM.findall(" ".join([*parts, text[at:]]).lower()))))
        yield pa.array(out, pa.list_(pa.string()))


@F.arrow_udf(SPANS)
@frugal
def _spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The values in each text, and the places of its disclosing terms."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for texts, terms in batches:
        out: list[list] = [[] for _ in range(len(texts))]
        for row in _candidates(texts).tolist():
            text, own = texts[row].as_py(), set(terms[row].as_py() or ())
            found = find_values(text)
            if own:
                found += [("term", *m.span()) for m in TERM.finditer(text) if m[0].lower() in own]
                found.sort(key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
            out[row] = [{"kind": k, "start": a, "end": b} for k, a, b in found]
        yield pa.array(out, kind)


def _mentioned(documents: DataFrame) -> DataFrame:
    """Per text and value, one context and how many documents have the text. A
    ``row`` is a text's hash, so it is the same whenever it is computed."""
    found = documents.select(F.xxhash64("text").alias("row"), F.explode(_mentions("text")).alias("m")).select("row", "m.*")
    return found.groupBy("row", "value").agg(F.min("context").alias("context"), F.count("*").alias("documents"))


def disclosures(documents: DataFrame, disclosure: float = DISCLOSURE) -> tuple[DataFrame, DataFrame] | None:
    """Which terms give a value away, as ``(value, group)`` and ``(group, term)``;
    None if no term does.

    Terms used by the same documents form a group, since they disclose the same
    values. A long list of contacts thus makes no product of its values and words.
    Nor are values paired with terms that too many documents use."""
    total = float(max(documents.count(), 2))
    mentions = _mentioned(documents).checkpoint()
    # A value with one passage has one with every term.
    values = (mentions.groupBy("value").agg(F.sum("documents").alias("mentioned"), F.countDistinct("context").alias("contexts"))
              .where((F.col("contexts") > 1) & (F.col("mentioned") < total)).select("value", "mentioned"))
    held = mentions.join(broadcast_if_bounded(values), "value").withColumn(
        "most_uses", F.col("mentioned") * F.pow(total / F.col("mentioned"), F.lit(1 - disclosure)) * (1 + 1e-9)).checkpoint()
    # Spark would filter all rows by a deterministic list before the join.
    rows = documents.select(F.xxhash64("text").alias("row"), "text")
    terms = (rows.join(broadcast_if_bounded(held.select("row").distinct()), "row")
             .select("row", F.explode(_terms.asNondeterministic()("text")).alias("term")).distinct().checkpoint())
    if terms.isEmpty():
        return None
    uses = (documents.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{3,})")))).alias("term"))
            .join(broadcast_if_bounded(terms.select("term").distinct()), "term", "left_semi").groupBy("term").agg(F.count("*").alias("uses"))
            .where("uses > 1"))
    limit = held.agg(F.max("most_uses")).first()[0]
    used = terms.join(uses.where(F.col("uses") <= limit), "term").groupBy("term", "uses").agg(
        F.bit_xor(F.xxhash64("row")).alias("a"), F.bit_xor(F.xxhash64("row", F.lit(1))).alias("b"), F.count("*").alias("rows"))
    groups = used.select("term", "uses", F.xxhash64("uses", "a", "b", "rows").alias("group")).checkpoint()
    pairs = (held.join(terms.join(groups, "term").select("row", "group", "uses").distinct(), "row").where("uses <= most_uses")
             .groupBy("value", "group", "mentioned", "uses").agg(F.sum("documents").alias("together"), F.countDistinct("context").alias("contexts"))
             .where("contexts > 1"))
    evidence = F.col("together") * (1 - 1 / F.col("contexts"))
    share = F.log(evidence * total / (F.col("uses") * F.col("mentioned"))) / F.log(total / F.col("mentioned"))
    found = pairs.where(share >= disclosure).select("value", "group").checkpoint()
    return None if found.isEmpty() else (found, groups.select("group", "term"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``spans``: kind, start and end (code points, end
    exclusive) of all personal data, by start and kind. NULL and empty texts
    have none; a column ``spans`` of the input is replaced."""
    ensure_checkpoint_dir(documents.sparkSession)
    terms = disclosures(documents.select("text"))
    kept = [c for c in documents.columns if c != "spans"]
    no_terms = F.array().cast("array<string>")
    if terms is None:
        return documents.select(*kept, _spans("text", no_terms).alias("spans"))
    keyed = documents.select(F.xxhash64("text").alias("row"), F.struct(*kept).alias("document"))
    own = (_mentioned(documents.select("text")).join(broadcast_if_bounded(terms[0]), "value").select("row", "group").distinct().join(terms[1], "group").groupBy("row").agg(F.collect_set("term").alias("terms")))
    found = keyed.join(broadcast_if_bounded(own), "row", "left")
    return found.select("document.*", _spans("document.text", F.coalesce("terms", no_terms)).alias("spans"))


@F.arrow_udf(StringType())
def _redacted(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text with its spans replaced by their kind in brackets."""
    lengths = pc.list_value_length(spans).fill_null(0).to_numpy(zero_copy_only=False)
    if not lengths.any():
        return texts
    out = texts.to_pylist()
    for row in np.flatnonzero(lengths).tolist():
        text, parts, at = out[row], [], 0
        for span in spans[row].as_py():
            if span["end"] > at:
                if span["start"] >= at:
                    parts += [text[at:span["start"]], f"[{span['kind'].upper()}]"]
                at = span["end"]
        out[row] = "".join(parts) + text[at:]
    return pa.array(out, pa.string())


def remove_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data and disclosing terms replaced by their
    kind; ``n_chars`` follows the new text where the table has it."""
    others = [c for c in documents.columns if c != "text"]
    found = find_personal_data(documents.select("text", F.struct(F.lit(0), *others).alias("others")))
    found = found.select("spans", _redacted("text", "spans").alias("text"), *[F.col("others")[c].alias(f"_{c}") for c in others])
    column = {c: F.col(f"_{c}") for c in others} | {"text": F.col("text")}
    if "n_chars" in others:
        column["n_chars"] = F.when(F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("_n_chars"))
    return found.select(*[column[c].alias(c) for c in documents.columns])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many values of each kind it holds, a checksum of their
    places, and all places, disclosing terms included."""
    found = find_personal_data(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
