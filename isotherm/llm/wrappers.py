"""Main text of web pages by wrapper induction.

Pages of one host are aligned by simple tree matching: the largest set of
element pairs with equal names that keeps parents and order. Each host's most
common outline is the wrapper; every other outline is aligned with it once,
however many pages share it. Elements whose text is the same on all pages, or
which hold little but links, belong to the template. What varies is content,
except in elements that are marked as menus, adverts, forms and the like.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.markup import read_page
from isotherm.operators.joins import broadcast_if_bounded
from isotherm.session import ensure_checkpoint_dir
from isotherm.sources.tables import table_path

# A text counts as constant only if this many pages show it.
MIN_PAGES = 8
# Share of link text from which an element is a menu.
MENU_LINKS = 0.8
SLOT = "struct<node:int,pages:long,low:long,high:long,chars:long,linked:long>"
_SLOT_TYPE = pa.list_(pa.struct([("node", pa.int32()), *[(n, pa.int64()) for n in ("pages", "low", "high", "chars", "linked")]]))


def _tree(outline: str) -> tuple[list[str], list[list[int]]]:
    labels, children = [], []
    for i, line in enumerate(outline.split("\n")):
        parent, label = line.split(" ", 1)
        labels.append(label)
        children.append([])
        if i:
            children[int(parent)].append(i)
    return labels, children


@lru_cache(maxsize=4096)
def align(outline: str, wrapper: str) -> dict[int, int]:
    """The wrapper's node for every node of an outline that has one: the largest
    matching that keeps names, parents and the order of siblings."""
    if outline == wrapper:
        return {i: i for i in range(outline.count("\n") + 1)}
    (labels, children), (other_labels, other_children) = _tree(outline), _tree(wrapper)
    choices: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def match(a: int, b: int) -> int:
        if labels[a] != other_labels[b]:
            return 0
        left, right = children[a], other_children[b]
        best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        weight = [[match(x, y) for y in right] for x in left]
        for i in range(len(left)):
            for j in range(len(right)):
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + weight[i][j])
        pairs, i, j = [], len(left), len(right)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((left[i], right[j]))
        choices[a, b] = pairs
        return 1 + best[-1][-1]

    match(0, 0)
    found, todo = {}, [(0, 0)]
    while todo:
        pair = todo.pop()
        found[pair[0]] = pair[1]
        todo += choices.get(pair, [])
    return found


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _merge(slots: dict, node: int, pages: int, low: int, high: int, chars: int, linked: int) -> None:
    known = slots.get(node)
    slots[node] = (pages, low, high, chars, linked) if known is None else (
        known[0] + pages, min(known[1], low), max(known[2], high), known[3] + chars, known[4] + linked)


def _observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and outline of a batch: its pages, and what its elements hold."""
    for batch in batches:
        seen: dict[tuple[str, str], tuple[list[int], dict]] = {}
        for host, html in zip(batch.column("host"), batch.column("html")):
            page = read_page(html.as_py())
            count, slots = seen.setdefault((host.as_py(), page.outline), ([0], {}))
            count[0] += 1
            texts: dict[int, list] = {}
            for block in page.blocks:
                if not page.aside[block.node]:
                    texts.setdefault(block.node, []).append(block)
            for node, found in texts.items():
                mark = _hash("\n".join(b.text for b in found))
                _merge(slots, node, 1, mark, mark, sum(len(b.text) for b in found), sum(b.linked for b in found))
        names = ("node", "pages", "low", "high", "chars", "linked")
        yield pa.record_batch({
            "host": pa.array([h for h, _ in seen], pa.string()), "outline": pa.array([o for _, o in seen], pa.string()),
            "pages": pa.array([c[0] for c, _ in seen.values()], pa.int64()),
            "slots": pa.array([[dict(zip(names, (n, *s))) for n, s in slots.items()] for _, slots in seen.values()], _SLOT_TYPE)})


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the elements of every outline hold, by the wrapper's elements."""
    for batch in batches:
        hosts, slots = [], []
        for row in batch.to_pylist():
            places = align(row["outline"], row["wrapper"])
            hosts.append(row["host"])
            slots.append([{**s, "node": places[s["node"]]} for s in row["slots"] if s["node"] in places])
        yield pa.record_batch({"host": pa.array(hosts, pa.string()), "slots": pa.array(slots, _SLOT_TYPE)})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """Per ``host`` of ``pages`` (``host``, ``html``), the ``wrapper`` and the
    numbers of its ``constant`` elements and its ``menus``. Where constant text
    makes up most of a host, its pages are copies and nothing counts as constant.
    All statistics are sums, so a host with many pages is no heavier than others."""
    observed = pages.mapInArrow(_observe, f"host string, outline string, pages long, slots array<{SLOT}>").checkpoint()
    wrappers = observed.groupBy("host", "outline").agg(F.sum("pages").alias("pages")).groupBy("host").agg(
        F.max(F.struct("pages", "outline"))["outline"].alias("wrapper"))
    slots = observed.join(wrappers, "host").select("host", "outline", "wrapper", "slots").mapInArrow(
        _aligned, f"host string, slots array<{SLOT}>")
    nodes = slots.select("host", F.inline("slots")).groupBy("host", "node").agg(
        F.sum("pages").alias("pages"), (F.min("low") == F.max("high")).alias("same"), F.sum("chars").alias("chars"),
        F.sum("linked").alias("linked"))
    constant = F.col("same") & (F.col("pages") >= MIN_PAGES)
    template = nodes.groupBy("host").agg(
        F.collect_list(F.when(constant, F.col("node"))).alias("constant"),
        F.collect_list(F.when(F.col("linked") >= MENU_LINKS * F.col("chars"), F.col("node"))).alias("menus"),
        F.sum(F.when(constant, F.col("chars")).otherwise(0)).alias("fixed"), F.sum("chars").alias("chars"))
    return wrappers.join(template, "host", "left").select(
        "host", "wrapper", F.when(F.col("fixed") * 2 <= F.col("chars"), F.col("constant")).alias("constant"), "menus")


def main_text(html: str, wrapper: str | None, constant: list[int] | None, menus: list[int] | None) -> str:
    """The page's content blocks, one a line. Blocks within an article or main
    element are content alone, if it has any."""
    page = read_page(html)
    places = align(page.outline, wrapper) if wrapper else {}
    fixed, links = set(constant or ()), set(menus or ())
    blocks = [b for b in page.blocks if not page.aside[b.node] and places.get(b.node) not in fixed]
    inner = [b for b in blocks if page.main[b.node]]
    return "\n".join(b.text for b in inner or [b for b in blocks if places.get(b.node) not in links])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("html", "wrapper", "constant", "menus")]
        texts = pa.array([main_text(html or "", *rest) for html, *rest in zip(*columns)], pa.string())
        kept = [n for n in batch.schema.names if n not in ("html", "wrapper", "constant", "menus")]
        yield pa.record_batch([*[batch.column(n) for n in kept], texts], names=[*kept, "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages`` (those two
    and ``html``). NULL or empty pages, and pages without an article, give an
    empty text. Pages without a readable host have no wrapper and are judged by
    their own elements; repeated rows all stay; other columns are ignored."""
    ensure_checkpoint_dir(pages.sparkSession)
    pages = pages.select("page_id", "url", "html", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"))
    wrappers = host_wrappers(pages.select("host", "html").where("host IS NOT NULL AND html IS NOT NULL")).checkpoint()
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pages.schema if f.name in ("page_id", "url"))
    return pages.join(broadcast_if_bounded(wrappers), "host", "left").select(
        "page_id", "url", "html", "wrapper", "constant", "menus").mapInArrow(_extract, f"{types}, text string")


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all web pages and its length in characters."""
    found = extract_main_text(spark.read.parquet(table_path(data_dir, "pages")))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
