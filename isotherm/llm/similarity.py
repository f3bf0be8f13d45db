"""Groups documents whose word shingles overlap, without comparing all pairs.

A document is the set of its distinct shingles. Two documents are linked when
their sets' Jaccard similarity reaches a percentage; groups are the connected
components of the links. The search is exact:

1. Equal sets are one node from the start, named by a hash of the set.
2. Similar sets differ in few shingles. Each set's shingles are dealt into one
   segment more than that number at least, so a linked pair has one segment in
   common. Segments that occur in one set only are dropped before any row is
   made for them.
3. Sets with a common segment are compared by parity sketches, which never
   overstate a difference. What passes falls into candidate groups.
4. Where very many sets have a segment in common, as texts from one template do,
   they meet by single shingles instead. Each set sends only as many as it may have
   for itself in a linked pair, and one more, those of the template last: a linked
   pair has one of them in common. So texts meet by what sets them apart from their
   template, unless the template alone makes them similar enough.
5. Inside a candidate group, similar sets form up to 64 smaller groups. A
   token-group matrix stores, for each shingle, which groups' unions hold it. It
   bounds a set's overlap with all members of a group; only groups that reach
   the bound are opened and their members compared shingle by shingle.
6. A large candidate group is compared in blocks, each along with some sets of the
   whole group. That links most near copies. Only sets that stay apart then are
   compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm import chunks
from isotherm.llm.words import Words, WordSplitter, blocks, frugal, mix64, runs
from isotherm.operators.components import connected_components
from isotherm.operators.joins import broadcast_if_bounded
from isotherm.session import ensure_checkpoint_dir
from isotherm.sources.tables import table_path

# Text bytes that a task reads at once.
CHUNK_BYTES = 8 << 20
# Sets sharing one segment that are all compared by sketches; those of a larger
# bucket are dealt out again.
BUCKET_SETS = 4096
# Sets of a candidate group, and their shingles, in one block. A task compares two.
BLOCK_SETS, BLOCK_SHINGLES = 750, 750_000
# Sets of a large group that are compared with all blocks, about.
HUBS = 16

ROW_TYPES = "segment long, node long, size long, class int, sketch binary"
ROWS = pa.schema([("segment", pa.int64()), ("node", pa.int64()), ("size", pa.int64()), ("class", pa.int32()), ("sketch", pa.binary())])


class Sets:
    """Shingle sets of a run of texts: ``tokens`` (48-bit hashes, ascending) and
    ``bounds`` of each text's own."""

    def __init__(self, words: Words, shingle: int):
        grams, at = words.grams(shingle)
        text = words.texts()[at]
        for size in range(1, shingle):  # shorter texts are one shingle
            own, first = words.grams(size)
            row = words.texts()[first]
            whole = words.counts[row] == size
            grams = np.concatenate([grams, mix64(own[whole] + np.uint64(size))])
            text = np.concatenate([text, row[whole]])
        both = np.sort(text.astype(np.uint64) << np.uint64(48) | grams >> np.uint64(16))
        both = both[runs(both)]
        self.text = (both >> np.uint64(48)).astype(np.int64)
        self.tokens = both & np.uint64((1 << 48) - 1)
        self.bounds = np.searchsorted(self.text, np.arange(len(words.bounds)))
        self.sizes = np.diff(self.bounds)

    def names(self) -> np.ndarray:
        """A 64-bit name of each whole set."""
        sums = np.zeros(len(self.sizes), np.uint64)
        np.add.at(sums, self.text, mix64(self.tokens + np.uint64(1)))
        return mix64(sums + self.sizes.astype(np.uint64)).view(np.int64)


class SizeClasses:
    """Classes of set sizes such that linked sets are in one or two neighbouring
    ones, and how much linked sets up to a class can differ."""

    def __init__(self, percent: int):
        self.percent, edges = percent, [1]
        while edges[-1] < 1 << 40:
            edges.append(edges[-1] * 100 // percent + 1)
        self.edges = np.array(edges, np.int64)
        self.differ = 2 * (self.edges[1:] - 1) * (100 - percent) // (100 + percent)
        # As many more segments as the smallest sets of a class leave empty.
        empty = self.differ * np.exp(-(percent / 100) ** 2 * (100 + percent) / (2 * (100 - percent))) if percent < 100 else 0 * self.differ
        self.count = self.differ + 1 + (1.4 * empty + 3 * np.sqrt(empty)).astype(np.int64)

    def levels(self, sets: Sets) -> np.ndarray:
        return np.searchsorted(self.edges, np.maximum(sets.sizes, 1), side="right") - 1

    def segments(self, sets: Sets) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For the own and the next class: each set's class, the segments' hashes
        and the set each belongs to, ascending.

        A set with more filled segments than linked sets can differ in has a
        filled one in common with each of them. Only sets with fewer need their
        empty segments, which are the same for all sets."""
        level = self.levels(sets)
        for more in (0, 1):
            klass = level + more
            count = np.where((sets.sizes > 0) & (self.differ[klass] > 0), self.count[klass], 0)
            base = np.cumsum(count) - count
            owner = np.repeat(np.arange(len(count)), count)
            used = count[sets.text] > 0
            text, tokens = sets.text[used], sets.tokens[used]
            at = base[text] + (((tokens >> np.uint64(16)) * count[text].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
            sums, filled = np.zeros(len(owner), np.uint64), np.zeros(len(owner), bool)
            np.add.at(sums, at, mix64(tokens + np.uint64(7)))
            filled[at] = True
            place = np.arange(len(owner)) - base[owner] + klass[owner] * (1 << 40)
            few = np.bincount(owner[filled], minlength=len(count)) <= self.differ[klass]
            sent = filled | few[owner]
            yield klass, mix64(sums + mix64(place.astype(np.uint64)))[sent], owner[sent]

    def sketches(self, sets: Sets, klass: np.ndarray) -> list[bytes]:
        """One parity bit for each of about five times the allowed difference."""
        width = -(-5 * self.differ[klass] // 64) + 1
        base = np.cumsum(width) - width
        bit = mix64(sets.tokens * np.uint64(0x9E3779B97F4A7C15)) % (width[sets.text] * 64).astype(np.uint64)
        out = np.zeros(width.sum(), "<u8")
        np.bitwise_xor.at(out, base[sets.text] + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
        return [out[a:a + n].tobytes() for a, n in zip(base, width)]


def _sets(table: pa.Table | pa.RecordBatch, splitter: WordSplitter, shingle: int) -> Iterator[tuple[int, int, Sets]]:
    texts = chunks.column(table, "text") if isinstance(table, pa.Table) else table.column("text")
    for first, last in blocks(texts):
        yield first, last, Sets(splitter.split(texts.slice(first, last - first)), shingle)


def similar_groups(documents: DataFrame, shingle: int = 5, percent: int = 80,
                   chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per document.

    Words are runs of other than white space, A-Z lower-cased. A text with fewer
    words than a shingle is one shingle. NULL and blank texts have no shingles,
    link with nothing and keep their own id. ``component_id`` is the smallest
    doc_id of the group. Other columns are ignored.
    """
    spark, classes = documents.sparkSession, SizeClasses(percent)

    @frugal
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(lower=True)
        for batch in batches:
            for first, last, sets in _sets(batch, splitter, shingle):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(sets.sizes), pa.array(sets.names())],
                                                 ["doc_id", "n_shingles", "node"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    ensure_checkpoint_dir(spark)
    named = texts.mapInArrow(name, f"doc_id {kind}, n_shingles long, node long").checkpoint()
    links = _links(texts, named, _candidates(texts, named, classes, shingle, chunk_bytes), classes, shingle)
    found = connected_components(links)
    placed = named.where("n_shingles > 0").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (placed.join(least, "component").select("doc_id", "n_shingles", "component_id")
            .union(named.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")))


def _candidates(texts: DataFrame, named: DataFrame, classes: SizeClasses, shingle: int, chunk_bytes: int) -> DataFrame:
    """Edges ``(a, b)`` between sets that may be similar: every linked pair is
    connected by them."""
    docs, total = chunks.chunked(texts, chunk_bytes=chunk_bytes)
    bits, by_chunk = chunks.range_bits(total // 12), docs.groupBy("chunk")

    @frugal
    def send(table: pa.Table) -> pa.Table:
        splitter, keys, seen = WordSplitter(lower=True), [], np.zeros(0, np.int64)
        for _, _, sets in _sets(table, splitter, shingle):
            fresh, seen = _fresh(sets.names(), seen)
            keys += [chunks.shorten(segments[fresh[owner]], bits) for _, segments, owner in classes.segments(sets)]
        return chunks.send(np.concatenate(keys), None, table.column("chunk")[0].as_py())

    @frugal
    def rows(table: pa.Table, answers: pa.Table) -> pa.Table:
        out, splitter, shared, seen = [none], WordSplitter(lower=True), chunks.received(answers), np.zeros(0, np.int64)
        for _, _, sets in _sets(table, splitter, shingle) if len(table) and len(shared) else []:
            names = sets.names()
            fresh, seen = _fresh(names, seen)
            for klass, segments, owner in classes.segments(sets):
                at = np.flatnonzero(fresh[owner] & chunks.member(chunks.shorten(segments, bits), shared))
                out.append(_rows(classes, sets, klass, names, segments[at], owner[at]))
        return pa.concat_tables(out)

    none = ROWS.empty_table()
    answers = chunks.recurring(by_chunk.applyInArrow(send, chunks.PACKED))
    shared = by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(rows, ROW_TYPES)
    found = _compared(shared, classes).checkpoint()
    edges, crowded = found.where("class is null"), found.where("class is not null")
    if not crowded.isEmpty():
        again = _dealt_again(texts, named, crowded, classes, shingle)
        edges = edges.union(_compared(again, classes, last=True))
    return edges.select("a", "b")


def _rows(classes: SizeClasses, sets: Sets, klass: np.ndarray, names: np.ndarray, segments: np.ndarray, owner: np.ndarray) -> pa.Table:
    """One row for each segment of the sets ``owner``."""
    sketches = pa.array(classes.sketches(sets, klass), pa.binary())
    return pa.table([pa.array(segments.view(np.int64)), pa.array(names[owner]), pa.array(sets.sizes[owner]),
                     pa.array(klass[owner].astype(np.int32)), sketches.take(pa.array(owner))], schema=ROWS)


def _dealt_again(texts: DataFrame, named: DataFrame, crowded: DataFrame, classes: SizeClasses, shingle: int) -> DataFrame:
    """Rows of the sets ``b`` in large buckets of their ``class``: the shingles by
    which linked sets must meet, those that very many sets hold last."""
    wanted = crowded.groupBy(F.col("b").alias("node")).agg(F.collect_set("class").alias("wanted"))
    chosen = named.groupBy("node").agg(F.min("doc_id").alias("_id")).join(wanted, "node")

    @frugal
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(lower=True)
        for batch in batches:
            for first, last, sets in _sets(batch, splitter, shingle):
                names, levels = sets.names(), batch.column("wanted").slice(first, last - first).to_pylist()
                # Of texts with one doc_id, only that of the set counts.
                meant = names == batch.column("node").slice(first, last - first).to_numpy()
                for klass in (classes.levels(sets), classes.levels(sets) + 1):
                    own = np.array([r for r in np.flatnonzero(meant).tolist() if klass[r] in levels[r]], np.int64)
                    shingles, sketches = mix64(sets.tokens + (klass[sets.text].astype(np.uint64) << np.uint64(48))).view(np.int64), classes.sketches(sets, klass)
                    parts = [shingles[sets.bounds[r]:sets.bounds[r + 1]] for r in own.tolist()]
                    sizes = sets.sizes[own]
                    yield pa.record_batch({
                        "node": pa.array(names[own]), "size": pa.array(sizes), "class": pa.array(klass[own].astype(np.int32)),
                        "sketch": pa.array([sketches[r] for r in own.tolist()], pa.binary()),
                        "kept": pa.array((sizes * (100 - classes.percent) // 100 + 1).astype(np.int32)),
                        "shingles": pa.array(parts, pa.list_(pa.int64()))})

    dealt = (texts.join(broadcast_if_bounded(chosen), texts["doc_id"].eqNullSafe(chosen["_id"])).select("text", "node", "wanted")
             .mapInArrow(rows, "node long, size long, class int, sketch binary, kept int, shingles array<long>").checkpoint())
    held = dealt.select("node", "class", F.explode("shingles").alias("segment"))
    common = held.groupBy("segment").agg(F.count("*").alias("n")).where(F.col("n") > BUCKET_SETS).select("segment")
    own = held.join(broadcast_if_bounded(common), "segment").groupBy("node", "class").agg(F.collect_list("segment").alias("common"))
    rare = F.array_sort(F.array_except("shingles", "common"))
    return (dealt.join(own, ["node", "class"], "left").withColumn("common", F.coalesce("common", F.array().cast("array<long>")))
            .select(F.explode(F.slice(F.concat(rare, F.array_sort("common")), F.lit(1), F.col("kept"))).alias("segment"),
                    "node", "size", "class", "sketch"))


def _compared(rows: DataFrame, classes: SizeClasses, last: bool = False) -> DataFrame:
    """Edges ``(a, b)`` between sets with a common segment. Rows with a ``class``
    are sets ``b`` of a large bucket, to be dealt out again; at ``last``, such a
    bucket is a candidate group as it is."""

    @frugal
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        large = None  # segment and one set of a large bucket that goes on
        for batch in batches:
            table = pa.Table.from_batches([*held, batch])
            if large is not None:
                n = int(np.searchsorted(chunks.column(table, "segment").to_numpy(), large[0], side="right"))
                yield crowd(table.slice(0, n), large[1])
                table = table.slice(n)
            if len(table):
                segment, large = chunks.column(table, "segment").to_numpy(), None
                end = int(np.searchsorted(segment, segment[-1]))
                yield from buckets(table.slice(0, end))
                table = table.slice(end)
            if len(table) > BUCKET_SETS:
                large = table["segment"][0].as_py(), table["node"][0].as_py()
                yield crowd(table, large[1])
                table = table.slice(len(table))
            held = table.to_batches()
        if held:
            yield from buckets(pa.Table.from_batches(held))

    def crowd(table: pa.Table, one: int) -> pa.RecordBatch:
        nodes = chunks.column(table, "node").to_numpy()
        return _found(np.full(len(nodes), one), nodes, None if last or not len(nodes) else table["class"][0].as_py())

    def buckets(table: pa.Table) -> Iterator[pa.RecordBatch]:
        first = runs(chunks.column(table, "segment").to_numpy())
        count = np.diff(np.append(first, len(table)))
        for start, n in zip(first[count > BUCKET_SETS].tolist(), count[count > BUCKET_SETS].tolist()):
            yield crowd(table.slice(start, n), table["node"][start].as_py())
        yield _similar(table.filter(pa.array(np.repeat(count <= BUCKET_SETS, count))), classes.percent)

    return rows.repartition("segment").sortWithinPartitions("segment").mapInArrow(compare, "a long, b long, class int")


def _found(a: list | np.ndarray, b: list | np.ndarray, klass: int | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array([klass] * len(a), pa.int32())], ["a", "b", "class"])


def _fresh(names: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks the first of equal sets, and adds all names to those seen."""
    fresh = np.zeros(len(names), bool)
    fresh[np.unique(names, return_index=True)[1]] = True
    fresh &= ~np.isin(names, seen)
    return fresh, np.union1d(seen, names)


class Forest:
    """Union-find over nodes 0 to n - 1."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def root(self, x: int) -> int:
        while self.up[x] != x:
            self.up[x] = self.up[self.up[x]]
            x = int(self.up[x])
        return x

    def roots(self) -> np.ndarray:
        while not np.array_equal(up := self.up[self.up], self.up):
            self.up = up
        return self.up

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.up[max(a, b)] = min(a, b)
        return a != b


def _similar(table: pa.Table, percent: int) -> pa.RecordBatch:
    """Edges between sets of one segment whose sketches allow a link."""
    segment, size = chunks.column(table, "segment").to_numpy(), chunks.column(table, "size").to_numpy()
    node, sketch = chunks.column(table, "node").to_numpy(), chunks.column(table, "sketch")
    edges = []
    names, local = np.unique(node, return_inverse=True)
    forest = Forest(len(names))
    first = runs(segment)
    bucket = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(segment))))
    widths = np.diff(np.frombuffer(sketch.buffers()[1], np.int32)[sketch.offset:sketch.offset + len(sketch) + 1]) // 8 if len(sketch) else bucket
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        bits = np.frombuffer(b"".join(sketch.take(pa.array(rows)).to_pylist()), "<u8").reshape(len(rows), -1)
        own, sizes, who = bucket[rows], size[rows], local[rows]
        at, step = np.arange(len(rows) - 1), 1
        while len(at):
            at = at[at + step < len(rows)]
            at = at[own[at] == own[at + step]]
            roots = forest.roots()
            apart = at[roots[who[at]] != roots[who[at + step]]]
            for some in np.array_split(apart, len(apart) // 100_000 + 1):
                differ = np.bitwise_count(bits[some] ^ bits[some + step]).sum(axis=1, dtype=np.int64)
                near = some[differ * (100 + percent) <= (sizes[some] + sizes[some + step]) * (100 - percent)]
                edges += [(int(names[a]), int(names[b])) for a, b in zip(who[near].tolist(), who[near + step].tolist()) if forest.join(a, b)]
            step += 1
    return _found([e[0] for e in edges], [e[1] for e in edges])


def _blocks(sets: DataFrame, name: str) -> DataFrame:
    """``sets`` (``component``, ``node``, ``n_shingles``) with the number of their
    group's blocks, ``{name}s``, and their own ``name``."""
    blocks = F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)
    return sets.join(sets.groupBy("component").agg(F.ceil(blocks).alias(f"{name}s"), F.count("*").alias(f"{name}_sets")), "component").withColumn(
        name, F.pmod(F.xxhash64("node"), F.col(f"{name}s")))


def _links(texts: DataFrame, named: DataFrame, candidates: DataFrame, classes: SizeClasses, shingle: int) -> DataFrame:
    """Edges between linked sets that connect every group of them."""

    @frugal
    def open_groups(table: pa.Table) -> pa.Table:
        splitter, tokens, sizes, names = WordSplitter(lower=True), [], [], []
        for _, _, sets in _sets(table, splitter, shingle):
            tokens.append(sets.tokens)
            sizes.append(sets.sizes)
            names.append(sets.names())
        names = np.concatenate(names)
        edges = linked(np.concatenate(tokens), np.concatenate(sizes), classes.percent)
        return pa.table({"a": names[edges[:, 0]], "b": names[edges[:, 1]]})

    def compared(places: DataFrame) -> DataFrame:
        """Edges within each ``place`` of the sets' documents."""
        places = places.select(F.col("doc_id").alias("_id"), "place").distinct()
        return (texts.join(broadcast_if_bounded(places), texts["doc_id"].eqNullSafe(places["_id"])).select("text", "place")
                .groupBy("place").applyInArrow(open_groups, "a long, b long").checkpoint())

    # One document stands for each set.
    ones = named.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    sets = _blocks(ones.join(connected_components(candidates), "node"), "block").checkpoint()
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    is_hub = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("node", F.lit("hub")), F.col("block_sets")) < HUBS)
    edges = compared(sets.select("doc_id", "component", F.explode(F.when(is_hub, all_blocks).otherwise(F.array("block"))).alias("block"))
                     .select("doc_id", F.struct("component", "block").alias("place")))
    large = sets.where("blocks > 1")
    if large.isEmpty():
        return edges
    # What the first comparison did not join to the largest part of its group may
    # still be linked with any other set.
    parts = connected_components(edges).select("node", F.col("component").alias("part"))
    large = large.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    most = large.groupBy("component", "part").agg(F.count("*").alias("n")).groupBy("component").agg(
        F.max_by("part", F.struct("n", "part")).alias("most"))
    apart = _blocks(large.join(most, "component").where("part != most").select("component", "node", "doc_id", "n_shingles", "blocks"), "row").checkpoint()
    if apart.isEmpty():
        return edges
    one = apart.select("doc_id", "component", "row", F.explode(all_blocks).alias("block"))
    rows = apart.select("component", "rows").distinct()
    other = large.join(rows, "component").select("doc_id", "component", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), "block")
    return edges.union(compared(one.unionByName(other).select("doc_id", F.struct("component", "row", "block").alias("place"))))


def linked(tokens: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of linked sets that connect each group of them. ``tokens`` holds the
    sets one after another."""
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    local = np.unique(tokens, return_inverse=True)[1].ravel()
    # Sets with the same smallest tokens are likely similar and share a group.
    least = np.full((len(sizes), 3), -1, np.int64)
    for k in range(3):
        least[sizes > k, k] = local[bounds[:-1][sizes > k] + k]
    order = np.lexsort(least.T[::-1])
    group = np.empty(len(sizes), np.int64)
    group[order] = np.arange(len(sizes)) * min(64, len(sizes)) // max(len(sizes), 1)
    matrix = np.zeros(local.max() + 1 if len(local) else 0, "<u8")
    np.bitwise_or.at(matrix, local, np.uint64(1) << np.repeat(group, sizes).astype(np.uint64))
    members = [np.flatnonzero(group == g) for g in range(64)]
    forest, found, inside = Forest(len(sizes)), [], np.zeros(len(matrix), bool)
    for query in range(len(sizes)):
        own = local[bounds[query]:bounds[query + 1]]
        overlap = np.unpackbits(matrix[own].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        inside[own] = True
        for g in np.flatnonzero(overlap * 100 >= percent * len(own)) if len(own) else []:
            for other in members[g][members[g] < query].tolist():
                n = sizes[other]
                if min(n, len(own)) * 100 < percent * max(n, len(own)) or forest.root(other) == forest.root(query):
                    continue
                common = np.count_nonzero(inside[local[bounds[other]:bounds[other + 1]]])
                if common * 100 >= percent * (n + len(own) - common):
                    forest.join(other, query)
                    found.append((other, query))
        inside[own] = False
    return np.array(found, np.int64).reshape(-1, 2)


def one_of_each_group(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of every group, columns unchanged."""
    groups = similar_groups(documents, shingle, percent)
    others = groups.where("doc_id != component_id").select("doc_id")
    return documents.join(others, "doc_id", "left_anti").select(*documents.columns)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups all documents by 3-word shingles at a similarity of 90 per cent."""
    return similar_groups(spark.read.parquet(table_path(data_dir, "documents")), shingle=3, percent=90)
