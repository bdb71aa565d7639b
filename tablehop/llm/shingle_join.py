"""Similarity join of documents on their sets of word shingles, with rare-first prefix filtering.

Two sets link if their intersection holds at least a given percentage of their union.
Shingles are put in one order for the whole corpus, the rarest first. Two sets that link
then share a shingle among the first few of both (the prefix), so only documents with a
common prefix shingle are compared. Three filters drop most of those pairs unread:

* length: the smaller set must be large enough;
* position: what follows the shared shingle in both orders must hold enough shingles;
* suffix: each set has a small table of parities, one bit for each class of shingles. Bits
  that differ between two tables each stand for at least one shingle that only one set has.

Each pair that is left is verified once, on whole texts. Copies count as one set. Groups
of similar sets yield the links that connect them, not all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehop.llm.components import connected_components
from tablehop.session import checkpointed, written

CHUNKS, CHUNK_SIZE = 64, 1 << 14  # counters of shingle frequency: 2**20, in 64 rows
PARITY_BITS = 1024
MOST_KNOWN = 1_000_000


def shingle_hashes(text: bytes | None, size: int) -> np.ndarray:
    """A 64-bit hash of every shingle of ``size`` words, repeats included.

    Words are runs of bytes other than ASCII white space, after lower-casing A-Z. Fewer
    words make one shingle; no words make none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    n = len(words) - size + 1
    shingles = np.full(n, size, np.uint64)
    for i in range(size):
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles += hashes[i:i + n]
        shingles ^= shingles >> np.uint64(32)
    shingles *= np.uint64(0xBF58476D1CE4E5B9)
    return shingles ^ shingles >> np.uint64(31)


def _counter_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def shingle_frequencies(text: DataFrame, size: int) -> np.ndarray:
    """How often shingles occur in a table of one text column, in 2**20 counters that share them by hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CHUNKS * CHUNK_SIZE, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, _counter_of(shingle_hashes(text.as_py(), size)), 1)
        yield from out({i: chunk for i, chunk in enumerate(counts.reshape(CHUNKS, -1)) if chunk.any()})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(*(column.to_pylist() for column in batch.columns)):
                total[i] = total.get(i, 0) + np.frombuffer(zstandard.decompress(counts), np.int64)
        yield from out(total)

    def out(chunks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        squeezed = [zstandard.compress(chunk.tobytes()) for chunk in chunks.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(chunks), pa.int32()), pa.array(squeezed, pa.binary())], ["chunk", "counts"])

    kind = "chunk int, counts binary"
    frequencies = np.zeros((CHUNKS, CHUNK_SIZE), np.int64)
    for row in text.mapInArrow(count, kind).repartition("chunk").mapInArrow(merge, kind).collect():
        frequencies[row["chunk"]] = np.frombuffer(zstandard.decompress(row["counts"]), np.int64)
    return frequencies.ravel()


def prefix_length(size: int, percent: int) -> int:
    """How many of a set's rarest shingles must be looked up to meet every similar set."""
    return size + percent * -size // 100 + 1 if size else 0


def _survey(text: Column, frequencies: np.ndarray, size: int, percent: int) -> Column:
    """Each text's number of different shingles, a hash of their set, its parities, and its prefix.

    Only the first of the copies that a task sees has a prefix.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(frequencies)

    @F.arrow_udf("struct<n_shingles:bigint,node:bigint,parities:binary,prefix:array<bigint>>")
    def survey(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts, known = shared.value, set()
        for batch in texts:
            sizes, nodes, parities, keys, ends = [], [], [], [], [0]
            for text in batch:
                found = np.unique(shingle_hashes(text.as_py(), size))
                node = xxhash.xxh3_64_intdigest(found.tobytes())
                n = 0 if node in known else prefix_length(len(found), percent)
                known.add(node)
                sizes.append(len(found))
                nodes.append(node)
                odd = np.bincount((found & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
                parities.append(np.packbits(odd.astype(np.uint8)).tobytes())
                keys.append(found[np.argsort(counts[_counter_of(found)], kind="stable")[:n]])
                ends.append(ends[-1] + n)
            if len(known) > MOST_KNOWN:
                known.clear()
            prefix = pa.array(np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(np.array(nodes, np.uint64).view(np.int64)), pa.array(parities, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), prefix)], ["n_shingles", "node", "parities", "prefix"])

    return survey(text.cast("binary"))


class _Members:
    """Rows that share a prefix shingle: set, size, place of the shingle in its order, parities, and known component."""

    def __init__(self, node, size, place, parities, component):
        self.columns = (node, size, place, parities, component)
        self.node, self.size, self.place, self.parities, self.component = self.columns

    def __len__(self) -> int:
        return len(self.node)

    def __getitem__(self, rows) -> _Members:
        return _Members(*(column[rows] for column in self.columns))

    def may_link(self, other: _Members, percent: int) -> np.ndarray:
        """Which rows pass all filters against the same row of ``other`` (or its only row)."""
        both = self.size + other.size
        overlap = -(-percent * both // (100 + percent))
        most = np.minimum(self.place, other.place) + np.minimum(self.size - self.place, other.size - other.place)
        passing = ((np.minimum(self.size, other.size) * 100 >= np.maximum(self.size, other.size) * percent)
                   & (most >= overlap) & (self.component != other.component))
        rows = np.flatnonzero(passing)
        theirs = other.parities if len(other) == 1 else other.parities[rows]
        differing = np.bitwise_count(self.parities[rows] ^ theirs).sum(axis=1, dtype=np.int64)
        passing[rows] = differing <= (both - 2 * overlap)[rows]
        return passing


def _pairs_of_group(members: _Members, percent: int, connect: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs that pass the filters: all of them, or with ``connect`` as many as join them."""
    left = members
    while len(left):
        queue, left = [left[:1]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = left.may_link(at, percent)
            if near.any():
                found = left[near]
                yield np.full(len(found), at.node[0]), found.node
                if connect:
                    queue.extend(found[i:i + 1] for i in range(len(found)))
                    left = left[~near]


def _pairs_of_small_groups(groups: np.ndarray, members: _Members, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs that pass the filters in short runs of equal group numbers, by distance between the rows."""
    rows, lag = np.arange(len(groups)), 1
    while len(rows):
        rows = rows[rows + lag < len(groups)]
        rows = rows[groups[rows] == groups[rows + lag]]
        near = rows[members[rows].may_link(members[rows + lag], percent)]
        yield members.node[near], members.node[near + lag]
        lag += 1


def _candidates_per_group(percent: int, connect: bool, small: int = 8):
    """Pairs to verify within each group of rows, which arrive together."""

    def solve(groups: np.ndarray, members: _Members) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
        sizes = np.diff(np.append(starts, len(groups)))
        few = np.repeat(sizes <= small, sizes)
        yield from _pairs_of_small_groups(groups[few], members[few], percent)
        for i in np.flatnonzero(sizes > small):
            yield from _pairs_of_group(members[starts[i]:starts[i] + sizes[i]], percent, connect)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
            groups, node, size, place, component = (table[i].to_numpy() for i in (0, 1, 2, 3, 5))
            parities = np.frombuffer(b"".join(table[4].to_pylist()), np.uint64).reshape(-1, PARITY_BITS // 64)
            a, b, n = [], [], 0
            for x, y in solve(groups, _Members(node, size, place, parities, component)):
                a.append(np.minimum(x, y))
                b.append(np.maximum(x, y))
                n += len(x)
                if n > 100_000:
                    yield distinct(a, b)
                    a, b, n = [], [], 0
            if n:
                yield distinct(a, b)

        def distinct(a: list, b: list) -> pa.RecordBatch:
            both = np.unique(np.stack((np.concatenate(a), np.concatenate(b)), axis=1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

        for batch in batches:
            groups = batch.column(0).to_numpy()
            if not len(groups):
                continue
            cut = int(np.flatnonzero(groups == groups[-1])[0])
            if cut or (held and held[-1].column(0)[-1].as_py() != groups[0]):
                yield from pairs(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from pairs(pa.Table.from_batches(held))

    return run


def _candidates(places: DataFrame, percent: int, most_per_group: int, connect: bool) -> DataFrame:
    """Pairs of sets to verify, each once. Shingles with too many sets are compared in pairs of blocks by several tasks."""
    blocks = F.when(F.col("sets") > most_per_group, F.ceil(F.col("sets") * 2 / F.lit(most_per_group))).otherwise(1).cast("long")
    block = F.pmod(F.xxhash64("node"), blocks)
    groups = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                         lambda other: F.xxhash64("key", F.least(block, other), F.greatest(block, other)))
    rows = places.select(F.explode(groups).alias("group"), "node", "n_shingles", "place", "parities", "component")
    return (rows.repartition("group").sortWithinPartitions("group")
            .mapInArrow(_candidates_per_group(percent, connect), "a long, b long").distinct())


def _squeezed(text: Column) -> Column:
    """The text compressed, for its way to the texts it is compared with."""

    @F.arrow_udf("binary")
    def squeeze(texts: pa.Array) -> pa.Array:
        return pa.array([zstandard.compress(t.as_py() or b"") for t in texts], pa.binary())

    return squeeze(text.cast("binary"))


def _similar(left: Column, right: Column, size: int, percent: int) -> Column:
    """Whether the shingle sets of two compressed texts link."""

    @F.arrow_udf("boolean")
    def similar(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        last, a, out = None, None, []
        for left, right in zip(lefts, rights):
            left = left.as_py()
            if left != last:
                last, a = left, np.unique(shingle_hashes(zstandard.decompress(left), size))
            b = np.unique(shingle_hashes(zstandard.decompress(right.as_py()), size))
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(out, pa.bool_())

    return similar(left, right)


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    left = texts.select(F.col("node").alias("a"), F.col("squeezed").alias("left"))
    right = texts.select(F.col("node").alias("b"), F.col("squeezed").alias("right"))
    judged = pairs.join(right, "b").join(left, "a")
    return checkpointed(judged.select("a", "b", _similar(F.col("left"), F.col("right"), size, percent).alias("linked")))


def _surveyed(docs: DataFrame, size: int, percent: int) -> DataFrame:
    frequencies = shingle_frequencies(docs.select(F.col("text").cast("binary")), size)
    return written(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _survey(F.col("text"), frequencies, size, percent).alias("s"))
                   .select("doc_id", "text_hash", "s.*"))


def _texts_of(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """One compressed text for each set of ``sets`` (``node, text_hash``).

    Copies are dropped by the hash that the texts are joined by, so texts are shuffled once, not again by set.
    """
    texts = docs.select(F.xxhash64("text").alias("text_hash"), _squeezed(F.col("text")).alias("squeezed"))
    return texts.join(sets, "text_hash").dropDuplicates(["text_hash", "node"]).select("node", "squeezed")


def _links(docs: DataFrame, surveyed: DataFrame, size: int, percent: int, most_per_group: int) -> DataFrame:
    """Verified links ``a, b`` between set hashes that connect all similar sets.

    Small tables are written, so that Spark knows their size and can spare the large ones a shuffle.
    """
    places = surveyed.select("node", "n_shingles", F.posexplode("prefix").alias("place", "key"))
    shared = written(places.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("key"))
    met = checkpointed(places.join(shared, "key").distinct())
    met = met.join(met.groupBy("key").agg(F.count("*").alias("sets")), "key")
    sets = written(surveyed.join(met.select("node").distinct(), "node", "left_semi").groupBy("node")
                   .agg(F.min("text_hash").alias("text_hash"), F.any_value("parities").alias("parities")))
    texts = checkpointed(_texts_of(docs, written(sets.select("node", "text_hash"))))
    met = met.join(sets.select("node", "parities"), "node")
    judged = _verified(_candidates(met.withColumn("component", F.col("node")), percent, most_per_group, True), texts, size, percent)
    links = judged.where("linked").select("a", "b")
    if judged.where("NOT linked").isEmpty():
        return links
    # A refuted pair may have stood for others of its group: look at all pairs that are not yet connected.
    labels = connected_components(links)
    apart = met.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = apart.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = _candidates(apart.join(split.select("key"), "key", "left_semi"), percent, most_per_group, False)
    rest = rest.join(judged.select("a", "b"), ["a", "b"], "left_anti")
    return links.unionByName(_verified(rest, texts, size, percent).where("linked").select("a", "b"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, most_per_group: int = 20_000) -> DataFrame:
    """Group documents whose shingle sets are similar: ``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two documents link if
    their sets of ``size``-word shingles have an intersection of at least ``percent`` per
    cent of their union. ``component_id`` is the smallest ``doc_id`` reachable over links.
    A text that is null or has no words has an empty set, links with nothing and names its
    own group. Repeated rows each get a row. A null ``doc_id`` keeps its row and names a
    group only if no member has an id. ``most_per_group`` bounds the sets that one task
    compares; the result does not depend on it.
    """
    surveyed = _surveyed(docs, size, percent)
    labels = connected_components(_links(docs, surveyed, size, percent, most_per_group))
    members = surveyed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    rooted = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "component").select("node", "component_id")
    filled = surveyed.where("n_shingles > 0").join(named, "node").select("doc_id", "n_shingles", "component_id")
    return filled.unionByName(surveyed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 85 per cent of their four-word shingles."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=4, percent=85)
