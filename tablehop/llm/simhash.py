"""SimHash near-duplicate detection with a covering code as anchor points.

Two texts are near-duplicates if their 64-bit fingerprints differ in at most three
bits. Then one 32-bit half differs in at most one bit. The anchors of a half are the
words of the Hamming code on 31 bits with the 32nd bit free: every 32-bit value lies
within distance 1 of an anchor (the covering radius). Each fingerprint is filed under
every anchor within distance 2 (radius plus one allowed difference) of either half, at
most 34 anchors, so any two near-duplicates meet at the anchor nearest to one of them.
Fingerprints are only compared within an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehop.llm.components import connected_components
from tablehop.plans.naming import unused_name
from tablehop.session import checkpointed

HASH_SEED = 42


def text_simhash(text: bytes | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of one text's word shingles, repeats included.

    Words are runs of bytes other than ASCII white space, after lower-casing A-Z. A text
    of fewer words than a shingle is one shingle; a text without words hashes to zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1:].tolist())),
        np.uint64, len(words) - k + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8)
        ones += np.unpackbits(block).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash fingerprint of a text column, as ``long``; see ``text_simhash``."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([text_simhash(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprint(text.cast("binary"))


def _hamming_tables() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of the values of each byte of a word, and for each syndrome the bit pairs that cancel it."""
    syndromes = np.zeros((4, 256), np.uint8)
    for byte in range(4):
        for value in range(256):
            for bit in range(8):
                place = byte * 8 + bit + 1
                if value >> bit & 1 and place <= 31:
                    syndromes[byte, value] ^= place
    pairs = np.zeros((32, 15), np.uint64)
    for s in range(1, 32):
        found = [(1 << i - 1) | (1 << (i ^ s) - 1) for i in range(1, 32) if i < i ^ s]
        pairs[s, :] = found
    return syndromes, pairs


SYNDROMES, CANCELLING_PAIRS = _hamming_tables()
FREE_BIT = np.uint64(1 << 31)


def anchors_of(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for every anchor within distance 2 of each 32-bit value (as ``uint64``)."""
    s = np.zeros(len(half), np.uint8)
    for byte in range(4):
        s ^= SYNDROMES[byte, (half >> np.uint64(8 * byte)).astype(np.uint8)]
    flip = np.where(s > 0, np.uint64(1) << (np.maximum(s, 1) - 1).astype(np.uint64), np.uint64(0))
    nearest, rows = half ^ flip, np.arange(len(half))
    off = np.flatnonzero(s)
    far = half[off, None] ^ CANCELLING_PAIRS[s[off]]
    return (np.concatenate((rows, rows, np.repeat(off, 15))),
            np.concatenate((nearest, nearest ^ FREE_BIT, far.ravel())))


def _file_under_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        bits = prints.astype(np.int64).view(np.uint64)
        for side in (0, 1):
            rows, anchors = anchors_of((bits >> np.uint64(32 * side)) & np.uint64(0xFFFFFFFF))
            key = (anchors | np.uint64(side << 32)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints[rows])], ["anchor", "print"])


def _near(x: np.ndarray, y: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count(x ^ y) <= max_bits


def _link_small_groups(ids: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """All near pairs within short runs of equal ids, comparing each row with the 1st, 2nd, ... row after it."""
    links, rows, lag = [], np.arange(len(ids)), 1
    while len(rows):
        rows = rows[rows + lag < len(ids)]
        rows = rows[ids[rows] == ids[rows + lag]]
        hit = rows[_near(prints[rows], prints[rows + lag], max_bits)]
        links.append((prints[hit], prints[hit + lag]))
        lag += 1
    return links


def _link_large_group(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect a large group as its near pairs do: at most one per member."""
    left, a, b = prints, [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue:
            at = queue.pop()
            near = _near(left, at, max_bits)
            found = left[near]
            a.append(np.full(len(found), at))
            b.append(found)
            queue.extend(found)
            left = left[~near]
    return np.concatenate(a), np.concatenate(b)


def _compare_per_anchor(max_bits: int, small: int, most: int):
    """Links within each anchor's rows, which arrive together; anchors of more than ``most`` rows are passed on."""

    def out(a, b, anchor=None):
        n = len(a)
        return pa.RecordBatch.from_arrays(
            [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
             pa.nulls(n, pa.int64()) if anchor is None else pa.array(np.full(n, anchor, np.int64))], ["a", "b", "anchor"])

    def solve(anchors: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
        sizes = np.diff(np.append(starts, len(anchors)))
        ids = np.repeat(np.arange(len(starts)), sizes)
        few = np.repeat(sizes <= small, sizes)
        for a, b in _link_small_groups(ids[few], prints[few], max_bits):
            if len(a):
                yield out(a, b)
        for i in np.flatnonzero(sizes > small):
            group = prints[starts[i]:starts[i] + sizes[i]]
            yield out(*_link_large_group(group, max_bits)) if sizes[i] <= most else out(group, group, anchors[starts[i]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_a, held_p, passing = np.zeros(0, np.int64), np.zeros(0, np.uint64), None
        for batch in batches:
            anchors = np.concatenate((held_a, batch.column(0).to_numpy(zero_copy_only=False)))
            prints = np.concatenate((held_p, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)))
            if passing is not None:  # the rest of an anchor whose first rows were passed on
                n = int(np.searchsorted(anchors, passing, "right"))
                if n:
                    yield out(prints[:n], prints[:n], passing)
                anchors, prints = anchors[n:], prints[n:]
                if not len(anchors):
                    held_a, held_p = anchors, prints
                    continue
                passing = None
            if not len(anchors):
                continue
            cut = int(np.searchsorted(anchors, anchors[-1], "left"))
            if cut:
                yield from solve(anchors[:cut], prints[:cut])
            held_a, held_p = anchors[cut:], prints[cut:]
            if len(held_a) > most:
                passing = held_a[0]
                yield out(held_p, held_p, passing)
                held_a, held_p = held_a[:0], held_p[:0]
        if len(held_a):
            yield from solve(held_a, held_p)

    return run


def _blocked_links(crowded: DataFrame, max_bits: int, most: int) -> DataFrame:
    """Links within anchors too large for one task: every pair of blocks of such an anchor is its own small group."""
    sizes = crowded.groupBy("anchor").agg(F.ceil(F.count("*") * 2 / F.lit(most)).cast("long").alias("blocks"))
    block = F.pmod(F.xxhash64("a"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.xxhash64("anchor", F.least("block", other), F.greatest("block", other)))
    rows = (crowded.join(sizes, "anchor").withColumn("block", block)
            .select(F.explode(pairs).alias("anchor"), F.col("a").alias("print")))
    return _links_by_anchor(rows, max_bits, None)


def _links_by_anchor(rows: DataFrame, max_bits: int, most: int | None) -> DataFrame:
    compare = _compare_per_anchor(max_bits, 64, most or 1 << 62)
    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long, anchor long")


def near_links(prints: DataFrame, most_per_anchor: int = 200_000) -> DataFrame:
    """Links ``a, b`` that join distinct fingerprints (one ``long`` column) differing in at most three bits.

    Every near pair is connected, through each other or directly. An anchor with more than
    ``most_per_anchor`` fingerprints is compared in pairs of blocks by several tasks, with the same result.
    """
    found = checkpointed(_links_by_anchor(
        prints.mapInArrow(_file_under_anchors, "anchor long, print long"), 3, most_per_anchor))
    crowded = found.where("anchor is not null")
    links = found.where("anchor is null").select("a", "b")
    if crowded.isEmpty():
        return links
    return links.unionByName(_blocked_links(crowded.select("anchor", "a"), 3, most_per_anchor).select("a", "b"))


def _with_groups(prints: DataFrame) -> DataFrame:
    """Add to rows with ``doc_id`` and ``print`` their group: ``component``, and ``component_id``, its smallest ``doc_id``."""
    distinct = checkpointed(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    labels = connected_components(near_links(distinct.select("print")))
    rooted = (distinct.join(labels.withColumnRenamed("node", "print"), "print", "left")
              .select("print", "first_id", F.coalesce("component", "print").alias("component")))
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(smallest, "component").select("print", "component", "component_id"), "print")


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Group near-duplicate documents: ``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The fingerprint is
    16 lower-case hex digits. ``component_id`` is the smallest ``doc_id`` reachable over
    links between fingerprints that differ in at most three bits; documents with equal
    fingerprints are always linked. A null or empty text has fingerprint zero. Repeated
    rows each get a row; a null ``doc_id`` keeps its row and never names a component
    unless all members lack one.
    """
    prints = checkpointed(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("print")))
    return _with_groups(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    Among different texts with that ``doc_id`` the smallest hash decides. Repeated rows of the
    document collapse to one row. A document without a ``doc_id`` stays only if no member of its group has one.
    """
    name = unused_name("text_hash", [*docs.columns, "print", "component", "component_id"])
    text_hash = F.xxhash64("text").alias(name)
    prints = checkpointed(docs.select("doc_id", text_hash, simhash(F.col("text"), shingle_words).alias("print")))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", name)).alias("first")
    kept = _with_groups(prints).groupBy("component").agg(first).select("first.doc_id", F.col(f"first.{name}").alias("kept_hash"))
    rows = docs.select("*", text_hash)
    same = rows["doc_id"].eqNullSafe(kept["doc_id"]) & (rows[name] == kept["kept_hash"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", name]).drop(name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of every whole text in the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
