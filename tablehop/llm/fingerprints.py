"""Order-sensitive document fingerprints: Order MinHash.

A k-mer is a run of ``K`` characters, numbered by how often it has occurred before. Each
of many hash functions selects the two k-mers with the smallest hashes, puts them in text
order and hashes the ordered pair. Two texts agree in a place of the signature when they
share both k-mers in the same order, so the share of equal places falls with edit distance,
also for edits that only move text around.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 8
FUNCTIONS = 64
BLOCK = 1 << 15
_random = np.random.default_rng(20240229)
FACTORS = _random.integers(0, 1 << 31, FUNCTIONS).astype(np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, FUNCTIONS).astype(np.uint32)[:, None]
ROWS = np.arange(FUNCTIONS)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    return (x ^ x >> np.uint64(27)) * np.uint64(0x81DADEF4BC2DD44D)


def numbered_kmers(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each k-mer, hash of the k-mer with its occurrence number, and place in the text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    n = max(1, len(codes) - K + 1)
    kmers = np.zeros(n, np.uint64)
    for i in range(min(K, len(codes))):
        kmers = kmers * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n]
    hashes = _mixed(kmers)
    places = np.uint64(2 ** n.bit_length() - 1)
    at = np.sort(hashes & ~places | np.arange(n, dtype=np.uint64)) & places  # faster than a stable argsort
    kmers = hashes[at]
    if (kmers[1:] < kmers[:-1]).any():  # different k-mers whose hashes begin alike
        at = hashes.argsort(kind="stable").astype(np.uint64)
        kmers = hashes[at]
    index = np.arange(n)
    first = np.maximum.accumulate(np.where(np.concatenate(([True], kmers[1:] != kmers[:-1])), index, 0))
    return kmers, _mixed(kmers + (index - first).astype(np.uint64)), at


def _two_smallest(numbered: np.ndarray) -> np.ndarray:
    """For each hash function, the indexes of the two k-mers that it hashes lowest."""
    short = (numbered >> np.uint64(32)).astype(np.uint32)
    found = []
    for start in range(0, len(short), BLOCK):
        hashes = FACTORS * short[start:start + BLOCK] + SHIFTS
        least = hashes.argmin(axis=1)
        hashes[ROWS, least] = 0xFFFFFFFF
        found += [start + least, start + hashes.argmin(axis=1)]
    if len(found) == 2:
        return np.array(found)
    found = np.array(found).T
    hashes = FACTORS * short[found] + SHIFTS
    return np.take_along_axis(found, hashes.argsort(axis=1, kind="stable")[:, :2], axis=1).T


def order_minhash(text: str) -> str:
    """The fingerprint: four hex digits for each hash function. An empty text has only zeros."""
    if not text:
        return "0" * 4 * FUNCTIONS
    kmers, numbered, at = numbered_kmers(text)
    one, two = _two_smallest(numbered)
    swap = at[one] > at[two]
    early, late = np.where(swap, two, one), np.where(swap, one, two)
    pairs = _mixed(kmers[early] * np.uint64(0xD6E8FEB86659FD93) + kmers[late] + np.uint64(1))
    return (pairs >> np.uint64(48)).astype(">u2").tobytes().hex()


def fingerprint(text: Column) -> Column:
    """The Order MinHash fingerprint of a text column; a null text counts as empty."""

    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([order_minhash(t.as_py() or "") for t in texts], pa.string())

    return fingerprints(text)


def _packed(text: Column) -> Column:
    """Length, fingerprint and compressed form of each text: what has to travel to the text's neighbour."""

    @F.arrow_udf("struct<n_chars:bigint,fingerprint:binary,packed:binary>")
    def pack(texts: pa.Array) -> pa.Array:
        rows = [(len(t), bytes.fromhex(order_minhash(t)), zstandard.compress(t.encode())) for t in (x.as_py() or "" for x in texts)]
        kinds = {"n_chars": pa.int64(), "fingerprint": pa.binary(), "packed": pa.binary()}
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))

    return pack(text)


def _edited(packed: Column, following: Column) -> Column:
    """Digest and fingerprint of each text with its second half replaced by the start of the following one."""

    @F.arrow_udf("struct<edited_sha256:string,edited_fingerprint:string>")
    def edit(texts: pa.Array, following: pa.Array) -> pa.Array:
        digests, prints = [], []
        for text, after in zip(texts, following):
            text, after = (zstandard.decompress(x.as_py()).decode() for x in (text, after))
            half = len(text) // 2
            edited = text[:len(text) - half] + after[:half]
            digests.append(hashlib.sha256(edited.encode()).hexdigest())
            prints.append(order_minhash(edited))
        return pa.StructArray.from_arrays([pa.array(digests, pa.string()), pa.array(prints, pa.string())], ["edited_sha256", "edited_fingerprint"])

    return edit(packed, following)


def likeness(a: Column, b: Column) -> Column:
    """The share of places in which two fingerprints agree, from 0 to 1."""

    @F.arrow_udf("double")
    def shares(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = (np.frombuffer("".join(x.to_pylist()).encode(), "S4").reshape(-1, FUNCTIONS) for x in (a, b))
        return pa.array((a == b).mean(axis=1), pa.float64())

    return shares(a, b)


def with_next(docs: DataFrame, columns: list[str], tie: str, blocks: int) -> DataFrame:
    """Add ``next``, the given columns of the row with the next smaller ``doc_id``; the last row gets the first one's.

    The ids' quantiles cut the table into blocks of neighbours. The largest row of each
    block is also lent to the block above, whose smallest row it follows. A null id comes
    last, and rows with equal ids are ordered by the column ``tie``.
    """
    docs = docs.withColumn("place", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    quantiles = F.percentile_approx("place", [(i + 1) / blocks for i in range(blocks)], 20 * blocks)
    cuts = np.array(sorted(set(docs.agg(quantiles).first()[0] or [0])), np.int64)

    @F.arrow_udf("array<struct<block:int,lent:boolean>>")
    def homes(places: pa.Array) -> pa.Array:
        at = places.to_numpy()
        block = np.minimum(np.searchsorted(cuts, at), len(cuts) - 1)
        return pa.array([[{"block": b, "lent": False}] + ([{"block": (b + 1) % len(cuts), "lent": True}] if edge else [])
                         for b, edge in zip(block.tolist(), (cuts[block] == at).tolist())],
                        pa.list_(pa.struct([("block", pa.int32()), ("lent", pa.bool_())])))

    rows = docs.withColumn("home", F.explode(homes("place"))).select("*", "home.*").drop("home")
    order = Window.partitionBy("block").orderBy("lent", F.desc("place"), tie)
    return rows.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("not lent").drop("place", "block", "lent")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it.

    In the edited text the second half is replaced by as many characters from the start of
    the next document, in descending order of ``doc_id`` (after the last comes the first).
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``: how alike the fingerprint is to the edited text's and to the next document's.
    """
    blocks = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", _packed(F.col("text")).alias("t")).select("doc_id", "t.*")
    pairs = with_next(texts, ["fingerprint", "packed"], "packed", blocks).withColumn("e", _edited(F.col("packed"), F.col("next.packed")))
    pairs = pairs.select("doc_id", "n_chars", "e.*", F.lower(F.hex("fingerprint")).alias("fingerprint"),
                         F.lower(F.hex("next.fingerprint")).alias("next_fingerprint"))
    return pairs.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every whole text in the ``documents`` table and of its edited version."""
    return compare_with_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
