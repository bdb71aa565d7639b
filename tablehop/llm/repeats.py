"""Removal of long passages that an earlier document already holds, by suffix trees of groups of suffixes.

A window is a fixed number of consecutive words. A word goes if it lies in a window whose
words also start somewhere in a document with a smaller ``doc_id``.

The suffixes that start the windows are split into groups small enough for one task. A
group is named by a phrase of a few words: the phrase with the smallest hash within the
window. Equal windows hold equal phrases, so they meet in one group, and neighbouring
windows mostly share a phrase, so their overlapping text travels once. Where a phrase is
too common for one task, the prefix that names the group is lengthened to the whole
window. Only phrases found in several documents are followed up. Each group then builds the
suffix tree of its passages. Its inner nodes at least a window deep are the repeats, and the
smallest document below such a node keeps the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehop.session import checkpointed

PHRASE_WORDS = 8
LONGEST_RUN = 64
TREE_BYTES = 2 << 20
SPAN = "struct<phrase:bigint,first:int,windows:int>"
LAST_ID = (1 << 63) - 1


def phrase_spans(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share their smallest phrase: its hash, the first window and how many there are."""
    size = min(PHRASE_WORDS, window)
    if len(words) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - size + 1
    phrases = np.zeros(n, np.uint64)
    for i in range(size):
        phrases *= np.uint64(0x9E3779B97F4A7C15)
        phrases += hashes[i:i + n]
    phrases ^= phrases >> np.uint64(29)
    phrases *= np.uint64(0xBF58476D1CE4E5B9)
    smallest, reach, need = phrases, 1, window - size + 1
    while reach < need:  # minimum over a doubling number of neighbours
        step = min(reach, need - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    change = np.flatnonzero(np.concatenate(([True], smallest[1:] != smallest[:-1])))
    runs = np.diff(np.append(change, len(smallest)))
    parts = -(-runs // LONGEST_RUN)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(change, parts) + part * LONGEST_RUN
    return smallest[first], first, np.minimum(np.repeat(runs, parts) - part * LONGEST_RUN, LONGEST_RUN)


def _joined_sha256(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _survey(text: Column, window: int) -> Column:
    """Word count, digest of the words and phrase spans of each text."""

    @F.arrow_udf(f"struct<n_words:bigint,sha256:string,spans:array<{SPAN}>>")
    def survey(texts: pa.Array) -> pa.Array:
        counts, digests, found = [], [], []
        for text in texts:
            words = (text.as_py() or b"").split()
            counts.append(len(words))
            digests.append(_joined_sha256(words))
            found.append(phrase_spans(words, window))
        ends = np.cumsum([0] + [len(f[0]) for f in found]).astype(np.int32)
        phrase, first, windows = (np.concatenate([f[i] for f in found] or [np.zeros(0)]) for i in range(3))
        spans = pa.StructArray.from_arrays(
            [pa.array(phrase.astype(np.uint64).view(np.int64)), pa.array(first.astype(np.int32)), pa.array(windows.astype(np.int32))],
            ["phrase", "first", "windows"])
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), spans)],
            ["n_words", "sha256", "spans"])

    return survey(text.cast("binary"))


def _squeezed(text: Column) -> Column:
    """The text compressed, for its way to the node that holds its spans."""

    @F.arrow_udf("binary")
    def squeeze(texts: pa.Array) -> pa.Array:
        return pa.array([zstandard.compress(t.as_py() or b"") for t in texts], pa.binary())

    return squeeze(text.cast("binary"))


def _words(squeezed: pa.Scalar) -> list[bytes]:
    return zstandard.decompress(squeezed.as_py()).split()


def _passages(squeezed: Column, spans: Column, window: int) -> Column:
    """The words of each span of windows; windows of a crowded phrase come one by one, filed under all their words."""

    @F.arrow_udf("array<struct<branch:bigint,first:int,passage:binary>>")
    def passages(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts, wanted):
            words, rows = _words(text), []
            for s in spans.as_py():
                first, n, alone = s["first"], s["windows"], s["crowded"]
                for a, k in [(first + i, 1) for i in range(n)] if alone else [(first, n)]:
                    passage = b" ".join(words[a:a + k + window - 1])
                    branch = np.uint64(xxhash.xxh64_intdigest(passage)).view(np.int64) if alone else s["phrase"]
                    rows.append({"branch": int(branch), "first": a, "passage": passage})
            out.append(rows)
        kind = pa.struct([("branch", pa.int64()), ("first", pa.int32()), ("passage", pa.binary())])
        return pa.array(out, pa.list_(kind))

    return passages(squeezed, spans)


def _suffix_ranks(ids: np.ndarray, longest: int) -> list[np.ndarray]:
    """Ranks of the stretches of 1, 2, 4, ... words that start at each place, until no two suffixes are equal."""
    ranks, reach = [np.unique(ids, return_inverse=True)[1].astype(np.int32)], 1
    while reach <= longest:
        behind = np.full(len(ids), -1, np.int64)
        behind[:-reach] = ranks[-1][reach:]
        ranks.append(np.unique(ranks[-1] * np.int64(len(ids) + 1) + behind, return_inverse=True)[1].astype(np.int32))
        reach *= 2
    return ranks


def _common_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at the places ``a`` and ``b`` share at their start."""
    shared, last = np.zeros(len(a), np.int64), len(ranks[0]) - 1
    for level in reversed(range(len(ranks))):
        same = ranks[level][np.minimum(a + shared, last)] == ranks[level][np.minimum(b + shared, last)]
        shared[same] += 1 << level
    return shared


def first_holders(passages: list[bytes], holders: list[int], window: int) -> list[np.ndarray]:
    """For every window of every passage, the smallest holder of any passage with that window.

    The suffix tree of the passages is kept as its leaves in order and the depth at which neighbours part. A node at
    least a window deep is a repeat that cannot be longer to the right; the leaves below it are where it starts. The
    highest such nodes have all places of their first window below them.
    """
    words = pc.split_pattern(pa.array(passages, pa.large_binary()), b" ")
    sizes = pc.list_value_length(words).to_numpy().astype(np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    ends = starts + sizes
    ids = np.zeros(len(owner), np.int64)
    inside = np.ones(len(owner), bool)
    inside[ends] = False
    ids[inside] = words.flatten().dictionary_encode().indices.to_numpy()
    ids[ends] = len(ids) + np.arange(len(ends))  # each passage ends in a mark of its own
    smallest = np.array(holders, np.int64)[owner]
    ranks = _suffix_ranks(ids, int(sizes.max()))
    leaves = np.empty(len(ids), np.int64)
    leaves[ranks[-1]] = np.arange(len(ids))
    leaves = leaves[ends[owner[leaves]] - leaves >= window]
    depth = _common_words(ranks, leaves[:-1], leaves[1:])
    deep = np.concatenate(([False], depth >= window, [False])).astype(np.int8)
    first, last = np.flatnonzero(np.diff(deep) == 1), np.flatnonzero(np.diff(deep) == -1)  # the leaves below each node
    if len(first):
        count = last - first + 1
        node = np.repeat(np.arange(len(first)), count)
        below = leaves[np.arange(len(node)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)]
        begin = np.cumsum(count) - count
        smallest[below] = np.minimum.reduceat(smallest[below], begin)[node]
    return [smallest[s:s + n - window + 1] for s, n in zip(starts.tolist(), sizes.tolist())]


def _solve_branches(window: int):
    """Each branch's windows with their first holders. Small branches share a tree: equal windows never lie in two branches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                yield from zip(*(batch.column(i).to_pylist() for i in range(3)))

        def solved(passages, holders):
            found = first_holders(passages, holders, window)
            ends = np.cumsum([0] + [len(f) for f in found]).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array([hashlib.md5(p).digest() for p in passages], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))], ["digest", "holders"])

        passages, holders, size = [], [], 0
        for _, branch in groupby(rows(), key=lambda row: row[0]):
            if size > TREE_BYTES:
                yield solved(passages, holders)
                passages, holders, size = [], [], 0
            for _, passage, holder in branch:
                passages.append(passage)
                holders.append(holder)
                size += len(passage)
        if passages:
            yield solved(passages, holders)

    return run


def _without_repeats(squeezed: Column, doc: Column, repeats: Column, window: int) -> Column:
    """The text's words outside windows that a smaller document holds: how many go, and the rest joined by spaces."""

    @F.arrow_udf("struct<n_removed:bigint,kept:binary>")
    def cut(texts: pa.Array, docs: pa.Array, spans: pa.Array) -> pa.Array:
        removed, kept = [], []
        for text, doc, found in zip(texts, docs.to_pylist(), spans):
            words = _words(text)
            change = np.zeros(len(words) + 1, np.int64)
            for span in found.as_py():
                at = span["first"] + np.flatnonzero(np.array(span["holders"]) < doc)
                np.add.at(change, at, 1)
                np.add.at(change, at + window, -1)
            stays = np.cumsum(change[:-1]) == 0
            removed.append(int((~stays).sum()))
            kept.append(b" ".join([w for w, s in zip(words, stays.tolist()) if s]))
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(kept, pa.binary())], ["n_removed", "kept"])

    return cut(squeezed, doc, repeats)


def find_repeats(docs: DataFrame, window: int = 50, most_per_group: int = 3_000_000) -> tuple[DataFrame, DataFrame]:
    """Two tables: every document's word count and digest, and the shortened texts of those that lose words.

    Both are keyed by ``rank`` (the ``doc_id``, with null counted as the largest) and
    ``text_hash``, so that repeated rows and repeated ids stay apart. A phrase whose passages have more than
    ``most_per_group`` words is split by whole windows; this does not change the result.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("rank"),
                        F.xxhash64("text").alias("text_hash"), "text")
    surveyed = checkpointed(
        texts.withColumn("s", _survey(F.col("text"), window))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "rank", "text_hash", "s.*"))
    spans = surveyed.select("row", "rank", F.inline("spans"))
    shared = (spans.groupBy("phrase").agg(F.min("rank").alias("low"), F.max("rank").alias("high"),
                                            F.sum(F.col("windows") + (window - 1)).alias("n"))
              .where("low < high").select("phrase", (F.col("n") > most_per_group).alias("crowded")))
    wanted = (spans.drop("rank").join(shared, "phrase").groupBy("row")
              .agg(F.collect_list(F.struct("phrase", "first", "windows", "crowded")).alias("spans")))
    wanted = wanted.join(surveyed.select("row", "rank", "text_hash"), "row").drop("row").dropDuplicates(["rank", "text_hash"])
    followed = texts.select("rank", "text_hash", _squeezed(F.col("text")).alias("squeezed")).join(wanted, ["rank", "text_hash"])
    places = followed.select("rank", "text_hash", F.explode(_passages(F.col("squeezed"), F.col("spans"), window)).alias("p"))
    places = places.select("rank", "text_hash", "p.*")
    branches = places.groupBy("branch", "passage").agg(F.min("rank").alias("holder"))
    solved = (branches.repartition("branch").sortWithinPartitions("branch")
              .mapInArrow(_solve_branches(window), "digest binary, holders array<long>"))
    repeats = (places.select("rank", "text_hash", "first", F.unhex(F.md5("passage")).alias("digest")).join(solved, "digest")
               .where(F.array_min("holders") < F.col("rank")).groupBy("rank", "text_hash")
               .agg(F.collect_list(F.struct("first", "holders")).alias("repeats")))
    cut = (followed.drop("spans").join(repeats, ["rank", "text_hash"])
           .withColumn("c", _without_repeats(F.col("squeezed"), F.col("rank"), F.col("repeats"), window))
           .select("rank", "text_hash", "c.*"))
    return surveyed.drop("row", "spans"), cut


def repeated_passages(docs: DataFrame, window: int = 50, most_per_group: int = 3_000_000) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_words, n_removed, kept_sha256``.

    Words are runs other than ASCII white space, unchanged; a null text has none.
    ``kept_sha256`` is of the kept words joined by single spaces. A document whose
    ``doc_id`` is null counts as the last one.
    """
    surveyed, cut = find_repeats(docs, window, most_per_group)
    cut = cut.select("rank", "text_hash", "n_removed", F.sha2("kept", 256).alias("kept_sha256")).dropDuplicates(["rank", "text_hash"])
    return surveyed.join(cut, ["rank", "text_hash"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"))


def remove_repeats(docs: DataFrame, window: int = 50, most_per_group: int = 3_000_000) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``.

    Texts that lose words keep the rest joined by single spaces, and texts that lose all
    their words are dropped. All others are unchanged, and so are the other columns.
    """
    _, cut = find_repeats(docs, window, most_per_group)
    cut = (cut.where("n_removed > 0").select("rank", "text_hash", F.col("kept").cast("string").alias("kept_text"))
           .dropDuplicates(["rank", "text_hash"]))
    keys = [F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST_ID)) == cut["rank"], F.xxhash64(docs["text"]) == cut["text_hash"]]
    joined = docs.join(cut, keys, "left").where(cut["kept_text"].isNull() | (cut["kept_text"] != ""))
    text = F.coalesce(cut["kept_text"], docs["text"]).alias("text")
    return joined.select(*[text if c == "text" else docs[c] for c in docs.columns])


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the ``documents`` table that repeat a 50-word passage of an earlier document."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
