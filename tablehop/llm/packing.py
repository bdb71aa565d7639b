"""Packing of tokenized documents into as few fixed-length training sequences as possible.

Piece lengths are whole numbers up to the sequence length, so the packing problem is a
histogram with one count per length, whatever the number of documents. Two steps solve it:

1. Dominance reduction (Martello and Toth). Take the largest remaining piece. If some set
   of at most two other pieces can stand in for every set that fits beside it, then some
   best packing holds exactly that sequence; it is fixed for good and its pieces leave
   the instance. This repeats until no piece has such a set.
2. Best fit. The remaining pieces, longest first, go where the least room is left over.

Both steps treat equal pieces and equal sequences together. The resulting sequence
patterns are then dealt to the pieces by their rank among pieces of equal length.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablehop.session import checkpointed

# The split pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space of this length overflows the stack of the fast encoder's pattern matcher.
LONG_SPACE = re.compile(r"\s{100000}")

# A sequence pattern: how many sequences follow it, and (length, how many) of its pieces.
Pattern = tuple[int, tuple[tuple[int, int], ...]]


class Vocabulary(NamedTuple):
    """A byte-level BPE rank file's content, the same vocabulary as a tokenizer file, and the ids of added tokens.

    Added tokens are matched in the text as they stand; without any, their strings are plain text.
    """

    ranks: bytes
    tokenizer: str
    added: dict[str, int]


class TokenEncoder(dict):
    """Token ids of texts, as little-endian unsigned 32-bit bytes, remembering the ids of seen words.

    The tokenizer never joins a space with the word before it, so a text whose words
    are set apart by one space or line break is the concatenation of its words' ids.
    Added tokens can stand inside words, so texts that hold one are encoded as a whole.
    """

    def __init__(self, vocabulary: Vocabulary, most_words: int = 400_000) -> None:
        super().__init__()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
        self.added = list(vocabulary.added)
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=vocabulary.added)
        self.encode_text = self.encoding.encode_ordinary
        self.most_words = most_words
        self.vocabulary = vocabulary

    def ids_of_long_space(self, text: str) -> bytes:
        """Ids of a text with very long white space, by a slower encoder that needs no stack for it."""
        tokenizer = Tokenizer.from_str(self.vocabulary.tokenizer)
        tokenizer.encode_special_tokens = not self.added
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str) -> bytes:
        return array("I", self.encode_text(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.ids(word if word[0] == "\n" else " " + word)
        return ids

    def encode(self, text: str) -> bytes:
        if len(text) >= 100_000 and LONG_SPACE.search(text):
            return self.ids_of_long_space(text)
        if any(token in text for token in self.added):
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        if " ".join(text.split()) != text.replace("\n", " ") or not text:
            return self.ids(text)
        if len(self) > self.most_words:
            self.clear()
        first, *words = text.replace("\n", " \n").split(" ")
        return self.ids(first) + b"".join(map(self.__getitem__, words))


def tokenized_pieces(text: Column, vocabulary: Vocabulary, capacity: int, end_id: int = 0) -> Column:
    """Each text's tokens and an end token, cut into pieces of at most ``capacity``; only the first may be shorter."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>")
    def pieces(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, end = TokenEncoder(shared.value), array("I", [end_id]).tobytes()
        for batch in texts:
            rows, ends = [], [0]
            for text in batch:
                ids = encoder.encode(text.as_py() or "") + end
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows.extend((i, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
                ends.append(len(rows))
            columns = np.array(rows, np.int64).reshape(-1, 4)
            fields = [pa.array(columns[:, 0].astype(np.int32)), *(pa.array(columns[:, i]) for i in (1, 2, 3))]
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                fields, ["piece", "start", "length", "ids_crc32"]))

    return pieces(text)


def _dominating_set(counts: np.ndarray, size: int) -> tuple[int, ...] | None:
    """Lengths that some best packing puts beside a piece of this size, or None if that isn't provable."""
    room = len(counts) - 1 - size
    counts[size] -= 1
    sizes = np.flatnonzero(counts[:room + 1])
    try:
        if not len(sizes):
            return ()
        largest = int(sizes[-1])
        smallest = np.repeat(sizes[:3], np.minimum(counts[sizes[:3]], 3))[:3]
        if largest == room or len(smallest) < 2 or smallest[:2].sum() > room:
            return (largest,)  # fills the room, or nothing but single pieces fits
        if len(smallest) == 3 and smallest.sum() <= room:
            return None
        counts[largest] -= 1
        beside = np.flatnonzero(counts[:room - largest + 1])
        counts[largest] += 1
        second = int(beside[-1]) if len(beside) else 0
        longer = sizes[sizes > second]
        longer = np.repeat(longer[:2], np.minimum(counts[longer[:2]], 2))[:2]
        if len(longer) < 2 or longer.sum() > room:  # no pair fits whose shorter piece is longer than the second
            return (largest, second) if second else (largest,)
        return None
    finally:
        counts[size] += 1


def reduce_by_dominance(counts: np.ndarray) -> list[Pattern]:
    """Fix all provably best sequences and take their pieces out of ``counts`` (pieces by length, up to the capacity)."""
    fixed: list[Pattern] = []
    before = -1
    while before != len(fixed):
        before = len(fixed)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size]:
                beside = _dominating_set(counts, size)
                if beside is None:
                    break
                lengths, each = np.unique((size, *beside), return_counts=True)
                times = int((counts[lengths] // each).min())
                counts[lengths] -= times * each
                fixed.append((times, tuple(zip(lengths.tolist(), each.tolist()))))
    return fixed


def best_fit(counts: np.ndarray) -> list[Pattern]:
    """Best-fit decreasing packing of a histogram of lengths; equal sequences are filled together."""
    capacity = len(counts) - 1
    by_room: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            room = next((r for r in range(size, capacity) if by_room[r]), capacity)
            many, pieces = by_room[room].pop() if by_room[room] else (left, ())
            fits = room // size
            full = min(many, left // fits)
            if full:
                by_room[room - fits * size].append((full, (*pieces, (size, fits))))
                left, many = left - full * fits, many - full
            if left and many:
                by_room[room - left * size].append((1, (*pieces, (size, left))))
                left, many = 0, many - 1
            if many and pieces:
                by_room[room].append((many, pieces))
    return [pattern for patterns in by_room for pattern in patterns]


def _places(patterns: list[Pattern]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: runs of ranks with their first sequence, pieces per sequence and offset."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for times, pieces in patterns:
        offset = 0
        for length, each in pieces:
            rank = used.get(length, 0)
            rows.append((length, rank, sequence, each, offset))
            used[length] = rank + times * each
            offset += length * each
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "sequence", "each", "offset"), table.T))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``capacity``.

    Each sequence is filled from 0 without gaps. Equal pieces are interchangeable.
    """
    pieces = checkpointed(pieces.withColumn("row", F.monotonically_increasing_id()))
    whole = pieces.where(F.col("length") == capacity)
    part = pieces.where(F.col("length") < capacity)
    counts = np.zeros(capacity + 1, np.int64)
    for r in part.groupBy("length").count().collect():
        counts[r["length"]] = r["count"]
    places = pieces.sparkSession.sparkContext.broadcast(_places(reduce_by_dominance(counts) + best_fit(counts)))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        table, length, rank = places.value, length.to_numpy(), rank.to_numpy()
        order = np.array([1 << 44, 1], np.int64)
        at = np.searchsorted(order[0] * table["length"] + table["rank"], order[0] * length + rank, "right") - 1
        nth = rank - table["rank"][at]
        each = table["each"][at]
        return pa.StructArray.from_arrays(
            [pa.array(table["sequence"][at] + nth // each), pa.array(table["offset"][at] + nth % each * length)], ["sequence_id", "offset"])

    # ranks within a length: within a share of its pieces first, then shifted by the shares before
    share = F.pmod(F.xxhash64("row"), F.lit(int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    part = part.withColumn("share", share)
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shifts = part.groupBy("length", "share").count().select(
        "length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    ranked = (part.withColumn("nth", F.row_number().over(Window.partitionBy("length", "share").orderBy("row")) - 1)
              .join(shifts, ["length", "share"]))
    packed = ranked.withColumn("p", place("length", F.col("shift") + F.col("nth")))
    columns = [F.col(c) for c in pieces.columns if c != "row"]
    return packed.select(*columns, "p.*").unionByName(
        whole.select(*columns, (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048) -> DataFrame:
    """Tokenize every text and pack all of it: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Added tokens of the vocabulary count as one token wherever a text holds them. Token 0 follows each
    document. Documents longer than ``capacity`` are cut into full pieces, of which only
    the first may be shorter. A null text is empty; repeated rows are packed each.
    """
    pieces = docs.select("doc_id", F.inline(tokenized_pieces(F.col("text"), vocabulary, capacity)))
    return pack(pieces, capacity)


def read_ranks(tokenizer_dir: str | None = None) -> Vocabulary:
    """The ranks, tokenizer file and added tokens of the byte-level vocabulary in ``tokenizer_dir``, by default the one TOKENIZER_DIR names."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    with open(f"{path}.tiktoken", "rb") as ranks, open(f"{path}.json", encoding="utf-8") as tokenizer:
        content = tokenizer.read()
        return Vocabulary(ranks.read(), content, {t["content"]: t["id"] for t in json.loads(content)["added_tokens"]})


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of at most 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_ranks())
