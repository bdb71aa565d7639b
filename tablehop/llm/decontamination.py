"""Finding benchmark passages in documents with one Aho-Corasick automaton.

Texts are compared as sequences of normalised words. Every run of ``window`` words of a
benchmark question or answer is a pattern, and so is a whole item that is shorter. The
automaton reads each document once and reports all patterns, wherever they overlap. Each
word is written as a short code of fixed length over small alphabets, so that the automaton
stays small and its steps quick; word positions lead back to places in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehop.session import written

# Digits, lower-case ASCII letters and all bytes of non-ASCII characters make words; the rest separates them.
WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")
NORMALISED = bytes(b if WORD_BYTES.match(bytes([b])) else 32 for b in bytes(range(256)).lower())
CODE_SYMBOLS = 64


class BenchmarkAutomaton:
    """All patterns of some benchmark items, given as (item id, normalised words)."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        vocabulary = sorted({w for _, words in items for w in words})
        self.length = 1
        while CODE_SYMBOLS ** self.length < len(vocabulary):
            self.length += 1
        self.codes = {w: self._code(i) for i, w in enumerate(vocabulary)}
        self.other = "\0" * self.length
        owners: dict[str, tuple[int, set[str]]] = {}
        for item, words in items:
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                pattern = "".join([self.codes[w] for w in words[i:i + size]])
                owners.setdefault(pattern, (size, set()))[1].add(item)
        self.automaton = ahocorasick.Automaton()
        for pattern, owner in owners.items():
            self.automaton.add_word(pattern, owner)
        if owners:
            self.automaton.make_automaton()

    def _code(self, number: int) -> str:
        """The word's number in base 64, each digit from an alphabet of its own."""
        return "".join(chr(1 + CODE_SYMBOLS * i + number // CODE_SYMBOLS ** i % CODE_SYMBOLS) for i in range(self.length))

    def search(self, words: list[bytes]) -> tuple[list[int], list[str]]:
        """Positions of the words inside any pattern, and the items that own the patterns found."""
        hit: set[int] = set()
        items: set[str] = set()
        if len(self.automaton):
            for end, (size, owners) in self.automaton.iter("".join(map(self.codes.get, words, repeat(self.other)))):
                last = end // self.length
                hit.update(range(last - size + 1, last + 1))
                items |= owners
        return sorted(hit), sorted(items)


def word_places(text: bytes, positions: list[int]) -> list[tuple[int, int, int]]:
    """(word, start, end) for words at the given positions, with character offsets into the original text."""
    spans = [m.span() for m in WORD_BYTES.finditer(text.translate(NORMALISED))]
    found, at, chars = [], 0, 0
    for p in positions:
        start, end = spans[p]
        chars += len(text[at:start].decode("utf-8", "replace"))
        size = len(text[start:end].decode("utf-8", "replace"))
        found.append((p, chars, chars + size))
        at, chars = end, chars + size
    return found


def _scan(text: Column, items: list[tuple[str, list[bytes]]], window: int) -> Column:
    shared = SparkSession.getActiveSession().sparkContext.broadcast(items)

    @F.arrow_udf("struct<n_words:bigint,hits:array<struct<word:int,start:int,end:int>>,items:array<string>>")
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = BenchmarkAutomaton(shared.value, window)
        place = pa.struct([("word", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in texts:
            counts, hits, items = [], [], []
            for text in batch:
                text = text.as_py() or b""
                words = text.translate(NORMALISED).split()
                positions, found = automaton.search(words)
                counts.append(len(words))
                hits.append([dict(zip(("word", "start", "end"), p)) for p in word_places(text, positions)] if positions else [])
                items.append(found)
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(hits, pa.list_(place)), pa.array(items, pa.list_(pa.string()))],
                ["n_words", "hits", "items"])

    return scan(text.cast("binary"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 16_000_000) -> DataFrame:
    """Per row of ``docs``: its columns, ``n_words``, the ``hits`` and the ``items`` found.

    ``hits`` lists each word inside a benchmark pattern with its start and end in the original text. ``benchmark``
    needs ``item_id`` and ``text``; items without words match nothing, and a null id reads as an
    empty one. The items are sent to every task in blocks of about ``block_bytes`` of
    text. Each further block reads the documents with what was found so far from a written table, so
    neither texts nor findings are shuffled, and the driver holds one block at a time.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("binary").alias("text"))
    blocks = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes) + 1
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))

    def searched(block: int) -> Column:
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        return _scan(F.col("doc")["text"], [(r["item"], bytes(r["text"] or b"").translate(NORMALISED).split()) for r in part], window)

    found = rows.select("doc", searched(0).alias("s"))
    for block in range(1, blocks):
        both = written(found).select("doc", "s", searched(block).alias("t"))
        found = both.select("doc", F.struct(
            F.col("s.n_words").alias("n_words"),
            *[F.array_sort(F.array_union(f"s.{c}", f"t.{c}")).alias(c) for c in ("hits", "items")]).alias("s"))
    return found.select("doc", "s.*")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    ``n_hit`` counts the words inside any benchmark passage. ``items_sha256`` is of the
    found item ids, sorted as strings and joined by commas. A null text has no words.
    """
    found = find_benchmark_passages(docs.select("doc_id", "text"), benchmark, window)
    return found.select("doc.doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""
    return find_benchmark_passages(docs, benchmark, window).where(F.size("hits") == 0).select("doc.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the ``documents`` table searched for passages of the ``benchmark`` table."""
    return contamination(*[spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")])
