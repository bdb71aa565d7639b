"""Periodic runs of words: stretches that repeat the same few words over and over.

Each text's words are compressed into a grammar (Re-Pair): the most frequent pair of
neighbours becomes a new symbol, again and again. What is left is joined two by two, so
that the text is one tree. Every run lies inside some symbol of the tree and crosses the
boundary between its two halves. The runs across a boundary are therefore computed once per
symbol, on its first occurrence, and copied to all other places that it was
derived to. A copy can be part of a longer run, so overlapping intervals of one period
are merged in the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_WORDS = 1 << 18
PRIMES = (np.uint64((1 << 31) - 1), np.uint64((1 << 31) - 19))
BASE = np.uint64(1_000_003)


class Symbols(NamedTuple):
    """Places of symbols in the text: where each begins, where its second half begins, where it ends, and its name."""

    low: np.ndarray
    middle: np.ndarray
    high: np.ndarray
    name: np.ndarray

    def rows(self, which) -> Symbols:
        return Symbols(*(column[which] for column in self))


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a ^ a >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + b
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(32)


def grammar(words: np.ndarray, doc: np.ndarray, fewest: int) -> tuple[Symbols, Symbols]:
    """Compress the words (as hashes) of several documents, given each word's document.

    In every round each pair that occurs at least ``fewest`` times in its document, and more
    often than the pairs it overlaps, becomes a symbol. Returns all places of these symbols,
    and the symbols that join what is left to one tree per document.
    """
    low = np.arange(len(words))
    high, name, owner = low + 1, words, doc
    made: list[Symbols] = []
    left: list[tuple[np.ndarray, ...]] = []
    while len(low):
        pair = _mixed(name[:-1], name[1:])
        own = _mixed(pair, owner[:-1].astype(np.uint64))
        _, at, counts = np.unique(own, return_inverse=True, return_counts=True)
        count = np.where(owner[:-1] == owner[1:], counts[at], 0)
        not_less = (count[:-1] > count[1:]) | (count[:-1] == count[1:]) & (at[:-1] >= at[1:])
        not_more = (count[:-1] < count[1:]) | (count[:-1] == count[1:]) & (at[:-1] <= at[1:])
        chosen = np.flatnonzero((count >= fewest) & np.append(not_less, True) & np.append(True, not_more)[:len(count)])
        first = np.flatnonzero(np.diff(chosen, prepend=-2) != 1)  # of equal pairs in a row, every other one
        chosen = chosen[(np.arange(len(chosen)) - np.repeat(first, np.diff(np.append(first, len(chosen))))) % 2 == 0]
        made.append(Symbols(low[chosen], low[chosen + 1], high[chosen + 1], pair[chosen]))
        busy = np.zeros(int(owner[-1]) + 1, bool)
        busy[owner[chosen]] = True
        goes_on = busy[owner]
        left.append((low[~goes_on], high[~goes_on], owner[~goes_on]))
        name, high = name.copy(), high.copy()
        name[chosen], high[chosen] = pair[chosen], high[chosen + 1]
        goes_on[chosen + 1] = False
        low, high, name, owner = low[goes_on], high[goes_on], name[goes_on], owner[goes_on]
    repeated = Symbols(*map(np.concatenate, zip(*made)))
    return repeated, _joined(*map(np.concatenate, zip(*left)))


def _joined(low: np.ndarray, high: np.ndarray, owner: np.ndarray) -> Symbols:
    order = np.argsort(low)
    low, high, owner = low[order], high[order], owner[order]
    made = []
    while True:
        place = np.arange(len(low)) - np.searchsorted(owner, owner)
        chosen = np.flatnonzero((place[:-1] % 2 == 0) & (owner[:-1] == owner[1:]))
        if not len(chosen):
            return Symbols(*map(np.concatenate, zip(*made))) if made else Symbols(*[np.zeros(0, np.int64)] * 4)
        made.append(Symbols(low[chosen], low[chosen + 1], high[chosen + 1], chosen))
        high[chosen] = high[chosen + 1]
        stays = np.ones(len(low), bool)
        stays[chosen + 1] = False
        low, high, owner = low[stays], high[stays], owner[stays]


class Stretches:
    """Tells how far two places of a text agree, by polynomial hashes modulo two primes."""

    def __init__(self, words: np.ndarray) -> None:
        self.sums, self.powers = [], []
        for prime in PRIMES:
            powers = np.ones(1, np.uint64)
            while len(powers) <= len(words):
                powers = np.concatenate((powers, powers * (powers[-1] * BASE % prime) % prime))
            terms = words % prime * powers[:len(words)] % prime
            self.sums.append(np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms))) % prime)
            self.powers.append(powers)

    def equal(self, at: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``at`` equal those ``shift`` later."""
        same = np.ones(len(at), bool)
        for prime, sums, powers in zip(PRIMES, self.sums, self.powers):
            here = sums[at + length] + prime - sums[at]
            there = sums[at + shift + length] + prime - sums[at + shift]
            same &= here % prime * powers[shift] % prime == there % prime
        return same

    def reach(self, at: np.ndarray, shift: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from ``at`` on, or before it, equal those ``shift`` later, up to ``most``."""
        reached = np.zeros(len(at), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step:
            longer = reached + step
            may = np.flatnonzero(longer <= most)
            start = at[may] + reached[may] if forward else at[may] - longer[may]
            good = may[self.equal(start, shift[may], np.full(len(may), step))]
            reached[good] += step
            step //= 2
        return reached


def boundary_runs(words: np.ndarray, stretches: Stretches, symbols: Symbols, repeats: int, shortest: int) -> tuple[np.ndarray, ...]:
    """Runs across the middle of each symbol, cut at its ends: the symbol's number, start, end and period."""
    found = [np.zeros((4, 0), np.int64)]
    periods = (symbols.high - symbols.low) // repeats
    periods[symbols.high - symbols.low < shortest] = 0
    parts = np.flatnonzero(np.diff(np.cumsum(periods) >> 21, prepend=-1))  # some two million tests at a time
    for a, b in zip(parts, np.append(parts[1:], len(periods))):
        n = periods[a:b]
        which = np.repeat(np.arange(a, b), n)
        period = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + 1
        middle = symbols.middle[which]
        # a run has more than one period on one side of the middle
        for start in (middle, middle - period):
            other = np.where(start == middle, middle + period, start)
            near = np.flatnonzero(words.take(other, mode="wrap") == words[middle])
            at, q, s = start[near], period[near], which[near]
            inside = (at > symbols.low[s]) & (at + q < symbols.high[s])
            at, q, s = at[inside], q[inside], s[inside]
            both = words[at - 1] == words[at - 1 + q]
            at, q, s = at[both], q[both], s[both]
            low = at - stretches.reach(at, q, at - symbols.low[s], False)
            high = at + q + stretches.reach(at, q, symbols.high[s] - at - q, True)
            long = (high - low >= np.maximum(shortest, repeats * q)) & (low < symbols.middle[s]) & (high > symbols.middle[s])
            found.append(np.stack((s, low, high, q))[:, long])
    return tuple(np.concatenate(found, axis=1))


def merged_runs(low: np.ndarray, high: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Unite intervals of one period that overlap by a period or more, and give each interval its smallest period."""
    order = np.lexsort((low, period))
    low, high, period = low[order], high[order], period[order]
    if len(low):
        level = np.cumsum(np.diff(period, prepend=period[0]) > 0) * (int(high.max()) + 1)
        reached = np.maximum.accumulate(high + level)
        first = np.flatnonzero(np.append(True, low[1:] + level[1:] + period[1:] > reached[:-1]))
        low, high, period = low[first], np.maximum.reduceat(high, first), period[first]
        order = np.lexsort((period, high, low))
        low, high, period = low[order], high[order], period[order]
        first = np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1]))
        low, high, period = low[first], high[first], period[first]
    return low, high, period


def find_runs(words: np.ndarray, doc: np.ndarray, repeats: int = 4, shortest: int = 6) -> tuple[np.ndarray, ...]:
    """All runs in the words (as hashes) of several documents: start, end and smallest period, ordered by start, then end."""
    if repeats < 3:
        raise ValueError("a run must repeat its words three times or more")
    if not len(words):
        return (np.zeros(0, np.int64),) * 3
    repeated, joined = grammar(words, doc, repeats - 1)
    stretches = Stretches(words)
    _, first, which = np.unique(repeated.name, return_index=True, return_inverse=True)
    symbol, low, high, period = boundary_runs(words, stretches, repeated.rows(first), repeats, shortest)
    # copy each run to all places of its symbol
    places = np.argsort(which, kind="stable")
    begin, end = (np.searchsorted(which[places], symbol, side) for side in ("left", "right"))
    copy = np.repeat(np.arange(len(symbol)), end - begin)
    place = places[np.arange(len(copy)) - np.repeat(np.cumsum(end - begin) - end, end - begin)]
    moved = repeated.low[place] - repeated.low[first][symbol[copy]]
    _, own_low, own_high, own_period = boundary_runs(words, stretches, joined, repeats, shortest)
    return merged_runs(np.concatenate((low[copy] + moved, own_low)), np.concatenate((high[copy] + moved, own_high)),
                       np.concatenate((period[copy], own_period)))


def periodic_runs(text: Column, repeats: int = 4, shortest: int = 6) -> Column:
    """Runs of each text, and the text with every run cut back to its first period.

    A run is a stretch of at least ``shortest`` words that repeats its first ``period`` words,
    the fewest possible, ``repeats`` times or more, in full or in part at the end, and cannot be made longer.
    Words are runs of bytes other than ASCII white space. The struct holds ``runs`` (``start``, ``length`` and ``period``
    in words, ordered by start, then period) and ``collapsed``, the words that stay, joined by
    one space. A text that is null or has no words has no runs and collapses to an empty text.
    """
    run = "struct<start:bigint,length:bigint,period:bigint>"

    def solved(texts: list[list[bytes]]) -> pa.Array:
        sizes = np.array([len(words) for words in texts], np.int64)
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for words in texts for w in words), np.uint64, int(sizes.sum()))
        low, high, period = find_runs(hashes, np.repeat(np.arange(len(texts)), sizes), repeats, shortest)
        begins = np.cumsum(sizes) - sizes
        owner = np.searchsorted(begins, low, "right") - 1
        order = np.lexsort((period, low))
        low, high, period, owner = low[order], high[order], period[order], owner[order]
        change = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(change, low + period, 1)
        np.add.at(change, high, -1)
        stays = np.cumsum(change) == 0
        collapsed = []
        for words, begin, has_run in zip(texts, begins.tolist(), np.bincount(owner, minlength=len(texts)).tolist()):
            kept = [w for w, s in zip(words, stays[begin:begin + len(words)].tolist()) if s] if has_run else words
            collapsed.append(b" ".join(kept))
        ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        fields = [pa.array(column, pa.int64()) for column in (low - begins[owner], high - low, period)]
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
             pa.array(collapsed, pa.binary())], ["runs", "collapsed"])

    @F.arrow_udf(f"struct<runs:array<{run}>,collapsed:binary>")
    def runs(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            done, held, size = [], [], 0
            for text in batch:
                held.append((text.as_py() or b"").split())
                size += len(held[-1])
                if size > SLICE_WORDS:
                    done.append(solved(held))
                    held, size = [], 0
            yield pa.concat_arrays([*done, solved(held)])

    return runs(text.cast("binary"))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """One row per document with its runs in short.

    Returns ``doc_id, n_runs``, the run that repeats most often for its period (ties: the first, then the
    shortest period) as ``start, length, period, exponent_milli``, null without runs, and the
    digests ``runs_sha256`` of all runs and ``collapsed_sha256`` of the collapsed text.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("r")).select("doc_id", "r.*")
    strongest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
