import itertools
import os
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablehop.llm import packing


def fewest_sequences(lengths, capacity):
    """The smallest number of sequences, by trying every assignment."""
    best = len(lengths)

    def go(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            rest = list(rooms)
            rest.remove(room)
            go(i + 1, [*rest, room - lengths[i]])
        go(i + 1, [*rooms, capacity - lengths[i]])

    go(0, [])
    return best


@pytest.mark.parametrize("seed", range(6))
def test_reduction_keeps_a_best_packing(seed):
    rng = np.random.default_rng(seed)
    for _ in range(40):
        capacity = int(rng.integers(8, 21))
        lengths = sorted(rng.integers(max(1, capacity // 5), capacity, int(rng.integers(1, 9))).tolist(), reverse=True)
        counts = np.bincount(lengths, minlength=capacity + 1)
        fixed = packing.reduce_by_dominance(counts)
        rest = np.repeat(np.arange(capacity + 1), counts).tolist()[::-1]
        assert sum(n for n, _ in fixed) + fewest_sequences(rest, capacity) == fewest_sequences(lengths, capacity)
        assert all(sum(a * b for a, b in pieces) <= capacity for _, pieces in fixed)


def test_best_fit_equals_one_piece_at_a_time():
    rng = np.random.default_rng(8)
    for _ in range(60):
        capacity = int(rng.integers(10, 80))
        counts = np.bincount(rng.integers(1, capacity + 1, 300), minlength=capacity + 1)
        rooms = []
        for length in np.repeat(np.arange(capacity + 1), counts)[::-1].tolist():
            fits = [r for r in rooms if r >= length]
            room = min(fits) if fits else capacity
            if fits:
                rooms.remove(room)
            rooms.append(room - length)
        found = packing.best_fit(counts)
        assert sorted(capacity - sum(a * b for a, b in p) for n, p in found for _ in range(n)) == sorted(rooms)
        assert sum(n * b for n, p in found for _, b in p) == counts.sum()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def odd_texts():
    rng = np.random.default_rng(4)
    parts = ["a", "word", " ", "  ", "\n", "\t", "\r\n", " ", "'s", "naïve", "東京", "12", "...", "<|endoftext|>", "\U0001f600", "\x00", "É"]
    return ["".join(str(p) for p in rng.choice(parts, int(rng.integers(1, 25)))) for _ in range(400)]


def test_remembered_words_give_the_tokenizers_ids(tokenizer):
    encoder = packing.TokenEncoder(packing.read_ranks(), most_words=50)
    for text in [*odd_texts(), "", " ", "one two\nthree.\nFour", "x " * 3000]:
        assert list(array("I", encoder.encode(text))) == tokenizer.encode(text, add_special_tokens=False).ids


def test_added_tokens_keep_their_id():
    encoder = packing.TokenEncoder(packing.read_ranks())
    assert list(array("I", encoder.encode("one<|endoftext|>two"))) == [505, 50256, 11545]


@pytest.mark.parametrize("space", [" " * 1_000_000, "\n" * 1_000_000, "\t" * 1_000_000, " \n\t" * 1_000_000, "\u3000" * 1_000_000])
def test_very_long_white_space(tokenizer, space):
    encoder = packing.TokenEncoder(packing.read_ranks())
    for text in (space, f"one{space}two <|endoftext|>"):
        assert list(array("I", encoder.encode(text))) == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_token_lies_once_in_a_gapless_sequence(spark, tokenizer):
    texts = [*odd_texts(), None, "", "long text " * 700, "long text " * 700, "z" * 3000]
    docs = spark.createDataFrame([(i, t, 5, 7) for i, t in enumerate(texts)], "doc_id long, text string, row int, length int")
    capacity = 64
    rows = packing.pack_documents(docs, packing.read_ranks(), capacity).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    total = 0
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        total += len(ids)
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(len(pieces)))
        assert [r["start"] for r in pieces] == [0, *itertools.accumulate(r["length"] for r in pieces)][:-1]
        assert sum(r["length"] for r in pieces) == len(ids) and all(r["length"] == capacity for r in pieces[1:])
        for r in pieces:
            assert r["ids_crc32"] == zlib.crc32(array("I", ids[r["start"]:r["start"] + r["length"]]).tobytes())
    for places in by_sequence.values():
        places.sort()
        assert [p[0] for p in places] == [0, *itertools.accumulate(p[1] for p in places)][:-1]
        assert sum(p[1] for p in places) <= capacity
    assert len(by_sequence) == -(-total // capacity)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, packing.read_ranks()).collect() == []
