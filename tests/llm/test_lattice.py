import itertools
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tablehop.llm import lattice


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def made_up_docs():
    rng = np.random.default_rng(9)
    words = [f"w{i}" for i in range(200)] + ["The", "naïve", "東京", "\U0001f600", "x" * 300]
    docs = [(i, " ".join(str(w) for w in rng.choice(words, int(rng.integers(0, 90))))) for i in range(80)]
    return docs + [(200, None), (201, ""), (202, " \t\n"), (203, "only-here ONLY-here"), (204, "y" * 20_000)]


def all_segmentations(word, pieces):
    """Every way to cut the word into pieces, by trying all sets of cuts."""
    text = "▁" + word
    for n in range(len(text)):
        for cuts in itertools.combinations(range(1, len(text)), n):
            parts = [text[a:b] for a, b in zip((0, *cuts), (*cuts, len(text)))]
            if all(pieces.get(p) is not None for p in parts):
                yield parts


def test_forward_recursion_sums_all_segmentations(model):
    known = lattice.PieceModel(model, {500: 7, 1000: 30, 400: 2}, 5)
    for word in ("the", "reading", "w17", "aaaaaa"):
        want = math.log10(sum(math.exp(sum(known.scores[p] for p in parts)) for parts in all_segmentations(word, known.scores)))
        assert known.log10(word.encode()) == pytest.approx(want, abs=1e-9)
    assert known.log10("\U0001f9ff".encode()) < known.log10(b"a")


def test_piece_probabilities_sum_to_one(model):
    known = lattice.PieceModel(model, {500: 7, 1000: 30}, 5)
    total = sum(math.exp(s) for s in known.scores.values() if s is not None) + sum(map(math.exp, known.byte_scores)) + 10 ** known.end
    assert total == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("table_words", [0, 40, 200_000])
def test_scores_equal_the_plain_sums(spark, model, table_words):
    docs = made_up_docs()
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, n int, word string")
    got = {r["doc_id"]: r for r in lattice.score_texts(frame, lattice.one_in(10, F.col("doc_id")), model, table_words).collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t in docs}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    c = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    ends = sum(not h for h in held.values())
    n, v = sum(c.values()) + ends, len(c) + 1
    pieces, sp = Counter(), sentencepiece.SentencePieceProcessor(model_proto=model)
    for w, k in c.items():
        for p in sp.encode(w):
            pieces[p] += k
    known = lattice.PieceModel(model, pieces, ends)
    assert len(got) == len(docs) and 0 < sum(held.values()) < 30
    for i, ws in tokens.items():
        r = got[i]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held[i], len(ws) + 1, n)
        assert r["n_known"] == sum(c[w] > 0 for w in ws) + 1
        assert r["base_score"] == pytest.approx(sum(math.log10((k + 0.1) / (n + 0.1 * (v + 1))) for k in [*(c[w] for w in ws), ends]))
        assert r["score"] == pytest.approx(sum(known.log10(w.encode()) for w in ws) + known.end)


def test_empty_table_repeated_rows_and_missing_ids(spark, model):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert lattice.score_texts(empty, lattice.one_in(10, F.col("doc_id")), model).collect() == []
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a c")], "doc_id long, text string")
    got = lattice.score_texts(rows, lattice.one_in(10, F.col("doc_id")), model, 0).collect()
    assert sorted((r["doc_id"] or 0, r["held_out"], r["n_tokens"], r["n_known"]) for r in got) == [(0, True, 3, 2), (1, False, 3, 3), (1, False, 3, 3)]
