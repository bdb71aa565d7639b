import hashlib
from fractions import Fraction

import numpy as np
import pytest

from tablehop.llm import runs


def plain_runs(words, repeats=4, shortest=6):
    """By definition: for each period, the longest stretches of words that equal those a period later."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(shortest, repeats * q) and j > i:
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def made_up_texts():
    rng = np.random.default_rng(6)
    texts = [[str(w) for w in rng.choice(list("abc"), int(rng.integers(0, 120)))] for _ in range(250)]
    texts += [[str(w) for w in rng.choice(list("ab"), 60)] for _ in range(150)]
    for _ in range(100):  # periods within periods, with a few words changed
        inner = [str(w) for w in rng.choice(list("abcd"), int(rng.integers(1, 5)))] * int(rng.integers(1, 9))
        text = (inner + [str(w) for w in rng.choice(list("xyz"), int(rng.integers(0, 4)))]) * int(rng.integers(2, 12))
        for at in rng.integers(0, len(text), int(rng.integers(0, 3))):
            text[at] = "new"
        texts.append(text)
    odd = "0"
    while len(odd) < 3000:
        odd += odd.translate({48: 49, 49: 48})
    return [*texts, list(odd), ["x"] * 5, ["x"] * 6, ["x"] * 7, ["x"] * 5000, [], ["one"], [f"w{i}" for i in range(300)] * 5]


@pytest.mark.parametrize(("repeats", "shortest"), [(4, 6), (3, 3), (5, 11)])
def test_runs_equal_a_scan_of_every_period(repeats, shortest):
    texts = made_up_texts()[::1 if repeats == 4 else 5]
    hashes = np.array([hash(w) & (1 << 64) - 1 for text in texts for w in text], np.uint64)
    sizes = [len(t) for t in texts]
    low, high, period = runs.find_runs(hashes, np.repeat(np.arange(len(texts)), sizes), repeats, shortest)
    begins = np.cumsum([0, *sizes])
    owner = np.searchsorted(begins, low, "right") - 1
    for i, text in enumerate(texts):
        own = owner == i
        got = sorted(zip((low[own] - begins[i]).tolist(), (high - low)[own].tolist(), period[own].tolist()))
        assert got == plain_runs(text, repeats, shortest)


def test_summary_of_texts(spark):
    texts = [" \n".join(t) for t in made_up_texts()[::3]] + [None, "", " \t", "né né né né né né end", "A a A a A a A a"]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs int, best string")
    got = {r["doc_id"]: tuple(r)[1:] for r in runs.summarize_runs(frame).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        found = plain_runs(words)
        best = min(found, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if found else None
        gone = {j for s, n, q in found for j in range(s + q, s + n)}
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in sorted(found, key=lambda r: (r[0], r[2])))
        assert got[i] == (len(found), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None,
                          *(hashlib.sha256(t.encode()).hexdigest() for t in (lines, kept)))


def test_empty_table(spark):
    assert runs.summarize_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
