import hashlib
from collections import Counter

import numpy as np
import pytest

from tablehop.llm import fingerprints


def test_kmers_are_numbered_in_text_order():
    text = "abcdefgh" * 4 + "xyz" + "abcdefgh"
    kmers, numbered, at = fingerprints.numbered_kmers(text)
    by_place = {int(p): (int(k), int(n)) for k, n, p in zip(kmers, numbered, at)}
    seen, names = Counter(), {}
    for i in range(len(text) - 7):
        word = text[i:i + 8]
        key = (word, seen[word])
        seen[word] += 1
        assert names.setdefault(key, by_place[i]) == by_place[i]
    assert len({n for _, n in names.values()}) == len(names) == len(text) - 7


@pytest.mark.parametrize("length", [1, 7, 8, 9, 500, 100_000])
def test_selected_pairs_have_the_smallest_hashes(length):
    text = "".join(chr(c) for c in np.random.default_rng(length).integers(97, 110, length))
    _, numbered, _ = fingerprints.numbered_kmers(text)
    short = (numbered >> np.uint64(32)).astype(np.uint32)
    found = fingerprints._two_smallest(numbered)
    for f in (0, 17, 63):
        hashes = fingerprints.FACTORS[f] * short + fingerprints.SHIFTS[f]
        assert sorted(hashes[found[:, f]]) == sorted(hashes)[:2] or length <= 8


def test_likeness_falls_with_edits_and_sees_order(spark):
    rng = np.random.default_rng(0)
    text = "".join(chr(c) for c in rng.integers(97, 123, 4000))
    other = "".join(chr(c) for c in rng.integers(97, 123, 4000))
    versions = [text, text[:3800] + other[:200], text[:2000] + other[:2000], other]
    moved = "".join(text[i:i + 500] for i in range(3500, -1, -500))  # the same parts in reverse order
    rows = [(i, fingerprints.order_minhash(text), fingerprints.order_minhash(v)) for i, v in enumerate([*versions, moved])]
    frame = spark.createDataFrame(rows, "i int, a string, b string")
    near = [r[0] for r in frame.orderBy("i").select(fingerprints.likeness(frame["a"], frame["b"])).collect()]
    assert near[0] == 1 and near[0] > near[1] > 0.6 > near[2] > near[3] and near[3] < 0.05
    assert near[4] < 0.8


@pytest.mark.parametrize("length", [1030, 2054, 8198])
def test_one_more_character_keeps_the_likeness(length):
    text = "".join(chr(c) for c in np.random.default_rng(length).integers(97, 123, length))
    a, b = fingerprints.order_minhash(text), fingerprints.order_minhash(text + "x")
    assert sum(a[j:j + 4] == b[j:j + 4] for j in range(0, 256, 4)) > 58


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_edited_texts_use_the_next_document(spark, partitions):
    rng = np.random.default_rng(2)
    docs = {int(i): "".join(rng.choice(list("abc é東\U0001f600\n"), int(rng.integers(0, 90)))) for i in rng.choice(10_000, 70, False)}
    docs[5001], docs[5002], docs[20_000] = None, "", "long " * 5000
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs.items()], "doc_id long, text string, place int, next string")
    got = {r["doc_id"]: r for r in fingerprints.compare_with_edits(frame).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    order = sorted(docs, reverse=True)
    assert sorted(got) == order[::-1]
    for i, after in zip(order, order[1:] + order[:1]):
        text, following = docs[i] or "", docs[after] or ""
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        r = got[i]
        assert r["n_chars"] == len(text) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert r["fingerprint"] == fingerprints.order_minhash(text) and r["edited_fingerprint"] == fingerprints.order_minhash(edited)
        same = [r["fingerprint"][j:j + 4] == got[after]["fingerprint"][j:j + 4] for j in range(0, 256, 4)]
        assert r["near_next"] == pytest.approx(sum(same) / 64)


def test_empty_single_and_repeated_rows(spark):
    kind = "doc_id long, text string"
    assert fingerprints.compare_with_edits(spark.createDataFrame([], kind)).collect() == []
    assert fingerprints.compare_with_edits(spark.createDataFrame([(4, "abcd")], kind)).first()["near_edited"] < 1
    rows = [(1, "same text"), (1, "same text"), (None, "same text"), (2, None)]
    assert len(fingerprints.compare_with_edits(spark.createDataFrame(rows, kind)).collect()) == 4
