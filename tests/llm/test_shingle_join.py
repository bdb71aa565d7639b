import re

import numpy as np
import pytest

from tablehop.llm import shingle_join


def plain_groups(docs, size, percent):
    """By definition: compare the shingle sets of all pairs."""
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    name = [i for i, _ in docs]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if name[j] > name[i] and a and b and 100 * len(a & b) >= percent * len(a | b):
                    name[j], changed = name[i], True
    return sorted((i, len(s), n) for (i, _), s, n in zip(docs, sets, name))


def made_up_docs():
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(400)]
    passage = [str(w) for w in rng.choice(words, 40)]
    texts = []
    for family in range(25):
        base = [str(w) for w in rng.choice(words, int(rng.integers(5, 160)))] + passage * (family % 2)
        for _ in range(int(rng.integers(1, 9))):  # copies with up to five words changed
            copy = list(base)
            for at in rng.integers(0, len(base), int(rng.integers(0, 6))):
                copy[at] = f"new{rng.integers(9)}"
            texts.append(" ".join(copy))
    texts += ["", None, " \n", "one", "One", "two words", "TWO\twords", "two words more", "É ü", "é ü", "x " * 3000, "x x x x",
              texts[3], texts[3].upper(), texts[3] + "\n"]
    return [(11 * i + 2, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("size", "percent", "most"), [(4, 85, 20_000), (4, 85, 4), (5, 80, 20_000), (1, 60, 9), (3, 100, 20_000)])
def test_groups_equal_a_comparison_of_all_pairs(spark, size, percent, most):
    docs = made_up_docs()
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, node int, key string")
    got = sorted(map(tuple, shingle_join.similar_documents(frame, size, percent, most).collect()))
    want = plain_groups(docs, size, percent)
    assert got == want
    assert 20 < len({g for _, _, g in want}) < len(docs)


def test_a_large_family_of_near_copies_stays_whole(spark):
    rng = np.random.default_rng(8)
    base = [f"b{i}" for i in range(90)]
    docs = []
    for i in range(300):
        copy = list(base)
        for at in rng.integers(0, 90, 2):
            copy[at] = f"n{rng.integers(4)}"
        docs.append((i, " ".join(copy)))
    got = sorted(map(tuple, shingle_join.similar_documents(spark.createDataFrame(docs, "doc_id long, text string"), 4, 85).collect()))
    assert got == plain_groups(docs, 4, 85)


def test_missing_ids_and_repeated_rows(spark):
    text = " ".join(f"p{i}" for i in range(50))
    rows = [(None, text), (7, text), (7, text), (None, "alone here"), (3, None), (3, text + " end")]
    got = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (None, 46, 3), (7, 46, 3), (7, 46, 3), (3, 47, 3), (None, 1, None), (3, 0, 3)]))


def test_empty_table(spark):
    assert shingle_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_compared_texts_are_shuffled_once(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a b"), (3, "c d"), (4, "e")], "doc_id long, text string")
    sets = docs.where("doc_id in (1, 3)").selectExpr("doc_id as node", "xxhash64(text) as text_hash")
    before = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        for name, value in zip(before, ("-1", "false")):
            spark.conf.set(name, value)
        texts = shingle_join._texts_of(docs, sets)
        plan = texts._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2  # the texts and the list of sets
        assert sorted(r["node"] for r in texts.collect()) == [1, 3]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
