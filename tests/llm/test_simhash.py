import re

import numpy as np
import pytest
import xxhash

from tablehop.llm import simhash
from tablehop.llm.components import connected_components


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints):
    name = dict(enumerate(ids))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3 and name[j] > name[i]:
                    name[j], changed = name[i], True
    return [name[i] for i in range(len(ids))]


def made_up_texts():
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for i in range(60):
        base = [str(w) for w in rng.choice(words, 220)]
        texts.append(" ".join(base))
        for n in range(int(rng.integers(0, 4))):  # copies with one word changed each
            copy = list(base)
            copy[int(rng.integers(220))] = f"new{n}"
            texts.append("\t".join(copy).upper())
    return texts + ["", None, " \n\t", "one", "One", "two words", "Ünï cödé Ä", "x " * 5000, texts[0], texts[0]]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    texts = made_up_texts()
    ids = [7 * i + 3 for i in range(len(texts))]
    prints = [plain_simhash(t) for t in texts]
    want = dict(zip(ids, zip((f"{p:016x}" for p in prints), plain_components(ids, prints))))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], "doc_id long, text string, component string, print int")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == want
    assert len({c for _, c in want.values()}) < len(texts) - 20
    kept = [r["doc_id"] for r in simhash.keep_one_per_group(docs.unionByName(docs)).collect()]
    assert sorted(kept) == sorted({c for _, c in want.values()})


@pytest.mark.parametrize("most", [200_000, 90, 7])
def test_links_connect_all_near_fingerprints_at_any_block_size(spark, most):
    rng = np.random.default_rng(1)
    centre = int(rng.integers(1 << 62))
    prints = {centre ^ sum({1 << int(b) for b in rng.integers(0, 63, rng.integers(0, 7))}) for _ in range(400)}
    prints = sorted(prints)
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    links = [(r["a"], r["b"]) for r in simhash.near_links(frame, most).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)

    def roots(pairs):
        root = {p: p for p in prints}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
        return {p: find(p) for p in prints}

    assert roots(links) == roots((a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 3)


def test_every_half_within_one_bit_shares_an_anchor():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 1 << 32, 200).astype(np.uint64)
    rows, anchors = simhash.anchors_of(values)
    own = [set(anchors[rows == i].tolist()) for i in range(200)]
    for i, v in enumerate(values.tolist()):
        assert all((a ^ v).bit_count() <= 2 for a in own[i])
        for bit in range(32):
            other = simhash.anchors_of(np.array([v ^ 1 << bit], np.uint64))[1]
            assert own[i] & set(other.tolist())


def test_components_of_a_chain_a_star_and_repeats(spark):
    chain = [(i, i + 1) for i in range(40, 90)]
    star = [(500, i) for i in range(501, 560)]
    links = spark.createDataFrame(chain + star + star[:9] + [(7, 7), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 40 for i in range(40, 91)} | {i: 500 for i in range(500, 560)}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_different_texts_with_one_id_each_keep_their_group(spark):
    texts = [" ".join(f"{word}{i}" for i in range(60)) for word in ("red", "blue", "green")]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[1]), (3, texts[2])]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted([(1, texts[0]), (1, texts[1]), (3, texts[2])])
