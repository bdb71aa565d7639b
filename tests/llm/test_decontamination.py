import hashlib
import re

import numpy as np
import pytest

from tablehop.llm import decontamination


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_contamination(docs, items, window=10):
    patterns = []
    for item, text in items:
        w = words_of(text)
        size = min(window, len(w))
        patterns += [(item, w[i:i + size]) for i in range(len(w) - size + 1) if w]
    for doc, text in docs:
        w, hit, found = words_of(text), set(), set()
        for item, p in patterns:
            for i in range(len(w) - len(p) + 1):
                if w[i:i + len(p)] == p:
                    hit |= set(range(i, i + len(p)))
                    found.add(str(item))
        sha = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        yield doc, len(w), len(hit), len(found), sha, bool(hit)


def made_up_tables():
    rng = np.random.default_rng(6)
    vocabulary = [f"w{i}" for i in range(150)] + ["É", "naïve", "a1"]

    def prose(n):
        return " ".join(str(w) for w in rng.choice(vocabulary, n))

    items = [(i, prose(int(rng.integers(1, 40)) if i % 4 else 14)) for i in range(30)] + [(100, None), (101, "?!"), (7, "Two words"), (102, "Two words")]
    docs = [(i, prose(int(rng.integers(0, 60)))) for i in range(40)]
    for i in range(12):
        text = items[i * 2][1].upper().replace(" ", ", ")
        docs.append((100 + i, f"{prose(9)}. \"{text}\" {prose(5)}"))
    return docs + [(200, None), (201, ""), (202, "TWO--words two words"), (203, docs[41][1]), (203, docs[41][1])], items


@pytest.mark.parametrize("block_bytes", [16_000_000, 900])
def test_hits_equal_a_search_for_every_window(spark, block_bytes, monkeypatch):
    docs, items = made_up_tables()
    found = decontamination.find_benchmark_passages
    monkeypatch.setattr(decontamination, "find_benchmark_passages", lambda d, b, w: found(d, b, w, block_bytes))
    d = spark.createDataFrame([(*r, "x", 1) for r in docs], "doc_id long, text string, items string, n_words int")
    b = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(tuple(r) for r in decontamination.contamination(d, b).collect())
    assert got == sorted(plain_contamination(docs, items)) and sum(r[5] for r in got) > 12
    clean = decontamination.drop_contaminated(d, b)
    assert clean.columns == d.columns
    assert sorted(r["doc_id"] for r in clean.collect()) == sorted(r[0] for r in got if not r[5])


def test_offsets_lead_to_the_original_words(spark):
    docs = spark.createDataFrame([(1, "Étude: (Two,\tWORDS)!")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "two words")], "item_id long, text string")
    row = decontamination.find_benchmark_passages(docs, items).first()
    assert [row["doc"]["text"][h["start"]:h["end"]] for h in row["hits"]] == ["Two", "WORDS"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(docs, none).first()["contaminated"] is False
    assert decontamination.contamination(docs.limit(0), none).collect() == []
