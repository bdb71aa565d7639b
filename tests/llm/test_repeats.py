import hashlib
import re
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablehop.llm import repeats


def plain_removal(docs, window):
    """By definition: compare every window with the windows of all smaller documents."""
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    holder = {}
    for i, w in words:
        for a in range(len(w) - window + 1):
            key = tuple(w[a:a + window])
            holder[key] = min(i, holder.get(key, i))
    out = []
    for i, w in words:
        gone = {a + j for a in range(len(w) - window + 1) if holder[tuple(w[a:a + window])] < i for j in range(window)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def made_up_docs():
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(50)] + ["é", "Ü.", "…"]

    def prose(n):
        return [str(w) for w in rng.choice(vocabulary, n)]

    passage, long_passage = prose(55), prose(200)
    docs = []
    for i in range(60):
        text = prose(int(rng.integers(0, 120)))
        if i % 3 == 0:
            text = text + passage + prose(30)
        if i % 7 == 0:
            text = long_passage[int(rng.integers(0, 60)):] + text
        docs.append((int(rng.integers(0, 10_000)) * 100 + i, "\n".join(text)))
    docs += [(docs[4][0] + 7, docs[4][1]), (5, None), (6, ""), (8, "a " * 400), (9, "a " * 300), (3, " ".join(passage[:50])),
             (10_000_000, " ".join(passage[:49]))]
    return docs


@pytest.mark.parametrize(("window", "most"), [(50, 50_000), (50, 3), (12, 5), (5, 50_000)])
def test_same_words_go_as_by_definition(spark, window, most):
    docs = made_up_docs()
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, first int, phrase string")
    got = sorted(tuple(r) for r in repeats.repeated_passages(frame, window, most).collect())
    want = plain_removal(docs, window)
    assert got == want and sum(r[2] for r in want) > 500


def test_cut_texts_replace_the_old_ones_and_nothing_else_changes(spark):
    docs = made_up_docs()
    frame = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(docs)], "doc_id long, text string, rank int").withColumn("kept_text", F.lit(""))
    got = {r["doc_id"]: r for r in repeats.remove_repeats(frame).collect()}
    want = {i: (n, m, sha) for i, n, m, sha in plain_removal(docs, 50)}
    for n, (i, text) in enumerate(docs):
        if want[i][1] == 0:
            assert got[i]["text"] == text and got[i]["rank"] == n
        elif want[i][1] < want[i][0]:
            assert hashlib.sha256(got[i]["text"].encode()).hexdigest() == want[i][2]
        else:
            assert i not in got


def test_repeated_rows_and_missing_ids(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, passage), (1, passage), (1, "other"), (2, passage + " end"), (None, passage)]
    got = repeats.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 99, r["n_words"], r["n_removed"]) for r in got) == [
        (1, 1, 0), (1, 60, 0), (1, 60, 0), (2, 61, 60), (99, 60, 60)]


def test_empty_table(spark):
    assert repeats.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_very_long_text(spark):
    long = " ".join(f"q{i % 70_001}" for i in range(300_000))
    docs = [(1, "x " + " ".join(f"q{i}" for i in range(100, 160))), (2, long), (3, long + " end")]
    got = repeats.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in got) == plain_removal(docs, 50)


def test_a_large_group_of_passages_stays_small():
    # 25,000 made-up passages of 113 words around one phrase: as many words as one group may have
    code = """
import resource, numpy as np
from tablehop.llm.repeats import first_holders
rng = np.random.default_rng(1)
shared = [b"word%d" % i for i in range(113)]
passages = []
for i in range(25_000):
    words = list(shared)
    words[int(rng.integers(113))] = b"other%d" % i
    passages.append(b" ".join(words))
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
found = first_holders(passages, list(range(25_000)), 50)
assert len(found) == 25_000 and all(len(f) == 64 for f in found)
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)
"""
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True)
    assert int(done.stdout) < 500, f"{done.stdout} MB"
