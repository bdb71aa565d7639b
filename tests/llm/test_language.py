import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablehop.llm import language


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(1)
    network = language.ByteNetwork(["a", "b", "c"])
    network.start(rng)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    windows, labels = rng.integers(0, 256, (5, language.WINDOW)).astype(np.uint8), np.array([0, 1, 2, 1, 0])

    def loss():
        return -network.predict(windows)[np.arange(5), labels].mean()

    found = network.gradients(windows, labels)
    for name, weights in network.weights.items():
        places = np.argwhere(np.abs(found[name]) > 1e-4)
        for place in map(tuple, places[rng.permutation(len(places))[:6]]):
            kept = weights[place]
            weights[place] = kept + 1e-5
            up = loss()
            weights[place] = kept - 1e-5
            slope = (up - loss()) / 2e-5
            weights[place] = kept
            assert slope == pytest.approx(found[name][place], rel=1e-3, abs=1e-6)


def test_held_out_accuracy(spark, sf01):
    rows = language.identified_documents(spark, sf01)
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "lang")
    held = rows.join(docs, "doc_id").where("held_out").collect()
    assert len(held) > 100 and np.mean([r["lang"] == r["lang_pred"] for r in held]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in held)


def test_odd_rows_get_a_defined_result(spark):
    german, english = "der die und nicht schön über ", "the and with this there "
    rows = [(i, (german if i % 2 else english) * (i % 9 + 1), "de" if i % 2 else "en", 0.5) for i in range(60)]
    rows += [(100, None, "de", 1.0), (101, "", "en", 1.0), (102, "123 !? \U0001f600", None, 1.0), (103, german * 3000, None, 1.0),
             (None, english, None, 1.0), (7, german, "de", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double").withColumns({"found": F.lit(1), "lang_pred": F.lit("xx")})
    found = language.identify(docs, F.col("doc_id") % 5 == 0)
    got = [(r["doc_id"], r["lang_pred"]) for r in found.collect()]
    assert len(got) == len(rows)
    assert {i: p for i, p in got if i is None or i > 99} == {100: "und", 101: "und", 102: "und", 103: "de", None: "en"}
    kept = language.drop_unidentified(docs, F.col("doc_id") % 5 == 0)
    assert kept.columns == docs.columns and {(r["lang_pred"], r["found"]) for r in kept.collect()} == {("xx", 1)}
    assert kept.count() == len(rows) - 3 and kept.where("lang is null").count() == 0


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language.identify(docs, F.lit(False)).first()["lang_pred"] == "und"
    assert language.identify(docs.limit(0), F.lit(False)).collect() == []


def test_unlabelled_texts_stay(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language.drop_unidentified(docs, F.lit(False)).collect()] == [(1, "text", None)]
