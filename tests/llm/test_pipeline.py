import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tablehop.llm import packing


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    # made-up documents: clean ones, copies, a repeated passage, a benchmark leak and one without letters
    rng = np.random.default_rng(7)
    vocabulary = ["der", "die", "und", "nicht", "schon"] + [f"wort{i}" for i in range(400)]

    def prose(n):
        return " ".join(str(w) for w in rng.choice(vocabulary, n))

    clean = {i: prose(120) for i in range(30)}
    passage, question = prose(60), prose(15)
    docs = clean | {100: clean[3], 101: clean[4] + " ende", 102: passage, 103: prose(80) + " " + passage, 104: f"{prose(50)} {question} {prose(50)}", 105: "123 456", 106: None}
    rows = [(i, t, "de", "s", len(t or ""), 1) for i, t in docs.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score int")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    now, left = frame, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, now, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        now = spark.read.parquet(f"{tmp_path}/{name}")
        assert now.columns == frame.columns
        left[name] = {r["doc_id"]: r["text"] for r in now.collect()}
    assert set(docs) - set(left["language_id"]) == {105, 106}
    assert {100, 101} & set(left["near_duplicates"]) <= {101} and set(clean) <= set(left["near_duplicates"])
    assert left["repeated_passages"][103] == " ".join(docs[103].split()[:80])
    assert 104 not in left["decontamination"] and {i: left["decontamination"][i] for i in clean} == clean
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = packing.TokenEncoder(packing.read_ranks())
    tokens = sum(len(ids.encode(t)) // 4 + 1 for t in left["decontamination"].values())
    assert packed.agg(F.sum("length")).first()[0] == tokens


def test_empty_and_repeated_tables_leave_only_the_packed_pieces(spark, tmp_path, monkeypatch):
    # made-up documents: each row three times, also one without an id
    monkeypatch.setattr(corpus_pipeline, "checkpoint_root", lambda _: str(tmp_path / "shared"))
    schema = "doc_id long, text string, lang string"
    texts = [(1, "der hund und die katze schlafen heute lange"), (2, "wir fahren morgen mit dem zug nach hause"), (None, "ein text ohne nummer bleibt auch nur einmal")]
    for name, rows, kept in (("none", [], 0), ("thrice", [(i, t, "de") for i, t in texts] * 3, 3)):
        spark.createDataFrame([(1, "what is the answer")], "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assert corpus_pipeline.run(spark, f"{tmp_path}/{name}").count() == kept
    assert [[p.name for p in run.iterdir() if not p.name.startswith(".")] for run in (tmp_path / "shared").iterdir()] == [["packing"]] * 2
