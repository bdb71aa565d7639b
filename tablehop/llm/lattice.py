"""Text scoring with a subword unigram model summed over every segmentation.

The pieces come from an existing SentencePiece vocabulary. Their scores are estimated
from the corpus: how often the vocabulary's own segmentation uses each piece in the
training documents. The probability of a word is the sum over all ways to build it from
pieces, computed by a forward recursion in log space; a document's is the product over
its words and one end mark. A plain word-unigram score is reported beside it.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehop.session import checkpointed, written

WORD_START = "▁"
SMOOTHING = 0.1
LN10 = math.log(10)


def forward_log10(word: bytes, scores: dict[str, float | None], byte_scores: list[float]) -> float:
    """log10 of the summed probability of all segmentations of one word.

    ``scores`` maps each piece to its natural-log probability and each other beginning of
    a piece to None. A character that is no piece is spelled by its bytes.
    """
    text = WORD_START + word.decode("utf-8", "surrogateescape")
    reached: list[list[float]] = [[] for _ in range(len(text) + 1)]
    reached[0].append(0.0)
    total = 0.0
    for start, paths in enumerate(reached):
        if len(paths) > 1:
            most = max(paths)
            total = most + math.log(sum([math.exp(p - most) for p in paths]))
        else:
            total = paths[0]
        if start == len(text):
            break
        if scores.get(text[start]) is None:
            spelled = text[start].encode("utf-8", "surrogateescape")
            reached[start + 1].append(total + sum(byte_scores[b] for b in spelled))
        for end in range(start + 1, len(text) + 1):
            score = scores.get(text[start:end], 0.0)
            if score == 0.0:  # no piece begins like this; real scores are below zero
                break
            if score is not None:
                reached[end].append(total + score)
    return total / LN10


class PieceModel:
    """Piece scores of an existing vocabulary, estimated from piece counts."""

    def __init__(self, model: bytes, counts: dict[int, int], ends: int) -> None:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = pieces.get_piece_size()
        total = math.log(sum(counts.values()) + ends + SMOOTHING * (size + 1))
        self.end = (math.log(ends + SMOOTHING) - total) / LN10
        self.scores: dict[str, float | None] = {}
        self.byte_scores = [0.0] * 256
        for i in range(size):
            score, piece = math.log(counts.get(i, 0) + SMOOTHING) - total, pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.byte_scores[int(piece[3:5], 16)] = score
            elif not (pieces.is_control(i) or pieces.is_unknown(i)):
                self.scores[piece] = score
        for piece in list(self.scores):
            for end in range(1, len(piece)):
                self.scores.setdefault(piece[:end], None)

    def log10(self, word: bytes) -> float:
        return forward_log10(word, self.scores, self.byte_scores)


def _count_words(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each task's words with their count in training texts; held-out texts add zero."""

    def out(counts: dict[bytes, int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text, held_out in zip(batch.column(0), batch.column(1).to_pylist()):
                words = (text.as_py() or b"").lower().split()
                if held_out:
                    for word in words:
                        counts.setdefault(word, 0)
                else:
                    counts.update(words)
                if len(counts) > most:
                    yield out(counts)
                    counts = Counter()
        if counts:
            yield out(counts)

    return run


def _count_pieces(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        totals = np.zeros(pieces.get_piece_size(), np.int64)
        for batch in batches:
            words = [w.decode("utf-8", "replace") for w in batch.column(0).to_pylist()]
            ids = pieces.encode(words, num_threads=1)
            n = np.repeat(batch.column(1).to_numpy(), [len(i) for i in ids])
            np.add.at(totals, np.array([i for word in ids for i in word], np.int64), n)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["piece", "n"])

    return run


def _frequent(counts: DataFrame, most: int) -> tuple[DataFrame, int, int]:
    """The most frequent training words, at most ``most`` of them; all tokens; and distinct training words."""
    grade = F.floor(F.log2("n") * 16)
    grades = (counts.where("n > 0").groupBy(grade.alias("grade"))
              .agg(F.count("*").alias("words"), F.sum("n").alias("tokens")).orderBy(F.desc("grade")).collect())
    taken, lowest = 0, None
    for g in grades:
        taken += g["words"]
        if taken > most:
            break
        lowest = g["grade"]
    head = counts.where("n > 0").where(grade >= lowest) if lowest is not None else counts.where(F.lit(False))
    return head, sum(g["tokens"] for g in grades), sum(g["words"] for g in grades)


def score_texts(docs: DataFrame, held_out: Column, model: bytes, table_words: int = 200_000) -> DataFrame:
    """Score every text of ``docs`` with a model learned from the rows where ``held_out`` is false.

    Texts are lower-cased (A-Z) and cut at ASCII white space; a null text has no words, only
    the end mark. Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``, one row per row of ``docs``. Both scores are log10 probabilities.

    ``model`` is the content of a SentencePiece model file. The ``table_words`` most
    frequent words are sent to every task as a table; the others are looked up with a
    join, so the vocabulary may grow without bound.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col("text").cast("binary").alias("text"))
    counts = written(texts.select("text", "held_out").mapInArrow(_count_words(500_000), "word binary, n long")
                     .groupBy("word").agg(F.sum("n").alias("n")))
    ends = texts.where("not held_out").count()
    head, tokens, distinct = _frequent(counts, table_words)
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    found = counts.where("n > 0").mapInArrow(_count_pieces(model), "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    pieces = spark.sparkContext.broadcast((model, {r["piece"]: r["n"] for r in found.collect()}, ends))
    below = math.log10(tokens + SMOOTHING * (distinct + 1))

    @F.arrow_udf("double")
    def lattice(words: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = PieceModel(*pieces.value)
        for batch in words:
            yield pa.array([known.log10(w) for w in batch.to_pylist()], pa.float64())

    def weighed(words: DataFrame) -> DataFrame:
        return words.select("word", (F.log10(F.col("n") + SMOOTHING) - below).alias("base"), lattice("word").alias("score"),
                            (F.col("n") > 0).cast("long").alias("known"))

    frequent = weighed(head).toArrow()
    table = spark.sparkContext.broadcast([frequent.column(i).to_pylist() for i in range(3)])
    end_base, end_score = math.log10(ends + SMOOTHING) - below, PieceModel(*pieces.value).end

    @F.arrow_udf("struct<n_tokens:bigint,n_known:bigint,base:double,score:double,rare:binary>")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, base, marginal = table.value
        place = {w: i for i, w in enumerate(words)}
        base, marginal = np.array(base + [0.0]), np.array(marginal + [0.0])
        other = len(words)
        for batch in texts:
            rows = []
            for text in batch:
                tokens = (text.as_py() or b"").lower().split()
                at = np.fromiter((place.get(t, other) for t in tokens), np.int64, len(tokens))
                missing = np.flatnonzero(at == other).tolist()
                rows.append((len(tokens) + 1, len(tokens) - len(missing) + (ends > 0), float(base[at].sum()) + end_base,
                             float(marginal[at].sum()) + end_score, b" ".join([tokens[i] for i in missing])))
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary()]
            yield pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                             ["n_tokens", "n_known", "base", "score", "rare"])

    scored = checkpointed(texts.select("doc_id", "held_out", score("text").alias("s"))
                          .select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "s.*"))
    rare = scored.where("length(rare) > 0").select("row", F.explode(F.split(F.col("rare").cast("string"), " ")).alias("word"))
    added = (rare.select("row", F.col("word").cast("binary").alias("word")).join(weighed(counts), "word")
             .groupBy("row").agg(*[F.sum(c).alias(f"rare_{c}") for c in ("known", "base", "score")]))
    plus = {c: F.coalesce(f"rare_{c}", F.lit(0)) for c in ("known", "base", "score")}
    return scored.join(added, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + plus["known"]).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + plus["base"]).alias("base_score"),
        (F.col("score") + plus["score"]).alias("score"))


def one_in(n: int, doc_id: Column) -> Column:
    """True for about one document in ``n``, chosen by the CRC-32 of its id's text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n == 0


def scored_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every text of the ``documents`` table scored by a model learned from nine tenths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return score_texts(docs, one_in(10, F.col("doc_id")), file.read())
