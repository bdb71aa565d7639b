"""Language identification with a small byte convolutional network, trained in NumPy.

The network reads fixed-length windows of bytes. Each byte becomes a short vector; filters
of several widths slide over them; the strongest response of each filter in the window goes
to a softmax over the languages. A text is cut into windows that cover all of it, and its
prediction is the average of theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehop.plans.naming import unused_name

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
VECTOR = 8
UNKNOWN = "und"


def windows_of(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The whole text in windows, the last one padded with zeros, and how many bytes of text each holds."""
    n = max(1, -(-len(text) // WINDOW))
    padded = np.zeros(n * WINDOW, np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    sizes = np.full(n, WINDOW)
    sizes[-1] = len(text) - (n - 1) * WINDOW
    return padded.reshape(n, WINDOW), sizes


@dataclass
class ByteNetwork:
    """Parameters of the network: byte vectors, filters (narrow ones padded with zeros), output weights."""

    languages: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def start(self, rng: np.random.Generator) -> None:
        widest, n = max(WIDTHS), FILTERS * len(WIDTHS)
        self.weights = {
            "vectors": rng.normal(0, 0.5, (256, VECTOR)), "filters": rng.normal(0, 0.3, (widest * VECTOR, n)) * self.mask(),
            "bias": np.zeros(n), "out": rng.normal(0, 0.1, (n, len(self.languages))), "out_bias": np.zeros(len(self.languages))}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    @staticmethod
    def mask() -> np.ndarray:
        rows = np.arange(max(WIDTHS) * VECTOR)[:, None]
        return rows < np.repeat(WIDTHS, FILTERS)[None, :] * VECTOR

    def strips(self, windows: np.ndarray) -> np.ndarray:
        """The byte vectors below the widest filter at every position: (window, position, width * vector)."""
        vectors = self.weights["vectors"][windows]
        strips = np.lib.stride_tricks.sliding_window_view(vectors.reshape(len(windows), -1), max(WIDTHS) * VECTOR, axis=1)
        return np.ascontiguousarray(strips[:, ::VECTOR])

    def responses(self, strips: np.ndarray) -> np.ndarray:
        return (strips.reshape(-1, strips.shape[2]) @ self.weights["filters"]).reshape(*strips.shape[:2], -1)

    def log_softmax(self, strongest: np.ndarray) -> np.ndarray:
        scores = np.maximum(strongest + self.weights["bias"], 0) @ self.weights["out"] + self.weights["out_bias"]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def predict(self, windows: np.ndarray, batch: int = 32) -> np.ndarray:
        """Log probabilities of the languages for each window."""
        parts = [self.log_softmax(self.responses(self.strips(windows[i:i + batch])).max(axis=1)) for i in range(0, len(windows), batch)]
        return np.concatenate(parts)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy; only the strongest position of each filter takes part."""
        w, strips = self.weights, self.strips(windows)
        responses = self.responses(strips)
        place = responses.argmax(axis=1)
        strongest = np.take_along_axis(responses, place[:, None], axis=1)[:, 0]
        active = np.maximum(strongest + w["bias"], 0)
        error = np.exp(self.log_softmax(strongest))
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = error @ w["out"].T * (active > 0)
        chosen = strips[np.arange(len(windows))[:, None], place]  # (window, filter, width * vector)
        to_vectors = np.zeros_like(w["vectors"])
        spread = (back[:, :, None] * w["filters"].T).reshape(*place.shape, max(WIDTHS), VECTOR)
        seen = windows[np.arange(len(windows))[:, None, None], place[:, :, None] + np.arange(max(WIDTHS))]
        np.add.at(to_vectors, seen.ravel(), spread.reshape(-1, VECTOR))
        return {"vectors": to_vectors, "filters": np.einsum("wf,wfk->kf", back, chosen) * self.mask(), "bias": back.sum(axis=0),
                "out": active.T @ error, "out_bias": error.sum(axis=0)}


def train(languages: list[str], windows: np.ndarray, labels: np.ndarray, steps: int = 900, batch: int = 64) -> ByteNetwork:
    """Fit the network with Adam on labelled windows, drawing the languages equally often."""
    rng = np.random.default_rng(0)
    network = ByteNetwork(languages)
    network.start(rng)
    rows = [np.flatnonzero(labels == i) for i in range(len(languages))]
    first = {k: np.zeros_like(v) for k, v in network.weights.items()}
    second = {k: np.zeros_like(v) for k, v in network.weights.items()}
    for step in range(1, steps + 1):
        drawn = rng.integers(0, len(languages), batch)
        drawn = np.array([rng.choice(rows[i]) for i in drawn])
        rate = 0.01 * min(1, 2 * (1 - (step - 1) / steps))
        for k, g in network.gradients(windows[drawn], labels[drawn]).items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            network.weights[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
    return network


def training_windows(docs: DataFrame, most_documents: int, per_document: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """A bounded sample of labelled windows: about equally many documents of each language, chosen by hash."""
    labelled = docs.where("text is not null and text != '' and lang is not null").select("lang", "text", F.xxhash64("doc_id").alias("lot"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return [], np.zeros((0, WINDOW), np.uint8), np.zeros(0, np.int64)
    each = max(1, most_documents // len(counts))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int(min(1, each / n) * 1_000_000) + 1)])

    @F.arrow_udf("binary")
    def sample(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            windows, _ = windows_of(text.as_py())
            found.append(windows[np.unique(np.linspace(0, len(windows) - 1, per_document).astype(int))].tobytes())
        return pa.array(found, pa.binary())

    rows = (labelled.where(F.pmod("lot", F.lit(1_000_000)) < F.element_at(share, F.col("lang")))
            .select("lot", "lang", sample(F.col("text").cast("binary")).alias("windows")).limit(2 * most_documents + len(counts)).collect())
    rows.sort(key=lambda r: (r["lot"], r["lang"], bytes(r["windows"])))
    languages = sorted({r["lang"] for r in rows})
    windows = [np.frombuffer(r["windows"], np.uint8).reshape(-1, WINDOW) for r in rows]
    labels = np.repeat([languages.index(r["lang"]) for r in rows], [len(w) for w in windows])
    return languages, np.concatenate(windows), labels


def with_language(docs: DataFrame, held_out: Column, name: str, most_documents: int = 4000, per_document: int = 4) -> DataFrame:
    """Add a column ``name`` with ``lang_pred`` and ``score`` (its probability) to every row of ``docs``, from ``text`` alone.

    The network learns from rows with a language in ``lang`` where ``held_out`` is false:
    a sample of about ``most_documents`` of them, ``per_document`` windows each. Every
    whole text is classified. A text that is null or has no letter gets ``und`` with score
    0, and so does every text if nothing could be learned.
    """
    languages, windows, labels = training_windows(docs.where(~F.coalesce(held_out, F.lit(True))), most_documents, per_document)
    if not languages:
        return docs.withColumn(name, F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score")))
    network = docs.sparkSession.sparkContext.broadcast(train(languages, windows, labels))

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def classify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = network.value
        for batch in texts:
            names, scores = [], []
            for text in batch:
                if not text.is_valid:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                windows, sizes = windows_of(text.as_py())
                mean = (model.predict(windows) * sizes[:, None]).sum(axis=0) / sizes.sum()
                chance = np.exp(mean - mean.max())
                names.append(model.languages[int(chance.argmax())])
                scores.append(float(1 / chance.sum()))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    has_letter = F.col("text").rlike(r"\p{L}")
    return docs.withColumn(name, classify(F.when(has_letter, F.col("text").cast("binary"))))


def identify(docs: DataFrame, held_out: Column) -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score`` of ``with_language``, which replace any of these names."""
    name = unused_name("found", docs.columns)
    return with_language(docs, held_out, name).select(*[c for c in docs.columns if c not in ("lang_pred", "score")], f"{name}.*")


def drop_unidentified(docs: DataFrame, held_out: Column) -> DataFrame:
    """``docs`` without the rows in which no language was found; a missing ``lang`` takes the predicted one.

    If nothing could be learned, every text with a letter stays, and a missing ``lang`` stays missing.
    """
    name = unused_name("found", docs.columns)
    predicted = F.col(f"{name}.lang_pred")
    unjudged = (F.col(f"{name}.score") == 0) & F.col("text").rlike(r"\p{L}")  # a network's score is never 0
    found = with_language(docs, held_out, name).where((predicted != UNKNOWN) | unjudged)
    return found.withColumn("lang", F.coalesce("lang", F.nullif(predicted, F.lit(UNKNOWN)))).drop(name)


def identified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text in the ``documents`` table, learned from four fifths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    return identify(docs, held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
