"""A training corpus from raw documents: identified, deduplicated, decontaminated and packed.

Each stage takes (spark, docs, tables_dir) and returns the documents that stay, with the
columns they came with; the last returns the packed token pieces. The result of a stage
is written as Parquet before the next one reads it. Null and empty texts hold no language, so the
first stage drops them. An empty table gives an empty result; of repeated rows one stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablehop.llm import decontamination, language, packing, repeats, simhash
from tablehop.plans.migrate import delete_path
from tablehop.session import checkpoint_root


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be found; learned from the documents that have one."""
    return language.drop_unidentified(docs, F.lit(False))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints differ in at most three bits."""
    return simhash.keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds."""
    return repeats.remove_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences of at most 2,048 tokens."""
    return packing.pack_documents(docs, packing.read_ranks())


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table, each written to the shared checkpoint folder.

    Once a stage is written, the result of the one before it is removed; the packed pieces stay.
    """
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    before = None
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if before:
            delete_path(spark, f"{folder}/{before}")
        before = name
    return docs
