"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelens.llm import mixing, near_dedup, quality, secrets, tier_packing
from drivelens.session import scratch_path
from drivelens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model, fitted on the labelled ones, rejects."""
    fitted = quality.fit_quality_model(quality.learnable(docs, read_table(spark, tables_dir, "labels")))
    return quality.keep_good(docs, fitted)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id."""
    return near_dedup.keep_one_of_each_group(docs)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets that look live by a mark; n_chars follows the text."""
    masked = secrets.redact_live_secrets(docs, repository=F.concat_ws("/", "source", "lang"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source comes near its target; a copy is a row."""
    return mixing.apply_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, packed into full training sequences."""
    return tier_packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("secret scan", mask_live_secrets),
    ("source mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored in the shared scratch folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
