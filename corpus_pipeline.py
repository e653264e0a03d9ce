"""Preparation of the documents of a data directory for training, stage by stage.

Each stage works on all that the one before kept, which is stored in the shared
folder between stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleet_delay.llm import fertility, order_minhash, piece_encoding, secret_scan, suffix_search
from fleet_delay.session import run_folder


def keep_sound(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return fertility.keep_sound_documents(docs, fertility.read_vocabularies(os.environ["TOKENIZER_DIR"]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return order_minhash.keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return suffix_search.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secret_scan.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining texts."""
    return piece_encoding.encode_documents(docs, piece_encoding.read_model(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("quality rules", keep_sound),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("secret redaction", redact),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
