"""The corpus operators applied to the tables of a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_delay.llm import (
    fertility,
    hash_tree,
    impact_treap,
    language_id,
    license_scan,
    nearest_vectors,
    order_minhash,
    piece_encoding,
    secret_scan,
    suffix_search,
    toxicity,
)

SHARDS = 24


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _fold(of: int) -> Column:
    """The fold of a document, by a checksum of its id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(of))


def encode_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    model = piece_encoding.read_model(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return piece_encoding.encode_documents(_read(spark, data_dir, "documents"), model)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return license_scan.license_report(_read(spark, data_dir, "documents"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and random-looking strings of every document."""
    return secret_scan.secret_report(_read(spark, data_dir, "documents"))


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; every fifth one, by a checksum, is held out of the training."""
    documents = _read(spark, data_dir, "documents")
    learned = _fold(5) != 0
    model = toxicity.train_toxicity_model(documents.where(learned), _read(spark, data_dir, "labels").where(learned))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie inside passages of the benchmark."""
    return suffix_search.contamination_report(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; every fourth one, by a checksum, is held out of the training."""
    documents = _read(spark, data_dir, "documents")
    net, languages = language_id.train_language_model(documents.where(_fold(4) != 2))
    found = language_id.predict_languages(documents, net, languages)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def place_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard once there is one shard more."""
    return hash_tree.assign_shards(
        _read(spark, data_dir, "documents"), hash_tree.regular_tree(SHARDS), hash_tree.regular_tree(SHARDS + 1)
    )


def judge_quality(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    vocabularies = fertility.read_vocabularies(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return fertility.quality_report(_read(spark, data_dir, "documents"), vocabularies)


def group_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return order_minhash.group_near_duplicates(_read(spark, data_dir, "documents"))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by shared terms."""
    index = impact_treap.build_index(_read(spark, data_dir, "documents"))
    return impact_treap.search_index(index, _read(spark, data_dir, "benchmark"))


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = _read(spark, data_dir, "embeddings")
    return nearest_vectors.nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors)
