"""SentencePiece encoding and decoding of whole texts, giant ones in parallel chunks."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_delay.llm.piece_lexicon import border_states, lexicon
from fleet_delay.session import run_folder

CHUNK_CHARS = 1 << 15
_ENCODED = "doc_id bigint, n_chars bigint, n_tokens bigint, token_ids array<int>, decodes boolean"
_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("n_tokens", pa.int64()),
        ("token_ids", pa.list_(pa.int32())),
        ("decodes", pa.bool_()),
    ]
)


def read_model(folder: str) -> bytes:
    """The vocabulary's model file from a folder that the driver can open."""
    return Path(folder, "piece_bpe_32k.model").read_bytes()


def _encode_short(model: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lexicon(model)
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                texts = part.column("text").to_pylist()
                ids = [pieces.encode(" " + text) if text else [] for text in texts]
                same = [
                    pieces.decode(found) == (b" " + text.encode() if text else b"")
                    for found, text in zip(ids, texts, strict=True)
                ]
                columns = [
                    part.column("doc_id"),
                    pa.array([len(text) for text in texts], pa.int64()),
                    pa.array([len(found) for found in ids], pa.int64()),
                    pa.array(ids, pa.list_(pa.int32())),
                    pa.array(same, pa.bool_()),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=_ARROW)

    return encode


def _transfer_matrices(model: bytes):
    def transfer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = lexicon(model)
        for frame in frames:
            matrices = [
                pieces.transfer(text, length).tobytes()
                for text, length in zip(frame["text"], frame["length"], strict=True)
            ]
            yield pd.DataFrame({"text_key": frame["text_key"], "chunk": frame["chunk"], "matrix": matrices})

    return transfer


def _states_of_text(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values("chunk")
    row = np.stack([np.frombuffer(m) for m in frame["matrix"]])
    size = int(round((row.shape[1] / 2) ** 0.5))
    states = border_states(row.reshape(-1, 2, size, size))
    return pd.DataFrame(
        {"text_key": frame["text_key"], "chunk": frame["chunk"], "entry": states[:-1], "reach": states[1:]}
    )


def _backtrace_chunks(model: bytes):
    def backtrace(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = lexicon(model)
        for frame in frames:
            ids, same = [], []
            for row in frame.itertuples():
                found = pieces.backtrace(row.text, row.length, row.entry, row.reach)
                ids.append(found)
                same.append(pieces.decode(found) == row.text[row.entry : row.length + row.reach].encode())
            yield frame[["text_key", "doc_id", "chunk", "n_chars"]].assign(token_ids=ids, decodes=same)

    return backtrace


def encode_documents(documents: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Token ids of every text, one row per row of ``documents``.

    Takes ``doc_id`` and ``text``; returns them as doc_id, n_chars, n_tokens,
    token_ids and decodes (whether the ids give the text back).  Null and empty
    texts have no tokens; repeated rows each keep a row; other columns are
    ignored.  A leading space is encoded with each text, as is usual for these
    vocabularies.

    Texts beyond ``chunk_chars`` are cut into chunks that any task can take:
    a first pass gives each chunk's max-plus transfer matrix, the matrices of a
    text are combined into the states at all chunk borders, and a second pass
    traces each chunk back on its own.  The ids are the same as for the text in one piece.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    short = rows.where(F.char_length("text") < chunk_chars).mapInArrow(_encode_short(model), _ENCODED)

    overlap = lexicon(model).longest - 1
    folder = run_folder(spark, "text_chunks")
    (
        rows.where(F.char_length("text") >= chunk_chars)
        .select(F.expr("uuid()").alias("text_key"), "doc_id", F.concat(F.lit(" "), "text").alias("text"))
        .withColumn("n_chars", F.char_length("text"))
        .withColumn("start", F.explode(F.expr(f"sequence(0, n_chars - 1, {chunk_chars})")))
        .select(
            "text_key",
            "doc_id",
            (F.col("start") / chunk_chars).cast("int").alias("chunk"),
            F.expr(f"substring(text, start + 1, {chunk_chars + overlap})").alias("text"),
            F.least(F.lit(chunk_chars), F.col("n_chars") - F.col("start")).cast("int").alias("length"),
            (F.col("n_chars") - 1).cast("bigint").alias("n_chars"),
        )
        .write.parquet(folder)
    )
    chunks = spark.read.parquet(folder)
    states = (
        chunks.select("text_key", "chunk", "text", "length")
        .mapInPandas(_transfer_matrices(model), "text_key string, chunk int, matrix binary")
        .groupBy("text_key")
        .applyInPandas(_states_of_text, "text_key string, chunk int, entry int, reach int")
    )
    long = (
        chunks.join(states, ["text_key", "chunk"])
        .mapInPandas(
            _backtrace_chunks(model),
            "text_key string, doc_id bigint, chunk int, n_chars bigint, token_ids array<int>, decodes boolean",
        )
        .groupBy("text_key")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_chars").alias("n_chars"),
            F.array_sort(F.collect_list(F.struct("chunk", "token_ids"))).alias("parts"),
            F.bool_and("decodes").alias("decodes"),
        )
        .select("doc_id", "n_chars", F.flatten("parts.token_ids").alias("token_ids"), "decodes")
        .select("doc_id", "n_chars", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids", "decodes")
    )
    return short.unionByName(long)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Texts of ``token_ids``, as doc_id and text; no ids give the empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lexicon(model)
        for batch in batches:
            ids = batch.column("token_ids").to_pylist()
            texts = [pieces.decode(found or ()).decode(errors="replace")[1:] for found in ids]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("bigint"), "token_ids").mapInArrow(decode, "doc_id bigint, text string")
