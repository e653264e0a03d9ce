"""Nearest neighbours by cosine, found through cross-polytope hashing.

A pseudo-rotation (three rounds of random signs and a fast Hadamard transform)
moves every vector; its hash is the signed axis that it then lies closest to.
Each of several tables has a rotation of its own, and a query looks into the
buckets of its closest axes in every table.  What lies there is ranked by the
exact cosine in double precision.

Vectors are hashed where they are stored and never shuffled: each task searches
its own share for a whole block of queries and hands on the best few, so neither
a bucket that many vectors share nor the size of the table matters to memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_delay.llm.linked_groups import written
from fleet_delay.session import run_folder

TABLES = 4
PROBES = 32
# Most queries, about, that travel to the tasks at once.
QUERY_BLOCK = 50_000

_HITS = "query_id bigint, vec_id bigint, score double"
# Matrix products round differently from sums over one row.
_ROUNDING = 1e-9
_PAIRS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class _Queries:
    """Queries of one length with the buckets they look into, table by table."""

    ids: np.ndarray
    vectors: np.ndarray
    signs: np.ndarray
    # For each table the queries in the order of their buckets, and each bucket's first.
    probing: list[tuple[np.ndarray, np.ndarray]]


def _vectors_by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors (as doubles, scaled by powers of two) of all usable rows, for each length of vector."""
    ids, lists = batch.column(0), batch.column(1)
    present = np.asarray(lists.is_valid()) & np.asarray(ids.is_valid())
    lengths = np.where(present, np.asarray(lists.value_lengths().fill_null(0)), 0)
    for length in np.unique(lengths[lengths > 0]):
        rows = pa.array(np.flatnonzero(lengths == length))
        values = lists.take(rows).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        vectors = values.reshape(-1, length)
        largest = np.abs(vectors).max(axis=1)
        usable = np.isfinite(largest) & (largest > 0)
        scale = -np.frexp(largest[usable])[1]
        yield np.asarray(ids.take(rows))[usable], np.ldexp(vectors[usable], scale[:, None])


def _rotated(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Vectors, filled up with zeros, after rounds of signs and Hadamard transforms (not scaled)."""
    count, width = len(vectors), signs.shape[1]
    moved = np.zeros((count, width))
    moved[:, : vectors.shape[1]] = vectors
    for flips in signs:
        moved *= flips
        half = 1
        while half < width:
            pairs = moved.reshape(count, -1, 2, half)
            moved = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            moved = moved.reshape(count, width)
            half *= 2
    return moved


def _closest_axes(rotated: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the ``count`` closest signed axes; the negative ones follow the positive ones."""
    heights = np.concatenate([rotated, -rotated], axis=1)
    if count == 1:
        return heights.argmax(axis=1)[:, None]
    return np.argsort(-heights, axis=1, kind="stable")[:, :count]


def _in_buckets(buckets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows in the order of their buckets, and the place of each bucket's first."""
    order = np.argsort(buckets, kind="stable")
    return order, np.searchsorted(buckets[order], np.arange(2 * width + 1))


def _prepared(ids: np.ndarray, vectors: np.ndarray, tables: int, probes: int | None, seed: int) -> _Queries:
    width = 1 << max(int(vectors.shape[1] - 1).bit_length(), 0)
    draw = np.random.default_rng(seed)
    if probes is None or probes >= 2 * width:
        tables, probes = 1, 2 * width
    signs = draw.choice([-1.0, 1.0], (tables, 3, width))
    probing = []
    for own in signs:
        axes = _closest_axes(_rotated(vectors, own), probes)
        order, firsts = _in_buckets(axes.ravel(), width)
        probing.append((order // probes, firsts))
    return _Queries(ids, vectors, signs, probing)


def _without_spare_copies(ids: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Rows without those equal vectors that can be in no list of ``count``, as enough smaller ids hold the same."""
    rows = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
    _, same = np.unique(rows, return_inverse=True)
    order = np.lexsort((ids, same))
    same, ids = same[order], ids[order]
    new_vector = np.concatenate([[True], same[1:] != same[:-1]])
    new_id = new_vector | np.concatenate([[True], ids[1:] != ids[:-1]])
    at = np.arange(len(ids))
    numbers = np.cumsum(new_id)
    earlier_ids = numbers - np.maximum.accumulate(np.where(new_vector, numbers, 0))
    earlier_rows = at - np.maximum.accumulate(np.where(new_id, at, 0))
    return np.sort(order[(earlier_ids <= count) & (earlier_rows < count)])


def _best(hits: np.ndarray, count: int) -> np.ndarray:
    """The best ``count`` hits of each query, smaller ids first among equal scores."""
    hits = hits[np.lexsort((hits["id"], -hits["score"], hits["query"]))]
    at = np.arange(len(hits))
    first = np.concatenate([[True], hits["query"][1:] != hits["query"][:-1]]) if len(hits) else np.zeros(0, bool)
    return hits[at - np.maximum.accumulate(np.where(first, at, 0)) < count]


_HIT = np.dtype([("query", np.int64), ("id", np.int64), ("score", np.float64)])


def _cosines(queries: np.ndarray, vectors: np.ndarray, at: np.ndarray, rows: np.ndarray) -> np.ndarray:
    scores = np.empty(len(at))
    for low in range(0, len(at), _PAIRS_AT_ONCE):
        a, b = queries[at[low : low + _PAIRS_AT_ONCE]], vectors[rows[low : low + _PAIRS_AT_ONCE]]
        norms = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
        scores[low : low + _PAIRS_AT_ONCE] = (a * b).sum(axis=1) / norms
    return scores


def _merge(queries: _Queries, best: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """The best hits so far joined with those among more vectors."""
    kept = _without_spare_copies(ids, vectors, count)
    ids, vectors = ids[kept], vectors[kept]
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    own_units = queries.vectors / np.linalg.norm(queries.vectors, axis=1)[:, None]
    width = queries.signs.shape[2]
    pairs = []
    for signs, (probing, firsts) in zip(queries.signs, queries.probing, strict=True):
        # A query with a full list takes only what is no worse than its last hit.
        full = np.bincount(best["query"], minlength=len(queries.ids)) == count
        least = np.full(len(queries.ids), np.inf)
        np.minimum.at(least, best["query"], best["score"])
        least = np.where(full, least, -np.inf)
        members, starts = _in_buckets(_closest_axes(_rotated(vectors, signs), 1).ravel(), width)
        for bucket in np.flatnonzero((starts[1:] > starts[:-1]) & (firsts[1:] > firsts[:-1])):
            rows = members[starts[bucket] : starts[bucket + 1]]
            # Queries go in parts, so that the table of products stays small.
            part = max((1 << 22) // len(rows), 1)
            for low in range(firsts[bucket], firsts[bucket + 1], part):
                at = probing[low : min(low + part, firsts[bucket + 1])]
                close = own_units[at] @ units[rows].T
                close[queries.ids[at][:, None] == ids[rows]] = -np.inf
                bar = np.partition(close, -count, axis=1)[:, -count] if len(rows) > count else np.full(len(at), -2.0)
                bar = np.maximum(np.maximum(bar, least[at]) - _ROUNDING, -2.0)
                query, row = np.nonzero(close >= bar[:, None])
                pairs.append(at[query] * len(ids) + rows[row])
    pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, dtype=np.int64)
    hits = np.empty(len(pairs), dtype=_HIT)
    at, rows = np.divmod(pairs, max(len(ids), 1))
    hits["query"], hits["id"] = at, ids[rows]
    hits["score"] = _cosines(queries.vectors, vectors, at, rows)
    return _best(np.concatenate([best, hits]), count)


def _search(by_length: dict[int, _Queries], count: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {length: np.empty(0, dtype=_HIT) for length in by_length}
        for batch in batches:
            for ids, vectors in _vectors_by_length(batch):
                length = vectors.shape[1]
                if length in by_length and len(ids):
                    best[length] = _merge(by_length[length], best[length], ids, vectors, count)
        for length, hits in best.items():
            columns = [by_length[length].ids[hits["query"]], hits["id"], hits["score"]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return search


def _found(queries: DataFrame, vectors: DataFrame, count: int, tables: int, probes: int | None, seed: int) -> DataFrame:
    """The best hits of one block of queries among all vectors."""
    by_length: dict[int, list] = {}
    for batch in queries.toArrow().to_batches():
        for ids, own in _vectors_by_length(batch):
            by_length.setdefault(own.shape[1], []).append((ids, own))
    prepared = {
        length: _prepared(*map(np.concatenate, zip(*parts, strict=True)), tables, probes, seed)
        for length, parts in by_length.items()
    }
    hits = vectors.mapInArrow(_search(prepared, count), _HITS)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count)


def nearest_vectors(
    queries: DataFrame,
    vectors: DataFrame,
    count: int = 5,
    tables: int = TABLES,
    probes: int = PROBES,
    seed: int = 17,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """For each query the ``count`` nearest vectors found: query_id, rank (from 1), vec_id and score, the cosine.

    Both tables hold ``vec_id`` and ``embedding``.  A query's own id is no
    neighbour of it; equal scores go by vec_id.  Null or zero vectors, those that
    hold a null or an infinite component and rows without an id take no part, and
    only vectors of one length are compared.  Where an id stands in several rows,
    its smallest vector is the query, and each row can be found.  Queries for
    which the hash tables give fewer than ``count`` vectors are searched for in all
    buckets.  Without queries or vectors the result is empty.
    """
    spark = queries.sparkSession
    folder = run_folder(spark, "nearest_vectors")
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    single = (
        queries.where("vec_id is not null and embedding is not null")
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )
    blocks = -(-queries.count() // query_block) or 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    single.withColumn("block", block).write.partitionBy("block").parquet(f"{folder}/queries")
    stored = spark.read.schema(f"{_ddl(single)}, block int").parquet(f"{folder}/queries")
    parts = []
    for number in range(blocks):
        own = stored.where(F.col("block") == number).select("vec_id", "embedding")
        hits = written(_found(own, vectors, count, tables, probes, seed), f"{folder}/{number}")
        lacking = own.join(hits.where(F.col("rank") == count), own["vec_id"] == hits["query_id"], "left_anti")
        more = written(_found(lacking, vectors, count, tables, None, seed), f"{folder}/{number}-rest")
        parts += [hits.join(more.select("query_id").distinct(), "query_id", "left_anti"), more]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.select("query_id", "rank", "vec_id", "score")


def _ddl(frame: DataFrame) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in frame.schema.fields)
