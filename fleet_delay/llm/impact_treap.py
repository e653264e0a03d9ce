"""Ranked lexical search over K2-treaps of term and document.

Documents are indexed in blocks.  A block is a grid with a row for each term and a
column for each document, whose cells hold the term's impact in the document.  The
grid is a quadtree without its empty quarters: each cell of the tree says which
quarters hold anything, and stores how far its largest impact lies below that of
its parent.  A search goes down the rows of all its terms at once, over ever
smaller ranges of documents, always on from the ranges with the highest possible
score, and ends when no range can beat the documents found.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_delay.llm.hashed_words import batches_of_texts, count_words, hash_words, text_bytes
from fleet_delay.llm.linked_groups import written
from fleet_delay.session import run_folder

# Text that goes into one block of the index, about; a longer text stands alone.
BLOCK_BYTES = 4 << 20
# Most terms, about, of the items that travel to the tasks at once.
QUERY_TERMS = 500_000

_INDEX = (
    "n_documents bigint, depth int, doc_ids binary, terms binary, frequencies binary, quarters binary, drops binary"
)
# Cells of the tree that one step of a search opens, over all terms.
_CELLS_AT_ONCE = 1 << 13

_BITS = np.array([bin(mask).count("1") for mask in range(16)], dtype=np.int64)
# Place of each quarter among those that a cell holds, -1 for an empty one.
_PLACES = np.array(
    [[_BITS[mask & ((1 << q) - 1)] if mask >> q & 1 else -1 for q in range(4)] for mask in range(16)], dtype=np.int32
).ravel()


def _spread(values: np.ndarray) -> np.ndarray:
    """Numbers below 2^32 with a zero before each bit."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        values = (values | values << shift) & mask
    return values


def _places(order: np.ndarray) -> np.ndarray:
    """The place of each number in an order of all."""
    places = np.empty(len(order), dtype=np.int64)
    places[order] = np.arange(len(order))
    return places


def _packed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor().compress(values.tobytes())


def _unpacked(packed: pa.BinaryScalar, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed.as_buffer()), dtype=kind)


def _encode(doc_ids: np.ndarray, words: np.ndarray, counts: np.ndarray, n_documents: int, n_words: int) -> list:
    """The row of the index for documents that all have words."""
    terms, numbers = np.unique(words, return_inverse=True)
    owners = np.repeat(np.arange(len(counts)), counts)
    pairs, times = np.unique(owners * len(terms) + numbers, return_counts=True)
    owners, numbers = np.divmod(pairs, len(terms))
    frequencies = np.bincount(numbers)
    # Neighbours in the grid are alike: documents by length, terms by frequency and
    # then by the first document, so that the cells of rare terms lie close together.
    doc_order = np.argsort(counts, kind="stable")
    columns = _places(doc_order)
    first_column = np.full(len(terms), len(counts))
    np.minimum.at(first_column, numbers, columns[owners])
    term_order = np.lexsort((first_column, frequencies))
    rows = _places(term_order)
    length = 10 + 90 * counts * n_documents // n_words
    impacts = 1_000_000_000 * times // (1000 * times + 8 * length[owners])
    depth = int(max(len(terms), len(counts)) - 1).bit_length()
    cells = 2 * _spread(rows[numbers]) + _spread(columns[owners])
    order = np.argsort(cells)
    cells, impacts = cells[order], impacts[order]
    quarters, drops = [], []
    for _ in range(depth):
        firsts = np.flatnonzero(np.concatenate([[True], cells[1:] >> 2 != cells[:-1] >> 2]))
        largest = np.maximum.reduceat(impacts, firsts)
        drops.append(np.repeat(largest, np.diff([*firsts, len(cells)])) - impacts)
        quarters.append(np.bitwise_or.reduceat(1 << (cells & 3), firsts))
        cells, impacts = cells[firsts] >> 2, largest
    drops.append(impacts)
    joined = np.concatenate(quarters[::-1]) if quarters else np.zeros(0)
    parts = [doc_ids[doc_order], terms[term_order], frequencies[term_order].astype(np.uint32),
             joined.astype(np.uint8), np.concatenate(drops[::-1]).astype(np.uint32)]
    return [len(counts), depth, *map(_packed, parts)]


@dataclass(frozen=True)
class _Tree:
    """All cells level by level; the last one stands for every empty quarter."""

    depth: int
    quarters: np.ndarray
    children: np.ndarray
    impacts: np.ndarray

    @classmethod
    def decode(cls, depth: int, masks: np.ndarray, drops: np.ndarray) -> _Tree:
        impacts = drops.astype(np.int64)
        children = 1 + np.concatenate([[0], np.cumsum(_BITS[masks])])[:-1]
        low, high = 0, 1
        for _ in range(depth):
            held = _BITS[masks[low:high]]
            below = high + int(held.sum())
            impacts[high:below] = np.repeat(impacts[low:high], held) - impacts[high:below]
            low, high = high, below
        leaves = len(impacts) - len(masks)
        return cls(
            depth,
            np.concatenate([masks, np.zeros(leaves + 1, dtype=np.uint8)]),
            np.concatenate([children, np.zeros(leaves + 1)]).astype(np.int32),
            np.append(impacts, 0).astype(np.float64),
        )

    def halves(self, cells: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """The quarters below that hold the first half of each range of documents, then those of the second half."""
        held, first = self.quarters.take(cells) * np.int16(4), self.children.take(cells)
        held += 2 * lower.astype(np.int16)
        places = np.concatenate([_PLACES.take(held), _PLACES.take(held + 1)])
        return np.where(places < 0, np.int32(len(self.impacts) - 1), np.concatenate([first, first]) + places)


def _best_columns(tree: _Tree, rows: np.ndarray, weights: np.ndarray, count: int, least: int):
    """Scores and columns of the best documents, among them all of the ``count`` best that reach ``least``."""
    cells = np.zeros((1, len(rows)), dtype=np.int32)
    column, level = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
    # Bounds are doubles, a little too high; scores are summed up as whole numbers.
    raised = weights * (1 + 1e-9)
    bound = tree.impacts[cells] @ raised
    scores, columns = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    at_once = max(_CELLS_AT_ONCE // len(rows), 1)
    while len(bound):
        ended = level == tree.depth
        if ended.any():
            exact = tree.impacts[cells[ended]].astype(np.int64) @ weights
            scores, columns = np.append(scores, exact), np.append(columns, column[ended])
            if len(scores) >= count:
                least = max(least, int(np.partition(scores, -count)[-count]))
            good = scores >= least
            scores, columns = scores[good], columns[good]
        open_ = ~ended & (bound >= least)
        cells, column, level, bound = cells[open_], column[open_], level[open_], bound[open_]
        if not len(bound):
            break
        # The most promising ranges are halved, the others wait.
        order = np.argpartition(-bound, at_once) if len(bound) > at_once else np.arange(len(bound))
        now, later = order[:at_once], order[at_once:]
        halves = tree.halves(cells[now], rows >> (tree.depth - 1 - level[now])[:, None] & 1)
        reach = tree.impacts.take(halves) @ raised
        good = reach >= least
        cells = np.concatenate([cells[later], halves[good]])
        column = np.concatenate([column[later], np.concatenate([2 * column[now], 2 * column[now] + 1])[good]])
        level = np.concatenate([level[later], np.concatenate([level[now], level[now]])[good] + 1])
        bound = np.concatenate([bound[later], reach[good]])
    return scores, columns


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    documents = words = 0
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for low, high in batches_of_texts(offsets):
            counts = count_words(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
            documents += int((counts > 0).sum())
            words += int(counts.sum())
    yield pa.RecordBatch.from_pydict({"documents": [documents], "words": [words]})


def build_index(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """The index of all texts of ``documents`` (doc_id, text), stored in ``folder`` and read back.

    Whole texts are indexed.  Null texts and texts without a term are in no list,
    and an empty table gives an empty index.  Rows that share a doc_id are
    documents of their own.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    totals = documents.mapInArrow(_count, "documents bigint, words bigint").groupBy().sum().first()
    n_documents, n_words = (int(total or 0) for total in totals)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for low, high in batches_of_texts(offsets, BLOCK_BYTES):
                own = data[offsets[low] : offsets[high]]
                words, _, _, firsts = hash_words(own, offsets[low : high + 1] - offsets[low])
                counts = np.diff(firsts)
                if len(words):
                    doc_ids = np.asarray(batch.column("doc_id"))[low:high][counts > 0]
                    row = _encode(doc_ids, words, counts[counts > 0], n_documents, n_words)
                    yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], _names(_INDEX)).cast(_arrow(_INDEX))

    folder = folder or run_folder(documents.sparkSession, "lexical_index")
    return written(documents.mapInArrow(encode, _INDEX), folder)


def _names(ddl: str) -> list[str]:
    return [field.split()[0] for field in ddl.split(", ")]


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ddl.split(", "))])


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        words, _, _, firsts = hash_words(data, offsets)
        owners = pa.array(np.repeat(np.arange(len(offsets) - 1), np.diff(firsts)))
        terms = pa.array(words.view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("item_id").take(owners), terms], ["item_id", "term"])


def _count_terms(known: np.ndarray) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), dtype=np.int64)
        for batch in batches:
            for terms, frequencies in zip(*batch.columns, strict=True):
                terms = _unpacked(terms, np.int64)
                _, at, places = np.intersect1d(known, terms, assume_unique=True, return_indices=True)
                total[at] += _unpacked(frequencies, np.uint32)[places]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "documents"])

    return count


def _search(known: np.ndarray, weights: np.ndarray, items: list[np.ndarray], item_ids: pa.Array, count: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(items)
        for batch in batches:
            for depth, doc_ids, terms, quarters, drops in zip(*batch.columns, strict=True):
                tree = _Tree.decode(depth.as_py(), _unpacked(quarters, np.uint8), _unpacked(drops, np.uint32))
                doc_ids, terms = _unpacked(doc_ids, np.int64), _unpacked(terms, np.int64)
                _, at, places = np.intersect1d(known, terms, assume_unique=True, return_indices=True)
                rows = np.full(len(known), -1, dtype=np.int64)
                rows[at] = places
                for number, own in enumerate(items):
                    own = own[(rows[own] >= 0) & (weights[own] > 0)]
                    if not len(own):
                        continue
                    scores, found = best[number]
                    least = int(scores[-1]) if len(scores) == count else 1
                    more, columns = _best_columns(tree, rows[own], weights[own], count, least)
                    scores, found = np.append(scores, more), np.append(found, doc_ids[columns])
                    order = np.lexsort((found, -scores))[:count]
                    best[number] = scores[order], found[order]
        owners = np.repeat(np.arange(len(items)), [len(scores) for scores, _ in best])
        scores, found = (np.concatenate([[], *part]).astype(np.int64) for part in zip(*best, strict=True))
        arrays = [item_ids.take(pa.array(owners)), pa.array(found), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(arrays, ["item_id", "doc_id", "score"])

    return search


def search_index(index: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """For each item the ``count`` documents of highest score: item_id, rank (from 1), doc_id and score.

    ``items`` hold ``item_id`` and ``text``.  A term of an item weighs the more the
    fewer documents hold it, and counts once however often it stands there.  Rows
    that share an item_id are one item with the terms of all; items without a term
    that a document holds get no row.  Equal scores go by doc_id.
    """
    spark = index.sparkSession
    folder = run_folder(spark, "lexical_search")
    item_type = items.schema["item_id"].dataType.simpleString()
    n_documents = int(index.agg(F.sum("n_documents")).first()[0] or 0)
    terms = items.select("item_id", "text").mapInArrow(_item_terms, f"item_id {item_type}, term bigint").distinct()
    terms = written(terms, f"{folder}/terms")
    blocks = -(-terms.count() // QUERY_TERMS) or 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = None
    for number in range(blocks):
        own = terms.where(block == number).toArrow().combine_chunks()
        term_column = own["term"].to_numpy()
        known, numbers = np.unique(term_column, return_inverse=True)
        held = index.select("terms", "frequencies").mapInArrow(_count_terms(known), "term bigint, documents bigint")
        held = held.groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
        weights = np.zeros(len(known), dtype=np.int64)
        for term, documents in zip(*(held[c].to_pylist() for c in held.column_names), strict=True):
            weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * documents + 1)))
        ids = own["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
        owners = np.asarray(ids.indices)
        order = np.argsort(owners, kind="stable")
        item_terms = np.split(numbers[order], np.cumsum(np.bincount(owners, minlength=len(ids.dictionary)))[:-1])
        search = _search(known, weights, item_terms, ids.dictionary, count)
        hits = index.select("depth", "doc_ids", "terms", "quarters", "drops").mapInArrow(
            search, f"item_id {item_type}, doc_id bigint, score bigint"
        )
        ranked = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        hits = hits.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count)
        part = written(hits.select("item_id", "rank", "doc_id", "score"), f"{folder}/{number}")
        found = part if found is None else found.unionByName(part)
    return found
