"""Removal of benchmark passages from training texts by suffix search.

Each batch of documents is a shard with a suffix array of its own, over words.
Only suffixes whose first words also begin some benchmark window can match, so
only these are sorted.  Every window of the benchmark is then located in the
array by binary search, which gives all its verbatim occurrences.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_delay.llm.hashed_words import batches_of_texts, hash_runs, hash_words, text_bytes

WINDOW_WORDS = 10
# Benchmark text sent to the tasks at once.  A larger benchmark is searched for
# in several such blocks, one after the other.
BLOCK_CHARS = 4_000_000
_LEAD = 3
_FILTER_BITS = 22


@dataclass(frozen=True)
class WindowIndex:
    """Benchmark windows of one length, sorted."""

    length: int
    keys: np.ndarray  # distinct windows as byte strings, sorted
    items: list[tuple[int, ...]]  # for each window, the numbers of its items
    lead: np.ndarray  # bit set over hashes of the windows' first words


def _window_keys(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The words of each window as one byte string that sorts like the row of words."""
    rows = np.empty((len(starts), length), dtype=">u8")
    for k in range(length):
        rows[:, k] = words[starts + k]
    return rows.view(f"S{8 * length}").reshape(-1)


def _lead_slots(words: np.ndarray, length: int) -> np.ndarray:
    return hash_runs(words, min(length, _LEAD)) >> np.uint64(64 - _FILTER_BITS)


def index_windows(texts: list[str], window: int) -> list[WindowIndex]:
    """All windows of the texts; a text of fewer words is one window."""
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    words, _, _, firsts = hash_words(data, offsets)
    keys: dict[int, list[np.ndarray]] = defaultdict(list)
    owners: dict[int, list[np.ndarray]] = defaultdict(list)
    leads: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(1 << _FILTER_BITS, dtype=bool))
    for item, (first, last) in enumerate(zip(firsts, firsts[1:], strict=False)):
        length = min(window, int(last - first))
        if length:
            own = words[first:last]
            starts = np.arange(len(own) - length + 1)
            keys[length].append(_window_keys(own, starts, length))
            owners[length].append(np.full(len(starts), item))
            leads[length][_lead_slots(own, length)[: len(starts)]] = True
    found = []
    for length in keys:
        distinct, number = np.unique(np.concatenate(keys[length]), return_inverse=True)
        items: list[set[int]] = [set() for _ in distinct]
        for k, item in zip(number.tolist(), np.concatenate(owners[length]).tolist(), strict=True):
            items[k].add(item)
        found.append(WindowIndex(length, distinct, [tuple(sorted(x)) for x in items], leads[length]))
    return found


def _matches(index: WindowIndex, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start word and window number of all occurrences in a shard of texts."""
    none = np.zeros(0, dtype=np.int64)
    if len(words) < index.length:
        return none, none
    starts = np.flatnonzero(index.lead[_lead_slots(words, index.length)])
    text = np.searchsorted(firsts, starts, side="right") - 1
    starts = starts[starts + index.length <= firsts[text + 1]]
    if not len(starts):
        return none, none
    keys = _window_keys(words, starts, index.length)
    order = np.argsort(keys, kind="stable")
    suffixes = keys[order]
    low = np.searchsorted(suffixes, index.keys, side="left")
    counts = np.searchsorted(suffixes, index.keys, side="right") - low
    window = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[window]
    return starts[order[place]], window


def _longest_run(starts: np.ndarray, length: int) -> int:
    """Words in the longest row of hits at consecutive starts."""
    starts = np.unique(starts)
    breaks = np.flatnonzero(np.diff(starts) != 1)
    edges = np.concatenate([[-1], breaks, [len(starts) - 1]])
    return int(np.diff(edges).max()) + length - 1


def _search(indexes: list[WindowIndex], item_ids: list[str | None], columns: list[str]):
    """Adds the hits of one benchmark block to each document."""
    items_of = {index.length: index.items for index in indexes}

    def of_text(own: list[tuple[int, int, int]]) -> tuple[list, list, int]:
        spans = sorted({(start, start + length) for start, length, _ in own})
        items = {item_ids[i] for _, length, window in own for i in items_of[length][window]}
        runs = [_longest_run(np.array([s for s, n, _ in own if n == length]), length) for length in {n for _, n, _ in own}]
        return [{"start": a, "end": b} for a, b in spans], sorted(items - {None}), max(runs, default=0)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            n_words: list[int] = []
            found: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
            for low, high in batches_of_texts(offsets, 8 << 20):
                shard = offsets[low : high + 1]
                words, _, _, firsts = hash_words(data[shard[0] : shard[-1]], shard - shard[0])
                n_words.extend(np.diff(firsts).tolist())
                for index in indexes:
                    starts, windows = _matches(index, words, firsts)
                    texts = np.searchsorted(firsts, starts, side="right") - 1
                    places = starts - firsts[texts]
                    for text, place, window in zip(texts.tolist(), places.tolist(), windows.tolist(), strict=True):
                        found[low + text].append((place, index.length, window))
            spans, items, longest = zip(*(of_text(found.get(k, [])) for k in range(len(batch))), strict=True)
            made = {
                "n_words": pa.array(n_words, pa.int64()),
                "hits": pa.array(_joined(batch, "hits", spans), pa.list_(_SPAN)),
                "items": pa.array(_joined(batch, "items", items), pa.list_(pa.string())),
                "longest_match": pa.array(map(max, batch.column("longest_match").to_pylist(), longest), pa.int64()),
            }
            yield pa.RecordBatch.from_arrays([made.get(c, batch.column(c)) for c in columns], columns)

    return search


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def _joined(batch: pa.RecordBatch, column: str, more: tuple[list, ...]) -> list[list]:
    return [a + b for a, b in zip(batch.column(column).to_pylist(), more, strict=True)]


def _blocks(benchmark: DataFrame, most: int) -> Iterator[tuple[list[str | None], list[str]]]:
    """Ids and texts of the benchmark, ``most`` characters at a time."""
    ids: list[str | None] = []
    texts: list[str] = []
    size = 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if text and size + len(text) > most and texts:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text or "")
        size += len(text or "")
    yield ids, texts


def _searched(rows: DataFrame, benchmark: DataFrame, window: int, block_chars: int, keep_text: bool) -> DataFrame:
    """``rows`` (row, text) with the hits of all benchmark blocks."""
    found = rows.selectExpr(
        "row",
        "text",
        "0L as n_words",
        "cast(array() as array<struct<start:bigint,end:bigint>>) as hits",
        "cast(array() as array<string>) as items",
        "0L as longest_match",
    )
    blocks = _blocks(benchmark, block_chars)
    block: tuple | None = next(blocks)
    while block:
        ids, texts = block
        block = next(blocks, None)
        # The text goes back to Spark only where something still needs it.
        columns = [c for c in found.columns if c != "text" or block or keep_text]
        found = found.mapInArrow(_search(index_windows(texts, window), ids, columns), found.select(columns).schema)
    return found


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Every verbatim occurrence of benchmark windows in every document.

    A window is ``window`` consecutive words of a benchmark text, or the whole
    text if it has fewer.  Returns doc_id, n_words, ``hits`` (word spans of the
    occurrences, end excluded), ``items`` (ids of the benchmark items they come
    from) and longest_match (words in the longest verbatim stretch).  Null and
    empty texts have no words and no hits; repeated rows keep a row each; a null
    item id marks hits but is not listed.
    """
    rows = documents.select(F.struct("doc_id").alias("row"), "text")
    found = _searched(rows, benchmark, window, block_chars, keep_text=False)
    return found.select("row.doc_id", "n_words", "hits", "items", "longest_match")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document the words inside benchmark passages and a digest of the items concerned."""

    # Spans are sorted within a block; sorted again they are counted without their overlap.
    def step(state, span):
        fresh = F.greatest(span["end"] - F.greatest(span["start"], state["until"]), F.lit(0))
        return F.struct(
            F.greatest(state["until"], span["end"]).alias("until"), (state["n"] + fresh).cast("bigint").alias("n")
        )

    n_hit = F.aggregate(F.array_sort("hits"), F.expr("struct(0L as until, 0L as n)"), step, lambda state: state["n"])
    items = F.array_sort(F.array_distinct("items"))
    return find_benchmark_passages(documents, benchmark).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        "longest_match",
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the texts that hold a benchmark passage; all columns stay."""
    others = [c for c in documents.columns if c != "text"]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), "text")
    clean = _searched(rows, benchmark, WINDOW_WORDS, BLOCK_CHARS, keep_text=True).where(F.size("hits") == 0)
    return clean.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])
