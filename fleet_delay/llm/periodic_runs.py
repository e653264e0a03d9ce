"""Periodic runs in texts: stretches of words that repeat with one period.

Texts are searched by seeds on diagonals.  A run of period q shares at least
``max(MIN_WORDS, MIN_REPEATS * q) - q`` words with itself moved by q, so a
k-gram of that size must occur twice, q words apart.  Such k-grams are at least
as long as the period, hence inside a run the next occurrence of one lies exactly
one period on, and it is enough to pair each occurrence with the next one in the
same text.  Each pair is a seed; it is extended to both sides as far as the words
agree, and a table of the furthest word covered at each lag skips the seeds that
an earlier extension has passed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleet_delay.llm.hashed_words import batches_of_texts, text_bytes

MIN_WORDS = 6
MIN_REPEATS = 4

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_ADDED = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def _least_length(period: int) -> int:
    return max(MIN_WORDS, MIN_REPEATS * period)


def _number_words(texts: list[list[bytes]]) -> np.ndarray:
    """All words in a row as numbers, equal only for equal words of one text; a gap follows each text."""
    numbers = np.empty(sum(map(len, texts)) + len(texts), dtype=np.int64)
    at = used = 0
    for words in texts:
        known: defaultdict[bytes, int] = defaultdict(count(used).__next__)
        numbers[at : at + len(words)] = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        at += len(words) + 1
        used += len(known) + 1
        numbers[at - 1] = used - 1
    return numbers


def _grams(parts: np.ndarray, shift: int) -> np.ndarray:
    """Numbers of the grams made of the part at i and that at i + shift; -1 where a gram occurs once."""
    grams = np.full(len(parts), -1, dtype=np.int64)
    at = np.flatnonzero(parts[: max(len(parts) - shift, 0)] >= 0)
    at = at[parts[at + shift] >= 0]
    if len(at):
        _, numbers, times = np.unique(
            parts[at] * (parts.max() + 1) + parts[at + shift], return_inverse=True, return_counts=True
        )
        grams[at] = np.where(times[numbers] > 1, numbers, -1)
    return grams


def _agreement(words: np.ndarray, low: int, high: int, step: int) -> int:
    """How many words from ``low`` on agree with those from ``high`` on, going by ``step`` (1 or -1)."""
    agreed, block = 0, 64
    most = len(words) - high if step > 0 else low + 1
    while agreed < most:
        size = min(block, most - agreed)
        if step > 0:
            same = words[low + agreed : low + agreed + size] == words[high + agreed : high + agreed + size]
        else:
            same = (
                words[low - agreed - size + 1 : low - agreed + 1] == words[high - agreed - size + 1 : high - agreed + 1]
            )[::-1]
        if not same.all():
            return agreed + int(same.argmin())
        agreed += size
        block *= 2
    return agreed


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in a row of numbered words, by start and period."""
    runs = []
    parts, size = _grams(words, 0), 1
    lag = 1
    while True:
        # Periods from lag to 2 * lag - 1 share at least this many words with themselves moved.
        overlap = _least_length(lag) - lag
        while 2 * size <= overlap:
            parts, size = _grams(parts, size), 2 * size
        seeds = _grams(parts, overlap - size)
        places = np.flatnonzero(seeds >= 0)
        if not len(places):
            if not (parts >= 0).any():
                return sorted(runs)
            lag *= 2
            continue
        places = places[np.argsort(seeds[places], kind="stable")]
        following = np.flatnonzero(seeds[places[1:]] == seeds[places[:-1]])
        starts, lags = places[following], places[following + 1] - places[following]
        fitting = (lags >= lag) & (lags < 2 * lag)
        starts, lags = starts[fitting], lags[fitting]
        in_order = np.argsort(starts)
        covered: dict[int, int] = {}
        for start, period in zip(starts[in_order].tolist(), lags[in_order].tolist(), strict=True):
            if start < covered.get(period, 0):
                continue
            first = start - _agreement(words, start - 1, start + period - 1, -1)
            last = start + _agreement(words, start, start + period, 1)
            covered[period] = last
            if last + period - first >= _least_length(period):
                runs.append((first, last + period - first, period))
        lag *= 2


def _search(columns: list[str]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            data = data.tobytes()
            for low, high in batches_of_texts(offsets):
                texts = [data[offsets[k] : offsets[k + 1]].split() for k in range(low, high)]
                firsts = np.cumsum([0, *(len(words) + 1 for words in texts)])
                runs = np.array(find_runs(_number_words(texts)), dtype=np.int64).reshape(-1, 3)
                bounds = np.searchsorted(runs[:, 0], firsts)
                collapsed = []
                for k, words in enumerate(texts):
                    own = runs[bounds[k] : bounds[k + 1]]
                    own[:, 0] -= firsts[k]
                    if len(own):
                        kept = np.ones(len(words), dtype=bool)
                        for start, length, period in own:
                            kept[start + period : start + length] = False
                        words = [words[i] for i in np.flatnonzero(kept)]
                    collapsed.append(b" ".join(words))
                found = pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()),
                    pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in range(3)], fields=list(_RUN)),
                )
                made = {"runs": found, "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())}
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([made[c] if c in made else part.column(c) for c in columns], columns)

    return search


def _searched(documents: DataFrame, others: list[str]) -> DataFrame:
    """Columns row (a struct of ``others``), runs and collapsed."""
    row = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.struct(F.lit(0).alias("none"))
    packed = documents.select(row.alias("row"), "text")
    schema = StructType([packed.schema["row"], *StructType.fromDDL(_ADDED).fields])
    return packed.mapInArrow(_search(schema.names), schema)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with every periodic run in ``text`` cut to its first period.

    Words are what stands between ASCII white space.  Texts are searched whole
    and come back as their kept words, joined by one space; null becomes the
    empty text.  All rows and columns stay, repeated rows included.
    """
    others = [c for c in documents.columns if c != "text"]
    searched = _searched(documents, others)
    return searched.select(
        *[F.col("collapsed").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns]
    )


def _digest(lines: Column) -> Column:
    return F.sha2(F.array_join(lines, ""), 256)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document its runs, the longest one, and digests of all runs and of the collapsed text.

    ``runs`` lists (start, length, period), words counted from 0.  The longest run
    (then the earliest, then that of the smallest period) also stands in columns
    of its own, null where there is no run.  Null texts have no words.  An empty
    table gives an empty report; repeated rows each get a row.
    """
    longest = F.array_sort(
        F.transform("runs", lambda r: F.struct((-r["length"]).alias("below"), r["start"], r["period"]))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = _searched(documents.select("doc_id", "text"), ["doc_id"]).withColumn("top", F.get(longest, F.lit(0)))
    length = -F.col("top.below")
    return found.select(
        "row.doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("top.start").alias("start"),
        length.alias("length"),
        F.col("top.period").alias("period"),
        F.expr("(-1000 * top.below) div top.period").alias("exponent_milli"),
        _digest(lines).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "runs",
    )
