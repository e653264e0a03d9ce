"""Language of texts by a convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_delay.llm.hashed_words import batches_of_texts, text_bytes
from fleet_delay.llm.text_cnn import TextCnn, softmax, train

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
# Training texts of each language, about; one window of each is used.
TRAINING_TEXTS = 1500
UNDETERMINED = "und"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[:65] = 32
_FOLD[[91, 92, 93, 94, 95, 96, 123, 124, 125, 126, 127]] = 32


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as rows of folded bytes, each row's text and number of bytes."""
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW_BYTES)
    text = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[:-1][text] + number * WINDOW_BYTES
    size = np.minimum(lengths[text] - number * WINDOW_BYTES, WINDOW_BYTES)
    at = start[:, None] + np.arange(WINDOW_BYTES)
    inside = np.arange(WINDOW_BYTES) < size[:, None]
    return np.where(inside, _FOLD[data[np.minimum(at, len(data) - 1)]], 0).astype(np.uint8), text, size


def _stretches(offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """First text and borders of stretches of about a megabyte; a giant text is cut between windows."""
    most = 4096 * WINDOW_BYTES
    for low, high in batches_of_texts(offsets, most):
        if high > low + 1 or offsets[high] - offsets[low] <= most:
            yield low, offsets[low : high + 1]
        else:
            for start in range(offsets[low], offsets[high], most):
                yield low, np.array([start, min(start + most, offsets[high])])


class _ByteTables:
    """The network's filters as tables over pairs of bytes, two look-ups for the widest."""

    def __init__(self, net: TextCnn):
        self.net = net
        one = {w: [net.embedding @ net.filters[w][j] for j in range(w)] for w in WIDTHS}

        def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
            return (first[:, None, :] + second[None, :, :]).reshape(65536, -1)

        self.two = pair(*one[2])
        self.three = pair(*one[3][:2]), one[3][2]
        self.four = pair(*one[4][:2]), pair(*one[4][2:])

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        wide = rows.astype(np.int32)
        pairs = (wide[:, :-1] << 8) | wide[:, 1:]
        pooled = [
            self.two[pairs].max(axis=1),
            (self.three[0][pairs[:, :-1]] + self.three[1][wide[:, 2:]]).max(axis=1),
            (self.four[0][pairs[:, :-2]] + self.four[1][pairs[:, 2:]]).max(axis=1),
        ]
        return softmax(self.net.logits(np.concatenate(pooled, axis=1)))


def train_language_model(documents: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> tuple[TextCnn, list[str]]:
    """Fit the network on ``text`` and ``lang`` of about ``texts_per_language`` rows of each language.

    Rows are chosen by a hash of their text.  One window at a hashed place of
    each is brought to the driver, so the sample is small whatever the texts.
    Rows without lang or letters are left out; with no usable row, or a single
    language, the network is trivial.
    """
    usable = documents.where("lang is not null and text is not null")
    counts = {lang: n for lang, n in usable.groupBy("lang").count().collect()}
    rank = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, texts_per_language / n)]) if counts else None
    sample = []
    if counts:
        place = F.pmod(F.xxhash64("text"), F.greatest(F.char_length("text") - WINDOW_BYTES, F.lit(1))).cast("int")
        sample = (
            usable.where(rank < shares[F.col("lang")])
            .select(F.substring("text", place + 1, F.lit(WINDOW_BYTES)).alias("text"), "lang")
            .collect()
        )
    sample = [(text, lang) for text, lang in sample if _has_letter(text)]
    languages = sorted({lang for _, lang in sample}) or [UNDETERMINED]
    rows = [_FOLD[np.frombuffer(text.encode()[:WINDOW_BYTES], dtype=np.uint8)].astype(np.int64) for text, _ in sample]
    # Short texts occur too: half of the windows are cut to a random length.
    random = np.random.default_rng(5)
    cut = [row[: random.integers(8, WINDOW_BYTES)] if k % 2 else row for k, row in enumerate(rows)]
    labels = np.array([languages.index(lang) for _, lang in sample], dtype=np.int64)
    net = train(cut, labels, 256, len(languages), WIDTHS, filters=16, epochs=8 if rows else 0)
    return net, languages


def predict_languages(documents: DataFrame, net: TextCnn, languages: list[str]) -> DataFrame:
    """doc_id, lang_pred and score (the mean probability over the text's windows).

    Each text is read whole, in windows of ``WINDOW_BYTES`` bytes, weighted by
    length.  Null texts and texts without a letter are ``und``, with score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _ByteTables(net)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            totals = np.zeros((len(batch), len(languages)))
            for low, bounds in _stretches(offsets):
                rows, text, size = _windows(data[bounds[0] : bounds[-1]], bounds - bounds[0])
                for k in range(0, len(rows), 256):
                    shares = tables.probabilities(rows[k : k + 256]) * size[k : k + 256, None]
                    np.add.at(totals, low + text[k : k + 256], shares)
            named = np.array([_has_letter(text) for text in batch.column("text").to_pylist()], dtype=bool)
            best = totals.argmax(axis=1)
            score = totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1e-9)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([languages[k] if ok else UNDETERMINED for k, ok in zip(best, named, strict=True)], pa.string()),
                    pa.array(np.where(named, np.minimum(score, 1.0), 0.0), pa.float64()),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double"
    )
