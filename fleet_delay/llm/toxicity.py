"""Toxicity of texts by a convolutional network over hashed words."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_delay.llm.hashed_words import batches_of_texts, hash_words, text_bytes
from fleet_delay.llm.text_cnn import TextCnn, draw_net, train

HASH_BITS = 20
WIDTHS = (1, 2, 3)
FILTERS = 8
# Words, about, that are scored at once.
BLOCK_WORDS = 1 << 17
# Texts, about, on which one copy of the network is trained.
GROUP_TEXTS = 20_000
# Steps of the log odds in which scores are counted to set the thresholds.
STEPS = 1000
# Words in fewer training texts of every language and label carry no weight, so
# that the network cannot learn single texts by heart.
LEAST_TEXTS = 3
EPOCHS = 2
_MARKERS = 30


@dataclass(frozen=True)
class ToxicityModel:
    """The network, the symbol of each word hash, and a threshold for each language.

    ``marks`` gives the language that a symbol marks (-1: none), by which a
    text's language is read from its words.
    """

    net: TextCnn
    symbols: np.ndarray
    marks: np.ndarray
    thresholds: np.ndarray  # the last one is for texts without a marked word


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for low, high in batches_of_texts(offsets):
            own = offsets[low : high + 1]
            words, _, _, firsts = hash_words(data[own[0] : own[-1]], own - own[0])
            rows = pa.ListArray.from_arrays(firsts.astype(np.int32), (words >> np.uint64(64 - HASH_BITS)).astype(np.int32))
            carried = [batch.column(name).slice(low, high - low) for name in ("lang", "toxic")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(low, high - low), rows, *carried], ["doc_id", "words", "lang", "toxic"]
            )


def _scores(model: ToxicityModel, ids: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Log odds of toxicity above the threshold of each text's language."""
    texts, gap = len(firsts) - 1, max(WIDTHS) - 1
    counts = np.diff(firsts)
    # Padding between texts keeps filters from reading two of them at once.
    text = np.repeat(np.arange(texts), counts)
    spaced = np.zeros(len(ids) + texts * (gap + 1) + gap, dtype=np.int64)
    spaced[np.arange(len(ids)) + text * (gap + 1)] = ids
    starts = firsts[:-1] + np.arange(texts) * (gap + 1)
    pooled = np.concatenate(
        [np.maximum.reduceat(model.net.convolved(spaced, w), starts, axis=0) for w in WIDTHS], axis=1
    )
    logits = model.net.logits(pooled)
    marks = model.marks[ids]
    languages = len(model.thresholds) - 1
    votes = np.bincount(text[marks >= 0] * languages + marks[marks >= 0], minlength=texts * languages)
    votes = votes.reshape(texts, languages) if languages else np.zeros((texts, 1))
    language = np.where(votes.max(axis=1) > 0, votes.argmax(axis=1), languages)
    return logits[:, 1] - logits[:, 0] - model.thresholds[language]


def _best_threshold(scored: pd.DataFrame) -> float:
    """The middle of the widest gap between scores at which the fewest texts are misjudged.

    ``scored`` counts the texts of each step of the log odds and label.
    """
    counts = scored.pivot_table(index="step", columns="toxic", values="count", aggfunc="sum", fill_value=0)
    odds, clean, toxic = counts.index.to_numpy() / STEPS, counts[0].to_numpy(), counts[1].to_numpy()
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
    edges = np.concatenate([[odds[0] - 2], odds, [odds[-1] + 2]])
    best = np.flatnonzero(errors == errors.min())
    k = best[np.argmax(edges[best + 1] - edges[best])]
    return float((edges[k] + edges[k + 1]) / 2)


def _word_counts(learned: DataFrame) -> pd.DataFrame:
    """Texts of each language and label that hold a word, for words in ``LEAST_TEXTS`` of one such kind."""
    kinds = (
        learned.select("lang", "toxic", F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word", "lang", "toxic")
        .count()
    )
    words = kinds.groupBy("word").agg(F.max("count").alias("most"), F.collect_list(F.struct("lang", "toxic", "count")).alias("kinds"))
    return words.where(F.col("most") >= LEAST_TEXTS).select("word", F.inline("kinds")).toArrow().to_pandas()


def _flat(net: TextCnn) -> list[np.ndarray]:
    """The weights beside the embedding, as views in a fixed order."""
    return [part.reshape(-1) for part in (*net.filters.values(), net.bias, net.output, net.output_bias)]


def _fit_groups(learned: DataFrame, texts: int, start: TextCnn, symbols: np.ndarray) -> TextCnn:
    """Train a copy of ``start`` on each group of texts, and take the mean of the copies.

    Texts are dealt into groups of about ``GROUP_TEXTS``.  A word's vector is the
    mean over the groups that hold the word, by the number of their texts with it.
    """
    shared = learned.sparkSession.sparkContext.broadcast((start, symbols))
    size = start.embedding.shape[1]

    def fit(group: pa.Table) -> pa.Table:
        start, symbols = shared.value
        # The words of all texts lie in one array, of which the rows are views.
        chunks = group.column("words").chunks
        words = np.concatenate([symbols[chunk.flatten().to_numpy()] for chunk in chunks])
        ends = np.cumsum(np.concatenate([chunk.value_lengths().to_numpy() for chunk in chunks]), dtype=np.int64)
        order = np.argsort(group.column("doc_id").to_numpy(), kind="stable")
        rows = np.split(words, ends[:-1])
        rows = [rows[k] for k in order]
        # Only the vectors of words that occur are trained; the first one is for padding.
        texts = np.zeros(len(start.embedding), dtype=np.int64)
        texts[0] = 1
        for row in rows:
            texts[np.unique(row)] += 1
        held = np.flatnonzero(texts)
        places = np.zeros(len(texts), dtype=np.int32)
        places[held] = np.arange(len(held))
        texts = texts[held]
        np.take(places, words, out=words, mode="clip")
        net = TextCnn(
            start.embedding[held],
            {w: part.copy() for w, part in start.filters.items()},
            start.bias.copy(),
            start.output.copy(),
            start.output_bias.copy(),
        )
        toxic = group.column("toxic").to_numpy()[order]
        net = train(rows, toxic, len(held), 2, WIDTHS, size=size, filters=FILTERS, epochs=EPOCHS, rate=0.003, start=net)
        dense = np.concatenate(_flat(net))
        places = np.concatenate([(held[:, None] * size + np.arange(size)).ravel(), start.embedding.size + np.arange(len(dense))])
        values = np.concatenate([net.embedding.ravel(), dense]).astype(np.float64)
        weights = np.concatenate([np.repeat(texts, size), np.full(len(dense), len(rows))])
        return pa.table({"place": places, "value": values, "texts": weights})

    groups = max(1, math.ceil(texts / GROUP_TEXTS))
    fitted = (
        learned.select("doc_id", "words", "toxic", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("part"))
        .groupBy("part")
        .applyInArrow(fit, "place bigint, value double, texts bigint")
        .groupBy("place")
        .agg((F.sum(F.col("value") * F.col("texts")) / F.sum("texts")).cast("float").alias("value"))
        .toArrow()
        .to_pandas()
    )
    embedding = start.embedding.copy().reshape(-1)
    inside = fitted["place"] < embedding.size
    embedding[fitted["place"][inside]] = fitted["value"][inside]
    dense = np.concatenate(_flat(start))
    dense[fitted["place"][~inside] - embedding.size] = fitted["value"][~inside]
    parts = np.split(dense, np.cumsum([len(part) for part in _flat(start)])[:-1])
    filters = {w: part.reshape(start.filters[w].shape) for w, part in zip(start.filters, parts, strict=False)}
    bias, output, output_bias = parts[len(filters) :]
    return TextCnn(embedding.reshape(-1, size), filters, bias, output.reshape(start.output.shape), output_bias)


def _list_scores(model: ToxicityModel, words: pa.ListArray) -> np.ndarray:
    """``_scores`` of texts given as lists of word hashes, some texts at a time."""
    firsts = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())]).astype(np.int64)
    hashes = words.flatten().to_numpy()
    odds = [np.zeros(0)]
    for low, high in batches_of_texts(firsts, BLOCK_WORDS):
        own = firsts[low : high + 1]
        odds.append(_scores(model, model.symbols[hashes[own[0] : own[-1]]], own - own[0]))
    return np.concatenate(odds)


def _count_scores(learned: DataFrame, model: ToxicityModel) -> pd.DataFrame:
    """Texts of each language and label by their log odds, in steps of 1 / ``STEPS``."""
    shared = learned.sparkSession.sparkContext.broadcast(model)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            odds = _list_scores(model, batch.column("words"))
            steps = np.round(np.clip(odds, -100, 100) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("toxic"), pa.array(steps)], ["lang", "toxic", "step"])

    scored = learned.select("lang", "toxic", "words").mapInArrow(steps, "lang string, toxic int, step bigint")
    return scored.groupBy("lang", "toxic", "step").count().toArrow().to_pandas()


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on every labelled text that has a word.

    Takes ``text`` and ``lang`` of ``documents`` and ``toxic`` (0 or 1) of ``labels`` by
    doc_id.  ``lang`` only serves to learn which words mark a language.  Words are
    counted, groups of texts are learned and thresholds are set by Spark over all
    texts; what is collected is bounded by the number of word hashes and languages.
    """
    # The labels are a few bytes a text; shipping them leaves the texts where they are.
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    learned = (
        documents.select(F.col("doc_id").cast("bigint"), "text", "lang")
        .join(F.broadcast(labels), "doc_id")
        .mapInArrow(_hashed, "doc_id bigint, words array<int>, lang string, toxic int")
        .where(F.size("words") > 0)
    )
    kinds = learned.groupBy("lang", "toxic").count().toArrow().to_pandas()
    names = sorted(kinds["lang"].dropna().unique())
    counts = _word_counts(learned)

    known = np.unique(counts["word"].to_numpy(dtype=np.int64))
    symbols = np.zeros(1 << HASH_BITS, dtype=np.int32)
    symbols[known] = np.arange(1, len(known) + 1)
    found = symbols[counts["word"].to_numpy(dtype=np.int64)]
    held = counts["count"].to_numpy(dtype=np.float64)
    shares = np.zeros((len(names), len(known) + 1))
    for k, name in enumerate(names):
        own = (counts["lang"] == name).to_numpy()
        texts = kinds["count"][kinds["lang"] == name].sum()
        shares[k] = np.bincount(found[own], weights=held[own], minlength=len(known) + 1) / texts
    marks = np.full(len(known) + 1, -1, dtype=np.int64)
    for k in range(len(names)):
        lead = shares[k] - np.delete(shares, k, axis=0).max(axis=0, initial=0)
        lead[0] = 0
        top = np.argsort(-lead)[:_MARKERS]
        marks[top[lead[top] > 0.05]] = k

    # Training starts from how much likelier each word is in toxic texts.
    lean = np.zeros(len(known) + 1)
    for label, sign in ((1, 1), (0, -1)):
        own = (counts["toxic"] == label).to_numpy()
        texts = kinds["count"][kinds["toxic"] == label].sum()
        lean += sign * np.log((1 + np.bincount(found[own], weights=held[own], minlength=len(known) + 1)) / (1 + texts))
    net = draw_net(np.random.default_rng(7), len(known) + 1, 2, WIDTHS, size=8, filters=FILTERS, lean=lean)
    net = _fit_groups(learned, int(kinds["count"].sum()), net, symbols)
    model = ToxicityModel(net, symbols, marks, np.zeros(len(names) + 1))
    if kinds["toxic"].nunique() == 2:
        scored = _count_scores(learned, model)
        model.thresholds[:] = _best_threshold(scored)
        for k, name in enumerate(names):
            own = scored[scored["lang"] == name]
            if own["toxic"].nunique() == 2:
                model.thresholds[k] = _best_threshold(own)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1, 0.5 being the threshold of the text's language) and predicted.

    Whole texts are scored.  Null and empty texts have no filter value above
    that of padding and score like a text of unknown words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            found = []
            for low, high in batches_of_texts(offsets):
                own = offsets[low : high + 1]
                words, _, _, firsts = hash_words(data[own[0] : own[-1]], own - own[0])
                found.append(_scores(model, model.symbols[words >> np.uint64(64 - HASH_BITS)], firsts))
            scores = 1 / (1 + np.exp(-np.clip(np.concatenate(found or [np.zeros(0)]).astype(np.float64), -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        score, "doc_id bigint, score double, predicted int"
    )
