"""Run search, nearest vectors and lexical search against plain Python versions, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fleet_delay.llm import impact_treap, nearest_vectors, periodic_runs

ODD_TEXTS = [None, "", " ", "!!", "word", "日本 語", "a\n\na\nb", "x" * 3000, "a b c a b c", "a " * 5, "a " * 6]


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs by their definition."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start : start + length]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if length >= max(6, 4 * period) and end > start and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


def _repetitive_texts(count: int) -> list[str]:
    draw = random.Random(3)
    texts = []
    for _ in range(count):
        words: list[str] = []
        while len(words) < draw.randint(0, 90):
            words += [draw.choice("abc") for _ in range(draw.randint(1, 9))] * draw.randint(1, 7)
        texts.append(draw.choice([" ", "\n", "\t "]).join(words))
    return texts


def test_runs_and_collapsed_texts_follow_the_definition(spark):
    texts = [*ODD_TEXTS, *_repetitive_texts(400), "again " * 100_000]
    rows = [(k, text, "kept", k % 3, None) for k, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, collapsed int, row string")
    report = {row["doc_id"]: row for row in periodic_runs.run_report(documents.repartition(3)).collect()}
    collapsed = {row["doc_id"]: row for row in periodic_runs.collapse_runs(documents).collect()}
    assert len(report) == len(collapsed) == len(texts)
    for number, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        row = report[number]
        assert [tuple(run) for run in row["runs"]] == runs
        longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
        assert (row["start"], row["length"], row["period"]) == longest
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(word for i, word in enumerate(words) if i not in dropped)
        assert collapsed[number].asDict() == {
            "doc_id": number, "text": kept, "runs": "kept", "collapsed": number % 3, "row": None,
        }
    assert periodic_runs.run_report(documents.limit(0)).count() == 0


def _nearest(rows: list[tuple[int, list]], query: int, count: int) -> list[tuple[int, float]]:
    own = np.array(dict(rows)[query], dtype=float)
    scores = []
    for number, vector in rows:
        v = np.array(vector, dtype=float)
        if number != query and len(v) == len(own):
            scores.append((-float(own @ v / np.sqrt((own @ own) * (v @ v))), number))
    return [(number, -score) for score, number in sorted((round(s, 12), n) for s, n in scores)[:count]]


def test_nearest_vectors_are_found_and_scored(spark):
    draw = np.random.default_rng(5)
    sound = [(k, [float(np.float32(x)) for x in draw.normal(size=48)]) for k in range(1500)]
    copies = [(2000 + k, sound[0][1]) for k in range(40)]
    odd = [(3000, None), (3001, []), (3002, [0.0] * 48), (3003, [None] + [1.0] * 47), (3004, [float("nan")] * 48),
           (3005, [float("inf")] * 48), (None, [1.0] * 48)]
    vectors = spark.createDataFrame(sound + copies + odd, "vec_id bigint, embedding array<float>")
    found: dict[int, list] = {}
    queries = vectors.where("vec_id % 50 = 0 or vec_id is null")
    for row in nearest_vectors.nearest_vectors(queries, vectors.repartition(3), query_block=20).collect():
        found.setdefault(row["query_id"], []).append((row["rank"], row["vec_id"], row["score"]))
    assert set(found) == {number for number, _ in sound + copies if number % 50 == 0}
    hits = total = 0
    for query, own in found.items():
        own.sort()
        assert [rank for rank, _, _ in own] == [1, 2, 3, 4, 5]
        best = _nearest(sound + copies, query, 5)
        hits += len({number for _, number, _ in own} & {number for number, _ in best})
        total += 5
        scores = dict(_nearest(sound + copies, query, len(sound) + len(copies)))
        assert all(score == pytest.approx(scores[number], abs=1e-9) for _, number, score in own)
    assert hits >= 0.9 * total
    # Equal vectors go by their ids.
    assert [number for _, number, _ in found[0]] == [2000, 2001, 2002, 2003, 2004]


def test_few_vectors_are_all_found(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [-1.0, 0.0, 0.0]), (2, [-1.0, 0.0, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest_vectors.nearest_vectors(vectors, vectors).collect()
    own = [(row["rank"], row["vec_id"], row["score"]) for row in found if row["query_id"] == 1]
    assert sorted(own) == [(1, 3, 0.0), (2, 2, -1.0), (3, 2, -1.0)]
    assert not [row for row in found if row["query_id"] == 4]
    assert nearest_vectors.nearest_vectors(vectors.limit(0), vectors).count() == 0
    assert nearest_vectors.nearest_vectors(vectors, vectors.limit(0)).count() == 0


def _terms(text: str | None) -> list[str]:
    return [
        re.sub("[A-Z]", lambda m: m.group().lower(), word)
        for word in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def _ranked(documents: list[tuple[int, str | None]], item: set[str], count: int) -> list[tuple[int, int, int]]:
    held = [(number, Counter(_terms(text))) for number, text in documents if _terms(text)]
    words = sum(sum(counts.values()) for _, counts in held)
    scores = []
    for number, counts in held:
        length = 10 + 90 * sum(counts.values()) * len(held) // words
        score = 0
        for term in item & set(counts):
            documents_with = sum(term in other for _, other in held)
            weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * documents_with + 1)))
            score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * length))
        if score > 0:
            scores.append((-score, number))
    return [(rank, number, -score) for rank, (score, number) in enumerate(sorted(scores)[:count], start=1)]


def test_lexical_search_ranks_as_brute_force(spark):
    draw = random.Random(9)
    vocabulary = ["".join(draw.choice("abcdé") for _ in range(draw.randint(1, 4))) for _ in range(120)]
    prose = [" ".join(draw.choice(vocabulary[: draw.choice([8, 120])]) for _ in range(draw.randint(1, 60))) for _ in range(300)]
    texts = [*ODD_TEXTS, *prose, *[prose[0]] * 30, prose[1].upper()]
    documents = list(enumerate(texts))
    items = [(k, text) for k, text in enumerate([*ODD_TEXTS, *prose[:20], "none-of-these"])] + [(11, "abc A"), (None, "ab")]
    table = spark.createDataFrame(documents, "doc_id bigint, text string").repartition(4)
    index = impact_treap.build_index(table)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found: dict[int, list] = {}
    for row in impact_treap.search_index(index, benchmark).collect():
        found.setdefault(row["item_id"], []).append((row["rank"], row["doc_id"], row["score"]))
    terms: dict[int, set[str]] = {}
    for number, text in items:
        terms.setdefault(number, set()).update(_terms(text))
    for number, own in terms.items():
        assert sorted(found.get(number, [])) == _ranked(documents, own, 10), number
    assert impact_treap.search_index(impact_treap.build_index(table.limit(0)), benchmark).count() == 0
    assert impact_treap.search_index(index, benchmark.limit(0)).count() == 0
