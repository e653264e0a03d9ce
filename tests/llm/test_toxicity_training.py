"""The toxicity model learns from every labelled text."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from fleet_delay.llm import toxicity
from fleet_delay.llm.hashed_words import hash_of
from fleet_delay.llm.text_cnn import draw_net


def test_words_of_long_texts_are_learned(spark, monkeypatch):
    # Made-up texts, dealt into several groups; only texts of 2,100 words hold the abusive word.
    monkeypatch.setattr(toxicity, "GROUP_TEXTS", 50, raising=False)
    draw = random.Random(5)
    plain = [["".join(draw.choice("abcde") for _ in range(2)) for _ in range(30)] for _ in range(200)]
    rows = [(k, " ".join(words * 70 + ["nastyword"] if k % 10 == 0 else words), "xa", int(k % 10 == 0)) for k, words in enumerate(plain)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    model = toxicity.train_toxicity_model(table, table.select("doc_id", "toxic"))
    symbol = model.symbols[hash_of("nastyword") >> (64 - toxicity.HASH_BITS)]
    assert symbol > 0
    assert model.net.embedding[symbol, 0] > 3


def test_memory_of_scores_is_bounded():
    draw = np.random.default_rng(3)
    net = draw_net(draw, 1000, 2, toxicity.WIDTHS, size=8, filters=toxicity.FILTERS)
    symbols = draw.integers(0, 1000, 1 << toxicity.HASH_BITS, dtype=np.int32)
    model = toxicity.ToxicityModel(net, symbols, np.full(1000, -1), np.zeros(1))
    lengths = draw.integers(1, 800, 5000)
    firsts = np.concatenate([[0], np.cumsum(lengths)])
    hashes = draw.integers(0, 1 << toxicity.HASH_BITS, firsts[-1], dtype=np.int32)
    tracemalloc.start()
    odds = toxicity._list_scores(model, pa.ListArray.from_arrays(firsts.astype(np.int32), hashes))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60_000_000  # two million words at once take over 300 MB
    whole = toxicity._scores(model, symbols[hashes], firsts)
    assert np.allclose(odds, whole, atol=1e-5)
