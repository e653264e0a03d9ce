"""Columns with the names that operators use themselves, and texts that strain a tokenizer."""

from __future__ import annotations

import os

import numpy as np
import pytest

from fleet_delay.llm import fertility, language_id, order_minhash, secret_scan
from fleet_delay.llm.text_cnn import train

WORDS = "the quick brown fox jumps over a lazy dog while seven small birds watch from their old wooden fence near town"
# Fifty different words and more, so that the text passes the quality rules.
PROSE = " ".join(f"{word} {k} {word[::-1]}" for k, word in enumerate(WORDS.split()))
NAMES = ("secrets", "quality", "removed", "_removed", "row", "hits", "class_id", "Kept")


def _documents(spark, texts: list[str]):
    rows = [(k, text, *[f"{name} {k}" for name in NAMES]) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, ["doc_id", "text", *NAMES])


@pytest.fixture(scope="module")
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return fertility.read_vocabularies(os.environ["TOKENIZER_DIR"])


def test_redaction_leaves_no_secret_in_any_column(spark):
    # The password is made up for this test.
    documents = _documents(spark, [f"{PROSE} password=hunter22secret end", PROSE])
    clean = secret_scan.redact_secrets(documents)
    assert clean.columns == documents.columns
    rows = sorted(clean.collect())
    assert not any("hunter22secret" in str(value) for row in rows for value in row)
    assert [row["secrets"] for row in rows] == ["secrets 0", "secrets 1"]
    assert rows[1]["text"] == PROSE


def test_kept_documents_keep_all_columns(spark, vocabularies):
    documents = _documents(spark, [PROSE, "too short", PROSE])
    sound = fertility.keep_sound_documents(documents, vocabularies)
    assert sound.columns == documents.columns
    assert sorted(sound.collect()) == sorted(documents.where("doc_id <> 1").collect())
    single = order_minhash.keep_one_of_each(documents)
    assert single.columns == documents.columns
    assert sorted(single.collect()) == sorted(documents.where("doc_id < 2").collect())


def test_long_runs_of_one_character_are_measured(spark, vocabularies):
    texts = [" " * 1_000_000, "!" * 1_000_000, "a" * 1_000_000, "\n" * 1_000_000, f"{PROSE}{' ' * 1_000_000}{PROSE}"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {row["doc_id"]: row for row in fertility.quality_report(documents, vocabularies).collect()}
    assert [found[k]["n_words"] for k in range(5)] == [0, 1, 1, 0, 2 * len(PROSE.split())]
    assert all(0 < found[k]["n_tokens"] <= 1_001_000 for k in range(5))


def test_signs_that_are_no_letters_have_no_language(spark):
    rows = [np.frombuffer(text.encode(), dtype=np.uint8).astype(np.int64) for text in ("der Hund", "the dog")] * 8
    net = train(rows, np.array([0, 1] * 8), 256, 2, language_id.WIDTHS, filters=4, epochs=1)
    texts = ["½ ²", "Ⅷ ٣ 12", "__", "", None, "a½", "語"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {row["doc_id"]: row["lang_pred"] for row in language_id.predict_languages(documents, net, ["de", "en"]).collect()}
    assert [found[k] == language_id.UNDETERMINED for k in range(7)] == [True] * 5 + [False] * 2
