"""Licence notices in texts, found by the places of their rarest words.

Each notice is a template of words with mandatory key phrases.  The index posts
a template under its two rarest words, rarity being measured over all documents.
A document's licence words are looked up in the index; each posting fixes where
the template would begin.  The places on which both words agree remain, and the
key phrases are verified there.  Everything is a Spark expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of letters, digits and non-ASCII characters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence notice: all its words, and the phrases that must stand verbatim."""

    label: str
    words: str
    phrases: tuple[str, ...]


def _short(label: str, phrase: str) -> Notice:
    return Notice(label, phrase, (phrase,))


# Phrases that name a licence or claim rights.
BASE_NOTICES = (
    _short("cc-by", "cc by"),
    _short("gpl", "general public license"),
    _short("reserved", "all rights reserved"),
)
# Well-known licence names and the opening words of licence texts.
NOTICES = (
    _short("agpl", "gnu affero general public license"),
    _short("apache-2.0", "apache license version 2 0"),
    _short("cc-by-nc", "cc by nc"),
    _short("cc-by-nd", "cc by nd"),
    _short("cc-by-sa", "cc by sa"),
    _short("cc0", "cc0 1 0 universal"),
    _short("epl", "eclipse public license"),
    _short("gpl-2.0", "gnu general public license version 2"),
    _short("gpl-3.0", "gnu general public license version 3"),
    _short("lgpl", "gnu lesser general public license"),
    _short("mit", "mit license"),
    _short("mpl", "mozilla public license"),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        ("redistribution and use in source and binary forms", "are permitted"),
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee",
        ("permission to use copy modify", "distribute this software for any purpose"),
    ),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        ("permission is hereby granted free of charge", "obtaining a copy"),
    ),
    Notice(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        ("free and unencumbered software", "public domain"),
    ),
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS, -1), "")


def _any_case(words: set[str]) -> str:
    """A pattern for texts that hold one of the words, to pass over all others."""
    return r"(?i)(?<![0-9A-Za-z])(?:" + "|".join(sorted(words)) + r")(?![0-9A-Za-z])"


def word_rarity(documents: DataFrame, notices: tuple[Notice, ...]) -> dict[str, float]:
    """Inverse document frequency over all documents of the words of key phrases.

    A document has a word if the letters occur in it, in lower case.  The result
    has one entry per word of the notices, whatever the input.
    """
    vocabulary = sorted({word for notice in notices for phrase in notice.phrases for word in phrase.split()})
    found = documents.select(
        F.count(F.lit(1)), *[F.count_if(F.contains(F.col("text"), F.lit(word))) for word in vocabulary]
    ).first()
    return {word: math.log((found[0] + 1) / (count + 1)) for word, count in zip(vocabulary, found[1:], strict=True)}


def find_notices(documents: DataFrame, rarity: dict[str, float], notices: tuple[Notice, ...]) -> DataFrame:
    """doc_id, n_words and ``places`` of licence notices, one row per row of ``documents``.

    ``places`` is an array of (start, notice, share): the word at which the
    notice begins, its position in ``notices`` and the share of its words that
    stand where the template has them.  Null and empty texts have no places.
    """
    rarest, second = [], []
    for number, notice in enumerate(notices):
        words = notice.words.split()
        # The rarest words of the mandatory phrases; of equal ones, the longest.
        within = [(k, phrase) for phrase in notice.phrases for k in [_find(words, phrase.split())]]
        offsets = {k + j for k, phrase in within for j in range(len(phrase.split()))}
        ranked = sorted(offsets, key=lambda i: (-rarity.get(words[i], 0.0), -len(words[i]), i))
        for postings, offset in ((rarest, ranked[0]), (second, ranked[:2][-1])):
            postings.append((words[offset], offset, number))
    looked_up = {word for word, _, _ in rarest + second}

    def begins(words: Column) -> Column:
        """Where the postings of both words of a template agree that it begins."""
        marked = F.transform(words, lambda w, i: F.struct(F.lower(w).alias("word"), i.cast("bigint").alias("at")))
        marked = F.filter(marked, lambda m: m["word"].isin(*sorted(looked_up)))

        def posted(marked: Column, postings: list[tuple[str, int, int]]) -> Column:
            # Start and template in one number, which Spark intersects by hashing.
            def of_word(m: Column) -> Column:
                return F.array_compact(F.array(*[
                    F.when((m["word"] == word) & (m["at"] >= offset), (m["at"] - offset) * len(notices) + number)
                    for word, offset, number in postings
                ]))

            return F.flatten(F.transform(marked, of_word))

        agreed = F.transform(F.array(marked), lambda m: F.array_intersect(posted(m, rarest), posted(m, second)))[0]
        return F.transform(agreed, lambda code: F.struct(
            F.floor(code / len(notices)).cast("int").alias("start"), (code % len(notices)).cast("int").alias("notice")
        ))

    def verified(words: Column, begin: Column) -> Column:
        """Whether all key phrases of the template stand at their places."""
        checks = F.lit(False)
        for number, notice in enumerate(notices):
            fits = F.lit(True)
            for phrase in notice.phrases:
                at = _find(notice.words.split(), phrase.split())
                fits = fits & (_joined(words, begin["start"] + at, len(phrase.split())) == phrase)
            checks = F.when(begin["notice"] == number, fits).otherwise(checks)
        return checks

    def share(words: Column, begin: Column) -> Column:
        value = F.lit(0.0)
        for number, notice in enumerate(notices):
            template = F.array(*[F.lit(w) for w in notice.words.split()])
            there = F.slice(words, begin["start"] + 1, len(notice.words.split()))
            same = F.size(F.filter(F.zip_with(template, there, lambda a, b: a == F.lower(b)), lambda x: F.coalesce(x, F.lit(False))))
            value = F.when(begin["notice"] == number, same / F.size(template)).otherwise(value)
        return value

    def places(words: Column) -> Column:
        return F.transform(
            F.filter(begins(words), lambda b: verified(words, b)),
            lambda b: F.struct(b["start"].alias("start"), b["notice"].alias("notice"), share(words, b).alias("share")),
        )

    none = F.expr("cast(array() as array<struct<start:int,notice:int,share:double>>)")
    may_match = F.coalesce(F.regexp_like("text", F.lit(_any_case({word for word, _, _ in rarest}))), F.lit(False))
    # The words are split once: a lambda reads the one element of an array.
    found = F.transform(
        F.array(_words(F.col("text"))),
        lambda words: F.struct(
            F.size(words).cast("bigint").alias("n_words"), F.when(may_match, places(words)).otherwise(none).alias("places")
        ),
    )[0]
    return documents.select("doc_id", found.alias("found")).select("doc_id", "found.n_words", "found.places")


def _find(words: list[str], phrase: list[str]) -> int:
    return next(k for k in range(len(words)) if words[k : k + len(phrase)] == phrase)


def _joined(words: Column, start: Column, count: int) -> Column:
    return F.lower(F.array_join(F.slice(words, start + 1, count), " "))


def license_report(documents: DataFrame) -> DataFrame:
    """Licence notices of every document.

    Returns doc_id, n_words, n_base (places of the base phrases), first_word and
    last_word (their first and last start, null without any), base_labels and
    labels (distinct, sorted, comma-joined) and score (the best share of a
    notice's words in place; 0 without a notice).
    """
    notices = BASE_NOTICES + NOTICES
    found = find_notices(documents, word_rarity(documents, notices), notices)
    names = F.array(*[F.lit(notice.label) for notice in notices])
    starts = F.transform("base", lambda p: p["start"])

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: F.get(names, p["notice"])))), ",")

    return found.withColumn("base", F.filter("places", lambda p: p["notice"] < len(BASE_NOTICES))).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min(starts).cast("bigint").alias("first_word"),
        F.array_max(starts).cast("bigint").alias("last_word"),
        labels("base").alias("base_labels"),
        labels("places").alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )
