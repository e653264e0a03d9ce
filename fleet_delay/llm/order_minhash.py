"""Near-duplicate texts by order min-hash, verified by banded alignment.

A text is a row of shingles of five words, each labelled with its occurrence in
the text.  A sketch takes the two shingles with the smallest hashes and keeps
their order in the text, so moved passages change it.  Texts that share a sketch
are candidates; an alignment decides.  Where many texts share a sketch, their rare
shingles tell which of them can be similar.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_delay.llm.column_names import unused_name
from fleet_delay.llm.hashed_words import batches_of_texts, hash_runs, hash_words, mix, text_bytes
from fleet_delay.llm.linked_groups import group_ids, written
from fleet_delay.session import run_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At a similarity of 0.8 a pair shares one sketch with a chance of about 0.6,
# and at least one of 14 with all but 1 in 400,000.
SKETCHES = 14

# Rarer shingles that a rare shingle's row names, to tell pairs that meet there already.
RARER = 8
# Columns of 64 bits each, which tell how many shingles two texts differ in at least.
PARITIES = [f"parity_{k}" for k in range(8)]

_MULTIPLIERS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def labelled_shingles(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of all texts in order and each text's first one.

    A shingle's hash covers its words and how often they occurred before in the
    text.  A text of fewer than five words is one shingle; one without words has none.
    """
    counts = np.diff(firsts)
    text = np.repeat(np.arange(len(counts)), counts)
    left = firsts[1:][text] - np.arange(len(words))  # words from here to the end of the text
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS - 1, dtype=np.uint64)])
    hashes = hash_runs(padded, SHINGLE_WORDS)
    for k in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        own = words[firsts[k] : firsts[k + 1]]
        hashes[firsts[k]] = hash_runs(own, len(own))[0]
    keep = (left >= SHINGLE_WORDS) | (np.arange(len(words)) == firsts[text])
    hashes, text = hashes[keep], text[keep]
    keys = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]]) if len(keys) else np.zeros(0, dtype=bool)
    run_starts = np.flatnonzero(new)
    occurrence = np.empty(len(keys), dtype=np.uint64)
    occurrence[order] = np.arange(len(keys)) - np.repeat(run_starts, np.diff(np.append(run_starts, len(keys))))
    return mix(hashes + occurrence * np.uint64(0x9E3779B97F4A7C15)), np.searchsorted(text, np.arange(len(firsts)))


def order_sketches(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One row of sketches for each text; every text has at least one shingle."""
    bits = np.uint64(max(int(len(shingles)).bit_length(), 1))
    place = np.arange(len(shingles), dtype=np.uint64)
    found = np.empty((len(firsts) - 1, SKETCHES), dtype=np.uint64)
    for k, multiplier in enumerate(_MULTIPLIERS):
        # The place in the low bits tells where a minimum stands.
        ranks = (shingles * multiplier) >> bits << bits | place
        mask = (np.uint64(1) << bits) - np.uint64(1)
        first = (np.minimum.reduceat(ranks, firsts[:-1]) & mask).astype(np.int64)
        ranks[first] = np.uint64(2**64 - 1)
        second = np.minimum.reduceat(ranks, firsts[:-1])
        second = np.where(second == np.uint64(2**64 - 1), first, (second & mask).astype(np.int64))
        early, late = np.minimum(first, second), np.maximum(first, second)
        found[:, k] = mix(shingles[early] * np.uint64(3) + mix(shingles[late] + np.uint64(k)))
    return found


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for low, high in batches_of_texts(offsets):
            own = offsets[low : high + 1]
            words, _, _, firsts = hash_words(data[own[0] : own[-1]], own - own[0])
            full = np.flatnonzero(np.diff(firsts) > 0)
            if not len(full):
                continue
            # Two sums over words and places stand for the word sequence.
            place = np.arange(len(words)) - np.repeat(firsts[:-1], np.diff(firsts))
            marked = mix(words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            starts = firsts[full]
            contents = [np.add.reduceat(x, starts).view(np.int64) for x in (marked, mix(marked))]
            shingles, first_shingles = labelled_shingles(words, firsts)
            sketches = order_sketches(shingles, np.append(first_shingles[full], len(shingles)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(full + low)),
                    *map(pa.array, contents),
                    pa.ListArray.from_arrays(
                        np.arange(len(full) + 1, dtype=np.int32) * SKETCHES, sketches.view(np.int64).reshape(-1)
                    ),
                ],
                ["doc_id", "content_a", "content_b", "sketches"],
            )


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for low, high in batches_of_texts(offsets):
            own = offsets[low : high + 1]
            words, _, _, firsts = hash_words(data[own[0] : own[-1]], own - own[0])
            shingles, first_shingles = labelled_shingles(words, firsts)
            short = (shingles >> np.uint64(32)).astype(np.uint32).view(np.int32)
            rows = pa.ListArray.from_arrays(first_shingles.astype(np.int32), short)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(low, high - low), rows], ["id", "shingles"])


def aligned_similarity(left: np.ndarray, right: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that match in order, as a share of all shingles of both texts; 0 below ``least``.

    The band holds every match that an alignment of that similarity can use: a
    match further off its place leaves too many shingles without a partner.
    """
    _, i, j = np.intersect1d(left, right, return_indices=True)
    total = len(left) + len(right)
    if len(i) < least * (total - len(i)):
        return 0.0
    band = math.ceil((1 - least) * total)
    inside = np.abs(i - j) <= band
    row = j[inside][np.argsort(i[inside], kind="stable")]
    if (np.diff(row) > 0).all():
        matched = len(row)
    else:
        tails: list[int] = []
        for value in row.tolist():
            k = bisect_left(tails, value)
            tails[k : k + 1] = [value]
        matched = len(tails)
    similarity = matched / (total - matched)
    return similarity if similarity >= least else 0.0


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = batch.column("left"), batch.column("right")
        linked = [
            k
            for k in range(len(batch))
            if aligned_similarity(left[k].values.to_numpy(), right[k].values.to_numpy()) > 0
        ]
        yield batch.select(["a", "b"]).take(pa.array(linked, pa.int64()))


def _in_shared(members: DataFrame) -> DataFrame:
    """Rows whose sketch is that of several texts, with the number of these texts."""
    shared = members.groupBy("sketch").agg(F.count(F.lit(1)).alias("n_texts")).where("n_texts > 1")
    return members.join(shared, "sketch")


def _rare_rows(texts: DataFrame) -> DataFrame:
    """Each text (id, group_id, shingles) under its rarest shingles: shingle, id, group_id, length, lone, place, rarer and PARITIES.

    ``place`` counts the text's shingles from the rarest on.  Linked texts share at
    least ``SIMILARITY`` of the longer one's shingles, so the rarest shingle that they
    share is among those listed for both: any later one would leave too few.
    Shingles of a single text find no partner and are left out.  ``rarer`` holds the
    text's first ``RARER`` listed shingles that stand before this one, ``lone`` the number
    of those left out.  Each bit of ``PARITIES`` tells whether an odd number of the text's
    other shingles fall on it: two texts differ in at least as many shingles as in bits.
    """
    every = texts.select("id", "group_id", F.array_distinct("shingles").alias("shingles")).select(
        "id", "group_id", F.size("shingles").alias("length"), F.explode("shingles").alias("shingle")
    )
    common = every.groupBy("shingle").agg(F.count(F.lit(1)).alias("n_texts")).where("n_texts > 1")
    bit = F.expr("shiftleft(1L, shiftright(shingle, 3) & 63)")
    parities = [
        F.coalesce(F.bit_xor(F.when(F.col("shingle").bitwiseAND(7) == k, bit)), F.lit(0).cast("bigint")).alias(name)
        for k, name in enumerate(PARITIES)
    ]
    ranked = (
        every.join(common, "shingle")
        .groupBy("id", "group_id", "length")
        .agg(F.array_sort(F.collect_list(F.struct("n_texts", "shingle"))).alias("own"), *parities)
        .withColumn("lone", F.col("length") - F.size("own"))
    )
    listed = F.col("length") - F.ceil(SIMILARITY * F.col("length") - 1e-6) + 1 - F.col("lone")
    head = F.slice("own", F.lit(1), F.greatest(listed, F.lit(0)).cast("int"))
    first = F.slice(F.col("own.shingle"), 1, RARER).alias("first")
    listing = F.posexplode(head).alias("at", "rare")
    return ranked.select("id", "group_id", "length", "lone", *PARITIES, first, listing).select(
        "rare.shingle",
        "id",
        "group_id",
        "length",
        "lone",
        (F.col("lone") + F.col("at")).alias("place"),
        F.slice("first", F.lit(1), F.least("at", F.lit(RARER))).alias("rarer"),
        *PARITIES,
    )


def _possible_pairs(texts: DataFrame, folder: str) -> DataFrame:
    """All pairs (a, b) of ``texts`` of different groups that can be similar, by their rarest common shingle."""
    rows = written(_rare_rows(texts), f"{folder}/rare")
    # Texts of a shingle's largest group are compared with those outside it only.
    main = (
        rows.groupBy("shingle", "group_id")
        .count()
        .groupBy("shingle")
        .agg(F.max_by("group_id", F.struct("count", "group_id")).alias("main"), F.count(F.lit(1)).alias("n_groups"))
        .where("n_groups > 1")
        .select("shingle", "main")
    )
    rows = written(rows.join(main, "shingle"), f"{folder}/open")
    left, right = rows.where("group_id <> main").alias("l"), rows.alias("r")
    least = SIMILARITY / (1 + SIMILARITY)
    differing = " + ".join(["l.lone + r.lone", *[f"bit_count(l.{name} ^ r.{name})" for name in PARITIES]])
    # Two texts that share several rare shingles meet under the rarest one.
    return (
        left.join(right, "shingle")
        .where("l.group_id <> r.group_id and (r.group_id = r.main or l.id < r.id)")
        .where(f"least(l.length - l.place, r.length - r.place) >= {least} * (l.length + r.length) - 1e-6")
        .where(f"{differing} <= {1 - 2 * least} * (l.length + r.length) + 1e-6")
        .where("not arrays_overlap(l.rarer, r.rarer)")
        .select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b"))
        .distinct()
    )


def _linked(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar."""
    return (
        pairs.join(shingles.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(shingles.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
        .select("a", "b", "left", "right")
        .mapInArrow(_verify, "a bigint, b bigint")
    )


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """The class of near-duplicates of each document: doc_id, class_id and n_links.

    class_id is the smallest doc_id among all texts connected by links, a link
    being an aligned similarity of 0.8 or more, or equal words.  n_links counts
    the verified links of a document's text to other texts.  Texts without words
    (null and empty ones too) stand alone, with their own id; so do rows without an
    id.  Repeated rows each keep a row.

    In every group of texts with the same sketch one leader is compared with the
    others first.  The leader is the text whose sketches the most texts share: the
    original among its altered copies.  Texts of groups that then still hold several
    classes are compared with every text of another class that can be similar.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "near_duplicates")
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    sketches = written(
        texts.where("doc_id is not null").mapInArrow(
            _sketch, "doc_id bigint, content_a bigint, content_b bigint, sketches array<bigint>"
        ),
        f"{folder}/sketches",
    )
    # One text of each set of exact copies stands for all.
    distinct = sketches.groupBy("content_a", "content_b").agg(
        F.min("doc_id").alias("id"), F.min("sketches").alias("sketches")
    )
    members = written(_in_shared(distinct.select("id", F.explode("sketches").alias("sketch"))), f"{folder}/members")
    central = written(members.groupBy("id").agg(F.sum("n_texts").alias("central")), f"{folder}/central")
    shingles = written(
        texts.join(central.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").mapInArrow(
            _shingle_rows, "id bigint, shingles array<int>"
        ).dropDuplicates(["id"]),
        f"{folder}/shingles",
    )

    leaders = members.join(central, "id").groupBy("sketch").agg(F.max_by("id", F.struct("central", "id")).alias("leader"))
    led = members.join(leaders, "sketch").where("id <> leader")
    led = led.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()
    first = written(_linked(written(led, f"{folder}/led"), shingles), f"{folder}/first_links")
    groups = group_ids(first, f"{folder}/first_groups")

    classed = members.join(groups, "id", "left").select("sketch", "id", F.coalesce("group_id", "id").alias("group_id"))
    several = classed.groupBy("sketch").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high")).where("low < high")
    apart = classed.join(several, "sketch", "left_semi").select("id", "group_id").distinct()
    apart = written(shingles.join(apart, "id"), f"{folder}/apart")
    pairs = written(_possible_pairs(apart, folder), f"{folder}/pairs")
    links = first.union(written(_linked(pairs, shingles), f"{folder}/links"))
    groups = group_ids(links, f"{folder}/groups")

    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n_links"))
    classed_texts = (
        distinct.select("content_a", "content_b", "id")
        .join(groups, "id", "left")
        .join(degrees, "id", "left")
        .select("content_a", "content_b", F.coalesce("group_id", "id").alias("class_id"), "n_links")
    )
    classes = (
        sketches.select("doc_id", "content_a", "content_b")
        .join(classed_texts, ["content_a", "content_b"])
        .groupBy("doc_id")
        .agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    )
    return (
        documents.select(F.col("doc_id").cast("bigint"))
        .join(classes, "doc_id", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"))
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` without all but one text of each class of near-duplicates.

    The document with the smallest doc_id of a class stays, rows that repeat its id included.
    """
    name = unused_name(documents, "removed")
    removed = group_near_duplicates(documents).where("class_id <> doc_id").select(F.col("doc_id").alias(name))
    return documents.join(removed.distinct(), F.col("doc_id") == F.col(name), "left_anti")
