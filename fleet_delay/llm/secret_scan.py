"""Secrets in texts: known credential forms and strings of high entropy.

Everything is a Spark expression.  Spans count characters (code points) from 0,
their end excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_delay.llm.column_names import unused_name

KINDS = ("assign", "access", "hex", "entropy")

_VALUE = "[A-Za-z0-9+/_.=-]"
_ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = "AKIA[A-Z0-9]{16,}"
_HEX = "[0-9a-f]{24,}"
# Candidate strings for the entropy test, from the start of a run of such
# characters.  A longer run is tested in pieces, each from the end of the last.
_CANDIDATE = (
    r"(?:(?<![A-Za-z0-9+/_=-])|\G(?!^))[A-Za-z0-9+/_=-]{20,256}"
    "(?:[A-Za-z0-9+/_=-]{1,19}(?![A-Za-z0-9+/_=-]))?"
)
# What is tested of a candidate that is partly known or allowed.
_SEGMENT = "(?<![A-Za-z0-9+])[A-Za-z0-9+]{20,}"

WINDOW = 20
# Lowest entropy, in bits a character, of a window that looks random, by the
# characters that the candidate is made of.
THRESHOLDS = {"hex": 3.0, "letters_and_digits": 3.7}
# Candidates that are random or long by nature but no secrets.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$",  # UUID
    r"(?i)example|sample|placeholder|x{6}|0{8}|abcdefgh|12345678",
    r"^[A-Za-z]*(?:[/_-][A-Za-z]*)+$",  # words joined by signs
    r"^(?:/[A-Za-z0-9._-]{1,16}){2,}/?$",  # file path
)


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """Places of all matches, as structs of start, rank, end and the matched text."""
    # The lengths of what stands between the matches give their places.
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.expr("struct(0 as at, cast(array() as array<struct<start:int,rank:int,end:int,found:string>>) as spans)")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.char_length(pair["hit"])
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), pair["hit"].alias("found")
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    found = F.aggregate(pairs, empty, step, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(empty["spans"])


def _count_weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def _random_part(found: Column) -> Column:
    """First and last character covered by windows whose entropy is high enough.

    The window moves by one character.  Its entropy is log2(w) - s / w, s being
    the sum of n * log2(n) over the counts n of its characters; a step changes
    the counts of the entering and the leaving character only.
    """
    threshold = F.when(found.rlike("^[0-9A-Fa-f]+$"), F.lit(THRESHOLDS["hex"])).otherwise(
        F.lit(THRESHOLDS["letters_and_digits"])
    )
    most = (F.log2(F.lit(float(WINDOW))) - threshold) * WINDOW
    start = F.expr("struct(0D as s, -1 as first, -1 as last)")

    def count(within: Column, char: Column) -> Column:
        return F.char_length(within) - F.char_length(F.replace(within, char, F.lit("")))

    def step(state: Column, i: Column) -> Column:
        kept = F.substring(found, F.greatest(i - WINDOW + 1, F.lit(1)), F.least(i - 1, F.lit(WINDOW - 1)))
        enters, leaves = F.substring(found, i, F.lit(1)), F.substring(found, i - WINDOW, F.lit(1))
        entering, leaving = count(kept, enters), count(kept, leaves)
        less = F.when(i > WINDOW, _count_weight(leaving + 1) - _count_weight(leaving)).otherwise(F.lit(0.0))
        s = state["s"] - less + _count_weight(entering + 1) - _count_weight(entering)
        hot = (i >= WINDOW) & (s <= most)
        return F.struct(
            s.alias("s"),
            F.when(hot & (state["first"] < 0), i - WINDOW).otherwise(state["first"]).alias("first"),
            F.when(hot, i).otherwise(state["last"]).alias("last"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.char_length(found)), start, step)


def _entropy_spans(text: Column, known: Column) -> Column:
    """Random-looking strings outside the known spans."""

    def candidate(span: Column) -> Column:
        found = span["found"]
        allowed = F.lit(False)
        for pattern in ALLOWED:
            allowed = allowed | found.rlike(pattern)
        mixed = found.rlike("[0-9]") & found.rlike("[A-Za-z]")
        covered = F.exists(known, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
        return mixed & ~allowed & ~covered

    def segments(span: Column) -> Column:
        """The parts of a string between signs, each at its place in the text."""
        return F.transform(_spans(span["found"], _SEGMENT, "entropy"), lambda part: F.struct(
            (span["start"] + part["start"]).alias("start"), part["rank"].alias("rank"),
            (span["start"] + part["end"]).alias("end"), part["found"].alias("found"),
        ))

    def tested(span: Column) -> Column:
        return F.when(candidate(span), F.array(span)).otherwise(F.filter(segments(span), candidate))

    def narrowed(span: Column) -> Column:
        part = F.transform(F.array(_random_part(span["found"])), lambda p: F.struct(
            (span["start"] + p["first"]).alias("start"), span["rank"].alias("rank"),
            (span["start"] + p["last"]).alias("end"), span["found"].alias("found"),
        ))
        return part[0]

    spans = F.transform(F.flatten(F.transform(_spans(text, _CANDIDATE, "entropy"), tested)), narrowed)
    return F.filter(spans, lambda s: s["end"] > s["start"])


def find_secrets(documents: DataFrame, column: str = "secrets") -> DataFrame:
    """``documents`` with ``column``, the ordered spans found in each text.

    It is an array of (start, rank, end, found), rank being the place in
    ``KINDS``; it replaces a column of that name.  Null and empty texts have an
    empty array.  Known forms are matched from the left without overlap within
    a kind.  Strings of high entropy are added where no known form stands and no
    allowed form explains them; of a string that is partly so, the other parts
    between signs are tested.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    long_enough = F.filter(
        _spans(text, _ASSIGN, "assign"),
        lambda s: F.char_length(F.regexp_extract(s["found"], _ASSIGN, 2)) >= 6,
    )
    known = F.concat(long_enough, _spans(text, _ACCESS, "access"), _spans(text, _HEX, "hex"))
    # Each step is a one-element array, so that later steps read its value once made.
    found = F.transform(F.array(known), lambda k: F.array_sort(F.concat(k, _entropy_spans(text, k))))[0]
    return documents.withColumn(column, found)


def redact_secrets(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; other texts stay as they are.

    All columns and rows stay, whatever their names, and the found spans are in none of them.
    """
    columns = documents.columns
    found = unused_name(documents, "secrets")
    marked = find_secrets(documents, found)

    def outer(spans: Column) -> Column:
        # A span inside the reach of an earlier one adds nothing or extends it.
        def step(kept: Column, span: Column) -> Column:
            end = F.when(F.size(kept) > 0, F.element_at(kept, -1)["end"]).otherwise(F.lit(-1))
            grown = F.struct(F.element_at(kept, -1)["start"].alias("start"), F.greatest(end, span["end"]).alias("end"))
            alone = F.struct(span["start"].alias("start"), span["end"].alias("end"))
            joined = F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(grown))
            return F.when(span["start"] < end, joined).otherwise(F.concat(kept, F.array(alone)))

        return F.aggregate(spans, F.expr("cast(array() as array<struct<start:int,end:int>>)"), step)

    def rebuilt(spans: Column) -> Column:
        before = F.transform(
            spans,
            lambda s, i: F.transform(
                F.array(F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(F.lit(0))),
                lambda start: F.substring(F.col("text"), start + 1, s["start"] - start),
            )[0],
        )
        rest = F.substring(F.col("text"), F.element_at(spans, -1)["end"] + 1, F.char_length("text"))
        return F.array_join(F.concat(before, F.array(rest)), mark)

    text = F.when(F.size(found) > 0, F.transform(F.array(outer(F.col(found))), rebuilt)[0]).otherwise(F.col("text"))
    return marked.withColumn("text", text).select(*[F.col(f"`{c}`") for c in columns])


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ","
    )


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document the number of secrets of each known form, a digest of their places and all spans."""
    spans = F.col("secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["rank"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    known = F.filter(spans, lambda s: s["rank"] < KINDS.index("entropy"))
    return find_secrets(documents.select("doc_id", "text")).select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )
