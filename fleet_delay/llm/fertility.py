"""Quality rules on how well public tokenizer vocabularies fit a text.

Prose of a language that a vocabulary knows takes few tokens a character, hardly
any byte fallback and a wide mix of tokens.  Noise, mark-up and repetition leave
these bands.  Plain counts of words, symbols and repetition come along.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleet_delay.llm.column_names import unused_name
from fleet_delay.llm.hashed_words import batches_of_texts, hash_runs, hash_words, mix, text_bytes

# How the byte-level vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same splits never fall inside these units, so each unit is encoded once.
_UNITS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
_CACHED_UNITS = 150_000
# The tokenizer gets longer units in parts: its matching uses stack for every character.
_LONGEST_UNIT = 4096

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Band:
    """What a script's texts keep to; texts outside are rejected."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_entropy: float  # bits a token, for texts long enough to show it


# By the script of most letters.  Scripts without spaces take a token or more a character.
BANDS = {
    "latin": Band(1.3, 12.0, 0.10, 3.5),
    "other": Band(0.3, 12.0, 0.60, 3.0),
}
_SYMBOLS = re.compile(rb"[#*$%&|<>]")
_MAX_SYMBOLS_A_WORD = 0.1
_MAX_DUPLICATE_LINE_SHARE = 0.5

_MEASURES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "n_lines": "bigint",
    "n_tokens": "bigint",
    "chars_per_token": "double",
    "fallback_share": "double",
    "token_entropy": "double",
    "script": "string",
}


@dataclass(frozen=True)
class Vocabularies:
    """Contents of a byte-level rank file and of a model with byte fallback."""

    ranks: bytes
    pieces: bytes


def read_vocabularies(folder: str) -> Vocabularies:
    """Both vocabulary files from a folder that the driver can open."""
    return Vocabularies(
        ranks=Path(folder, "byte_bpe_multi_50k.tiktoken").read_bytes(),
        pieces=Path(folder, "piece_bpe_32k.model").read_bytes(),
    )


class _Units(dict):
    """Token ids of text units, encoded on first use."""

    def __init__(self, ranks: bytes):
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding(
            "ranks",
            pat_str=PATTERN,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
            special_tokens={},
        )

    def __missing__(self, unit: str) -> tuple[int, ...]:
        if len(unit) > _LONGEST_UNIT:
            parts = (unit[k : k + _LONGEST_UNIT] for k in range(0, len(unit), _LONGEST_UNIT))
            return tuple(chain.from_iterable(self[part] for part in parts))
        if len(self) >= _CACHED_UNITS:
            self.clear()
        ids = self[unit] = tuple(self.encoding.encode_ordinary(unit))
        return ids


@lru_cache(maxsize=1)
def _loaded(vocabularies: Vocabularies) -> tuple[_Units, re.Pattern]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.pieces)
    known = {processor.id_to_piece(i) for i in range(processor.get_piece_size())}
    characters = {piece for piece in known if len(piece) == 1} | {" "}
    # A character without a piece of its own is written as bytes.
    return _Units(vocabularies.ranks), re.compile("[^" + re.escape("".join(sorted(characters))) + "]")


def _entropy(ids: np.ndarray) -> float:
    if not len(ids):
        return 0.0
    ids = np.sort(ids)
    edges = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1], [True]]))
    shares = np.diff(edges) / len(ids)
    return float(-(shares * np.log2(shares)).sum())


def _repeated_words(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Words of each text inside three-word windows that occur in it more than once."""
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    windows = hash_runs(words, 3)
    starts = np.flatnonzero(text[: len(windows)] == text[2:]) if len(words) > 2 else np.zeros(0, dtype=np.int64)
    keys = windows[starts] ^ mix(text[starts].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = starts[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(keys) else starts
    covered = np.zeros(len(words) + 2, dtype=bool)
    for k in range(3):
        covered[repeated + k] = True
    return np.bincount(text[covered[: len(words)]], minlength=len(firsts) - 1)


def _duplicate_lines(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and all lines with a word."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines)), len(lines)


def _measure(vocabularies: Vocabularies, columns: list[str]):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, unknown = _loaded(vocabularies)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for low, high in batches_of_texts(offsets):
                part = batch.slice(low, high - low)
                bounds = offsets[low : high + 1] - offsets[low]
                own = data[offsets[low] : offsets[high]]
                words, starts, ends, firsts = hash_words(own, bounds, split_on_space=True)
                # Code points are the bytes that do not continue a character.
                points = np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)])
                in_words = np.concatenate([[0], np.cumsum(points[ends] - points[starts])])
                found: dict[str, list] = {name: [] for name in _MEASURES}
                found["n_words"] = np.diff(firsts)
                found["word_chars"] = np.diff(in_words[firsts])
                found["n_repeat_words"] = _repeated_words(words, firsts)
                for text in part.column("text").to_pylist():
                    text = text or ""
                    encoded = text.encode()
                    ids = np.fromiter(chain.from_iterable(map(units.__getitem__, _UNITS.findall(text))), np.int32)
                    fallback = len("".join(unknown.findall(text)).replace("\n", "").encode())
                    duplicates, lines = _duplicate_lines(text)
                    found["n_symbols"].append(len(_SYMBOLS.findall(encoded)))
                    found["n_dup_lines"].append(duplicates)
                    found["n_lines"].append(lines)
                    found["n_tokens"].append(len(ids))
                    found["chars_per_token"].append(len(text) / max(len(ids), 1))
                    found["fallback_share"].append(fallback / max(len(encoded), 1))
                    found["token_entropy"].append(_entropy(ids))
                    # Latin letters take one or two bytes, most others two or more, none of them ASCII.
                    found["script"].append("latin" if 2 * len(text) > len(encoded) + len(text) / 2 else "other")
                made = {
                    name: pa.array(values, {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}[kind])
                    for (name, kind), values in zip(_MEASURES.items(), found.values(), strict=True)
                }
                yield pa.RecordBatch.from_arrays([made[c] if c in made else part.column(c) for c in columns], columns)

    return measure


def measure_quality(
    documents: DataFrame, vocabularies: Vocabularies, keep_text: bool = True, column: str = "quality"
) -> DataFrame:
    """``documents`` (without text, if so asked) with a struct ``column`` of all measures, base_failed and kept.

    Texts are measured whole; null is the empty text.  Empty texts and texts of
    fewer than 50 words fail, as do texts of which more than half the words
    stand in repeated three-word windows.  The others are kept if they lie in
    the band of their script and are not mostly symbols or repeated lines.  All
    columns stay; one called ``column`` is replaced.
    """
    others = [c for c in documents.columns if c not in ("text", column)]
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), "text")
    kept = packed.columns if keep_text else ["row"]
    columns = [*kept, *_MEASURES]
    added = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in _MEASURES.items()))
    schema = StructType(packed.select(kept).schema.fields + added.fields)
    measured = packed.mapInArrow(_measure(vocabularies, columns), schema)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    in_band = F.lit(False)
    for script, band in BANDS.items():
        in_band = in_band | (
            (F.col("script") == script)
            & F.col("chars_per_token").between(band.min_chars_per_token, band.max_chars_per_token)
            & (F.col("fallback_share") <= band.max_fallback_share)
            & (F.col("token_entropy") >= band.min_entropy)
        )
    sound = (F.col("n_symbols") <= _MAX_SYMBOLS_A_WORD * F.col("n_words")) & (
        F.col("n_dup_lines") <= _MAX_DUPLICATE_LINE_SHARE * F.col("n_lines")
    )
    quality = F.struct(*_MEASURES, base_failed.alias("base_failed"), (~base_failed & in_band & sound).alias("kept"))
    return measured.select(*[F.col("row")[c].alias(c) for c in others], *kept[1:], quality.alias(column))


def quality_report(documents: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """All quality measures of every document, by doc_id."""
    return measure_quality(documents.select("doc_id", "text"), vocabularies, keep_text=False).select(
        "doc_id", "quality.*"
    )


def keep_sound_documents(documents: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """The documents that pass all rules, with their columns."""
    quality = unused_name(documents, "quality")
    measured = measure_quality(documents, vocabularies, column=quality).where(F.col(quality)["kept"])
    return measured.select(*[F.col(f"`{c}`") for c in documents.columns])
