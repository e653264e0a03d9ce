"""Conversations as training text with turn markers and a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_delay.llm.chat_template import Template

# Strings that a model's tokenizer may read as turn or text borders.
CONTROLS = ("<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]")
TURN_TEMPLATE = (
    "<|im_start|>{{ message.role | escape }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n"
)
# Control strings are broken up by backslashes after their first character; one
# that is written with backslashes already gets one more, so nothing is lost.
_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_BROKEN = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    return _PLAIN.sub(lambda match: match[0] + "\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _BROKEN.sub("", text)


def _role_name(role: str | None) -> str:
    # A role is one line.
    return (role or "").replace("%", "%25").replace("\n", "%0A")


def _format(source: str):
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = Template(source, escape)
        for batch in batches:
            pieces = [
                [
                    {"text": text, "learned": learned}
                    for text, learned in template(message={"role": _role_name(role), "text": text or ""})
                ]
                for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True)
            ]
            kind = pa.list_(pa.struct([("text", pa.string()), ("learned", pa.bool_())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(pieces, kind)], ["conv_id", "turn", "pieces"]
            )

    return render


def format_turns(conversations: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """conv_id, turn and ``pieces`` of formatted text, in order within each conversation.

    The pieces (text, learned) of a conversation's rows in a row are its training
    text; ``learned`` ones are what the model is trained to write.  Rows follow
    turn, then role and text; null turns come first, null text is empty.  A
    conversation stays in one partition and is streamed, so its length is not
    bounded by memory.
    """
    return (
        conversations.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(_format(template), "conv_id bigint, turn bigint, pieces array<struct<text:string,learned:boolean>>")
    )


_DIGEST = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows with the same conv_id."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    current: list | None = None  # conv_id, turns, their digest, learned characters, their digest, all characters

    def row(done: list) -> tuple:
        return done[0], done[1], done[2].hexdigest(), done[3], done[4].hexdigest(), done[5]

    def made(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for batch in batches:
        rows = []
        for conv_id, pieces in zip(batch.column("conv_id").to_pylist(), batch.column("pieces").to_pylist(), strict=True):
            if current is None or current[0] != conv_id:
                if current is not None:
                    rows.append(row(current))
                current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            formatted = "".join(piece["text"] for piece in pieces)
            role, text = _TURN.fullmatch(formatted).groups()
            role = unescape(role).replace("%0A", "\n").replace("%25", "%")
            learned = unescape("".join(piece["text"] for piece in pieces if piece["learned"]))
            current[1] += 1
            current[2].update(f"{role}\n{unescape(text)}\n".encode())
            current[3] += len(learned)
            current[4].update(learned.encode())
            current[5] += len(formatted)
        yield made(rows)
    if current is not None:
        yield made([row(current)])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation what its formatted text gives back: turns, learned text and their digests."""
    return format_turns(conversations).mapInArrow(_read_back, _DIGEST)
