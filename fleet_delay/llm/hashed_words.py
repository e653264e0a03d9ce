"""Words of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a run of letters a-z, digits and non-ASCII characters after A-Z are
lower-cased.  The functions work on the UTF-8 bytes of a batch of texts, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[ord("0") : ord("9") + 1] = True
_IS_WORD[ord("a") : ord("z") + 1] = True
_IS_WORD[0x80:] = True
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of a hash)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base & (2**64 - 1), dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class _Powers:
    """Powers of the multiplier and of its inverse, grown on demand."""

    up = _powers(_MULTIPLIER, BLOCK_BYTES + 1)
    down = _powers(_INVERSE, BLOCK_BYTES + 1)

    @classmethod
    def upto(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if count < len(cls.up):
            return cls.up, cls.down
        return _powers(_MULTIPLIER, count + 1), _powers(_INVERSE, count + 1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offsets between them; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def batches_of_texts(offsets: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``most`` bytes; a longer text stands alone."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def _runs(inside: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of True that do not cross the positions in ``breaks``."""
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    before[breaks] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    after[breaks[breaks > 0] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def hash_words(
    data: np.ndarray, offsets: np.ndarray, split_on_space: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end byte of every word, and each text's first word index.

    With ``split_on_space`` words are the runs between ASCII white space, case
    kept.  Long input is hashed in pieces cut between words, so temporary
    memory does not grow with the length of a text.
    """
    if not len(data):
        empty = np.zeros(0, dtype=np.int64)
        return np.zeros(0, dtype=np.uint64), empty, empty, np.zeros(len(offsets), dtype=np.int64)
    lowered = data if split_on_space else _LOWER[data]
    inside = ~_IS_SPACE[data] if split_on_space else _IS_WORD[lowered]
    starts, ends = _runs(inside, offsets[:-1][offsets[:-1] < len(data)])
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, side="right")), first + 1)
        low, high = starts[first], ends[last - 1]
        up, down = _Powers.upto(int(high - low))
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[lowered[low:high]] * up[: high - low], out=sums[1:])
        begin = starts[first:last] - low
        hashes[first:last] = (sums[ends[first:last] - low] - sums[begin]) * down[begin]
        first = last
    return mix(hashes), starts, ends, np.searchsorted(starts, offsets)


def count_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of words of each text."""
    if not len(data):
        return np.zeros(len(offsets) - 1, dtype=np.int64)
    starts, _ = _runs(_IS_WORD[_LOWER[data]], offsets[:-1][offsets[:-1] < len(data)])
    return np.diff(np.searchsorted(starts, offsets))


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each window of ``size`` consecutive words, by its first word."""
    count = max(len(words) - size + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_MULTIPLIER) + words[k : k + count]
    return mix(total)


def hash_of(word: str) -> int:
    """The hash that ``hash_words`` gives to one word."""
    data, offsets = text_bytes(pa.array([word]))
    return int(hash_words(data, offsets)[0][0])
