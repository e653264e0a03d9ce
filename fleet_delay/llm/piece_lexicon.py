"""A SentencePiece vocabulary as a unigram model, with max-plus segmentation.

The best segmentation of a text is the heaviest path over its characters, each
edge being a piece.  Such a path can be computed for any stretch of text on its
own: for each way a piece may reach in from the left (``entry`` characters
already taken) and out to the right (``exit`` characters taken beyond the end),
the weight of the best path is one cell of a matrix.  Matrices of neighbouring
stretches combine by the max-plus product, which is associative.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

# No piece joins a letter with another kind of character, or anything with a
# space after it, so a text falls into units that are segmented one by one.
UNITS = re.compile(r" *[^\W\d_²³¹]+| *(?:(?![^\W\d_²³¹])[^ ])+| +")
# Whole units: up to 256 characters that end before a space or with the text,
# or else one longer word with the spaces before it, or the spaces at the end.
STRETCHES = re.compile(r"(?s).{0,255}[^ ](?= |\Z)| *[^ ]+| +")
_LIBRARY_CHARS = 256
# Piece weights are multiples of this, so that sums over 256 characters are exact
# in the library's single precision and every way to add them up agrees.
_WEIGHT_STEP = 1.0 / 2048
_CACHED_UNITS = 200_000
_ZIPF_OFFSET = 2.7
_UNKNOWN_PENALTY = 10.0


def zipf_scores(count: int) -> np.ndarray:
    """Log probability of the pieces of a merge vocabulary, most frequent first.

    A merge vocabulary stores ranks only; by Zipf's law the probability of a
    piece falls with its rank.
    """
    weights = 1.0 / (np.arange(count) + _ZIPF_OFFSET)
    return np.log(weights / weights.sum())


class PieceLexicon(dict):
    """Maps a unit of text to the ids of its best segmentation, computed on first use.

    Characters outside the vocabulary become one byte piece per UTF-8 byte.
    """

    def __init__(self, model: bytes):
        super().__init__()
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        self.byte_ids: dict[int, int] = {}
        self.piece_bytes: list[bytes] = [b""] * size
        names: dict[str, int] = {}
        for i in range(size):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.piece_bytes[i] = bytes([int(piece[1:-1], 16)])
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                names[piece.replace("▁", " ")] = i
                self.piece_bytes[i] = piece.replace("▁", " ").encode()
        stored = {i: processor.get_score(i) for i in names.values()}
        by_rank = sorted(stored, key=lambda i: -stored[i])
        if all(float(s).is_integer() for s in stored.values()):
            stored = dict(zip(by_rank, zipf_scores(len(by_rank)).tolist(), strict=True))
        stored = {i: round(score / _WEIGHT_STEP) * _WEIGHT_STEP for i, score in stored.items()}
        if any(len(UNITS.findall(name)) != 1 for name in names):
            raise ValueError("the vocabulary has pieces that span several units of text")
        if len(self.byte_ids) != 256:
            raise ValueError("the vocabulary has no byte pieces")
        # Every beginning of a piece is a key, so a search ends where no piece goes on.
        self.edges: dict[str, tuple[float, int] | None] = {
            name[:k]: None for name in names for k in range(1, len(name))
        }
        self.edges |= {name: (stored[i], i) for name, i in names.items()}
        self.longest = max(map(len, names))
        self.unknown = (min(stored.values()) - _UNKNOWN_PENALTY, -1)
        self.edges |= {name: self.unknown for name, edge in self.edges.items() if edge is None and len(name) == 1}

        self.library = _unigram_processor(model, stored)
        # A character outside the vocabulary weighs once, at its first byte.
        self.weights = np.zeros(size)
        self.weights[list(stored)] = list(stored.values())
        self.weights[[i for byte, i in self.byte_ids.items() if not 0x80 <= byte < 0xC0]] = self.unknown[0]

    def __missing__(self, unit: str) -> tuple[int, ...]:
        if len(self) >= _CACHED_UNITS:
            self.clear()
        if len(unit) <= _LIBRARY_CHARS and "▁" not in unit:
            found = self.library.encode(unit)
        else:
            found = self.trace(unit, self.paths(unit, 0, len(unit))[1], 0, len(unit))
        ids = self[unit] = tuple(found)
        return ids

    def paths(self, text: str, start: int, stop: int) -> tuple[list[float], list]:
        """Weight and last piece of the best path from ``start`` to each position.

        Pieces begin before ``stop`` and may reach beyond it.  Both lists are
        indexed by position less ``start``.
        """
        edges, longest, end, unknown = self.edges, self.longest, len(text), self.unknown
        reach = min(stop + longest, end + 1) - start
        best = [-math.inf] * (max(reach, stop - start + 1))
        back: list = [None] * len(best)
        best[0] = 0.0
        for i in range(start, stop):
            here = best[i - start]
            if here == -math.inf:
                continue
            for j in range(i + 1, min(i + longest, end) + 1):
                edge = edges.get(text[i:j], unknown)
                if edge is unknown and j > i + 1:
                    break
                if edge is None:
                    continue
                score = here + edge[0]
                if score > best[j - start]:
                    best[j - start] = score
                    back[j - start] = (i, edge[1])
        return best, back

    def trace(self, text: str, back: list, start: int, stop: int) -> list[int]:
        """Ids along the best path from ``start`` to ``stop``."""
        found: list[int] = []
        while stop > start:
            i, piece = back[stop - start]
            if piece < 0:
                found.extend(self.byte_ids[b] for b in reversed(text[i:stop].encode()))
            else:
                found.append(piece)
            stop = i
        found.reverse()
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of the best segmentation of a stretch of text that begins with a unit.

        The library takes a space and the sign it writes for one as the same, so
        texts with that sign, like those with long words, go unit by unit.
        """
        stretches = STRETCHES.findall(text)
        if "▁" in text or max(map(len, stretches), default=0) > _LIBRARY_CHARS:
            return list(chain.from_iterable(map(self.__getitem__, UNITS.findall(text))))
        return list(chain.from_iterable(self.library.encode(stretches, num_threads=1)))

    def decode(self, ids) -> bytes:
        """UTF-8 bytes of the pieces in a row."""
        return b"".join(map(self.piece_bytes.__getitem__, ids))

    def _middle(self, text: str, length: int) -> tuple[int, int]:
        """First and last border between units inside the stretch, or -1 twice."""
        first = next((m.end() for m in UNITS.finditer(text) if m.end() < length), -1)
        if first < 0:
            return -1, -1
        low = max(first, length - 64)
        while True:
            borders = [m.end() + low for m in UNITS.finditer(text[low:]) if 0 < m.end() + low < length]
            borders = [b for b in borders if b > low] or ([first] if low == first else [])
            if borders:
                return first, borders[-1]
            low = max(first, low - 4 * (length - low))

    def transfer(self, text: str, length: int) -> np.ndarray:
        """Two matrices [entry, exit] of the stretch ``text[:length]``: path weights, and ranks of the entries.

        Of two entries whose whole paths weigh the same, the one of lower rank
        is that of the longer last pieces, as in a search over the whole text.
        ``text`` goes on beyond ``length`` by up to ``longest`` - 1 characters.
        """
        size = self.longest
        weights = np.full((size, size), -np.inf)
        ranks = np.zeros((size, size))
        first, last = self._middle(text, length)
        if first < 0:
            entries = [self.paths(text, entry, length) for entry in range(min(size, length + 1))]
            for reach in range(min(size, len(text) - length + 1)):
                cuts = {}
                for entry, (best, back) in enumerate(entries):
                    if best[length + reach - entry] > -np.inf:
                        weights[entry, reach] = best[length + reach - entry]
                        cuts[entry] = _cuts(back, entry, length + reach)
                ranks[sorted(cuts, key=cuts.get), reach] = range(len(cuts))
            return np.stack([weights, ranks])
        middle = self.weights[self.encode(text[first:last])].sum()
        tail, _ = self.paths(text, last, length)
        cuts = {}
        for entry in range(min(size, first + 1)):
            head, back = self.paths(text[:first], entry, first)
            cuts[entry] = _cuts(back, entry, first)
            for reach in range(min(size, len(tail) + last - length)):
                weights[entry, reach] = head[first - entry] + middle + tail[length + reach - last]
        ranks[sorted(cuts, key=cuts.get)] = np.arange(len(cuts))[:, None]
        return np.stack([weights, ranks])

    def backtrace(self, text: str, length: int, entry: int, reach: int) -> list[int]:
        """Ids of the pieces that begin in the stretch, given both border states."""
        first, last = self._middle(text, length)
        if first < 0 or entry > first:
            _, back = self.paths(text, entry, length)
            return self.trace(text[: length + reach], back, entry, length + reach)
        head = text[:first]
        _, back = self.paths(head, entry, first)
        found = self.trace(head, back, entry, first)
        found += self.encode(text[first:last])
        _, back = self.paths(text, last, length)
        return found + self.trace(text[: length + reach], back, last, length + reach)


def _unigram_processor(model: bytes, scores: dict[int, float]) -> sentencepiece.SentencePieceProcessor:
    """The library's own search for the heaviest path, with these piece weights and no changes to the text."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    for i, score in scores.items():
        proto.pieces[i].score = score
    proto.normalizer_spec.Clear()
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.add_dummy_prefix = False
    proto.normalizer_spec.remove_extra_whitespaces = False
    return sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())


@lru_cache(maxsize=2)
def lexicon(model: bytes) -> PieceLexicon:
    """The lexicon of a model file's bytes, kept for the next batches of a worker."""
    return PieceLexicon(model)


def _cuts(back: list, start: int, stop: int) -> list[int]:
    """Where the pieces of the best path begin, the last piece first."""
    found = []
    while stop > start:
        stop = back[stop - start][0]
        found.append(stop)
    return found


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Max-plus products of two equally long rows of matrices, with the ranks of their entries."""
    found = np.empty_like(left)
    size = left.shape[-1]
    for k in range(0, len(left), 256):
        (weights, ranks), (more, more_ranks) = (part[k : k + 256].swapaxes(0, 1) for part in (left, right))
        sums = weights[:, :, :, None] + more[:, None, :, :]
        best = sums.max(axis=2)
        inner = np.where(sums == best[:, :, None, :], more_ranks[:, None, :, :], np.inf).argmin(axis=2)
        order = np.take_along_axis(more_ranks, inner, axis=1) * size + np.take_along_axis(ranks, inner, axis=2)
        found[k : k + 256, 0] = best
        found[k : k + 256, 1] = order.argsort(axis=1).argsort(axis=1)
    return found


def border_states(matrices: np.ndarray) -> np.ndarray:
    """States at all borders of a row of stretches, from state 0 to state 0.

    Neighbours are combined in pairs up to one matrix; on the way back each
    pair's inner border takes the state on the heaviest path between its outer
    ones, the one of lowest rank where several weigh the same.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        row = levels[-1]
        pairs = len(row) // 2
        merged = combine(row[: 2 * pairs : 2], row[1 : 2 * pairs : 2])
        levels.append(np.concatenate([merged, row[2 * pairs :]]))
    states = np.zeros(2, dtype=np.int64)
    for row in reversed(levels[:-1]):
        pairs = len(row) // 2
        inner = np.arange(pairs)
        sums = row[2 * inner, 0, states[inner], :] + row[2 * inner + 1, 0, :, states[inner + 1]]
        ranks = row[2 * inner + 1, 1, :, states[inner + 1]]
        wider = np.zeros(len(row) + 1, dtype=np.int64)
        wider[0 : 2 * pairs + 1 : 2] = states[: pairs + 1]
        wider[-1] = states[-1]
        wider[1 : 2 * pairs : 2] = np.where(sums == sums.max(axis=1, keepdims=True), ranks, np.inf).argmin(axis=1)
        states = wider
    return states
