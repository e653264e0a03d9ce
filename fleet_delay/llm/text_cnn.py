"""A small convolutional text classifier, trained and applied with numpy.

Symbols are embedded, filters of several widths slide over them, the largest
value of each filter over a text is kept, and a softmax layer decides.  Symbol 0
is padding and has the zero vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Symbols and padding of one training batch, unless a single text is longer.
PADDED_PLACES = 1 << 18


@dataclass
class TextCnn:
    embedding: np.ndarray  # (symbols, size)
    filters: dict[int, np.ndarray]  # width: (width, size, filters)
    bias: np.ndarray  # (all filters,)
    output: np.ndarray  # (all filters, classes)
    output_bias: np.ndarray

    def convolved(self, ids: np.ndarray, width: int) -> np.ndarray:
        """Filter values at each place of the last axis of ``ids``; it needs at least ``width`` symbols."""
        vectors = self.embedding[ids]
        places = ids.shape[-1] - width + 1
        return sum(vectors[..., j : j + places, :] @ self.filters[width][j] for j in range(width))

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        """Class scores from the largest filter values, in the order of the widths."""
        return np.maximum(pooled + self.bias, 0) @ self.output + self.output_bias


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def draw_net(
    random: np.random.Generator,
    symbols: int,
    classes: int,
    widths: tuple[int, ...],
    size: int,
    filters: int,
    lean: np.ndarray | None = None,
) -> TextCnn:
    """A network to start from.  ``lean`` gives the first part of each symbol's vector."""

    def draw(*shape: int) -> np.ndarray:
        return random.normal(0, 0.1, shape).astype(np.float32)

    net = TextCnn(
        embedding=draw(symbols, size),
        filters={w: draw(w, size, filters) * 3 for w in widths},
        bias=np.zeros(filters * len(widths), dtype=np.float32),
        output=draw(filters * len(widths), classes),
        output_bias=np.zeros(classes, dtype=np.float32),
    )
    if lean is not None:
        net.embedding[:, 0] = lean
    net.embedding[0] = 0
    return net


def _batches(order: np.ndarray, lengths: np.ndarray, most: int) -> list[np.ndarray]:
    """Consecutive texts of ``order``, at most ``most`` and few enough to fit the padded places; a longer text stands alone."""
    batches, first = [], 0
    while first < len(order):
        longest = np.maximum.accumulate(lengths[order[first : first + most]])
        fit = np.count_nonzero(longest * np.arange(1, len(longest) + 1) <= PADDED_PLACES)
        batches.append(order[first : first + max(fit, 1)])
        first += max(fit, 1)
    return batches


def train(
    texts: list[np.ndarray],
    labels: np.ndarray,
    symbols: int,
    classes: int,
    widths: tuple[int, ...],
    size: int = 8,
    filters: int = 12,
    epochs: int = 8,
    batch: int = 64,
    rate: float = 0.01,
    seed: int = 7,
    start: TextCnn | None = None,
) -> TextCnn:
    """Fit a classifier with Adam; gradients flow through the places of the maxima only.

    Training changes ``start``, if it is given, and a newly drawn network otherwise.
    """
    random = np.random.default_rng(seed)
    net = start or draw_net(random, symbols, classes, widths, size, filters)
    weights = {"embedding": net.embedding, "bias": net.bias, "output": net.output, "output_bias": net.output_bias}
    weights |= {f"filters {w}": net.filters[w] for w in widths}
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in weights.items()}
    lengths = np.array([len(text) for text in texts])
    step = 0
    for _ in range(epochs):
        # Texts of similar length share a batch, so little padding is needed.
        order = np.argsort(lengths + random.uniform(0, 50, len(texts)), kind="stable")
        batches = _batches(order, lengths, batch)
        for chosen in random.permutation(len(batches)):
            rows = batches[chosen]
            step += 1
            ids = np.zeros((len(rows), max(int(lengths[rows].max()), max(widths))), dtype=np.int64)
            for k, row in enumerate(rows):
                ids[k, : lengths[row]] = texts[row]
            values = [net.convolved(ids, w) for w in widths]
            places = [v.argmax(axis=1) for v in values]
            pooled = np.concatenate([v.max(axis=1) for v in values], axis=1)
            hidden = np.maximum(pooled + net.bias, 0)
            error = softmax(hidden @ net.output + net.output_bias)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = (error @ net.output.T) * (hidden > 0)
            slopes = {"output": hidden.T @ error, "output_bias": error.sum(axis=0), "bias": back.sum(axis=0)}
            slopes["embedding"] = np.zeros_like(net.embedding)
            for n, w in enumerate(widths):
                own = back[:, n * filters : (n + 1) * filters]
                slope = np.zeros_like(net.filters[w])
                for j in range(w):
                    at = np.take_along_axis(ids, places[n] + j, axis=1)
                    slope[j] = np.einsum("bf,bfd->df", own, net.embedding[at])
                    np.add.at(slopes["embedding"], at, own[:, :, None] * net.filters[w][j].T[None])
                slopes[f"filters {w}"] = slope
            slopes["embedding"][0] = 0
            for name, weight in weights.items():
                mean, square = moments[name]
                mean += 0.1 * (slopes[name] - mean)
                square += 0.001 * (slopes[name] ** 2 - square)
                weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net
