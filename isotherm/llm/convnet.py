"""A small convolutional text classifier in numpy.

Each word is the sum of three hashed embeddings: of the whole word and of its
first four and first six bytes, which inflected forms share. Filters of several
widths run over the word vectors, each keeps its highest response in the text,
and a logistic layer turns those into a probability.
"""

from __future__ import annotations

import copy

import numpy as np
import pyarrow as pa

from isotherm.llm.words import Words, WordSplitter, blocks, mix64

# ASCII characters other than letters and digits end a word.
SEPARATORS = bytes(range(0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80))
BUCKETS = 1 << 16
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
PREFIXES = (4, 6)


def word_buckets(words: Words, splitter: WordSplitter) -> np.ndarray:
    """Three embedding rows for each word."""
    keys = np.empty((len(words.hashes), 1 + len(PREFIXES)), np.uint16)
    keys[:, 0] = words.hashes >> np.uint64(48)
    head = np.zeros(len(words.hashes), np.uint64)
    for k in range(max(PREFIXES)):
        at = words.starts + k
        inside = at < words.ends
        byte = splitter.fold[words.data[np.where(inside, at, words.starts)]].astype(np.uint64)
        head = head << np.uint64(8) | np.where(inside, byte, np.uint64(0))
        if k + 1 in PREFIXES:
            keys[:, 1 + PREFIXES.index(k + 1)] = mix64(head + np.uint64(k)) >> np.uint64(48)
    return keys


class ConvNet:
    """``fit`` learns from texts; ``scores`` gives one probability per text. A
    text without words gets what the bias terms give."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        shapes = {"words": (BUCKETS, SIZE), "out": (FILTERS * len(WIDTHS),), "bias": (1,)}
        shapes |= {f"filter{w}": (w, SIZE, FILTERS) for w in WIDTHS} | {f"level{w}": (FILTERS,) for w in WIDTHS}
        self.weights = {k: (draw.normal(0, 0.3 if k != "words" else 0.1, s) if k[:5] not in ("bias", "level") else np.zeros(s)).astype(np.float32)
                        for k, s in shapes.items()}

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def moved(self, by: np.ndarray) -> ConvNet:
        """A copy whose weights, in the order of ``flat``, differ by ``by``."""
        other = copy.copy(self)
        ends = np.cumsum([w.size for w in self.weights.values()])[:-1]
        other.weights = {k: (w + part.reshape(w.shape)).astype(np.float32)
                         for (k, w), part in zip(self.weights.items(), np.split(by, ends))}
        return other

    def _responses(self, keys: np.ndarray, bounds: np.ndarray):
        """Per width: each text's highest responses and, lazily, their places."""
        vectors = self.weights["words"][keys].sum(axis=1)
        full = np.flatnonzero(np.diff(bounds))
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(keys))
        for width in WIDTHS:
            filters = self.weights[f"filter{width}"]
            conv = vectors @ filters[0]
            for k in range(1, width):
                conv[:-k] += (vectors[k:] * (left[:-k, None] > k)) @ filters[k]
            best = np.zeros((len(bounds) - 1, FILTERS), np.float32)
            if len(full):
                best[full] = np.maximum.reduceat(conv, bounds[full], axis=0)
            yield width, vectors, left, conv, best

    def _logits(self, keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        pooled = [np.maximum(best + self.weights[f"level{w}"], 0) for w, _, _, _, best in self._responses(keys, bounds)]
        return np.concatenate(pooled, axis=1) @ self.weights["out"] + self.weights["bias"]

    def scores(self, texts: pa.Array, splitter: WordSplitter) -> np.ndarray:
        out = [np.zeros(0, np.float32)]
        for first, last in blocks(texts):
            words = splitter.split(texts.slice(first, last - first))
            out.append(self._logits(word_buckets(words, splitter), words.bounds))
        return 1 / (1 + np.exp(-np.concatenate(out).astype(np.float64)))

    def fit(self, texts: pa.Array, labels: np.ndarray, share: float, steps: int = 400, batch: int = 64, rate: float = 0.02) -> None:
        """Adam on the logistic loss. Both labels weigh the same where ``share`` of
        the texts have label 1. Every text is used at least once."""
        splitter = WordSplitter(SEPARATORS, lower=True)
        rows = []
        for first, last in blocks(texts):
            words = splitter.split(texts.slice(first, last - first))
            keys = word_buckets(words, splitter)
            rows += [keys[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
        weight = np.where(labels == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        draw, step = np.random.default_rng(11), 0
        epochs = max(1, round(steps * batch / len(rows)))
        for epoch in range(epochs):
            order = draw.permutation(len(rows))
            for start in range(0, len(rows), batch):
                some = order[start:start + batch]
                bounds = np.cumsum([0, *(len(rows[i]) for i in some)])
                slope = self._slopes(np.concatenate([rows[i] for i in some]), bounds, labels[some], weight[some])
                step += 1
                pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                for k, g in slope.items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    self.weights[k] -= (pace * first[k] / (np.sqrt(second[k]) + 1e-6)).astype(np.float32)

    def _slopes(self, keys: np.ndarray, bounds: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Derivatives of the mean loss. Only the word runs with the highest
        responses carry any."""
        parts = list(self._responses(keys, bounds))
        pooled = np.concatenate([np.maximum(best + self.weights[f"level{w}"], 0) for w, _, _, _, best in parts], axis=1)
        logit = pooled @ self.weights["out"] + self.weights["bias"]
        error = ((1 / (1 + np.exp(-logit)) - labels) * weight / len(labels)).astype(np.float32)
        slope = {"out": pooled.T @ error, "bias": np.array([error.sum()], np.float32), "words": np.zeros_like(self.weights["words"])}
        back = error[:, None] * self.weights["out"] * (pooled > 0)
        full = np.flatnonzero(np.diff(bounds))
        for n, (width, vectors, left, conv, best) in enumerate(parts):
            own = back[:, n * FILTERS:(n + 1) * FILTERS]
            slope[f"level{width}"] = own.sum(axis=0)
            slope[f"filter{width}"] = np.zeros_like(self.weights[f"filter{width}"])
            at = np.array([bounds[i] + conv[bounds[i]:bounds[i + 1]].argmax(axis=0) for i in full]).reshape(-1, FILTERS)
            for k in range(width):
                inside = left[at] > k
                place = np.where(inside, at + k, at)
                pull = own[full] * inside
                slope[f"filter{width}"][k] = np.einsum("df,dfs->sf", pull, vectors[place])
                moved = pull[:, :, None] * self.weights[f"filter{width}"][k].T
                for column in range(keys.shape[1]):
                    np.add.at(slope["words"], keys[place, column].ravel(), moved.reshape(-1, SIZE))
        return slope
