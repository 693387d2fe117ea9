"""Text classifier on averaged, hashed subword embeddings with a linear softmax.

A text is the list of its features: character n-grams inside words (with the word borders),
whole words, and pairs of neighbouring words. Each feature hashes to a row of an embedding table;
the average row goes through a linear layer and a softmax. Table and layer are learned together
by stochastic gradient descent. Because the average is linear too, a trained model folds into one
row of class scores per feature, so scoring is hashing and adding up, over whole texts.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

import numpy as np

from basketflow.llm.workers import worker_state

BUCKETS = 1 << 18
#: Characters hashed at once, which bounds memory for very long texts.
PIECE = 1_000_000
#: An average counts so many empty features besides the text's own, so that a few words don't decide much.
PRIOR = 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def letter_table(digits: bool = False) -> np.ndarray:
    """For each code point, whether it is a letter (or also a digit)."""
    kind = str.isalnum if digits else str.isalpha
    return worker_state("letters", str(digits), lambda: np.fromiter((kind(chr(i)) for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1))


@dataclass(frozen=True)
class Features:
    """Which features of a text count.

    ``letters_only`` folds case and reads all but letters (and ``digits``, if set) as word borders.
    """

    letters_only: bool
    sizes: tuple[int, ...] = (2, 3, 4)
    word_pairs: bool = False
    digits: bool = False

    def of(self, text: str) -> np.ndarray:
        """Bucket of every feature of the text, repeats included."""
        return (self.hashes(text) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)

    def hashes(self, text: str) -> np.ndarray:
        """64-bit hash of every feature of the text, repeats included."""
        return np.concatenate([self._piece(text[i:i + PIECE]) for i in range(0, max(1, len(text)), PIECE)])

    def _piece(self, text: str) -> np.ndarray:
        text = text.lower() if self.letters_only else text
        codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        gap = ~letter_table(self.digits)[codes] if self.letters_only else codes <= 32
        codes = np.where(gap, 32, codes).astype(np.uint64) * MIX
        codes ^= codes >> np.uint64(29)
        found = []
        for size in self.sizes:
            if len(codes) < size:
                continue
            n = len(codes) - size + 1
            gram, inside = np.full(n, size, np.uint64), ~(gap[:n] & gap[size - 1:])
            for k in range(size):
                gram = gram * MIX + codes[k:k + n]
                if 0 < k < size - 1:
                    inside &= ~gap[k:k + n]
            found.append(gram[inside])
        start = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
        if len(start):
            # A word's hash adds up its letters, each turned by its place in the word.
            place = np.arange(len(codes)) - np.repeat(np.r_[0, start], np.diff(np.r_[0, start, len(codes)]))
            turned = np.where(gap, np.uint64(0), (codes + place.astype(np.uint64)) * (MIX + np.uint64(2) * place.astype(np.uint64)))
            words = np.add.reduceat(turned, start)
            found.append(words)
            if self.word_pairs:
                found.append((words[1:] - words[:-1]) * MIX + np.uint64(7))  # the same for any word that repeats
        return (np.concatenate(found) if found else np.zeros(0, np.uint64)) * MIX


@dataclass
class SubwordModel:
    """A trained classifier: ``scores`` has a row of class scores for each feature bucket."""

    features: Features
    classes: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0
    extra: dict = field(default_factory=dict)

    def logits(self, text: str) -> np.ndarray:
        found = self.features.of(text)
        return self.bias + self.scores[found].sum(0, dtype=np.float64) / (len(found) + PRIOR)

    def probabilities(self, text: str) -> np.ndarray:
        """Calibrated probability of each class; a text without features gets those of the bias."""
        return softmax(self.logits(text) / self.temperature)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(texts: list[str], labels: list[str], features: Features, dim: int = 16, epochs: int = 6, rate: float = 0.2, calibration: int = 5, seed: int = 7) -> SubwordModel:
    """Fit a model by stochastic gradient descent, one text at a time, and calibrate it.

    Every ``calibration``-th text stays out of the descent; on these a temperature is chosen that
    makes the probabilities fit (least log loss). With one class, its probability is always 1.
    Without texts the model has no classes.
    """
    classes = sorted(set(labels))
    if not classes:
        return SubwordModel(features, [], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    target = np.array([classes.index(x) for x in labels])
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    layer, bias = np.zeros((len(classes), dim), np.float32), np.zeros(len(classes), np.float32)
    bags = []
    for text in texts:
        rows, counts = np.unique(features.of(text), return_counts=True)
        bags.append((rows.astype(np.int32), (counts / (counts.sum() + PRIOR)).astype(np.float32)))
    order = rng.permutation(len(texts))
    held = order[::calibration] if len(order) >= 10 * calibration else order[:0]
    learn = np.setdiff1d(order, held)
    steps, step = epochs * len(learn), 0
    for _ in range(epochs):
        for i in rng.permutation(learn):
            rows, weight = bags[i]
            now = rate * (1 - step / steps)
            step += 1
            mean = weight @ table[rows]
            error = softmax(layer @ mean + bias)
            error[target[i]] -= 1
            back = error @ layer
            layer -= now * np.outer(error, mean)
            bias -= now * 0.1 * error
            if len(rows):  # divided by the squared weights, the step moves the average by as much for long texts as for short ones
                table[rows] -= now / (weight @ weight) * np.outer(weight, back)
    model = SubwordModel(features, classes, (table @ layer.T).astype(np.float32), bias.astype(np.float64))
    if len(held):
        z = np.array([model.bias + (bags[i][1] @ model.scores[bags[i][0]] if len(bags[i][0]) else 0) for i in held])
        truth = (np.arange(len(held)), target[held])
        grid = np.geomspace(0.5, 20, 40)
        loss = [-np.log(softmax(z / t)[truth] + 1e-12).mean() for t in grid]
        model.temperature = float(grid[int(np.argmin(loss))])
        model.extra["held_truth"] = softmax(z / model.temperature)[truth]
    return model
