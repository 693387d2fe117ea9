"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after the other. Each model sees which words a document has, how
its words begin, and the probabilities that the chain gave to the categories before. Beginnings
catch the forms of a word that were never seen while learning, as inflected and compound words are.
While learning, those probabilities come from models that haven't seen the document (out of fold),
so that a later model meets them as they will be for new documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from basketflow.llm.samples import labelled_sample
from basketflow.llm.subwords import MIX, PIECE, Features, letter_table

WORDS = Features(letters_only=True, sizes=())
#: Numbers of letters of the word beginnings that count.
BEGINNINGS = range(4, 9)
#: Labelled documents that a chain learns from at most.
MAX_DOCUMENTS = 6000
#: Words and beginnings that a model may look at, those most tied to the categories.
MAX_WORDS = 2000
#: Weight of the L1 penalty while learning.
PENALTY = 0.001
FOLDS = 4
#: Probability from which a document counts as toxic; both classes weigh the same while learning.
FLAG_SCORE = 0.5


def marks(text: str) -> np.ndarray:
    """Hashes of the different words of a text, of their beginnings, and of beginnings that several words share."""
    return np.unique(np.concatenate([_marks(text[i:i + PIECE].lower()) for i in range(0, max(1, len(text)), PIECE)]))


def _marks(text: str) -> np.ndarray:
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    gap, codes = ~letter_table()[codes], codes.astype(np.uint64)
    words, first = np.unique(WORDS._piece(text), return_index=True)
    at = (np.flatnonzero(gap[:-1] & ~gap[1:]) + 1)[first]
    found, begin = [words], np.zeros(len(at), np.uint64)
    for size in range(1, BEGINNINGS.stop):
        inside = ~gap[at]
        at, begin = at[inside], begin[inside]
        begin = (begin ^ codes[at]) * MIX
        begin ^= begin >> np.uint64(29)
        at = at + 1
        if size in BEGINNINGS:
            different, words_with = np.unique(begin, return_counts=True)
            found += [different, different[words_with > 1] * MIX + np.uint64(1)]
    return np.concatenate(found)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY, steps: int = 300) -> np.ndarray:
    """Weights (the last one is the intercept) of a logistic model with an L1 penalty, by accelerated proximal descent.

    Both classes weigh the same. The penalty leaves words without weight that only look related.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y == 0).sum())).astype(np.float32)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # largest curvature, by power iteration
        v = x.T @ (share * (x @ v))
        size = float(np.linalg.norm(v))
        v /= size or 1
    rate = 4 / (size or 1)
    w = ahead = np.zeros(x.shape[1], np.float32)
    t = 1.0
    for _ in range(steps):
        new = ahead - rate * (x.T @ (share * (sigmoid(x @ ahead) - y)))
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * penalty, 0)
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        w, ahead, t = new, new + (t - 1) / t_new * (new - w), t_new
    return w


@dataclass
class ToxicityChain:
    """``words`` has the hashes of known words and beginnings; ``weights[c]`` the words' weights, then those of the earlier categories, then the intercept of category ``c``."""

    categories: list[str]
    words: np.ndarray
    weights: list[np.ndarray]

    def presence(self, text: str) -> np.ndarray:
        """For each known word, whether the text has it."""
        found = marks(text)
        at = np.searchsorted(self.words, found)
        at = at[self.words[np.minimum(at, len(self.words) - 1)] == found] if len(self.words) else at[:0]
        out = np.zeros(len(self.words), np.float32)
        out[at] = 1
        return out

    def probabilities(self, words: np.ndarray) -> np.ndarray:
        """Probability of each category (columns) for rows of word presence, along the chain."""
        x = words
        for w in self.weights:
            x = np.hstack([x, sigmoid(x @ w[:-1] + w[-1])[:, None].astype(np.float32)])
        return x[:, words.shape[1]:]


def related_words(bags: list[np.ndarray], labels: np.ndarray, limit: int = MAX_WORDS) -> np.ndarray:
    """Sorted hashes of the words whose presence tells most about any category (chi-squared)."""
    word, which = np.unique(np.concatenate(bags), return_inverse=True) if bags else (np.zeros(0, np.uint64), np.zeros(0, int))
    row = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    n = np.bincount(which, minlength=len(word))
    best = np.zeros(len(word))
    for y in labels.T:
        share = y.mean()
        if 0 < share < 1:
            with_label = np.bincount(which, weights=y[row], minlength=len(word))
            best = np.maximum(best, (with_label - n * share) ** 2 / (n * share * (1 - share)))
    return np.sort(word[np.argsort(-best, kind="stable")[:limit]])


def train_chain(labelled: DataFrame, categories: list[str], text_col: str = "text", max_documents: int = MAX_DOCUMENTS) -> ToxicityChain:
    """Learn the 0/1 columns ``categories``, in this order, from at most ``max_documents`` texts.

    Equal texts with equal categories count once. Null texts count as empty, and rows with a null category don't count.
    Without a text to learn from nothing is toxic.
    """
    rows = labelled.select(F.coalesce(text_col, F.lit("")).alias("text"), *[F.col(c).cast("int").alias(f"label_{i}") for i, c in enumerate(categories)])
    names = [f"label_{i}" for i in range(len(categories))]
    rows = labelled_sample(rows, names, max_documents)
    if not rows:
        return ToxicityChain(categories, np.zeros(0, np.uint64), [np.array([0.0] * i + [-40.0]) for i in range(len(categories))])
    labels = np.array([[r[n] for n in names] for r in rows], np.float32)
    bags = [marks(r["text"]) for r in rows]
    chain = ToxicityChain(categories, related_words(bags, labels), [])
    x = np.array([np.isin(chain.words, bag) for bag in bags], np.float32).reshape(len(bags), -1)
    # Equal texts have equal hashes and share a fold, so no copy of a text judges it.
    fold = np.array([crc32(bag.tobytes()) % FOLDS for bag in bags])
    for y in labels.T:
        chain.weights.append(fit_linear(x, y))
        unseen = np.zeros(len(x), np.float32)
        for k in range(FOLDS):
            part = fold == k
            if part.any():
                w = fit_linear(x[~part], y[~part]) if (~part).any() else chain.weights[-1]
                unseen[part] = sigmoid(x[part] @ w[:-1] + w[-1])
        x = np.hstack([x, unseen[:, None]])
    return chain


def toxicity(text: Column, chain: ToxicityChain) -> Column:
    """Struct with a probability (double) for each category of the chain; null texts count as empty."""

    @F.pandas_udf(", ".join(f"`{c}` double" for c in chain.categories))
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = np.array([chain.presence(t or "") for t in batch], np.float32).reshape(len(batch), len(chain.words))
            yield pd.DataFrame(chain.probabilities(words).astype(np.float64), columns=chain.categories)

    return convert(text)
