"""Toxicity scoring with subword embeddings.

A text is the average of the embeddings of its words' character n-grams,
read by a linear softmax over the two classes.  Embeddings and softmax are
trained together.  A misspelt or inflected insult that training never saw
still shares most n-grams, and so most of its vector, with known ones.

There are far more n-grams than labelled texts, and an insult may be in only a
few of them.  So every n-gram keeps an embedding, and a penalty pulls those in
use towards zero: an embedding only grows where texts keep asking for it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.sampling import labelled_sample
from yieldlens.llm.text import ngram_buckets

BITS = 17
ORDERS = range(4, 7)
# Neutral n-grams that every text gets besides its own, so that a text of a
# few words isn't judged by chance.
NEUTRAL = 30


@dataclass
class ToxicityModel:
    """Per bucket, what its embedding adds to the log odds of toxicity."""

    odds: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        total, count = 0.0, 0
        for buckets in ngram_buckets(text, ORDERS, BITS, within_words=True):
            total += float(self.odds[buckets].sum(dtype=np.float64))
            count += len(buckets)
        return float(1 / (1 + np.exp(-np.clip(total / (count + NEUTRAL) + self.bias, -500, 500))))


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of a text and their shares."""
    found = [*ngram_buckets(text, ORDERS, BITS, within_words=True)]
    at, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, int), np.zeros(0, int))
    return at.astype(np.int32), (counts / (counts.sum() + NEUTRAL)).astype(np.float32)


def train(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    epochs: int = 8,
    width: int = 8,
    rate: float = 0.5,
    scale: float = 30.0,
    penalty: float = 0.01,
    seed: int = 0,
) -> ToxicityModel:
    """Fit embeddings and softmax with AdaGrad steps, one text at a time.
    Averages are scaled by `scale`, as a few insults among hundreds of words
    move a plain average very little.  Each step also shortens the embeddings
    it moves, by `penalty` times their step size.  Errors on toxic texts count
    so much more that both classes weigh the same, however few are toxic."""
    weights = (1.0, max(1, np.sum(labels == 0)) / max(1, np.sum(labels == 1)))
    draw = np.random.default_rng(seed)
    vectors = draw.normal(0, 0.01, (1 << BITS, width)).astype(np.float32)
    squares = np.full(1 << BITS, 1e-4, np.float32)
    heads = draw.normal(0, 0.5, (width, 2)).astype(np.float32)
    head_squares, bias, bias_squares = np.full((width, 2), 1e-2), np.zeros(2), np.full(2, 1e-2)
    for _ in range(epochs):
        for i in draw.permutation(len(bags)):
            at, share = bags[i]
            middle = scale * (share @ vectors[at])
            scores = middle @ heads + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[labels[i]] -= 1
            error *= weights[labels[i]]
            back = (heads @ error).astype(np.float32)
            step = np.outer(middle, error)
            squares[at] += (scale * share) ** 2 * float(back @ back)
            pace = rate / np.sqrt(squares[at])
            moved = vectors[at] - (pace * scale * share)[:, None] * back
            length = np.maximum(np.sqrt((moved**2).sum(axis=1)), 1e-9)
            vectors[at] = moved * np.maximum(0, 1 - penalty * pace / length)[:, None]
            head_squares += step**2
            heads -= 0.1 * rate * step / np.sqrt(head_squares)
            bias_squares += error**2
            bias -= 0.1 * rate * error / np.sqrt(bias_squares)
    seen = np.zeros(1 << BITS, bool)
    for at, _ in bags:
        seen[at] = True
    odds = np.where(seen, scale * (vectors @ (heads[:, 1] - heads[:, 0])), 0).astype(np.float32)
    return ToxicityModel(odds, float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 6_000, max_chars: int = 30_000_000) -> ToxicityModel:
    """Learn from at most `sample_rows` texts of `docs` (`id`, `text`) that
    `labels` (`id`, `label`: 1 is toxic) marks, with `max_chars` characters in
    all; half of them toxic, as far as there are so many.  Repeated rows count
    each time.  Unless the sample has both classes, nothing tells texts apart:
    then every text scores near 0, also without any label, or near 1 if all
    known texts are toxic."""
    sample = labelled_sample(docs, labels, sample_rows, max_chars)
    known = {int(label == 1) for _, label in sample}
    if len(known) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 5.0 if 1 in known else -5.0)
    return train([bag(text) for text, _ in sample], np.array([int(label == 1) for _, label in sample]))


def scores(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic; a missing text scores as an
    empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t or "") for t in texts.to_pylist()], pa.float64())

    return score(text.cast("string"))
