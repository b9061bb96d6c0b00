"""Language identification.

A sparse multinomial logistic regression reads TF-IDF weighted character
n-grams, hashed into a fixed number of buckets.  It is trained with
follow-the-regularised-leader steps under elastic-net penalties, which set
most weights to exactly zero.  A temperature, fitted on texts that training
did not see, then turns its scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.sampling import labelled_sample
from yieldlens.llm.text import ngram_buckets

BITS = 15
ORDERS = range(1, 4)
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def probabilities(self, text: str) -> np.ndarray:
        at, tf = features(text, self.idf)
        return softmax(tf @ self.weights[at] / self.temperature)


def bucket_counts(text: str) -> np.ndarray:
    counts = np.zeros(1 << BITS, np.int64)
    for buckets in ngram_buckets(text, ORDERS, BITS):
        counts += np.bincount(buckets, minlength=1 << BITS)
    return counts


def features(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's n-grams and their TF-IDF weights, unit length."""
    counts = bucket_counts(text)
    at = np.flatnonzero(counts)
    tf = (1 + np.log(counts[at])) * idf[at]
    return at, tf / max(np.linalg.norm(tf), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, over all rows, and their number.
    Every task sums up its own texts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held += bucket_counts(text) > 0
                rows += 1
        at = np.flatnonzero(held)
        yield pa.record_batch([pa.array(np.append(at, -1)), pa.array(np.append(held[at], rows))], names=["bucket", "n"])

    sums = texts.mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out, rows = np.zeros(1 << BITS), 0
    for bucket, n in sums:
        if bucket < 0:
            rows = n
        else:
            out[bucket] = n
    return out, rows


def train_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]],
    classes: int,
    epochs: int = 4,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
    seed: int = 0,
) -> np.ndarray:
    """Weights (bucket x class) after FTRL-proximal steps over the rows."""
    lead, squares = np.zeros((1 << BITS, classes)), np.zeros((1 << BITS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, tf, label = rows[i]
            z, n = lead[at], squares[at]
            w = weights(z, n)
            error = softmax(tf @ w)
            error[label] -= 1
            step = tf[:, None] * error
            grown = n + step**2
            lead[at] = z + step - (np.sqrt(grown) - np.sqrt(n)) / alpha * w
            squares[at] = grown
    return weights(lead, squares).astype(np.float32)


def best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the smallest log loss, between 1/32 and 32."""
    if not len(labels):
        return 1.0
    found = np.geomspace(1 / 32, 32, 81)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in found]
    return float(found[int(np.argmin(loss))])


def fit(docs: DataFrame, sample_rows: int = 4_000, max_chars: int = 20_000_000) -> LanguageModel:
    """Learn from `docs` (`id`, `text`, `label`): n-gram statistics from all
    labelled rows, weights from a sample of at most `sample_rows` texts with
    `max_chars` characters in all."""
    labelled = docs.where("text is not null and label is not null")
    held, rows = document_frequencies(labelled.select("text"))
    idf = np.log((1 + rows) / (1 + held)) + 0.1
    sample = labelled_sample(labelled.select("id", "text"), labelled.select("id", "label"), sample_rows, max_chars)
    languages = sorted({label for _, label in sample})
    made = [(*features(text, idf), languages.index(label)) for text, label in sample if _LETTER.search(text)]
    weights = train_ftrl([r for i, r in enumerate(made) if i % 5], len(languages)) if languages else np.zeros((1 << BITS, 0))
    fresh = made[::5]
    scores = np.array([tf @ weights[at] for at, tf, _ in fresh])
    return LanguageModel(languages, idf, weights, best_temperature(scores, np.array([r[2] for r in fresh], int)))


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col`, `lang_pred` and its probability `score` for every row.

    A text that is missing or has no letter gets `und` with score 0, and so
    does every text if the model has learned no language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1).to_pylist():
                name, score = UNKNOWN, 0.0
                if text and model.languages and _LETTER.search(text):
                    chances = model.probabilities(text)
                    name, score = model.languages[best := int(chances.argmax())], float(chances[best])
                names.append(name)
                scores.append(score)
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
