"""A document classifier from supervised subword embeddings.

Every word, pair of neighbouring words and character n-gram of a text is hashed to one of a
fixed number of learned vectors. A document is the average of its vectors, and a softmax
over two outputs gives the probability of label 1. Vectors and outputs are trained together
by stochastic gradient descent in numpy, on a bounded sample of labelled documents.

A word that repeats the one before it forms the same pair whatever the word is, so that
repetition as such can be learned.

Scoring uses that the average is linear: each vector's share in the difference of the two
outputs is worked out once, and a document's score needs one number per n-gram.

Null and empty texts have no n-grams and get the score of the outputs' own bias. Labels other
than 0 and 1 are left out of training. Without examples of both labels every document gets
the share of label 1, or 0.5 if there are no labels at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.sources.storage import read_table

VECTORS = 1 << 17
DIMENSIONS = 16
NGRAMS = (3, 4)
MAX_TRAINING_DOCUMENTS = 4000
# Longer documents are left out of training, which bounds what is sent to the driver.
MAX_TRAINING_BYTES = 1 << 16
EPOCHS = 5
LEARNING_RATE = 0.5
SEED = 17
# Longer texts are hashed piece by piece, so they need no more memory than others.
BYTES_AT_ONCE = 1 << 18

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_POWERS = np.cumprod(np.full(BYTES_AT_ONCE + 2, _FACTOR))
_INVERSE_POWERS = np.cumprod(np.full(BYTES_AT_ONCE + 2, _INVERSE))
_SAME_WORD = np.uint64(0)


def _places(hashes: np.ndarray) -> np.ndarray:
    """Vector numbers for hashes, from their best mixed bits."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * _FACTOR
    return (mixed >> np.uint64(40)).astype(np.int64) % VECTORS


def _piece_features(data: np.ndarray) -> np.ndarray:
    """Vector numbers of a text that begins and ends with a space."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    letters = data.astype(np.uint64) + np.uint64(1)
    found = []
    rolling = letters
    for n in range(2, max(NGRAMS) + 1):
        rolling = rolling[:-1] * _FACTOR + letters[n - 1 :]
        if n in NGRAMS:
            # An n-gram may begin or end with a space, which marks the edge of a word.
            inner = np.lib.stride_tricks.sliding_window_view(space[1:-1], n - 2)
            found.append(rolling[~inner.any(axis=1)] + np.uint64(n))
    # A word's hash is a difference of running sums, shifted to the start of the text.
    begins = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.append(np.uint64(0), np.cumsum(letters * _POWERS[: len(data)]))
    words = (sums[ends] - sums[begins]) * _INVERSE_POWERS[begins]
    pairs = np.where(words[1:] == words[:-1], _SAME_WORD, words[:-1] * _FACTOR + words[1:])
    return _places(np.concatenate([*found, words, pairs]))


def features(text: str | None) -> Iterator[np.ndarray]:
    """Vector numbers of all words, word pairs and n-grams, in one or more arrays."""
    data = (text or "").encode()
    for begin in range(0, len(data), BYTES_AT_ONCE - 2):
        piece = b" " + data[begin : begin + BYTES_AT_ONCE - 2] + b" "
        yield _piece_features(np.frombuffer(piece.ljust(max(NGRAMS)), np.uint8))


@dataclass
class Classifier:
    """``shares``: each vector's share in output 1 less output 0; ``bias``: that of no vector."""

    shares: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total, n = 0.0, 0
        for places in features(text):
            total += float(self.shares[places].sum(dtype=np.float64))
            n += len(places)
        return float(1 / (1 + np.exp(-(total / max(n, 1) + self.bias))))


def train(texts: list[str | None], labels: list[int], epochs: int = EPOCHS) -> Classifier:
    """Fit vectors and outputs; the learning rate falls evenly to zero."""
    share = float(np.mean(labels)) if len(labels) else 0.5
    if share in (0.0, 1.0) or not len(labels):
        with np.errstate(divide="ignore"):
            return Classifier(np.zeros(VECTORS, np.float32), float(np.log(share) - np.log(1 - share)))
    rng = np.random.default_rng(SEED)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (VECTORS, DIMENSIONS)).astype(np.float32)
    outputs, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    documents = []
    for text in texts:
        places, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *features(text)]), return_counts=True)
        documents.append((places.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)))
    steps = epochs * len(documents)
    for step in range(steps):
        if step % len(documents) == 0:
            order = rng.permutation(len(documents))
        document = order[step % len(documents)]
        places, weights = documents[document]
        hidden = weights @ vectors[places]
        logits = hidden @ outputs + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[document]] -= 1
        rate = LEARNING_RATE * (1 - step / steps)
        back = outputs @ error
        outputs -= rate * np.outer(hidden, error)
        bias -= rate * error
        # A step along the average's gradient, scaled up because each vector has a small part in it.
        vectors[places] -= rate * np.outer(weights / weights.max(initial=1e-9), back)
    return Classifier((vectors @ (outputs[:, 1] - outputs[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def held_out(id_column: str) -> Column:
    """Whether a document's label is kept for testing: a third of all ids, by their CRC-32."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(
    docs: DataFrame, labels: DataFrame, label_column: str = "quality", id_column: str = "doc_id",
    text_column: str = "text", max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> Classifier:
    """Train on labelled documents that are not held out: all of them, or the
    ``max_documents`` whose hashed ids are smallest. Those above ``MAX_TRAINING_BYTES`` are
    left out."""
    chosen = labels.where(F.col(label_column).isin(0, 1) & ~held_out(id_column)).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    ).orderBy(F.xxhash64("id"), "id", "label").limit(max_documents)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(
        F.coalesce(F.octet_length(text_column), F.lit(0)) <= MAX_TRAINING_BYTES
    ).join(F.broadcast(chosen), "id")
    found = rows.orderBy(F.xxhash64("id"), "id", "label").limit(max_documents).select("text", "label").toArrow()
    return train(found["text"].to_pylist(), found["label"].to_pylist())


def probability(spark: SparkSession, classifier: Classifier, text_column: str = "text") -> Column:
    """The probability of label 1, as a column expression."""
    # Plain values, as a broadcast object's class would have to be installed on the executors.
    model = spark.sparkContext.broadcast((classifier.shares, classifier.bias))

    @F.pandas_udf("double")
    def score_texts(texts):
        return texts.map(Classifier(*model.value).score)

    return score_texts(F.coalesce(F.col(text_column), F.lit("")))


def score(docs: DataFrame, classifier: Classifier, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 in ``score_column``."""
    return docs.withColumn(score_column, probability(docs.sparkSession, classifier, text_column))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document by a classifier trained on the labels not held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = score(docs, fit(docs, read_table(spark, tables, "labels")))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
