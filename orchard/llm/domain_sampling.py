"""Importance resampling: draw the documents that look most like a target collection.

Features are runs of one to ``max_words`` consecutive words, hashed to buckets by CRC-32. The
share of each bucket in the target and in the documents gives the bucket a gain; a document's
weight is the mean gain of its features. Adding keyed Gumbel noise to the weights and taking
the highest sums draws documents without replacement in proportion to their likelihood ratio.

Most features are few words over and over. Their hashes are worked out once: tasks receive
the CRC states of the frequent words, from which a following word is hashed on, and the
buckets of the frequent pairs. All other features are hashed where they occur. Both go into
the same exact totals, so the size of this vocabulary changes the speed only.

Null and empty texts have no features and weight 0. Rows with repeated ids are weighed one by
one and share their noise; a null id counts as the empty string there and comes first among
equal scores. With an empty target, or no documents, all results are defined by the same
formula.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.words import word_counts
from orchard.operators.ordering import with_global_position
from orchard.sources.storage import materialize, read_table, run_folder

BUCKETS = 10_000
MAX_WORDS = 1
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
# Frequent words and pairs that every task receives: a few megabytes, as longer ones are left out.
HEAD_SIZE = 1 << 16
HEAD_BYTES = 64
DOCUMENTS_AT_ONCE = 500

# Digits and lower-cased letters stay, as do all bytes of other characters.
_WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)


def words_of(text: str) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters; only A to Z are lower-cased."""
    return text.encode().translate(_WORD_BYTES).split()


def pairs_of(text: str) -> list[bytes]:
    return list(map(b" ".join, pairwise(words_of(text))))


class WordStates(dict):
    """CRC states of frequent words; others are hashed when asked for."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairBuckets(dict):
    """Buckets of frequent word pairs; others go on from their first word's state."""

    def __init__(self, pairs: list[bytes], states: WordStates, buckets: int):
        super().__init__({tuple(pair.split(b" ")): crc32(pair) % buckets for pair in pairs})
        self.states, self.buckets = states, buckets

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.states[pair[0]]) % self.buckets


class Vocabulary:
    """Bucket numbers of texts, by way of the frequent words and pairs."""

    def __init__(self, words: list[str], pairs: list[str], max_words: int = MAX_WORDS, buckets: int = BUCKETS):
        if max_words not in (1, 2):
            raise ValueError("features have one word, or one and two")
        self.states = WordStates({word: crc32(word) for word in map(str.encode, words)})
        self.pairs = PairBuckets(list(map(str.encode, pairs)), self.states, buckets)
        self.max_words, self.buckets = max_words, buckets

    def features(self, text: str | None) -> tuple[np.ndarray, int]:
        """Bucket numbers of a text's features, repeats included, and its number of words."""
        words = words_of(text or "")
        found = np.fromiter(map(self.states.__getitem__, words), np.int64, len(words)) % self.buckets
        if self.max_words == 2 and len(words) > 1:
            pairs = np.fromiter(map(self.pairs.__getitem__, pairwise(words)), np.int64, len(words) - 1)
            found = np.concatenate([found, pairs])
        return found, len(words)


def frequent(docs: DataFrame, text_column: str, features_of, size: int, folder: str) -> list[str]:
    """Features that make up at least one in ``size`` of all; so there are at most ``size``."""
    counts = materialize(docs.sparkSession, word_counts(docs, text_column, features_of), folder)
    total = counts.agg(F.sum("n")).first()[0] or 0
    often = (F.octet_length("word") <= HEAD_BYTES) & (size * F.col("n") >= total)
    return [row.word for row in counts.where(often).select("word").collect()]


def bucket_totals(texts: DataFrame, head: tuple, text_column: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket. ``head`` holds what
    :class:`Vocabulary` is made from."""
    buckets, shared = head[-1], texts.sparkSession.sparkContext.broadcast(head)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, totals = Vocabulary(*shared.value), np.zeros(buckets, np.int64)
        for batch in batches:
            for begin in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                found = [vocabulary.features(t.as_py())[0] for t in batch.column(0)[begin : begin + DOCUMENTS_AT_ONCE]]
                totals += np.bincount(np.concatenate(found), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(totals[used])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for row in texts.select(text_column).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[row[0]] = row[1]
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target."""
    s, t = documents.astype(np.float64), target.astype(np.float64)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weights(
    docs: DataFrame, head: tuple, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, n_words, n_features, weight) of every row, all but the id long."""
    shared = docs.sparkSession.sparkContext.broadcast((head, gains))
    key = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, gains = shared.value
        vocabulary = Vocabulary(*head)
        for batch in batches:
            rows = np.zeros((3, batch.num_rows), np.int64)
            for i, text in enumerate(batch.column(1)):
                found, n_words = vocabulary.features(text.as_py())
                rows[:, i] = n_words, len(found), gains[found].sum() // max(len(found), 1)
            yield pa.record_batch([batch.column(0), *map(pa.array, rows)], ["id", "n_words", "n_features", "weight"])

    id_type = key.schema["id"].dataType.simpleString()
    return key.mapInArrow(run, f"id {id_type}, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, folder: str, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS,
    max_words: int = MAX_WORDS, buckets: int = BUCKETS, seed: int = SEED, head_size: int = HEAD_SIZE,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """(id, n_features, weight, score, rank): ``rank`` numbers the drawn documents from 1 and
    is null for the others.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn.
    Intermediate tables go below ``folder``, which must be new.
    """
    spark = docs.sparkSession
    pairs = frequent(docs, text_column, pairs_of, head_size, f"{folder}/pairs") if max_words == 2 else []
    head = (frequent(docs, text_column, words_of, head_size, f"{folder}/words"), pairs, max_words, buckets)
    gains = bucket_gains(bucket_totals(docs, head, text_column), bucket_totals(target, head, text_column))
    weighed = materialize(spark, weights(docs, head, gains, id_column, text_column), f"{folder}/weights")

    keyed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(keyed, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = weighed.select("*", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= min_words).alias("able"))
    drawn = percent * scored.where("able").count() // 100
    placed = with_global_position(spark, scored, [F.desc("able"), F.desc("score"), F.asc("id")])
    return placed.select(
        F.col("id").alias(id_column), "n_features", "weight", "score",
        F.when(F.col("position") <= drawn, F.col("position")).alias("rank"),
    )


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return resample(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), run_folder(spark, "domain_sampling")
    )
