"""Counting words over a whole collection, with bounded memory in every task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Different words that a task holds before it passes its counts on.
WORDS_AT_ONCE = 1 << 18


def word_counts(
    docs: DataFrame, text: Column | str, words_of: Callable[[str], Iterable[bytes]], encoding: str = "utf-8"
) -> DataFrame:
    """(word, n long): how often each word occurs in all texts. Null texts have no words.

    ``words_of`` returns a text's words in ``encoding``. Tasks count before anything is
    shuffled, so a very frequent word costs one row per task.
    """

    def rows(counts: Counter) -> pa.RecordBatch:
        words = pa.array([word.decode(encoding) for word in counts], pa.string())
        return pa.record_batch([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(words_of(value.as_py() or ""))
                if len(counts) > WORDS_AT_ONCE:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    texts = docs.select((F.col(text) if isinstance(text, str) else text).alias("text"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
