"""Word counting over text lines and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.text import lines_of, space_tokens


def tokens(lines: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """One row per token: ``keys..., pos int, token string`` (single-space splitting)."""
    return lines.select(*keys, F.posexplode(space_tokens(F.col(value))).alias("pos", "token"))


def word_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """(word, count) over all lines; partial counts are combined before the shuffle."""
    words = lines.select(F.explode(space_tokens(F.col(value))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def document_word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Word counts over documents, each first cut into lines at newlines."""
    lines = documents.where(F.col(text).isNotNull()).select(
        F.explode(lines_of(F.col(text))).alias("value")
    )
    return word_counts(lines)


def top_words(counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` most frequent non-empty words; ties to the word first in binary order.

    ``orderBy(...).limit(n)`` runs as a per-task top-n followed by a merge of n rows per
    task, so the final ranking window only sees ``n`` rows.
    """
    top = counts.where(F.col("word") != "").orderBy(F.col("count").desc(), F.col("word")).limit(n)
    w = Window.orderBy(F.col("count").desc(), F.col("word"))
    return top.withColumn("rank", F.row_number().over(w))
