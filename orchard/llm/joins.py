"""Joins that broadcast a side only after counting it, and dropping the copies of a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.sources.storage import materialize

# Rows of a few numbers each: some tens of megabytes at most.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``rows``, to be sent to every task if there are few of them, else joined by shuffle.

    The result of a join is the same either way. ``rows`` should be cheap to read, as they
    are counted first.
    """
    return F.broadcast(rows) if rows.limit(max_rows + 1).count() <= max_rows else rows


def row_key(id_column: str, text_column: str) -> Column:
    """What tells rows apart, as ids may be null or repeated: id and text. Null ids come last."""
    return F.struct(
        F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"),
        F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("text_hash"),
    )


def without_copies(docs: DataFrame, key: Column, verdicts: DataFrame, folder: str) -> DataFrame:
    """``docs`` without rows that do not stay, and with one row of each key that does.

    ``verdicts`` has a row for every row of ``docs``: its ``key`` and whether it ``stays``. Only
    keys to be dropped or with several rows are joined with ``docs``, and only the latter's rows
    are shuffled. Columns of any name are kept as they are.
    """
    counted = verdicts.groupBy("key", "stays").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or not stays")
    found = materialize(docs.sparkSession, counted, folder)
    kept = docs.join(broadcast_if_small(found.select("key")), key == found["key"], "left_anti")
    repeated = found.where("stays").select("key")
    if repeated.isEmpty():
        return kept
    rows = docs.select(F.struct("*").alias("row"), key.alias("key")).join(broadcast_if_small(repeated), "key", "left_semi")
    return kept.unionByName(rows.dropDuplicates(["key"]).select("row.*"))
