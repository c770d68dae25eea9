"""Lists of items that many users take in the same order, other items in between allowed."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.sources.storage import materialize, run_folder

ANY_LENGTH = 2**31 - 1


def frequent_sequences(rows: DataFrame, order: list[str], one_in: int) -> DataFrame:
    """(items, freq, confidence) of every list of two or more items that at least one user in
    ``one_in`` supports.

    ``rows`` has one row per ``user_id`` and ``item_id``; a user's items are ordered by the
    columns ``order``. ``confidence`` is the share of those who support the list without its
    last item that support all of it.

    Items that too few users have are left out before sequences are built. Those that remain
    number at most ``one_in`` times the mean items per user, which bounds every sequence,
    however many items its user has.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "sequences")
    least = -(-rows.select("user_id").distinct().count() // one_in)
    frequent = rows.groupBy("item_id").count().where(F.col("count") >= least)
    events = F.sort_array(F.collect_list(F.struct(*order, "item_id")))
    sequences = rows.join(frequent, "item_id", "left_semi").groupBy("user_id").agg(events.alias("events"))
    sequences = materialize(
        spark, sequences.select(F.transform("events", lambda e: F.array(e["item_id"])).alias("sequence")), f"{folder}/users"
    )
    # Half a user below the limit, so that rounding can't move it.
    support = max(least - 0.5, 0.0) / max(sequences.count(), 1)
    found = PrefixSpan(minSupport=support, maxPatternLength=ANY_LENGTH).findFrequentSequentialPatterns(sequences)
    found = materialize(spark, found.select(F.flatten("sequence").alias("items"), "freq"), f"{folder}/found")

    shorter = found.select(F.col("items").alias("before"), F.col("freq").alias("n_before"))
    longer = found.where(F.size("items") > 1).withColumn("before", F.slice("items", 1, F.size("items") - 1))
    return longer.join(shorter, "before").select("items", "freq", (F.col("freq") / F.col("n_before")).alias("confidence"))
