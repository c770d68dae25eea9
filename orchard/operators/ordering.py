"""A global 1-based position for every row of a sorted table, without a single-task window.

A window with no partition would pull every row into one task. Instead the table is
range-partitioned and sorted by Spark, each row records its partition and its place in
that partition, and the table is written to the shared folder so that these values are
fixed. The row count of each partition (one small row per partition) gives the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.sources.storage import materialize, run_folder


def with_global_position(
    spark: SparkSession, df: DataFrame, order: list[Column], name: str = "position"
) -> DataFrame:
    ordered = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    stored = materialize(spark, ordered, run_folder(spark, "positions") + "/rows")
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    stored = stored.withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    counts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(_running()) - F.col("_n")).alias("_offset"),
    )
    return (
        stored.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_part", "_mono", "_local", "_offset")
    )


def with_int_ids(spark: SparkSession, df: DataFrame, column: str, name: str) -> DataFrame:
    """``df`` with ``name int`` for the ids in ``column``, in the same order as the ids.

    Ids that fit into an ``int`` stay as they are. Others are numbered in ascending order.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None or (-(1 << 31) <= low and high < 1 << 31):
        return df.withColumn(name, F.col(column).cast("int"))
    numbered = with_global_position(spark, df.select(column).distinct(), [F.col(column)], name)
    return df.join(numbered.withColumn(name, F.col(name).cast("int")), column)


def _running():
    from pyspark.sql import Window

    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
