"""Linear and rank correlation of every pair of columns.

Ranks come from the counts of distinct values, so a value that many rows share is one row of
the table that is ranked, and no task has to hold its rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.operators.skew import split_join
from orchard.sources.storage import materialize, run_folder


def mean_ranks(cells: DataFrame) -> DataFrame:
    """(column, value, rank) of every distinct ``value`` of each ``column``.

    Equal values share the mean of the ranks they cover. Distinct values are sorted by ranges
    of (column, value); the few rows of range totals give each range its start.
    """
    spark = cells.sparkSession
    counts = cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    ranges = counts.repartitionByRange("column", "value").withColumn("range", F.spark_partition_id())
    ranges = materialize(spark, ranges, run_folder(spark, "ranks") + "/ranges")
    totals = ranges.groupBy("column", "range").agg(F.sum("n").alias("total"))
    earlier = Window.partitionBy("column").orderBy("range")
    starts = totals.select("column", "range", (F.sum("total").over(earlier) - F.col("total")).alias("start"))
    up_to = F.sum("n").over(Window.partitionBy("column", "range").orderBy("value"))
    return ranges.withColumn("up_to", up_to).join(F.broadcast(starts), ["column", "range"]).select(
        "column", "value", (F.col("start") + F.col("up_to") - (F.col("n") - 1) / 2).alias("rank")
    )


def correlations(rows: DataFrame, keys: list[str], values: str, width: int) -> DataFrame:
    """(column1, column2, n_rows, pearson, spearman) for every pair of positions of an array column.

    ``keys`` identify a row. Both correlations are null when a column is constant or there are
    no rows.
    """
    spark = rows.sparkSession
    cells = rows.select(*keys, F.posexplode(values).alias("column", "value"))
    ranked = split_join(cells, mean_ranks(cells), ["column", "value"], F.xxhash64(*keys))
    cell = F.struct("column", "value", "rank")
    whole = ranked.groupBy(*keys).agg(F.sort_array(F.collect_list(cell)).alias("cells"))
    both = [
        F.struct(F.lit(a).alias("column1"), F.lit(b).alias("column2"), F.col("cells")[a].alias("a"), F.col("cells")[b].alias("b"))
        for a, b in combinations(range(width), 2)
    ]
    pairs = whole.select(F.explode(F.array(*both)).alias("p")).select("p.*")

    varies = (F.min("a.value") < F.max("a.value")) & (F.min("b.value") < F.max("b.value"))

    def correlation(field: str):
        a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
        spread = F.stddev_pop(a) * F.stddev_pop(b)
        return F.when(varies, F.try_divide(F.covar_pop(a, b), spread))

    found = pairs.groupBy("column1", "column2").agg(
        F.count(F.lit(1)).alias("n_rows"), correlation("value").alias("pearson"), correlation("rank").alias("spearman")
    )
    every = spark.createDataFrame(list(combinations(range(width), 2)), "column1 int, column2 int")
    return every.join(found, ["column1", "column2"], "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)).cast("bigint"))
