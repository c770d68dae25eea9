"""Non-decreasing isotonic regression of a label on one feature.

Rows with equal feature values are pooled (weighted mean label, summed weight). Neighbours
that break the order are then pooled within ranges of values, the remaining blocks within
wider ranges, and so on. Blocks that are pooled within a range stay together in the whole
fit, so ``pyspark.ml``'s fit over the last blocks gives the same function. The fitted model
keeps only block boundaries; the fitted value at any feature is its linear interpolation,
clamped outside the end boundaries.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.sources.storage import materialize, run_folder

# Blocks that a range holds, on average.
BLOCKS_PER_RANGE = 100_000


def fit(rows: DataFrame, blocks_per_range: int = BLOCKS_PER_RANGE) -> IsotonicRegressionModel:
    """Fit on ``label, feature, weight`` (all double)."""
    mean = (F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).alias("label")
    pooled = rows.groupBy("feature").agg(mean, F.sum("weight").alias("weight"))
    blocks = pool_ranges(
        pooled.select(F.col("feature").alias("low"), F.col("feature").alias("high"), "label", "weight"), blocks_per_range
    )
    # A block is fitted as its two ends, with half of its weight each.
    ends = blocks.select("label", F.explode(F.array("low", "high")).alias("feature"), (F.col("weight") / 2).alias("weight"))
    return IsotonicRegression(isotonic=True, weightCol="weight", featuresCol="feature").fit(ends)


def pool_ranges(blocks: DataFrame, blocks_per_range: int = BLOCKS_PER_RANGE) -> DataFrame:
    """Pool neighbouring blocks (low, high, label, weight) as long as that leaves fewer ranges."""
    spark = blocks.sparkSession
    folder = run_folder(spark, "isotonic")
    blocks = materialize(spark, blocks, f"{folder}/0")
    ranges, level = blocks.count() // blocks_per_range + 1, 0
    while ranges > 1:
        level += 1
        ordered = blocks.repartitionByRange(ranges, "low").sortWithinPartitions("low")
        blocks = materialize(spark, ordered.mapInArrow(_pool_neighbours, blocks.schema), f"{folder}/{level}")
        fewer = blocks.count() // blocks_per_range + 1
        if fewer >= ranges:
            break
        ranges = fewer
    return blocks


def _pool_neighbours(batches):
    """Task function: blocks in order of ``low``, pooled until their labels increase."""
    import pyarrow as pa

    names = ["low", "high", "label", "weight"]
    kept = []
    for batch in batches:
        for low, high, label, weight in zip(*(batch.column(name).to_pylist() for name in names)):
            while kept and kept[-1][2] >= label:
                before = kept.pop()
                total = before[3] + weight
                low, label, weight = before[0], (before[2] * before[3] + label * weight) / total, total
            kept.append((low, high, label, weight))
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.float64()) for column in zip(*kept)], names=names)


def predict(model: IsotonicRegressionModel, rows: DataFrame, feature: str = "feature") -> DataFrame:
    """``rows`` with a ``prediction`` column for the double column ``feature``."""
    return model.copy().setFeaturesCol(feature).transform(rows)


def knots(model: IsotonicRegressionModel, rows: DataFrame) -> DataFrame:
    """(feature, n_rows, fitted) at every distinct feature value of ``rows``."""
    distinct = rows.groupBy("feature").agg(F.count(F.lit(1)).alias("n_rows"))
    return predict(model, distinct).select("feature", "n_rows", F.col("prediction").alias("fitted"))
