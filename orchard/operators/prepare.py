"""Data preparation: keyed splits, mini-batches, min-max scaling, masking noise, means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.functions.keyed import keyed_uniform


def split_side(seed: int, keys: Sequence[str], train_fraction: float) -> Column:
    """'train' when the keyed draw falls below the train fraction, else 'test'."""
    return F.when(keyed_uniform(seed, keys) < F.lit(train_fraction), F.lit("train")).otherwise(
        F.lit("test")
    )


def keyed_split(
    df: DataFrame, fractions: tuple[float, float], seed: int, keys: Sequence[str] = ("file", "line_no")
) -> tuple[DataFrame, DataFrame]:
    """(train, test) parts; a row's side depends only on the seed and its key values."""
    train_fraction = fractions[0] / (fractions[0] + fractions[1])
    tagged = df.withColumn("_side", split_side(seed, keys, train_fraction))
    train = tagged.where(F.col("_side") == "train").drop("_side")
    test = tagged.where(F.col("_side") == "test").drop("_side")
    return train, test


def n_batches(n_rows: int, batch_size: int) -> int:
    """Batches per epoch: ``floor(m / batch_size)``, and at least one."""
    return max(1, n_rows // batch_size)


def batch_of(seed: int, epoch: Column | int, keys: Sequence[str], batches: int) -> Column:
    """Batch index in ``0..batches-1``, drawn afresh for every epoch."""
    ep = epoch if isinstance(epoch, Column) else F.lit(epoch)
    u = keyed_uniform(seed, [ep, *keys])
    return F.least(F.floor(u * batches).cast("int"), F.lit(batches - 1))


def minibatches(df: DataFrame, batch_size: int, epochs: int, seed: int,
                keys: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """One row per (row, epoch) with its batch."""
    b = n_batches(df.count(), batch_size)
    return df.select(
        *keys, F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch")
    ).withColumn("batch", batch_of(seed, F.col("epoch"), keys, b))


def _scale(v: Column, lo: Column, hi: Column) -> Column:
    return F.when(hi == lo, F.lit(0.5)).otherwise((v - lo) / (hi - lo))


def column_ranges(df: DataFrame, width: int, label: bool = True) -> dict:
    """Minimum and maximum of the label and of each feature position (one pass, one row)."""
    aggs = []
    if label:
        aggs += [F.min("label").alias("lo_l"), F.max("label").alias("hi_l")]
    for j in range(width):
        aggs += [F.min(F.col("features")[j]).alias(f"lo_{j}"), F.max(F.col("features")[j]).alias(f"hi_{j}")]
    return df.agg(*aggs).first().asDict()


def minmax_scale(df: DataFrame, width: int, scale_label: bool = True) -> DataFrame:
    """Scale the label (optionally) and every feature to [0, 1]; constant columns give 0.5."""
    r = column_ranges(df, width, scale_label)
    lo = F.array(*[F.lit(float(r[f"lo_{j}"])) for j in range(width)])
    hi = F.array(*[F.lit(float(r[f"hi_{j}"])) for j in range(width)])
    features = F.transform(
        F.col("features"), lambda v, i: _scale(v, F.element_at(lo, i + 1), F.element_at(hi, i + 1))
    )
    out = df.withColumn("features", features)
    if scale_label:
        out = out.withColumn("label", _scale(F.col("label"), F.lit(float(r["lo_l"])), F.lit(float(r["hi_l"]))))
    return out


def mask_features(df: DataFrame, fraction: float, seed: int,
                  keys: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """Set each feature to 0 with probability ``fraction``, keyed by row and position."""
    key_cols = [F.col(k) for k in keys]
    masked = F.transform(
        F.col("features"),
        lambda v, i: F.when(keyed_uniform(seed, [*key_cols, i]) < F.lit(fraction), F.lit(0.0)).otherwise(v),
    )
    return df.withColumn("features", masked)


def vector_mean(df: DataFrame, width: int) -> DataFrame:
    """(n, mean array<double>) over all rows in one aggregate."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(F.col("features")[j]) for j in range(width)]).alias("mean"),
    )


# ---- labelled samples of test surfaces ---------------------------------------------

TARGETS = ("sphere", "rosenbrock", "rastrigin")


def surface_value(x: Column, target: str) -> Column:
    """The target function of an array<double> point.

    sphere: sum x_i^2; rosenbrock: sum over i < d-1 of 100 (x_{i+1} - x_i^2)^2 + (x_i - 1)^2;
    rastrigin: sum x_i^2 - 10 cos(2 pi x_i) + 10.
    """
    def total(arr: Column) -> Column:
        return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)

    if target == "sphere":
        return total(F.transform(x, lambda v: v * v))
    if target == "rastrigin":
        return total(F.transform(x, lambda v: v * v - F.lit(10.0) * F.cos(F.lit(2.0) * F.pi() * v) + F.lit(10.0)))
    if target == "rosenbrock":
        head = F.slice(x, 1, F.size(x) - 1)
        tail = F.slice(x, 2, F.size(x) - 1)
        terms = F.zip_with(head, tail, lambda a, b: F.lit(100.0) * (b - a * a) * (b - a * a) + (a - F.lit(1.0)) * (a - F.lit(1.0)))
        return total(terms)
    raise ValueError(f"target must be one of {TARGETS}")


def sample_surface(spark, n_rows: int, n_features: int, low: float, high: float, target: str,
                   seed: int, partitions: int | None = None) -> DataFrame:
    """``id, label, features``: points drawn uniformly in [low, high) with the target as label.

    Every coordinate is a keyed draw on (seed, id, position), so the table is the same for
    any number of partitions.
    """
    ids = spark.range(0, n_rows, numPartitions=partitions) if partitions else spark.range(0, n_rows)
    feats = F.transform(
        F.sequence(F.lit(0), F.lit(n_features - 1)),
        lambda j: keyed_uniform(seed, [F.col("id"), j]) * F.lit(high - low) + F.lit(low),
    )
    return ids.select("id", feats.alias("features")).select(
        "id", surface_value(F.col("features"), target).alias("label"), "features"
    )
