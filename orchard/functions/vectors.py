"""Array arithmetic as higher-order SQL functions, so it stays inside whole-stage codegen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit_array(values: Sequence[float]) -> Column:
    """A literal array<double>."""
    return F.array(*[F.lit(float(v)) for v in values])


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long array<double> columns."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def sparse_dot(indices: Column, values: Column, dense: Column) -> Column:
    """Dot product of a sparse vector (0-based indices, values) with a dense array."""
    return F.aggregate(
        F.zip_with(indices, values, lambda i, v: v * F.element_at(dense, i + 1)),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equally long array<double> columns."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v
    )


def array_sum(a: Column) -> Column:
    """Sum of an array<double>."""
    return F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v)


def nearest_centre(features: Column, centres: Sequence[Sequence[float]]) -> Column:
    """struct(cluster int, sq_distance double): the nearest centre, ties to the lower number."""
    candidates = F.array(
        *[
            F.struct(F.lit(k).alias("cluster"), squared_distance(features, lit_array(c)).alias("d"))
            for k, c in enumerate(centres)
        ]
    )
    best = F.aggregate(
        candidates,
        F.element_at(candidates, 1),
        lambda acc, c: F.when(c["d"] < acc["d"], c).otherwise(acc),
    )
    return F.struct(best["cluster"].alias("cluster"), best["d"].alias("sq_distance"))


def sparse_to_dense(size: int, indices: Column, values: Column) -> Column:
    """A dense array<double> of length ``size`` from ascending 0-based sparse entries.

    Each entry is preceded by the zeros of its gap to the one before, so the row is built in
    one pass.
    """
    before = F.concat(F.array(F.lit(-1)), indices)
    gaps = F.zip_with(F.concat(indices, F.array(F.lit(size))), before, lambda index, last: index - last - 1)
    ends = F.concat(F.transform(values, lambda v: F.array(v)), F.array(F.array().cast("array<double>")))
    return F.flatten(F.zip_with(gaps, ends, lambda gap, end: F.concat(F.array_repeat(F.lit(0.0), gap), end)))
