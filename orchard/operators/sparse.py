"""Sparse vectors for ``pyspark.ml`` from columns of indices and values.

SQL has no constructor for a sparse vector, but a vector column is stored as a struct of its
kind, size, indices and values. The struct is written as such and read back as a vector, so no
row is ever spread out to its full width and no Python runs per row.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from orchard.sources.storage import run_folder, write_parquet

_SPARSE = 0


def with_sparse_vectors(rows: DataFrame, size: int, name: str = "features") -> DataFrame:
    """``rows`` with ``indices array<int>`` (ascending, from 0) and ``values array<double>``
    replaced by one vector column."""
    spark = rows.sparkSession
    stored = F.struct(
        F.lit(_SPARSE).cast("tinyint").alias("type"), F.lit(size).alias("size"), "indices", "values"
    )
    path = run_folder(spark, "sparse-vectors")
    packed = rows.withColumn(name, stored).drop("indices", "values")
    write_parquet(packed, path)
    fields = [StructField(f.name, VectorUDT()) if f.name == name else f for f in packed.schema]
    return spark.read.schema(StructType(fields)).parquet(path)
