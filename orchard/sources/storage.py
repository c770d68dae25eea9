"""Where jobs keep what they write: quarantine tables, results, models and checkpoints.

Everything goes below one shared folder so that it survives the loss of any executor. The
folder is the cluster's ``spark.checkpoint.dir`` (or the folder given to
``setCheckpointDir``). In local mode a session with neither uses its warehouse folder; on a
cluster that folder may be one machine's own, so there the setting is required.
Each run of a job gets a fresh
sub-folder, so re-runs never overwrite one another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder of this session; also makes it the RDD checkpoint folder."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not current.isEmpty():
        root = current.get()
    if not root and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_orchard"
    if current.isEmpty():
        sc.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``."""
    return f"{shared_root(spark)}/orchard/{job}/{uuid.uuid4().hex}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever store it lies."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate tables. Only for folders that the calling run made."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One input table, stored as Parquet under ``tables`` by its name."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting the lineage behind it."""
    write_parquet(df, path)
    return spark.read.parquet(path)
