"""Read folders of raw text files as ``file, line_no, value`` rows.

Spark's text source splits large files into blocks read by different tasks and does not
number lines. Here every row keeps its file and the start offset of its block (Spark's
hidden ``_metadata`` column) and its place inside the block; one small table of per-block
line counts (one row per block) then gives each block's first line number. Lines end at
``\\n`` only, so a carriage return stays in its line, as the parsers expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.sources.storage import materialize, run_folder


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file below ``path``, with its 1-based line number."""
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )
    # Row ids are only meaningful for one evaluation, so fix them in the shared folder.
    rows = materialize(spark, raw, run_folder(spark, "text_lines") + "/rows")
    blocks = rows.groupBy("file", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("_row").alias("first_row")
    )
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file", "block", "first_row", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    return rows.join(offsets, ["file", "block"]).select(
        "file",
        (F.col("offset") + F.col("_row") - F.col("first_row") + 1).cast("bigint").alias("line_no"),
        "value",
    )
