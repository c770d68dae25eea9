"""Exact duplicates by an extendible-hash index kept in shared files.

Texts are equal when they are identical after lower-casing A to Z. The index maps a text's
64-bit hash to the groups of equal texts that have it:

1. The directory names buckets by leading bits of the hash. Where a bucket holds more hashes
   than fit, it alone is split by one more bit, so each bucket has its own depth; the directory
   is as deep as the deepest bucket and lists each bucket once.
2. Every bucket has one owner task. Copies are counted before the shuffle, so a group of copies
   costs its owner one row for each task that read some, however large the group is.
3. Owners compare whole texts, byte by byte, within a hash. Different texts with one hash
   become a chain of groups. Texts whose hash occurs only once have nothing to be compared with
   and come without their text.

The directory and the groups are tables in a shared folder. Any batch of documents can be
looked up in them, the one that they were built from or a later one.

All steps are DataFrame operations. Null texts count as empty. The row with the largest id
stays; a null id is smaller than any other, and of rows with one text and one id all say that
this id stays.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.joins import broadcast_if_small, row_key, without_copies
from orchard.sources.storage import materialize, read_table, run_folder

BUCKET_HASHES = 1 << 16
MAX_DEPTH = 62


def normalised(text: Column) -> Column:
    """The text with A to Z in lower case and every other character as it is."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def leading_bits(depth: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def build_directory(hashes: DataFrame, folder: str, bucket_hashes: int = BUCKET_HASHES) -> DataFrame:
    """(depth, bucket): buckets by their leading bits, each with at most ``bucket_hashes`` of the
    distinct ``hash`` values.

    Splitting begins at the depth at which evenly spread hashes would fill half of each bucket,
    and goes on in the overfull buckets only.
    """
    spark = hashes.sparkSession
    depth = min((2 * hashes.count() // bucket_hashes).bit_length(), MAX_DEPTH)
    directory, overfull = None, None
    while True:
        inside = hashes if overfull is None else hashes.join(
            broadcast_if_small(overfull), leading_bits(depth - 1) == overfull["bucket"], "left_semi"
        )
        counts = inside.groupBy(leading_bits(depth).alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
        counts = materialize(spark, counts.select(F.lit(depth).alias("depth"), "bucket", "n"), f"{folder}/depth-{depth}")
        fits = counts if depth == MAX_DEPTH else counts.where(F.col("n") <= bucket_hashes)
        directory = fits if directory is None else directory.unionByName(fits)
        overfull = counts.where(F.col("n") > bucket_hashes).select("bucket")
        if depth == MAX_DEPTH or overfull.isEmpty():
            return directory.select("depth", "bucket")
        depth += 1


def in_buckets(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """``rows`` with the ``depth`` and ``bucket`` of their ``hash``; null if no bucket holds it."""
    depths = [row.depth for row in directory.select("depth").distinct().orderBy("depth").collect()]  # at most 63
    if len(depths) == 1:
        return rows.withColumn("depth", F.lit(depths[0])).withColumn("bucket", leading_bits(depths[0]))
    # Buckets that were split further are those missing at a depth.
    for depth in depths[:-1]:
        own = directory.where(F.col("depth") == depth).select(F.col("bucket").alias(f"bucket_{depth}"))
        rows = rows.join(broadcast_if_small(own), leading_bits(depth) == F.col(f"bucket_{depth}"), "left")
    found = [F.when(F.col(f"bucket_{d}").isNotNull(), F.struct(F.lit(d).alias("depth"), f"bucket_{d}")) for d in depths[:-1]]
    deepest = F.struct(F.lit(depths[-1] if depths else 0).alias("depth"), leading_bits(depths[-1] if depths else 0).alias("bucket"))
    place = F.coalesce(*[f.cast("struct<depth:int,bucket:bigint>") for f in found], deepest)
    return rows.withColumn("place", place).drop(*[f"bucket_{d}" for d in depths[:-1]]).select("*", "place.*").drop("place")


def hashed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts = docs.select(F.col(id_column).alias("id"), normalised(F.col(text_column)).alias("text"))
    return texts.withColumn("hash", F.xxhash64("text"))


def build_index(
    docs: DataFrame, folder: str, bucket_hashes: int = BUCKET_HASHES, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Write the ``directory`` and the ``groups`` of equal texts to ``folder``, which must be new."""
    spark = docs.sparkSession
    texts, size, largest = hashed_texts(docs, id_column, text_column), F.count(F.lit(1)), F.max("id")
    digest = F.sha2("text", 256)
    hashes = materialize(
        spark,
        texts.select("id", "hash", digest.alias("digest")).groupBy("hash").agg(
            size.alias("group_size"), largest.alias("keep_id"), F.max("digest").alias("text_sha256")
        ),
        f"{folder}/hashes",
    )
    directory = materialize(spark, build_directory(hashes.select("hash"), f"{folder}/splits", bucket_hashes), f"{folder}/directory")

    repeated = broadcast_if_small(hashes.where("group_size > 1").select("hash"))
    counted = texts.join(repeated, "hash", "left_semi").groupBy("hash", "text").agg(
        size.alias("group_size"), largest.alias("keep_id")
    )
    single = hashes.where("group_size = 1").select("hash", F.lit(None).cast("string").alias("text"), "group_size", "keep_id", "text_sha256")
    groups = single.unionByName(counted.withColumn("text_sha256", digest))
    owned = in_buckets(groups, directory).repartition("depth", "bucket")
    chained = owned.groupBy("depth", "bucket", "hash", "text").agg(
        F.sum("group_size").alias("group_size"), F.max("keep_id").alias("keep_id"), F.max("text_sha256").alias("text_sha256")
    )
    chained.drop("text").write.parquet(f"{folder}/groups")


def look_up(docs: DataFrame, index: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, keep_id, group_size, text_sha256) for every row: the group of its text in the index
    that lies in the folder ``index``. Group columns are null where the index has no such text."""
    spark = docs.sparkSession
    rows = hashed_texts(docs, id_column, text_column).select("id", "hash", F.sha2("text", 256).alias("text_sha256"))
    placed = in_buckets(rows, spark.read.parquet(f"{index}/directory"))
    groups = spark.read.parquet(f"{index}/groups")
    return placed.join(groups, ["depth", "bucket", "hash", "text_sha256"], "left").select(
        F.col("id").alias(id_column), "keep_id", "group_size", "text_sha256"
    )


def duplicate_groups(
    docs: DataFrame, folder: str, bucket_hashes: int = BUCKET_HASHES,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """(id, keep_id, group_size, text_sha256) for every row, by way of an index of all rows that
    is written to ``folder``, which must be new."""
    build_index(docs, folder, bucket_hashes, id_column, text_column)
    return look_up(docs, folder, id_column, text_column)


def drop_copies(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts: one with the largest id."""
    unnamed = F.col(id_column).isNotNull().alias("named")  # null ids come first
    key = F.struct(unnamed, *[row_key(id_column, text_column)[c].alias(c) for c in ("id", "text_hash")])
    groups = duplicate_groups(docs.select(key.alias("key"), F.col(text_column).alias("text")), folder, id_column="key")
    verdicts = groups.select("key", (F.col("key") == F.col("keep_id")).alias("stays"))
    return without_copies(docs, key, verdicts, f"{folder}/dropped")


# The same result as document_copies, as a DuckDB statement.
DOCUMENT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), grouped AS (
    SELECT doc_id, max(doc_id) OVER (PARTITION BY text) AS keep_id, count(*) OVER (PARTITION BY text) AS group_size, text
    FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(text) AS text_sha256 FROM grouped
"""


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group of equal texts."""
    groups = duplicate_groups(read_table(spark, tables, "documents"), run_folder(spark, "exact_dedup"))
    return groups.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
