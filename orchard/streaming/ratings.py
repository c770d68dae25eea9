"""Structured Streaming jobs over rating events and text lines.

Every job reads new Parquet files of a source folder as they arrive, keeps its progress
in a checkpoint folder, and writes its results so that a stop at any point followed by a
restart from the same checkpoint gives the same final tables:

- the event table is a file sink, whose commit log makes each micro-batch's files appear
  exactly once;
- per-batch outputs of ``foreachBatch`` go to a folder named by the batch id and are
  written with overwrite, so a batch replayed after a failure replaces its own output;
- de-duplication by ``rating_id`` is streaming state in the checkpoint (RocksDB), so a
  redelivered event is dropped however late it arrives.

Item-day counts are kept as per-batch partial aggregates and summed when read (merge on read),
so each batch costs work proportional to the batch. Batches with two outputs are kept while both
are written, so their source is read once. Word totals are kept as streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators.ratings import is_valid_event
from orchard.operators.text import word_counts
from orchard.sources.keyed_table import LatestRatingsTable, is_committed, list_children
from orchard.sources.storage import delete_folder

RATING_SCHEMA = (
    "rating_id bigint, user_id bigint, item_id bigint, rating double, rated_at timestamp, "
    "ingested_at timestamp, source string"
)
LINE_SCHEMA = "file string, line_no bigint, value string"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LATE_AFTER_DAYS = 30


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, so large de-duplication state spills to disk."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _reader(spark: SparkSession, schema: str, files_per_batch: int | None, pattern: str | None):
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader


def read_events(spark: SparkSession, source: str, files_per_batch: int | None = None,
                pattern: str | None = None) -> DataFrame:
    """Rating events from the Parquet files of folder ``source`` (optionally matching ``pattern``)."""
    return _reader(spark, RATING_SCHEMA, files_per_batch, pattern).parquet(source)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _batches(spark: SparkSession, folder: str) -> list[str]:
    return [
        f"{folder}/{n}"
        for n in sorted(list_children(spark, folder))
        if n.startswith("batch=") and is_committed(spark, f"{folder}/{n}")
    ]


def _read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    paths = _batches(spark, folder)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


# ---- event ingestion ---------------------------------------------------------------


def ingest_events(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None,
                  pattern: str | None = None) -> None:
    """Append every distinct ``rating_id`` once to the event table ``{folder}/events``."""
    use_rocksdb_state(spark)
    events = read_events(spark, source, files_per_batch, pattern).dropDuplicates(["rating_id"])
    writer = events.writeStream.format("parquet").option("path", f"{folder}/events").outputMode("append")
    _run(writer, f"{folder}/checkpoint")


def event_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(RATING_SCHEMA).parquet(f"{folder}/events")


# ---- per item and day counts ----------------------------------------------------------


def _day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def count_item_days(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None,
                    pattern: str | None = None) -> None:
    """Count valid, on-time events per (item, day); too-late events go to a side table."""
    use_rocksdb_state(spark)
    events = read_events(spark, source, files_per_batch, pattern).dropDuplicates(["rating_id"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        late = F.col("ingested_at") > F.col("rated_at") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
        batch = batch.withColumn("_late", late).persist()
        batch.where(F.col("_late")).drop("_late").write.mode("overwrite").parquet(
            f"{folder}/late/batch={batch_id:012d}"
        )
        counted = batch.where(~F.col("_late") & F.col("rating").isNotNull() & is_valid_event())
        partial = counted.groupBy("item_id", _day(F.col("rated_at")).alias("day")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
        )
        partial.write.mode("overwrite").parquet(f"{folder}/partials/batch={batch_id:012d}")
        batch.unpersist()

    _run(events.writeStream.foreachBatch(per_batch), f"{folder}/checkpoint")


def item_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    partials = _read_batches(spark, f"{folder}/partials", "item_id bigint, day date, n bigint, s double")
    return partials.groupBy("item_id", "day").agg(
        F.sum("n").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating")
    )


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    return _read_batches(spark, f"{folder}/late", RATING_SCHEMA)


# ---- upsert into current ratings ---------------------------------------------------------


def upsert_current(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None,
                   pattern: str | None = None, compact_every: int = 50) -> LatestRatingsTable:
    """Merge each micro-batch into the keyed current-ratings table under ``{folder}/table``."""
    table = LatestRatingsTable(spark, f"{folder}/table")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where(~is_valid_event()).write.mode("overwrite").parquet(
            f"{folder}/quarantine/batch={batch_id:012d}"
        )
        table.upsert(batch, f"{batch_id:012d}")
        batch.unpersist()
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            table.compact()

    events = read_events(spark, source, files_per_batch, pattern)
    _run(events.writeStream.foreachBatch(per_batch), f"{folder}/checkpoint")
    return table


# ---- running word counts -----------------------------------------------------------------


def count_words(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None,
                pattern: str | None = None) -> None:
    """Running word counts of text lines arriving as Parquet files.

    The totals are streaming state. After every batch they are written as a whole to a table
    of their own; tables that this run has replaced are deleted, but for the last one, which
    may still be read.
    """
    use_rocksdb_state(spark)
    totals = word_counts(_reader(spark, LINE_SCHEMA, files_per_batch, pattern).parquet(source))
    written = []

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        written.append(f"{folder}/totals/batch={batch_id:012d}")
        batch.write.mode("overwrite").parquet(written[-1])
        if len(written) > 2:
            delete_folder(spark, written.pop(0))

    _run(totals.writeStream.outputMode("complete").foreachBatch(per_batch), f"{folder}/checkpoint")


def running_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The totals after the last batch."""
    tables = _batches(spark, f"{folder}/totals")[-1:]
    schema = "word string, count bigint"
    return spark.read.schema(schema).parquet(*tables) if tables else spark.createDataFrame([], schema)
