"""A keyed table of latest rating events, updated by upserts and read by merging.

Layout under one folder:

- ``deltas/batch=<id>``: the winning events of one upsert, one row per key, written with
  overwrite so that replaying a batch id replaces it rather than adding to it;
- ``snapshots/v=<n>``: a compacted table of winners plus the list of the stored batches it covers.

A read merges the newest snapshot with the deltas it does not cover, using the same
latest-event rule. The rule is idempotent and order-free, so a delta read twice, a batch
replayed after a failure or a compaction interrupted half-way never changes the result.
Each upsert costs a write of the batch's winners only, not a rewrite of the table.
A compaction deletes what the one before it replaced, as far as the same table object wrote it;
readers of the table's last two states are therefore never disturbed.
Cleared ratings are kept as tombstones (null rating) so that an older late event cannot
bring a cleared pair back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators.ratings import CURRENT_COLUMNS, latest_events
from orchard.sources.storage import delete_folder

WINNER_SCHEMA = "user_id bigint, item_id bigint, rating double, rated_at timestamp, rating_id bigint"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def is_committed(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


class LatestRatingsTable:
    """Current ratings kept as merge-on-read winners under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        # Folders that this object wrote: those in use, and those that a snapshot has replaced.
        self._written: set[str] = set()
        self._replaced: set[str] = set()

    def _batches(self) -> list[str]:
        names = [n for n in list_children(self.spark, f"{self.path}/deltas") if n.startswith("batch=")]
        return sorted(
            n.split("=", 1)[1] for n in names if is_committed(self.spark, f"{self.path}/deltas/{n}")
        )

    def _snapshot(self) -> tuple[int | None, set[str]]:
        versions = sorted(
            int(n.split("=", 1)[1])
            for n in list_children(self.spark, f"{self.path}/snapshots")
            if n.startswith("v=") and is_committed(self.spark, f"{self.path}/snapshots/{n}/rows")
            and is_committed(self.spark, f"{self.path}/snapshots/{n}/covers")
        )
        if not versions:
            return None, set()
        v = versions[-1]
        covers = self.spark.read.parquet(f"{self.path}/snapshots/v={v}/covers").collect()
        return v, {r["batch"] for r in covers}

    def upsert(self, events: DataFrame, batch_id: str | int) -> None:
        """Merge a batch of rating events; replaying the same ``batch_id`` is harmless."""
        winners = latest_events(events).select(*CURRENT_COLUMNS)
        folder = f"{self.path}/deltas/batch={batch_id}"
        winners.write.mode("overwrite").parquet(folder)
        self._written.add(folder)
        self._replaced.discard(folder)

    def winners(self) -> DataFrame:
        """Winning event per key, tombstones included."""
        version, covered = self._snapshot()
        parts = [
            self.spark.read.schema(WINNER_SCHEMA).parquet(f"{self.path}/deltas/batch={b}")
            for b in self._batches()
            if b not in covered
        ]
        if version is not None:
            parts.append(
                self.spark.read.schema(WINNER_SCHEMA).parquet(f"{self.path}/snapshots/v={version}/rows")
            )
        if not parts:
            return self.spark.createDataFrame([], WINNER_SCHEMA)
        merged = parts[0]
        for p in parts[1:]:
            merged = merged.unionByName(p)
        if len(parts) == 1:
            return merged
        return latest_events(merged).select(*CURRENT_COLUMNS)

    def read(self) -> DataFrame:
        """The current ratings: winners whose rating is not cleared."""
        return self.winners().where(F.col("rating").isNotNull())

    def compact(self) -> None:
        """Write the merged winners as a new snapshot covering every committed batch."""
        version, _ = self._snapshot()
        nxt = 0 if version is None else version + 1
        batches = self._batches()
        target = f"{self.path}/snapshots/v={nxt}"
        self.winners().write.mode("overwrite").parquet(f"{target}/rows")
        self.spark.createDataFrame([(b,) for b in batches], "batch string").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{target}/covers")
        for folder in self._replaced:
            delete_folder(self.spark, folder)
        self._replaced, self._written = self._written, {target}
