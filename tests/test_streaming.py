import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import tables
from orchard.operators.ratings import CURRENT_COLUMNS, current_ratings
from orchard.operators.text import word_counts
from orchard.streaming import ratings as S


def split_into_files(name, folder, parts, extra=None):
    """Write the table's rows, in stored order, as ``parts`` files; add ``extra`` rows last."""
    table = pq.read_table(os.path.join(tables(), f"{name}.parquet"))
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for k in range(parts):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        paths.append((path, table.slice(k * step, step)))
    if extra is not None:
        paths.append((os.path.join(folder, f"part-{parts:03d}.parquet"), extra))
    return table, paths


def write(paths):
    for path, t in paths:
        pq.write_table(t, path)


@pytest.fixture
def rating_files(tmp_path):
    table = pq.read_table(os.path.join(tables(), "ratings.parquet"))
    # Redeliver the first 50 events once more, after everything else.
    _, paths = split_into_files("ratings", str(tmp_path / "src"), 4, extra=table.slice(0, 50))
    return str(tmp_path / "src"), paths


def test_ingest_survives_a_restart_and_drops_redelivered_events(spark, tmp_path, rating_files):
    src, paths = rating_files
    out = str(tmp_path / "ingest")
    write(paths[:2])
    S.ingest_events(spark, src, out, files_per_batch=1)
    first = S.event_table(spark, out).count()
    write(paths[2:])
    S.ingest_events(spark, src, out, files_per_batch=1)
    events = S.event_table(spark, out)
    all_events = spark.read.parquet(src)
    assert 0 < first < events.count()
    assert events.count() == all_events.select("rating_id").distinct().count()
    assert events.groupBy("rating_id").count().where("count > 1").count() == 0


def test_item_day_counts_equal_the_batch_rule(spark, tmp_path, rating_files):
    src, paths = rating_files
    out = str(tmp_path / "days")
    write(paths[:3])
    S.count_item_days(spark, src, out, files_per_batch=2)
    write(paths[3:])
    S.count_item_days(spark, src, out, files_per_batch=2)
    got = sorted(S.item_day_counts(spark, out).collect())
    events = spark.read.parquet(src).dropDuplicates(["rating_id"])
    late = F.col("ingested_at") > F.col("rated_at") + F.expr("INTERVAL 30 DAYS")
    ok = events.where(~late & F.col("rating").between(0.5, 5.0))
    expected = sorted(ok.groupBy("item_id", F.to_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")).collect())
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert all(abs(a[3] - b[3]) < 1e-9 for a, b in zip(got, expected))
    assert S.late_events(spark, out).count() == events.where(late).count()


def test_streaming_upsert_equals_current_ratings(spark, tmp_path, rating_files):
    src, paths = rating_files
    out = str(tmp_path / "upsert")
    write(paths[:1])
    S.upsert_current(spark, src, out, files_per_batch=1, compact_every=2)
    write(paths[1:])
    table = S.upsert_current(spark, src, out, files_per_batch=1, compact_every=2)
    expected = sorted(current_ratings(spark.read.parquet(src)).collect())
    assert sorted(table.read().select(*CURRENT_COLUMNS).collect()) == expected


def test_running_word_counts_survive_a_restart(spark, tmp_path):
    _, paths = split_into_files("prose_lines", str(tmp_path / "lines"), 5)
    out = str(tmp_path / "words")
    write(paths[:2])
    S.count_words(spark, str(tmp_path / "lines"), out, files_per_batch=1)
    write(paths[2:])
    S.count_words(spark, str(tmp_path / "lines"), out, files_per_batch=1)
    expected = sorted(word_counts(spark.read.parquet(str(tmp_path / "lines"))).collect())
    assert sorted(S.running_word_counts(spark, out).collect()) == expected
