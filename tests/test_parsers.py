"""Line formats at the edges of their rules, and tables stored as folders. All input is made up."""

import os

from pyspark.sql import functions as F

from orchard.functions.text import space_tokens
from orchard.functions.vectors import sparse_to_dense
from orchard.plans import streams
from orchard.sources import lines as L


def lines_df(spark, values):
    return spark.createDataFrame([("f", i, v) for i, v in enumerate(values, 1)], "file string, line_no long, value string")


def test_a_carriage_return_at_the_end_is_a_token(spark):
    row = lines_df(spark, ["a b  \r"]).select(space_tokens(F.col("value")).alias("t")).first()
    assert row.t == ["a", "b", "", "\r"]


def test_huge_indices_are_quarantined(spark):
    rows = L.scan(spark, L.parse_svm_lines(lines_df(spark, ["1 3000000000:1", "1 2:5 4:6", "0"])), "svm")
    assert [r.line_no for r in rows.quarantine.collect()] == [1]
    dense = rows.rows.select(sparse_to_dense(5, F.col("indices"), F.col("values")).alias("d")).collect()
    assert sorted(r.d for r in dense) == [[0.0] * 5, [0.0, 5.0, 0.0, 6.0, 0.0]]


def test_large_whole_labels_are_valid(spark):
    counts = " ".join(["1"] * 12)
    rows = L.scan(spark, L.parse_count_lines(lines_df(spark, [f"1e20,{counts}", f"1.5,{counts}"])), "counts")
    assert [r.label for r in rows.rows.collect()] == [1e20]


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("ratings", "prose_lines"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (streams.ratings_stream_ingest, streams.ratings_stream_item_day_counts,
                streams.ratings_stream_upsert, streams.streaming_word_count):
        whole, parts = (sorted(job(spark, str(folder)).collect(), key=str) for folder in (source, tmp_path))
        assert len(whole) > 100 and [r[:2] for r in parts] == [r[:2] for r in whole]
