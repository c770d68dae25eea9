"""The whole pipeline over the smallest tables."""

import glob
import os
import subprocess
import sys

import corpus_pipeline
from orchard.sources.storage import shared_root

OUTSIDE = """
import os, sys
sys.path.insert(0, {repository!r})
from pyspark.sql import SparkSession
import corpus_pipeline
from orchard.llm import quality_classifier
sys.path.remove({repository!r})
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config(
    "spark.sql.shuffle.partitions", "4").config("spark.sql.warehouse.dir", os.getcwd()).getOrCreate()
assert len(quality_classifier.document_scores(spark, {tables!r}).collect()) > 100
assert len(corpus_pipeline.run(spark, {tables!r}).collect()) > 100
"""


def test_stages_keep_columns_and_pack_what_is_left(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.selectExpr("*", "1 as _row_number", "2 as _score", "3 as `a.b`", "4 as `key`")
    columns, left = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= left
        left = docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert pieces.count() > 0


def test_only_the_result_is_left_on_disk(spark):
    made = lambda: set(glob.glob(f"{shared_root(spark).removeprefix('file:')}/orchard/pipeline*/*/*"))
    before = made()
    result = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert result.count() > 0
    assert [os.path.basename(folder) for folder in made() - before] == [str(len(corpus_pipeline.STAGES) - 1)]


def test_executors_need_no_copy_of_the_package(tmp_path):
    """Workers of a session that runs elsewhere cannot import this repository."""
    repository = os.path.dirname(os.path.abspath(corpus_pipeline.__file__))
    code = OUTSIDE.format(repository=repository, tables=os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    ran = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=environment, capture_output=True, text=True)
    assert ran.returncode == 0, ran.stderr[-3000:]
