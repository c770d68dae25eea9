"""Streaming jobs run to completion over the rating events and prose lines.

Each job streams the table's Parquet files with an available-now trigger, keeps its
checkpoint in a fresh folder under the shared folder, and returns its final table. The
results equal the batch jobs over the same input (see :mod:`orchard.streaming.ratings`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.operators.ratings import CURRENT_COLUMNS
from orchard.plans.recommendations import CURRENT_RATINGS_SQL
from orchard.plans.text import WORD_COUNT_SQL
from orchard.sources.storage import is_folder, run_folder
from orchard.streaming import ratings as S


def _source(spark: SparkSession, tables: str, name: str) -> dict:
    """One table's files as a streaming source: its own folder if it is stored as part files,
    else the tables folder restricted to its single file."""
    path = f"{tables.rstrip('/')}/{name}.parquet"
    if is_folder(spark, path):
        return {"source": path, "pattern": "*.parquet"}
    return {"source": tables.rstrip("/"), "pattern": f"{name}.parquet"}


def ratings_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    folder = run_folder(spark, "ratings_stream_ingest")
    S.ingest_events(spark, folder=folder, **_source(spark, tables, "ratings"))
    return S.event_table(spark, folder)


def ratings_stream_item_day_counts(spark: SparkSession, tables: str) -> DataFrame:
    folder = run_folder(spark, "ratings_stream_item_day_counts")
    S.count_item_days(spark, folder=folder, **_source(spark, tables, "ratings"))
    return S.item_day_counts(spark, folder)


def ratings_stream_upsert(spark: SparkSession, tables: str) -> DataFrame:
    folder = run_folder(spark, "ratings_stream_upsert")
    table = S.upsert_current(spark, folder=folder, **_source(spark, tables, "ratings"))
    return table.read().select(*CURRENT_COLUMNS)


def streaming_word_count(spark: SparkSession, tables: str) -> DataFrame:
    folder = run_folder(spark, "streaming_word_count")
    S.count_words(spark, folder=folder, **_source(spark, tables, "prose_lines"))
    return S.running_word_counts(spark, folder)


# ---- the same results in DuckDB SQL -------------------------------------------------

RATINGS_STREAM_INGEST_SQL = """
SELECT rating_id, user_id, item_id, rating, CAST(rated_at AS TIMESTAMP) AS rated_at,
       CAST(ingested_at AS TIMESTAMP) AS ingested_at, source
FROM (SELECT *, row_number() OVER (PARTITION BY rating_id ORDER BY ingested_at) AS rn FROM ratings)
WHERE rn = 1
"""

RATINGS_STREAM_ITEM_DAY_COUNTS_SQL = """
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rating_id ORDER BY ingested_at) AS rn
                          FROM ratings) WHERE rn = 1)
SELECT item_id, CAST(CAST(rated_at AS TIMESTAMP) AS DATE) AS day, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM e
WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0
  AND NOT (ingested_at > rated_at + INTERVAL 30 DAY)
GROUP BY 1, 2
"""

RATINGS_STREAM_UPSERT_SQL = CURRENT_RATINGS_SQL
STREAMING_WORD_COUNT_SQL = WORD_COUNT_SQL
