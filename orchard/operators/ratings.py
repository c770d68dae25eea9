"""Current ratings: the latest valid rating event of each (user, item).

Rule: events with the same ``rating_id`` are one event; an event whose rating is non-null
and outside [0.5, 5.0] is invalid and ignored; for each (user, item) the valid event with
the latest ``rated_at`` wins, ties to the larger ``rating_id``; a winning null rating means
the rating was cleared, so the pair has no current row.

The winner is a ``max`` over ``struct(rated_at, rating_id, rating)``: an associative,
idempotent merge. Spark computes it with a partial aggregate before the shuffle, and
merging events in any batches, any order and any number of times gives the same table.
Copies of an event need no separate de-duplication pass because they are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0
KEY = ["user_id", "item_id"]
CURRENT_COLUMNS = ["user_id", "item_id", "rating", "rated_at", "rating_id"]


def is_valid_event(rating: Column | None = None) -> Column:
    r = F.col("rating") if rating is None else rating
    return r.isNull() | r.between(MIN_RATING, MAX_RATING)


def latest_events(events: DataFrame) -> DataFrame:
    """One row per (user, item): its winning valid event, null ratings (tombstones) kept."""
    win = F.max(F.struct("rated_at", "rating_id", "rating")).alias("w")
    return (
        events.where(is_valid_event())
        .groupBy(*KEY)
        .agg(win)
        .select(*KEY, "w.rating", "w.rated_at", "w.rating_id")
    )


def current_ratings(events: DataFrame) -> DataFrame:
    """Winning events whose rating is not cleared."""
    return latest_events(events).where(F.col("rating").isNotNull()).select(*CURRENT_COLUMNS)


def as_prefs(current: DataFrame) -> DataFrame:
    """Current ratings as preferences ``user_id, item_id, pref``."""
    return current.select("user_id", "item_id", F.col("rating").alias("pref"))
