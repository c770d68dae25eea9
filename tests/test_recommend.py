import math
from datetime import datetime

import pytest

from orchard.operators import ratings as R
from orchard.sources.keyed_table import LatestRatingsTable

# Users 1..6 hold items {1,2}, {1,3}, {3,4}, {2,4}, {1,2,3} and {4}; every pref is 1.
BINARY = [(1, 1), (1, 2), (2, 1), (2, 3), (3, 3), (3, 4), (4, 2), (4, 4), (5, 1), (5, 2), (5, 3), (6, 4)]
# A full 4 x 4 matrix: items 1 and 3 are rated (5,5,1,1), items 2 and 4 (1,1,5,5).
FULL = [(u, i, r) for u in range(1, 5) for i, r in zip(range(1, 5),
        [(5, 1, 5, 1), (5, 1, 5, 1), (1, 5, 1, 5), (1, 5, 1, 5)][u - 1])]


def prefs_df(spark, rows):
    if len(rows[0]) == 2:
        rows = [(u, i, 1.0) for u, i in rows]
    return spark.createDataFrame([(str(u), str(i), float(p)) for u, i, p in rows],
                                 "user_id string, item_id string, pref double")


def as_dict(df):
    return {(r["item_id1"], r["item_id2"]): r["similarity"] for r in df.collect()}


def events_df(spark, rows):
    return spark.createDataFrame(
        [(rid, u, i, r, datetime(2026, 1, d), datetime(2026, 1, d), "web") for rid, u, i, r, d in rows],
        "rating_id long, user_id long, item_id long, rating double, rated_at timestamp, "
        "ingested_at timestamp, source string",
    )


# (rating_id, user, item, rating, day of rating)
EVENTS = [
    (1, 10, 100, 4.0, 1), (2, 10, 100, 2.0, 3), (2, 10, 100, 2.0, 3),  # later rating wins; a copy
    (3, 10, 101, 3.0, 2), (4, 10, 101, None, 5), (5, 10, 101, 5.0, 4),  # cleared by the latest event
    (6, 11, 100, 9.0, 9), (7, 11, 100, 1.5, 2),  # out-of-range event ignored
    (8, 12, 102, 3.0, 6), (9, 12, 102, 4.5, 6),  # same time: larger rating_id wins
]


def test_current_ratings_rule(spark):
    got = {(r["user_id"], r["item_id"]): (r["rating"], r["rating_id"])
           for r in R.current_ratings(events_df(spark, EVENTS)).collect()}
    assert got == {(10, 100): (2.0, 2), (11, 100): (1.5, 7), (12, 102): (4.5, 9)}


def test_upserts_in_any_batches_and_order_give_the_same_table(spark, tmp_path):
    expected = sorted(R.current_ratings(events_df(spark, EVENTS)).collect())
    table = LatestRatingsTable(spark, str(tmp_path / "t"))
    for n, batch in enumerate([EVENTS[5:], EVENTS[:3], EVENTS[3:6]]):
        table.upsert(events_df(spark, batch), n)
    table.upsert(events_df(spark, EVENTS[:3]), 1)  # a replayed batch
    assert sorted(table.read().select(*R.CURRENT_COLUMNS).collect()) == expected
    table.compact()
    table.upsert(events_df(spark, EVENTS[3:5]), 7)  # older events after compaction change nothing
    assert sorted(table.read().select(*R.CURRENT_COLUMNS).collect()) == expected


def test_repeated_merges_into_one_ratings_table(spark, tmp_path):
    from orchard.plans.recommendations import merge_ratings

    expected = sorted(R.current_ratings(events_df(spark, EVENTS)).collect())
    first = sorted(merge_ratings(spark, events_df(spark, EVENTS[:4]), str(tmp_path)).collect())
    assert sorted(merge_ratings(spark, events_df(spark, EVENTS[:4]), str(tmp_path)).collect()) == first != expected
    assert sorted(merge_ratings(spark, events_df(spark, EVENTS[4:]), str(tmp_path)).collect()) == expected


def test_compactions_delete_what_they_replaced(spark, tmp_path):
    expected = sorted(R.current_ratings(events_df(spark, EVENTS)).collect())
    table = LatestRatingsTable(spark, str(tmp_path / "t"))
    for n, event in enumerate(EVENTS):
        table.upsert(events_df(spark, [event]), n)
        before = table.read()
        table.compact()
        assert before.count() == table.read().count()  # readers of the former state go on
    assert sorted(table.read().select(*R.CURRENT_COLUMNS).collect()) == expected
    assert len(list((tmp_path / "t" / "deltas").iterdir())) == 1
    assert len(list((tmp_path / "t" / "snapshots").iterdir())) == 2
