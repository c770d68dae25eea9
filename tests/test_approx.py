import math

from pyspark.sql import functions as F

from conftest import tables
from orchard.plans import recommendations


def test_distinct_raters_within_five_percent_and_exact_when_small(spark):
    got = {r["item_id"]: r["approx_raters"] for r in recommendations.approx_distinct_raters_per_item(spark, tables()).collect()}
    events = spark.read.parquet(f"{tables()}/ratings.parquet")
    exact = {r["item_id"]: r["n"] for r in events.groupBy("item_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for item, n in exact.items():
        if n <= 100:
            assert got[item] == n
        else:
            assert abs(got[item] - n) <= 0.05 * n


def test_tasks_hold_the_sketches_of_their_own_items_only(spark, tmp_path):
    """Items 0 to 9 have 100, 200 ... 1000 raters, each with two events."""
    events = spark.range(20_000).selectExpr("id as rating_id", "id div 2 % 1000 as user_id", "id div 2000 as item_id")
    events = events.where("user_id < 100 * (item_id + 1)").selectExpr(
        "*", "4.0D as rating", "timestamp'2026-01-01' as rated_at", "timestamp'2026-01-01' as ingested_at", "'web' as source"
    )
    events.write.parquet(f"{tmp_path}/ratings.parquet")
    found = recommendations.approx_distinct_raters_per_item(spark, str(tmp_path))
    sketches = events.groupBy("item_id").agg(F.approx_count_distinct("user_id", recommendations.SKETCH_RSD).alias("n"))
    expected = {r["item_id"]: r["n"] if r["n"] > 200 else 100 * (r["item_id"] + 1) for r in sketches.collect()}
    assert {r["item_id"]: r["approx_raters"] for r in found.collect()} == expected
    plan = found._jdf.queryExecution().sparkPlan().toString()
    below = plan[plan.index("partial_approx_count_distinct"):]
    assert "REPARTITION_BY_NUM" in below[below.index("Exchange"):].splitlines()[0]


def test_median_rank_error_is_bounded(spark):
    got = recommendations.approx_item_rating_median(spark, tables()).collect()
    current = recommendations.current(spark, tables())
    ratings = {}
    for r in current.select("item_id", "rating").collect():
        ratings.setdefault(r["item_id"], []).append(r["rating"])
    assert len(got) == len(ratings)
    for r in got:
        values = sorted(ratings[r["item_id"]])
        n = len(values)
        assert r["n_ratings"] == n
        target = math.ceil(n / 2)
        ranks = [k + 1 for k, v in enumerate(values) if v == r["approx_median"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
