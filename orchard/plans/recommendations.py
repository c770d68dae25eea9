"""Rating-event and item-based recommendation jobs.

Current ratings (the latest valid event of each user and item) feed the item statistics,
the three item similarities and the recommenders. Preference files (``user,item,pref``
lines) feed the co-occurrence recommenders with string ids, and customers' ordered parts
feed the same recommender over the order tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import ratings as R
from orchard.operators import recommend as REC
from orchard.operators import similarity as SIM
from orchard.operators.ordering import with_global_position
from orchard.operators.skew import hot_keys
from orchard.plans.scans import SCAN_PREF_LINES_SQL
from orchard.sources import lines as L
from orchard.sources.keyed_table import LatestRatingsTable
from orchard.sources.storage import materialize, read_table, run_folder

RATING_COLUMNS = ["rating_id", "user_id", "item_id", "rating", "rated_at", "ingested_at", "source"]


def rating_events(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ratings").select(*RATING_COLUMNS)


def current(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the current ratings, computed from the events once and written to a table.

    Jobs read them several times (similarities, scoring, the seen-item filter); the
    written table fixes them and cuts the lineage back to the events.
    """
    return materialize(spark, R.current_ratings(rating_events(spark, tables)), run_folder(spark, "current") + "/rows")


def current_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all rating events into a keyed current-ratings table and return its rows.

    Invalid events are written to a quarantine table; the merge is an upsert into a
    :class:`LatestRatingsTable`, so running it again over the same events changes nothing.
    """
    return merge_ratings(spark, rating_events(spark, tables), run_folder(spark, "current_ratings"))


def merge_ratings(spark: SparkSession, events: DataFrame, folder: str) -> DataFrame:
    """Merge ``events`` into the current-ratings table kept in ``folder`` and return its rows.

    The batch is named by its content: merging the same events again replaces their own
    batch, and other events are added to what earlier runs have merged.
    """
    content = events.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*RATING_COLUMNS)), F.sum(F.hash(*RATING_COLUMNS))).first()
    batch = "-".join(str(x or 0) for x in content)
    events.where(~R.is_valid_event()).write.mode("overwrite").parquet(f"{folder}/quarantine/batch={batch}")
    table = LatestRatingsTable(spark, f"{folder}/table")
    table.upsert(events, batch)
    table.compact()
    return table.read().select(*R.CURRENT_COLUMNS)


def item_rating_stats(spark: SparkSession, tables: str) -> DataFrame:
    return current(spark, tables).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def item_pair_cooccurrence_counts(spark: SparkSession, tables: str) -> DataFrame:
    return SIM.cooccurrence_counts(current(spark, tables))


def item_similarity_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    return SIM.cooccurrence(R.as_prefs(current(spark, tables)))


def item_similarity_cosine(spark: SparkSession, tables: str) -> DataFrame:
    return SIM.cosine(R.as_prefs(current(spark, tables)))


def item_similarity_euclidean(spark: SparkSession, tables: str) -> DataFrame:
    return SIM.euclidean(R.as_prefs(current(spark, tables)))


def cf_cosine_top30_ratings(spark: SparkSession, tables: str) -> DataFrame:
    prefs = R.as_prefs(current(spark, tables))
    return REC.recommend(prefs, SIM.cosine(prefs), 30)


def recommendation_reasons_job(spark: SparkSession, tables: str) -> DataFrame:
    """Why each of a user's 30 recommendations was made: the rated item that counted most."""
    prefs = R.as_prefs(current(spark, tables))
    folder = run_folder(spark, "recommendation_reasons_job")
    sims = materialize(spark, SIM.cosine(prefs), f"{folder}/similarities")
    recommended = materialize(spark, REC.recommend(prefs, sims, 30), f"{folder}/recommendations")
    return REC.main_reasons(recommended, prefs, sims)


def similar_items_top10(spark: SparkSession, tables: str) -> DataFrame:
    sims = SIM.cosine(R.as_prefs(current(spark, tables)))
    ranked = REC.top_n(sims, 10, group="item_id1", item="item_id2", value="similarity", decimals=9)
    return ranked.select(
        F.col("item_id1").alias("item_id"),
        F.col("item_id2").alias("similar_item_id"),
        "similarity",
        "rank",
    )


def recently_active_users(events: DataFrame, days: int = 7) -> DataFrame:
    """Users with a rating event in the last ``days`` days before the newest event.

    These are the users a daily refresh recomputes; any table of ``user_id`` works.
    """
    newest = events.agg(F.max("rated_at").alias("newest"))
    recent = events.join(F.broadcast(newest), F.col("rated_at") >= F.col("newest") - F.expr(f"INTERVAL {days} DAYS"))
    return recent.select("user_id").distinct()


def recommend_for_users(spark: SparkSession, tables: str, users: DataFrame | None = None) -> DataFrame:
    """Co-occurrence top-30 for chosen users (by default the recently active ones).

    Similarities use every user's ratings, so each chosen user's rows equal that user's
    rows of the recommendation over all users.
    """
    events = rating_events(spark, tables)
    prefs = R.as_prefs(current(spark, tables))
    chosen = recently_active_users(events) if users is None else users
    return REC.recommend(prefs, SIM.cooccurrence(prefs), 30, users=chosen)


def latest_rated(rows: DataFrame) -> DataFrame:
    """(user_id, item_id): the item that each user with at least two current ratings rated last."""
    last = F.max(F.struct("rated_at", "rating_id", "item_id")).alias("last")
    return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), last).where("n > 1").select("user_id", "last.item_id")


def recommender_comparison_job(spark: SparkSession, tables: str) -> DataFrame:
    """How often each similarity's 30 recommendations hold the item that a user rated last.

    That rating is left out of the preferences that similarities and scores are computed from.
    """
    rows = current(spark, tables)
    folder = run_folder(spark, "recommender_comparison_job")
    held_out = materialize(spark, latest_rated(rows), f"{folder}/held_out")
    prefs = materialize(
        spark, R.as_prefs(rows.join(held_out, ["user_id", "item_id"], "left_anti")), f"{folder}/preferences"
    )
    n_users = held_out.count()
    report = []
    for measure in SIM.MEASURES:
        found = REC.recommend(prefs, SIM.similarity(prefs, measure), 30)
        n_hits = found.join(held_out, ["user_id", "item_id"], "left_semi").count()
        report.append((measure, n_users, n_hits, n_hits / n_users if n_users else None))
    return spark.createDataFrame(report, "measure string, n_users bigint, n_hits bigint, hit_rate double")


def order_prefs(spark: SparkSession, tables: str) -> DataFrame:
    """Customer-part preferences: ``ceil(avg(quantity) / 10)`` over the customer's lines."""
    lineitem = read_table(spark, tables, "lineitem").select("l_orderkey", "l_partkey", "l_quantity")
    orders = read_table(spark, tables, "orders").select("o_orderkey", "o_custkey")
    lines = lineitem.join(orders, lineitem.l_orderkey == orders.o_orderkey).where(
        F.col("o_custkey").isNotNull() & F.col("l_partkey").isNotNull() & F.col("l_quantity").isNotNull()
    )
    return lines.groupBy(
        F.col("o_custkey").alias("user_id"), F.col("l_partkey").alias("item_id")
    ).agg(F.ceil(F.avg("l_quantity") / 10).cast("double").alias("pref"))


def customer_part_top30(spark: SparkSession, tables: str) -> DataFrame:
    prefs = materialize(spark, order_prefs(spark, tables), run_folder(spark, "customer_part_top30") + "/prefs")
    return REC.recommend(prefs, SIM.cooccurrence(prefs), 30)


def pref_scan(spark: SparkSession, tables: str, job: str) -> DataFrame:
    parsed = L.parse_pref_lines(L.read_lines(spark, tables, "pref_lines"))
    return L.scan(spark, parsed, job).rows.select("user_id", "item_id", "pref")


def cf_cooccurrence_top30_job(spark: SparkSession, tables: str) -> DataFrame:
    """Preference files to each user's 30 best unseen items, written as a table."""
    prefs = pref_scan(spark, tables, "cf_cooccurrence_top30_job")
    recs = REC.recommend(prefs, SIM.cooccurrence(prefs), 30)
    out = run_folder(spark, "cf_cooccurrence_top30_job") + "/recommendations"
    recs.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def recommend_all_unseen_sorted(spark: SparkSession, tables: str) -> DataFrame:
    """Every unseen candidate of every user, numbered in (user, score ascending, item) order."""
    prefs = pref_scan(spark, tables, "recommend_all_unseen_sorted")
    scored = REC.score_unseen(prefs, SIM.cooccurrence(prefs))
    order = [F.col("user_id"), F.round(F.col("score"), REC.SCORE_DECIMALS), F.col("item_id")]
    return with_global_position(spark, scored, order).select("user_id", "item_id", "score", "position")


# ---- the same results in DuckDB SQL -------------------------------------------------

CURRENT_RATINGS_SQL = """
WITH valid AS (
  SELECT * FROM ratings WHERE rating IS NULL OR (rating >= 0.5 AND rating <= 5.0)
), ranked AS (
  SELECT user_id, item_id, rating, CAST(rated_at AS TIMESTAMP) AS rated_at, rating_id,
         row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating_id DESC) AS rn
  FROM valid
)
SELECT user_id, item_id, rating, rated_at, rating_id FROM ranked WHERE rn = 1 AND rating IS NOT NULL
"""

_CUR = f"cur AS ({CURRENT_RATINGS_SQL})"

ITEM_RATING_STATS_SQL = f"""
WITH {_CUR}
SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating, min(rating) AS min_rating,
       max(rating) AS max_rating
FROM cur GROUP BY item_id
"""

ITEM_PAIR_COOCCURRENCE_COUNTS_SQL = f"""
WITH {_CUR}
SELECT a.item_id AS item_id1, b.item_id AS item_id2, count(*) AS n_users
FROM cur a JOIN cur b ON a.user_id = b.user_id AND a.item_id <> b.item_id
GROUP BY 1, 2
"""


def _sims_sql(prefs_cte: str, measure: str) -> str:
    """Similarity edge list ``sims(item_id1, item_id2, similarity)`` over ``prefs``."""
    if measure == "cooccurrence":
        return f"""{prefs_cte},
w AS (SELECT user_id, item_id, count(*) AS n FROM prefs GROUP BY 1, 2),
nrm AS (SELECT item_id, sum(n * n) AS norm FROM w GROUP BY 1),
pairs AS (SELECT a.item_id AS i, b.item_id AS j, sum(a.n * b.n) AS c
          FROM w a JOIN w b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2),
sims AS (SELECT i AS item_id1, j AS item_id2,
                c / sqrt(CAST(n1.norm AS DOUBLE) * CAST(n2.norm AS DOUBLE)) AS similarity
         FROM pairs JOIN nrm n1 ON n1.item_id = i JOIN nrm n2 ON n2.item_id = j)"""
    if measure == "cosine":
        return f"""{prefs_cte},
w AS (SELECT user_id, item_id, sum(pref) AS p FROM prefs GROUP BY 1, 2),
nrm AS (SELECT item_id, sum(p * p) AS norm FROM w GROUP BY 1),
pairs AS (SELECT a.item_id AS i, b.item_id AS j, sum(a.p * b.p) AS c
          FROM w a JOIN w b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2),
sims AS (SELECT i AS item_id1, j AS item_id2, c / sqrt(n1.norm * n2.norm) AS similarity
         FROM pairs JOIN nrm n1 ON n1.item_id = i JOIN nrm n2 ON n2.item_id = j
         WHERE n1.norm * n2.norm > 0)"""
    return f"""{prefs_cte},
w AS (SELECT user_id, item_id, sum(pref) AS p FROM prefs GROUP BY 1, 2),
sims AS (SELECT a.item_id AS item_id1, b.item_id AS item_id2,
                count(*) / (1 + sqrt(sum((a.p - b.p) * (a.p - b.p)))) AS similarity
         FROM w a JOIN w b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2)"""


_RATING_PREFS = f"{_CUR}, prefs AS (SELECT user_id, item_id, rating AS pref FROM cur)"

ITEM_SIMILARITY_COOCCURRENCE_SQL = f"WITH {_sims_sql(_RATING_PREFS, 'cooccurrence')} SELECT * FROM sims"
ITEM_SIMILARITY_COSINE_SQL = f"WITH {_sims_sql(_RATING_PREFS, 'cosine')} SELECT * FROM sims"
ITEM_SIMILARITY_EUCLIDEAN_SQL = f"WITH {_sims_sql(_RATING_PREFS, 'euclidean')} SELECT * FROM sims"


def _top_n_sql(sims_cte: str, n: int, user_filter: str = "") -> str:
    return f"""WITH {sims_cte},
held AS (SELECT user_id, item_id, sum(pref) AS p FROM prefs GROUP BY 1, 2),
scores AS (SELECT h.user_id, s.item_id2 AS item_id, sum(h.p * s.similarity) AS score
           FROM held h JOIN sims s ON h.item_id = s.item_id1 {user_filter} GROUP BY 1, 2),
unseen AS (SELECT * FROM scores sc
           WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.user_id = sc.user_id AND h.item_id = sc.item_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id) AS rank
           FROM unseen)
SELECT user_id, item_id, score, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= {n}"""


CF_COSINE_TOP30_RATINGS_SQL = _top_n_sql(_sims_sql(_RATING_PREFS, "cosine"), 30)

RECOMMENDATION_REASONS_SQL = f"""
WITH {_sims_sql(_RATING_PREFS, 'cosine')}, recs AS ({CF_COSINE_TOP30_RATINGS_SQL}),
terms AS (SELECT r.*, p.item_id AS reason_item_id, p.pref * s.similarity AS term
          FROM recs r JOIN prefs p USING (user_id) JOIN sims s ON s.item_id1 = p.item_id AND s.item_id2 = r.item_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY round(term, 6) DESC, reason_item_id) AS place
           FROM terms)
SELECT user_id, item_id, score, rank, reason_item_id, term / score AS share FROM ranked WHERE place = 1
"""

RECOMMEND_FOR_USERS_SQL = _top_n_sql(
    _sims_sql(_RATING_PREFS, "cooccurrence"),
    30,
    "WHERE h.user_id IN (SELECT user_id FROM ratings"
    " WHERE rated_at >= (SELECT max(rated_at) FROM ratings) - INTERVAL 7 DAY)",
)

_LATEST_RATED = """latest AS (
  SELECT user_id, arg_max(item_id, (rated_at, rating_id)) AS item_id FROM cur GROUP BY 1 HAVING count(*) > 1
)"""
_EARLIER_PREFS = f"""{_CUR}, {_LATEST_RATED}, prefs AS (
  SELECT user_id, item_id, rating AS pref FROM cur ANTI JOIN latest USING (user_id, item_id)
)"""


def _hits_sql(measure: str) -> str:
    return f"""SELECT '{measure}' AS measure, count(*) AS n_hits
FROM ({_top_n_sql(_sims_sql(_EARLIER_PREFS, measure), 30)}) SEMI JOIN latest USING (user_id, item_id)"""


RECOMMENDER_COMPARISON_SQL = f"""
WITH {_CUR}, {_LATEST_RATED}, hits AS ({" UNION ALL ".join(map(_hits_sql, SIM.MEASURES))})
SELECT measure, n_users, n_hits, n_hits / nullif(n_users, 0) AS hit_rate
FROM hits, (SELECT count(*) AS n_users FROM latest)
"""

SIMILAR_ITEMS_TOP10_SQL = f"""
WITH {_sims_sql(_RATING_PREFS, 'cosine')},
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id1 ORDER BY round(similarity, 9) DESC, item_id2) AS rank
           FROM sims)
SELECT item_id1 AS item_id, item_id2 AS similar_item_id, similarity, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 10
"""

_ORDER_PREFS = """prefs AS (
  SELECT o_custkey AS user_id, l_partkey AS item_id, CAST(ceil(avg(l_quantity) / 10) AS DOUBLE) AS pref
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey
  WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND l_quantity IS NOT NULL
  GROUP BY 1, 2
)"""

CUSTOMER_PART_TOP30_SQL = _top_n_sql(_sims_sql(_ORDER_PREFS, "cooccurrence"), 30)

_PREF_LINES_PREFS = f"valid AS ({SCAN_PREF_LINES_SQL}), prefs AS (SELECT user_id, item_id, pref FROM valid)"

CF_COOCCURRENCE_TOP30_JOB_SQL = _top_n_sql(_sims_sql(_PREF_LINES_PREFS, "cooccurrence"), 30)

RECOMMEND_ALL_UNSEEN_SORTED_SQL = f"""WITH {_sims_sql(_PREF_LINES_PREFS, 'cooccurrence')},
held AS (SELECT user_id, item_id, sum(pref) AS p FROM prefs GROUP BY 1, 2),
scores AS (SELECT h.user_id, s.item_id2 AS item_id, sum(h.p * s.similarity) AS score
           FROM held h JOIN sims s ON h.item_id = s.item_id1 GROUP BY 1, 2),
unseen AS (SELECT * FROM scores sc
           WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.user_id = sc.user_id AND h.item_id = sc.item_id))
SELECT user_id, item_id, score,
       row_number() OVER (ORDER BY user_id, round(score, 6), item_id) AS position
FROM unseen
"""


# ---- approximate per-item statistics ----------------------------------------------

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
SKETCH_RSD = 0.01
# Items whose sketch estimate is at most this are recounted exactly.
EXACT_BELOW = 200
# An estimate of over EXACT_BELOW takes more events than this, so other items need no sketch.
SKETCH_FROM = 150
# A sketch takes 13 kB.
SKETCHES_PER_TASK = 5_000


def approx_distinct_raters_per_item(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct raters per item: a HyperLogLog++ sketch, exact for small items.

    A sketch has a fixed size and is blind to repeated events. Events are dealt to tasks by item
    first, so that each task holds the sketches of its own items only and none are shuffled.
    Items with few events or a small estimate are counted exactly from their distinct users.
    """
    events = rating_events(spark, tables).select("item_id", "user_id")
    often = hot_keys(events, ["item_id"], SKETCH_FROM)
    tasks = often.count() // SKETCHES_PER_TASK + spark.sparkContext.defaultParallelism
    raters = events.join(often, "item_id", "left_semi").distinct().repartition(tasks, "item_id")
    sketched = raters.groupBy("item_id").agg(
        F.approx_count_distinct("user_id", SKETCH_RSD).alias("approx_raters")
    ).where(F.col("approx_raters") > EXACT_BELOW)
    exact = events.join(sketched, "item_id", "left_anti").groupBy("item_id").agg(
        F.countDistinct("user_id").alias("approx_raters")
    )
    return sketched.unionByName(exact)


def approx_item_rating_median(spark: SparkSession, tables: str) -> DataFrame:
    """Median current rating per item from a bounded-size quantile summary."""
    return current(spark, tables).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.percentile_approx("rating", 0.5, 10000).alias("approx_median"),
    )
