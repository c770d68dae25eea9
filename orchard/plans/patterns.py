"""Frequent itemsets of baskets with ``pyspark.ml``'s parallel FP-growth.

An itemset is frequent when at least ``ceil(support * n)`` of the ``n`` transactions hold
all of its items. FP-growth builds conditional trees per item group on the executors, so
no task holds all transactions. Items are sorted in binary string order in the output.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.operators.sequences import frequent_sequences
from orchard.plans.recommendations import current
from orchard.plans.scans import SCAN_BASKET_LINES_SQL
from orchard.sources import lines as L
from orchard.sources.storage import materialize, read_table


def frequent_itemsets(transactions: DataFrame, min_support: float) -> DataFrame:
    """(items array<string> sorted, freq bigint) for ``items`` holding distinct values."""
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(transactions)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def basket_transactions(spark: SparkSession, tables: str, job: str) -> DataFrame:
    scan = L.scan(spark, L.parse_basket_lines(L.read_lines(spark, tables, "basket_lines")), job)
    return scan.rows.select("items")


def fpgrowth_job(spark: SparkSession, tables: str) -> DataFrame:
    return frequent_itemsets(basket_transactions(spark, tables, "fpgrowth_job"), 0.2)


def frequent_itemsets_baskets(spark: SparkSession, tables: str) -> DataFrame:
    return frequent_itemsets(basket_transactions(spark, tables, "frequent_itemsets_baskets"), 0.01)


def association_rules(transactions: DataFrame, min_support: float) -> DataFrame:
    """(antecedent, consequent, freq, confidence, lift): every rule of one item following from
    the other items of a frequent itemset."""
    n = transactions.count()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=0.0).fit(transactions)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * n).cast("bigint").alias("freq"),
        "confidence",
        "lift",
    )


def basket_association_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Which item goes with which others in at least 1% of baskets, and how strongly."""
    return association_rules(basket_transactions(spark, tables, "basket_association_rules"), 0.01)


def rating_sequence_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Items that at least one user in 20 rated one after another, to see what tends to come next."""
    return frequent_sequences(current(spark, tables), ["rated_at", "rating_id"], 20)


def suggest_items(baskets: DataFrame, rules: DataFrame, n: int) -> DataFrame:
    """(file, line_no, item, confidence, rank): up to ``n`` items that rules add to each basket.

    A rule applies to a basket that holds all of its antecedent and lacks its consequent. An
    item's confidence is the highest among the rules for it; ties go to the smaller item.
    Baskets meet rules on the antecedent's rarest item only, so few pairs need a closer look.
    """
    spread = rules.select("*", F.posexplode("antecedent").alias("at", "single"))
    frequency = rules.where(F.size("antecedent") == 1).groupBy(F.col("antecedent")[0].alias("single")).agg(
        F.max(F.col("freq") / F.col("confidence")).alias("baskets")
    )
    rarest = spread.join(frequency, "single", "left").groupBy("antecedent", "consequent", "confidence").agg(
        F.min_by("single", F.struct("baskets", "single")).alias("single")
    )
    met = baskets.select("file", "line_no", "items", F.explode("items").alias("single")).join(rarest, "single")
    applies = (F.size(F.array_except("antecedent", "items")) == 0) & ~F.array_contains("items", F.col("consequent"))
    found = met.where(applies).groupBy("file", "line_no", F.col("consequent").alias("item")).agg(
        F.max("confidence").alias("confidence")
    )
    order = Window.partitionBy("file", "line_no").orderBy(F.col("confidence").desc(), "item")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def basket_addon_items_job(spark: SparkSession, tables: str) -> DataFrame:
    """Up to 30 items to offer with each basket, from rules that hold in at least 1% of baskets."""
    scan = L.scan(spark, L.parse_basket_lines(L.read_lines(spark, tables, "basket_lines")), "basket_addon_items_job")
    rules = materialize(spark, association_rules(scan.rows.select("items"), 0.01), f"{scan.folder}/rules")
    return suggest_items(scan.rows, rules, 30)


def brand_baskets(spark: SparkSession, tables: str) -> DataFrame:
    """One transaction per order: its distinct non-null part brands.

    Order lines are first reduced to distinct (order, brand) pairs, so the per-order set
    is bounded by the number of brands, however many lines an order has.
    """
    lineitem = read_table(spark, tables, "lineitem").select("l_orderkey", "l_partkey")
    part = read_table(spark, tables, "part").select("p_partkey", "p_brand")
    pairs = (
        lineitem.join(part, lineitem.l_partkey == part.p_partkey)
        .where(F.col("p_brand").isNotNull())
        .select("l_orderkey", "p_brand")
        .distinct()
    )
    return pairs.groupBy("l_orderkey").agg(F.collect_set("p_brand").alias("items"))


def brand_basket_itemsets(spark: SparkSession, tables: str) -> DataFrame:
    return frequent_itemsets(brand_baskets(spark, tables).select("items"), 0.01)


# ---- the same results in DuckDB SQL -------------------------------------------------


def _frequent_itemsets_sql(transactions: str, support: float) -> str:
    """Level-wise (Apriori) enumeration: an itemset grows only by a frequent pair."""
    return f"""WITH RECURSIVE tx AS (SELECT row_number() OVER () AS tid, items FROM ({transactions})),
minc AS (SELECT CAST(ceil({support} * count(*)) AS BIGINT) AS m FROM tx),
flat AS (SELECT tid, unnest(items) AS item FROM tx),
singles AS (SELECT item, count(*) AS freq FROM flat GROUP BY item HAVING count(*) >= (SELECT m FROM minc)),
pairs AS (SELECT a.item AS i, b.item AS j FROM flat a JOIN flat b ON a.tid = b.tid AND a.item < b.item
          GROUP BY 1, 2 HAVING count(*) >= (SELECT m FROM minc)),
f(items, freq) AS (
  SELECT [item], freq FROM singles
  UNION ALL
  SELECT c.items, c.freq FROM (
    SELECT list_append(f.items, p.j) AS items,
           (SELECT count(*) FROM tx WHERE list_has_all(tx.items, list_append(f.items, p.j))) AS freq
    FROM f JOIN pairs p ON p.i = f.items[len(f.items)]
  ) c WHERE c.freq >= (SELECT m FROM minc)
)
SELECT items, freq FROM f"""


FPGROWTH_JOB_SQL = _frequent_itemsets_sql(f"SELECT items FROM ({SCAN_BASKET_LINES_SQL})", 0.2)
FREQUENT_ITEMSETS_BASKETS_SQL = _frequent_itemsets_sql(f"SELECT items FROM ({SCAN_BASKET_LINES_SQL})", 0.01)
BASKET_ASSOCIATION_RULES_SQL = f"""
WITH sets AS MATERIALIZED ({FREQUENT_ITEMSETS_BASKETS_SQL}),
total AS (SELECT count(*) AS n FROM ({SCAN_BASKET_LINES_SQL})),
split AS (SELECT items, freq, unnest(items) AS consequent FROM sets WHERE len(items) > 1),
rules AS (SELECT list_filter(items, lambda i: i <> consequent) AS antecedent, consequent, freq FROM split)
SELECT antecedent, consequent, rules.freq, rules.freq / a.freq AS confidence,
       (rules.freq / a.freq) / (c.freq / n) AS lift
FROM rules JOIN sets a ON a.items = antecedent JOIN sets c ON c.items = [consequent], total
"""
BASKET_ADDON_ITEMS_SQL = f"""
WITH rules AS MATERIALIZED ({BASKET_ASSOCIATION_RULES_SQL}),
found AS (SELECT file, line_no, consequent AS item, max(confidence) AS confidence
          FROM ({SCAN_BASKET_LINES_SQL}) b
          JOIN rules ON list_has_all(b.items, antecedent) AND NOT list_contains(b.items, consequent)
          GROUP BY 1, 2, 3)
SELECT *, CAST(row_number() OVER (PARTITION BY file, line_no ORDER BY confidence DESC, item) AS INTEGER) AS rank
FROM found QUALIFY rank <= 30
"""
BRAND_BASKET_ITEMSETS_SQL = _frequent_itemsets_sql(
    """SELECT list_sort(list(DISTINCT p_brand)) AS items
       FROM lineitem JOIN part ON l_partkey = p_partkey
       WHERE p_brand IS NOT NULL GROUP BY l_orderkey""",
    0.01,
)
