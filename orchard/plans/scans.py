"""Parse each line table into typed rows, writing the lines that do not parse to quarantine.

Each function takes ``(spark, tables)``, where ``tables`` is the folder holding the input
tables, writes valid rows and quarantined lines to a fresh folder under the shared folder,
and returns the valid rows. The ``*_SQL`` constants state the same results in DuckDB SQL
over the raw line tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.sources import lines as L


def scan_pref_lines(spark: SparkSession, tables: str) -> DataFrame:
    return L.scan(spark, L.parse_pref_lines(L.read_lines(spark, tables, "pref_lines")), "scan_pref_lines").rows


def scan_svm_lines(spark: SparkSession, tables: str) -> DataFrame:
    return L.scan(spark, L.parse_svm_lines(L.read_lines(spark, tables, "svm_lines")), "scan_svm_lines").rows


def scan_dense_lines(spark: SparkSession, tables: str) -> DataFrame:
    return L.scan(spark, L.parse_dense_lines(L.read_lines(spark, tables, "dense_lines")), "scan_dense_lines").rows


def scan_count_lines(spark: SparkSession, tables: str) -> DataFrame:
    return L.scan(spark, L.parse_count_lines(L.read_lines(spark, tables, "count_lines")), "scan_count_lines").rows


def scan_observation_lines(spark: SparkSession, tables: str) -> DataFrame:
    parsed = L.parse_observation_lines(L.read_lines(spark, tables, "observation_lines"))
    return L.scan(spark, parsed, "scan_observation_lines").rows


def scan_point_lines(spark: SparkSession, tables: str) -> DataFrame:
    return L.scan(spark, L.parse_point_lines(L.read_lines(spark, tables, "point_lines")), "scan_point_lines").rows


def scan_basket_lines(spark: SparkSession, tables: str) -> DataFrame:
    rows = L.scan(spark, L.parse_basket_lines(L.read_lines(spark, tables, "basket_lines")), "scan_basket_lines").rows
    return rows.select("file", "line_no", "items", F.size("items").alias("n_items"))


def topic_documents(spark: SparkSession, tables: str) -> L.Scan:
    return L.scan(spark, L.parse_topic_lines(L.read_lines(spark, tables, "topic_lines")), "scan_topic_lines")


def number_documents(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Give valid topic lines consecutive 0-based ids in (file, line_no) order."""
    from orchard.operators.ordering import with_global_position

    numbered = with_global_position(spark, rows, [F.col("file"), F.col("line_no")], "_pos")
    return numbered.select(
        (F.col("_pos") - 1).alias("doc_id"),
        "file",
        "line_no",
        "counts",
        F.aggregate("counts", F.lit(0.0), lambda a, v: a + v).cast("bigint").alias("n_tokens"),
    )


def scan_topic_lines(spark: SparkSession, tables: str) -> DataFrame:
    return number_documents(spark, topic_documents(spark, tables).rows)


# ---- the same results in DuckDB SQL -------------------------------------------------

_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TRIM = r"'^\s+|\s+$', '', 'g'"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, {_TRIM})"


def _num_ok(x: str) -> str:
    return f"(regexp_full_match({x}, '{_NUM}') AND isfinite(TRY_CAST({x} AS DOUBLE)))"


def _tokens(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN {t} = '' THEN []::VARCHAR[] ELSE regexp_split_to_array({t}, '\\s+') END)"


SCAN_PREF_LINES_SQL = f"""
WITH p AS (
  SELECT file, line_no, string_split({_trim('value')}, ',') AS f FROM pref_lines
), q AS (
  SELECT file, line_no, len(f) AS nf, {_trim('f[1]')} AS u, {_trim('f[2]')} AS i, {_trim('f[3]')} AS s FROM p
)
SELECT file, line_no, u AS user_id, i AS item_id, CAST(s AS DOUBLE) AS pref
FROM q WHERE nf = 3 AND u <> '' AND i <> '' AND {_num_ok('s')}
"""

_LABELLED = """
WITH p AS (
  SELECT file, line_no, string_split({trim_v}, ',') AS f FROM {table}
), q AS (
  SELECT file, line_no, len(f) AS nf, {trim_l} AS l, {tok} AS t FROM p
)
SELECT file, line_no, CAST(l AS DOUBLE) AS label, list_transform(t, lambda x: CAST(x AS DOUBLE)) AS features
FROM q
WHERE nf = 2 AND {lab_ok} AND len(t) = {width}
  AND coalesce(list_bool_and(list_transform(t, lambda x: {tok_ok})), true) {extra}
"""

SCAN_DENSE_LINES_SQL = _LABELLED.format(
    trim_v=_trim("value"), table="dense_lines", trim_l=_trim("f[1]"), tok=_tokens("f[2]"),
    lab_ok=_num_ok("l"), width=8, tok_ok=_num_ok("x"), extra="",
)

SCAN_COUNT_LINES_SQL = _LABELLED.format(
    trim_v=_trim("value"), table="count_lines", trim_l=_trim("f[1]"), tok=_tokens("f[2]"),
    lab_ok=f"{_num_ok('l')} AND CAST(l AS DOUBLE) >= 0 AND CAST(l AS DOUBLE) = floor(CAST(l AS DOUBLE))",
    width=12, tok_ok=f"({_num_ok('x')} AND CAST(x AS DOUBLE) >= 0)", extra="",
)

SCAN_OBSERVATION_LINES_SQL = f"""
WITH p AS (
  SELECT file, line_no, string_split({_trim('value')}, ',') AS f FROM observation_lines
), q AS (
  SELECT file, line_no, len(f) AS nf, {_trim('f[1]')} AS l, {_trim('f[2]')} AS x FROM p
)
SELECT file, line_no, CAST(l AS DOUBLE) AS label, CAST(x AS DOUBLE) AS feature, 1.0::DOUBLE AS weight
FROM q WHERE nf = 2 AND {_num_ok('l')} AND {_num_ok('x')}
"""

SCAN_POINT_LINES_SQL = f"""
WITH q AS (SELECT file, line_no, {_tokens('value')} AS t FROM point_lines)
SELECT file, line_no, list_transform(t, lambda x: CAST(x AS DOUBLE)) AS features
FROM q WHERE len(t) = 5 AND coalesce(list_bool_and(list_transform(t, lambda x: {_num_ok('x')})), true)
"""

SCAN_BASKET_LINES_SQL = f"""
WITH q AS (SELECT file, line_no, list_sort(list_distinct({_tokens('value')})) AS items FROM basket_lines)
SELECT file, line_no, items, CAST(len(items) AS INTEGER) AS n_items FROM q WHERE len(items) > 0
"""

SCAN_TOPIC_LINES_SQL = f"""
WITH q AS (SELECT file, line_no, {_tokens('value')} AS t FROM topic_lines),
v AS (
  SELECT file, line_no, list_transform(t, lambda x: CAST(x AS DOUBLE)) AS counts FROM q
  WHERE len(t) = 30 AND coalesce(list_bool_and(list_transform(t, lambda x: {_num_ok('x')}
        AND CAST(x AS DOUBLE) >= 0 AND CAST(x AS DOUBLE) = floor(CAST(x AS DOUBLE)))), true)
)
SELECT row_number() OVER (ORDER BY file, line_no) - 1 AS doc_id, file, line_no, counts,
       CAST(list_sum(counts) AS BIGINT) AS n_tokens
FROM v
"""

SCAN_SVM_LINES_SQL = f"""
WITH q AS (SELECT file, line_no, {_tokens('value')} AS t FROM svm_lines),
e AS (
  SELECT file, line_no, t[1] AS l, list_transform(t[2:], lambda x: string_split(x, ':')) AS pr FROM q WHERE len(t) >= 1
),
c AS (
  SELECT file, line_no, l, pr,
         list_transform(pr, lambda p: CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END) AS idx
  FROM e
)
SELECT file, line_no, CAST(l AS DOUBLE) AS label, 692 AS size,
       list_transform(idx, lambda i: CAST(i - 1 AS INTEGER)) AS indices,
       list_transform(pr, lambda p: CAST(p[2] AS DOUBLE)) AS "values"
FROM c
WHERE {_num_ok('l')} AND CAST(l AS DOUBLE) IN (0, 1)
  AND coalesce(list_bool_and(list_transform(pr, lambda p: len(p) = 2 AND {_num_ok('p[2]')})), true)
  AND coalesce(list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i >= 1 AND i <= 692)), true)
  AND coalesce(list_bool_and(list_transform(range(1, len(idx)), lambda k: idx[k + 1] > idx[k])), true)
"""
