"""Readers for the line formats the learning jobs consume.

Each input table holds raw text lines as ``file string, line_no bigint, value string``. A
reader turns them into typed rows and separates the lines that do not parse. Parsing is
plain column expressions (regular expressions, splits, ``try_cast``), so it runs inside
whole-stage codegen and the parquet scan reads only the three line columns.

Every ``parse_*`` function returns the lines with an ``_ok`` flag and the parsed columns;
:func:`scan` writes valid rows and quarantined lines in one pass and reads both back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.parsing import (
    INTEGER_PATTERN,
    all_not_null,
    is_whole_non_negative,
    parse_decimal,
    parse_decimal_array,
    split_ws,
    strip_ws,
)
from orchard.sources.storage import read_table, run_folder

LINE_COLUMNS = ["file", "line_no", "value"]


@dataclass
class Scan:
    """Typed rows of the valid lines and the quarantined lines of one input."""

    rows: DataFrame
    quarantine: DataFrame
    folder: str


def read_lines(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name).select(*LINE_COLUMNS)


def _finish(lines: DataFrame, ok: Column, columns: dict[str, Column]) -> DataFrame:
    return lines.select(
        *LINE_COLUMNS,
        F.coalesce(ok, F.lit(False)).alias("_ok"),
        *[c.alias(n) for n, c in columns.items()],
    )


def parse_pref_lines(lines: DataFrame) -> DataFrame:
    """``user,item,pref`` with string ids and a finite decimal preference."""
    fields = F.split(strip_ws(F.col("value")), ",", -1)
    user = strip_ws(F.try_element_at(fields, F.lit(1)))
    item = strip_ws(F.try_element_at(fields, F.lit(2)))
    pref = parse_decimal(strip_ws(F.try_element_at(fields, F.lit(3))))
    ok = (F.size(fields) == 3) & (user != "") & (item != "") & pref.isNotNull()
    return _finish(
        lines,
        ok,
        {"user_id": user, "item_id": item, "pref": pref},
    )


def _labelled(value: Column, n_features: int | None):
    trimmed = strip_ws(value)
    halves = F.split(trimmed, ",", -1)
    label = parse_decimal(strip_ws(F.try_element_at(halves, F.lit(1))))
    tokens = split_ws(strip_ws(F.try_element_at(halves, F.lit(2))))
    features = parse_decimal_array(tokens)
    ok = (F.size(halves) == 2) & label.isNotNull() & all_not_null(features)
    if n_features is not None:
        ok = ok & (F.size(features) == n_features)
    return label, features, ok


def parse_dense_lines(lines: DataFrame, n_features: int = 8) -> DataFrame:
    """``label,f1 f2 ... fd`` with exactly ``n_features`` finite numbers."""
    label, features, ok = _labelled(F.col("value"), n_features)
    return _finish(lines, ok, {"label": label, "features": features})


def parse_count_lines(lines: DataFrame, n_features: int = 12) -> DataFrame:
    """``label,c1 ... cd``: a whole non-negative label and non-negative counts."""
    label, features, ok = _labelled(F.col("value"), n_features)
    ok = ok & is_whole_non_negative(label) & F.forall(features, lambda v: v >= 0)
    return _finish(lines, ok, {"label": label, "features": features})


def parse_observation_lines(lines: DataFrame) -> DataFrame:
    """``label,feature`` observations, each with weight 1."""
    fields = F.split(strip_ws(F.col("value")), ",", -1)
    label = parse_decimal(strip_ws(F.try_element_at(fields, F.lit(1))))
    feature = parse_decimal(strip_ws(F.try_element_at(fields, F.lit(2))))
    ok = (F.size(fields) == 2) & label.isNotNull() & feature.isNotNull()
    return _finish(
        lines, ok, {"label": label, "feature": feature, "weight": F.lit(1.0)}
    )


def parse_point_lines(lines: DataFrame, dimension: int = 5) -> DataFrame:
    """Points of ``dimension`` finite numbers separated by white space."""
    features = parse_decimal_array(split_ws(strip_ws(F.col("value"))))
    ok = (F.size(features) == dimension) & all_not_null(features)
    return _finish(lines, ok, {"features": features})


def parse_svm_lines(lines: DataFrame, num_features: int = 692) -> DataFrame:
    """LibSVM ``label idx:val ...`` with a 0/1 label and strictly increasing 1-based indices."""
    tokens = split_ws(strip_ws(F.col("value")))
    label = parse_decimal(F.try_element_at(tokens, F.lit(1)))
    entries = F.slice(tokens, 2, 1 << 30)
    pairs = F.transform(entries, lambda t: F.split(t, ":", -1))
    raw_idx = F.transform(pairs, lambda p: F.try_element_at(p, F.lit(1)))
    idx = F.transform(
        raw_idx, lambda s: F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))
    )
    vals = F.transform(pairs, lambda p: parse_decimal(F.try_element_at(p, F.lit(2))))
    shapes_ok = F.forall(pairs, lambda p: F.size(p) == 2)
    in_range = F.forall(idx, lambda i: i.isNotNull() & (i >= 1) & (i <= num_features))
    increasing = F.forall(
        F.zip_with(F.slice(idx, 2, 1 << 30), idx, lambda later, earlier: later > earlier),
        lambda b: b.isNull() | b,
    )
    ok = (
        (F.size(tokens) >= 1)
        & label.isin(0.0, 1.0)
        & shapes_ok
        & in_range
        & increasing
        & all_not_null(vals)
    )
    return _finish(
        lines,
        ok,
        {
            "label": label,
            "size": F.lit(num_features),
            "indices": F.transform(idx, lambda i: i.try_cast("int") - 1),
            "values": vals,
        },
    )


def parse_topic_lines(lines: DataFrame, vocab_size: int = 30) -> DataFrame:
    """One document per line: ``vocab_size`` non-negative whole term counts."""
    counts = parse_decimal_array(split_ws(strip_ws(F.col("value"))))
    ok = (F.size(counts) == vocab_size) & F.forall(counts, is_whole_non_negative)
    return _finish(lines, ok, {"counts": counts})


def parse_basket_lines(lines: DataFrame) -> DataFrame:
    """One basket per non-blank line: the sorted set of its distinct items."""
    items = F.array_sort(F.array_distinct(split_ws(strip_ws(F.col("value")))))
    return _finish(lines, F.size(items) > 0, {"items": items})


def scan(spark: SparkSession, parsed: DataFrame, job: str) -> Scan:
    """Write valid rows and quarantined lines of ``parsed`` in one pass; read both back.

    The two parts land in one folder partitioned by status, so the parse runs once and
    each consumer scans only its part.
    """
    folder = run_folder(spark, job)
    status = F.when(F.col("_ok"), F.lit("valid")).otherwise(F.lit("quarantine"))
    (
        parsed.withColumn("status", status)
        .write.mode("overwrite")
        .partitionBy("status")
        .parquet(f"{folder}/lines")
    )
    schema = parsed.withColumn("status", status).schema
    stored = spark.read.schema(schema).parquet(f"{folder}/lines")
    value_cols = [c for c in parsed.columns if c not in ("_ok", "value")]
    rows = stored.where(F.col("status") == "valid").select(*value_cols)
    quarantine = stored.where(F.col("status") == "quarantine").select(*LINE_COLUMNS)
    return Scan(rows=rows, quarantine=quarantine, folder=folder)
