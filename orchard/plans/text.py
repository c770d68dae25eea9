"""Word counting jobs over text lines and documents.

Lines are split at single spaces with the empty-token rules of Java's ``split(" ")`` (see
:mod:`orchard.functions.text`). Counting is a grouped count with partial aggregation, so
a very frequent word is pre-counted in every task before its single row is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import text as T
from orchard.sources.lines import read_lines
from orchard.sources.storage import read_table


def tokenize_lines(spark: SparkSession, tables: str) -> DataFrame:
    """One row per token of every prose line: file, line_no, pos, token."""
    return T.tokens(read_lines(spark, tables, "prose_lines"), ["file", "line_no"])


def word_count_job(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every distinct token over all prose lines, the empty token included."""
    return T.word_counts(read_lines(spark, tables, "prose_lines"))


def word_count_top100(spark: SparkSession, tables: str) -> DataFrame:
    """The 100 most frequent non-empty words with their rank."""
    return T.top_words(word_count_job(spark, tables), 100).select(
        "word", "count", F.col("rank").cast("int").alias("rank")
    )


def document_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts over all documents, each cut into lines at newlines first."""
    return T.document_word_counts(read_table(spark, tables, "documents").select("text"))


_TOKENS = """CASE WHEN {v} = '' THEN ['']
     WHEN regexp_full_match({v}, ' +') THEN []::VARCHAR[]
     ELSE string_split(regexp_replace({v}, ' +$', ''), ' ') END"""

TOKENIZE_LINES_SQL = f"""
WITH t AS (SELECT file, line_no, {_TOKENS.format(v='value')} AS toks FROM prose_lines),
p AS (SELECT file, line_no, toks, unnest(range(len(toks))) AS p FROM t)
SELECT file, line_no, CAST(p AS INTEGER) AS pos, toks[p + 1] AS token FROM p
"""

WORD_COUNT_SQL = f"""
WITH t AS (SELECT unnest({_TOKENS.format(v='value')}) AS word FROM prose_lines)
SELECT word, count(*) AS count FROM t GROUP BY word
"""

WORD_COUNT_TOP100_SQL = f"""
WITH c AS ({WORD_COUNT_SQL}),
top AS (SELECT word, count FROM c WHERE word <> '' ORDER BY count DESC, word LIMIT 100)
SELECT word, count, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank FROM top
"""

DOCUMENT_WORD_COUNT_SQL = f"""
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
t AS (SELECT unnest({_TOKENS.format(v='line')}) AS word FROM l)
SELECT word, count(*) AS count FROM t GROUP BY word
"""
