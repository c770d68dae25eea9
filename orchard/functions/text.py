"""Tokenising at single spaces with the empty-token rules of Java's ``String.split(" ")``.

``split(" ")`` keeps leading and inner empty tokens and drops trailing ones. An empty line
gives one empty token and a line made only of spaces gives none. Only U+0020 separates:
tabs and carriage returns stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """array<string> of the line's tokens under single-space splitting."""
    stripped = F.regexp_replace(line, r" +\z", "")
    return (
        F.when(line.isNull(), F.lit(None).cast("array<string>"))
        .when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def lines_of(text: Column) -> Column:
    """array<string> of a document's lines, cut at every newline (U+000A)."""
    return F.split(text, "\n", -1)
