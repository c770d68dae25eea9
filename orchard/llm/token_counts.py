"""Token counts of document sections, attributed by character offsets.

Each document is encoded once, as a whole, so its sections' counts add up to the document's
own count. A section is a line with its line feed. Token character spans and section spans
are both sorted, so a binary search finds the section of every token.

A token that crosses a section's end counts for the section that holds its first character;
``n_crossing`` says how many of a section's tokens reach into a later one.

A null or empty text has one empty section with no tokens. Every input row gives its own
sections, so repeated rows repeat them; null ids stay null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.byte_bpe import ByteBpe, tokenizer_file
from orchard.sources.storage import read_table

_FIELDS = ["section", "start", "end", "n_tokens", "n_crossing"]


def line_ends(text: str) -> np.ndarray:
    """End (exclusive) of every line of ``text``, line feeds included; the last is its length."""
    lengths = np.fromiter((len(line) + 1 for line in text.split("\n")), np.int64)
    lengths[-1] -= 1
    return np.cumsum(lengths)


def count_by_section(starts: np.ndarray, ends: np.ndarray, section_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that begin in each section, and how many of those end in a later one.

    ``starts`` and ``ends`` are the tokens' character spans in text order. Sections are given
    by their ends; each begins where the one before it ends.
    """
    section = np.searchsorted(section_ends, starts, side="right")
    crossing = section[ends > section_ends[section]] if len(starts) else section
    n = len(section_ends)
    return np.bincount(section, minlength=n), np.bincount(crossing, minlength=n)


def section_token_counts(
    docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, section, start, end, n_tokens, n_crossing): one row per line of every document."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(definition.value)
        for batch in batches:
            rows: list[np.ndarray] = []
            lengths = []
            for value in batch.column(1):
                text = value.as_py() or ""
                ends = line_ends(text)
                tokens, crossing = count_by_section(*bpe.character_spans(text, bpe.encode(text)), ends)
                rows.append(np.stack([np.arange(len(ends)), np.append(0, ends[:-1]), ends, tokens, crossing]))
                lengths.append(len(ends))
            columns = np.concatenate(rows, axis=1) if rows else np.zeros((5, 0), np.int64)
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(lengths)), lengths)))
            yield pa.record_batch([ids, *map(pa.array, columns)], ["id", *_FIELDS])

    key = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {key.schema['id'].dataType.simpleString()}, " + ", ".join(f"`{c}` long" for c in _FIELDS)
    return key.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def document_line_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of every line of every document."""
    return section_token_counts(read_table(spark, tables, "documents"), tokenizer_file())
