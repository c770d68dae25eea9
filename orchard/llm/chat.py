"""Chat formatting with a loss mask that follows the tokens' character offsets.

A conversation is rendered as one text: for every turn a turn marker, the role, a text marker,
the text and an end marker. Markers are single tokens of their own, so no token reaches over
the edge of a text. A marker's spelling inside a role or a text is escaped with a backslash,
which can be undone exactly.

The whole text is encoded once, with offsets. Token spans and turn spans are both sorted, so
a binary search finds each token's turn, and the mask is set for tokens of assistant texts.

Turns are ordered by number, then by role and text where a number repeats. Null roles and
texts count as empty, null turn numbers come first, and rows without a conversation id form
one conversation. A repeated row is a repeated turn.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from orchard.llm.byte_bpe import tokenizer_file
from orchard.sources.storage import materialize

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"

_TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with one more backslash between any ``<`` and ``|``, so no marker is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> str:
    return "".join(f"{TURN}{escape(role)}{TEXT}{escape(text)}{END}" for role, text in turns)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that ``render`` was given."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURNS.finditer(formatted)]


def learned_spans(formatted: str, learned_role: str = LEARNED_ROLE) -> np.ndarray:
    """First character and end (exclusive) of each text to learn, in order."""
    spans = [m.span(2) for m in _TURNS.finditer(formatted) if unescape(m[1]) == learned_role and m[2]]
    return np.array(spans, np.int64).reshape(-1, 2)


def loss_mask(token_spans: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Whether each token overlaps one of the sorted ``spans``."""
    if not len(spans):
        return np.zeros(len(token_spans), bool)
    turn = np.minimum(np.searchsorted(spans[:, 1], token_spans[:, 0], side="right"), len(spans) - 1)
    return (token_spans[:, 1] > spans[turn, 0]) & (token_spans[:, 0] < spans[turn, 1])


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer with the markers as tokens of their own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.add_special_tokens([AddedToken(m, normalized=False, special=True) for m in (TURN, TEXT, END)])
    return tokenizer


def format_conversations(
    conversations: DataFrame, tokenizer_json: str, learned_role: str = LEARNED_ROLE, id_column: str = "conv_id",
    turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """(id, formatted, ids, starts, ends, mask): one row per conversation; the last four are
    arrays with an entry for each token."""
    definition = conversations.sparkSession.sparkContext.broadcast(tokenizer_json)
    turn = F.struct(
        F.col(turn_column).alias("turn"), F.coalesce(role_column, F.lit("")).alias("role"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )
    grouped = conversations.groupBy(F.col(id_column).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    names = ["id", "formatted", "ids", "starts", "ends", "mask"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition.value)
        for batch in batches:
            columns: list[list] = [[] for _ in names[1:]]
            for turns in batch.column(1):
                formatted = render([(t["role"], t["text"]) for t in turns.as_py()])
                encoding = tokenizer.encode(formatted, add_special_tokens=False)
                spans = np.array(encoding.offsets, np.int64).reshape(-1, 2)
                mask = loss_mask(spans, learned_spans(formatted, learned_role))
                for column, value in zip(columns, (formatted, encoding.ids, spans[:, 0], spans[:, 1], mask)):
                    column.append(value)
            types = [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.bool_())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], names)

    id_type = grouped.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, formatted string, ids array<int>, starts array<int>, ends array<int>, mask array<boolean>"
    return grouped.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def masked_text(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """All text under the mask, unescaped: neighbouring masked tokens are read together."""
    starts, ends = starts[mask], ends[mask]
    if not len(starts):
        return ""
    # Tokens that split a character share it, so a new stretch begins only beyond the last end.
    breaks = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    return "".join(
        unescape(formatted[a:b]) for a, b in zip(starts[np.append(0, breaks)], ends[np.append(breaks - 1, -1)])
    )


def read_formatted(formatted: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """(id, n_turns, turns, loss_text, formatted_chars) as the formatted rows say: ``turns``
    holds each turn's role and text, both followed by a line feed."""
    names = ["id", "n_turns", "turns", "loss_text", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, ends, mask in zip(*batch.columns[1:]):
                text = text.as_py()
                turns = parse(text)
                spans = [column.values.to_numpy(zero_copy_only=False) for column in (starts, ends, mask)]
                rows.append((len(turns), "".join(f"{r}\n{t}\n" for r, t in turns), masked_text(text, *spans), len(text)))
            columns = zip(*rows) if rows else [[]] * 4
            types = [pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, map(list, columns), types)], names)

    key = formatted.select(F.col(id_column).alias("id"), "formatted", "starts", "ends", "mask")
    schema = f"id {key.schema['id'].dataType.simpleString()}, n_turns long, turns string, loss_text string, formatted_chars long"
    return key.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def conversation_digests(conversations: DataFrame, folder: str) -> DataFrame:
    """Format ``conversations`` into a table in ``folder``, which must be new, and report each
    as read back from it, with digests of its turns and of the text under the loss mask."""
    formatted = format_conversations(conversations, tokenizer_file())
    return read_formatted(materialize(conversations.sparkSession, formatted, folder)).select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
