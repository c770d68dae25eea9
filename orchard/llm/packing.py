"""Packing of documents into training sequences by concatenating and cutting.

All documents, each closed by an end id, form one stream that is cut every ``length`` ids,
so only the last sequence needs padding. Two passes give every document its place without
moving any text: the first encodes the documents where they lie and counts ids within each
part; the running total over parts then gives each part's place in the stream.

The result has one boundary record per piece: the part of a document that lies in one
sequence. Null texts count as empty and hold the end id only. Repeated rows and null ids are
packed like any other row; an empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.llm.byte_bpe import ByteBpe, tokenizer_file
from orchard.sources.storage import materialize, read_table, run_folder

SEQUENCE_LENGTH = 1024
END_ID = 0


def encode_in_place(docs: DataFrame, tokenizer_json: str, id_column: str, text_column: str) -> DataFrame:
    """(part, first, n_tokens, id, ids): ids with end id, and the ids before them in the part."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    key = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, total = ByteBpe(definition.value), TaskContext.get().partitionId(), 0
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            ids = [bpe.encode(text.as_py()) + end for text in batch.column(1)]
            counts = [len(i) // 4 for i in ids]
            firsts = [total := total + n for n in counts]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(part, len(ids)), pa.array([f - n for f, n in zip(firsts, counts)], pa.int64()),
                 pa.array(counts, pa.int64()), batch.column(0), pa.array(ids, pa.binary())],
                ["part", "first", "n_tokens", "id", "ids"],
            )

    id_type = key.schema["id"].dataType.simpleString()
    return key.mapInArrow(run, f"part long, first long, n_tokens long, id {id_type}, ids binary")


def pack(
    docs: DataFrame, tokenizer_json: str, folder: str, length: int = SEQUENCE_LENGTH,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """(id, start, length, doc_tokens, sequence_id, offset, ids binary) of every piece.

    ``start`` counts the document's ids before the piece and ``offset`` the sequence's. The
    encoded documents are kept in ``folder``, which must not exist yet, so that both passes
    see the same parts.
    """
    encoded = materialize(docs.sparkSession, encode_in_place(docs, tokenizer_json, id_column, text_column), folder)
    # One row per part, so the running total over all parts is small.
    totals = encoded.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    part_starts = totals.select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start")
    )
    placed = encoded.join(F.broadcast(part_starts), "part").select(
        "id", "ids", "n_tokens", (F.col("part_start") + F.col("first")).alias("begin")
    )

    def piece(sequence):
        begin = F.greatest(sequence * length, F.col("begin"))
        size = F.least((sequence + 1) * length, F.col("begin") + F.col("n_tokens")) - begin
        start = begin - F.col("begin")
        return F.struct(
            start.alias("start"), size.alias("length"), sequence.alias("sequence_id"),
            (begin - sequence * length).alias("offset"),
            F.substring("ids", (4 * start + 1).cast("int"), (4 * size).cast("int")).alias("ids"),
        )

    first = F.floor(F.col("begin") / length)
    last = F.floor((F.col("begin") + F.col("n_tokens") - 1) / length)
    return placed.select(
        F.col("id").alias(id_column), F.col("n_tokens").alias("doc_tokens"),
        F.explode(F.transform(F.sequence(first, last), piece)).alias("piece"),
    ).select(id_column, "piece.start", "piece.length", "doc_tokens", "piece.sequence_id", "piece.offset", "piece.ids")


def sequences(pieces: DataFrame, length: int = SEQUENCE_LENGTH, padding_id: int = END_ID) -> DataFrame:
    """(sequence_id, n_ids, ids binary): the sequences themselves, the last one padded."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.reduce(parts, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    padding = padding_id.to_bytes(4, "little") * length
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_ids"), joined.alias("joined")).select(
        "sequence_id", "n_ids", F.substring(F.concat("joined", F.lit(padding)), 1, 4 * length).alias("ids")
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Pack every document into sequences of 1024 ids and report each piece with its CRC-32."""
    pieces = pack(read_table(spark, tables, "documents"), tokenizer_file(), run_folder(spark, "packing") + "/encoded")
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
