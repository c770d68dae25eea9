"""Token ids on disk as compressed byte planes with a chunk index.

The corpus is one stream of ids: documents in ascending id order, each closed by an end id.
Every task writes its range of documents as blocks of a fixed number of ids. A block is
transposed into four byte planes (all lowest bytes, then all second bytes, ...), which
compress far better than mixed bytes, and each plane is compressed with zstandard.

A store is a Parquet folder with one row per block:

- ``part`` and ``chunk``: the block's place; parts are numbered in document order;
- ``n_ids`` and ``plane0`` to ``plane3``: the ids;
- ``docs``: the index, one entry per document that has ids in the block: its number in the
  part, its id, its number of ids, and the first and the count of those in this block.

Spark commits the folder, so a task that runs again after a lost executor leaves nothing
twice. Null texts count as empty and hold the end id only. Rows with equal ids are separate
documents; null ids come first. An empty table gives an empty store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from orchard.llm.byte_bpe import ByteBpe, tokenizer_file
from orchard.sources.storage import read_table, run_folder

BLOCK_IDS = 1 << 18
END_ID = 0
_PLANES = ["plane0", "plane1", "plane2", "plane3"]


def to_planes(ids: bytes, level: int = 1) -> list[bytes]:
    """The four byte planes of little-endian 32-bit ids, each compressed."""
    planes = np.ascontiguousarray(np.frombuffer(ids, np.uint8).reshape(-1, 4).T)
    return [zstandard.compress(plane.tobytes(), level) for plane in planes]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that ``to_planes`` was given."""
    return np.stack([np.frombuffer(zstandard.decompress(p), np.uint8) for p in planes], axis=1).tobytes()


def _blocks(texts: Iterator[tuple[object, str | None]], bpe: ByteBpe, size: int) -> Iterator[tuple[bytes, list]]:
    """Blocks of ``size`` ids (the last may be shorter), each with its index entries."""
    end = END_ID.to_bytes(4, "little")
    waiting, entries = bytearray(), []
    for number, (doc, text) in enumerate(texts):
        ids = bpe.encode(text) + end
        n, first = len(ids) // 4, 0
        while first < n:
            here = min(n - first, size - len(waiting) // 4)
            waiting += ids[4 * first : 4 * (first + here)]
            entries.append({"doc": number, "id": doc, "n_tokens": n, "first": first, "here": here})
            first += here
            if len(waiting) == 4 * size:
                yield bytes(waiting), entries
                waiting, entries = bytearray(), []
    if waiting:
        yield bytes(waiting), entries


def write_store(
    docs: DataFrame, folder: str, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text",
    block_ids: int = BLOCK_IDS,
) -> None:
    """Encode ``docs`` and write them to ``folder`` as one id stream in ascending id order."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    key = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    entry = T.StructType().add("doc", "long").add("id", key.schema["id"].dataType)
    for name in ("n_tokens", "first", "here"):
        entry.add(name, "long")
    schema = T.StructType()
    for name in ("part", "chunk", "n_ids"):
        schema.add(name, "long")
    for name in _PLANES:
        schema.add(name, "binary")
    schema.add("docs", T.ArrayType(entry))
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        rows = ((i.as_py(), text.as_py()) for batch in batches for i, text in zip(*batch.columns))
        for chunk, (ids, entries) in enumerate(_blocks(rows, ByteBpe(definition.value), block_ids)):
            planes = {f"plane{n}": plane for n, plane in enumerate(to_planes(ids))}
            block = {"part": part, "chunk": chunk, "n_ids": len(ids) // 4, **planes, "docs": entries}
            yield pa.RecordBatch.from_pylist([block], arrow_schema)

    key.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, schema).write.parquet(folder)


def read_documents(spark: SparkSession, folder: str, id_column: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids binary) of every document; ``start`` counts the ids before it.

    Blocks are read on their own. Only documents that lie in several blocks, at most two for
    each block, are put together by a shuffle.
    """
    blocks = spark.read.parquet(folder)
    # One row per part, so the running total over all parts is small.
    ids_of_part = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    part_starts = ids_of_part.select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start")
    )
    chunk_starts = blocks.select(
        "part", "chunk",
        (F.sum("n_ids").over(Window.partitionBy("part").orderBy("chunk")) - F.col("n_ids")).alias("chunk_start"),
    )
    id_type = blocks.schema["docs"].dataType.elementType["id"].dataType.simpleString()
    fields = f"part long, chunk long, at long, doc long, id {id_type}, n_tokens long, first long, ids binary"

    def pieces(whole: bool) -> DataFrame:
        """Documents that lie in one block, or the pieces of the others."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    part, chunk, *planes, docs = (column[row] for column in batch.columns)
                    ids = from_planes([p.as_py() for p in planes])
                    index = pa.Table.from_struct_array(docs.values)
                    here = index["here"].to_numpy()
                    ends = np.cumsum(here)
                    chosen = np.flatnonzero((here == index["n_tokens"].to_numpy()) == whole)
                    cut = [ids[4 * (ends[i] - here[i]) : 4 * ends[i]] for i in chosen]
                    entries = index.take(pa.array(chosen)).combine_chunks()
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.repeat(part, len(chosen)), "chunk": pa.repeat(chunk, len(chosen)),
                        "at": pa.array((ends - here)[chosen]), "doc": entries["doc"].combine_chunks(),
                        "id": entries["id"].combine_chunks(), "n_tokens": entries["n_tokens"].combine_chunks(),
                        "first": entries["first"].combine_chunks(), "ids": pa.array(cut, pa.binary()),
                    })

        return blocks.select("part", "chunk", *_PLANES, "docs").mapInArrow(run, fields)

    whole = pieces(True).select("part", "chunk", "at", "id", "n_tokens", "ids")
    in_order = F.array_sort(F.collect_list(F.struct("first", "chunk", "at", "ids")))
    cut = pieces(False).groupBy("part", "doc", "id", "n_tokens").agg(in_order.alias("pieces")).select(
        "part", F.col("pieces")[0]["chunk"].alias("chunk"), F.col("pieces")[0]["at"].alias("at"), "id", "n_tokens",
        F.reduce("pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"])).alias("ids"),
    )
    return whole.unionByName(cut).join(chunk_starts, ["part", "chunk"]).join(F.broadcast(part_starts), "part").select(
        F.col("id").alias(id_column),
        (F.col("part_start") + F.col("chunk_start") + F.col("at")).alias("start"),
        "n_tokens",
        "ids",
    )


def stored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write the ids of every document to a new store and report each as read back from it:
    its place in the id stream, its number of ids and their CRC-32."""
    folder = run_folder(spark, "token_store") + "/ids"
    write_store(read_table(spark, tables, "documents"), folder, tokenizer_file())
    return read_documents(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
