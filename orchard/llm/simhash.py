"""Near-duplicate documents by SimHash fingerprints and a table of pivot distances.

A text's fingerprint has 64 bits; each is the majority vote of that bit over the hashes of
the text's word shingles. Documents are linked when their fingerprints differ in at most
``max_bits`` bits.

Exact copies share a fingerprint, so links are sought between distinct fingerprints only:

1. The 64 bits are cut into eight blocks. Two fingerprints that differ in two bits agree in
   at least six blocks, so each fingerprint goes to one bucket for every choice of blocks to
   leave out. A bucket's members differ in the left-out blocks only, which bounds its size.
2. Within a bucket, Hamming distances to reference fingerprints (pivots) are tabulated. By
   the triangle inequality two fingerprints are at least as far apart as any of their pivot
   distances differ, so pairs with a larger difference than ``max_bits`` are discarded.
3. The distances of the remaining pairs are computed.

Texts without words have fingerprint zero and are linked like any other. Null texts count
as empty. Rows with null or repeated ids are fingerprinted like others; a group's id is its
smallest non-null id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.components import connected_components
from orchard.llm.joins import row_key, without_copies
from orchard.sources.storage import materialize, read_table, run_folder

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BLOCKS = 8
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 24, dtype=np.uint64)
# Hashes counted at once, so that very long texts need no more memory than others.
VOTES_AT_ONCE = 1 << 16

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; only A to Z are lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    n = len(words) - size + 1
    votes = np.zeros(64, np.int64)
    for begin in range(0, n, VOTES_AT_ONCE):
        block = np.fromiter(hashes, np.uint64, min(VOTES_AT_ONCE, n - begin))
        places = block.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        votes += (np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE).ravel()
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0])


def fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, fingerprint long) for every row."""
    key = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    schema = f"id {key.schema['id'].dataType.simpleString()}, fingerprint long"
    return key.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def close_pairs(bucket: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of one bucket that differ in at most ``max_bits`` bits.

    ``bucket`` numbers the buckets; within one, rows are sorted by distance to the first pivot.
    Row i is compared with row i + 1, then with row i + 2 and so on, for all i at once, until
    the bucket ends or the first pivot's distances differ too much.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left, right = [], []
    rows, step = np.arange(len(prints)), 1
    while len(rows := rows[rows + step < len(prints)]):
        other = rows + step
        going = (bucket[other] == bucket[rows]) & (table[other, 0] - table[rows, 0] <= max_bits)
        rows, other = rows[going], other[going]
        near = np.abs(table[rows] - table[other]).max(axis=1, initial=0) <= max_bits
        a, b = prints[rows[near]], prints[other[near]]
        linked = np.bitwise_count(a ^ b) <= max_bits
        left.append(a[linked])
        right.append(b[linked])
        step += 1
    return np.concatenate([prints[:0], *left]), np.concatenate([prints[:0], *right])


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): pairs of distinct ``fingerprint`` values at most ``max_bits`` bits apart."""
    width = 64 // BLOCKS
    blocks = [((1 << width) - 1) << (width * i) for i in range(BLOCKS)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    masks = [signed(((1 << 64) - 1) ^ sum(out)) for out in combinations(blocks, max_bits)]
    bucket = F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks)
    ])
    pivot = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(int(PIVOTS[:1].view(np.int64)[0]))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy() for i in range(3)])
            rows = rows if kept is None else np.concatenate([kept, rows], axis=1)
            starts = np.flatnonzero(np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)))
            # The last bucket may go on in the next batch.
            kept, rows = rows[:, starts[-1] :], rows[:, : starts[-1]]
            yield pairs(rows)
        if kept is not None:
            yield pairs(kept)

    def pairs(rows: np.ndarray) -> pa.RecordBatch:
        changes = np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))[: rows.shape[1]]
        a, b = close_pairs(np.cumsum(changes), rows[2].view(np.uint64), max_bits)
        return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    dealt = distinct.select("fingerprint", pivot.alias("pivot"), F.explode(bucket).alias("bucket")).select(
        F.col("bucket.choice").cast("long").alias("choice"), "bucket.bits", "fingerprint", "pivot"
    )
    ordered = dealt.repartition("choice", "bits").sortWithinPartitions("choice", "bits", "pivot")
    return ordered.select("choice", "bits", "fingerprint").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, folder: str, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """(id, fingerprint long, component_id): the smallest id that a document is linked to,
    directly or through others. Intermediate tables go below ``folder``, which must be new."""
    spark = docs.sparkSession
    prints = materialize(spark, fingerprints(docs, shingle_words, id_column, text_column), f"{folder}/fingerprints")
    smallest = prints.groupBy("fingerprint").agg(F.min(id_column).alias("low"))
    found = connected_components(links(smallest.select("fingerprint"), max_bits), f"{folder}/components")
    labelled = smallest.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "low", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = labelled.groupBy("component").agg(F.min("low").alias("component_id"))
    of_print = labelled.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(id_column, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, folder: str, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """``docs`` with one row of every group of linked documents: one with the smallest id."""
    key = row_key(id_column, text_column)
    groups = near_duplicates(
        docs.select(key.alias("key"), F.col(text_column).alias("text")), folder, shingle_words, max_bits, "key", "text"
    )
    verdicts = groups.select("key", (F.col("key") == F.col("component_id")).alias("stays"))
    return without_copies(docs, key, verdicts, f"{folder}/dropped")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables, "documents"), run_folder(spark, "simhash"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
