"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

A document is the set of its word shingles; documents are linked when the sets' Jaccard
similarity is at least ``min_percent`` in a hundred. Documents with equal sets are one case
from the start, so that copies cost nothing further.

1. Every set gets a signature of minimum hashes, cut into bands. Sets that agree in a whole
   band are candidates. At a similarity of 0.8, one pair in 200,000 agrees in no band.
2. Candidates are compared hash by hash in batches. After each batch, pairs are dropped whose
   similarity reaches the threshold with a posterior probability below ``MISS_PROBABILITY``,
   given the hashes that agreed so far and a uniform prior.
3. Survivors are verified on their whole sets. Only verified pairs are links.

Groups matter here, not pairs, so nothing is verified within a group that is already
connected. First, the most similar candidates of every set are verified, which connects nearly
all that belongs together. Sets with more candidates than that then meet again where a band
holds different groups. There, every candidate pair between two groups is verified until the
groups are joined, so no link is lost by taking the best first.

Documents without words have an empty set and are linked with nothing. Null texts count as
empty. Rows with null or repeated ids are compared like others; a group's id is its smallest
non-null id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.llm.components import connected_components
from orchard.llm.joins import broadcast_if_small
from orchard.sources.storage import materialize, read_table, run_folder

SHINGLE_WORDS = 4
MIN_PERCENT = 80
BANDS = 40
BAND_HASHES = 6
# Hashes to compare candidates by, one byte of each, and how many are compared at a time.
SIGNATURE = BANDS * BAND_HASHES
BATCH = 30
MISS_PROBABILITY = 1e-3
# Most similar candidates of every set that are verified first.
BEST = 4
# Members of a band, and hashes in their sets, that are compared with as many others at once.
CHUNK = 1024
CHUNK_HASHES = 1 << 20
# Hashes worked on at once, so that very long texts need no more memory than others.
HASHES_AT_ONCE = 1024
DOCUMENTS_AT_ONCE = 500

_random = np.random.default_rng(13)
# Odd factors, each of which puts all hashes into another order.
_FACTORS = _random.integers(0, 1 << 32, (BANDS * BAND_HASHES, 1), dtype=np.uint32) | np.uint32(1)
_BAND_FACTORS = _random.integers(0, 1 << 63, (BANDS, BAND_HASHES), dtype=np.uint64) | np.uint64(1)


def shingle_hashes(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; only A to Z are lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64, len(words) - size + 1))


def minimum_hashes(hashes: np.ndarray) -> np.ndarray:
    """The smallest of a set's hashes in each of the orders."""
    short, low = (hashes >> np.uint64(32)).astype(np.uint32), None
    for begin in range(0, len(short), HASHES_AT_ONCE):
        part = (short[begin : begin + HASHES_AT_ONCE] * _FACTORS).min(axis=1)
        low = part if low is None else np.minimum(low, part)
    return low


def shingle_sets(docs: DataFrame, shingle_words: int, id_column: str, text_column: str) -> DataFrame:
    """(id, n_shingles, set_hash, bands, signature, hashes) of every row; the last three are
    null for empty sets."""
    key = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def describe(text: str | None) -> tuple:
        hashes = shingle_hashes(text, shingle_words)
        if not len(hashes):
            return 0, 0, None, None, None
        low = minimum_hashes(hashes)
        # Sums of products with different factors for each band, so a band's number is part of its key.
        bands = (low.astype(np.uint64).reshape(BANDS, BAND_HASHES) * _BAND_FACTORS).sum(axis=1)
        digest = xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)
        signature = (low >> np.uint32(24)).astype(np.uint8)
        return len(hashes), digest, bands.view(np.int64), signature.tobytes(), hashes.tobytes()

    types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
    names = ["n_shingles", "set_hash", "bands", "signature", "hashes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(begin, DOCUMENTS_AT_ONCE)
                columns = zip(*(describe(text.as_py()) for text in part.column(1)))
                yield pa.record_batch([part.column(0), *map(pa.array, columns, types)], ["id", *names])

    id_type = key.schema["id"].dataType.simpleString()
    return key.mapInArrow(
        run, f"id {id_type}, n_shingles long, set_hash long, bands array<long>, signature binary, hashes binary"
    )


def least_matches(min_percent: int, miss_probability: float = MISS_PROBABILITY) -> list[int]:
    """After each batch, the least number of equal hashes with which a pair goes on.

    With a uniform prior, the posterior probability that the similarity is at least t after m
    of n hashes agreed is that of at most m successes in n + 1 trials of probability t.
    """
    t, least = min_percent / 100, []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        total, m = (1 - t) ** (n + 1), 0
        while total < miss_probability:
            m += 1
            total += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        least.append(m)
    return least


def similar_pairs(
    group: np.ndarray, side: np.ndarray, component: np.ndarray, size: np.ndarray, signature: np.ndarray, min_percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (i, j, equal hashes) of pairs that the sequential test leaves.

    Rows are sorted by group and size. Pairs lie in one group but in different components, and
    on different sides if the group has two. Row i is compared with row i + 1, then with
    row i + 2 and so on, for all i at once, until the group ends or the other set is too large.
    """
    least = least_matches(min_percent)
    two_sided = np.zeros(len(group), bool)
    if len(group):
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        two_sided = np.repeat(np.maximum.reduceat(side, starts) > 0, np.diff(np.append(starts, len(group))))
    found = [np.zeros((3, 0), np.int64)]
    rows, step = np.arange(len(group)), 1
    while len(rows := rows[rows + step < len(group)]):
        other = rows + step
        going = (group[other] == group[rows]) & (min_percent * size[other] <= 100 * size[rows])
        rows = rows[going]
        a = rows[(component[rows] != component[rows + step]) & (~two_sided[rows] | (side[rows] != side[rows + step]))]
        matches = np.zeros(len(a), np.int64)
        for batch, needed in enumerate(least):
            part = slice(batch * BATCH, (batch + 1) * BATCH)
            matches += (signature[a, part] == signature[a + step, part]).sum(axis=1)
            a, matches = a[matches >= needed], matches[matches >= needed]
        found.append(np.stack([a, a + step, matches]))
        step += 1
    return tuple(np.concatenate(found, axis=1))


def best_rows(a: np.ndarray, matches: np.ndarray, n: int) -> np.ndarray:
    """Which pairs are among the ``n`` with most matches for their first row."""
    order = np.lexsort((-matches, a))
    rank = np.arange(len(order)) - np.searchsorted(a[order], a[order])
    return order[rank < n]


def similar(a: np.ndarray, others: list[np.ndarray], min_percent: int) -> np.ndarray:
    """Which of the ``others`` are similar enough to ``a``; all are sorted distinct hashes."""
    sizes = np.array([len(b) for b in others])
    joined = np.concatenate(others)
    equal = a[np.minimum(np.searchsorted(a, joined), len(a) - 1)] == joined
    common = np.add.reduceat(equal, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * common >= min_percent * (len(a) + sizes - common)


def joining_pairs(
    a: np.ndarray, b: np.ndarray, component: np.ndarray, hashes: list[bytes], min_percent: int
) -> list[tuple[int, int]]:
    """Pairs of components joined by a verified pair of rows (a, b), until no pair joins more."""
    joined, found = {}, []

    def root(label: int) -> int:
        while label in joined:
            label = joined[label]
        return label

    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    for begin, end in zip(starts := np.flatnonzero(np.append(True, a[1:] != a[:-1])[: len(a)]), np.append(starts[1:], len(a))):
        own = root(component[a[begin]])
        others = [j for j in b[begin:end] if root(component[j]) != own]
        if others:
            sets = [np.frombuffer(hashes[j], np.uint64) for j in others]
            for j in np.array(others)[similar(np.frombuffer(hashes[a[begin]], np.uint64), sets, min_percent)]:
                if (other := root(component[j])) != (own := root(own)):
                    joined[other] = own
                    found.append((component[a[begin]], component[j]))
    return found


def whole_sets(rows: DataFrame, distinct: DataFrame, used: DataFrame) -> DataFrame:
    """(set_hash, hashes) for the ``used`` values of ``set_hash``.

    ``distinct`` names one ``row`` of ``rows`` for each set. Hashes are the bulk of the data, so
    rows are picked before any are shuffled.
    """
    chosen = distinct.join(broadcast_if_small(used.distinct()), "set_hash", "left_semi").select("row")
    return rows.join(broadcast_if_small(chosen), "row", "left_semi").select("set_hash", "hashes")


def dealt(sets: DataFrame, open_bands: DataFrame) -> DataFrame:
    """The members of ``open_bands`` in groups to compare, with ``group`` and ``side``.

    A band with many members is cut into chunks. Each chunk is a group, as is each pair of
    chunks, whose members have different sides.
    """
    members = sets.select("set_hash", F.explode("bands").alias("band")).join(broadcast_if_small(open_bands), "band")
    chunk = F.pmod(F.xxhash64("set_hash"), "chunks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    groups = members.select("band", "set_hash", chunk.alias("chunk"), other.alias("other")).select(
        F.xxhash64("band", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("group"),
        (F.col("chunk") > F.col("other")).cast("long").alias("side"), "band", "set_hash",
    )
    return groups.join(sets.select("set_hash", "component", "n_shingles", "signature", "bands"), "set_hash")


def by_group(members: DataFrame, *columns: str) -> DataFrame:
    """Members with each group in one partition, sorted by size."""
    rows = members.select("group", "side", "component", "n_shingles", "set_hash", "signature", *columns)
    return rows.repartition("group").sortWithinPartitions("group", "n_shingles", "set_hash")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``group``."""
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if kept is None else [*kept.to_batches(), batch])
        groups = table["group"].to_numpy()
        # The last group may go on in the next batch.
        end = int(np.searchsorted(groups == groups[-1], True))
        if end:
            yield table.slice(0, end)
        kept = table.slice(end)
    if kept is not None:
        yield kept


def _candidate_rows(table: pa.Table, min_percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, SIGNATURE)
    return similar_pairs(*(table[c].to_numpy() for c in range(4)), signature, min_percent)


def open_bands(sets: DataFrame, folder: str, condition: str) -> DataFrame:
    """(band, chunks) of the bands with different components that meet ``condition``."""
    chunks = F.ceil(F.greatest(F.col("members") / CHUNK, F.col("n_hashes") / CHUNK_HASHES))
    found = sets.select("component", "n_shingles", "more", F.explode("bands").alias("band")).groupBy("band").agg(
        F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("n_hashes"), F.max("more").alias("more"),
        F.min("component").alias("low"), F.max("component").alias("high"),
    ).where("low < high").where(condition).select("band", chunks.alias("chunks"))
    return materialize(sets.sparkSession, found, folder)


def best_candidates(sets: DataFrame, folder: str, min_percent: int) -> DataFrame:
    """(a, b, place): every set's likeliest partners, and one more if there are others."""
    rows = by_group(dealt(sets, open_bands(sets, f"{folder}/bands", "true")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            a, b, matches = _candidate_rows(table, min_percent)
            best, key = best_rows(a, matches, BEST + 1), table["set_hash"].to_numpy()
            yield pa.record_batch([pa.array(x[best]) for x in (key[a], key[b], matches)], ["a", "b", "matches"])

    order = Window.partitionBy("a").orderBy(F.desc("matches"), "b")
    pairs = rows.mapInArrow(run, "a long, b long, matches long").distinct()
    return pairs.select("a", "b", F.row_number().over(order).alias("place")).where(F.col("place") <= BEST + 1)


def verified(pairs: DataFrame, rows: DataFrame, distinct: DataFrame, min_percent: int) -> DataFrame:
    """(a, b): the pairs whose whole sets are similar enough."""
    needed = whole_sets(rows, distinct, pairs.select(F.explode(F.array("a", "b")).alias("set_hash")))
    of = lambda side: needed.select(F.col("set_hash").alias(side), F.col("hashes").alias(f"{side}_hashes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = ([np.frombuffer(h.as_py(), np.uint64) for h in column] for column in batch.columns[2:])
            kept = [bool(similar(a, [b], min_percent)[0]) for a, b in zip(*sets)]
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    both = pairs.select("a", "b").join(of("a"), "a").join(of("b"), "b").select("a", "b", "a_hashes", "b_hashes")
    return both.mapInArrow(run, "a long, b long")


def remaining_links(sets: DataFrame, rows: DataFrame, distinct: DataFrame, folder: str, min_percent: int) -> DataFrame:
    """(a, b): components joined by verified candidates that were not among the best.

    Only sets with ``more`` candidates have such pairs. A pair is verified in the first of the
    bands that it shares.
    """
    members = materialize(sets.sparkSession, dealt(sets, open_bands(sets, f"{folder}/bands", "more")), f"{folder}/members")
    whole = whole_sets(rows, distinct, members.select("set_hash"))
    ordered = by_group(members.join(whole, "set_hash"), "band", "bands", "hashes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            a, b, _ = _candidate_rows(table, min_percent)
            bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
            first = bands[a, (bands[a] == bands[b]).argmax(axis=1)] == table["band"].to_numpy()[a]
            component = table["component"].to_numpy()
            found = joining_pairs(a[first], b[first], component, table["hashes"].to_pylist(), min_percent)
            links = np.array(found, np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return ordered.mapInArrow(run, "a long, b long")


def joined_components(sets: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """``sets`` with the components that ``links`` connect made one."""
    links = materialize(sets.sparkSession, links, f"{folder}/links")
    found = connected_components(links, folder).select(F.col("node").alias("component"), F.col("component").alias("joined"))
    joined = sets.join(broadcast_if_small(found), "component", "left")
    return joined.withColumn("component", F.coalesce("joined", "component")).drop("joined")


def similar_sets(rows: DataFrame, distinct: DataFrame, folder: str, min_percent: int = MIN_PERCENT) -> DataFrame:
    """(set_hash, component) of every set; ``component`` is one of the sets it is linked to."""
    spark = rows.sparkSession
    described = rows.select("row", "set_hash", "n_shingles", "bands", "signature")
    sets = materialize(
        spark, described.join(broadcast_if_small(distinct.select("row")), "row", "left_semi").drop("row"), f"{folder}/sets"
    )
    sets = sets.withColumn("component", F.col("set_hash")).withColumn("more", F.lit(False))
    best = materialize(spark, best_candidates(sets, f"{folder}/best", min_percent), f"{folder}/best/pairs")
    links = verified(best.where(F.col("place") <= BEST), rows, distinct, min_percent)
    sets = joined_components(sets, links, f"{folder}/best/components")
    more = best.where(F.col("place") > BEST).select(F.col("a").alias("set_hash"), F.lit(True).alias("truncated"))
    sets = sets.join(broadcast_if_small(more), "set_hash", "left").withColumn("more", F.col("truncated").isNotNull())
    rest = remaining_links(sets, rows, distinct, f"{folder}/rest", min_percent)
    return joined_components(sets.select("set_hash", "component"), rest, f"{folder}/rest/components")


def near_duplicates(
    docs: DataFrame, folder: str, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """(id, n_shingles, component_id): the size of each row's set, and the smallest id that it is
    linked to, directly or through others. Intermediate tables go below ``folder``, which
    must be new."""
    spark = docs.sparkSession
    numbered = shingle_sets(docs, shingle_words, id_column, text_column).withColumn("row", F.monotonically_increasing_id())
    rows = materialize(spark, numbered, f"{folder}/rows")
    filled = rows.where("n_shingles > 0")
    distinct = materialize(
        spark, filled.groupBy("set_hash").agg(F.min("id").alias("low"), F.min("row").alias("row")), f"{folder}/distinct"
    )
    found = similar_sets(filled, distinct, f"{folder}/similar", min_percent).join(distinct, "set_hash")
    ids = found.groupBy("component").agg(F.min("low").alias("component_id"))
    of_set = found.join(ids, "component").select("set_hash", "component_id")
    grouped = filled.select("set_hash", "id", "n_shingles").join(of_set, "set_hash")
    alone = rows.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return grouped.select("id", "n_shingles", "component_id").unionByName(alone).withColumnRenamed("id", id_column)


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's near-duplicate group, and whether it is the one that stays."""
    found = near_duplicates(read_table(spark, tables, "documents"), run_folder(spark, "minhash"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
