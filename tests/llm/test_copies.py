"""Exact and near duplicates against brute force over small tables."""

import os
import random

import numpy as np
import pytest
import xxhash

from orchard.llm import exact_dedup, simhash
from orchard.llm.components import connected_components
from tests.compare import assert_same_rows


def test_exact_copies_match_sql(spark):
    for scale in ("sf0.001", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        assert_same_rows(exact_dedup.document_copies(spark, folder), exact_dedup.DOCUMENT_COPIES_SQL, folder)


def test_only_overfull_buckets_split(spark, tmp_path):
    values = [i << 56 for i in range(8)] + [(1 << 62) + i for i in range(6)] + [-1 - i for i in range(3)]
    hashes = spark.createDataFrame([(v,) for v in values], "hash long")
    directory = exact_dedup.build_directory(hashes, str(tmp_path / "splits"), bucket_hashes=4)
    rows = exact_dedup.in_buckets(hashes, directory).collect()
    held = {}
    for r in rows:
        assert r.bucket == (r.hash % (1 << 64)) >> (64 - r.depth)
        held.setdefault((r.depth, r.bucket), []).append(r.hash)
    assert len(rows) == len(values) and set(held) == {tuple(r) for r in directory.collect()}
    # The six neighbours need 62 bits to part; the others stay where they fit.
    assert len({depth for depth, _ in held}) > 2 and all(len(h) <= 4 or depth == 62 for (depth, _), h in held.items())


def test_a_later_batch_is_looked_up_in_the_index(spark, tmp_path):
    rows = [(i, f"Text {i % 50}", "x") for i in range(300)] + [(None, "TEXT 1", "x"), (7, None, None), (8, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string")
    groups = exact_dedup.duplicate_groups(docs, str(tmp_path / "index"), bucket_hashes=4).collect()
    assert len(groups) == len(rows)
    assert {(r.keep_id, r.group_size) for r in groups if r.doc_id in (1, None)} == {(251, 7)}
    assert spark.read.parquet(str(tmp_path / "index/directory")).count() > 8
    later = spark.createDataFrame([(900, "tExt 3"), (901, "new"), (902, None)], "doc_id long, text string")
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.look_up(later, str(tmp_path / "index")).collect()}
    assert found == {900: (253, 6), 901: (None, None), 902: (8, 2)}
    kept = exact_dedup.drop_copies(docs.where("doc_id > 8"), str(tmp_path / "drop"))
    assert kept.count() == 50 and kept.columns == docs.columns


def test_texts_with_one_hash_are_told_apart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "hashed_texts", lambda docs, i, t: docs.selectExpr(
        f"{i} as id", f"{t} as text", "cast(length(text) as long) as hash"))
    docs = spark.createDataFrame([(i, "abc"[i % 3] * (1 + i % 2)) for i in range(60)], "doc_id long, text string")
    groups = exact_dedup.duplicate_groups(docs, str(tmp_path / "index")).collect()
    assert {(r.doc_id % 6, r.keep_id, r.group_size) for r in groups} == {(k, 54 + k, 10) for k in range(6)}


def slow_fingerprint(text: str, size: int = 3) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in words).split(" ") if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " ", "One", "one TWO", "a b c", "É\xa0x A\tb\nc d " * 30, "the same " * 40])
def test_fingerprint_is_a_majority_vote(text):
    assert simhash.fingerprint(text) == slow_fingerprint(text)


def test_links_are_those_of_all_pairs(spark):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for base in list(prints)[:25]:  # chains and clouds of near fingerprints
        for _ in range(12):
            base ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(base)
    values = np.array(sorted(prints), np.uint64)
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long").repartition(5)
    found = {frozenset((r.a, r.b)) for r in simhash.links(table).collect()}
    signed = values.view(np.int64).tolist()
    expected = {
        frozenset((signed[i], signed[j]))
        for i in range(len(values)) for j in range(i) if int(values[i] ^ values[j]).bit_count() <= 2
    }
    assert found == expected and len(expected) > 100


def test_components_of_random_graphs(spark, tmp_path):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    low = {n: n for e in edges for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), str(tmp_path / "graph")).collect()
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert {r.node: r.component for r in found} == {n: low[n] for n in linked} and len(found) == len(linked)


def test_near_duplicate_groups(spark, tmp_path):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    long = [rng.choice(words) for _ in range(2500)]
    near = [*long[:-1], "changed"]
    rows = [(5, " ".join(long)), (3, " ".join(near)), (9, " ".join(rng.sample(words, 500))), (2, None), (1, " "),
            (None, " ".join(long)), (5, " ".join(long))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs, str(tmp_path / "groups")).collect()}
    assert found == {5: 3, 3: 3, 9: 9, 2: 1, 1: 1, None: 3}
    kept = simhash.drop_near_duplicates(docs, str(tmp_path / "kept"))
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [1, 3, 9]
    assert simhash.near_duplicates(docs.where("false"), str(tmp_path / "none")).count() == 0
    assert exact_dedup.duplicate_groups(docs.where("false"), str(tmp_path / "nothing")).count() == 0


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, simhash.drop_near_duplicates])
def test_one_row_of_every_text_stays_whatever_its_id(spark, tmp_path, drop):
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(5, one), (5, two), (4, one), (6, one), (None, three), (None, three), (7, two), (3, two), (7, two)]
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "doc_id long, text string, _row_number int, key int, `a.b` int")
    kept = drop(docs, str(tmp_path / "rows"))
    assert kept.columns == docs.columns and sorted(tuple(r)[1:] for r in kept.collect()) == [(t, 1, 2, 3) for t in (one, two, three)]
