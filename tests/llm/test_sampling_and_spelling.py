"""Importance resampling, spelling variants and MinHash groups against brute force."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import pytest

from orchard.llm import domain_sampling, minhash, spelling

LOWER = {c: c + 32 for c in range(65, 91)}


def slow_resample(docs, target, max_words, buckets=10_000, percent=10, min_words=20, seed=2024):
    def features(text):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        pairs = [" ".join(p) for p in zip(words, words[1:])] if max_words == 2 else []
        return len(words), [zlib.crc32(f.encode()) % buckets for f in words + pairs]

    s = collections.Counter(b for _, text in docs for b in features(text)[1])
    t = collections.Counter(b for text in target for b in features(text)[1])
    n_s, n_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    rows = []
    for i, text in docs:
        n_words, found = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((i, len(found), weight, weight + noise, n_words >= min_words))
    able = sorted((-score, i is not None, i or 0) for i, _, _, score, able in rows if able)
    ranks = {(i if known else None, -score): k + 1 for k, (score, known, i) in enumerate(able[: percent * len(able) // 100])}
    return [(i, n, weight, score, ranks.get((i, score)) if able else None) for i, n, weight, score, able in rows]


def by_text(rows):
    return sorted(map(str, map(tuple, rows)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_like_the_benchmark(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    found = domain_sampling.documents_like_benchmark(spark, folder).collect()
    assert by_text(found) == by_text(slow_resample(docs, target, 1))


def test_pairs_count_the_same_whatever_the_vocabulary_holds(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["One", "two", "thréé", "4", "a-b", "x"], k=rng.randrange(40))), "x") for i in range(80)]
    rows += [(None, "one two " * 30, "x"), (500, None, "x"), (501, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, weight string").repartition(3)
    target = docs.where("doc_id % 7 = 0")
    expected = slow_resample([r[:2] for r in rows], [t for i, t, _ in rows if i and i % 7 == 0 or i == 0], 2, buckets=50)
    for size in (0, 2, 1000):
        found = domain_sampling.resample(docs, target, str(tmp_path / str(size)), max_words=2, buckets=50, head_size=size)
        assert by_text(found.collect()) == by_text(expected)
    none = domain_sampling.resample(docs.where("false"), target.where("false"), str(tmp_path / "none"))
    assert none.count() == 0


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def slow_variants(texts):
    counts = collections.Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [w.translate(LOWER)])
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    letters, form, near = sorted({c for w in counts for c in w}), {}, {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in edits(word, letters) if o in counts)
        near[word] = len(others)
        form[word] = others[0][1] if others and -others[0][0] >= 2 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    return [(w, form[w], root(w), n, near[w], counts.get(form[w])) for w, n in counts.items()]


def test_variants_of_random_words(spark, tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcÉé", k=rng.randrange(4, 9))) for _ in range(60)]
    for _ in range(900):  # chains of edits around common words
        words.append(rng.choice(sorted(edits(rng.choice(words), "abcé"))))
    rows = [(" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=500)) + rng.choice([" ñ", "-Word\tEnd", "日本"]),) for _ in range(60)]
    rows += [(None,), ("",), rows[0]]
    docs = spark.createDataFrame(rows, "text string").repartition(3)
    found = spelling.variant_groups(docs, str(tmp_path / "words")).collect()
    expected = slow_variants([r[0] for r in rows])
    assert by_text(found) == by_text(expected)
    assert sum(r.form is not None for r in found) > 50 and any(r.form != r.root for r in found if r.form)
    assert spelling.variant_groups(docs.where("false"), str(tmp_path / "none")).count() == 0


def slow_groups(rows, size=4, percent=80):
    """Component of every row by comparing all pairs; rows are (id, text)."""
    sets = []
    for _, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    low = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if low[i] != low[j] and 100 * len(a & b) >= percent * len(a | b) > 0:
                low = [low[j] if x == low[i] else x for x in low]
    smallest = {g: min((rows[i][0] for i, x in enumerate(low) if x == g and rows[i][0] is not None), default=None) for g in low}
    return [(rows[i][0], len(s), smallest[low[i]]) for i, s in enumerate(sets)]


def test_words_that_are_few_bytes_are_not_sent_through_the_driver(spark, tmp_path):
    spark.createDataFrame([("orchard", 9), ("orchards", 3)], "word string, n long").write.parquet(f"{tmp_path}/words")
    near = spelling.near_words(spark.read.parquet(f"{tmp_path}/words"))
    assert "Broadcast" not in near._jdf.queryExecution().sparkPlan().toString()
    assert {tuple(r) for r in near.collect()} == {("orchard", 9, "orchards", 3), ("orchards", 3, "orchard", 9)}


def test_minhash_groups_match_all_pairs(spark, tmp_path, monkeypatch):
    rng = random.Random(11)
    vocabulary, texts = [f"w{i}" for i in range(4000)], []
    for _ in range(12):  # chains: each text differs in a few words from an earlier one
        chain = [rng.choices(vocabulary, k=rng.choice([30, 120, 300]))]
        for _ in range(25):
            words = list(rng.choice(chain))
            for _ in range(rng.randrange(1, 1 + len(words) // 25)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            chain.append(words)
        texts += [" ".join(words) for words in chain]
    rows = [(i, text) for i, text in enumerate(texts)] + [(1000 + i, texts[3].upper()) for i in range(50)]
    rows += [(None, texts[30]), (7, texts[60]), (2000, None), (2001, " "), (2002, "one two"), (2003, "One  TWO"), (None, "alone")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, bands string").repartition(5)
    expected = slow_groups(rows)
    for chunk, best in ((1024, 4), (3, 1)):  # small bounds give many chunks and leave many pairs for later
        monkeypatch.setattr(minhash, "CHUNK", chunk)
        monkeypatch.setattr(minhash, "BEST", best)
        assert by_text(minhash.near_duplicates(docs, str(tmp_path / str(chunk))).collect()) == by_text(expected)
    assert minhash.near_duplicates(docs.where("false"), str(tmp_path / "none")).count() == 0


def test_pairs_are_dropped_only_when_their_posterior_is_low():
    rng, least = random.Random(1), minhash.least_matches(80, 1e-3)
    assert least == sorted(least) and len(least) == minhash.SIGNATURE // minhash.BATCH
    missed = 0
    for _ in range(3000):
        hits = [rng.random() < 0.85 for _ in range(minhash.SIGNATURE)]
        missed += any(sum(hits[: (k + 1) * minhash.BATCH]) < m for k, m in enumerate(least))
    assert missed <= 3
    assert sum(rng.random() < 0.3 for _ in range(minhash.BATCH)) < least[0]
