"""Quality rules against brute force, and the classifier's held-out accuracy."""

import collections
import os
import random
import re

import numpy as np

from orchard.llm import quality_classifier, quality_rules

WORD = re.compile("[^\x20\x09-\x0D]+")


def slow_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = collections.Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_counts_match_brute_force(spark):
    for scale in ("sf0.001", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        rows = quality_rules.document_quality(spark, folder).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert tuple(r)[1:7] == slow_counts(texts[r.doc_id])


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(n))


def test_boilerplate_is_removed_and_depleted_documents_go(spark, tmp_path):
    rng = random.Random(2)
    notice, banner = prose(rng, 80), "Shared   Banner line"
    near = [prose(rng, 20) for _ in range(9)]
    rows = []
    for i in range(40):
        rows.append((i, f"{banner.upper() if i % 2 else banner}\n{prose(rng, 60)}\n{notice}", "host"))
    rows.append((100, f"{notice}\n{prose(rng, 10)}", "host"))  # little besides the notice
    rows.append((101, f"{notice}\n{prose(rng, 10)}", "other"))  # the notice is rare on this host
    for i in range(200, 260):  # near copies differ in one word
        rows.append((i, "\n".join([*near[: i % 9], near[i % 9] + " " + prose(rng, 1), *near[i % 9 + 1 :]]), "host"))
    rows += [(300, rows[0][1], None), (None, None, "host"), (300, "", "host"), (302, "same words here " * 40, "host")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)

    found = quality_rules.assess(docs, str(tmp_path / "profiles")).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if not r.kept and not r.base_failed} == {100}
    assert {(r.doc_id, r.source) for r in found if r.base_failed} == {(None, "host"), (300, "host"), (302, "host")}

    kept = quality_rules.keep_good(docs.withColumn("removed", docs.source), str(tmp_path / "kept"))
    texts = {(r.doc_id, r.source): r.text for r in kept.collect()}
    original = {(i, h): t for i, t, h in rows}
    assert len(texts) == len(rows) - 4 and kept.columns == ["doc_id", "text", "source", "removed"]
    assert all(texts[i, "host"] == original[i, "host"].split("\n")[1] for i in range(40))
    assert all(texts[i, "host"] == original[i, "host"] for i in range(200, 260))
    assert texts[101, "other"] == original[101, "other"] and texts[300, None] == original[300, None]
    assert quality_rules.assess(docs.where("false"), str(tmp_path / "none")).count() == 0


def test_template_pages_are_depleted_beside_near_copies(spark, tmp_path):
    rng = random.Random(6)
    template = [prose(rng, 18) for _ in range(10)]
    near = [prose(rng, 6) for _ in range(40)]
    rows = [(i, "\n".join([*template[:5], prose(rng, 20), *template[5:]]), "host") for i in range(300)]
    for i in range(1000, 1600):  # near copies with one word changed in a short line
        changed = near[i % 40].split()
        changed[i % 6] = prose(rng, 1)
        rows.append((i, "\n".join([*near[: i % 40], " ".join(changed), *near[i % 40 + 1 :]]), "host"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    found = quality_rules.assess(docs, str(tmp_path / "pages")).collect()
    assert {r.doc_id for r in found if not r.kept} == set(range(300))


def test_copies_do_not_hide_a_shared_line(spark, tmp_path):
    rng = random.Random(7)
    notice = prose(rng, 80)
    texts = [f"{notice}\n{prose(rng, 20)}" for _ in range(100)]
    rows = [(i, text, None) for i, text in enumerate(texts)] + [(i, texts[0], None) for i in range(1000, 2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    found = quality_rules.assess(docs, str(tmp_path / "copies")).collect()
    assert len(found) == len(rows) and not any(r.kept for r in found)


def test_shared_lines_are_counted_exactly(spark, tmp_path):
    rng = random.Random(8)
    rows = []
    for host in range(60):  # every other host has one document more than the limit
        notice = prose(rng, 80)
        rows += [(host, f"{notice}\n{prose(rng, 20)}", f"host{host}") for _ in range(20 + host % 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    found = quality_rules.assess(docs, str(tmp_path / "limit")).collect()
    assert all(r.kept == (r.doc_id % 2 == 0) for r in found)


def test_pages_of_shared_parts_are_counted_one_by_one(spark, tmp_path):
    rng = random.Random(12)
    paragraphs, template = [prose(rng, 25) for _ in range(12)], prose(rng, 90)
    rows = [(i, "\n".join(rng.sample(paragraphs, 6)), "parts") for i in range(300)]
    item = "Item {} is in stock today and ships within two working days"
    rows += [(i, f"{template}\n{item.format(i)}", "shop") for i in range(300, 600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    assert not any(r.kept for r in quality_rules.assess(docs, str(tmp_path / "pages")).collect())


def slow_verdicts(rows, limit):
    """Whether each (text, host) without near copies keeps enough words; words are lower case."""
    lines = lambda text: [" ".join(WORD.findall(line)) for line in text.split("\n") if WORD.search(line)]
    holders = collections.defaultdict(set)
    for text, host in rows:
        for line in lines(text):
            holders[host, line].add(tuple(lines(text)))
    for text, host in rows:
        words = [(len(line.split()), len(holders[host, line]) > limit) for line in lines(text)]
        yield 100 * sum(n for n, shared in words if shared) <= 70 * sum(n for n, _ in words)


def test_line_rule_matches_brute_force_on_random_pages(spark, tmp_path):
    rng = random.Random(13)
    common, rows = [prose(rng, rng.randrange(5, 60)) for _ in range(30)], []
    for i in range(500):
        lines = [*rng.sample(common, rng.randrange(1, 10)), prose(rng, rng.randrange(50, 70))]
        rng.shuffle(lines)
        rows += [(len(rows) + k, "\n".join(lines), f"host{i % 6}") for k in range(rng.choice([1, 1, 1, 30]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    found = {r.doc_id: r.kept for r in quality_rules.assess(docs, str(tmp_path / "random"), max_line_documents=12).collect()}
    expected = dict(enumerate(slow_verdicts([r[1:] for r in rows], 12)))
    assert found == expected and 0 < sum(expected.values()) < len(rows)


def test_classifier_is_accurate_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality_classifier.document_scores(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert len(rows) > 1000
    for label in (0, 1):
        own = rows[rows.quality == label]
        assert (own.predicted == label).mean() > 0.97


def test_classifier_without_both_labels_gives_the_share():
    assert quality_classifier.train([], []).score("any text") == 0.5
    assert quality_classifier.train(["a b"], [1]).score("any text") == 1.0
    assert quality_classifier.train(["a b", None], [0, 0]).score(None) == 0.0


def test_features_do_not_depend_on_where_a_text_is_cut(monkeypatch):
    text = prose(random.Random(5), 4000)
    whole = np.concatenate(list(quality_classifier.features(text)))
    monkeypatch.setattr(quality_classifier, "BYTES_AT_ONCE", 8002)  # a thousand words of eight bytes
    cut = list(quality_classifier.features(text))
    missing = collections.Counter(whole.tolist()) - collections.Counter(np.concatenate(cut).tolist())
    assert len(cut) == 4 and sum(missing.values()) <= 3  # one word pair at each cut


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "", "x"), (1, "é " * 200_000, None)], "doc_id long, text string, other string")
    model = quality_classifier.train(["good words here", "bad ### signs"], [1, 0])
    scores = [r.score for r in quality_classifier.score(docs, model).collect()]
    assert len(scores) == 3 and scores[0] == scores[1] and all(0 <= s <= 1 for s in scores)
    labels = spark.createDataFrame([(1, 1), (2, None), (2, 0)], "doc_id long, quality int")
    assert quality_classifier.fit(docs.where("false"), labels).score("x") == 0.5
