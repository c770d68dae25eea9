import numpy as np

from orchard.operators import topics

WORDS = [[6, 5, 0, 0], [0, 0, 7, 4], [8, 3, 0, 1], [0, 1, 5, 6], [0, 0, 0, 0]]


def fitted(spark, partitions: int):
    rows = [(i, [float(c) for c in WORDS[i % 5]]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, counts array<double>").repartition(partitions)
    return topics.fit(docs, 4, 2, doc_concentration=1.1, topic_concentration=1.1, seed=3, iterations=30)


def test_topics_follow_terms_that_go_together_on_any_partitioning(spark):
    model = fitted(spark, 1)
    np.testing.assert_allclose(model.term_topics, fitted(spark, 7).term_topics, rtol=1e-9)
    np.testing.assert_allclose(model.term_topics.sum(1), np.sum(WORDS, 0) * 40)
    first = model.term_topics[0].argmax()
    assert [row.argmax() == first for row in model.term_topics] == [True, True, False, False]
    mixtures = {r.doc_id: r.mixture for r in model.document_topics().collect()}
    assert sorted(mixtures) == list(range(200))
    assert mixtures[0][first] > 0.9 and mixtures[1][first] < 0.1 and mixtures[4] == [0.5, 0.5]


def test_a_pass_shares_counts_by_smoothed_topic_counts(spark):
    docs = spark.createDataFrame([(1, [2.0, 1.0]), (2, [0.0, 3.0])], "doc_id bigint, counts array<double>")
    before, after = (topics.fit(docs, 2, 2, 5.0, 5.0, seed=1, iterations=n) for n in (1, 2))
    own = {block[0][i]: block[2][i] for block in before.blocks.collect() for i in range(len(block[0]))}
    expected = np.zeros((2, 2))
    for doc, term, count in [(1, 0, 2), (1, 1, 1), (2, 1, 3)]:
        share = (before.term_topics[term] + 4) * (own[doc] + 4) / (before.term_topics.sum(0) + 8)
        expected[term] += count * share / share.sum()
    np.testing.assert_allclose(after.term_topics, expected)
