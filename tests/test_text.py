from pyspark.sql import functions as F

from orchard.functions.text import space_tokens
from orchard.operators.text import document_word_counts, top_words, word_counts


def tokens_of(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    return [r[0] for r in df.select(space_tokens(F.col("value"))).collect()]


def test_single_space_split_keeps_leading_and_inner_empty_tokens(spark):
    got = tokens_of(spark, ["a  b ", "", "  ", " a", "x\ty\r", "  lead", "Bel bel BEL"])
    assert got == [
        ["a", "", "b"],
        [""],
        [],
        ["", "a"],
        ["x\ty\r"],
        ["", "", "lead"],
        ["Bel", "bel", "BEL"],
    ]


def test_word_counts_sum_to_token_count(spark):
    lines = ["the cat  sat ", "", "   ", "the\tcat", "é 猫 ﬁ é"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    counts = {r["word"]: r["count"] for r in word_counts(df).collect()}
    assert counts == {"the": 1, "cat": 1, "": 2, "sat": 1, "the\tcat": 1, "é": 2, "猫": 1, "ﬁ": 1}
    n_tokens = sum(len(t) for t in tokens_of(spark, lines))
    assert sum(counts.values()) == n_tokens


def test_documents_are_cut_into_lines_first(spark):
    docs = spark.createDataFrame([(1, "a b\nb\r\n\n"), (2, None)], "doc_id long, text string")
    counts = {r["word"]: r["count"] for r in document_word_counts(docs).collect()}
    assert counts == {"a": 1, "b": 1, "b\r": 1, "": 2}


def test_top_words_ties_go_to_binary_order_and_skip_empty(spark):
    counts = spark.createDataFrame(
        [("b", 3), ("a", 3), ("", 9), ("Z", 3), ("c", 1)], "word string, count long"
    )
    rows = [(r["word"], r["rank"]) for r in top_words(counts, 3).orderBy("rank").collect()]
    assert rows == [("Z", 1), ("a", 2), ("b", 3)]
