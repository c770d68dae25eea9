"""Spelling variants: words that one inserted, deleted or replaced character tells apart.

Comparing all words with each other is avoided by their rarest parts:

1. Bigrams are ordered by how many words they occur in. A word's prefix is its three rarest
   bigrams; its pivots are the two rarest ones that do not overlap, found by dynamic
   programming.
2. One edit cannot reach both pivots. So for two near words, a pivot of the one is among the
   prefix bigrams of the other (of the one whose prefix reaches further in the order), at the
   same distance from the start of the word if the edit comes later, or from its end if the
   edit comes earlier. Words are joined on that bigram together with the part of the word
   that the edit left alone.
3. So that common beginnings and endings do not meet in large groups, the two characters at
   the far end of the word must agree as well. Edits in those two are found by the rest of
   the word.
4. The edit distance of the remaining pairs is computed.

All joins shuffle both sides. The table of words is small on disk, so Spark would take the parts
made from it for small as well and send them through the driver, which can't hold them.

A word's form is its most frequent near word, if that occurs at least twice as often. Forms
have forms in turn; the last one is the root. As frequencies double at each step, chains are
short, and each pass over the table doubles the steps taken.

Null and empty texts have no words. Repeated rows count each time; ids are not used.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.words import word_counts
from orchard.sources.storage import materialize

MIN_LENGTH = 5
MIN_COUNT = 3
FORM_RATIO = 2

# Letters A to Z in lower case, and U+00C0 to U+00FF, in Latin-1.
_LETTERS = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte >= 0xC0 else 32 for byte in range(256)
)


def words_of(text: str) -> list[bytes]:
    """Runs of Latin letters in Latin-1, where each has one byte; other characters part them."""
    return [w for w in text.encode("latin-1", "replace").translate(_LETTERS).split() if len(w) >= MIN_LENGTH]


def prefix_and_pivots(word: str, frequency: dict[str, int]) -> tuple[list[int], tuple[int, int]]:
    """Where the rarest bigrams of a word begin: those of its prefix, and its two pivots.

    The prefix holds every occurrence of its bigrams, so it can have more than three.
    """
    ranks = [(frequency[word[i : i + 2]], word[i : i + 2]) for i in range(len(word) - 1)]
    last = sorted(ranks)[2]
    # The cheapest pair that ends at i is i with the cheapest bigram that ends before i.
    pivots, cost, before = (0, 0), float("inf"), None
    for i in range(2, len(ranks)):
        if ranks[i - 2] <= last and (before is None or ranks[i - 2] < ranks[before]):
            before = i - 2
        if ranks[i] <= last and before is not None and ranks[before][0] + ranks[i][0] < cost:
            pivots, cost = (before, i), ranks[before][0] + ranks[i][0]
    return [i for i, rank in enumerate(ranks) if rank <= last], pivots


def pivot_keys(word: str, pivots: tuple[int, int]) -> list[str]:
    """What a near word must share: up to the first pivot, or from the second one on."""
    first, second = pivots
    return [f"<{word[: first + 2]}>{word[-2:]}", f">{word[second:]}<{word[:2]}", f"|{word[:-2]}", f"{word[2:]}|"]


def prefix_keys(word: str, prefix: list[int]) -> set[str]:
    """The same parts for every place where a near word's pivot may lie."""
    found = {f"<{word[: i + 2]}>{word[-2:]}" for i in prefix} | {f">{word[i:]}<{word[:2]}" for i in prefix}
    return found | {f"|{word[:-n]}" for n in (1, 2, 3)} | {f"{word[n:]}|" for n in (1, 2, 3)}


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every word and each word at edit distance one, both ways.

    ``words`` has distinct ``word`` values of at least five characters, and ``n``.
    """
    # At most as many bigrams as pairs of letters.
    grams = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2)))
    counted = words.select(F.explode(grams).alias("gram")).groupBy("gram").count().collect()
    frequency = words.sparkSession.sparkContext.broadcast({row["gram"]: row["count"] for row in counted})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivots, prefixes = [], []
            for word in batch.column(0).to_pylist():
                prefix, chosen = prefix_and_pivots(word, frequency.value)
                pivots.append(pivot_keys(word, chosen))
                prefixes.append(list(prefix_keys(word, prefix)))
            keys = [pa.array(k, pa.list_(pa.string())) for k in (pivots, prefixes)]
            yield pa.record_batch([*batch.columns, *keys], ["word", "n", "pivots", "prefixes"])

    schema = "word string, n long, pivots array<string>, prefixes array<string>"
    keyed = words.select("word", "n").mapInArrow(run, schema)
    pivots = keyed.select("word", "n", F.explode("pivots").alias("part")).withColumn("part", F.xxhash64("part"))
    others = keyed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode("prefixes").alias("part"))
    near = (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    found = pivots.join(others.withColumn("part", F.xxhash64("part")).hint("merge"), "part").where(near).drop("part")
    turned = found.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return found.unionByName(turned).distinct()


def variant_groups(docs: DataFrame, folder: str, text_column: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word with at least ``MIN_LENGTH``
    letters and ``MIN_COUNT`` occurrences. Intermediate tables go below ``folder``, which must
    be new."""
    spark = docs.sparkSession
    counts = word_counts(docs, text_column, words_of, "latin-1").where(F.col("n") >= MIN_COUNT)
    words = materialize(spark, counts, f"{folder}/words")
    # The smallest of (-n, word) is the most frequent near word, ties to the smaller one.
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    forms = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.n") >= FORM_RATIO * F.col("n")
    found = materialize(
        spark,
        words.join(forms.hint("merge"), "word", "left").select(
            "word", F.when(frequent, F.col("best.word")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, -F.col("best.n")).alias("form_n"),
        ),
        f"{folder}/forms",
    )
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    step = 0
    while True:
        roots = materialize(spark, roots, f"{folder}/roots-{step}")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further")).hint("merge")
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        step += 1
    return found.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
