"""Quality rules for documents, with line frequencies counted across each host's documents.

Two rules look at a document alone: it has too few words, or too many of its words lie in
three-word windows that repeat within the text. Then its lines are compared with those of
its host's other documents. Every line is normalised (words in lower case, one space apart)
and hashed, and the distinct documents that hold it are counted. A line above the limit is
boilerplate and is removed; a document that loses most of its words that way is depleted and
rejected.

Copies and near copies of one document share their lines, which would make the whole text
look like boilerplate. So equal texts count once. A near copy holds edited versions of lines
that many others hold unchanged: where at least half of the three-word windows outside a
text's shared lines occur inside some shared line of the host, the text is not counted. A
page of a template is counted, as what it adds to the template lies in none of the shared
lines, and so is a page put together from shared lines only. All counts are exact. Removing
copies is left to de-duplication.

All steps are DataFrame operations. Null texts have no words and are rejected. Rows with a
null host form a host of their own; rows with null or repeated ids are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.joins import broadcast_if_small
from orchard.sources.storage import materialize, read_table, run_folder

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Differing documents of a host that may share a line before it counts as boilerplate.
MAX_LINE_DOCUMENTS = 20
# A document that loses more of its words than this is depleted.
MAX_REMOVED_PERCENT = 70


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def line_hash(words: Column) -> Column:
    """Hash of a normalised line."""
    return F.xxhash64(F.lower(F.array_join(words, " ")))


def line_windows(hashes: Column) -> Column:
    """Hashes of a line's three-word windows, from those of its words; the first two are shorter.

    ``hashes`` must be a column or a field, as an expression would be worked out for every word.
    """
    return F.transform(hashes, lambda word, i: F.xxhash64(F.get(hashes, i - 2), F.get(hashes, i - 1), word))


def lines_of(text: Column) -> Column:
    """The lines of a text that have words, as ``line`` and ``words``."""
    split = F.transform(F.split(text, "\n"), lambda line: F.struct(line.alias("line"), words_of(line).alias("words")))
    return F.filter(split, lambda line: F.size(line["words"]) > 0)


def profile(docs: DataFrame, id_column: str, text_column: str, host_column: str) -> DataFrame:
    """One row per document: the counts of its own text, and hash and words of its lines."""
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
        F.col(host_column).alias("host"), F.coalesce(text_column, F.lit("")).alias("text"),
    )
    lines = texts.withColumn("lines", lines_of(F.col("text"))).withColumn("words", F.flatten("lines.words")).withColumn(
        "lines",
        F.transform("lines", lambda line: F.struct(line["line"], line["words"], line_hash(line["words"]).alias("hash"))),
    )

    # Hashes of all three-word windows. Only texts with repeated windows need more.
    hashed = lines.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    shifted = [F.slice("hashes", start, F.greatest(F.size("hashes") - 2, F.lit(0))) for start in (1, 2, 3)]
    windows = hashed.withColumn("triples", F.arrays_zip(*[s.alias(f"w{i}") for i, s in enumerate(shifted)])).withColumn(
        "windows", F.transform("triples", lambda triple: F.xxhash64(triple))
    )
    # Sorted by hash, equal windows lie side by side.
    placed = F.transform("windows", lambda window, at: F.struct(window.alias("hash"), at.alias("at")))
    ordered = windows.withColumn(
        "ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(placed))
    )
    repeated = F.filter(
        "ordered",
        lambda window, i: (window["hash"] == F.get(F.col("ordered"), i + 1)["hash"])
        | (window["hash"] == F.get(F.col("ordered"), i - 1)["hash"]),
    )
    covered = F.flatten(F.transform(repeated, lambda window: F.array(*[window["at"] + i for i in range(3)])))
    return ordered.select(
        "row", "id", "host",
        F.xxhash64("text").alias("text_hash"),
        F.xxhash64("lines.hash").alias("copy"),
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines.line"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.transform("lines", lambda line: F.struct(line["hash"], F.size(line["words"]).alias("n_words"))).alias("lines"),
    )


def near_copies(holders: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """(host, copy) of the ``holders`` of shared lines whose other lines are edits of shared ones.

    ``holders`` has ``host``, ``copy``, ``text_hash`` and ``shared``, the hashes of its shared
    lines; ``texts`` has ``host`` and ``text``.
    """
    lines = texts.withColumn("text_hash", F.xxhash64("text")).join(
        broadcast_if_small(holders), ["host", "text_hash"]
    ).select("host", "copy", "shared", lines_of(F.col("text")).alias("lines")).withColumn(
        "lines",
        F.transform("lines", lambda line: F.struct(
            F.array_contains("shared", line_hash(line["words"])).alias("within"),
            F.transform(line["words"], lambda word: F.xxhash64(F.lower(word))).alias("hashes"),
        )),
    )
    windows = lambda chosen: F.array_distinct(F.flatten(F.transform(chosen, lambda line: line_windows(line["hashes"]))))
    parts = materialize(
        texts.sparkSession,
        lines.select(
            "host", "copy", windows(F.filter("lines", lambda line: line["within"])).alias("inside"),
            windows(F.filter("lines", lambda line: ~line["within"])).alias("outside"),
        ),
        f"{folder}/parts",
    )
    inside = parts.select("host", F.explode("inside").alias("window")).distinct().withColumn("found", F.lit(1))
    outside = parts.select("host", "copy", F.explode("outside").alias("window"))
    # Every copy of a text adds the same numbers, so their ratio is that of one copy.
    found = outside.join(broadcast_if_small(inside), ["host", "window"], "left").groupBy("host", "copy")
    return found.agg(F.count("found").alias("found"), F.count(F.lit(1)).alias("windows")).where(
        2 * F.col("found") >= F.col("windows")
    ).select("host", "copy")


def boilerplate_lines(
    profiles: DataFrame, texts: DataFrame, folder: str, max_line_documents: int = MAX_LINE_DOCUMENTS
) -> DataFrame:
    """(host, hash) of the lines that too many distinct documents of a host share.

    Different texts are counted first; only those with a line above the limit are looked at
    again. ``texts`` has ``host`` and ``text``. Intermediate tables go below ``folder``.
    """
    spark = profiles.sparkSession
    host = F.struct("host").alias("host")  # never null, so that rows of a null host are joined too
    distinct = materialize(
        spark,
        profiles.select(host, "copy", "text_hash", F.array_distinct("lines.hash").alias("hashes")).groupBy("host", "copy").agg(
            F.min("text_hash").alias("text_hash"), F.min("hashes").alias("hashes")
        ),
        f"{folder}/texts",
    )
    lines = distinct.select("host", "copy", "text_hash", F.explode("hashes").alias("hash"))
    above = F.col("texts") > max_line_documents
    common = materialize(
        spark, lines.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("texts")).where(above), f"{folder}/common"
    )
    held = lines.join(broadcast_if_small(common.select("host", "hash")), ["host", "hash"])
    holders = materialize(
        spark, held.groupBy("host", "copy", "text_hash").agg(F.collect_list("hash").alias("shared")), f"{folder}/holders"
    )
    copies = materialize(spark, near_copies(holders, texts.select(host, "text"), folder), f"{folder}/copies")
    counted = holders.join(broadcast_if_small(copies), ["host", "copy"], "left_anti")
    return counted.select("host", F.explode("shared").alias("hash")).groupBy("host", "hash").agg(
        F.count(F.lit(1)).alias("texts")
    ).where(above).select("host.host", "hash")


def _on_line(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Join ``documents`` as d with ``lines`` as c on host and line hash; hosts may be null."""
    same = F.col("d.host").eqNullSafe(F.col("c.host")) & (F.col("d.hash") == F.col("c.hash"))
    return documents.alias("d").join(broadcast_if_small(lines).alias("c"), same)


def assess(
    docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source",
    max_line_documents: int = MAX_LINE_DOCUMENTS,
) -> DataFrame:
    """The counts of every row with ``base_failed``, ``kept``, and ``removed``: the hashes of
    its boilerplate lines. Intermediate tables go below ``folder``, which must be new."""
    spark = docs.sparkSession
    profiles = materialize(spark, profile(docs, id_column, text_column, host_column), f"{folder}/profiles")
    texts = docs.select(F.col(host_column).alias("host"), F.coalesce(text_column, F.lit("")).alias("text"))
    boilerplate = materialize(
        spark, boilerplate_lines(profiles, texts, f"{folder}/lines", max_line_documents), f"{folder}/boilerplate"
    )
    lines = profiles.select("row", "host", F.explode("lines").alias("line")).select("row", "host", "line.*")
    removed = _on_line(lines, boilerplate).groupBy("d.row").agg(
        F.sum("d.n_words").alias("removed_words"), F.collect_set("d.hash").alias("removed")
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    depleted = 100 * F.coalesce("removed_words", F.lit(0)) > MAX_REMOVED_PERCENT * F.col("n_words")
    return profiles.drop("lines").join(removed, "row", "left").select(
        F.col("id").alias(id_column), F.col("host").alias(host_column), "text_hash",
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), "removed",
    )


def keep_good(
    docs: DataFrame, folder: str, text_column: str = "text", host_column: str = "source",
) -> DataFrame:
    """``docs`` without rejected documents, and without boilerplate lines in the others.

    Verdicts depend on host and text alone, so they are looked up by these; only documents
    that are rejected or lose lines take part.
    """
    verdicts = assess(docs, folder, text_column, text_column, host_column).where(
        ~F.col("kept") | F.col("removed").isNotNull()
    ).groupBy("text_hash", host_column).agg(F.first("kept").alias("kept"), F.first("removed").alias("removed"))
    found = docs.alias("d").join(
        verdicts.alias("v"),
        (F.xxhash64(F.coalesce(F.col(f"d.{text_column}"), F.lit(""))) == F.col("v.text_hash"))
        & F.col(f"d.{host_column}").eqNullSafe(F.col(f"v.{host_column}")),
        "left",
    ).where("v.kept is null or v.kept")
    good = F.filter(
        F.split(F.col(f"d.{text_column}"), "\n"),
        lambda line: ~F.array_contains(F.col("v.removed"), line_hash(words_of(line))),
    )
    text = F.when(F.col("v.removed").isNull(), F.col(f"d.{text_column}")).otherwise(F.array_join(good, "\n"))
    return found.select(*[text.alias(c) if c == text_column else F.col(f"d.`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text counts and verdict of every document."""
    return assess(read_table(spark, tables, "documents"), run_folder(spark, "quality_rules")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
