"""From raw documents to packed training sequences.

Each stage works on all documents that the one before it kept. Stages are functions of
(spark, docs, tables), where ``tables`` is the folder of the input tables; every result is
written to the shared folder and read again, so a lost executor costs one stage's work at
most.

A stage's intermediate tables are needed until its result has been written. The next stage
deletes them when it begins, unless its documents are still read from them.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from orchard.llm import exact_dedup, packing, quality_classifier, quality_rules, simhash
from orchard.llm.byte_bpe import tokenizer_file
from orchard.sources.storage import delete_folder, materialize, read_table, run_folder

# Folders that earlier stages made in this thread and that still exist.
_made = threading.local()


def delete_unused(spark: SparkSession, docs: DataFrame | None = None) -> None:
    """Delete the intermediate tables of earlier stages, but for those that ``docs`` reads."""
    read = docs.inputFiles() if docs is not None else []
    folders = getattr(_made, "folders", [])
    _made.folders = [folder for folder in folders if any(folder in file for file in read)]
    for folder in set(folders) - set(_made.folders):
        delete_folder(spark, folder)


def stage_folder(spark: SparkSession, docs: DataFrame, stage: str) -> str:
    """A new folder for a stage's intermediate tables."""
    delete_unused(spark, docs)
    folder = run_folder(spark, f"pipeline-{stage}")
    _made.folders.append(folder)
    return folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Reject short, repetitive and depleted documents; remove boilerplate lines from the rest."""
    return quality_rules.keep_good(docs, stage_folder(spark, docs, "quality-rules"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that the quality classifier gives at least even odds of being good."""
    delete_unused(spark, docs)
    classifier = quality_classifier.fit(docs, read_table(spark, tables, "labels"))
    return docs.where(quality_classifier.probability(spark, classifier) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    return exact_dedup.drop_copies(docs, stage_folder(spark, docs, "exact-dedup"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of every group whose fingerprints are linked."""
    return simhash.drop_near_duplicates(docs, stage_folder(spark, docs, "simhash"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut the stream of all documents' tokens into sequences: one row per piece, with its ids."""
    return packing.pack(docs, tokenizer_file(), stage_folder(spark, docs, "packing") + "/encoded")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the pieces of packed sequences.

    Only the result's own table is left in the shared folder.
    """
    folder = run_folder(spark, "pipeline")
    docs = read_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(spark, stage(spark, docs, tables), f"{folder}/{number}")
        delete_unused(spark)
        if number:
            delete_folder(spark, f"{folder}/{number - 1}")
    return docs
