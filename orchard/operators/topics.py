"""Topic models (LDA) of term-count documents, fitted by expectation-maximisation.

Each pass shares every term count of a document among the topics, by the document's and the
term's topic counts of the pass before, and adds the shares up anew. Documents are packed into
blocks that keep their own topic counts from pass to pass, so a task works on matrices and only
the counts of the terms, which are as large as the model, leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.operators.nn_training import keyed_uniforms
from orchard.sources.storage import shared_root

TASK_DOCUMENTS = 100_000
CHECKPOINT_INTERVAL = 10
# Document ids, term counts, the documents' topic counts, and what the block adds to the terms' topic counts.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass
class TopicModel:
    """``term_topics`` holds each term's expected count in each topic."""

    term_topics: np.ndarray
    blocks: RDD

    def document_topics(self) -> DataFrame:
        """(doc_id, mixture): each document's share of every topic; equal shares if it has no terms."""

        def mixtures(block: Block) -> Iterator[tuple[int, list[float]]]:
            ids, _, topics, _ = block
            total = topics.sum(1, keepdims=True)
            shares = np.where(total > 0, topics / np.where(total > 0, total, 1), 1 / topics.shape[1])
            return zip(ids.tolist(), shares.tolist())

        return self.blocks.flatMap(mixtures).toDF("doc_id bigint, mixture array<double>")


def fit(docs: DataFrame, terms: int, topics: int, doc_concentration: float, topic_concentration: float,
        seed: int, iterations: int = 20) -> TopicModel:
    """Fit ``docs`` (``doc_id`` and ``counts``, an array with a number for each of ``terms``).

    Concentrations are over 1. The blocks are saved to the shared folder every
    ``CHECKPOINT_INTERVAL`` passes and at the end. The start depends on seed and document ids only.
    """
    spark = docs.sparkSession
    shared_root(spark)
    tasks = max(docs.count() // TASK_DOCUMENTS, spark.sparkContext.defaultParallelism)
    packed = docs.select("doc_id", F.col("counts").cast("array<double>")).repartition(tasks, "doc_id").mapInArrow(
        _pack, "ids binary, counts binary"
    )

    def start(row) -> Block:
        ids, counts = np.frombuffer(row.ids, np.int64), np.frombuffer(row.counts).reshape(-1, terms)
        shares = keyed_uniforms(ids, seed, 0, 0, terms * topics).reshape(-1, terms, topics) + 1e-9
        shares *= (counts / shares.sum(2))[:, :, None]
        return ids, counts, shares.sum(1), shares.sum(0)

    def next_pass(weights: np.ndarray):
        def run(block: Block) -> Block:
            ids, counts, own, _ = block
            own = own + (doc_concentration - 1)
            shares = counts / (own @ weights.T)
            return ids, counts, own * (shares @ weights), weights * (shares.T @ own)

        return run

    def computed(blocks: RDD, save: bool) -> np.ndarray:
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        if save:
            blocks.checkpoint()
        return blocks.map(lambda block: block[3]).treeAggregate(np.zeros((terms, topics)), np.add, np.add)

    blocks = packed.rdd.map(start)
    term_topics = computed(blocks, False)
    for i in range(1, iterations + 1):
        prior = topic_concentration - 1
        weights = (term_topics + prior) / (term_topics.sum(0) + terms * prior)
        before, blocks = blocks, blocks.map(next_pass(weights))
        term_topics = computed(blocks, i % CHECKPOINT_INTERVAL == 0 or i == iterations)
        before.unpersist()
    blocks.unpersist()
    return TopicModel(term_topics, blocks)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per batch with the bytes of its ids and counts."""
    for rows in batches:
        ids, counts = rows.column(0).to_numpy(), pc.list_flatten(rows.column(1)).to_numpy()
        yield pa.record_batch([pa.array([ids.tobytes()], pa.binary()), pa.array([counts.tobytes()], pa.binary())], ["ids", "counts"])
