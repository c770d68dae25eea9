"""One epoch of training rows, stored so that a step reads its own mini-batch only.

Rows are dealt to partitions by their batch number: small batches share a partition, large
ones are spread over several. Each batch lies there as packed arrays. Steps follow one another,
so a task takes all steps of the small batches in its partition and hands its state to the task
of the next one. A large batch has a job of its own, whose tasks add up their parts of it.
Partitions are cached, and a lost one is dealt anew from the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Numbers in a partition: a few megabytes.
PARTITION_VALUES = 1 << 20
# Each task of a large batch sends a vector as large as the model to the driver.
MAX_TASKS = 64

State = TypeVar("State")
# Features, labels and row keys of some rows of a batch to a vector.
BlockFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
# Sum of a block function over a batch, given the length of its vector.
BatchSum = Callable[[BlockFunction, int], np.ndarray]


class BatchStore:
    """``rows`` has ``batch int`` from 0, ``label`` and ``features`` (arrays of numbers) and
    ``row_key long``; ``n_rows`` are dealt to ``batches``, with ``width`` numbers each."""

    def __init__(self, rows: DataFrame, n_rows: int, batches: int, width: int):
        values = max(n_rows // batches, 1) * width
        self.parts = min(-(-values // PARTITION_VALUES), MAX_TASKS)
        self.shared = max(PARTITION_VALUES // values, 1)
        n_partitions = -(-batches // self.shared) * self.parts
        part = F.pmod("row_key", F.lit(self.parts)).cast("int")
        partition = F.floor(F.col("batch") / self.shared).cast("int") * self.parts + part
        dealt = rows.select("batch", "label", "features", "row_key").repartitionById(n_partitions, partition)
        packed = dealt.sortWithinPartitions("batch", "row_key").mapInArrow(
            _pack, "batch int, label binary, features binary, row_key binary"
        )
        self.context = rows.sparkSession.sparkContext
        self.batches = batches
        self.blocks = packed.rdd.persist(StorageLevel.MEMORY_AND_DISK)

    def fold(self, step: Callable[[State, BatchSum], State], state: State) -> State:
        """Pass ``state`` through one ``step`` for each batch, in order; batches without rows may be skipped."""
        if self.parts > 1:
            for batch in range(self.batches):
                state = step(state, partial(self.sum, batch))
            return state
        self.blocks.count()  # deals all partitions side by side, as the tasks below follow one another
        for partition in range(self.blocks.getNumPartitions()):

            def run(blocks: Iterator, state: State = state) -> list[State]:
                for _, own in groupby(blocks, lambda block: block.batch):
                    state = step(state, partial(_block_sum, list(own)))
                return [state]

            [state] = self.context.runJob(self.blocks, run, [partition])
        return state

    def sum(self, batch: int, of_block: BlockFunction, size: int) -> np.ndarray:
        """Sum of ``of_block(features, label, row_key)``, a vector of ``size``, over a batch."""

        def run(blocks: Iterator) -> list[np.ndarray]:
            return [_block_sum((block for block in blocks if block.batch == batch), of_block, size)]

        first = batch // self.shared * self.parts
        return np.sum(self.context.runJob(self.blocks, run, list(range(first, first + self.parts))), axis=0)

    def sum_all(self, of_block: BlockFunction, size: int) -> np.ndarray:
        """Sum of ``of_block`` over all batches."""
        return np.sum(self.context.runJob(self.blocks, lambda blocks: [_block_sum(blocks, of_block, size)]), axis=0)

    def close(self) -> None:
        self.blocks.unpersist()


def _block_sum(blocks: Iterable, of_block: BlockFunction, size: int) -> np.ndarray:
    total = np.zeros(size)
    for block in blocks:
        keys = np.frombuffer(block.row_key, np.uint64)
        label, features = (np.frombuffer(b).reshape(len(keys), -1) for b in (block.label, block.features))
        total += of_block(features, label, keys)
    return total


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per mini-batch with the bytes of its arrays."""
    names = ["batch", "label", "features", "row_key"]
    for rows in batches:
        number = rows.column(0).to_numpy()
        starts = np.flatnonzero(np.append(True, number[1:] != number[:-1])[: len(number)])
        arrays = [pc.list_flatten(rows.column(i)).to_numpy(zero_copy_only=False).astype(float) for i in (1, 2)]
        arrays = [a.reshape(len(number), -1) if len(number) else a for a in arrays] + [rows.column(3).to_numpy()]
        packed = [[part.tobytes() for part in np.split(a, starts[1:])][: len(starts)] for a in arrays]
        columns = [pa.array(number[starts], pa.int32()), *(pa.array(p, pa.binary()) for p in packed)]
        yield pa.record_batch(columns, names)
