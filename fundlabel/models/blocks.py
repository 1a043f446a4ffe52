"""Training examples cached as NumPy blocks, for iterative algorithms that aggregate over the full dataset.

Only this module and ``model_blocks`` use RDDs. A fit makes up to a hundred passes, and a pass over cached blocks avoids
both query planning and row conversion. Blocks derive from a checkpoint, so Spark can recompute lost ones.
Statistics are merged on executors, so the data sent to the driver does not grow with dataset or cluster size.
"""

import io
import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from fundlabel.runtime import get_shared_dir

# Maximum number of tasks whose partial aggregates are merged by a single process.
_FAN_IN = 32
# Statistics are partitioned by name so that each merge task receives about this many tasks' worth of output.
_TASKS_PER_SLOT = 4
# Checkpoint after this many updates to truncate the lineage, so that lost blocks are cheap to recompute.
UPDATES_PER_CHECKPOINT = 5

Sums = dict[Hashable, np.ndarray]


class ReducedStatistics(NamedTuple):
    """Large statistics that are reduced on executors. The driver receives only ``condense(name, total)`` for each."""

    statistics: Callable[[dict], Sums]
    condense: Callable[[Hashable, np.ndarray], Any] = lambda name, total: total


class CachedBlocks:
    """A cached RDD of blocks, each a dictionary of arrays. Use as a context manager to unpersist on exit."""

    def __init__(self, spark: SparkSession, blocks: RDD):
        self.spark = spark
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._superseded, self._n_updates = [], 0

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        to_block: Callable[[pa.RecordBatch], dict],
        whole_partitions: bool = False,
    ) -> Self:
        """Build one block per Arrow batch, or one per partition, in which case the caller must bound partition size."""

        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batches = filter(len, batches)
            if whole_partitions and (buffered := list(batches)):
                batches = [pa.concat_batches(buffered)]
            for batch in batches:
                yield pa.record_batch({"block": [pickle.dumps(to_block(batch))]})

        rows = examples.mapInArrow(serialize_batches, "block binary").rdd
        return cls(examples.sparkSession, rows.map(lambda row: pickle.loads(row.block)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark, _read_blocks(spark, path))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._superseded.append(self._blocks)
        self._release_superseded()

    def sum(self, statistics: Callable[[dict], Sums] | ReducedStatistics) -> dict:
        """Sum each named statistic over all blocks in a single pass, using double precision."""
        statistics, condense = (
            statistics
            if isinstance(statistics, ReducedStatistics)
            else ReducedStatistics(statistics)
        )
        return self.reduce(statistics, add_doubles, condense)

    def reduce[T](
        self,
        statistics: Callable[[dict], dict[Hashable, T]],
        merge: Callable[[T, T], T],
        condense: Callable[[Hashable, T], Any],
    ) -> dict:
        merged = merge_by_name(self._blocks.map(statistics), merge)
        return dict(self._collect(merged.map(lambda item: (item[0], condense(*item)))))

    def regroup[Group, Part, T](
        self,
        split_block: Callable[[dict, Sequence[Group]], Iterable[tuple[int, Part]]],
        reduce_group: Callable[[Group, list[Part]], T],
        groups: Sequence[Group],
        n_partitions: int,
    ) -> list[tuple[int, T]]:
        """Split blocks into parts, shuffle them by group index and reduce each group to a small result, in one pass."""

        def reduce_partition(
            parts: Iterable[tuple[int, Part]],
        ) -> Iterator[tuple[int, T]]:
            for group_idx, group_parts in groupby(
                sorted(parts, key=itemgetter(0)), itemgetter(0)
            ):
                yield group_idx, reduce_group(
                    groups[group_idx], [part for _, part in group_parts]
                )

        # Unlike groupByKey, partitionBy does not first buffer all of a partition's parts on the map side.
        shuffled = self._blocks.flatMap(
            lambda block: split_block(block, groups)
        ).partitionBy(n_partitions, int)
        return self._collect(shuffled.mapPartitions(reduce_partition))

    def update(self, transform: Callable[[dict], dict]) -> None:
        """Lazily apply ``transform`` to every block. The next pass computes and caches the result."""
        self._advance(self._blocks.map(transform))

    def save(self, path: str) -> None:
        """Write the blocks to a new directory and read them from there afterwards. Blocks must hold plain arrays."""
        rows = self._blocks.map(lambda block: (_serialize_block(block),))
        self.spark.createDataFrame(rows, "block binary").write.parquet(path)
        self._replace(_read_blocks(self.spark, path))
        self._n_updates = 0

    def to_table(
        self, to_batch: Callable[[dict], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Convert the blocks to a DataFrame. Materialise it before the blocks are unpersisted."""

        def deserialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pickle.loads(payload.as_py())
                for batch in batches
                for payload in batch["rows"]
            )

        serialized = self._blocks.map(lambda block: (pickle.dumps(to_batch(block)),))
        return self.spark.createDataFrame(serialized, "rows binary").mapInArrow(
            deserialize_batches, schema
        )

    def _collect(self, results: RDD) -> list:
        """Collect the results, then clean up shuffle files and unpersist superseded blocks."""
        collected = results.collect()
        results.cleanShuffleDependencies()
        self._release_superseded()
        return collected

    def _advance(self, blocks: RDD) -> None:
        self._replace(blocks)
        self._n_updates += 1
        if self._n_updates % UPDATES_PER_CHECKPOINT == 0:
            get_shared_dir(self.spark)
            self._blocks.checkpoint()

    def _replace(self, blocks: RDD) -> None:
        self._superseded.append(self._blocks)
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)

    def _release_superseded(self) -> None:
        while self._superseded:
            self._superseded.pop().unpersist()


def add_doubles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.add(left, right, dtype=float)


def merge_by_name(statistics: RDD, merge: Callable) -> RDD:
    """Tree-reduce dictionaries into ``(name, merged value)`` pairs. All must have the same keys in the same order.

    Values are merged in partition order, so rounding is deterministic. A single partition needs no shuffle.
    """
    partials = statistics.mapPartitionsWithIndex(partial(_merge_blocks, merge=merge))
    n_sources = statistics.getNumPartitions()
    n_buckets = math.ceil(min(n_sources, _FAN_IN) / _TASKS_PER_SLOT)
    while n_sources > 1:
        n_sources = math.ceil(n_sources / _FAN_IN)
        shuffled = partials.partitionBy(
            n_sources * n_buckets,
            lambda key: key[1] // _FAN_IN * n_buckets + key[0] % n_buckets,
        )
        partials = shuffled.mapPartitions(partial(_merge_sources, merge=merge))
    return partials.values()


def _merge_blocks(
    source: int, blocks: Iterable[dict], merge: Callable
) -> Iterator[tuple]:
    """Merge one partition's statistics into ``((name index, partition index), (name, value))`` pairs."""
    merged = {}
    for block_stats in blocks:
        merged = (
            {name: merge(merged[name], value) for name, value in block_stats.items()}
            if merged
            else block_stats
        )
    return (((name_idx, source), item) for name_idx, item in enumerate(merged.items()))


def _merge_sources(parts: Iterable[tuple], merge: Callable) -> Iterator[tuple]:
    for key, group in groupby(
        sorted(parts, key=itemgetter(0)),
        lambda part: (part[0][0], part[0][1] // _FAN_IN),
    ):
        names, values = zip(*(item for _, item in group))
        yield key, (names[0], reduce(merge, values))


def _serialize_block(block: dict) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **block)
    return buffer.getvalue()


def _read_blocks(spark: SparkSession, path: str) -> RDD:
    return (
        spark.read.schema("block binary")
        .parquet(path)
        .rdd.map(lambda row: dict(np.load(io.BytesIO(row.block))))
    )
