"""Shuffle-free token-to-vector lookup for Spark tasks.

If the shared directory is a mounted volume, tasks write the table there as Arrow files and memory-map them. The
driver only collects the file paths, and all Python workers on a node share one copy. Files on HDFS or in an object
store cannot be memory-mapped, so in that case the table is broadcast and a lower size limit applies.
"""

import atexit
import os
import shutil
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fundlabel.functions.matrices import to_matrix
from fundlabel.runtime import new_work_dir, get_shared_dir
from fundlabel.storage.filesystem import Folder

# 128 MB of 32-bit floats: about 330,000 tokens of 100 dimensions.
BROADCAST_VALUES = 2**25
# 1 GB, held in the OS page cache rather than in per-process memory.
MAX_MMAP_VALUES = 2**28


@dataclass
class VectorLookup:
    """Task-side handle to a table of ``token`` and ``vector``, backed by Arrow files or a broadcast variable."""

    schema: pa.Schema
    files: list[str]
    broadcast: Broadcast | None = None

    def among(self, tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the sorted, distinct tokens that have a vector, and a matrix with one row per token."""
        matches = self._table.filter(
            pc.is_in(self._table["token"], tokens, skip_nulls=True)
        ).combine_chunks()
        order = pc.sort_indices(known_tokens := matches["token"].combine_chunks())
        return known_tokens.take(order), to_matrix(matches["vector"])[order.to_numpy()]

    @cached_property
    def _table(self) -> pa.Table:
        if self.broadcast:
            return self.broadcast.value
        partitions = [
            pa.ipc.open_file(pa.memory_map(path)).read_all() for path in self.files
        ]
        return pa.concat_tables(partitions or [self.schema.empty_table()])


def fits_lookup(spark: SparkSession, n_values: int, limit: int | None = None) -> bool:
    """Check whether ``n_values`` fits the size limit. The default depends on whether memory mapping is available."""
    if limit is None:
        limit = (
            MAX_MMAP_VALUES
            if Folder(spark, get_shared_dir(spark)).mounted_path()
            else BROADCAST_VALUES
        )
    return n_values <= limit


def build_vector_lookup(
    table: DataFrame, until: ExitStack | None = None
) -> VectorLookup:
    """Materialize a table for all tasks. Its files are deleted when ``until`` closes, or by default at process exit."""
    spark = table.sparkSession
    schema = to_arrow_schema(table.schema)
    folder = Folder(spark, new_work_dir(spark, "vectors")).mounted_path()
    if not folder:
        return VectorLookup(schema, [], spark.sparkContext.broadcast(table.toArrow()))
    os.makedirs(folder)
    (until.callback if until else atexit.register)(
        shutil.rmtree, folder, ignore_errors=True
    )
    written_files = table.mapInArrow(
        partial(_write_partition_file, folder=folder), "path string"
    ).collect()
    return VectorLookup(schema, [row.path for row in written_files])


def _write_partition_file(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition to an Arrow file unique to this task attempt, yielding its path only after the write completes."""
    if (first_batch := next(batches, None)) is not None:
        path = f"{folder}/{uuid.uuid4().hex}.arrow"
        with pa.OSFile(path, "wb") as sink, pa.ipc.new_file(
            sink, first_batch.schema
        ) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
        yield pa.record_batch({"path": [path]})
