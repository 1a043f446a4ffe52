"""Checkpoints for a long-running fit, so that another session can resume it.

The folder holds a journal with one small entry per step, and the tables that entries refer to. An entry is written
atomically, and only after its tables are complete, so a partial checkpoint is never read. Nothing is overwritten
or deleted; remove the folder once the model is saved. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fundlabel.storage.filesystem import Folder
from fundlabel.storage.versions import new_part_name

_IDENTITY_FILE = "fit.json"


class CheckpointMismatchError(ValueError):
    """Raised when the checkpoint was written for different data or settings."""


class FitCheckpoint:
    """Append-only journal of a fit's progress.

    ``after_round`` is called with each round's number once that round is saved. It may stop the fit by raising.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        after_round: Callable[[int], None] = lambda round_no: None,
    ):
        self.after_round = after_round
        self._folder = Folder(spark, path)
        self._n_entries = 0

    def resume(
        self, fit_metadata: Mapping[str, object]
    ) -> Iterator[dict[str, np.ndarray]]:
        """Store ``fit_metadata``, or validate it against the stored copy, then yield the journal entries in order.

        The iterator must be exhausted before calling ``add``.
        """
        if not self._folder.exists(_IDENTITY_FILE):
            self._folder.create(_IDENTITY_FILE, json.dumps(fit_metadata).encode())
        stored = json.loads(self._folder.read(_IDENTITY_FILE))
        expected = json.loads(json.dumps(fit_metadata))
        if mismatched_keys := [
            name for name in expected if expected[name] != stored.get(name)
        ]:
            raise CheckpointMismatchError(
                f"The progress in {self._folder.path} is of a fit with other {', '.join(mismatched_keys)}."
            )
        self._n_entries = 0
        while self._folder.exists(name := self._next_entry()):
            self._n_entries += 1
            yield self._folder.read_arrays(name)

    def add(self, entry: Mapping[str, object]) -> None:
        self._folder.create_arrays(self._next_entry(), entry)
        self._n_entries += 1

    def table_path(self, part: str) -> str:
        return f"{self._folder.path}/tables/{part}"

    def kept_table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Compute and save a table on the first attempt, then read it back so all attempts see bit-identical data."""
        if not self._folder.exists(name):
            compute().write.parquet(self.table_path(part := new_part_name()))
            self._folder.create(name, part.encode())
        return self._folder.spark.read.parquet(
            self.table_path(self._folder.read(name).decode())
        )

    def _next_entry(self) -> str:
        return f"journal/{self._n_entries:06d}.npz"
