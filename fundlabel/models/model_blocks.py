"""Cached blocks paired with a *model*: named arrays that are too large to collect to the driver on every pass."""

from collections.abc import Callable

import numpy as np
from pyspark import RDD, StorageLevel

from fundlabel.models.blocks import (
    UPDATES_PER_CHECKPOINT,
    CachedBlocks,
    Sums,
    add_doubles,
    merge_by_name,
)
from fundlabel.runtime import get_shared_dir


class BlocksWithModel(CachedBlocks):
    """Stores the model as one cached and checkpointed partition, which tasks fetch from the executor that holds it."""

    _model: RDD | None = None

    def __exit__(self, *_) -> None:
        if self._model:
            self._superseded.append(self._model)
        super().__exit__()

    def start(self, init_model: Callable[[], Sums]) -> None:
        self._keep(
            self.spark.sparkContext.parallelize([None], 1).map(lambda _: init_model())
        )

    def step(
        self,
        update_block: Callable[[dict, Sums], dict],
        compute_stats: Callable[[dict], Sums],
        update_model: Callable[[Sums, Sums], Sums],
    ) -> None:
        """Run one pass: update each block from the model, then the model from the new blocks' summed statistics."""
        self._advance(
            self._blocks.cartesian(self._model).map(lambda pair: update_block(*pair))
        )
        if self._n_updates % UPDATES_PER_CHECKPOINT == 0:
            # Force the block checkpoint: a job writes only the last one in its lineage, which would be the model's.
            self._blocks.count()
        sums = merge_by_name(self._blocks.map(compute_stats), add_doubles)
        if sums.getNumPartitions() > 1:
            sums = sums.partitionBy(1, lambda _: 0)
        self._keep(
            sums.glom()
            .cartesian(self._model)
            .map(lambda pair: update_model(pair[1], dict(pair[0])))
        )
        sums.cleanShuffleDependencies()
        self._release_superseded()

    def measure(self, compute_stats: Callable[[dict, Sums], Sums]) -> Sums:
        """Like ``sum``, but for small statistics that depend on both a block and the model."""
        block_stats = self._blocks.cartesian(self._model).map(
            lambda pair: compute_stats(*pair)
        )
        return dict(self._collect(merge_by_name(block_stats, add_doubles)))

    def fetch(self, name: str) -> np.ndarray:
        """Collect one of the model's arrays to the driver."""
        return self._model.map(lambda model: model[name]).collect()[0]

    def _keep(self, model: RDD) -> None:
        if self._model:
            self._superseded.append(self._model)
        self._model = model.persist(StorageLevel.MEMORY_AND_DISK)
        get_shared_dir(self.spark)
        model.checkpoint()
        model.count()
