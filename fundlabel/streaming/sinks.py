"""Idempotent sinks for versioned tables, safe to use when Spark retries a micro-batch after a failure."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fundlabel.operators.ranking import top_k_per_group
from fundlabel.storage.versions import VersionedTable

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class _RocksDBStreamWriter(DataStreamWriter):
    """A writer that defaults to the RocksDB state store. Spark reads this session config only at query start."""

    def __init__(self, stream_df: DataFrame):
        super().__init__(stream_df)
        self._settings = stream_df.sparkSession.conf

    def start(self, *args, **kwargs) -> StreamingQuery:
        if self._settings.get(STATE_STORE_PROVIDER_KEY, None) is not None:
            return super().start(*args, **kwargs)
        self._settings.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
        try:
            return super().start(*args, **kwargs)
        finally:
            self._settings.unset(STATE_STORE_PROVIDER_KEY)


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame], object],
    output_mode: str = "append",
    large_state: bool = False,
) -> DataStreamWriter:
    """Call ``process_batch`` on each micro-batch. The function must be idempotent.

    With ``large_state``, state is stored off-heap in RocksDB unless the session already sets a state store provider.
    """
    writer = _RocksDBStreamWriter(stream_df) if large_state else stream_df.writeStream
    writer = writer.outputMode(output_mode).option("checkpointLocation", checkpoint)
    return writer.foreachBatch(lambda batch_df, _: process_batch(batch_df))


def append_idempotent(
    stream_df: DataFrame,
    checkpoint: str,
    table: VersionedTable,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Transform and append each non-empty micro-batch. Each version records its batch ID, so retries are skipped."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_metadata = {"checkpoint": checkpoint, "batch_id": batch_id}
        if table.current().notes != batch_metadata and not batch_df.isEmpty():
            table.append(transform(batch_df), **batch_metadata)

    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        append_batch
    )


def upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``existing_df`` with ``updates_df`` upserted on ``keys``, scanning each input once."""
    combined_df = updates_df.withColumn("_age", F.lit(0)).unionByName(
        existing_df.withColumn("_age", F.lit(1))
    )
    return top_k_per_group(combined_df, keys, ["_age"], 1).drop("_age", "rank_no")
