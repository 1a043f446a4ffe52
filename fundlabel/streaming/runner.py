"""Helpers for streaming from Parquet directories and running jobs over all available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fundlabel.storage.filesystem import Folder


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories using an explicit schema."""
    return spark.readStream.schema(schema).parquet(path, recursiveFileLookup=True)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a query from its checkpoint, process all available data and wait for it to terminate."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_table(
    table: DataFrame,
    build_writer: Callable[[DataFrame, str], DataStreamWriter],
    path: str,
    n_deliveries: int = 3,
) -> None:
    """Replay a stored table through ``build_writer(stream, checkpoint)`` for a backfill or a test run.

    Rows are split round-robin into ``n_deliveries`` batches, so each batch mixes early and late rows and resent rows
    land in different batches. The query stops after each batch and restarts from its checkpoint for the next.
    """
    spark = table.sparkSession
    folder = Folder(spark, path)
    batched_df = table.withColumn(
        "delivery", F.monotonically_increasing_id() % n_deliveries
    )
    batched_df.write.partitionBy("delivery").parquet(f"{path}/waiting")
    folder.make_subfolder("inbox")
    for batch_index in range(n_deliveries):
        if folder.exists(staging_dir := f"waiting/delivery={batch_index}"):
            folder.move(staging_dir, f"inbox/{batch_index}")
        run_available_now(
            build_writer(
                read_parquet_stream(spark, f"{path}/inbox", table.schema),
                f"{path}/checkpoint",
            )
        )
