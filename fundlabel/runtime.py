"""Spark session setup, the shared work directory, and helpers for checkpointing and parallelism."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_ARROW_BATCH_BYTES = 8 * 2**20

_shared_dir_lock = threading.Lock()


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with the library's defaults, extended or overridden by ``settings``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        ARROW_BATCH_BYTES_KEY: str(MAX_ARROW_BATCH_BYTES),
    }
    return (
        SparkSession.builder.appName("fundlabel")
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python workers, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, MAX_ARROW_BATCH_BYTES)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory deleted at process exit.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="fundlabel-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if not checkpoint_dir:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(table.sparkSession)
    return table.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has at most half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def run_in_parallel[T](spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [future.result() for future in futures]
