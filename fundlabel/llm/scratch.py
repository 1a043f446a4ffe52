"""Context managers that clean up shuffle files and temporary tables to limit the disk usage of long jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from fundlabel.runtime import new_work_dir
from fundlabel.sources.tables import write_and_reload_table

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each action's shuffle files as soon as it finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def short_lived_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to a temporary table, which must not be read after the block exits.

    The tables are written to a new subdirectory of the shared work directory. Only that subdirectory is deleted.
    """
    temp_dir = new_work_dir(spark, "steps")
    table_ids = count()
    try:
        yield lambda df: write_and_reload_table(df, f"{temp_dir}/{next(table_ids)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
