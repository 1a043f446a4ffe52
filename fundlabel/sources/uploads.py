"""Read an upload folder containing a mix of workbooks and CSV files of any size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlabel.runtime import materialize
from fundlabel.sources.csv_splits import decode_csv_files
from fundlabel.sources.files import CHANNELS, decode_files, find_files, list_files

MAX_WHOLE_FILE_BYTES = 64 * 2**20
"""CSV files up to this size are decoded by a single task, which avoids a prefix scan and a shuffle."""


def decode_uploads(
    spark: SparkSession,
    path: str,
    channel: str,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Decode one upload, or all uploads under a folder, into chunks (see ``decode_files``). Each file is read once.

    CSV files larger than ``whole_file_bytes`` are read in parallel splits but still validated as a whole: a single
    invalid UTF-8 byte determines the charset of all records, and a single error rejects them all. The two read paths
    hash files differently, so keep ``whole_file_bytes`` constant for any store that relies on a stable ``file_id``.
    """
    workbooks = list_files(spark, path, channel, "xlsx")
    small_csv_files = list_files(
        spark, path, channel, "csv", max_bytes=whole_file_bytes
    )
    chunks = materialize(decode_files(workbooks.union(small_csv_files)))
    if (
        find_files(spark, path, ["csv"])
        .select("length")
        .filter(F.col("length") > whole_file_bytes)
        .isEmpty()
    ):
        return chunks
    large_csv_chunks = decode_csv_files(
        spark, path, CHANNELS[channel], min_bytes=whole_file_bytes + 1
    )
    return chunks.unionByName(
        large_csv_chunks.withColumns(
            {"channel": F.lit(channel), "file_format": F.lit("csv")}
        )
    )
