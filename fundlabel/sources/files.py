"""Read raw CSV files and workbooks into DataFrames.

A *file table* has one row per file with at least ``file_id``, ``channel``, ``file_format`` and ``file_bytes``.
``decode_files`` parses it into *chunks* of string cells, in parallel across files. All later steps, from header
validation to column selection, are column expressions over the chunks and require no shuffle.
``csv_splits`` produces the same chunks for CSV files that are too large to fit in a file table row.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructType

from fundlabel.functions.vectors import string_array_literal
from fundlabel.runtime import create_local_df
from fundlabel.schema import FILE_HEADERS, RECORD_COLUMNS, TARGETS, TEXT_COLUMN
from fundlabel.sources.decoding import (
    NO_HEADER,
    UnreadableFileError,
    csv_rows,
    detect_charset,
    workbook_rows,
)
from fundlabel.storage.filesystem import Folder

FORMATS = ("xlsx", "csv")
RECORDS_PER_CHUNK = 5_000
MAX_BUFFER_BYTES = 64 * 2**20
HIDDEN_FILE_REASON = "hidden: its name or folder starts with a dot or an underscore"


@dataclass(frozen=True)
class ChannelConfig:
    """Parsing options and required record columns for the files of an ingestion channel."""

    separator: str
    fallback_charset: str | None
    sheet_index: int
    required: tuple[str, ...]

    def required_headers(self) -> Column:
        return string_array_literal([FILE_HEADERS[column] for column in self.required])


CHANNELS = {
    "dataset": ChannelConfig(
        separator=",",
        fallback_charset=None,
        sheet_index=2,
        required=(TEXT_COLUMN, *TARGETS),
    ),
    "predict": ChannelConfig(
        separator=";",
        fallback_charset="iso-8859-1",
        sheet_index=0,
        required=(TEXT_COLUMN,),
    ),
    "retrain": ChannelConfig(
        separator=";",
        fallback_charset="iso-8859-1",
        sheet_index=0,
        required=(TEXT_COLUMN, *TARGETS),
    ),
}

_ROW_TYPE = pa.list_(pa.string())
_CHUNK_METADATA_SCHEMA = pa.schema(
    {
        "charset": pa.string(),
        "flaw": pa.string(),
        "header": _ROW_TYPE,
        "n_records": pa.int64(),
        "first_record_no": pa.int64(),
    }
)


def list_files(
    spark: SparkSession,
    path: str,
    channel: str,
    file_format: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Build the file table for a single file or all files under a folder, assigning them to one channel.

    The format is inferred from the extension, and files in other formats than the requested one are not opened.
    Spark also skips empty files and hidden files (the file or a parent folder starts with a dot or an
    underscore). These are still listed so that they can be reported: empty files with zero-length content, hidden
    files with null content. ``file_id`` is a hash of path and content, so it is stable across reads of the same
    file. Files larger than ``max_bytes`` are excluded without being opened.
    """
    extensions = [file_format] if file_format else FORMATS
    return find_files(spark, path, extensions, max_bytes).select(
        F.xxhash64("path", "content").alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.lit(channel).alias("channel"),
        _file_extension().alias("file_format"),
        F.col("modificationTime").cast("timestamp_ntz").alias("sent_at"),
        F.col("content").alias("file_bytes"),
    )


def file_filter_options(extensions: Sequence[str]) -> dict[str, object]:
    """Return Spark reader options that match the given extensions recursively and case-insensitively."""
    glob_patterns = (
        "".join(f"[{letter}{letter.upper()}]" for letter in extension)
        for extension in extensions
    )
    return {
        "recursiveFileLookup": True,
        "pathGlobFilter": f"*.{{{','.join(glob_patterns)}}}" if extensions else "*",
    }


def find_files(
    spark: SparkSession,
    path: str,
    extensions: Sequence[str],
    max_bytes: int | None = None,
) -> DataFrame:
    """Return Spark's ``binaryFile`` table with a ``uri`` column, plus the empty and hidden files that Spark skips.

    If ``extensions`` is empty, all file names match. A file is opened only if its ``content`` is selected. Files
    larger than ``max_bytes`` are not listed.
    """
    binary_df = spark.read.load(
        path, format="binaryFile", **file_filter_options(extensions)
    )
    listed_df = create_local_df(
        spark,
        ((unquote(uri), b"") for uri in binary_df.inputFiles()),
        "path string, content binary",
    )
    empty_df = listed_df.withColumn(
        "path", F.regexp_replace("path", "^([^/]*:)///", "$1/")
    ).join(binary_df, "path", "left_anti")
    hidden_df = create_local_df(
        spark, zip(Folder(spark, path).hidden_files()), "path string"
    )
    filtered_df = (
        binary_df
        if max_bytes is None
        else binary_df.where(F.col("length") <= max_bytes)
    )
    files = filtered_df.withColumn("uri", F.col("_metadata.file_path")).unionByName(
        empty_df, allowMissingColumns=True
    )
    files = files.unionByName(
        hidden_df.withColumn("is_hidden", F.lit(True)), allowMissingColumns=True
    )
    return files.where(_file_extension().isin(*extensions)) if extensions else files


def _file_extension() -> Column:
    return F.lower(F.substring_index("path", ".", -1))


def decode_files(
    files: DataFrame,
    channels: Mapping[str, ChannelConfig] = CHANNELS,
    held_bytes: int = MAX_BUFFER_BYTES,
) -> DataFrame:
    """Decode and validate a batch or streaming file table. Every file produces at least one chunk.

    Each chunk carries the file's columns except ``file_bytes``. It adds the file's ``charset``, ``header``,
    ``n_records``, ``status`` (accepted, missing_columns or unreadable), ``missing_headers`` and ``flaw``, and
    contains up to ``RECORDS_PER_CHUNK`` ``records`` starting at ``first_record_no``.

    A small workbook can decompress into a very large number of cells. Each task buffers up to ``held_bytes`` of
    them, in addition to the chunks it is processing. Larger files are read twice: once to validate them and once
    to emit their records.
    """
    schema = StructType(
        [*files.drop("file_bytes").schema, *from_arrow_schema(_CHUNK_METADATA_SCHEMA)]
    )
    schema = schema.add("records", ArrayType(ArrayType(StringType())))
    chunks = files.mapInArrow(
        partial(_decode_batches, channels=dict(channels), held_bytes=held_bytes), schema
    )
    required = (
        F.when(F.col("channel") == name, channel.required_headers())
        for name, channel in channels.items()
    )
    return with_status(chunks, F.coalesce(*required))


def with_status(chunks: DataFrame, required: Column) -> DataFrame:
    """Add ``missing_headers`` and ``status``, derived from each chunk's ``flaw`` and ``header``."""
    missing_headers = F.nullif(
        F.array_join(F.array_except(required, "header"), ","), F.lit("")
    )
    status = (
        F.when(F.col("flaw").isNotNull(), "unreadable")
        .when(F.col("missing_headers").isNotNull(), "missing_columns")
        .otherwise("accepted")
    )
    return chunks.withColumn("missing_headers", missing_headers).withColumn(
        "status", status
    )


def repartition_large_files(chunks: DataFrame) -> DataFrame:
    """Repartition all but the first chunk of each file, since a single task decodes it. Scans the input twice."""
    is_first = F.col("first_record_no") == 1
    return chunks.where(is_first).unionByName(
        chunks.where(~is_first).repartition("file_id", "first_record_no")
    )


def is_accepted() -> Column:
    return F.col("status") == "accepted"


def rejection_reason() -> Column:
    """Return the reason a chunk's file was rejected, or null if it was accepted."""
    return F.coalesce("flaw", F.concat(F.lit("missing columns: "), "missing_headers"))


def build_file_report(chunks: DataFrame) -> DataFrame:
    """Return one row per file with its validation result."""
    return chunks.where(F.col("first_record_no") == 1).drop(
        "first_record_no", "records"
    )


def get_rejected_files(chunks: DataFrame) -> DataFrame:
    """Return one row per rejected file with the rejection reason."""
    rejected_df = build_file_report(chunks).where(~is_accepted())
    return rejected_df.select(
        "file_id", "file_name", "status", rejection_reason().alias("reason")
    )


def extract_records(
    chunks: DataFrame, keep: Sequence[str] = (), outer: bool = False
) -> DataFrame:
    """Explode chunks into one row per record: ``file_id``, 1-based ``record_no``, ``keep`` and the record columns.

    Record columns are matched by exact header name. A duplicate header resolves to its first occurrence, and a
    missing header yields nulls. Include ``cells`` in ``keep`` to get the raw record. With ``outer``, an empty
    chunk produces one row with a null ``record_no``.
    """
    column_indices = F.array(
        *(F.array_position("header", header) - 1 for header in FILE_HEADERS.values())
    )
    explode = F.posexplode_outer if outer else F.posexplode
    records = chunks.withColumn("places", column_indices.cast("array<int>")).select(
        "*", explode("records").alias("offset", "cells")
    )
    return records.select(
        "file_id",
        (F.col("first_record_no") + F.col("offset")).alias("record_no"),
        *keep,
        *(
            F.get("cells", F.get("places", i)).alias(name)
            for i, name in enumerate(RECORD_COLUMNS)
        ),
    )


def extract_accepted_records(chunks: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``extract_records`` to the files that passed validation."""
    return extract_records(chunks.where(is_accepted()), keep)


def preview_files(chunks: DataFrame, n_records: int = 10) -> DataFrame:
    """Return the first ``n_records`` records of each accepted file, with the file name."""
    leading_chunks = chunks.where(F.col("first_record_no") <= n_records)
    return extract_accepted_records(leading_chunks, ["file_name"]).where(
        F.col("record_no") <= n_records
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch],
    channels: dict[str, ChannelConfig],
    held_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with their file's columns, flushing once about ``RECORDS_PER_CHUNK`` records are buffered."""
    for batch in batches:
        file_columns = batch.drop_columns("file_bytes")
        file_infos = batch.select(["channel", "file_format"]).to_pylist()
        file_indices, chunks, n_buffered = [], [], 0
        for i, (info, content) in enumerate(zip(file_infos, batch["file_bytes"])):
            for chunk in _decode_file_chunks(
                content.as_py(),
                info["file_format"],
                channels[info["channel"]],
                held_bytes,
            ):
                if n_buffered >= RECORDS_PER_CHUNK:
                    yield _build_chunk_batch(file_columns.take(file_indices), chunks)
                    file_indices, chunks, n_buffered = [], [], 0
                file_indices.append(i)
                chunks.append(chunk)
                n_buffered += len(chunk["records"])
        if chunks:
            yield _build_chunk_batch(file_columns.take(file_indices), chunks)


def _build_chunk_batch(
    file_columns: pa.RecordBatch, chunks: list[dict]
) -> pa.RecordBatch:
    metadata = pa.RecordBatch.from_pylist(chunks, _CHUNK_METADATA_SCHEMA)
    record_arrays = [chunk["records"] for chunk in chunks]
    records = pa.ListArray.from_arrays(
        [0, *accumulate(map(len, record_arrays))], pa.concat_arrays(record_arrays)
    )
    names = [*file_columns.column_names, *metadata.column_names, "records"]
    return pa.record_batch([*file_columns.columns, *metadata.columns, records], names)


def _decode_file_chunks(
    content: bytes | None, file_format: str, channel: ChannelConfig, held_bytes: int
) -> Iterator[dict]:
    """Yield all chunks of one file. The whole file is parsed first, since an error on any line rejects it."""
    charset = None
    empty_records = pa.array([], _ROW_TYPE)
    buffered, n_records, n_bytes = [], 0, 0
    try:
        if content is None:
            raise UnreadableFileError(HIDDEN_FILE_REASON)
        if file_format == "csv":
            charset = detect_charset(content, channel.fallback_charset)
            read_rows = partial(csv_rows, content, charset, channel.separator)
        else:
            read_rows = partial(workbook_rows, content, channel.sheet_index)
        header = next(rows := read_rows(), None)
        if header is None:
            raise UnreadableFileError(NO_HEADER)
        for records in _pieces(rows):
            # Pad the header, since a sheet may have values to the right of its last header cell.
            header += [None] * (
                int(records.value_lengths().to_numpy().max()) - len(header)
            )
            n_records, n_bytes = n_records + len(records), n_bytes + records.nbytes
            buffered = [*buffered, records] if n_bytes <= held_bytes else []
    except UnreadableFileError as error:
        yield {
            "charset": charset,
            "flaw": str(error),
            "first_record_no": 1,
            "records": empty_records,
        }
        return
    metadata = {"charset": charset, "header": header, "n_records": n_records}
    record_arrays = (
        _pieces(islice(read_rows(), 1, None))
        if n_bytes > held_bytes
        else buffered or [empty_records]
    )
    for i, records in enumerate(record_arrays):
        yield {
            **metadata,
            "first_record_no": i * RECORDS_PER_CHUNK + 1,
            "records": records,
        }


def _pieces(rows: Iterator[list]) -> Iterator[pa.ListArray]:
    return (pa.array(batch, _ROW_TYPE) for batch in batched(rows, RECORDS_PER_CHUNK))
