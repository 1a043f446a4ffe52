"""Parallel reader for CSV files of any size, with support for multiline quoted fields.

A task that starts mid-file cannot know whether it is inside a quoted field. It therefore tracks both possible quote
states (``cases``) and writes its lines in segments (``pieces``), each with the boundaries and count of its complete
records under either state. A prefix scan over one summary row per split then resolves each split's actual quote
state and first record number. Only records that span segments are shuffled. Each file is read once and validated
in full before any of its records are emitted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fundlabel.operators.joins import join_lookup
from fundlabel.runtime import limit_arrow_batch_size, materialize, new_work_dir
from fundlabel.sources.decoding import (
    RECORD_TOO_MANY_FIELDS,
    NO_HEADER,
    NOT_UTF8,
    UNCLOSED_QUOTE,
    parse_csv_records,
)
from fundlabel.sources.files import (
    CHANNELS,
    RECORDS_PER_CHUNK,
    HIDDEN_FILE_REASON,
    ChannelConfig,
    find_files,
    file_filter_options,
    with_status,
)
from fundlabel.sources.tables import write_and_reload_table
from fundlabel.storage.filesystem import Folder

_BOM_LENGTH = len("\N{BYTE ORDER MARK}".encode())
# ``before`` and ``through`` count the records started in the split before a segment and up to its end. The segment's
# complete records lie between byte offsets ``start`` and ``stop``; other bytes belong to records that span segments.
_QUOTE_STATE_FIELDS = {
    "before": pa.int64(),
    "through": pa.int64(),
    "start": pa.int32(),
    "stop": pa.int32(),
    "is_open": pa.bool_(),
}
_SEGMENT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["file", "split", "piece_no", "n_bytes", "checksum"], pa.int64()
        ),
        "is_utf8": pa.bool_(),
        "data": pa.binary(),
        "cases": pa.list_(pa.struct(_QUOTE_STATE_FIELDS)),
    }
)
_PARSED_SCHEMA = pa.schema(
    {
        "file": pa.int64(),
        "first_no": pa.int64(),
        "records": pa.list_(pa.list_(pa.string())),
    }
)


@dataclass(frozen=True)
class SplitLimits:
    piece_lines: int = RECORDS_PER_CHUNK
    record_bytes: int = 2**28
    """Maximum record size. To bound task memory, a larger record (e.g. from stray quotes) rejects its file."""


def decode_csv_files(
    spark: SparkSession,
    path: str,
    channel: ChannelConfig = CHANNELS["dataset"],
    limits: SplitLimits = SplitLimits(),
    min_bytes: int = 0,
) -> DataFrame:
    """Decode one CSV file, or all CSV files under a directory, into chunks like those of ``decode_files``.

    Split size is set by ``spark.sql.files.maxPartitionBytes``. ``file_id`` is a hash of the file's path, size and
    lines, and is independent of the splits. A byte order mark is stripped even if the file is not UTF-8.
    If ``min_bytes`` is set, smaller files and hidden files are skipped.
    """
    limit_arrow_batch_size(spark)
    extensions = [] if Folder(spark, path).is_file() else ["csv"]
    listing_df = (
        find_files(spark, path, extensions)
        .drop("content")
        .withColumn("file", F.xxhash64("uri"))
    )
    text_df = spark.read.text(path, lineSep="\n", **file_filter_options(extensions))
    if min_bytes:
        listing_df = listing_df.where(F.col("length") >= min_bytes)
        text_df = text_df.where(F.col("_metadata.file_size") >= min_bytes)
    lines_df = _annotate_quote_state(text_df, channel.separator)
    segments_df = lines_df.mapInArrow(
        partial(_split_into_segments, piece_lines=limits.piece_lines),
        from_arrow_schema(_SEGMENT_SCHEMA),
    )
    segments_df = write_and_reload_table(segments_df, new_work_dir(spark, "csv-pieces"))
    splits_df = materialize(
        _scan_splits(segments_df, listing_df, channel.fallback_charset)
    )

    resolved_df = join_lookup(
        segments_df.drop("n_bytes", "checksum"),
        splits_df.where(F.col("flaw").isNull()),
        ["file", "split"],
    )
    blocks_df = _reassemble_records(resolved_df, limits.record_bytes)
    parsed_df = materialize(
        blocks_df.mapInArrow(
            partial(_parse_record_batches, separator=channel.separator),
            from_arrow_schema(_PARSED_SCHEMA),
        )
    )
    files_df = materialize(
        _validate_files(listing_df, splits_df, parsed_df, limits.record_bytes)
    )
    return with_status(_chunks(files_df, parsed_df), channel.required_headers())


def _annotate_quote_state(text: DataFrame, separator: str) -> DataFrame:
    """Flag whether each line ends inside quotes if it starts outside (``opens``) or inside (``stays_open``) them."""
    escaped_sep = f"\\x{{{ord(separator):x}}}"
    line = F.col("value")
    field_pattern = f'(?:"(?:[^"]++|"")*+"|(?!"))[^{escaped_sep}]*+'
    record_pattern = f"\\A{field_pattern}(?:{escaped_sep}{field_pattern})*+\\z"
    return text.select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        line.cast("binary").alias("line"),
        F.crc32(line).alias("checksum"),
        F.is_valid_utf8(line).alias("is_utf8"),
        (line.contains('"') & ~line.rlike(record_pattern)).alias("opens"),
        (~line.contains('"') | ~F.concat(F.lit('"'), line).rlike(record_pattern)).alias(
            "stays_open"
        ),
    )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], piece_lines: int
) -> Iterator[pa.RecordBatch]:
    split_key, states, segment_no = None, [], 0
    for batch in filter(len, batches):
        split_keys = np.stack(
            [batch["file"].to_numpy(), batch["split"].to_numpy()], axis=1
        )
        split_starts = (
            np.flatnonzero((split_keys[1:] != split_keys[:-1]).any(axis=1)) + 1
        )
        for start, stop in pairwise(
            sorted(
                {*range(0, len(batch), piece_lines), *split_starts.tolist(), len(batch)}
            )
        ):
            if split_key != (split_key := split_keys[start].tolist()):
                states = [
                    {"through": 0, "is_open": is_open} for is_open in (False, True)
                ]
            lines, segment_no = batch[start:stop], segment_no + 1
            states, data = [
                _advance_quote_state(state, lines) for state in states
            ], b"\n".join([*lines["line"].to_pylist(), b""])
            stats = (
                len(data),
                pc.sum(lines["checksum"]).as_py(),
                pc.all(lines["is_utf8"]).as_py(),
            )
            yield pa.record_batch(
                [[value] for value in (*split_key, segment_no, *stats, data, states)],
                _SEGMENT_SCHEMA,
            )


def _advance_quote_state(state: dict, lines: pa.RecordBatch) -> dict:
    """Advance a quote state over a batch of lines. Each line preserves, toggles or overwrites the state."""
    opens, stays_open = (
        lines[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays_open")
    )
    toggle_parity = np.logical_xor.accumulate(np.append(False, opens & ~stays_open))
    last_overwrite_idx = np.maximum.accumulate(
        np.arange(len(toggle_parity)) * np.append(True, opens == stays_open)
    )
    is_open = (np.append(state["is_open"], opens) ^ toggle_parity)[
        last_overwrite_idx
    ] ^ toggle_parity

    offsets = np.append(0, (pc.binary_length(lines["line"]).to_numpy() + 1).cumsum())
    boundaries = offsets[~is_open] if not is_open.all() else offsets[-1:]
    is_blank = pc.is_in(lines["line"], pa.array([b"", b"\r"])).to_numpy(
        zero_copy_only=False
    )
    n_started = state["through"] + np.count_nonzero(~is_open[:-1] & ~is_blank)
    return dict(
        zip(
            _QUOTE_STATE_FIELDS,
            (
                state["through"],
                n_started,
                int(boundaries[0]),
                int(boundaries[-1]),
                bool(is_open[-1]),
            ),
        )
    )


def _scan_splits(
    pieces: DataFrame, listed: DataFrame, fallback_charset: str | None
) -> DataFrame:
    """Resolve each split's ``case_no`` and ``records_before``, and add the file metadata known before parsing."""
    splits_df = pieces.groupBy("file", "split").agg(
        F.max_by("cases.is_open", "piece_no").alias("ends_open"),
        F.max_by("cases.through", "piece_no").alias("n_started"),
        F.max("piece_no").alias("last_piece"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum(F.col("checksum").cast("decimal(20, 0)")).alias("checksum"),
        F.bool_and("is_utf8").alias("is_utf8"),
    )
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    opens = F.col("ends_open")[0]
    stays_open = F.col("ends_open")[1]
    toggle_parity = F.col("flipped")
    last_overwrite = F.last(
        F.when(opens == stays_open, opens != toggle_parity), ignorenulls=True
    ).over(preceding_window)
    scanned_df = (
        splits_df.join(listed.select("file", "length"), "file")
        .withColumn(
            "flipped", F.count_if(opens & ~stays_open).over(preceding_window) % 2 == 1
        )
        .withColumn(
            "case_no",
            (F.coalesce(last_overwrite, F.lit(False)) != toggle_parity).cast("int"),
        )
    )

    charset = F.when(F.bool_and("is_utf8").over(file_window), "utf-8").otherwise(
        fallback_charset
    )
    has_unclosed_quote = F.max_by(F.get("ends_open", "case_no"), "split").over(
        file_window
    )
    # Segments end every line with LF and omit the BOM, so their total size shows if the file lacks a trailing newline.
    lacks_trailing_newline = (
        F.sum("n_bytes").over(file_window) - F.col("length")
    ).isin(1, 1 - _BOM_LENGTH)
    is_last_split = F.col("split") == F.max("split").over(file_window)
    return scanned_df.select(
        "file",
        "split",
        "case_no",
        F.coalesce(
            F.sum(F.get("n_started", "case_no")).over(preceding_window), F.lit(0)
        ).alias("records_before"),
        F.when(lacks_trailing_newline & is_last_split, F.col("last_piece")).alias(
            "padded_piece"
        ),
        F.sum("checksum").over(file_window).alias("checksum"),
        charset.alias("charset"),
        F.when(charset.isNull(), NOT_UTF8)
        .when(has_unclosed_quote, UNCLOSED_QUOTE)
        .alias("flaw"),
    )


def _reassemble_records(pieces: DataFrame, record_bytes: int) -> DataFrame:
    """Return blocks of complete records as ``data``, each starting at record ``first_no`` (the header is 0).

    ``data`` is null for a record that spans segments and exceeds ``record_bytes``.
    """
    state = F.get("cases", "case_no")
    data = F.col("data")
    size = F.length(data) - F.col("piece_no").eqNullSafe(F.col("padded_piece")).cast(
        "int"
    )
    first_record_no, next_record_no = (
        F.col("records_before") + state[name] for name in ("before", "through")
    )

    def build_slice(first_no: Column, start: Column, stop: Column) -> Column:
        slice_data = F.substring(data, start + 1, F.least(stop, size) - start)
        return F.struct(first_no.alias("first_no"), slice_data.alias("data"))

    def explode_slices(*slices: Column) -> DataFrame:
        slices_df = pieces.select(
            "file", "charset", "split", "piece_no", F.inline(F.array(*slices))
        )
        return slices_df.where(F.length(data) > 0)

    record_key = ["file", "charset", "first_no"]
    fragments_df = explode_slices(
        build_slice(first_record_no - 1, F.lit(0), state["start"]),
        build_slice(next_record_no - 1, state["stop"], size),
    )
    is_within_limit = (
        F.sum(F.length(data)).over(Window.partitionBy(*record_key)) <= record_bytes
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("split", "piece_no", data.cast("string").alias("data")))
    )["data"]
    record_data = F.when(
        F.count(data) > 0, F.array_join(sorted_fragments, "").cast("binary")
    ).alias("data")
    reassembled_df = (
        fragments_df.withColumn("data", F.when(is_within_limit, data))
        .groupBy(*record_key)
        .agg(record_data)
    )
    return (
        explode_slices(build_slice(first_record_no, state["start"], state["stop"]))
        .select(*record_key, data)
        .union(reassembled_df)
    )


def _parse_record_batches(
    batches: Iterator[pa.RecordBatch], separator: str
) -> Iterator[pa.RecordBatch]:
    """Parse and yield one block at a time to bound memory, since a block may hold thousands of records."""
    for batch in batches:
        for block in zip(
            *(batch[name] for name in ("file", "first_no", "charset", "data"))
        ):
            file_key, first_no, charset, data = (value.as_py() for value in block)
            records = data and list(
                parse_csv_records(data.decode(charset, errors="replace"), separator)
            )
            yield pa.record_batch([[file_key], [first_no], [records]], _PARSED_SCHEMA)


def _validate_files(
    listed: DataFrame, splits: DataFrame, parsed_df: DataFrame, record_bytes: int
) -> DataFrame:
    """Return one row per file with its rejection reason (``flaw``) or, if valid, its ``header`` and ``n_records``."""
    file_stats_df = parsed_df.groupBy("file").agg(
        F.first(
            F.when(F.col("first_no") == 0, F.get("records", 0)), ignorenulls=True
        ).alias("header"),
        (F.sum(F.array_size("records")) - 1).alias("n_records"),
        F.max(F.array_max(F.transform("records", lambda fields: F.size(fields)))).alias(
            "widest"
        ),
        F.bool_or(F.col("records").isNull()).alias("has_huge_record"),
    )
    rejection_reason = (
        F.when(F.col("is_hidden"), HIDDEN_FILE_REASON)
        .when(F.col("flaw").isNotNull(), F.col("flaw"))
        .when(F.col("has_huge_record"), f"record of more than {record_bytes} bytes")
        .when(F.col("header").isNull(), NO_HEADER)
        .when(F.col("widest") > F.size("header"), RECORD_TOO_MANY_FIELDS)
    )
    scan_results_df = splits.select("file", "checksum", "charset", "flaw").distinct()
    return (
        listed.join(scan_results_df, "file", "left")
        .join(file_stats_df, "file", "left")
        .select(
            "file",
            F.xxhash64("path", "length", "checksum").alias("file_id"),
            F.substring_index("path", "/", -1).alias("file_name"),
            F.col("modificationTime").cast("timestamp_ntz").alias("sent_at"),
            "charset",
            rejection_reason.alias("flaw"),
            *(
                F.when(rejection_reason.isNull(), F.col(name)).alias(name)
                for name in ("header", "n_records")
            ),
        )
    )


def _chunks(files_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return the record blocks of valid files minus the header, plus one empty chunk per empty or rejected file."""
    has_records = F.coalesce("n_records", F.lit(0)) > 0
    first_no = F.col("first_no")
    records = F.when(first_no == 0, F.slice("records", 2, F.size("records"))).otherwise(
        F.col("records")
    )
    blocks_df = parsed_df.select(
        "file",
        F.greatest(first_no, F.lit(1)).alias("first_record_no"),
        records.alias("records"),
    )
    non_empty_df = join_lookup(
        blocks_df.where(F.size("records") > 0), files_df.where(has_records), ["file"]
    )
    empty_df = files_df.where(~has_records).withColumns(
        {"first_record_no": F.lit(1), "records": F.array()}
    )
    return empty_df.unionByName(non_empty_df).drop("file")
