"""Score texts with a suffix tree whose entries table is too large to broadcast.

Only the *head* of the table is broadcast: the entries that were frequent in training, which resolve most lookups,
plus the hot phrases found in a sample of the input. A Bloom filter selects the remaining lookups that might match an
entry. Only those are shuffled, packed by bucket, and joined to the rest of the table; the matches are shuffled back
the same way. This avoids both shuffling the texts and skew from hot keys.

A single lookup returns a phrase's weight for its last token and its backoff for the next token. The end token's
backoff serves as the backoff for the start of the text.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundlabel.llm.arrays import (
    HashIndex,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    count_unique,
)
from fundlabel.llm.bit_filters import build_bloom_filter, might_contain
from fundlabel.llm.mapping import sanitize_text, chunk_slices
from fundlabel.llm.parcels import pack_buckets, unpack_column
from fundlabel.llm.scratch import short_lived_shuffles
from fundlabel.llm.suffix_tree import (
    MAX_PASSES,
    SuffixTreeModel,
    phrases,
    tokenize,
    get_num_passes,
)
from fundlabel.operators.joins import join_lookup
from fundlabel.runtime import materialize, new_work_dir
from fundlabel.sources.tables import write_and_reload_table

BROADCAST_MIN_SHARE = 5e-7
"""Minimum share of training tokens for an entry to be broadcast: at most 1 / share entries per level, 24 bytes each."""
CROWD_SAMPLE = 0.002
"""Fraction of input rows sampled to detect hot phrases. Affects performance only, not the scores."""

_MIN_HOT_KEY_COUNT = 20
_MAX_HOT_KEYS = 100_000
_ENTRIES_PER_BUCKET = 1_000_000
_MAX_BUFFERED_LOOKUPS = 2**20
_SCORE_COLUMNS = ["n_tokens", "n_known", "base_score", "score"]
_SUMS_SCHEMA = "row long, n_tokens long, n_known long, base_score double, score double"
_MESSAGE_SCHEMA = "bucket long, kind int, keys binary, payload binary"
# Message kinds of the shuffled rows, in their sort order within a bucket.
_ENTRIES, _LOOKUPS, _HEAD_SUMS, _FINDS = range(4)


def score_texts(
    model: SuffixTreeModel,
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    head_share: float = BROADCAST_MIN_SHARE,
    max_waves: int = MAX_PASSES,
) -> DataFrame:
    """Return the ``keep`` columns, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

    ``n_known`` counts the tokens seen in training. ``score`` is the log10 probability of the whole text including
    its end token, and ``base_score`` is the same under the root (unigram) model. Null text is treated as empty. Rows
    need no key and may be duplicated. A ``keep`` column with the same name as an output column is replaced by it.
    """
    spark = docs.sparkSession
    max_depth = model.max_depth
    rows = docs.select(F.struct(*keep).alias("kept"), sanitize_text(text).alias("text"))
    entries = model.entries.selectExpr(
        "key", "n", "IF(at_root, weight, 0) AS base", "weight + backoff AS total"
    )
    is_frequent = F.col("n") >= head_share * model.train_tokens
    rare = entries.where(~is_frequent)
    with short_lived_shuffles(spark):
        head = _with_hot_phrases(
            entries.where(is_frequent), rare, _find_hot_phrases(rows, max_depth)
        ).toArrow()
        broadcast = spark.sparkContext.broadcast(
            (head["key"].to_numpy(), _values(head), build_bloom_filter(rare))
        )
    n_tasks = max(
        spark.sparkContext.defaultParallelism, rows.rdd.getNumPartitions() // 2
    )
    n_buckets = max(n_tasks, rare.count() // _ENTRIES_PER_BUCKET)

    sums_schema = StructType(
        [rows.schema["kept"], *StructType.fromDDL(_SUMS_SCHEMA)]
    ).toNullable()
    shuffle_schema = StructType([*sums_schema, *StructType.fromDDL(_MESSAGE_SCHEMA)])
    sums_arrow_schema = to_arrow_schema(sums_schema)
    shuffle_arrow_schema = to_arrow_schema(shuffle_schema)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, bloom_filter = broadcast.value
        return (
            _to_padded_batch(shuffle_arrow_schema, columns)
            for columns in _emit_lookup_requests(
                batches,
                _PhraseScoreTable(keys, values),
                bloom_filter,
                max_depth,
                n_buckets,
            )
        )

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_padded_batch(
                shuffle_arrow_schema,
                _pack_messages(_ENTRIES, b["key"].to_numpy(), _values(b), n_buckets),
            )
            for b in batches
        )

    def resolve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_padded_batch(shuffle_arrow_schema, columns)
            for bucket in _group_by_bucket(batches)
            for columns in _resolve_lookups(bucket, n_buckets)
        )

    def sum_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_padded_batch(sums_arrow_schema, _sum_row_scores(bucket))
            for bucket in _group_by_bucket(batches)
        )

    def map_buckets(df: DataFrame, func: Callable, schema: StructType) -> DataFrame:
        partitioned = df.repartitionById(n_buckets, F.col("bucket").cast("int"))
        return partitioned.sortWithinPartitions("bucket", "kind").mapInArrow(
            func, schema
        )

    def score_pass(pass_index: int) -> DataFrame:
        # Sort by row hash so that a retried task assigns the same row IDs.
        row_hash = F.xxhash64(F.to_json("kept"), "text")
        sorted_rows = rows.where(
            F.pmod(row_hash, n_passes) == pass_index
        ).sortWithinPartitions(row_hash)
        requests = sorted_rows.withColumn(
            "row", F.monotonically_increasing_id()
        ).mapInArrow(emit_requests, shuffle_schema)
        responses = map_buckets(
            requests.union(rare.mapInArrow(emit_entries, shuffle_schema)),
            resolve_requests,
            shuffle_schema,
        )
        return write_and_reload_table(
            map_buckets(responses, sum_scores, sums_schema),
            new_work_dir(spark, "text-scores"),
        )

    n_passes = get_num_passes(model.train_tokens, max_waves)
    unseen_log_prob = model.unseen
    with short_lived_shuffles(spark):
        scored = reduce(DataFrame.union, map(score_pass, range(n_passes)))
    return scored.select(
        *(
            F.col("kept")[name].alias(name)
            for name in keep
            if name not in _SCORE_COLUMNS
        ),
        *_SCORE_COLUMNS[:2],
        *(
            (F.col("n_tokens") * unseen_log_prob + F.col(name)).alias(name)
            for name in _SCORE_COLUMNS[2:]
        ),
    )


class _PhraseScoreTable:
    """Task-local lookup table from phrase key to its contributions to the base score and the score."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = keys.view(np.uint64).argsort()
        self._index = HashIndex(keys.view(np.uint64)[order])
        self._values = values.reshape(-1, 2)[order]

    def find(self, keys: np.ndarray) -> np.ndarray:
        return self._index.find(keys.view(np.uint64))

    def sums(
        self, positions: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matched rows and their (n_known, base_score, score) sums. Lookups must be contiguous by row."""
        values = self._values.take(positions[positions >= 0], axis=0)
        rows = rows[positions >= 0]
        offsets = run_offsets(rows)
        n_known = row_sums(values[:, 0] > 0, offsets, float)
        return rows[offsets[:-1]], np.column_stack([n_known, row_sums(values, offsets)])


def _emit_lookup_requests(
    batches: Iterator[pa.RecordBatch],
    head: _PhraseScoreTable,
    bloom_filter: np.ndarray,
    depth: int,
    n_buckets: int,
) -> Iterator:
    """Yield each row's partial scores from the broadcast head, and packed requests for the unresolved lookups."""
    buffer = [np.empty((2, 0), np.int64)]
    for rows in (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
    ):
        (tokens, offsets), row_ids = tokenize(rows["text"]), rows["row"].to_numpy()
        token_rows = offsets_to_row_indices(offsets)
        sums = np.zeros((len(rows), 3))
        for keys, is_valid in islice(phrases(tokens), depth + 1):
            keys = keys[is_valid]
            phrase_rows = token_rows[is_valid]
            matched_rows, head_sums = head.sums(
                positions := head.find(keys), phrase_rows
            )
            sums[matched_rows] += head_sums
            pending = np.flatnonzero(positions < 0)
            pending = pending[might_contain(bloom_filter, keys[pending])]
            buffer.append(np.stack([keys[pending], row_ids[phrase_rows[pending]]]))
        columns = {
            "kept": rows["kept"],
            "n_tokens": np.diff(offsets),
            **_to_score_columns(row_ids, sums),
        }
        yield {
            **columns,
            "bucket": row_ids % n_buckets,
            "kind": np.full(len(rows), _HEAD_SUMS),
        }
        if sum(lookups.shape[1] for lookups in buffer) >= _MAX_BUFFERED_LOOKUPS:
            yield _pack_messages(_LOOKUPS, *np.hstack(buffer), n_buckets)
            del buffer[1:]
    yield _pack_messages(_LOOKUPS, *np.hstack(buffer), n_buckets)


def _group_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[tuple[int, pa.RecordBatch]]]:
    """Group rows sorted by bucket and kind into one iterator of (kind, batch) pairs per bucket."""

    def split_runs(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        return [
            batch[a:b]
            for a, b in pairwise(
                run_offsets(batch["bucket"].to_numpy(), batch["kind"].to_numpy())
            )
        ]

    for _, group in groupby(
        (run for batch in batches for run in split_runs(batch)),
        lambda run: run["bucket"][0].as_py(),
    ):
        yield ((run["kind"][0].as_py(), run) for run in group)


def _resolve_lookups(
    bucket: Iterator[tuple[int, pa.RecordBatch]], n_buckets: int
) -> Iterator[dict]:
    """Hash join one bucket: load its entries into memory, then probe them with the streamed lookups."""
    keys, values, entries = [], [], None
    for kind, rows in bucket:
        if kind == _ENTRIES:
            keys.append(unpack_column(rows["keys"]))
            values.append(unpack_column(rows["payload"], np.float64))
        elif kind == _HEAD_SUMS:
            yield dict(zip(rows.column_names, rows.columns))
        elif keys:
            entries = entries or _PhraseScoreTable(
                np.concatenate(keys), np.concatenate(values)
            )
            matches = entries.sums(
                entries.find(unpack_column(rows["keys"])),
                unpack_column(rows["payload"]),
            )
            yield _pack_messages(_FINDS, *matches, n_buckets)


def _sum_row_scores(bucket: Iterator[tuple[int, pa.RecordBatch]]) -> dict:
    """Load a bucket's rows, without their texts, into memory and add the scores of the streamed matches."""
    kind_groups = (group for _, group in groupby(bucket, lambda run: run[0]))
    rows = pa.concat_batches([run for _, run in next(kind_groups)]).sort_by("row")
    row_ids = rows["row"].to_numpy()
    sums = np.column_stack([rows[name] for name in _SCORE_COLUMNS[1:]])
    for _, matches in next(kind_groups, ()):
        positions = np.searchsorted(row_ids, unpack_column(matches["keys"]))
        for column, values in enumerate(
            unpack_column(matches["payload"], np.float64).reshape(-1, 3).T
        ):
            sums[:, column] += np.bincount(positions, values, len(rows))
    return {
        "kept": rows["kept"],
        "n_tokens": rows["n_tokens"],
        **_to_score_columns(row_ids, sums),
    }


def _find_hot_phrases(rows: DataFrame, max_depth: int) -> DataFrame:
    """Return the ``key`` of the most frequent phrases in a sample of the rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in chunk_slices(batch["text"])
        ):
            for keys, is_valid in islice(phrases(tokenize(texts)[0]), max_depth + 1):
                keys, counts = count_unique(keys[is_valid])
                yield pa.record_batch(
                    {"key": keys[counts > 1], "n": counts[counts > 1]}
                )

    partial_counts = (
        rows.select("text")
        .sample(CROWD_SAMPLE, seed=0)
        .mapInArrow(count_partition, "key long, n long")
    )
    hot_keys = (
        partial_counts.groupBy("key")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= _MIN_HOT_KEY_COUNT)
    )
    return materialize(hot_keys.orderBy(F.desc("n")).limit(_MAX_HOT_KEYS).select("key"))


def _with_hot_phrases(
    frequent: DataFrame, rare: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Add hot phrases to the frequent entries, zero-filling missing ones in case of Bloom filter false positives."""
    combined = frequent.unionByName(join_lookup(rare, hot_keys, ["key"])).unionByName(
        hot_keys, allowMissingColumns=True
    )
    return (
        combined.groupBy("key")
        .agg(*(F.max(name).alias(name) for name in ("base", "total")))
        .fillna(0)
    )


def _values(entries: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([entries["base"], entries["total"]])


def _pack_messages(
    kind: int, keys: np.ndarray, payload: np.ndarray, n_buckets: int
) -> dict:
    packed = pack_buckets(keys, n_buckets, keys=keys, payload=payload)
    return {**packed, "kind": np.full(len(packed["bucket"]), kind)}


def _to_score_columns(row_ids: np.ndarray, sums: np.ndarray) -> dict:
    return {
        "row": row_ids,
        "n_known": sums[:, 0].astype(np.int64),
        "base_score": sums[:, 1],
        "score": sums[:, 2],
    }


def _to_padded_batch(layout: pa.Schema, columns: dict) -> pa.RecordBatch:
    """Build a record batch with the schema ``layout``, filling missing columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    arrays = [
        (
            pa.array(columns[f.name], f.type)
            if f.name in columns
            else pa.nulls(n_rows, f.type)
        )
        for f in layout
    ]
    return pa.record_batch(arrays, layout)
