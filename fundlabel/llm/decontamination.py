"""Detect benchmark passages in training documents and remove either the passages or the whole documents.

A word is a run of digits, letters (A to Z are lowercased) and non-ASCII characters. A window is a word n-gram of a
benchmark item; a non-empty item with fewer words forms a single shorter window. All window hashes are broadcast,
every n-gram in the corpus is looked up, and each hit is verified byte for byte.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlabel.llm.arrays import HASH_MULTIPLIER, HashIndex, list_array
from fundlabel.llm.mapping import (
    annotate,
    apply_preserving_columns,
    sanitize_text,
    temp_column_name,
)
from fundlabel.llm.texts import ALPHANUMERIC_TABLE, Words
from fundlabel.operators.joins import join_lookup
from fundlabel.runtime import materialize

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


@dataclass(frozen=True)
class OverlapRule:
    window: int = 13
    min_share: Fraction = Fraction(1, 20)
    """A document is contaminated if at least this fraction of its words match, with a minimum of one word."""
    shard_bytes: int = 16 * 2**20
    """Larger benchmarks are broadcast in shards of this many bytes of text, with one corpus scan per shard."""


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated``, replacing existing columns of those names.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``hit_words`` holds the zero-based indices of words
    covered by a matching window, and ``item_ids`` holds the distinct matching item IDs as sorted strings. Null and
    empty texts have no words, in either input. Items with a null ID contribute to ``hit_words`` but are omitted
    from ``item_ids``. Duplicate documents are preserved.
    """
    first_shard, *other_shards = _shard_benchmark(benchmark, rule.shard_bytes)
    overlap_df = _scan_for_overlap(docs, first_shard, rule.window, text_col)
    if other_shards:
        overlap_df = _merge_shard_hits(
            other_shards, overlap_df, docs, rule.window, text_col
        )
    n_hits = F.size("hit_words").cast("long")
    min_share = rule.min_share
    meets_threshold = (
        n_hits * min_share.denominator >= F.col("n_words") * min_share.numerator
    )
    return overlap_df.withColumn("contaminated", (n_hits > 0) & meets_threshold)


def remove_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    text_col: str = "text",
) -> DataFrame:
    """Return the uncontaminated rows with all columns unchanged."""
    return apply_preserving_columns(
        docs,
        text_col,
        lambda df: find_overlap(df, benchmark, rule).filter("NOT contaminated"),
    )


def remove_contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    text_col: str = "text",
) -> DataFrame:
    """Add the ``find_overlap`` columns, plus ``hit_spans`` and ``clean_text``, the text with those spans removed.

    Each span covers a run of consecutive matched words, in code point offsets. Null texts stay null.
    """
    overlap_df = find_overlap(docs, benchmark, rule, text_col)
    has_hits = F.size("hit_words") > 0
    inputs = [
        F.when(has_hits, sanitize_text(text_col)).otherwise(""),
        F.col("hit_words"),
    ]
    cleaned_df = annotate(
        overlap_df,
        inputs,
        lambda: _remove_hit_spans,
        "hit_spans array<struct<start:int,end:int>>, clean_text string",
    )
    return cleaned_df.withColumn(
        "clean_text", F.when(has_hits, F.col("clean_text")).otherwise(F.col(text_col))
    )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items until each shard, excluding its longest item, fits in ``shard_bytes``."""
    item_id = F.col("item_id").cast("string")
    items_df = benchmark.select(
        item_id.alias("item_id"), sanitize_text("text").alias("text")
    ).distinct()
    item_bytes, n_shards = F.octet_length(F.concat_ws(" ", "item_id", "text")), 1
    while True:
        shard = F.pmod(F.xxhash64("item_id", "text"), n_shards)
        shard_sizes_df = items_df.groupBy(shard).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        largest_shard_bytes = shard_sizes_df.agg(F.max("load")).first()[0] or 0
        if largest_shard_bytes <= shard_bytes:
            return [items_df.filter(shard == shard_id) for shard_id in range(n_shards)]
        n_shards = -(-n_shards * largest_shard_bytes // shard_bytes)


def _scan_for_overlap(
    docs: DataFrame, items_df: DataFrame, window: int, text_col: str
) -> DataFrame:
    broadcast_windows = docs.sparkSession.sparkContext.broadcast(
        vars(WindowSet.build(items_df.toArrow(), window))
    )

    def make_scanner():
        windows = WindowSet(**broadcast_windows.value)
        index = HashIndex(windows.hashes)
        return lambda texts: windows.scan(texts, index)

    schema = "n_words long, hit_words array<int>, item_ids array<string>"
    return annotate(docs, [sanitize_text(text_col)], make_scanner, schema)


def _merge_shard_hits(
    shards: list[DataFrame],
    overlap_df: DataFrame,
    docs: DataFrame,
    window: int,
    text_col: str,
) -> DataFrame:
    """Scan one shard at a time, keep only texts with hits, and merge them into ``overlap_df`` on the text's digest."""
    digest_col = temp_column_name("digest")
    shard_hits_col = temp_column_name("more")
    texts_df = docs.select(sanitize_text(text_col).alias("text"))

    def find_shard_hits(items_df: DataFrame) -> DataFrame:
        matched_df = _scan_for_overlap(texts_df, items_df, window, "text").filter(
            F.size("hit_words") > 0
        )
        return materialize(
            matched_df.select(
                F.sha2("text", 256).alias(digest_col), "hit_words", "item_ids"
            ).distinct()
        )

    array_cols = ["hit_words", "item_ids"]
    collected_hits = F.struct(
        *(F.flatten(F.collect_list(name)).alias(name) for name in array_cols)
    )
    hits_df = (
        reduce(DataFrame.union, map(find_shard_hits, shards))
        .groupBy(digest_col)
        .agg(collected_hits.alias(shard_hits_col))
    )
    joined_df = join_lookup(
        overlap_df.withColumn(digest_col, F.sha2(sanitize_text(text_col), 256)),
        hits_df,
        [digest_col],
        "left",
    )
    merged_cols = {
        name: F.sort_array(
            F.array_union(name, F.coalesce(F.col(shard_hits_col)[name], name))
        )
        for name in array_cols
    }
    return joined_df.withColumns(merged_cols).drop(digest_col, shard_hits_col)


def _rolling_hashes(words: Words, max_length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length up to ``max_length`` with the hashes of the n-grams starting at each word."""
    word_hashes = words.hashes()
    hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for length in range(1, max_length + 1):
        hashes = hashes[:-1] * HASH_MULTIPLIER + word_hashes[length - 1 :]
        yield length, hashes


@dataclass(frozen=True)
class WindowSet:
    """All windows of a set of benchmark items, sorted by hash and stored as spans of the normalised text."""

    hashes: np.ndarray
    spans: np.ndarray
    """One (start, end, item index) row per window."""
    data: bytes
    item_ids: list[str | None]
    lengths: frozenset[int]

    @classmethod
    def build(cls, items: pa.Table, window: int) -> "WindowSet":
        words = Words.split(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
        starts, lengths, _ = words.windows(window)
        hashes = np.empty(len(starts), np.uint64)
        for length, ngram_hashes in _rolling_hashes(words, window):
            hashes[lengths == length] = ngram_hashes[starts[lengths == length]]
        spans = np.stack(
            [
                words.bounds[starts],
                words.bounds[starts + lengths],
                words.owners()[starts],
            ],
            axis=1,
        )
        order = np.argsort(hashes)
        distinct_lengths = frozenset(np.unique(lengths).tolist())
        item_ids = items["item_id"].to_pylist()
        return cls(
            hashes[order],
            spans[order].astype(np.int32),
            words.data,
            item_ids,
            distinct_lengths,
        )

    def scan(self, texts: pa.Array, index: HashIndex) -> dict[str, object]:
        words = Words.split(texts, ALPHANUMERIC_TABLE)
        doc_indices = words.owners()
        is_hit = np.zeros(words.offsets[-1], bool)
        item_ids_by_doc = [set() for _ in range(len(texts))]
        match_cache = {}
        for length, hashes in _rolling_hashes(words, max(self.lengths, default=0)):
            if length not in self.lengths:
                continue
            starts = np.flatnonzero(index.find(hashes) >= 0)
            for start in starts[
                doc_indices[starts] == doc_indices[starts + length - 1]
            ].tolist():
                passage = words.data[words.bounds[start] : words.bounds[start + length]]
                if passage not in match_cache:
                    match_cache[passage] = self._items_with(passage, hashes[start])
                if match_cache[passage]:
                    is_hit[start : start + length] = True
                    item_ids_by_doc[doc_indices[start]] |= match_cache[passage]
        hit_positions = np.flatnonzero(is_hit)
        word_indices = (
            hit_positions - words.offsets[doc_indices[hit_positions]]
        ).astype(np.int32)
        return {
            "n_words": words.counts(),
            "hit_words": list_array(
                np.searchsorted(hit_positions, words.offsets), word_indices
            ),
            "item_ids": [sorted(item_ids - {None}) for item_ids in item_ids_by_doc],
        }

    def _items_with(self, passage: bytes, passage_hash: np.uint64) -> set[str | None]:
        candidates = self.spans[
            self.hashes.searchsorted(passage_hash) : self.hashes.searchsorted(
                passage_hash, "right"
            )
        ]
        return {
            self.item_ids[item_index]
            for start, end, item_index in candidates.tolist()
            if self.data[start:end] == passage
        }


def _remove_hit_spans(texts: pa.Array, hit_words: pa.Array) -> dict[str, list]:
    all_spans, clean_texts = [], []
    for text, word_indices in zip(texts.to_pylist(), hit_words.to_pylist()):
        word_spans, hit_set = [
            match.span() for match in _WORD_PATTERN.finditer(text)
        ], set(word_indices)
        starts = [word_spans[i][0] for i in word_indices if i - 1 not in hit_set]
        ends = [word_spans[i][1] for i in word_indices if i + 1 not in hit_set]
        all_spans.append(list(zip(starts, ends)))
        clean_texts.append(
            "".join(
                text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
            )
        )
    return {"hit_spans": all_spans, "clean_text": clean_texts}
