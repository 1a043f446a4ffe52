"""Bounded, deterministic sampling of labelled documents for classifier training."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlabel.llm.arrays import combine_hashes
from fundlabel.llm.mapping import sanitize_text, chunk_slices
from fundlabel.llm.texts import WHITESPACE_TABLE, Words
from fundlabel.operators.joins import join_lookup

_SKETCH_STARTS = np.arange(4, dtype=np.uint64) << 62
_SKETCH_PAIRS = 6


@dataclass(frozen=True)
class SampleSize:
    """Per-label row and byte limits for a sample. Each label's first text is included regardless of its length."""

    rows: int
    bytes: int
    long_share: float = 0.25
    """Texts larger than this fraction of the byte limit are sampled last, so they do not displace many shorter ones."""


def sample_texts_per_label(
    docs: DataFrame,
    label_col: Column | None,
    size: SampleSize,
    key_col: str,
    text_col: str,
    seed: int,
) -> DataFrame:
    """Return a stratified sample of full texts as (label, label_rows, draw, text).

    If ``label_col`` is None, all documents form one stratum. ``label_rows`` is the label's total document count.
    Rows are sampled by key hash, so only sampled texts are shuffled and the result does not depend on partitioning.
    Rows with a null label are excluded, and every other label gets at least one text. Duplicate keys are
    deduplicated, keeping the lexicographically smallest text.
    """
    texts_df = docs.select(
        key_col, F.lit(0) if label_col is None else label_col, sanitize_text(text_col)
    ).toDF("key", "label", "text")
    counted_df = (
        texts_df.withColumn("label_rows", F.lit(texts_df.count()))
        if label_col is None
        else _with_label_counts(texts_df)
    )
    return _truncate_to_sample_size(_sample_rows(counted_df, size, seed), size)


@dataclass(frozen=True)
class BinarySample:
    """An in-memory sample of texts labelled 0 or 1."""

    texts: pa.Array
    labels: np.ndarray
    prior_shift: float
    """Offset added to log odds learned on the sample, to correct for oversampling the minority class."""

    @classmethod
    def draw(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str,
        size: SampleSize,
        key_col: str,
        text_col: str,
        seed: int,
    ) -> "BinarySample":
        """Sample like ``sample_texts_per_label``, with labels from a separate table.

        Label values other than 0 and 1 are treated as null.
        """
        texts_df = docs.select(
            F.col(key_col).alias("key"), sanitize_text(text_col).alias("text")
        )
        labels_df = labels.select(
            F.col(key_col).alias("key"), F.col(label_col).try_cast("int").alias("label")
        )
        labels_df = (
            labels_df.filter(F.col("label").isin(0, 1))
            .join(texts_df.select("key"), "key", "semi")
            .distinct()
        )
        sampled_df = _sample_rows(_with_label_counts(labels_df), size, seed)
        table = _truncate_to_sample_size(
            join_lookup(texts_df, sampled_df, ["key"]), size
        ).toArrow()
        table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
        label_values = table["label"].to_numpy()
        corpus_counts = np.zeros(2)
        corpus_counts[label_values] = table["label_rows"].to_numpy()
        sampling_rates = (np.bincount(label_values, minlength=2) + 1) / (
            corpus_counts + 1
        )
        return cls(
            table["text"].combine_chunks(),
            label_values,
            float(np.log(sampling_rates[0] / sampling_rates[1])),
        )

    def without_copies(self) -> "BinarySample":
        """Remove exact and near duplicates within each label, keeping the first occurrence.

        Otherwise a large group of duplicates would make its neutral words look like strong evidence for the label.
        """
        seen_bands, keep_mask = (set(), set()), []
        bands_per_text = (
            bands
            for chunk in chunk_slices(self.texts)
            for bands in _minhash_bands(self.texts[chunk])
        )
        for bands, label in zip(bands_per_text, self.labels):
            keep_mask.append(seen_bands[label].isdisjoint(bands))
            seen_bands[label].update(bands)
        keep_indices = np.flatnonzero(keep_mask)
        return replace(
            self, texts=self.texts.take(keep_indices), labels=self.labels[keep_indices]
        )

    def has_both_labels(self) -> bool:
        return len(np.unique(self.labels)) == 2

    def log_odds(self, prior: float) -> float:
        """Return the log odds of label 1, smoothed so that an empty sample gives probability ``prior``."""
        n_negative, n_positive = np.bincount(self.labels, minlength=2)
        return float(np.log((n_positive + prior) / (n_negative + 1 - prior)))


def _minhash_bands(texts: pa.Array) -> Iterator[set[bytes]]:
    """Yield each text's MinHash bands, which are slices of its sorted word bigram hashes.

    Texts that share a band are likely to share most of their bigrams.
    """
    words = Words.split(texts, WHITESPACE_TABLE)
    for hashes in np.split(words.hashes(), words.offsets[1:-1]):
        bigrams = np.unique(combine_hashes(hashes, np.roll(hashes, -1)))
        yield {
            np.roll(bigrams, -start)[:_SKETCH_PAIRS].tobytes()
            for start in bigrams.searchsorted(_SKETCH_STARTS)
        }


def _with_label_counts(df: DataFrame) -> DataFrame:
    return join_lookup(
        df, df.groupBy("label").agg(F.count("*").alias("label_rows")), ["label"]
    )


def _sample_rows(df: DataFrame, size: SampleSize, seed: int) -> DataFrame:
    uniform_hash = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 11) / 2.0**53
    return df.withColumn("draw", uniform_hash).filter(
        F.col("draw") * F.col("label_rows") < size.rows
    )


def _truncate_to_sample_size(sampled_df: DataFrame, size: SampleSize) -> DataFrame:
    text_bytes = F.octet_length("text")
    deduplicated_df = sampled_df.groupBy("label", "label_rows", "draw").agg(
        F.min("text").alias("text")
    )
    label_window = Window.partitionBy("label").orderBy(
        text_bytes > size.long_share * size.bytes, "draw"
    )
    cumulative_window = label_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_rows = F.count("*").over(cumulative_window)
    running_bytes = F.sum(text_bytes).over(cumulative_window)
    within_limits = (running_rows == 1) | (running_rows <= size.rows) & (
        running_bytes <= size.bytes
    )
    return deduplicated_df.withColumn("fits", within_limits).filter("fits").drop("fits")
