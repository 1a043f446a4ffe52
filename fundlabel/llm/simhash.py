"""Near-duplicate detection with SimHash: group texts whose fingerprints are within a small Hamming distance.

Text is split on ASCII whitespace, with A to Z lowercased. A shingle is a word n-gram joined by spaces, or all words
if the text has fewer than n. A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes,
including duplicate shingles. A text with no words, including null, has fingerprint 0 and is matched like any other.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlabel.llm.anchors import HOMES_PER_TILE, link_fingerprints
from fundlabel.llm.arrays import row_sums
from fundlabel.llm.bit_filters import build_bloom_filter, might_contain
from fundlabel.llm.components import connected_components, salted_left_join
from fundlabel.llm.mapping import annotate, sanitize_text, temp_column_name
from fundlabel.llm.texts import WHITESPACE_TABLE, Words
from fundlabel.operators.joins import join_lookup
from fundlabel.runtime import materialize

HASH_SEED = 42


@dataclass(frozen=True)
class SimHashSettings:
    shingle_words: int = 4
    max_distance: int = 4
    blocks: int = 2
    tile_homes: int = HOMES_PER_TILE
    """``blocks`` and ``tile_homes`` tune the similarity search (see ``anchors``) and never change its result."""


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 4, text: str = "text"
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, which holds the SimHash as a signed 64-bit integer."""

    def init_task():
        return lambda texts: {
            "fingerprint": _compute_fingerprints(texts, shingle_words)
        }

    return annotate(docs, [sanitize_text(text)], init_task, "fingerprint long")


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return (key, fingerprint, component_id) for each row. The ID is the smallest key in its connected component.

    Duplicate rows are preserved. Null keys sort last, so ``component_id`` is null only if all keys in the group are.
    """
    members = _assign_components(docs, F.col(key), settings, text)
    component_ids = members.groupBy("root").agg(F.min("member").alias("component_id"))
    labelled = salted_left_join(members, component_ids, "root", F.col("row_number"))
    return labelled.select(F.col("member").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest key, nulls last.

    Ties on the key are broken by a hash of the text, and rows with the same key and text are deduplicated. Most rows
    have no near-duplicates, so a Bloom filter lets them bypass the join and only the remaining texts are shuffled.
    """
    identity = F.struct(
        F.col(key).isNull().alias("keyless"),
        F.col(key).alias("key"),
        F.xxhash64(sanitize_text(text)).alias("content"),
    )
    identity_col = temp_column_name("identity")
    candidate_col = temp_column_name("in_doubt")
    members = _assign_components(docs, identity, settings, text)
    groups = materialize(
        members.groupBy("root").agg(
            F.min("member").alias(identity_col), F.count("*").alias("size")
        )
    )
    duplicate_roots = groups.filter("size > 1").select("root")
    duplicate_keys = join_lookup(members, duplicate_roots, ["root"], "semi").select(
        F.xxhash64("member.key").alias("key")
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        build_bloom_filter(duplicate_keys)
    )

    def init_task():
        return lambda hashes: {
            candidate_col: might_contain(
                bloom_filter.value, hashes.flatten().to_numpy()
            )
        }

    flagged = annotate(
        docs, [F.array(F.xxhash64(key))], init_task, f"{candidate_col} boolean"
    )
    candidates = (
        flagged.filter(candidate_col)
        .withColumn(identity_col, identity)
        .dropDuplicates([identity_col])
    )
    deduplicated = candidates.join(groups.select(identity_col), identity_col).drop(
        identity_col
    )
    return flagged.filter(~F.col(candidate_col)).union(deduplicated).drop(candidate_col)


def _assign_components(
    docs: DataFrame, member: Column, settings: SimHashSettings, text: str
) -> DataFrame:
    """Return (member, row_number, fingerprint, root) per row. ``root`` is the smallest fingerprint in its component."""
    rows = docs.select(member, F.monotonically_increasing_id(), text).toDF(
        "member", "row_number", "text"
    )
    fingerprints = materialize(
        with_fingerprints(rows, settings.shingle_words).drop("text")
    )
    edges = link_fingerprints(
        fingerprints, settings.max_distance, settings.blocks, settings.tile_homes
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    joined = salted_left_join(fingerprints, roots, "fingerprint", F.col("row_number"))
    return materialize(joined.withColumn("root", F.coalesce("root", "fingerprint")))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.split(texts, WHITESPACE_TABLE)
    starts, lengths, offsets = words.windows(shingle_words)
    spans = zip(
        memoryview(words.bounds[starts]), memoryview(words.bounds[starts + lengths] - 1)
    )
    data, digest = words.data, xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(data[start:end], HASH_SEED) for start, end in spans),
        np.uint64,
        len(starts),
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    threshold = np.diff(offsets) // 2
    for bit in range(32):
        # Count two bit positions per sum: one in the low 32 bits and one in the high 32 bits.
        bit_counts = row_sums(hashes >> bit & np.uint64(1 << 32 | 1), offsets)
        fingerprints |= (bit_counts & np.uint64(2**32 - 1) > threshold).astype(
            np.uint64
        ) << bit
        fingerprints |= (bit_counts >> 32 > threshold).astype(np.uint64) << bit + 32
    return fingerprints.view(np.int64)
