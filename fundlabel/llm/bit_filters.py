"""Bloom filters over 64-bit hashes, used to drop rows with no matching key before a shuffle."""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_FILTER_WORDS = 2**23
"""Caps a filter at 64 MB, which keeps the false positive rate low for up to 67 million keys."""

_HASH_SHIFTS = (46, 52, 58)


def build_bloom_filter(table: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter that sets three bits in one 64-bit word for each ``key``.

    False positives increase as the filter saturates, but there are no false negatives.
    """
    n_words = min(MAX_FILTER_WORDS, 1 << (table.count() // 8).bit_length())
    word_index = F.col("key").bitwiseAND(n_words - 1).cast("int").alias("word")
    key_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _HASH_SHIFTS
        )
    )
    word_masks = (
        table.groupBy(word_index).agg(F.bit_or(key_mask).alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bloom_filter


def might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership in the Bloom filter. May return false positives, but never false negatives."""
    words = bloom_filter[keys & len(bloom_filter) - 1]
    return (
        reduce(
            np.bitwise_and, (words >> (keys >> shift & 63) for shift in _HASH_SHIFTS)
        )
        & 1
        > 0
    )
