"""Represent a batch of texts as flat arrays of bytes, words or characters for vectorized processing in tasks."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fundlabel.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)

SPACE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_CHARACTER_MULTIPLIER = np.uint32(0x9E3779B1)


def make_translation_table(separators: Iterable[int], fold_case: bool = True) -> bytes:
    """Build a ``bytes.translate`` table that optionally lowercases A to Z, then maps each separator to a space."""
    separators, all_bytes = set(separators), bytes(range(256))
    return bytes(
        SPACE if byte in separators else byte
        for byte in (all_bytes.lower() if fold_case else all_bytes)
    )


_WHITESPACE = b" \t\n\v\f\r"
WHITESPACE_TABLE = make_translation_table(_WHITESPACE)
CASED_WHITESPACE_TABLE = make_translation_table(_WHITESPACE, fold_case=False)
ALPHANUMERIC_TABLE = make_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


def join_texts(texts: pa.Array, separator: bytes) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts with a separator after each, and return the bytes and each text's start offset."""
    parts = texts.cast(pa.large_binary()).to_pylist()
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    return separator.join([*parts, b""]), lengths_to_offsets(lengths + len(separator))


def byte_to_char_offsets(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to character offsets: the number of characters that start before each position."""
    return positions - np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), positions)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply ``func`` to every character, calling it only once per distinct character."""
    counts = np.bincount(code_points)
    table = np.zeros(len(counts), dtype)
    table[counts > 0] = [
        func(chr(code_point)) for code_point in np.flatnonzero(counts).tolist()
    ]
    return table.take(code_points)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans may be of any length."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, block_counts)
    block_offsets = 8 * concat_ranges(1, block_counts)
    blocks = (
        uint64_view[starts[span_ids] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - block_offsets, 8)]
    )
    hashes[long_spans] += row_sums(
        mix64(blocks ^ mix64(block_offsets)), lengths_to_offsets(block_counts)
    )
    return mix64(hashes + lengths.astype(np.uint64))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, each followed by one space, so any n-gram is a contiguous span of ``data``."""

    data: bytes
    bounds: np.ndarray
    """The byte offset of each word in ``data``, followed by the length of ``data``."""
    offsets: np.ndarray
    """The index of each text's first word, followed by the total word count."""

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        joined, text_starts = join_texts(texts, b" ")
        data = np.frombuffer(joined.translate(translation_table), np.uint8)
        in_word = np.concatenate([[False], data != SPACE])
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = boundaries[::2], boundaries[1::2]
        normalized = data[in_word[1:] | in_word[:-1]].tobytes()
        return cls(
            normalized,
            lengths_to_offsets(ends - starts + 1),
            np.searchsorted(starts, text_starts),
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        return offsets_to_row_indices(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.bounds[:-1], self.bounds[1:] - 1)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index and length of each sliding window of ``size`` words, and each text's window offset.

        A text with at least one but fewer than ``size`` words produces a single shorter window.
        """
        lengths = np.minimum(self.counts(), size)
        n_windows = np.where(lengths > 0, self.counts() - lengths + 1, 0)
        return (
            concat_ranges(self.offsets[:-1], n_windows),
            np.repeat(lengths, n_windows),
            lengths_to_offsets(n_windows),
        )

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points of the words, with a space on both sides of each, and each text's offset into them."""
        code_points = to_code_points(" " + self.data.decode())
        return code_points, byte_to_char_offsets(
            np.frombuffer(self.data, np.uint8), self.bounds[self.offsets]
        )


def hash_character_ngrams(
    code_points: np.ndarray, sizes: range, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the hash bucket of the n-gram at each position and a mask of the n-grams within one word.

    The spaces around a word count as part of it, so prefixes and suffixes get their own n-grams.
    """
    padded = np.concatenate([code_points, np.full(sizes[-1], SPACE, np.uint32)])
    in_word = padded != SPACE
    hashes = np.ones(len(code_points), np.uint32)
    no_inner_space = np.ones(len(code_points), bool)
    for size in range(1, sizes[-1] + 1):
        hashes = (
            hashes ^ (hashes >> 15) ^ padded[size - 1 :][: len(code_points)]
        ) * _CHARACTER_MULTIPLIER
        if size > 2:
            no_inner_space = no_inner_space & in_word[size - 2 :][: len(code_points)]
        if size in sizes:
            is_valid = (
                no_inner_space
                if size > 2
                else in_word[: len(code_points)]
                | in_word[size - 1 :][: len(code_points)]
            )
            yield hashes >> (32 - bits), is_valid
