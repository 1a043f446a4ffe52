"""Align batches of texts within a task.

Both tokenizers always split before a space that follows a non-whitespace character. A *word*, the text between two
such boundaries, is therefore tokenized independently of its context, so each task caches alignments per distinct word.
"""

from collections.abc import Sequence
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundlabel.llm.alignment.spans import (
    SpanTokenizer,
    TokenSpans,
    TokenizerPair,
    byte_offsets,
    flat_bytes,
)
from fundlabel.llm.arrays import list_array, row_sums, count_unique

SPACE_BYTE = 0x20
MAX_CACHE_BYTES = 96 * 2**20

_WORDS_PER_CALL = 64
_BYTES_PER_ENTRY = 110
_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_WHITESPACE = [
    character.encode() for character in map(chr, range(0x3001)) if character.isspace()
]


class Aligner:
    """Computes the requested alignment columns. See ``corpus.align_tokens`` for their definitions."""

    def __init__(
        self,
        pair: TokenizerPair,
        columns: Sequence[str],
        remembered_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        self._reader = SpanTokenizer(pair)
        self._columns = columns
        self._remembered_bytes = remembered_bytes
        self._b_size = len(pair.b_bytes)
        self._n_pairs = len(pair.a_bytes) * len(pair.b_bytes)
        self._decimals = pa.array(np.arange(max(len(pair.a_bytes), self._b_size))).cast(
            pa.string()
        )
        self._kept = list(
            {
                "exact",
                *("links" if name.startswith("pair") else name for name in columns),
            }
        )
        self._forget()

    def align(self, texts: pa.Array) -> dict[str, object]:
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        alignments = self._look_up(encoded.dictionary)
        indices = encoded.indices.to_numpy()
        is_inexact = ~alignments["exact"].to_numpy(zero_copy_only=False)
        if is_inexact.any():
            is_valid = np.repeat(
                row_sums(is_inexact[indices], offsets, np.int64) == 0, np.diff(offsets)
            )
            indices = indices[is_valid]
            offsets = np.append(0, is_valid.cumsum())[offsets]

        result = {}
        for name in set(self._kept) - {"exact"}:
            values = alignments[name].take(indices)
            if name in _COUNT_COLUMNS:
                result[name] = row_sums(values.to_numpy(), offsets, np.int64)
            elif name == "groups":
                result[name] = pc.binary_join(list_array(offsets, values), ";")
            else:
                result[name] = list_array(
                    values.offsets.to_numpy()[offsets], values.values
                )
        if {"pairs", "pair_links"} & set(self._columns):
            result["pairs"], result["pair_links"] = self._distinct_pairs(
                result["links"]
            )
        return result

    def _distinct_pairs(self, links: pa.ListArray) -> tuple[pa.Array, pa.Array]:
        base_keys = np.arange(len(links) + 1) * self._n_pairs
        keys, counts = count_unique(
            np.repeat(base_keys[:-1], np.diff(links.offsets)) + links.values.to_numpy()
        )
        offsets = np.searchsorted(keys, base_keys)
        return list_array(offsets, keys % self._n_pairs), list_array(
            offsets, counts.astype(np.int32)
        )

    def _forget(self) -> None:
        self._places: dict[bytes, int] = {}
        self._known = self._align_words(pa.array([], pa.string()), 1)

    def _look_up(self, words: pa.Array) -> pa.RecordBatch:
        """Return one row per distinct word. A full cache is cleared entirely, as frequent words are soon re-cached."""
        if (
            self._known.nbytes + _BYTES_PER_ENTRY * len(self._known)
            > self._remembered_bytes
        ):
            self._forget()
        keys = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._places.get, keys, repeat(-1)), np.int64, len(keys)
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._known) + np.arange(len(misses))
            self._places.update(zip(keys[misses], count(len(self._known))))
            self._known = pa.concat_batches(
                [self._known, self._align_words(words.take(misses), _WORDS_PER_CALL)]
            )
        return self._known.take(cache_indices)

    def _align_words(self, words: pa.Array, batch_size: int) -> pa.RecordBatch:
        """Tokenize and align words in concatenated batches. A word with trailing whitespace must end its batch."""
        bounds = byte_offsets(words)
        is_batch_start = (
            np.arange(len(bounds)) % batch_size == 0
        ) | _is_after_whitespace(flat_bytes(words), bounds)
        batch_offsets = np.append(np.flatnonzero(is_batch_start[:-1]), len(words))
        texts = pc.binary_join(list_array(batch_offsets, words), "")
        a = self._reader.a_spans(texts)
        b = self._reader.b_spans(texts)
        exact = np.repeat(a.exact & b.exact, np.diff(batch_offsets))
        if exact.all():
            return self._describe(a, b, bounds)
        exact_indices = np.flatnonzero(exact)
        inexact_indices = np.flatnonzero(~exact)
        if batch_size > 1:
            fallback_rows = self._align_words(words.take(inexact_indices), 1)
        else:
            empty_spans = TokenSpans(a.ids[:0], a.ends[:0], exact[:0])
            fallback_rows = self._describe(
                empty_spans, empty_spans, np.zeros(len(inexact_indices) + 1, np.int64)
            )
        combined = pa.concat_batches(
            [self._align_words(words.take(exact_indices), batch_size), fallback_rows]
        )
        return combined.take(np.append(exact_indices, inexact_indices).argsort())

    def _describe(
        self, a: TokenSpans, b: TokenSpans, bounds: np.ndarray
    ) -> pa.RecordBatch:
        """Build one row per word. Each span between consecutive boundaries of either tokenizer is one link."""
        is_end = np.zeros((2, bounds[-1] + 1), bool)
        is_end[0, a.ends] = is_end[1, b.ends] = True
        a_cumsum, b_cumsum = is_end.cumsum(axis=1, dtype=np.int32)
        link_ends = np.flatnonzero(is_end[0] | is_end[1])
        group_ends = np.flatnonzero(is_end[0] & is_end[1])
        links, groups = (
            np.searchsorted(ends, bounds, "right").astype(np.int32)
            for ends in (link_ends, group_ends)
        )
        columns = {
            "exact": np.diff(bounds) > 0,
            "n_groups": np.diff(groups),
            "n_links": np.diff(links),
            "links": list_array(
                links,
                a.ids[a_cumsum[link_ends - 1]] * self._b_size
                + b.ids[b_cumsum[link_ends - 1]],
            ),
        }
        formatted_ids = []
        for side, tokens, cumsum in (("a", a, a_cumsum), ("b", b, b_cumsum)):
            columns[f"n_{side}"] = np.diff(cumsum[bounds])
            columns[f"{side}_ids"] = list_array(
                cumsum[bounds], tokens.ids.astype(np.int32)
            )
            columns[f"{side}_sizes"] = list_array(
                cumsum[bounds], np.diff(tokens.ends, prepend=0).astype(np.int32)
            )
            ids_by_group = list_array(
                np.append(0, cumsum[group_ends]), self._decimals.take(tokens.ids)
            )
            formatted_ids.append(pc.binary_join(ids_by_group, ","))
        columns["groups"] = pc.binary_join(
            list_array(groups, pc.binary_join_element_wise(*formatted_ids, "|")), ";"
        )
        return pa.record_batch({name: columns[name] for name in self._kept})


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix each text with a space and return the flattened words and per-text offsets. Empty texts have no words."""
    texts = texts.cast(pa.string())
    prefixed = pc.if_else(
        pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
    )
    data = flat_bytes(prefixed)
    text_starts = byte_offsets(prefixed)
    spaces = np.flatnonzero(data == SPACE_BYTE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~_is_after_whitespace(data, spaces)]] = is_boundary[
        text_starts
    ] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, text_starts)


def _is_after_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each byte position in UTF-8 data is preceded by a whitespace character."""
    padded = np.append(np.zeros(4, np.uint8), data)
    preceding_bytes = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,))[
        positions
    ].astype(np.uint32)
    matches = np.zeros(len(positions), bool)
    for whitespace in _WHITESPACE:
        matches |= preceding_bytes & (1 << 8 * len(whitespace)) - 1 == int.from_bytes(
            whitespace
        )
    return matches
