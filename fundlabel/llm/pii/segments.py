"""Tokenization and feature extraction for candidate segments.

A token is a run of letters and digits, or any other single non-space character. Every token sequence within a line, up
to the model's maximum length, is a candidate segment. *Local* features describe its first token, each of its tokens
and its last token. *Whole-segment* features describe the entire segment, such as its layout or the checksum of its
digits. The word lists here only provide features; they never filter out candidates.
"""

import unicodedata
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa

from fundlabel.llm.arrays import HASH_MULTIPLIER, HashIndex, mix64, lengths_to_offsets
from fundlabel.llm.texts import (
    byte_to_char_offsets,
    to_code_points,
    hash_spans,
    join_texts,
    map_characters,
)

LOCAL_BITS = 18
SEGMENT_BITS = 17
N_BUCKETS = 2**LOCAL_BITS + 2**SEGMENT_BITS
"""Total number of feature hash buckets. Whole-segment buckets follow the local ones."""
N_SEGMENT_TEMPLATES = 13

TITLES = ("mr", "mrs", "ms", "dr", "prof", "herr", "frau", "mme", "sr", "sra")
GIVEN_NAMES = (
    "ahmed alice ana anna carlos david elena emma fatima hans james jane jean joão john josé laura linda lucas "
    "maria marie mary michael olga paul peter pierre priya robert sarah sofia thomas william yuki"
).split()
NAME_CUES = (
    *TITLES,
    "dear",
    "name",
    "named",
    "regards",
    "signed",
    "sincerely",
    "surname",
)
SECRET_CUES = (
    "apikey",
    "bearer",
    "key",
    "passphrase",
    "passwd",
    "password",
    "pwd",
    "secret",
    "token",
)
_LINKING_WORDS = ("by", "is", "was")
"""One of these words, plus any punctuation, may appear between a cue word and its value."""

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_MARK = 8
_BREAK = 16
_LATER_UPPER = 32
_AT_SIGN = 64
_ALPHANUMERIC = _LOWER | _UPPER | _DIGIT
MARGIN = 2
"""Line breaks of padding between texts. Matches the feature context window, so features never leak across texts."""


class Tokens:
    def __init__(self, texts: pa.Array) -> None:
        joined, byte_starts = join_texts(texts, b"\n" * MARGIN)
        self.text_starts = (
            byte_to_char_offsets(np.frombuffer(joined, np.uint8), byte_starts) + MARGIN
        )
        code_points = to_code_points("\n" * MARGIN + joined.decode())
        char_info = map_characters(code_points, _describe, np.uint16)
        classes = (char_info >> 8).astype(np.uint8)
        folded = char_info.astype(np.uint8).tobytes()
        in_word = classes & _ALPHANUMERIC > 0
        continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])
        self.starts = np.flatnonzero((classes > 0) & ~continues_word[:-1])
        self.ends = np.flatnonzero((classes > 0) & ~continues_word[1:]) + 1
        self.initials = code_points[self.starts]
        self.words = hash_spans(folded, self.starts, self.ends)
        self.spaced = np.append(False, self.starts[1:] > self.ends[:-1])
        classes[continues_word[:-1] & (classes == _UPPER)] = _LATER_UPPER
        self.classes = np.bitwise_or.reduceat(classes, self.starts)
        self.is_break = self.classes == _BREAK
        self.digit_places = np.flatnonzero(code_points - ord("0") < 10)
        self.digits = code_points[self.digit_places] - ord("0")
        self.is_given_name = np.isin(self.words, _hash_words(GIVEN_NAMES))
        self.after_name_cue, self.after_secret_cue = self._after(
            NAME_CUES
        ), self._after(SECRET_CUES)

        indices = np.arange(len(self.starts))
        # A token's shape is its character classes for a word, or the character itself for punctuation.
        self._shapes = np.where(
            self.classes == _MARK, self.initials + 64, self.classes
        ).astype(np.uint64)
        self._letters = np.ndarray(len(folded), "<u4", folded + bytes(3), strides=(1,))
        self._word_before = np.append(
            0, np.maximum.accumulate(indices * (self.classes != _MARK))[:-1]
        )
        # A chunk is a run of tokens with no whitespace between them.
        chunk_starts = np.flatnonzero(
            self.spaced | self.is_break | np.roll(self.is_break, 1)
        )
        chunk_sizes = np.diff(chunk_starts, append=len(indices))
        chunk_classes = np.bitwise_or.reduceat(
            self.classes | (self.initials == ord("@")) * _AT_SIGN, chunk_starts
        )
        length_bins = _size_class(
            self.ends[chunk_starts + chunk_sizes - 1] - self.starts[chunk_starts]
        )
        self._chunks = np.repeat(chunk_classes | length_bins << 8, chunk_sizes)
        self._in_value = np.maximum.accumulate(
            indices * self.after_secret_cue
        ) >= np.repeat(chunk_starts, chunk_sizes)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_starts, offsets, "right") - 1

    def announced(self) -> np.ndarray:
        """Return a mask of likely PII tokens: capitalised names, and values assigned to a secret cue word."""
        is_assigned = self.after_secret_cue & np.roll(
            np.isin(self.initials, to_code_points("=:\"'")), 1
        )
        return is_assigned | (self.classes & _UPPER > 0) & (
            self.is_given_name | self.after_name_cue
        )

    def unusual(self) -> np.ndarray:
        """Return a mask of tokens that are not plain prose. Passages around them are more informative for training."""
        capitalised = self.classes & _UPPER > 0
        is_name_like = (
            capitalised & np.roll(capitalised, 1)
            | self.is_given_name
            | self.after_name_cue
        )
        return (
            (self._chunks & (_DIGIT | _AT_SIGN | _LATER_UPPER) > 0)
            | is_name_like
            | self.after_secret_cue
        )

    def reach(
        self, firsts: np.ndarray, max_tokens: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a grid of consecutive token indices from each first token, and a mask of valid segment ends."""
        grid = np.minimum(firsts[:, None] + np.arange(max_tokens), len(self) - 1)
        return grid, ~np.logical_or.accumulate(self.is_break[grid], axis=1)

    def lower_case_words(self) -> np.ndarray:
        """Return the sorted distinct hashes of the words with no uppercase letters or digits."""
        return np.unique(self.words[self.classes == _LOWER])

    def local_features(
        self, start: int, stop: int, lowercase_vocab: HashIndex
    ) -> list[np.ndarray]:
        """Return each token's feature buckets as a segment's first, any and last token, with one row per template.

        A capitalised word that is also in ``lowercase_vocab`` is less likely to be a name.
        """
        cur, prev, next1, next2 = (
            slice(start + shift, stop + shift) for shift in (0, -1, 1, 2)
        )
        shapes = self._shapes
        spaced = self.spaced
        classes = self.classes
        word = self.words[cur]
        in_value = self._in_value[cur]
        lengths = self.ends[cur] - self.starts[cur]
        prev_word = self.words[self._word_before[cur]]
        cues = self._cues(cur)
        left_context = _hash_columns(shapes[cur], spaced[cur], shapes[prev])
        right_context = _hash_columns(shapes[cur], spaced[next1], shapes[next1])
        capitalised = classes[cur] & _UPPER > 0
        in_vocab = np.zeros(len(word), bool)
        in_vocab[capitalised] = lowercase_vocab.find(word[capitalised]) >= 0

        def get_affix(length: int, is_suffix: bool) -> np.ndarray:
            n_chars = np.minimum(lengths, length)
            return (
                self._letters[
                    self.ends[cur] - n_chars if is_suffix else self.starts[cur]
                ]
                & (1 << 8 * n_chars) - 1
            )

        first_templates = [
            (left_context, spaced[prev]),
            (right_context,),
            (word, classes[cur]),
            (prev_word,),
            (prev_word, shapes[prev], classes[cur]),
            (prev_word, self.words[self._word_before[self._word_before[cur]]]),
            (cues, shapes[prev], spaced[cur], classes[cur]),
        ]
        token_templates = [
            (left_context, word == self.words[prev]),
            (word, spaced[cur]),
            (in_vocab, classes[cur]),
            (self._chunks[cur], in_value, classes[cur]),
            *(
                (get_affix(*spec), classes[cur])
                for spec in [(2, False), (2, True), (3, True)]
            ),
        ]
        last_templates = [
            (right_context, ~spaced[next2] & (classes[next2] & _ALPHANUMERIC > 0)),
            (left_context, _size_class(lengths)),
            (word, classes[cur]),
            (self.words[next1], spaced[next1]),
            (
                in_value,
                classes[next1],
                spaced[next1],
                spaced[next2] | self.is_break[next2],
            ),
        ]
        template_ids = count()
        return [
            np.stack(
                [
                    _hash_to_bucket(LOCAL_BITS, next(template_ids), *columns)
                    for columns in templates
                ]
            )
            for templates in (first_templates, token_templates, last_templates)
        ]

    def whole_features(self, grid: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return feature buckets for the segments ending at ``mask`` in a ``reach`` grid, with one row per template."""
        first = np.repeat(grid[:, 0], mask.sum(axis=1))
        last = grid[mask]
        positions = np.arange((last - first).max(initial=0) + 1, dtype=np.uint64)
        grid, mask = grid[:, : len(positions)], mask[:, : len(positions)]

        def segment_sum(values: np.ndarray) -> np.ndarray:
            return values.cumsum(axis=1, dtype=np.uint64)[mask]

        def hash_sequence(values: np.ndarray) -> np.ndarray:
            return segment_sum(mix64(values + positions * HASH_MULTIPLIER))

        inner_space = self.spaced[grid] & (positions > 0)
        shapes = 2 * self._shapes[grid] + inner_space
        lengths = self.ends[grid] - self.starts[grid]
        is_number = self.classes[grid] == _DIGIT
        shape_hash = hash_sequence(shapes)
        layout_hash = hash_sequence(_hash_columns(shapes, lengths * is_number))
        n_spaces = segment_sum(inner_space)
        n_at_signs = segment_sum(self.initials[grid] == ord("@"))
        shape_bits = np.bitwise_or.accumulate(
            np.uint64(1) << self._shapes[grid] % 61, axis=1
        )[mask]
        length_bin = np.round(2 * np.log2(self.ends[last] - self.starts[first])).astype(
            np.int64
        )
        n_digits, luhn_valid = self._digit_checks(first, last)
        exceeds_octet = (
            segment_sum(
                is_number
                & ((lengths > 3) | (lengths == 3) & (self._three_digits(grid) > 255))
            )
            > 0
        )
        left_context = _hash_columns(self._shapes[first - 1], self.spaced[first])
        trailing_shape = self._shapes[last + 1] * ~(
            self.spaced[last + 1] | self.is_break[last + 1]
        )
        has_repeat = np.any(
            [self.words[idx] == self.words[idx - 1] for idx in (first, last, last + 1)],
            axis=0,
        )
        templates = [
            (last - first,),
            (shape_hash,),
            (layout_hash,),
            (shape_hash, exceeds_octet),
            (shape_hash, length_bin),
            (shape_bits, np.minimum(n_spaces, 3)),
            (n_at_signs, n_spaces > 0),
            (n_digits, luhn_valid, shape_bits),
            (self.words[self._word_before[first]], shape_hash),
            (self.is_given_name[first], shape_hash),
            (has_repeat,),
            (self._cues(first), left_context, shape_hash),
            (self.after_secret_cue[first], left_context, trailing_shape, n_spaces > 0),
        ]
        return 2**LOCAL_BITS + np.stack(
            [
                _hash_to_bucket(SEGMENT_BITS, i, *columns)
                for i, columns in enumerate(templates)
            ]
        )

    def _after(self, cues: Sequence[str]) -> np.ndarray:
        """Return a mask of the words that follow one of the cue words on the same line."""
        word_indices = np.flatnonzero(self.classes != _MARK)
        words = self.words[word_indices]
        after_cue = np.flatnonzero(np.isin(words, _hash_words(cues))) + 1
        after_link = (
            after_cue[np.isin(words[after_cue], _hash_words(_LINKING_WORDS))] + 1
        )
        mask = np.zeros(len(self.words), bool)
        mask[word_indices[np.append(after_cue, after_link)]] = True
        return mask & ~self.is_break

    def _cues(self, idx: np.ndarray | slice) -> np.ndarray:
        return (
            self.after_name_cue[idx]
            + 2 * self.after_secret_cue[idx]
            + 4 * self.is_given_name[idx]
        )

    def _digit_checks(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's digit count, capped at 24, and whether it has 13 to 19 digits that pass the Luhn check."""
        start = np.searchsorted(self.digit_places, self.starts[first])
        end = np.searchsorted(self.digit_places, self.ends[last])
        counts = end - start
        luhn_valid = np.zeros(len(first), bool)
        positions = np.arange(19)
        card_idx = np.flatnonzero((counts >= 13) & (counts <= len(positions)))
        values = (
            self.digits.take(end[card_idx, None] - 1 - positions, mode="clip")
            << positions % 2
        )
        luhn_valid[card_idx] = (
            (values // 10 + values % 10) * (positions < counts[card_idx, None])
        ).sum(axis=1) % 10 == 0
        return np.minimum(counts, 24), luhn_valid

    def _three_digits(self, idx: np.ndarray) -> np.ndarray:
        """Return the integer formed by the first three digits at or after the start of each token."""
        if not len(self.digits):
            return np.zeros_like(idx)
        start = np.searchsorted(self.digit_places, self.starts[idx])
        return sum(
            self.digits.take(start + i, mode="clip") * 10 ** (2 - i) for i in range(3)
        )


def _hash_columns(*columns: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integer columns row by row. The high bits of the result are well mixed."""
    hashes = np.full(columns[0].shape, 2 * seed + 1, np.uint64) * HASH_MULTIPLIER
    for column in columns:
        hashes ^= hashes >> 29
        hashes += column.astype(np.uint64, copy=False)
        hashes *= HASH_MULTIPLIER
    return hashes


def _hash_to_bucket(n_bits: int, template_id: int, *columns: np.ndarray) -> np.ndarray:
    return (_hash_columns(*columns, seed=template_id) >> 64 - n_bits).astype(np.int32)


def _size_class(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.minimum(sizes, 64))[1]


def _describe(character: str) -> int:
    """Encode a character's class in the high byte, and its case- and digit-folded value in the low byte."""
    if character in "\n\r":
        return _BREAK << 8
    if character.isspace():
        return 0
    if "0" <= character <= "9":
        return _DIGIT << 8 | ord("0")
    is_letter = unicodedata.category(character)[0] in "LM"
    char_class = _MARK if not is_letter else _UPPER if character.isupper() else _LOWER
    return char_class << 8 | ord(character.lower()[0]) & 0xFF


def _hash_words(words: Sequence[str]) -> np.ndarray:
    offsets = lengths_to_offsets(np.array([len(word) for word in words]))
    return hash_spans("".join(words).encode("latin-1"), offsets[:-1], offsets[1:])
