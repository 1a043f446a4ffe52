"""The tokens of two tokenizers with the byte at which each ends, for use inside tasks.

The libraries' own spans are the coarse cuts. They cannot cut within a character: a byte-level token that holds a
part of one is given all of it, and of the byte-fallback tokens of a character all but the last get an empty span.
Such a token ends where the last firm cut and the decoded bytes since then say.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, count
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from tokenizers import Tokenizer

from fundlabel.llm.arrays import list_array, lengths_to_offsets, offsets_to_row_indices

DEFAULT_BYTE_LEVEL_MODEL = "byte_bpe_50k.json"
DEFAULT_SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
# Bytes that byte-level vocabularies write as themselves. The others take the characters from 256 on, in order.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SPLIT_PROBE = "It's  A\tb", ["It", "'s", "Ġ", "ĠA", "ĉ", "b"]


@dataclass(frozen=True)
class TokenizerPair:
    """Tokenizer A is byte-level BPE, and B is SentencePiece. Beside each file is what its ids decode to."""

    a_file: str
    a_bytes: pa.Array
    b_file: bytes
    b_bytes: pa.Array
    b_is_fallback: np.ndarray

    @classmethod
    def load(
        cls, a_path: str | None = None, b_path: str | None = None
    ) -> "TokenizerPair":
        """Read both files, by default from the folder ``$TOKENIZER_DIR``. Executors do not need them.

        A must split text in the usual byte-level way and B put a space before it, neither may normalise, and no
        piece of B may run on from a word into a space. Other tokenizers raise an error.
        """
        a = Tokenizer.from_file(
            a_path
            or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_BYTE_LEVEL_MODEL)
        )
        b_path = b_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_SENTENCEPIECE_MODEL
        )
        b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        probe, parts = _SPLIT_PROBE
        if (
            a.normalizer
            or not a.pre_tokenizer
            or [p for p, _ in a.pre_tokenizer.pre_tokenize_str(probe)] != parts
        ):
            raise ValueError("The first tokenizer is not plain byte-level BPE.")
        pieces = [
            b.id_to_piece(number).replace(_SPACE_MARK, " ")
            for number in range(b.get_piece_size())
        ]
        is_fallback = np.array([b.is_byte(number) for number in range(len(pieces))])
        b_bytes = [
            bytes.fromhex(own[3:5]) if is_byte else own.encode()
            for own, is_byte in zip(pieces, is_fallback)
        ]
        spelled = b"".join(b_bytes[number] for number in b.encode(probe))
        if spelled != f" {probe}".encode() or any(
            " " in piece.lstrip(" ") for piece in pieces
        ):
            raise ValueError(
                "The second tokenizer normalises text or has pieces that span words."
            )

        spare = count(256)
        byte_of = {
            chr(byte if byte in _PRINTABLE else next(spare)): byte
            for byte in range(256)
        }
        entries = (a.id_to_token(number) or "" for number in range(a.get_vocab_size()))
        a_bytes = [
            bytes(byte_of[letter] for letter in entry if letter in byte_of)
            for entry in entries
        ]
        a.post_processor = None
        a.no_truncation()
        a.no_padding()
        return cls(
            a.to_str(),
            pa.array(a_bytes),
            b.serialized_model_proto(),
            pa.array(b_bytes),
            is_fallback,
        )


@dataclass(frozen=True)
class TokenSpans:
    """The tokens of some texts. Their ``ends`` count bytes through all texts, as if these were one."""

    ids: np.ndarray
    ends: np.ndarray
    exact: np.ndarray
    """For each text, whether the bytes of its tokens spell it."""


class SpanTokenizer:
    """Both tokenizers in a task. They take texts that begin with a space, and add no special tokens."""

    def __init__(self, pair: TokenizerPair) -> None:
        self.pair = pair
        self._a = Tokenizer.from_str(pair.a_file)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pair.b_file)

    def a_spans(self, texts: pa.Array) -> TokenSpans:
        def encode(text: str) -> tuple[list[int], list[int]]:
            encoding = self._a.encode(text, add_special_tokens=False)
            return encoding.ids, list(map(itemgetter(1), encoding.offsets))

        ids, character_ends, offsets = _encode_all(texts, encode)
        character_ends += lengths_to_offsets(pc.utf8_length(texts).to_numpy())[
            offsets_to_row_indices(offsets)
        ]
        character_starts = np.flatnonzero(
            np.append(_is_char_start(flat_bytes(texts)), True)
        )
        decoded = self.pair.a_bytes.take(ids)
        first_bytes = flat_bytes(decoded)[byte_offsets(decoded)[:-1]]
        is_firm = np.roll(_is_char_start(first_bytes), -1)
        return _refine_spans(
            texts, ids, offsets, decoded, character_starts[character_ends], is_firm
        )

    def b_spans(self, texts: pa.Array) -> TokenSpans:
        def encode(text: str) -> tuple[list[int], list[int]]:
            # A text's trailing space can come alone, and the tokenizer puts no space before an empty text.
            if text == " ":
                return [self._b.piece_to_id(_SPACE_MARK)], [0]
            pieces = list(self._b.encode(text[1:], return_type="proto").pieces)
            return list(map(attrgetter("id"), pieces)), list(
                map(attrgetter("end"), pieces)
            )

        ids, ends, offsets = _encode_all(texts, encode)
        # The message counts bytes from behind the space that this tokenizer puts in front itself.
        ends += byte_offsets(texts)[offsets_to_row_indices(offsets)] + 1
        return _refine_spans(
            texts,
            ids,
            offsets,
            self.pair.b_bytes.take(ids),
            ends,
            ~self.pair.b_is_fallback[ids],
        )


def byte_offsets(values: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.binary_length(values).to_numpy())


def flat_bytes(values: pa.Array) -> np.ndarray:
    """The bytes of all strings, end to end."""
    joined = pc.binary_join(
        list_array(np.array([0, len(values)]), values.cast(pa.binary())), b""
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8)


def _is_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _encode_all(
    texts: pa.Array, encode: Callable[[str], tuple[list[int], list[int]]]
) -> list[np.ndarray]:
    """The ids and span ends of all texts, and each text's offset among them."""
    encoded = list(map(encode, texts.to_pylist()))
    offsets = lengths_to_offsets(np.array([len(ids) for ids, _ in encoded]))
    columns = (
        chain.from_iterable(map(itemgetter(place), encoded)) for place in range(2)
    )
    return [
        *(np.fromiter(column, np.int64, offsets[-1]) for column in columns),
        offsets,
    ]


def _refine_spans(
    texts: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    decoded: pa.Array,
    coarse: np.ndarray,
    is_firm: np.ndarray,
) -> TokenSpans:
    spelled = byte_offsets(decoded)
    cuts = np.append(0, coarse)
    last_firm = np.maximum.accumulate(np.where(is_firm, np.arange(1, len(ids) + 1), 0))
    exact = pc.equal(
        pc.binary_join(list_array(offsets, decoded), b""), texts.cast(pa.binary())
    )
    return TokenSpans(
        ids,
        cuts[last_firm] + spelled[1:] - spelled[last_firm],
        exact.to_numpy(zero_copy_only=False),
    )
