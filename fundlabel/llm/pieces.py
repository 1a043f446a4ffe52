"""Encoding and decoding for SentencePiece BPE models, producing the same ids as the SentencePiece library.

A token sequence is the BPE encoding of its text if and only if every adjacent pair, re-merged from its characters,
yields the same two tokens. The encoder therefore takes the longest match from an Aho-Corasick automaton, validates it
against the previous token, and backtracks to shorter matches on failure. Each prefix has exactly one encoding, so
dead-end positions are recorded in a bitfield and never retried, which keeps the running time linear.
"""

import math
import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlabel.llm.arrays import list_array, lengths_to_offsets
from fundlabel.llm.mapping import annotate, sanitize_text
from fundlabel.llm.texts import to_code_points

DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNK_BYTES = 2**20
"""Larger than for other operators, because each distinct word is looked up only once per chunk."""

_SPACE_MARK = "▁"
_REMEMBERED = 400_000
_MAX_CACHED_WORD_LENGTH = 48
_PAIR_SLOTS = 1_000_003
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")
_PROBE_TEXTS = [
    "  Two  spaces\tand a tab\n",
    "ﬁ Ａ é \U0001faa4",
    "Unbelievably interleaved 12345 thnderous",
]


@dataclass(frozen=True)
class PieceModel:
    ids: dict[str, int]
    """Token id of each regular piece, with U+2581 replaced by a plain space."""
    scores: dict[str, float]
    """Merge priority of each piece. The merge with the higher-scoring result is applied first."""
    byte_ids: list[int]
    surfaces: list[bytes]
    """Decoded bytes of each token id."""

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

        The file is only needed on the driver. It must be a BPE model with byte fallback, a dummy space prefix and
        no normalisation; any other model raises an error.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        model = cls(
            {}, {}, [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], []
        )
        for piece_id in range(sp.get_piece_size()):
            piece = sp.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if sp.is_byte(piece_id):
                model.surfaces.append(bytes.fromhex(piece[3:5]))
            elif sp.is_control(piece_id) or sp.is_unknown(piece_id):
                model.surfaces.append(sp.decode([piece_id]).encode())
            else:
                model.ids[piece], model.scores[piece] = piece_id, sp.get_score(piece_id)
                model.surfaces.append(piece.encode())
        has_all_chars = set("".join(model.ids)) <= model.ids.keys()
        if not has_all_chars or Encoder(model).encode(
            pa.array(_PROBE_TEXTS)
        ).to_pylist() != sp.encode(_PROBE_TEXTS):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and without normalisation."
            )
        return model

    def encode(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``token_ids`` column, without BOS or EOS ids. Null and empty texts produce an empty array.

        Like the methods below, this overwrites existing columns of the same name and preserves all rows.
        """

        def init_task(model: PieceModel):
            encoder = Encoder(model)
            return lambda texts: {"token_ids": encoder.encode(texts)}

        return self.annotate(
            docs, [sanitize_text(text)], init_task, "token_ids array<int>"
        )

    def decode(self, docs: DataFrame, ids: str = "token_ids") -> DataFrame:
        """Add a ``decoded`` column. A null or empty array decodes to the empty string, and null ids are skipped.

        BOS and EOS ids produce no output, and each invalid UTF-8 byte becomes U+FFFD. An array containing an
        out-of-vocabulary id decodes to null.
        """

        def init_task(model: PieceModel):
            decoder = Decoder(model)
            return lambda id_lists: {"decoded": decoder.decode(id_lists)}

        non_null_ids = F.coalesce(
            F.array_compact(F.col(ids).cast("array<long>")), F.array()
        )
        return self.annotate(docs, [non_null_ids], init_task, "decoded string")

    def round_trip(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Run ``encode`` and ``decode`` in a single UDF call. Lossless except for U+2581, which decodes to a space."""

        def init_task(model: PieceModel):
            encoder, decoder = Encoder(model), Decoder(model)
            return lambda texts: {
                "token_ids": (ids := encoder.encode(texts)),
                "decoded": decoder.decode(ids),
            }

        return self.annotate(
            docs,
            [sanitize_text(text)],
            init_task,
            "token_ids array<int>, decoded string",
        )

    def annotate(
        self, docs: DataFrame, inputs: list, start: Callable, schema: str
    ) -> DataFrame:
        """Broadcast the model and call ``mapping.annotate``, passing the model to ``start`` in each task."""
        broadcast = docs.sparkSession.sparkContext.broadcast(vars(self))
        return annotate(
            docs,
            inputs,
            lambda: start(PieceModel(**broadcast.value)),
            schema,
            CHUNK_BYTES,
        )


class Encoder:
    """Per-task BPE encoder with bounded caches for words and token pairs.

    Both caches use flat arrays. Python objects would take several times the memory and fragment the heap,
    preventing the worker from releasing it after the task.
    """

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        # During encoding, a token is represented by its index in these lists. Index 0 means no token.
        self.pieces = ["", *model.ids]
        self.piece_ids = [-1, *model.ids.values()]
        piece_to_index = {piece: index for index, piece in enumerate(self.pieces)}
        # Pieces are added reversed, so that a match's end in the reversed text is the piece's start in the original.
        self.automaton = ahocorasick.Automaton()
        for piece in model.ids:
            self.automaton.add_word(piece[::-1], piece_to_index[piece])
        self.automaton.make_automaton()
        self.shorter = [
            piece_to_index[self._longest_proper_prefix(piece)] for piece in self.pieces
        ]
        bigrams = np.array(
            [
                (ord(a), ord(b))
                for a, b in {pair for piece in model.ids for pair in pairwise(piece)}
            ]
        )
        alphabet = np.unique(bigrams)
        self.letters = np.zeros(alphabet[-1] + 2, np.int32)
        self.letters[alphabet] = np.arange(1, len(alphabet) + 1)
        self.joinable = np.zeros((len(alphabet) + 1, len(alphabet) + 1), bool)
        self.joinable[*self.letters[bigrams].T] = True
        self.encoded = self._encode_words(pa.array([], pa.large_string()))
        # Direct-mapped cache: each slot holds the last pair key hashed to it, negated if the pair is invalid.
        self.verdicts = array("q", [0]) * _PAIR_SLOTS

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts into words at character pairs that occur in no piece, and encode each distinct word once."""
        # Otherwise Arrow would allocate this chunk's working memory on top of what it retains from earlier chunks.
        pa.default_memory_pool().release_unused()
        prefixed = [
            text and " " + text.replace(_SPACE_MARK, " ") for text in texts.to_pylist()
        ]
        joined = "".join(prefixed)
        text_starts = lengths_to_offsets(
            np.array([len(text) for text in prefixed], np.int64)
        )
        char_ids = self.letters.take(to_code_points(joined), mode="clip")
        is_boundary = np.ones(len(joined) + 1, bool)
        is_boundary[1:-1] = ~self.joinable.take(
            char_ids[:-1] * len(self.joinable) + char_ids[1:]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        data = (joined + " ").encode()
        byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[
            boundaries
        ]
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        per_word = self._ids_of(words.dictionary).take(words.indices)
        return list_array(
            per_word.offsets.to_numpy()[np.searchsorted(boundaries, text_starts)],
            per_word.values,
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding only cache misses. ``words`` must be distinct."""
        hits = self.encoded.filter(pc.is_in(self.encoded["word"], words))
        misses = self._encode_words(
            words.filter(pc.invert(pc.is_in(words, hits["word"])))
        )
        cacheable = misses.filter(
            pc.less_equal(pc.utf8_length(misses["word"]), _MAX_CACHED_WORD_LENGTH)
        )
        if len(cacheable):
            has_capacity = len(self.encoded) + len(cacheable) <= _REMEMBERED
            self.encoded = (
                pa.concat_tables([self.encoded, cacheable])
                if has_capacity
                else cacheable
            )
        combined = pa.concat_tables([hits, misses])
        return (
            combined["ids"].combine_chunks().take(pc.index_in(words, combined["word"]))
        )

    def _encode_words(self, words: pa.Array) -> pa.Table:
        ids, offsets = array("i"), array("i", [0])
        for word in words.to_numpy(zero_copy_only=False):
            if word[0] in self.model.ids:
                ids.fromlist([self.piece_ids[token] for token in self._backtrack(word)])
            else:
                ids.fromlist([self.model.byte_ids[byte] for byte in word.encode()])
            offsets.append(len(ids))
        return pa.table(
            {"word": words, "ids": list_array(np.array(offsets), np.array(ids))}
        )

    def _backtrack(self, word: str) -> list[int]:
        """Tokenize a word by backtracking. Positions index the reversed word, as reported by the automaton."""
        longest_match = dict(reversed(list(self.automaton.iter(word[::-1]))))
        failed = bytearray(len(word) // 8 + 2)
        pieces = self.pieces
        pair_cache = self.verdicts
        next_prefix = self.shorter
        tokens, pos = [0], len(word) - 1
        token = longest_match[pos]
        while True:
            next_pos = pos - len(pieces[token])
            pair_key = tokens[-1] * len(pieces) + token
            cached = (
                -pair_key
                if failed[next_pos >> 3] >> (next_pos & 7) & 1
                else pair_cache[pair_key % _PAIR_SLOTS]
            )
            if (
                cached == pair_key
                or cached != -pair_key
                and self._merge_again(pair_key)
            ):
                tokens.append(token)
                if next_pos < 0:
                    return tokens[1:]
                pos, token = next_pos, longest_match[next_pos]
            elif not (token := next_prefix[token]):
                failed[pos >> 3] |= 1 << (pos & 7)
                token = tokens.pop()
                pos += len(pieces[token])

    def _merge_again(self, pair_key: int) -> bool:
        """Check and cache whether BPE merging (highest score first, then leftmost) reproduces a token pair."""
        tokens = [
            self.pieces[token] for token in divmod(pair_key, len(self.pieces)) if token
        ]
        get_score = self.model.scores.get
        symbols = list("".join(tokens))
        scores = [get_score(a + b, -math.inf) for a, b in pairwise(symbols)]
        while scores and (best := max(scores)) > -math.inf:
            i = scores.index(best)
            symbols[i] += symbols.pop(i + 1)
            del scores[i]
            if i > 0:
                scores[i - 1] = get_score(symbols[i - 1] + symbols[i], -math.inf)
            if i < len(scores):
                scores[i] = get_score(symbols[i] + symbols[i + 1], -math.inf)
        is_valid = symbols == tokens
        self.verdicts[pair_key % _PAIR_SLOTS] = pair_key if is_valid else -pair_key
        return is_valid

    def _longest_proper_prefix(self, piece: str) -> str:
        prefix = piece[:-1]
        while prefix and prefix not in self.model.ids:
            prefix = prefix[:-1]
        return prefix


class Decoder:
    def __init__(self, model: PieceModel) -> None:
        self.surfaces = pa.array(model.surfaces, pa.large_binary())
        self.lengths = np.array([len(surface) for surface in model.surfaces])
        self.opens_with_space = np.zeros(len(model.surfaces), bool)
        self.opens_with_space[
            [piece_id for piece, piece_id in model.ids.items() if piece[0] == " "]
        ] = True

    def decode(self, id_lists: pa.ListArray) -> list[str | None]:
        ids = id_lists.flatten().to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        return [
            self._decode_one(ids[start:end])
            for start, end in pairwise(offsets.tolist())
        ]

    def _decode_one(self, ids: np.ndarray) -> str | None:
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.lengths):
            return None
        lengths = self.lengths[ids]
        if not lengths.any():
            return ""
        ends = lengths.cumsum()
        data = self.surfaces.take(ids).buffers()[2].to_pybytes()
        # Strip the space prefix added by encoding. An id with an empty surface still terminates a byte sequence.
        bounds = [
            int(self.opens_with_space[ids[(lengths > 0).argmax()]]),
            *ends[(lengths == 0) & (ends > 0)],
            ends[-1],
        ]
        return "".join(
            _decode_bytes(data[start:end]) for start, end in pairwise(bounds)
        )


def _decode_bytes(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
