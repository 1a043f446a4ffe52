"""Count tokens per field or section so that the counts add up to the document total.

Encoding each section separately produces different tokens from those a model sees. Instead, each document is encoded
once, each token's character span is joined to the section spans, and an allocation rule decides where to count a
token that crosses a boundary:

- ``last``: in the section containing its last character, so a leading space is counted with the word after it.
- ``first``: in the section containing its first character.
- ``share``: in each section in proportion to its characters there, which gives fractional counts.

Byte-level tokens that together encode one character each get that character's span. The prefix space added by the
tokenizer has no span; if it is a separate token, it gets the span of the first character.
"""

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlabel.llm.arrays import list_array, lengths_to_offsets, offsets_to_row_indices
from fundlabel.llm.mapping import sanitize_text
from fundlabel.llm.pieces import Encoder, PieceModel

ALLOCATION_RULES = ("last", "first", "share")
SENTENCE_END_PATTERN = r"[.!?]\s+|\n\s*"


def count_by_section(
    docs: DataFrame,
    model: PieceModel,
    sections: str | Column,
    rule: str = "last",
    text: str | Column = "text",
) -> DataFrame:
    """Add or replace the ``n_tokens`` and ``section_tokens`` columns.

    ``sections`` is an array of structs with ``start`` (inclusive) and ``end`` (exclusive) in code points. The result
    has one (start, end, n_tokens, n_crossing) struct per section, in the same order; ``n_crossing`` counts the tokens
    that are only partly inside. Sections may overlap or leave gaps, and are clipped to the text. A section is empty if
    it is null, has a null bound or ends before it starts. Null text and null arrays are treated as empty.
    """

    def to_span(section: Column) -> Column:
        start = section["start"].cast("long")
        end = section["end"].cast("long")
        return F.when(
            start.isNotNull() & end.isNotNull(), F.array(start, end)
        ).otherwise(F.array(F.lit(0), F.lit(0)))

    def unpack_sections(
        _: pa.Array, spans: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, ends = spans.flatten().flatten().to_numpy().reshape(-1, 2).T
        return starts, ends, lengths_to_offsets(spans.value_lengths().to_numpy())

    inputs = [
        sanitize_text(text),
        F.coalesce(F.transform(sections, to_span), F.array()),
    ]
    return _count(docs, model, inputs, unpack_sections, rule)


def count_by_boundary(
    docs: DataFrame,
    model: PieceModel,
    boundary: str = SENTENCE_END_PATTERN,
    rule: str = "last",
    text: str = "text",
) -> DataFrame:
    """Like ``count_by_section``, but split the text into sections after each match of the ``boundary`` regex.

    The sections cover the whole text, so their counts add up to ``n_tokens``. Null or empty text has one empty section.
    """
    pattern = re.compile(boundary)

    def find_sections(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, ends, offsets = [], [], [0]
        for doc_text in texts.to_pylist():
            split_points = [
                pos
                for match in pattern.finditer(doc_text)
                if 0 < (pos := match.end()) < len(doc_text)
            ]
            starts += [0, *split_points]
            ends += [*split_points, len(doc_text)]
            offsets.append(len(starts))
        return np.array(starts), np.array(ends), np.array(offsets)

    return _count(docs, model, [sanitize_text(text)], find_sections, rule)


def count_by_field(
    docs: DataFrame,
    model: PieceModel,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "last",
) -> DataFrame:
    """Apply ``count_by_section`` to the concatenated fields and add a ``field_tokens`` map of counts per field.

    Null fields are treated as empty. Each separator belongs to the preceding field.
    """
    *leading, last = (sanitize_text(name) for name in fields)
    parts = [*(F.concat(value, F.lit(separator)) for value in leading), last]
    spans, start = [], F.lit(0)
    for part in parts:
        end = start + F.length(part)
        spans.append(F.struct(start.alias("start"), end.alias("end")))
        start = end
    counted = count_by_section(docs, model, F.array(*spans), rule, F.concat(*parts))
    return counted.withColumn(
        "field_tokens",
        F.map_from_arrays(F.lit(list(fields)), "section_tokens.n_tokens"),
    )


def _count(
    docs: DataFrame,
    model: PieceModel,
    inputs: list[Column],
    get_sections: Callable,
    rule: str,
) -> DataFrame:
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ALLOCATION_RULES)}.")

    def init_task(model: PieceModel):
        encoder = Encoder(model)
        char_counts = _count_char_starts(model)

        def count_batch(texts: pa.Array, *extra_inputs: pa.Array) -> dict[str, object]:
            ids = encoder.encode(texts)
            starts, ends, offsets = get_sections(texts, *extra_inputs)
            lengths = pc.utf8_length(texts).to_numpy()
            row_indices = offsets_to_row_indices(offsets)
            starts = starts.clip(0, lengths[row_indices])
            ends = ends.clip(starts, lengths[row_indices])
            text_offsets = lengths_to_offsets(lengths)
            token_spans = _compute_token_spans(ids, char_counts, text_offsets)
            counts = _merge_join_sections(
                *token_spans,
                starts + text_offsets[row_indices],
                ends + text_offsets[row_indices],
                rule,
            )
            sections = pa.StructArray.from_arrays(
                [starts, ends, *counts], ["start", "end", "n_tokens", "n_crossing"]
            )
            return {
                "n_tokens": ids.value_lengths(),
                "section_tokens": list_array(offsets, sections),
            }

        return count_batch

    section_schema = f"start:long,end:long,n_tokens:{'double' if rule == 'share' else 'long'},n_crossing:long"
    return model.annotate(
        docs,
        inputs,
        init_task,
        f"n_tokens long, section_tokens array<struct<{section_schema}>>",
    )


def _count_char_starts(model: PieceModel) -> np.ndarray:
    """Return the number of characters that start in each token, by ID. UTF-8 continuation bytes do not count."""
    continuation_bytes = bytes(range(0x80, 0xC0))
    return np.array(
        [len(surface.translate(None, continuation_bytes)) for surface in model.surfaces]
    )


def _compute_token_spans(
    ids: pa.ListArray, char_counts: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start and end in the texts concatenated at ``text_offsets``. Both arrays are sorted."""
    offsets = ids.offsets.to_numpy()
    token_lengths = char_counts[ids.flatten().to_numpy()]
    row_indices = offsets_to_row_indices(offsets)
    char_offsets = lengths_to_offsets(token_lengths)
    ends = char_offsets[1:] - char_offsets[offsets[:-1]][row_indices] - 1
    starts = ends - np.maximum(token_lengths, 1)
    return (
        np.maximum(starts, 0) + text_offsets[row_indices],
        np.maximum(ends, 1) + text_offsets[row_indices],
    )


def _merge_join_sections(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge join sorted tokens to sections, returning each section's allocated and boundary-crossing token counts."""
    bounds = np.stack([starts, ends])
    n_started = np.searchsorted(token_starts, bounds)
    n_ended = np.searchsorted(token_ends, bounds, "right")
    n_contained = np.maximum(n_ended[1] - n_started[0], 0)
    n_crossing = np.where(ends > starts, n_started[1] - n_ended[0] - n_contained, 0)
    n_before = n_started if rule == "first" else n_ended
    if rule == "share":
        n_before = n_ended.astype(float)
        splits_token = n_started > n_ended
        split_indices = n_ended[splits_token]
        n_before[splits_token] += (
            bounds[splits_token] - token_starts[split_indices]
        ) / (token_ends[split_indices] - token_starts[split_indices])
    return n_before[1] - n_before[0], n_crossing
