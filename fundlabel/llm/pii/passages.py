"""Splits annotated texts of any length into short passages and samples them for training."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlabel.llm.pii.patterns import Span
from fundlabel.llm.texts import SPACE, to_code_points
from fundlabel.runtime import materialize

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
PASSAGE_SCHEMA = f"text string, spans {SPANS_TYPE}"

_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_CONTEXT_MARGIN = 30


def sample_passages(texts: DataFrame, limit: int, length: int, seed: int) -> pa.Table:
    """Sample up to ``limit`` distinct passages. Those with spans are usually rare, so up to half is reserved for them."""

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (row["text"], [tuple(span.values()) for span in row["spans"]])
                for row in batch.to_pylist()
            )
            yield passages_to_batch(
                passage
                for text, spans in rows
                for passage in split_passages(text, spans, length)
            )

    spans = F.filter(
        F.col("spans").cast(SPANS_TYPE), lambda span: span["start"] < span["end"]
    ).alias("spans")
    annotated_df = texts.select(F.col("text").cast("string"), spans).dropna()
    passages_df = materialize(
        annotated_df.mapInArrow(split_partition, PASSAGE_SCHEMA).distinct()
    )
    sort_key = F.xxhash64("text", "spans", F.lit(seed))
    has_spans = F.size("spans") > 0
    strata = [
        passages_df.filter(cond).orderBy(sort_key).limit(limit).toArrow()
        for cond in (has_spans, ~has_spans)
    ]
    interleaved = np.concatenate([np.arange(len(table)) for table in strata]).argsort(
        kind="stable"
    )
    return pa.concat_tables(strata).take(
        np.random.default_rng(seed).permutation(interleaved[:limit])
    )


def split_passages(
    text: str, spans: list[Span], length: int
) -> Iterator[tuple[str, list[Span]]]:
    """Split a text into passages of about ``length``, never inside a span and preferably at whitespace away from one."""
    far_from_spans, is_space, start = (
        _outside_spans_mask(spans, len(text), _CONTEXT_MARGIN),
        np.append(to_code_points(text) <= SPACE, True),
        0,
    )
    split_points = [
        np.flatnonzero(mask)
        for mask in (
            far_from_spans & is_space,
            far_from_spans,
            _outside_spans_mask(spans, len(text), 0),
        )
    ]
    while start < len(text):
        stops = [
            int(offsets[np.searchsorted(offsets, min(start + length, len(text)))])
            for offsets in split_points
        ]
        stop = next((stop for stop in stops if stop <= start + 2 * length), stops[-1])
        yield text[start:stop], [
            (kind, a - start, b - start) for kind, a, b in spans if start <= a < stop
        ]
        start = stop


def passages_to_batch(passages: Iterable[tuple[str, list[Span]]]) -> pa.RecordBatch:
    rows = list(passages)
    texts = [row[0] for row in rows]
    spans = [row[1] for row in rows]
    return pa.record_batch(
        {
            "text": pa.array(texts, pa.string()),
            "spans": pa.array(spans, _ARROW_SPANS_TYPE),
        }
    )


def _outside_spans_mask(spans: list[Span], length: int, margin: int) -> np.ndarray:
    """Return a mask of the character boundaries at least ``margin`` from every span. The end of the text is always set."""
    mask = np.ones(length + 1, bool)
    for _, start, end in spans:
        mask[max(start + 1 - margin, 0) : min(end + margin, length)] = False
    return mask
