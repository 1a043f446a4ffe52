"""Trains the semi-Markov CRF, and detects and redacts PII in full documents."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlabel.llm.arrays import HashIndex
from fundlabel.llm.mapping import annotate, sanitize_text, temp_column_name
from fundlabel.llm.pii.passages import SPANS_TYPE, sample_passages
from fundlabel.llm.pii.patterns import PII_KINDS, Span, find_patterns
from fundlabel.llm.pii.segments import (
    N_BUCKETS,
    LOCAL_BITS,
    MARGIN,
    N_SEGMENT_TEMPLATES,
    Tokens,
)
from fundlabel.llm.pii.semi_crf import (
    Features,
    Lattice,
    viterbi_decode,
    fit,
    local_scores,
    may_win,
    sum_feature_weights,
)
from fundlabel.llm.pii.weak_labels import build_weak_labels
from fundlabel.llm.samples import SampleSize

_TOKENS_PER_BATCH = 8_192
_SEGMENTS_PER_BATCH = 2**15
_SHORT_TOKENS = 4
_LINE_PENALTY = 1e6

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PiiSettings:
    max_tokens: int = 64
    """Maximum span length in tokens. Each punctuation mark is a token, so any password of this many characters fits."""
    max_passages: int = 10_000
    passage_length: int = 400
    """Training uses up to ``max_passages`` distinct passages. Longer texts are split to about ``passage_length``."""
    sample: SampleSize = SampleSize(rows=1_500, bytes=8 * 2**20)
    own_passages: int = 3
    surrogates: int = 6_000
    """For weak labelling, each sampled text contributes ``own_passages`` original passages, and the whole sample
    contributes ``surrogates`` passages containing a surrogate value."""
    passages_per_step: int = 32
    epochs: int = 3
    rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class PiiModel:
    weights: np.ndarray
    """One row per feature bucket and one column per PII kind. The size is fixed at 14 MB."""
    transitions: np.ndarray
    ordinary_words: np.ndarray
    """Hashes of the words that appear in lowercase in the training passages."""
    max_tokens: int
    n_left_out: int
    """Number of sampled passages skipped during training because of unusable spans."""

    @classmethod
    def fit(cls, texts: DataFrame, settings: PiiSettings = PiiSettings()) -> "PiiModel":
        """Train on rows of ``text``, of any length, and ``spans``, an array of (kind, start, end) in code points.

        Rows containing a null are treated as unlabelled and skipped. A passage is skipped with a warning if one of its
        spans has an unknown kind or is not a valid segment, i.e. it splits a word, crosses a line break or has too
        many tokens. A model with no training data predicts no spans.
        """
        passages = sample_passages(
            texts, settings.max_passages, settings.passage_length, settings.seed
        )
        return cls.fit_passages(passages, settings)

    @classmethod
    def fit_passages(
        cls, passages: pa.Table, settings: PiiSettings = PiiSettings()
    ) -> "PiiModel":
        tokens = Tokens(passages["text"].combine_chunks())
        # Batch passages of similar length, since the longest one determines the cost of a training step.
        by_length = passages.take(
            np.diff(np.searchsorted(tokens.starts, tokens.text_starts)).argsort(
                kind="stable"
            )
        )
        batches = filter(
            len, by_length.combine_chunks().to_batches(settings.passages_per_step)
        )
        lowercase_vocab = HashIndex(tokens.lower_case_words())
        results = [
            _build_lattice(batch, lowercase_vocab, settings.max_tokens)
            for batch in batches
        ]
        if n_skipped := sum(count for _, count in results):
            logger.warning(
                "%d of %d passages have a span that cannot be learned.",
                n_skipped,
                len(passages),
            )
        lattices = [lattice for lattice, _ in results if len(lattice.types)]
        params = fit(
            lattices,
            N_BUCKETS,
            len(PII_KINDS),
            settings.epochs,
            settings.rate,
            settings.seed,
        )
        return cls(*params, lowercase_vocab.hashes, settings.max_tokens, n_skipped)

    @classmethod
    def bootstrap(
        cls,
        docs: DataFrame,
        settings: PiiSettings = PiiSettings(),
        key: str = "doc_id",
        text: str = "text",
    ) -> "PiiModel":
        """Train on an unlabelled corpus using weak supervision. See ``weak_labels``."""
        sample_sizes = settings.sample, settings.own_passages, settings.surrogates
        return cls.fit(
            build_weak_labels(docs, *sample_sizes, key, text, settings.seed), settings
        )

    def find(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``pattern_spans``, ``spans`` and ``redacted`` columns, overwriting any with the same names.

        Spans are (kind, start, end) in code points, sorted by kind and start. ``spans`` holds the pattern matches
        plus any predicted spans they do not fully cover. ``redacted`` is the text with each span replaced by a
        placeholder such as ``<EMAIL>``, or null if there are no spans; overlapping spans share one placeholder. Null
        and empty texts have no spans. All rows are preserved, and identical texts get identical results.
        """
        tagger_args = (
            self.weights,
            self.transitions,
            self.ordinary_words,
            self.max_tokens,
        )
        broadcast = docs.sparkSession.sparkContext.broadcast(tagger_args)
        schema = f"pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}, redacted string"
        return annotate(
            docs,
            [sanitize_text(text)],
            lambda: partial(_detect_pii, Tagger(*broadcast.value)),
            schema,
        )

    def redact(
        self, docs: DataFrame, text: str = "text", length: str | None = None
    ) -> DataFrame:
        """Replace each PII span with its placeholder, preserving all rows and columns. A null text stays null.

        ``length`` optionally names a character count column, which is recomputed for redacted texts.
        """
        aliases = {name: temp_column_name("kept") for name in docs.columns}
        annotated_df = self.find(docs.toDF(*aliases.values()), aliases[text])
        updates = {aliases[text]: F.coalesce("redacted", aliases[text])}
        if length:
            updates[aliases[length]] = F.coalesce(F.length("redacted"), aliases[length])
        return (
            annotated_df.withColumns(updates).select(*aliases.values()).toDF(*aliases)
        )


class Tagger:
    """Per-task tagger that finds the optimal labelling over all segments, pruning those that cannot be part of it."""

    def __init__(
        self,
        weights: np.ndarray,
        transitions: np.ndarray,
        word_hashes: np.ndarray,
        max_tokens: int,
    ) -> None:
        self.ordinary = HashIndex(word_hashes)
        self.weights = weights
        self.transitions = transitions
        self.max_tokens = max_tokens
        self.whole_bound = N_SEGMENT_TEMPLATES * weights[2**LOCAL_BITS :].max(axis=0)
        self.n_scored = 0

    def spans(self, tokens: Tokens) -> Iterator[tuple[int, Span]]:
        """Yield (text index, span) for each predicted span."""
        window_starts = range(MARGIN, len(tokens) - MARGIN, _TOKENS_PER_BATCH)
        if candidates := [
            segments
            for start in window_starts
            for segments in self._hopeful(tokens, start)
        ]:
            for first, end, kind in viterbi_decode(
                *map(np.concatenate, zip(*candidates)), self.transitions
            ):
                text_idx = tokens.text_of(tokens.starts[first])
                base = tokens.text_starts[text_idx]
                yield text_idx, (
                    PII_KINDS[kind],
                    int(tokens.starts[first] - base),
                    int(tokens.ends[end - 1] - base),
                )

    def _hopeful(
        self, tokens: Tokens, start: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the first tokens, exclusive end tokens and scores of the unpruned segments starting in one window."""
        stop = min(start + _TOKENS_PER_BATCH + self.max_tokens, len(tokens) - MARGIN)
        start_scores, end_scores = local_scores(
            self.weights, tokens.local_features(start, stop, self.ordinary)
        )
        line_penalties = _LINE_PENALTY * tokens.is_break[start:stop].cumsum()[:, None]
        best_in_line = (
            np.maximum.accumulate((end_scores - line_penalties)[::-1])[::-1]
            + line_penalties
        )
        for firsts, max_len in self._promising(
            start_scores, best_in_line + self.whole_bound
        ):
            grid, mask = tokens.reach(start + firsts, max_len)
            first = np.repeat(grid[:, 0], mask.sum(axis=1))
            last = grid[mask]
            scores = start_scores[first - start] + end_scores[last - start]
            mask[mask.copy()] = viable = self._may_win(scores + self.whole_bound)
            if viable.any():
                active = mask.any(axis=1)
                scores = scores[viable] + sum_feature_weights(
                    self.weights, tokens.whole_features(grid[active], mask[active])
                )
                self.n_scored += len(scores)
                selected = self._may_win(scores)
                yield first[viable][selected], last[viable][selected] + 1, scores[
                    selected
                ]

    def _promising(
        self, start_scores: np.ndarray, end_bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield batches of candidate start positions in a window, each with its maximum segment length in tokens.

        ``end_bounds`` is an upper bound on the score gained by ending at or after each position. It rules out long
        segments for most start positions.
        """
        firsts = np.flatnonzero(
            self._may_win(start_scores + end_bounds)[:_TOKENS_PER_BATCH]
        )
        may_be_long = self._may_win(
            start_scores[firsts]
            + end_bounds.take(firsts + _SHORT_TOKENS, axis=0, mode="clip")
        )
        short_len = min(_SHORT_TOKENS, self.max_tokens)
        for positions, max_len in (
            (firsts[~may_be_long], short_len),
            (firsts[may_be_long], self.max_tokens),
        ):
            batch_size = max(_SEGMENTS_PER_BATCH // max_len, 1)
            yield from (
                (positions[i : i + batch_size], max_len)
                for i in range(0, len(positions), batch_size)
            )

    def _may_win(self, scores: np.ndarray) -> np.ndarray:
        return may_win(scores, self.transitions).any(axis=1)


def _detect_pii(tagger: Tagger, texts: pa.Array) -> dict[str, list]:
    tokens = Tokens(texts)
    pattern_spans: list[list[Span]] = [[] for _ in range(len(texts))]
    covered = np.zeros(tokens.text_starts[-1], bool)
    trigger_offsets = np.append(
        tokens.digit_places, tokens.starts[tokens.initials == ord("@")]
    )
    for text_idx in np.unique(tokens.text_of(trigger_offsets)).tolist():
        pattern_spans[text_idx] = find_patterns(texts[text_idx].as_py())
        for _, start, end in pattern_spans[text_idx]:
            covered[tokens.text_starts[text_idx] :][start:end] = True
    spans = [list(row_spans) for row_spans in pattern_spans]
    for text_idx, (kind, start, end) in tagger.spans(tokens):
        if not covered[tokens.text_starts[text_idx] :][start:end].all():
            spans[text_idx].append((kind, start, end))
    return {
        "pattern_spans": pattern_spans,
        "spans": [
            sorted(row_spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))
            for row_spans in spans
        ],
        "redacted": [
            _redact(texts[i].as_py(), row_spans) if row_spans else None
            for i, row_spans in enumerate(spans)
        ],
    }


def _redact(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts += [text[position:start], f"<{kind.upper()}>"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def _build_lattice(
    passages: pa.RecordBatch, lowercase_vocab: HashIndex, max_tokens: int
) -> tuple[Lattice, int]:
    """Return the segment lattice for a batch of annotated passages, and the number of passages skipped."""
    tokens = Tokens(passages["text"])
    grid, mask = tokens.reach(np.flatnonzero(~tokens.is_break), max_tokens)
    firsts = np.repeat(grid[:, 0], mask.sum(axis=1))
    lasts = grid[mask]
    text_ids = tokens.text_of(tokens.starts[firsts])
    text_offsets = tokens.text_starts[text_ids]
    span_starts = tokens.starts[firsts] - text_offsets
    span_ends = tokens.ends[lasts] - text_offsets
    labels = np.full(len(firsts), -1)
    is_usable = np.ones(len(passages), bool)
    for text_idx, spans in enumerate(passages["spans"].to_pylist()):
        for span in spans:
            is_match = (
                (text_ids == text_idx)
                & (span_starts == span["start"])
                & (span_ends == span["end"])
            )
            if is_match.any() and span["kind"] in PII_KINDS:
                labels[is_match] = PII_KINDS.index(span["kind"])
            else:
                is_usable[text_idx] = False
    valid = is_usable[text_ids]
    segment_features = tokens.whole_features(grid, mask)
    text_ids = text_ids[valid]
    firsts = firsts[valid] - MARGIN
    lasts = lasts[valid] - MARGIN
    features = Features(
        tokens.local_features(MARGIN, len(tokens) - MARGIN, lowercase_vocab),
        firsts,
        lasts,
        segment_features[:, valid],
    )
    shift = firsts[np.searchsorted(text_ids, text_ids)]
    return Lattice(
        text_ids, firsts - shift, lasts + 1 - shift, features, labels[valid]
    ), int((~is_usable).sum())
