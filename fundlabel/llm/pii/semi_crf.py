"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a sequence into typed segments and single outside tokens. Its score is the sum of the segments'
feature weights, plus a transition weight for each pair of adjacent segments. Outside tokens score zero.

A segment's local score is computed from prefix sums in constant time, and its whole-segment features are bounded by
their maximum weights. If the resulting upper bound cannot beat labelling the tokens as outside, the segment can be
pruned without computing those features. Training keeps the bound tight by capping whole-segment weights and applying
a small penalty to high bounds in sequences without PII.
"""

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np

from fundlabel.llm.arrays import sigmoid

MAX_SEGMENT_WEIGHT = 1.0
_BOUND_PENALTY = 0.004
_NEGLIGIBLE_THRESHOLD = 1e-4
_IMPOSSIBLE_SCORE = np.float32(-1e4)


@dataclass(frozen=True)
class Features:
    """Hashed feature buckets, one row per template. ``local`` is indexed by role and token, ``whole`` by segment."""

    local: list[np.ndarray]
    firsts: np.ndarray
    lasts: np.ndarray
    whole: np.ndarray


@dataclass(frozen=True)
class Lattice:
    """Candidate segments for a mini-batch of short sequences, each with its gold type or -1."""

    sequences: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: Features
    types: np.ndarray


def sum_feature_weights(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Sum the weights of each column of feature buckets, returning one score per column and type."""
    scores = np.zeros((features.shape[1], weights.shape[1]), np.float32)
    for buckets in features:
        scores += weights.take(buckets, axis=0)
    return scores


def local_scores(
    weights: np.ndarray, local_features: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end scores for each token and type.

    A segment's local score is the start score of its first token plus the end score of its last token.
    """
    first_scores, token_scores, last_scores = (
        sum_feature_weights(weights, features) for features in local_features
    )
    prefix_sums = token_scores.cumsum(axis=0, dtype=np.float64)
    return first_scores + token_scores - prefix_sums, prefix_sums + last_scores


def viterbi_decode(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return the best labelling as (start, end, type) tuples, by dynamic programming over segments sorted by end."""
    rows, types = np.nonzero(may_win(scores, transitions))
    segments = sorted(
        zip(
            ends[rows].tolist(),
            starts[rows].tolist(),
            types.tolist(),
            scores[rows, types].tolist(),
        )
    )
    transition_scores = transitions.tolist()
    paths_by_end: dict[int, dict[int, tuple[float, int]]] = {}
    best_ends = [-1]
    best_paths = [(0.0, -1)]
    backpointers = []
    for idx, (end, start, type_id, score) in enumerate(segments):
        gap_path = best_paths[bisect_left(best_ends, start) - 1]
        adjacent_paths = (
            (total + transition_scores[prev_type][type_id], prev_idx)
            for prev_type, (total, prev_idx) in paths_by_end.get(start, {}).items()
        )
        total, prev_idx = max([gap_path, *adjacent_paths])
        backpointers.append(prev_idx)
        path = (total + score, idx)
        paths_by_type = paths_by_end.setdefault(end, {})
        paths_by_type[type_id] = max(paths_by_type.get(type_id, path), path)
        if path[0] > best_paths[-1][0]:
            best_ends.append(end)
            best_paths.append(path)
    decoded, idx = [], best_paths[-1][1]
    while idx >= 0:
        end, start, type_id, _ = segments[idx]
        decoded.append((start, end, type_id))
        idx = backpointers[idx]
    return decoded[::-1]


def may_win(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of the typed segments that could appear in an optimal labelling.

    The rest are safe to prune, because labelling their tokens as outside never lowers the score.
    """
    return scores > -(
        transitions.max(axis=0, initial=0) + transitions.max(axis=1, initial=0)
    )


def compute_marginals(
    lattice: Lattice, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get each typed segment's marginal probability and the expected transition counts."""
    seq_ids = lattice.sequences
    starts = lattice.starts
    ends = lattice.ends
    n_sequences = seq_ids.max() + 1
    seq_len = ends.max()
    max_width = (ends - starts).max()
    n_labels = len(transitions) + 1
    padded_transitions = np.pad(transitions, (1, 0))
    by_start, by_end = np.full(
        (2, seq_len + 1, max_width, n_sequences, n_labels), _IMPOSSIBLE_SCORE
    )
    by_start[:, 0, :, 0] = by_end[:, 0, :, 0] = 0
    by_start[starts, ends - starts - 1, seq_ids, 1:] = by_end[
        ends, ends - starts - 1, seq_ids, 1:
    ] = scores

    alpha_end, alpha_start, beta_start, beta_end = np.full(
        (4, seq_len + 1, n_sequences, n_labels), _IMPOSSIBLE_SCORE
    )
    alpha_end[0, :, 0] = alpha_start[0] = beta_end[seq_len] = 0
    for pos in range(1, seq_len + 1):
        width = min(pos, max_width)
        alpha_end[pos] = _logsumexp(
            alpha_start[pos - width : pos][::-1] + by_end[pos, :width]
        )
        alpha_start[pos] = _logsumexp(
            alpha_end[pos].T[:, :, None] + padded_transitions[:, None]
        )
    for pos in reversed(range(seq_len)):
        width = min(seq_len - pos, max_width)
        beta_start[pos] = _logsumexp(
            by_start[pos, :width] + beta_end[pos + 1 : pos + 1 + width]
        )
        beta_end[pos] = _logsumexp(
            beta_start[pos].T[:, :, None] + padded_transitions.T[:, None]
        )

    log_z = beta_end[0, :, 0]
    segment_probs = np.exp(
        alpha_start[starts, seq_ids, 1:]
        + scores
        + beta_end[ends, seq_ids, 1:]
        - log_z[seq_ids, None]
    )
    transition_probs = np.exp(
        (alpha_end[:, :, 1:, None] - log_z[:, None, None])
        + transitions
        + beta_start[:, :, None, 1:]
    )
    return segment_probs, transition_probs.sum(axis=(0, 1))


def fit(
    lattices: list[Lattice],
    n_buckets: int,
    n_types: int,
    epochs: int,
    rate: float,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature and transition weights by maximum likelihood, taking one AdaGrad step per lattice."""
    weights = np.zeros((n_buckets, n_types), np.float32)
    transitions = np.zeros((n_types, n_types), np.float32)
    grad_squares = np.ones(weights.size, np.float32)
    transition_grad_squares = np.ones_like(transitions)

    def adagrad_step(
        features: np.ndarray, grads: np.ndarray, max_weight: float = np.inf
    ) -> None:
        rows, type_ids = np.nonzero(np.abs(grads) > _NEGLIGIBLE_THRESHOLD)
        indices, inverse = np.unique(
            features[:, rows] * n_types + type_ids, return_inverse=True
        )
        weight_grads = np.bincount(
            inverse.ravel(), np.tile(grads[rows, type_ids], len(features))
        )
        grad_squares[indices] += weight_grads**2
        weights.ravel()[indices] = np.minimum(
            weights.ravel()[indices]
            - rate * weight_grads / np.sqrt(grad_squares[indices]),
            max_weight,
        )

    rng = np.random.default_rng(seed)
    for idx in (idx for _ in range(epochs) for idx in rng.permutation(len(lattices))):
        lattice, features = lattices[idx], lattices[idx].features
        start_scores, end_scores = local_scores(weights, features.local)
        local_score = (
            start_scores[features.firsts] + end_scores[features.lasts]
        ).astype(np.float32)
        grads, transition_grads = _compute_gradients(
            lattice,
            local_score + sum_feature_weights(weights, features.whole),
            transitions,
        )
        adagrad_step(features.whole, grads, MAX_SEGMENT_WEIGHT)

        is_negative = ~np.isin(lattice.sequences, lattice.sequences[lattice.types >= 0])
        grads[is_negative] += _BOUND_PENALTY * sigmoid(
            local_score[is_negative] + len(features.whole) * MAX_SEGMENT_WEIGHT
        )
        start_grads, end_grads = (
            _sum_by_token(grads, tokens, len(start_scores))
            for tokens in (features.firsts, features.lasts)
        )
        for role_features, role_grads in zip(
            features.local,
            [
                start_grads,
                (start_grads - end_grads).cumsum(axis=0) + end_grads,
                end_grads,
            ],
        ):
            adagrad_step(role_features, role_grads)
        transition_grad_squares += transition_grads**2
        transitions -= rate * transition_grads / np.sqrt(transition_grad_squares)
    # Round to multiples of 1/1024 so sums are exact and a text's scores do not depend on earlier texts in the task.
    return np.round(weights * 1024) / 1024, np.round(transitions * 1024) / 1024


def _compute_gradients(
    lattice: Lattice, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients for typed segments and transitions: expected counts minus gold counts."""
    grads, transition_grads = compute_marginals(lattice, scores, transitions)
    gold_rows = np.flatnonzero(lattice.types >= 0)
    grads[gold_rows, lattice.types[gold_rows]] -= 1
    left, right = gold_rows[:-1], gold_rows[1:]
    is_adjacent = (lattice.sequences[left] == lattice.sequences[right]) & (
        lattice.ends[left] == lattice.starts[right]
    )
    np.subtract.at(
        transition_grads,
        (lattice.types[left[is_adjacent]], lattice.types[right[is_adjacent]]),
        1,
    )
    return grads, transition_grads


def _sum_by_token(grads: np.ndarray, tokens: np.ndarray, n_tokens: int) -> np.ndarray:
    return np.stack(
        [np.bincount(tokens, type_grads, n_tokens) for type_grads in grads.T], axis=1
    )


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    """Compute a numerically stable log-sum-exp along the first axis."""
    max_term = terms.max(axis=0)
    return max_term + np.log(np.exp(np.maximum(terms - max_term, -60)).sum(axis=0))
