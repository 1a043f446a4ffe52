"""Gradient descent for the continuous bag-of-words model on one block of text, for use inside tasks.

Tokens are row numbers of the block's two layers: the ``inputs`` that make a context, and the ``outputs`` that score
a token in it.
"""

from dataclasses import dataclass

import numpy as np

from fundlabel.functions.matrices import sum_runs

OCCURRENCES_PER_STEP = 128


@dataclass
class EmbeddingLayer:
    """Vectors, with how many gradients each has received."""

    vectors: np.ndarray
    uses: np.ndarray

    def descend(self, rows: np.ndarray, gradients: np.ndarray, rate: float) -> None:
        """A row's gradients are summed and divided by the root of their number, so common tokens do not overshoot."""
        distinct, counts = np.unique(rows, return_counts=True)
        sums = sum_runs(gradients[rows.argsort(kind="stable")], counts)
        self.vectors[distinct] -= (
            sums * (rate / np.sqrt(counts)).astype(sums.dtype)[:, None]
        )
        self.uses[distinct] += counts


def step(
    inputs: EmbeddingLayer,
    outputs: EmbeddingLayer,
    contexts: np.ndarray,
    candidates: np.ndarray,
    rate: float,
) -> None:
    """One step on the loss of some occurrences.

    Each has a row of ``contexts``, padded with -1, and a row of ``candidates``: its own token, then the negatives.
    """
    owners, places = np.nonzero(contexts >= 0)
    neighbours = contexts[owners, places]
    sizes = np.bincount(owners)
    shares = (1 / sizes).astype(inputs.vectors.dtype)[:, None]
    means = sum_runs(inputs.vectors[neighbours], sizes) * shares
    scored = outputs.vectors[candidates]
    errors = (1 + np.tanh(np.vecdot(scored, means[:, None]) / 2)) / 2
    errors[:, 0] -= 1
    inputs.descend(
        neighbours, (np.einsum("oc,ocd->od", errors, scored) * shares)[owners], rate
    )
    outputs.descend(
        candidates.ravel(),
        (errors[..., None] * means[:, None]).reshape(candidates.size, -1),
        rate,
    )


def train_block(
    inputs: EmbeddingLayer,
    outputs: EmbeddingLayer,
    tokens: np.ndarray,
    sentences: np.ndarray,
    noise: np.ndarray,
    window: int,
    negatives: int,
    rates: tuple[float, float],
    random: np.random.Generator,
) -> None:
    """Visit every occurrence that has a context once, in random order, at a rate that runs from first to last.

    ``sentences`` numbers the sentence of each of the ``tokens``. Negatives are drawn in proportion to ``noise``.
    """
    shifts = np.delete(np.arange(-window, window + 1), window)
    order = (
        random.permutation(np.flatnonzero(np.bincount(sentences)[sentences] > 1))
        + window
    )
    tokens, sentences = (
        np.pad(values, window, constant_values=-1) for values in (tokens, sentences)
    )
    drawn = random.choice(len(noise), (len(order), negatives), p=noise / noise.sum())
    starts = range(0, len(order), OCCURRENCES_PER_STEP)
    for start, rate in zip(starts, np.linspace(*rates, len(starts), endpoint=False)):
        some = slice(start, start + OCCURRENCES_PER_STEP)
        centres = order[some, None]
        contexts = np.where(
            sentences[centres + shifts] == sentences[centres],
            tokens[centres + shifts],
            -1,
        )
        step(inputs, outputs, contexts, np.hstack([tokens[centres], drawn[some]]), rate)
