"""Cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash rotates a vector with three rounds of random sign flips and a fast Hadamard transform, then returns the
nearest cross-polytope vertex: the largest-magnitude coordinate and its sign. A table concatenates several hashes.
All but the last determine a vector's *cell*, and the last splits the cell into *buckets*. A vector is stored in the
bucket of its nearest vertex and probes the buckets of its few nearest vertices (multi-probe LSH). Two vectors
*collide* in a table if either probes the other's bucket.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from fundlabel.functions.matrices import normalize_rows

_ROUNDS = 3
_TRIAL_PAIRS = 4_096
_VALUES_PER_BATCH = 2**16


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform to each column in place. Column length must be a power of two."""
    for level in range(len(columns).bit_length() - 1):
        halves = columns.reshape(-1, 2, columns.shape[1] << level)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return columns


@dataclass(frozen=True)
class HashTables:
    """LSH tables for unit vectors of up to ``width`` dimensions. Hashing is bit-for-bit independent of the other
    vectors in a batch, so any task can recompute a vector's hash."""

    width: int
    n_tables: int
    cell_hashes: int
    probes: int
    seed: int

    @classmethod
    def plan(
        cls,
        width: int,
        n_cells: float,
        cosine: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> "HashTables":
        """Configure enough tables, of at least ``n_cells`` cells each, to reach ``recall`` for pairs at ``cosine``.

        Rotations are random, so the collision probability depends only on the angle. It is estimated from random pairs.
        """
        tables = cls(max(width, 2), 1, 1, probes, seed)
        while tables.n_vertices**tables.cell_hashes < n_cells:
            tables = replace(tables, cell_hashes=tables.cell_hashes + 1)
        anchors, noise = np.random.default_rng(seed).standard_normal(
            (2, _TRIAL_PAIRS, tables.width)
        )
        anchors = normalize_rows(anchors)
        orthogonal = normalize_rows(
            noise - anchors * np.einsum("ij,ij->i", anchors, noise)[:, None]
        )
        trial_vectors = np.vstack(
            [anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal]
        )
        n_collisions = tables.meet(
            trial_vectors, *np.arange(len(trial_vectors)).reshape(2, -1), table=0
        ).sum()
        collision_prob = max(n_collisions, 1) / (_TRIAL_PAIRS + 1)
        return replace(
            tables,
            n_tables=math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)),
        )

    @property
    def n_vertices(self) -> int:
        """Twice the padded dimension, which has a minimum because Hadamard rounds mix poorly in low dimensions."""
        return 2 << max((self.width - 1).bit_length(), 5)

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        cells = np.zeros(len(unit_vectors), np.int64)
        for hash_index in range(1, self.cell_hashes + 1):
            cells = (
                cells * self.n_vertices
                + self._vertices(unit_vectors, table, hash_index, 1)[:, 0]
            )
        return cells

    def buckets(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the buckets each vector probes within its cell, starting with its own bucket."""
        return self._vertices(unit_vectors, table, 0, self.probes)

    def meet(
        self, unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray, table: int
    ) -> np.ndarray:
        """Return whether each pair of row indices collides in ``table``. Only the referenced rows are hashed."""
        referenced = np.zeros(len(unit_vectors), bool)
        referenced[left] = referenced[right] = True
        positions = referenced.cumsum() - 1
        left, right = positions[left], positions[right]
        cells = self.cells(unit_vectors[referenced], table)
        buckets = self.buckets(unit_vectors[referenced], table)
        return (cells[left] == cells[right]) & (
            probes(buckets, left, right) | probes(buckets, right, left)
        )

    def _vertices(
        self, unit_vectors: np.ndarray, table: int, hash_index: int, top_k: int
    ) -> np.ndarray:
        dim = self.n_vertices // 2
        signs = np.random.default_rng([self.seed, table, hash_index]).choice(
            np.float32([-1, 1]), (_ROUNDS, dim, 1)
        )
        vertices = np.empty((len(unit_vectors), min(top_k, dim)), np.int32)
        batch_size = max(_VALUES_PER_BATCH // dim, 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(unit_vectors), batch_size)
        ):
            rotated = np.zeros((dim, len(unit_vectors[batch])), np.float32)
            rotated[: unit_vectors.shape[1]] = unit_vectors[batch].T
            for round_signs in signs:
                rotated = hadamard_transform(rotated * round_signs)
            magnitudes = np.abs(rotated.T, order="C")
            for rank in range(vertices.shape[1]):
                nearest = np.arange(len(magnitudes)), magnitudes.argmax(axis=1)
                vertices[batch, rank] = 2 * nearest[1] + (rotated.T[nearest] < 0)
                magnitudes[nearest] = -1
        return vertices


def probes(
    buckets: np.ndarray, queries: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """For each pair of row indices, return whether the query probes the candidate's bucket."""
    candidate_buckets = buckets[:, 0][candidates]
    return np.any(
        [probe_buckets[queries] == candidate_buckets for probe_buckets in buckets.T],
        axis=0,
    )
