"""Link distinct vectors with high cosine similarity using cross-polytope LSH.

Each vector is shuffled once per hash table to the task that handles its cell, where it probes its buckets. Every
colliding pair is verified in double precision and counted only in the first table where it collides. Pairs are never
shuffled: each task emits only per-vector link counts and a spanning forest.

Skewed cells are salted into *lanes*, and each pair of lanes (a *tile*) is one unit of work. A large cluster of
near-duplicates would still have quadratic cost. However, vectors within half the threshold angle of a pivot are all
linked to each other, so such a *clique* is counted by aggregation and tiles entirely within it are skipped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlabel.functions.matrices import from_matrix, normalize_rows
from fundlabel.llm.arrays import (
    bounded_slices,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from fundlabel.llm.components import spanning_forest
from fundlabel.llm.cross_polytope import HashTables, probes
from fundlabel.llm.mapping import annotate
from fundlabel.operators.joins import join_lookup
from fundlabel.runtime import materialize

NO_CLIQUE = -1
VALUES_PER_TASK = 2**24
PAIRS_PER_BATCH = 2**20
_MAX_GATHERED_VALUES = 2**18
_MIN_MATMUL_PAIRS = 256
"""Buckets with more candidate pairs than this are verified by matrix multiplication."""
_PIVOT_SAMPLE_SIZE = 2_048
_MIN_PIVOT_SUPPORT = 8
_ROUNDING_TOLERANCE = 1e-9
_TILE_KEYS = ["table", "group", "cell", "low", "high"]


@dataclass(frozen=True)
class LinkSettings:
    min_cosine: float = 0.93
    recall: float = 0.99
    """Probability of finding a pair exactly at the threshold, at any dataset size. It is higher for closer pairs."""
    probes: int = 4
    cell_rows: int = 8_192
    """Target maximum rows per cell, assuming uniformly distributed vectors. Determines the number of cells."""
    lane_rows: int = 16_384
    """Cells with more rows than this are split into lanes of this size."""
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The cosine must be above 0 and at most 1, and the recall between 0 and 1."
            )


def link_points(points_df: DataFrame, settings: LinkSettings) -> DataFrame:
    """Return (node, other, n) links for materialized (node, group, weight, vector) rows with finite, nonzero vectors.

    Rows with a non-null ``other`` are edges that give the same connected components as the full set of links found
    within each group. Summing ``n`` for a node gives the total weight of its neighbours.
    """
    group_sizes_df = points_df.groupBy("group").agg(
        F.count("*").alias("n"), F.max(F.size("vector")).alias("width")
    )
    n_points, max_group_size, width = (
        value or 1
        for value in group_sizes_df.agg(F.sum("n"), F.max("n"), F.max("width")).first()
    )
    n_cells = max_group_size / settings.cell_rows
    tables = HashTables.plan(
        width,
        n_cells,
        settings.min_cosine,
        settings.recall,
        settings.probes,
        settings.seed,
    )

    points_df = points_df.withColumn("clique", F.lit(NO_CLIQUE))
    skewed_cells_df = _find_skewed_cells(
        _replicate_to_cells(points_df, tables), settings.lane_rows
    )
    if not skewed_cells_df.isEmpty():
        skewed_points_df = join_lookup(
            _replicate_to_cells(points_df, tables), skewed_cells_df, _TILE_KEYS[:3]
        )
        points_df = materialize(
            _assign_cliques(
                points_df, skewed_points_df, tables.width, settings.min_cosine
            )
        )
        skewed_cells_df = _find_skewed_cells(
            _replicate_to_cells(points_df, tables), settings.lane_rows
        )

    n_copies = n_points * tables.n_tables + (
        skewed_cells_df.agg(F.sum("more_copies")).first()[0] or 0
    )
    n_partitions = max(
        points_df.sparkSession.sparkContext.defaultParallelism,
        n_copies * width // VALUES_PER_TASK,
    )
    tiles_df = (
        _tiles(_replicate_to_cells(points_df, tables), skewed_cells_df)
        .repartition(n_partitions, *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )
    schema = "node long, other long, n long"
    links_df = tiles_df.mapInArrow(
        lambda batches: _link_tiles(batches, tables, settings.min_cosine), schema
    )
    return links_df.union(_build_clique_links(points_df))


def to_unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a double-precision matrix of L2-normalised rows, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return normalize_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def _replicate_to_cells(points_df: DataFrame, tables: HashTables) -> DataFrame:
    def compute_cells(vectors: pa.Array) -> dict[str, pa.Array]:
        unit_vectors = to_unit_vectors(vectors, tables.width)
        return {
            "cells": from_matrix(
                np.stack(
                    [
                        tables.cells(unit_vectors, table)
                        for table in range(tables.n_tables)
                    ],
                    1,
                )
            )
        }

    hashed_df = annotate(
        points_df, [F.col("vector")], lambda: compute_cells, "cells array<long>"
    )
    return hashed_df.select(
        *points_df.columns, F.posexplode("cells").alias("table", "cell")
    )


def _find_skewed_cells(copies: DataFrame, lane_rows: int) -> DataFrame:
    """Return cells larger than ``lane_rows``, with their largest clique (``core``) and core and non-core lane counts."""
    row_count = F.col("count")
    clique = F.col("clique")
    cells_df = (
        copies.groupBy(*_TILE_KEYS[:3], "clique")
        .count()
        .groupBy(*_TILE_KEYS[:3])
        .agg(
            F.sum(row_count).alias("size"),
            F.max(F.when(clique != NO_CLIQUE, F.struct(row_count, clique))).alias(
                "largest"
            ),
        )
    )
    core_size = F.coalesce("largest.count", F.lit(0))
    lanes = F.ceil((F.col("size") - core_size) / lane_rows)
    core_lanes = F.ceil(core_size / lane_rows)
    lane_cols = {
        "core": F.col("largest.clique"),
        "lanes": lanes,
        "core_lanes": core_lanes,
        "more_copies": F.col("size") * (lanes - 1)
        + (F.col("size") - core_size) * core_lanes,
    }
    return materialize(
        cells_df.filter(F.col("size") > lane_rows)
        .withColumns(lane_cols)
        .drop("size", "largest")
    )


def _assign_cliques(
    points_df: DataFrame, skewed_points_df: DataFrame, width: int, min_cosine: float
) -> DataFrame:
    """Assign each point to the clique of the first pivot within half the threshold angle. Pivots are computed from a
    sample of the skewed cells; clusters that the sample misses fall back to pairwise comparison in tiles.
    """
    sample_df = (
        skewed_points_df.orderBy(F.xxhash64("group", "vector", "table"))
        .limit(_PIVOT_SAMPLE_SIZE)
        .select("group", "vector")
    )
    sample = sample_df.toArrow()
    unit_vectors = to_unit_vectors(sample["vector"].combine_chunks(), width)
    groups = sample["group"].to_numpy()
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        groups[:, None] == groups
    )
    centres, members = [], []
    while (support := adjacency.sum(axis=1)).max() >= _MIN_PIVOT_SUPPORT:
        centres.append(support.argmax())
        members.append(adjacency[centres[-1]].copy())
        adjacency[:, members[-1]] = False
    if not centres:
        return points_df
    pivots = normalize_rows(np.array(members) @ unit_vectors)
    pivot_groups = groups[centres]
    min_pivot_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE

    def compute_cliques(
        vectors: pa.Array, vector_groups: pa.Array
    ) -> dict[str, np.ndarray]:
        in_clique = (to_unit_vectors(vectors, width) @ pivots.T >= min_pivot_cosine) & (
            vector_groups.to_numpy()[:, None] == pivot_groups
        )
        return {
            "clique": np.where(
                in_clique.any(axis=1), in_clique.argmax(axis=1), NO_CLIQUE
            )
        }

    return annotate(
        points_df,
        [F.col("vector"), F.col("group")],
        lambda: compute_cliques,
        "clique int",
    )


def _build_clique_links(points_df: DataFrame) -> DataFrame:
    members_df = points_df.filter(F.col("clique") != NO_CLIQUE)
    cliques_df = members_df.groupBy("clique").agg(
        F.min("node").alias("other"), F.sum("weight").alias("total")
    )
    return join_lookup(members_df, cliques_df, ["clique"]).selectExpr(
        "node", "other", "total - weight AS n"
    )


def _tiles(copies: DataFrame, crowded: DataFrame) -> DataFrame:
    """Replicate each row to every tile (``low``, ``high``) that includes its ``lane``. Core lanes are numbered last."""
    lanes = F.coalesce("lanes", F.lit(1))
    core_lanes = F.coalesce("core_lanes", F.lit(0))
    in_core = F.col("clique") == F.col("core")
    salt = F.xxhash64("node")

    def lane_range(count: Column) -> Column:
        return F.when(count > 0, F.sequence(F.lit(0), count - 1))

    paired_df = join_lookup(copies, crowded, _TILE_KEYS[:3], "left").select(
        *copies.columns,
        F.when(in_core, lanes + F.pmod(salt, core_lanes))
        .otherwise(F.pmod(salt, lanes))
        .alias("lane"),
        F.explode(
            lane_range(F.when(in_core, lanes).otherwise(lanes + core_lanes))
        ).alias("partner"),
    )
    tile_cols = {
        "low": F.least("lane", "partner"),
        "high": F.greatest("lane", "partner"),
    }
    return paired_df.withColumns(tile_cols).drop("partner")


def _link_tiles(
    batches: Iterator[pa.RecordBatch], tables: HashTables, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        nodes = batch["node"].to_numpy()
        weights = batch["weight"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        forest = np.empty((2, 0), np.int64)
        for pairs in _find_new_links(batch, tables, min_cosine):
            np.add.at(link_counts, pairs.ravel(), weights[pairs[::-1].ravel()])
            forest = spanning_forest(np.hstack([forest, pairs]))
        parents = np.full(len(batch), -1)
        parents[forest[0]] = forest[1]
        linked = np.flatnonzero(link_counts)
        parent_nodes = pa.array(nodes[parents[linked]], mask=parents[linked] < 0)
        yield pa.record_batch(
            {"node": nodes[linked], "other": parent_nodes, "n": link_counts[linked]}
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Re-split sorted batches so that each contains only complete tiles from a single hash table."""
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        last_tile_start = run_offsets(
            *(buffer[name].to_numpy() for name in _TILE_KEYS)
        )[-2]
        offsets = run_offsets(buffer["table"].to_numpy()[:last_tile_start])
        yield from (buffer[start:stop] for start, stop in zip(offsets, offsets[1:]))
        buffer = buffer[last_tile_start:]
    if buffer is not None:
        yield buffer


def _find_new_links(
    rows: pa.RecordBatch, tables: HashTables, min_cosine: float
) -> Iterator[np.ndarray]:
    """Yield batches of verified row index pairs that first collide in this table and do not share a clique."""
    table = rows["table"][0].as_py()
    unit_vectors = to_unit_vectors(rows["vector"], tables.width)
    nodes, cliques, lanes, low, high = (
        rows[name].to_numpy() for name in ("node", "clique", "lane", "low", "high")
    )
    tile_ids = offsets_to_row_indices(
        run_offsets(*(rows[name].to_numpy() for name in _TILE_KEYS))
    )
    buckets = tables.buckets(unit_vectors, table)
    # Each row probes the other lane of its tile, or its own lane in a single-lane tile.
    bucket_keys = (2 * tile_ids + (lanes > low)) * tables.n_vertices + buckets[:, 0]
    probe_keys = (2 * tile_ids + (lanes < high))[:, None] * tables.n_vertices + buckets
    for queries, candidates in _coalesce_batches(
        _find_verified_pairs(unit_vectors, bucket_keys, probe_keys, min_cosine)
    ):
        is_canonical = (nodes[queries] < nodes[candidates]) | ~probes(
            buckets, candidates, queries
        )
        no_shared_clique = (cliques[queries] != cliques[candidates]) | (
            cliques[queries] == NO_CLIQUE
        )
        pairs = np.stack([queries, candidates])[:, is_canonical & no_shared_clique]
        for earlier_table in range(table):
            if pairs.size:
                pairs = pairs[:, ~tables.meet(unit_vectors, *pairs, earlier_table)]
        yield pairs


def _find_verified_pairs(
    unit_vectors: np.ndarray,
    bucket_keys: np.ndarray,
    probe_keys: np.ndarray,
    min_cosine: float,
) -> Iterator[np.ndarray]:
    """Yield (query, candidate) pairs where the query probes the candidate's bucket and their cosine reaches ``min_cosine``."""
    candidates = bucket_keys.argsort()
    probe_order = probe_keys.argsort(axis=None)
    queries = probe_order // probe_keys.shape[1]
    sorted_probe_keys = probe_keys.ravel()[probe_order]
    bucket_starts, bucket_stops = (
        np.searchsorted(bucket_keys[candidates], sorted_probe_keys, side)
        for side in ("left", "right")
    )
    offsets = run_offsets(sorted_probe_keys)
    sizes = bucket_stops - bucket_starts
    for bucket in np.flatnonzero(
        np.diff(offsets) * sizes[offsets[:-1]] > _MIN_MATMUL_PAIRS
    ):
        start, stop = offsets[bucket : bucket + 2]
        bucket_rows = candidates[bucket_starts[start] : bucket_stops[start]]
        for chunk in np.array_split(
            queries[start:stop],
            -(-(stop - start) * len(bucket_rows) // PAIRS_PER_BATCH),
        ):
            query_indices, match_indices = np.nonzero(
                unit_vectors[chunk] @ unit_vectors[bucket_rows].T >= min_cosine
            )
            yield np.stack([chunk[query_indices], bucket_rows[match_indices]])
        sizes[start:stop] = 0
    for chunk in bounded_slices(sizes, _MAX_GATHERED_VALUES // unit_vectors.shape[1]):
        pairs = np.stack(
            [
                np.repeat(queries[chunk], sizes[chunk]),
                candidates[concat_ranges(bucket_starts[chunk], sizes[chunk])],
            ]
        )
        yield pairs[
            :,
            np.einsum("ij,ij->i", unit_vectors[pairs[0]], unit_vectors[pairs[1]])
            >= min_cosine,
        ]


def _coalesce_batches(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_pairs = [], 0
    for pairs in batches:
        buffer.append(pairs)
        if (n_pairs := n_pairs + pairs.shape[1]) >= PAIRS_PER_BATCH:
            yield np.hstack(buffer)
            buffer, n_pairs = [], 0
    if n_pairs:
        yield np.hstack(buffer)
