"""Link 64-bit fingerprints within a small Hamming distance, using the anchor points of a covering code.

Implements Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce" (2014). Every
value lies within the covering radius of a codeword, its *home* anchor. Values are replicated to other codewords
within the radius plus the threshold, where they are called *visitors*. Each close pair could therefore be compared
at either value's home; only the lower of the two is used.

A single code over all 64 bits would need about 130,000 replicas for a distance of 4. The bits are therefore split
into blocks, each with its own code, and thresholds are chosen so that close fingerprints match in at least one block.
Two blocks give 2**27 anchors each and about 95 replicas per fingerprint; more blocks mean fewer replicas but more
rows per anchor.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlabel.llm.arrays import (
    bounded_slices,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)
from fundlabel.llm.components import spanning_forest
from fundlabel.operators.joins import join_lookup
from fundlabel.runtime import create_local_df, materialize

COVERING_RADIUS = 1
HOMES_PER_TILE = 2_048
VISITORS_PER_HOME = 32
REPLICAS_PER_TASK = 1_500_000
PAIRS_PER_BATCH = 2**18


@dataclass(frozen=True)
class BlockCode:
    """A lengthened Hamming code with covering radius 1 over ``width`` bits, starting at bit ``shift``."""

    shift: int
    width: int
    threshold: int

    def checks(self) -> list[int]:
        """Return the syndrome of each bit. Every nonzero syndrome occurs at least once."""
        n_syndromes = (1 << (self.width + 1).bit_length() - 1) - 1
        return [bit % n_syndromes + 1 for bit in range(self.width)]

    def value(self, fingerprint: Column) -> Column:
        return F.shiftrightunsigned(fingerprint, self.shift).bitwiseAND(
            (1 << self.width) - 1
        )

    def syndrome(self, fingerprint: Column) -> Column:
        checks, total = self.checks(), F.lit(0)
        for row in range(max(checks).bit_length()):
            mask = sum(1 << bit for bit, check in enumerate(checks) if check >> row & 1)
            total += F.shiftleft(
                F.bit_count(self.value(fingerprint).bitwiseAND(mask)) % 2, row
            )
        return total

    def routes(self) -> Iterator[tuple[int, int, int]]:
        """Yield (syndrome, XOR mask to the anchor, XOR mask to the home anchor) for every anchor within range."""
        checks = self.checks()
        for n_flips in range(COVERING_RADIUS + self.threshold + 1):
            for bits in combinations(range(self.width), n_flips):
                syndrome = reduce(xor, (checks[bit] for bit in bits), 0)
                yield syndrome, sum(
                    1 << bit for bit in bits
                ), syndrome and 1 << checks.index(syndrome)


def build_block_codes(max_distance: int, blocks: int) -> list[BlockCode]:
    """Build codes over disjoint blocks. Exceeding every block's threshold takes ``max_distance + 1`` differing bits."""
    if not 2 <= blocks <= 16 or not 0 <= max_distance < 3 * blocks:
        raise ValueError("Use 2 to 16 blocks, and more than a third of the distance.")
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    thresholds = [(max_distance - i) // blocks for i in range(blocks)]
    return [
        BlockCode(a, b - a, limit)
        for a, b, limit in zip(bounds, bounds[1:], thresholds)
        if limit >= 0
    ]


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    blocks: int = 2,
    homes_per_tile: int = HOMES_PER_TILE,
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all ``fingerprint`` pairs within ``max_distance``.

    Fingerprints are deduplicated, and each task emits a spanning forest of its close pairs rather than every pair.
    Skewed anchors, with over ``homes_per_tile`` home rows or many more visitors, are split into tiles across tasks.
    """
    codes = build_block_codes(max_distance, blocks)
    replication_factor = sum(
        len(list(code.routes())) / (max(code.checks()) + 1) / 2 for code in codes
    )
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism, int(fingerprints.count() * replication_factor / REPLICAS_PER_TASK)
    )
    distinct = materialize(
        fingerprints.select("fingerprint").distinct().repartition(n_partitions)
    )
    tiles = _tiles(distinct, codes, homes_per_tile).repartition(
        n_partitions, "anchor", "tile"
    )
    sorted_tiles = tiles.sortWithinPartitions("anchor", "tile", "visitor")
    return sorted_tiles.mapInArrow(
        lambda batches: _compare_within_tiles(batches, max_distance), "a long, b long"
    )


def _replicate_to_anchors(fingerprints: DataFrame, codes: list[BlockCode]) -> DataFrame:
    """Return (anchor, visitor, fingerprint) replicas. Routes depend only on the codes, with at most 5,489 per code."""
    rows = [
        (block, *route) for block, code in enumerate(codes) for route in code.routes()
    ]
    routes = create_local_df(
        fingerprints.sparkSession,
        rows,
        "block int, syndrome int, flips long, home_flips long",
    )
    fingerprint = F.col("fingerprint")
    parts = [
        F.struct(
            c.value(fingerprint).alias("value"),
            c.syndrome(fingerprint).alias("syndrome"),
        )
        for c in codes
    ]
    exploded = fingerprints.select(
        fingerprint, F.posexplode(F.array(*parts)).alias("block", "part")
    )
    anchor = F.col("value").bitwiseXOR(F.col("flips"))
    home = F.col("value").bitwiseXOR(F.col("home_flips"))
    return (
        exploded.select(fingerprint, "block", "part.*")
        .join(F.broadcast(routes), ["block", "syndrome"])
        .filter(anchor <= home)
        .select(
            (anchor * len(codes) + F.col("block")).alias("anchor"),
            (anchor != home).alias("visitor"),
            fingerprint,
        )
    )


def _tiles(
    fingerprints: DataFrame, codes: list[BlockCode], homes_per_tile: int
) -> DataFrame:
    """Assign each replica to its tiles in the anchor's grid of home buckets by visitor buckets.

    Grid sizes are estimated from a sample. They affect only where a pair is compared, never whether it is compared.
    """
    fraction = min(1.0, 32 / homes_per_tile)

    def estimate_buckets(sample_count: Column, bucket_size: int) -> Column:
        return F.greatest(F.ceil(sample_count / fraction / bucket_size), F.lit(1))

    grids = (
        _replicate_to_anchors(fingerprints.sample(fraction, seed=0), codes)
        .groupBy("anchor")
        .agg(
            estimate_buckets(F.count_if(~F.col("visitor")), homes_per_tile).alias(
                "rows"
            ),
            estimate_buckets(F.count("*"), homes_per_tile * VISITORS_PER_HOME).alias(
                "columns"
            ),
        )
    )
    skewed = materialize(grids.filter("rows * columns > 1"))
    replicas = _replicate_to_anchors(fingerprints, codes)
    if skewed.isEmpty():
        return replicas.withColumn("tile", F.lit(0))
    rows = F.coalesce("rows", F.lit(1))
    columns = F.coalesce("columns", F.lit(1))
    row = F.pmod(F.xxhash64("fingerprint"), rows)
    column = F.pmod(F.xxhash64("fingerprint"), columns)

    def assign_tiles(
        n_buckets: Column, to_tile: Callable[[Column], Column], is_visitor: bool
    ) -> Column:
        role = F.lit(is_visitor).alias("visitor")
        return F.transform(
            F.sequence(F.lit(0), n_buckets - 1),
            lambda i: F.struct(to_tile(i).alias("tile"), role),
        )

    visitor_tiles = assign_tiles(rows, lambda i: i * columns + column, True)
    home_tiles = assign_tiles(columns, lambda i: row * columns + i, False)
    tiles = (
        F.when(F.col("visitor"), visitor_tiles)
        .when(rows > 1, F.concat(home_tiles, visitor_tiles))
        .otherwise(home_tiles)
    )
    return join_lookup(replicas, skewed, ["anchor"], "left").select(
        "anchor", F.inline(tiles), "fingerprint"
    )


def _compare_within_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each replica with the preceding home rows in its tile, in chunks with a bounded number of pairs."""
    edges = [np.empty((2, 0), np.int64)]
    n_edges = 0
    buffer_limit = PAIRS_PER_BATCH
    for offsets, is_visitor, fingerprints in _rebatch_by_tile(batches):
        tiles = offsets_to_row_indices(offsets)
        tile_starts = offsets[tiles]
        n_candidates = np.minimum(
            np.arange(len(tiles)) - tile_starts,
            row_sums(1 - is_visitor, offsets)[tiles],
        )
        for chunk in bounded_slices(n_candidates, PAIRS_PER_BATCH):
            left = np.repeat(fingerprints[chunk], n_candidates[chunk])
            right = fingerprints[concat_ranges(tile_starts[chunk], n_candidates[chunk])]
            matches = np.flatnonzero(
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            )
            edges.append(np.stack([left[matches], right[matches]]))
            n_edges += len(matches)
            if n_edges > buffer_limit:
                edges = [spanning_forest(np.hstack(edges))]
                n_edges = edges[0].shape[1]
                buffer_limit = 2 * n_edges + PAIRS_PER_BATCH
    yield pa.record_batch(list(spanning_forest(np.hstack(edges))), ["a", "b"])


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rebatch sorted input so that no tile is split, yielding (tile offsets, visitor flags, fingerprints)."""
    buffer = np.empty((4, 0), np.int64)
    for batch in batches:
        columns = [
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("anchor", "tile", "visitor", "fingerprint")
        ]
        buffer = np.hstack([buffer, np.stack(columns)])
        offsets = run_offsets(buffer[0], buffer[1])[:-1]
        if len(offsets) > 1:
            yield offsets, *buffer[2:, : offsets[-1]]
            buffer = buffer[:, offsets[-1] :]
    yield run_offsets(buffer[0], buffer[1]), *buffer[2:]
