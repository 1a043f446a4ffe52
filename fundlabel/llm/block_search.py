"""Exact top-k inner product search with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Candidates are clustered into regions, each region is partitioned into shards of bounded size, and each shard is split
into blocks. A block stores the maximum and minimum of every term and a forward index of its candidates. For a query,
the weighted sum of term maxima (minima for negative weights) is an upper bound on the block's scores. Blocks are
scored in descending order of that bound until it falls below the current k-th best score.

Regions are pruned in the same way. A query first searches one shard of the region with the highest bound, then uses
its k-th score as a threshold and searches only the remaining shards whose bound reaches it. Each task searches one
shard for one bounded bucket of queries, so neither side has to fit in memory on a single machine.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlabel.functions.matrices import from_matrix, to_matrix
from fundlabel.llm.arrays import (
    bounded_slices,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from fundlabel.llm.mapping import annotate
from fundlabel.operators.cells import (
    POINTS_PER_CENTRE,
    find_nearest_centre,
    fit_kmeans_centres,
)
from fundlabel.operators.joins import SALT_COL, salt_skewed_keys
from fundlabel.operators.sampling import sample_column_values
from fundlabel.runtime import materialize

MAX_HANDFUL = 64
"""Maximum number of blocks scored per query between updates of its k-th score threshold."""

MAX_REGION_VALUES = 2**18
"""Cap on regions times terms, as centres and bounds are sent to every task. Beyond it, regions get more shards."""

_BLOCK_SCHEMA = "region long, shard long, ids array<long>, maxima array<long>, minima array<long>, forward array<long>"
_MATCH_SCHEMA = "query_id long, candidate_id long, score long"


@dataclass(frozen=True)
class SearchSettings:
    block_rows: int = 32
    task_values: int = 2**21
    """Approximate maximum number of values in a candidate shard, a query bucket or a batch of scores."""


def quantize(table: DataFrame, key: str, vector: str, scale: int = 1024) -> DataFrame:
    """Return (id, terms), with each vector component quantized to ``floor(scale * x)``.

    Rows are dropped if the key or vector is null, or if any component is null or non-finite. Duplicate keys are
    deduplicated by keeping the smallest vector.
    """
    components = F.col(vector).cast("array<double>")
    is_finite = F.forall(
        components, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    terms = F.transform(components, lambda x: F.floor(x * scale))
    valid_df = table.filter(F.col(key).isNotNull() & is_finite)
    return valid_df.groupBy(F.col(key).cast("long").alias("id")).agg(
        F.min(terms).alias("terms")
    )


@dataclass(frozen=True)
class RegionStats:
    """Shard count and per-term maxima and minima for each region."""

    sizes: np.ndarray
    maxima: np.ndarray
    minima: np.ndarray

    def bounds(self, terms: pa.Array) -> np.ndarray:
        """Return the score upper bound for each query and region, with a tolerance for rounding error."""
        weights = _to_padded_matrix(terms, self.maxima.shape[1]).astype(float)
        tolerance = 1e-12 * np.abs(weights) @ np.maximum(self.maxima, -self.minima).T
        return (
            np.maximum(weights, 0) @ self.maxima.T
            + np.minimum(weights, 0) @ self.minima.T
            + tolerance
        )

    def first_shards(self, terms: pa.Array, ids: pa.Array) -> dict[str, np.ndarray]:
        best_regions = np.where(self.sizes > 0, self.bounds(terms), -np.inf).argmax(
            axis=1
        )
        return {"shard": _assign_shards(best_regions, ids, self.sizes)}

    def other_shards(
        self, terms: pa.Array, thresholds: pa.Array, searched_shards: pa.Array
    ) -> dict[str, pa.Array]:
        query_idx, regions = np.nonzero(
            self.bounds(terms) >= thresholds.to_numpy()[:, None]
        )
        shards = concat_ranges(
            lengths_to_offsets(self.sizes)[regions], self.sizes[regions]
        )
        query_idx = query_idx.repeat(self.sizes[regions])
        is_new = shards != searched_shards.to_numpy()[query_idx]
        return {
            "shards": list_array(
                np.searchsorted(query_idx[is_new], np.arange(len(terms) + 1)),
                shards[is_new],
            )
        }


@dataclass(frozen=True)
class BlockIndex:
    blocks: DataFrame
    regions: RegionStats
    settings: SearchSettings

    @classmethod
    def build(
        cls, candidates: DataFrame, settings: SearchSettings = SearchSettings()
    ) -> "BlockIndex":
        """Build an index over (id, terms) rows. Shorter vectors are zero-padded.

        Region centres are fitted on a bounded sample. They affect how much is pruned, but never the results.
        """
        n_rows, width = candidates.agg(
            F.count("*"), F.greatest(F.max(F.size("terms")), F.lit(1))
        ).first()
        cores = candidates.sparkSession.sparkContext.defaultParallelism
        n_shards = max(
            1,
            -(-n_rows * width // settings.task_values),
            min(cores, n_rows // (32 * settings.block_rows)),
        )
        n_regions = min(n_shards, max(MAX_REGION_VALUES // width, 1))
        sample = sample_column_values(
            candidates,
            "terms",
            "id",
            POINTS_PER_CENTRE * n_regions / max(n_rows, 1),
            seed=0,
        )
        centres = (
            fit_kmeans_centres(
                _to_padded_matrix(sample, width).astype(float), n_regions
            )
            if n_rows
            else np.zeros((1, width))
        )

        def assign_regions(terms: pa.Array) -> dict[str, np.ndarray]:
            return {
                "region": find_nearest_centre(
                    _to_padded_matrix(terms, width).astype(float), centres
                )
            }

        clustered_df = annotate(
            candidates.select("id", "terms"),
            [F.col("terms")],
            lambda: assign_regions,
            "region long",
        )
        regions = _compute_region_stats(
            clustered_df, centres.shape, shard_rows=2 * max(n_rows / n_shards, 1)
        )

        def assign_regions_and_shards(
            terms: pa.Array, ids: pa.Array
        ) -> dict[str, np.ndarray]:
            return (assigned := assign_regions(terms)) | {
                "shard": _assign_shards(assigned["region"], ids, regions.sizes)
            }

        inputs = [F.col("terms"), F.col("id")]
        schema = "region long, shard long"
        sharded_df = annotate(
            candidates.select(*inputs),
            inputs,
            lambda: assign_regions_and_shards,
            schema,
        ).repartition(n_shards, "shard")
        blocks = sharded_df.groupBy("shard").applyInArrow(
            lambda shard: _build_blocks(shard, width, settings.block_rows),
            _BLOCK_SCHEMA,
        )
        return cls(materialize(blocks), regions, settings)

    def search(
        self, queries: DataFrame, k: int = 10, skip_own: bool = True
    ) -> DataFrame:
        """Return up to ``k`` top candidates for each (id, terms) query, as (query_id, rank, candidate_id, score).

        Ties are broken by the smaller id. ``skip_own`` excludes the candidate with the same id as the query. The
        result is empty if either side is empty. Raises an error if a score could overflow 64 bits.
        """
        regions = self.regions
        terms = F.col("terms")
        min_score = F.lit(-(2**63))
        routed_df = annotate(
            queries.select("id", terms),
            [terms, F.col("id")],
            lambda: regions.first_shards,
            "shard long",
        )
        initial_matches = materialize(
            self._visit(routed_df.withColumn("floor", min_score), k, skip_own)
        )

        kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
        thresholds = initial_matches.groupBy(F.col("query_id").alias("id")).agg(
            kth_score
        )
        with_thresholds = routed_df.join(thresholds, "id", "left").withColumn(
            "floor", F.coalesce("floor", min_score)
        )
        inputs = [terms, F.col("floor"), F.col("shard")]
        remaining_shards = annotate(
            with_thresholds, inputs, lambda: regions.other_shards, "shards array<long>"
        )
        probes = materialize(remaining_shards).select(
            "id", terms, "floor", F.explode("shards").alias("shard")
        )
        matches = initial_matches.union(self._visit(probes, k, skip_own))
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "candidate_id")
        )
        return matches.select(
            "query_id", rank.alias("rank"), "candidate_id", "score"
        ).filter(F.col("rank") <= k)

    def _visit(self, probes: DataFrame, k: int, skip_own: bool) -> DataFrame:
        """Return the top matches scoring at least ``floor`` per query and ``shard``. Replicates only skewed shards."""
        width = self.regions.maxima.shape[1]
        task_values = self.settings.task_values
        salted_dfs = salt_skewed_keys(
            probes,
            self.blocks,
            ["shard"],
            F.xxhash64("id"),
            max(task_values // width, 1),
        )
        # Re-alias the columns to avoid an ambiguous self-join when both sides derive from the same DataFrame.
        query_groups, block_groups = (
            df.toDF(*df.columns).groupBy("shard", SALT_COL) for df in salted_dfs
        )
        return query_groups.cogroup(block_groups).applyInArrow(
            lambda q, b: _search_tile(q, b, width, k, skip_own, task_values),
            _MATCH_SCHEMA,
        )


def _compute_region_stats(
    clustered_df: DataFrame, shape: tuple[int, int], shard_rows: float
) -> RegionStats:
    padded_terms = F.concat(
        "terms", F.array_repeat(F.lit(0), shape[1] - F.size("terms"))
    )
    grouped = clustered_df.select(
        "region", F.posexplode(padded_terms).alias("term", "value")
    ).groupBy("region", "term")
    term_stats = grouped.agg(F.count("*"), F.max("value"), F.min("value")).toArrow()
    regions, term_idx, *stat_columns = (
        column.to_numpy() for column in term_stats.columns
    )
    counts, maxima, minima = stats = np.zeros((3, *shape))
    stats[:, regions, term_idx] = stat_columns
    return RegionStats(
        np.ceil(counts[:, 0] / shard_rows).astype(np.int64), maxima, minima
    )


def _assign_shards(
    regions: np.ndarray, ids: pa.Array, shard_counts: np.ndarray
) -> np.ndarray:
    """Assign each row to a shard of its region by hashing its id."""
    return lengths_to_offsets(shard_counts)[regions] + mix64(ids.to_numpy()).view(
        np.int64
    ) % shard_counts[regions].clip(min=1)


class Shard:
    """In-memory blocks of one shard, stored in the narrowest dtype that keeps every score exact."""

    def __init__(self, blocks: pa.Table, max_abs_weights: np.ndarray) -> None:
        maxima = to_matrix(blocks["maxima"])
        minima = to_matrix(blocks["minima"])
        max_abs_score = (
            np.maximum(maxima.max(axis=0), -minima.min(axis=0).astype(float))
            @ max_abs_weights
        )
        if max_abs_score >= 2.0**63:
            raise OverflowError(
                "Scores of these vectors may not fit 64 bits; use a smaller scale."
            )
        self.dtype = (
            np.float32
            if max_abs_score < 2**24
            else np.float64 if max_abs_score < 2**52 else np.int64
        )
        self.maxima, self.minima = maxima.astype(self.dtype), minima.astype(self.dtype)
        sizes = blocks["ids"].combine_chunks().value_lengths().to_numpy()
        self.ids = _to_padded_matrix(blocks["ids"], sizes.max())
        self.filled = np.arange(sizes.max()) < sizes[:, None]
        forward = _to_padded_matrix(
            blocks["forward"], sizes.max() * maxima.shape[1]
        ).reshape(*self.ids.shape, -1)
        self.forward = np.ascontiguousarray(forward.transpose(0, 2, 1), self.dtype)
        self.blocks_scored = 0

    def values_per_query(self) -> int:
        """Return the maximum number of bounds or scores that ``top`` holds in memory per query."""
        n_blocks, block_rows = self.ids.shape
        return max(n_blocks, min(n_blocks, MAX_HANDFUL) * block_rows)

    def top(
        self,
        queries: np.ndarray,
        k: int,
        skip_ids: np.ndarray | None = None,
        thresholds: np.ndarray | int = -(2**63),
    ) -> np.ndarray:
        """Return the top ``k`` matches that meet each query's threshold, as three rows: query index, id and score.

        All queries are processed together. In each iteration, a query scores its next batch of blocks in descending
        order of upper bound, skipping blocks whose bound is below its current k-th score.
        """
        queries = queries.astype(self.dtype)
        bounds = (
            np.maximum(queries, 0) @ self.maxima.T
            + np.minimum(queries, 0) @ self.minima.T
        )
        order = np.argsort(-bounds, axis=1)
        bounds = np.take_along_axis(bounds, order, axis=1)
        kth_scores = np.full(len(queries), thresholds, self.dtype)
        kth_ids = np.full(len(queries), 2**63 - 1)
        matches = np.empty((3, 0), np.int64)
        batch = slice(0, 1)
        while (unpruned := bounds[:, batch] >= kth_scores[:, None]).any():
            query_idx, ids, scores = self._score(
                queries, np.nonzero(unpruned)[0], order[:, batch][unpruned], kth_scores
            )
            is_better = (scores > kth_scores[query_idx]) | (ids <= kth_ids[query_idx])
            if skip_ids is not None:
                is_better &= ids != skip_ids[query_idx]
            matches, ranks = _top_k(
                np.hstack(
                    [
                        matches,
                        np.stack([query_idx, ids, scores.astype(np.int64)])[
                            :, is_better
                        ],
                    ]
                ),
                k,
            )
            query_idx, ids, scores = matches[:, ranks == k]
            kth_ids[query_idx], kth_scores[query_idx] = ids, scores
            batch = slice(batch.stop, batch.stop + min(batch.stop + 1, MAX_HANDFUL))
        return matches

    def _score(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        blocks: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score (query, block) pairs and return the query index, id and score of rows that meet the query's threshold.

        All queries for a block are scored against its forward index in a single matrix multiplication.
        """
        block_order = np.argsort(blocks)
        query_idx = query_idx[block_order]
        blocks = blocks[block_order]
        scores = np.empty((len(blocks), self.ids.shape[1]), self.dtype)
        for start, stop in pairwise(run_offsets(blocks).tolist()):
            np.dot(
                queries.take(query_idx[start:stop], axis=0),
                self.forward[blocks[start]],
                out=scores[start:stop],
            )
        self.blocks_scored += len(blocks)
        pairs, rows = np.divmod(
            np.flatnonzero(
                (scores >= thresholds[query_idx, None]) & self.filled[blocks]
            ),
            scores.shape[1],
        )
        return query_idx[pairs], self.ids[blocks[pairs], rows], scores[pairs, rows]


def _top_k(matches: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` matches for each query and their 1-based ranks."""
    matches = matches[:, np.lexsort((matches[1], -matches[2], matches[0]))]
    ranks = concat_ranges(1, np.bincount(matches[0]))
    return matches[:, ranks <= k], ranks[ranks <= k]


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix


def _bisect(
    terms: np.ndarray, rows: np.ndarray, block_rows: int
) -> Iterator[np.ndarray]:
    """Yield blocks of similar rows by recursively splitting on the term with the highest variance."""
    if len(rows) <= block_rows:
        yield rows
        return
    rows = rows[
        np.argsort(terms[rows, terms[rows].var(axis=0).argmax()], kind="stable")
    ]
    middle = -(-len(rows) // block_rows) // 2 * block_rows
    yield from _bisect(terms, rows[:middle], block_rows)
    yield from _bisect(terms, rows[middle:], block_rows)


def _build_blocks(shard: pa.Table, width: int, block_rows: int) -> pa.Table:
    ids = shard["id"].to_numpy()
    terms = _to_padded_matrix(shard["terms"], width)
    blocks = list(_bisect(terms, np.argsort(ids), block_rows))
    order = np.concatenate(blocks)
    offsets = lengths_to_offsets(np.array([len(block) for block in blocks]))
    terms = terms[order]
    return pa.table(
        {
            **{
                name: pa.repeat(shard[name][0], len(blocks))
                for name in ("region", "shard")
            },
            "ids": list_array(offsets, ids[order]),
            "maxima": from_matrix(np.maximum.reduceat(terms, offsets[:-1])),
            "minima": from_matrix(np.minimum.reduceat(terms, offsets[:-1])),
            "forward": list_array(offsets * width, terms.ravel()),
        }
    )


def _search_tile(
    queries: pa.Table,
    blocks: pa.Table,
    width: int,
    k: int,
    skip_own: bool,
    task_values: int,
) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if len(queries) and len(blocks) and k > 0:
        query_ids = queries["id"].to_numpy()
        weights = _to_padded_matrix(queries["terms"], width)
        shard = Shard(blocks, np.abs(weights.astype(float)).max(axis=0))
        for batch in bounded_slices(
            np.full(len(queries), shard.values_per_query()), task_values
        ):
            thresholds = queries["floor"][batch].to_numpy()
            query_idx, ids, scores = shard.top(
                weights[batch], k, query_ids[batch] if skip_own else None, thresholds
            )
            matches.append(np.stack([query_ids[batch][query_idx], ids, scores]))
    return pa.table(list(np.hstack(matches)), ["query_id", "candidate_id", "score"])
