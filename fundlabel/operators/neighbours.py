"""A distributed k-nearest-neighbour join between two vector tables, neither of which has to fit in memory.

It follows Lu, Shen, Chen and Ooi (2012), with two levels of k-means clustering. The *points* are partitioned into
task-sized regions; a skewed region is split into several *blocks*. Each task clusters its block into small *cells*.

The search has two phases. First, a query searches its home block, keeps the best candidates and derives an upper
bound on the distance to its k-th neighbour. Second, it searches the other blocks whose region boundary lies within
that bound. An exact search covers all of these. An approximate search probes a fixed number of blocks and cells, so
its cost per query does not grow with the number of points. Each task handles one block and one salt bucket of queries.

In high dimensions the bound prunes few blocks, so an exact search runs both phases on quantized ``sketches``, which
give a lower and an upper bound on each distance. The k-th smallest upper bound over all blocks then prunes all but
the few blocks that can contain a neighbour, and a query's full vector is shuffled only to those.

Rows may have ``active`` indicators in addition to their vector; each indicator that two rows do not share adds 1 to
the squared distance. A point is a distinct combination of vector and indicators. Its ``members`` are the rows with
that combination, as structs with at least ``pool`` and ``row_id``. At most k per pool can ever be selected, so many
duplicate rows collapse into one small point. Pools are separate candidate sets that are searched together.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundlabel.functions.matrices import to_matrix
from fundlabel.operators import sketches
from fundlabel.operators.cells import (
    POINTS_PER_CENTRE,
    UNBOUNDED_DISTANCE,
    RegionLayout,
    ProbeSettings,
    find_nearest_centre,
    fit_kmeans_centres,
    search_further,
    search_home,
)
from fundlabel.operators.joins import SALT_COL, salt_skewed_keys
from fundlabel.operators.ranking import top_k_per_group
from fundlabel.operators.sampling import sample_column_values
from fundlabel.runtime import materialize
from fundlabel.storage.filesystem import Folder

# Caps the number of centres sent to every task. Above roughly 270 million points, regions have several blocks each.
MAX_REGIONS = 4_096
MIN_REGION_POINTS = 8_192
MAX_REGION_POINTS = 65_536
QUERIES_PER_SALT = 65_536
_MIN_SAMPLE_SIZE = 2_000
_PROBE_SCHEMA = "key bigint, block bigint"
_NEXT_PROBES_SCHEMA = "active array<int>, bound double, blocks array<bigint>"
_INTERVAL_SCHEMA = "pool int, lower double, upper double"


@dataclass(frozen=True)
class NeighbourIndex:
    """A k-NN index: points with their assigned ``block``, and the region layout used to assign it."""

    points: DataFrame
    layout: RegionLayout
    n_pools: int
    k: int

    @classmethod
    def build(
        cls, points: DataFrame, k: int, region_points: int | None = None, seed: int = 42
    ) -> Self:
        """Index a table of ``vector`` and ``members``. A block holds at most about twice ``region_points`` points."""
        points = materialize(
            points.select(
                "vector",
                _active_column(points),
                "members",
                F.xxhash64("members").alias("lot"),
            )
        )
        pools = F.array_distinct(
            F.flatten(F.collect_set(F.array_distinct("members.pool")))
        )
        n_points, n_pools = points.agg(F.count("*"), F.size(pools)).first()
        points_per_core = math.ceil(
            n_points / points.sparkSession.sparkContext.defaultParallelism
        )
        region_points = region_points or min(
            max(points_per_core, MIN_REGION_POINTS), MAX_REGION_POINTS
        )
        n_regions = min(math.ceil(n_points / region_points), MAX_REGIONS)
        fraction = max(POINTS_PER_CENTRE * n_regions, _MIN_SAMPLE_SIZE) / max(
            n_points, 1
        )
        centres = fit_kmeans_centres(
            to_matrix(sample_column_values(points, "vector", "lot", fraction, seed)),
            n_regions,
        )

        points = materialize(points.withColumn("region", _nearest_region(centres)))
        blocks_per_region = np.ones(len(centres), np.int64)
        for region, size in points.groupBy("region").count().collect():
            blocks_per_region[region] = math.ceil(size / (2 * region_points))
        layout = RegionLayout(centres, blocks_per_region)
        return cls(
            points.withColumn("block", _assign_random_block(layout, "lot")).drop(
                "region"
            ),
            layout,
            n_pools,
            k,
        )

    def search(
        self,
        queries: DataFrame,
        probes: ProbeSettings | None = None,
        queries_per_salt: int = QUERIES_PER_SALT,
    ) -> DataFrame:
        """Return the k nearest members of every pool for each distinct ``key`` and its ``vector``.

        The result has ``key``, ``pool``, ``rank_no``, ``member`` and the rounded Euclidean ``distance``. Ties are
        broken by the smaller ``row_id``. Without ``probes`` the search is exact.
        """
        queries = queries if self.n_pools else queries.limit(0)
        assigned = queries.select(
            "key",
            "vector",
            _active_column(queries),
            _nearest_region(self.layout.centres).alias("region"),
        )
        if probes:
            assigned = materialize(assigned).withColumn(
                "block", _assign_random_block(self.layout, "key")
            )
            candidates = self._probe(assigned, probes, queries_per_salt)
        else:
            assigned = materialize(
                assigned.withColumns(
                    {
                        "number": F.monotonically_increasing_id(),
                        "sketch": _sketch_column(),
                    }
                )
            )
            sketched = assigned.withColumn(
                "block", _assign_random_block(self.layout, "key")
            )
            candidate_blocks = self._filter(
                sketched.selectExpr("number AS key", "sketch", "active", "block"),
                queries_per_salt,
            )
            # Spark estimates an array's size as one element, so without the hint it may broadcast all the vectors.
            vectors = assigned.drop("sketch", "region").hint("merge")
            block_queries = vectors.join(
                candidate_blocks.withColumnRenamed("key", "number"), "number"
            )
            candidates = self._search_within_bounds(
                materialize(block_queries), None, queries_per_salt
            )
        candidates = candidates.withColumn("pool", F.col("member.pool"))
        return top_k_per_group(
            candidates, ["key", "pool"], ["distance", "member.row_id"], self.k
        )

    def save(self, folder: Folder) -> None:
        self.points.write.parquet(f"{folder.path}/points")
        folder.create_arrays(
            "layout.npz", {**vars(self.layout), "n_pools": self.n_pools, "k": self.k}
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        arrays = folder.read_arrays("layout.npz")
        points = folder.spark.read.parquet(f"{folder.path}/points")
        return cls(
            points,
            RegionLayout(arrays["centres"], arrays["sizes"]),
            int(arrays["n_pools"]),
            int(arrays["k"]),
        )

    def _probe(
        self, queries: DataFrame, probes: ProbeSettings, queries_per_salt: int
    ) -> DataFrame:
        """Run both phases of an approximate search and return the candidate neighbours."""
        search_fn = partial(
            search_home,
            layout=self.layout,
            n_pools=self.n_pools,
            k=self.k,
            probes=probes,
        )
        schema = f"{_key_field_ddl(queries)}, vector array<double>, {_NEXT_PROBES_SCHEMA}, finds array<struct<{self._find_fields()}>>"
        home_results = materialize(
            _visit(queries, self.points, search_fn, schema, queries_per_salt)
        )
        next_probes = home_results.select(
            "key", "vector", "active", "bound", F.explode("blocks").alias("block")
        )
        return home_results.select("key", F.inline("finds")).union(
            self._search_within_bounds(next_probes, probes, queries_per_salt)
        )

    def _filter(self, queries: DataFrame, queries_per_salt: int) -> DataFrame:
        """Use only sketches to find, per ``key``, every ``block`` that may contain a neighbour and its ``bound``."""
        members = F.transform(
            "members", lambda member: F.struct(member["pool"].alias("pool"))
        ).alias("members")
        points = self.points.select(
            "block",
            "lot",
            _sketch_column().alias("sketch"),
            _active_column(self.points),
            members,
        )
        search_fn = partial(
            sketches.filter_home, layout=self.layout, n_pools=self.n_pools, k=self.k
        )
        schema = f"{_PROBE_SCHEMA}, sketch binary, {_NEXT_PROBES_SCHEMA}, finds array<struct<{_INTERVAL_SCHEMA}>>"
        home_results = materialize(
            _visit(queries, points, search_fn, schema, queries_per_salt)
        )
        next_probes = home_results.select(
            "key", "sketch", "active", "bound", F.explode("blocks").alias("block")
        )
        probe_results = _visit(
            next_probes,
            points,
            partial(sketches.filter_further, k=self.k),
            f"{_PROBE_SCHEMA}, {_INTERVAL_SCHEMA}",
            queries_per_salt,
        )

        intervals = (
            home_results.select("key", "block", F.inline("finds"))
            .union(probe_results)
            .repartition("key")
        )
        pool_window = Window.partitionBy("key", "pool").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        kth_upper = F.nth_value("upper", self.k).over(pool_window.orderBy("upper"))
        candidates = intervals.withColumn(
            "bound", F.coalesce(kth_upper, F.lit(UNBOUNDED_DISTANCE))
        ).where("lower <= bound")
        return candidates.groupBy("key", "block").agg(F.max("bound").alias("bound"))

    def _search_within_bounds(
        self,
        block_queries: DataFrame,
        probes: ProbeSettings | None,
        queries_per_salt: int,
    ) -> DataFrame:
        search_fn = partial(search_further, k=self.k, probes=probes)
        schema = f"{_key_field_ddl(block_queries)}, {self._find_fields()}"
        return _visit(block_queries, self.points, search_fn, schema, queries_per_salt)

    def _find_fields(self) -> str:
        return f"member {self.points.schema['members'].dataType.elementType.simpleString()}, distance double"


def _visit(
    block_queries: DataFrame,
    points: DataFrame,
    search_fn: Callable,
    schema: str,
    queries_per_salt: int,
) -> DataFrame:
    """Cogroup queries and points by block and salt, and apply ``search_fn`` to each group."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def search_block(queries: pa.Table, points: pa.Table) -> pa.Table:
        return (
            search_fn(queries, points).cast(arrow_schema)
            if len(queries)
            else arrow_schema.empty_table()
        )

    salted_dfs = salt_skewed_keys(
        block_queries,
        points,
        ["block"],
        F.xxhash64(F.lit(SALT_COL), "key"),
        queries_per_salt,
    )
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    left, right = (df.toDF(*df.columns).groupBy("block", SALT_COL) for df in salted_dfs)
    return left.cogroup(right).applyInArrow(search_block, schema)


def _key_field_ddl(queries: DataFrame) -> str:
    return f"key {queries.schema['key'].dataType.simpleString()}"


def _active_column(df: DataFrame) -> Column:
    return (
        F.col("active")
        if "active" in df.columns
        else F.array().cast("array<int>").alias("active")
    )


def _sketch_column() -> Column:
    return F.arrow_udf(sketches.encode, "binary")("vector")


def _nearest_region(centres: np.ndarray) -> Column:
    @F.arrow_udf("int")
    def nearest_region(vectors: pa.Array) -> pa.Array:
        return pa.array(find_nearest_centre(to_matrix(vectors), centres), pa.int32())

    return nearest_region("vector") if len(centres) > 1 else F.lit(0)


def _assign_random_block(layout: RegionLayout, id_col: str) -> Column:
    """Assign each row to one of its region's blocks by hashing ``id_col``."""
    first_block, n_blocks = (
        F.get(F.from_json(F.lit(str(values.tolist())), "array<bigint>"), "region")
        for values in (layout.starts, layout.sizes)
    )
    return first_block + F.pmod(F.xxhash64(id_col), n_blocks)
