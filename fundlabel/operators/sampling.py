"""Deterministic, exact-size random samples that depend only on the seed and the row ids.

Rows are ordered by a seeded hash of ``row_id``. A sample's cutoff hash is found by counting rows per hash prefix, so
sample membership is a simple row predicate and the table is neither sorted nor shuffled.
"""

import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

TEST_FRACTION = 0.1
HOLDOUT_ROWS = 1_000

_BITS_PER_STEP = 10


class RandomOrder:
    """A seeded random ordering of a table's rows. The hash is one-to-one on 64-bit ids, so there are no ties."""

    def __init__(self, table: DataFrame, seed: int):
        self._seed, self._key = seed, _random_key(seed)
        self._table = table
        self._top_counts = self._count_by_prefix(table, 64 - _BITS_PER_STEP)
        self.n_rows = sum(count for _, count in self._top_counts)

    def first(self, n_rows: int) -> Column:
        """Return a predicate that selects exactly the first ``n_rows`` rows, or all rows if there are fewer."""
        return is_within_cutoff(self.cut(n_rows), self._seed)

    def cut(self, n_rows: int) -> int | None:
        """Return the cutoff hash for the first ``n_rows`` rows, or None for no rows. It can be stored and reused."""
        if not 0 < n_rows < self.n_rows:
            return 2**63 - 1 if n_rows > 0 else None
        counts = self._top_counts
        shift = 64 - _BITS_PER_STEP
        remaining = n_rows
        while True:
            for prefix, count in counts:
                if remaining <= count:
                    break
                remaining -= count
            if remaining == count or shift == 0:
                return (prefix + 1 << shift) - 1
            boundary_rows = self._table.filter(F.shiftright(self._key, shift) == prefix)
            shift = (
                0 if count <= 2 ** _BITS_PER_STEP else max(shift - _BITS_PER_STEP, 0)
            )
            counts = self._count_by_prefix(boundary_rows, shift)

    def rows_in(self, fraction: float) -> int:
        """Return the number of rows in the given fraction of the table, rounded up."""
        if not 0 <= fraction <= 1:
            raise ValueError(f"A share lies between 0 and 1, not at {fraction}.")
        return math.ceil(Fraction(str(fraction)) * self.n_rows)

    def _count_by_prefix(self, df: DataFrame, shift: int) -> list[Row]:
        """Return row counts per hash prefix, sorted by prefix. There are at most ``2**_BITS_PER_STEP`` counts."""
        return sorted(df.groupBy(F.shiftright(self._key, shift)).count().collect())


def is_within_cutoff(cutoff: int | None, seed: int) -> Column:
    """Return a predicate that selects the rows at or below a cutoff from ``RandomOrder.cut``."""
    return F.lit(False) if cutoff is None else _random_key(seed) <= cutoff


def is_in_random_fraction(table: DataFrame, fraction: float, seed: int) -> Column:
    """Return a predicate that selects a uniformly sampled fraction of the table's rows, rounded up."""
    order = RandomOrder(table, seed)
    return order.first(order.rows_in(fraction))


def with_data_split(
    table: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = 42
) -> DataFrame:
    """Add ``data_split``: ``test`` for a random fraction of the rows, rounded up, and ``train`` for the rest."""
    is_test = is_in_random_fraction(table, test_fraction, seed)
    return table.withColumn("data_split", F.when(is_test, "test").otherwise("train"))


def with_folds(table: DataFrame, n_folds: int, seed: int = 42) -> DataFrame:
    """Add a 1-based ``fold_no`` that randomly assigns rows to folds whose sizes differ by at most one."""
    order = RandomOrder(table, seed)
    past_cutoff_flags = (
        (~order.first(order.n_rows * fold // n_folds)).cast("int")
        for fold in range(1, n_folds)
    )
    return table.withColumn("fold_no", sum(past_cutoff_flags, F.lit(1)))


def split_holdouts(
    table: DataFrame, n_rows: int = HOLDOUT_ROWS, seed: int = 42
) -> dict[str, DataFrame]:
    """Return three disjoint splits: ``n_rows`` random rows each for ``eval`` and ``pred``, the rest for ``train``."""
    order = RandomOrder(table, seed)
    is_eval = order.first(n_rows)
    is_holdout = order.first(2 * n_rows)
    return {
        "eval": table.filter(is_eval),
        "pred": table.filter(is_holdout & ~is_eval),
        "train": table.filter(~is_holdout),
    }


def sample_column_values(
    table: DataFrame, column: str, id_col: str, fraction: float, seed: int
) -> pa.ChunkedArray:
    """Collect roughly ``fraction`` of a column's values in random order, to fit bin edges, kernel landmarks or cells.

    Callers choose the fraction so that the sample has a fixed size. It is only used to tune a job that reads all rows.
    """
    sampled = table.filter(is_sampled(id_col, fraction, seed)).select(
        _sampling_hash(id_col, seed).alias("lot"), column
    )
    return sampled.toArrow().sort_by("lot")[column]


def is_sampled(id_col: str, fraction: float, seed: int) -> Column:
    """Return a predicate that selects the rows sampled by ``sample_column_values``."""
    return _sampling_hash(id_col, seed) / 2.0**63 <= fraction


def _sampling_hash(id_col: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("typical"), F.lit(seed), id_col), 1)


def _random_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("row_id").cast("bigint"))
