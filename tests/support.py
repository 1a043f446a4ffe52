"""Pure-Python reference implementations of the library's logic, and helpers for comparing results against them."""

import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import groupby

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fundlabel.sources.tables import SCHEMAS, table_path


def collect_dicts(table) -> list[dict]:
    """Collect the rows of a Spark DataFrame as dictionaries."""
    return table.toArrow().to_pylist()


def collect_sorted_tuples(table, *columns) -> list[tuple]:
    """Collect the given columns (all by default) of a Spark DataFrame as sorted tuples, nulls first."""
    columns = columns or table.columns
    return [tuple(row) for row in table.select(*columns).orderBy(*columns).collect()]


@contextmanager
def running_ahead(
    spark, queries: Iterable[Callable], data_dir: str
) -> Iterator[Callable[[Callable], pa.Table]]:
    """Prefetch query results in a thread pool and yield a function that returns a given query's result.

    A few queries run concurrently because small Spark jobs spend most of their time waiting.
    """

    def run_query(query: Callable) -> pa.Table:
        return query(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(3)
    futures = {query: pool.submit(run_query, query) for query in queries}
    try:
        yield lambda query: (
            run_query(query) if futures[query].cancel() else futures[query].result()
        )
    finally:
        pool.shutdown(cancel_futures=True)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Double columns are compared with a small tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_cols = {field.name for field in actual.schema if "double" in str(field.type)}

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [repr(row[name]) for name in row if name not in float_cols],
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        if actual_row != expected_row:
            approx_values = {
                name: pytest.approx(expected_row[name], abs=1e-9)
                for name in float_cols
                if expected_row[name] is not None
            }
            assert actual_row == expected_row | approx_values


def tokenize(text: str | None) -> list[str]:
    def is_word_character(character: str) -> bool:
        category = unicodedata.category(character)
        return category[0] == "L" or category in ("Nl", "No") or character == "_"

    words = (
        "".join(chars)
        for is_word, chars in groupby((text or "").lower(), is_word_character)
        if is_word
    )
    return [word for word in words if 2 <= len(word) <= 15 and not word.startswith("_")]


def load_saved_vectors(data_dir: str) -> dict[str, np.ndarray]:
    return {
        row["token"]: np.array(row["vector"])
        for row in read_stored_rows(data_dir, "word_vectors")
    }


def mean_vectors(records: list[dict], vectors: dict[str, np.ndarray]) -> np.ndarray:
    zeros = np.zeros(len(next(iter(vectors.values()))))
    vectors_per_record = (
        [vectors[token] for token in tokenize(row["description"]) if token in vectors]
        for row in records
    )
    return np.array(
        [
            np.mean(token_vectors, axis=0) if token_vectors else zeros
            for token_vectors in vectors_per_record
        ]
    )


def accuracy(scored_rows: list[dict], target: str) -> float:
    return np.mean(
        [
            row[f"{target}_pred"] == row[target]
            for row in scored_rows
            if row[target] is not None
        ]
    )


def majority_baseline_accuracy(
    train_rows: list[dict], test_rows: list[dict], target: str
) -> float:
    """Return the accuracy of always predicting the most frequent training label."""
    majority_label = Counter(
        row[target] for row in train_rows if row[target] is not None
    ).most_common(1)[0][0]
    return np.mean(
        [row[target] == majority_label for row in test_rows if row[target] is not None]
    )


def labels_in_order(records: list[dict], target: str) -> list[str]:
    sorted_records = sorted(records, key=lambda row: row["row_id"])
    return list(
        dict.fromkeys(row[target] for row in sorted_records if row[target] is not None)
    )
