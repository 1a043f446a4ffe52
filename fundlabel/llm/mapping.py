"""Applies vectorized functions to a text column in bounded-size chunks, without a shuffle."""

import uuid
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundlabel.llm.arrays import bounded_slices

CHUNK_BYTES = 2**18
ROW_BYTES = 128
"""Per-row overhead added to the text size. This caps a default-size chunk at 2,048 rows."""


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:8]}"


def sanitize_text(text: str | Column) -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice a string or list array into chunks that fit the CPU cache. An oversized value gets its own chunk."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return bounded_slices(lengths.fill_null(0).to_numpy() + ROW_BYTES, chunk_bytes)


def annotate(
    docs: DataFrame,
    inputs: list[Column],
    init_task: Callable[[], Callable[..., Mapping[str, object]]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, overwriting same-named columns and preserving the rest.

    ``init_task`` is called once per task. It returns a function that takes one Arrow array per input and returns
    the output values by column name. Only ``inputs`` are sent to Python; the first one determines the chunk sizes.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_schema(output_schema))

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = init_task()
        for batch in batches:
            columns = batch.flatten()
            for chunk in chunk_slices(columns[0], chunk_bytes):
                values = compute(*(column[chunk] for column in columns))
                arrays = [
                    pa.array(values[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def run_task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from compute_chunks(batches)
        _release_freed_memory()

    # The UDF is deterministic, but marking it otherwise stops Spark from re-evaluating it for a filter on its output.
    udf = F.arrow_udf(run_task, output_schema).asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    result_col = temp_column_name("result")
    output_columns = {name: F.col(result_col)[name] for name in output_schema.names}
    return (
        docs.withColumn(result_col, udf(input_struct))
        .withColumns(output_columns)
        .drop(result_col)
    )


def apply_preserving_columns(
    docs: DataFrame, text: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters rows or rewrites the ``text`` column, returning only the columns of ``docs``.

    The other columns are temporarily renamed so that columns added by the transform cannot overwrite them.
    """
    aliases = [
        "text" if name == text else temp_column_name("kept") for name in docs.columns
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def _release_freed_memory() -> None:
    """Return freed Arrow and NumPy memory to the OS. Spark's idle workers would otherwise stay at peak size."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
