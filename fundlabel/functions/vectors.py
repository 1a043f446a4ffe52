"""Column expressions for arrays: probabilities, word vectors and array literals."""

import json
from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SPARSE, DENSE = 0, 1
"""Values of the ``type`` field in a serialized MLlib vector."""


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant string array that is sent to Spark as a single literal, regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def position_in(values: Sequence[str], value: Column) -> Column:
    """Return the zero-based index of a value in a constant list, or null if it is not found."""
    return (
        F.nullif(F.array_position(string_array_literal(values), value), F.lit(0)) - 1
    ).cast("int")


def top_index(scores: Column | str) -> Column:
    """Return the zero-based argmax, taking the first on ties, or null for a null or empty array."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def indicator_vector(indices: Column, size: int) -> Column:
    """Build a sparse MLlib vector with ones at the given sorted indices. JSON is the only way to do so in Spark SQL."""
    ones = F.array_repeat(F.lit(1.0), F.size(indices))
    fields = {
        "type": F.lit(SPARSE),
        "size": F.lit(size),
        "indices": indices,
        "values": ones,
    }
    serialized = F.to_json(
        F.struct(
            F.struct(*(value.alias(name) for name, value in fields.items())).alias(
                "vector"
            )
        )
    )
    return F.from_json(serialized, StructType().add("vector", VectorUDT()))["vector"]


def nonzero_positions(vector: Column | str) -> Column:
    """Return the indices of the nonzero elements of a sparse or dense MLlib vector."""
    unwrapped = F.unwrap_udt(vector)

    def get_nonzero_index(value: Column, offset: Column) -> Column:
        return F.when(
            value != 0, F.coalesce(F.get(unwrapped["indices"], offset), offset)
        )

    return F.array_compact(F.transform(unwrapped["values"], get_nonzero_index))


def vector_size(vector: Column | str) -> Column:
    unwrapped = F.unwrap_udt(vector)
    return F.coalesce(unwrapped["size"], F.size(unwrapped["values"]))


def expand_vector_columns(vector: str, dimensions: int) -> list[Column]:
    """Expand an array column into one column per element, named ``<vector>_0``, ``<vector>_1`` and so on."""
    return [F.expr(f"`{vector}`[{i}] AS `{vector}_{i}`") for i in range(dimensions)]
