"""Synthetic test data: records whose labels are each determined by a keyword, and training sets with custom features."""

from itertools import product

import numpy as np

from fundlabel.features.embedding import WordVectors
from fundlabel.models.training_set import TrainingSet
from fundlabel.runtime import create_local_df

SECTORS = {"bank": "S122", "treasury": "S1311", "steel": "S11"}
TERRITORIES = {"lisboa": "PRT", "madrid": "ESP"}
SCHEMA = "description string, maturity string, sector string, territory string"

LABELLED_ROWS = [
    (
        f"{sector_keyword.upper()} {city} {rate}%",
        maturity,
        SECTORS[sector_keyword],
        TERRITORIES[city],
    )
    for (rate, maturity), sector_keyword, city in product(
        enumerate(["01", "_Z", None] * 4), SECTORS, TERRITORIES
    )
]
EDGE_CASE_ROWS = [
    (None, "01", "S11", "PRT"),
    ("2%", "", None, None),
    ("bank lisboa", "01", None, "PRT"),
]


def make_toy_records(spark):
    return create_local_df(
        spark,
        [(10 * i, *row) for i, row in enumerate(LABELLED_ROWS + EDGE_CASE_ROWS)],
        f"row_id bigint, {SCHEMA}",
    )


def make_training_set(
    spark, vectors: np.ndarray, rows: list[tuple], attributes=(), **options
) -> TrainingSet:
    """Build a training set from rows of (vector index, label for the target ``kind``, *attribute values).

    Each vector is the embedding of one generated word, which is used as the description of rows with that index.
    """
    words = ["".join(letters) for letters in product("abcdefghijklmnop", repeat=3)]
    embeddings_df = create_local_df(
        spark, zip(words, vectors.tolist()), "token string, vector array<float>"
    )
    schema = ", ".join(
        [
            "row_id bigint",
            *(f"{name} string" for name in ("description", "kind", *attributes)),
        ]
    )
    records_df = create_local_df(
        spark,
        [
            (i, words[vector_index], *rest)
            for i, (vector_index, *rest) in enumerate(rows)
        ],
        schema,
    )
    options |= {
        "word_vectors": WordVectors(embeddings_df, vectors.shape[1]),
        "attributes": attributes,
        "targets": ["kind"],
    }
    return TrainingSet.build(records_df.coalesce(2), **options)


def make_toy_entries(spark, entry_ids):
    rows = [(entry_id, "steel paris", "01", "S11", "FRA") for entry_id in entry_ids]
    return create_local_df(spark, rows, f"entry_id bigint, {SCHEMA}")
