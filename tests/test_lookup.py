"""Tests for word vector lookup on executors."""

from contextlib import ExitStack
from pathlib import Path

import pyarrow as pa

from fundlabel.features.embedding import (
    EMBEDDING_COL,
    KNOWN_TOKENS_COL,
    TOKENS_COL,
    WordVectors,
)
from fundlabel.features.lookup import build_vector_lookup
from fundlabel.runtime import create_local_df
from fundlabel.storage.filesystem import Folder
from tests.support import collect_sorted_tuples

EXPECTED_EMBEDDINGS = [([], [0.0]), (["bond", "swap", "swap"], [3.0])]


def vectors(spark):
    rows = [("swap", [4.0]), ("loan", [9.0]), ("bond", [1.0])]
    return create_local_df(
        spark, rows, "token string, vector array<float>"
    ).repartition(4)


def embed(spark):
    tokens_df = create_local_df(
        spark,
        [(["swap", "bond", "other", "swap"],), (["other"],)],
        f"{TOKENS_COL} array<string>",
    )
    return collect_sorted_tuples(
        WordVectors(vectors(spark), 1).embed(tokens_df), KNOWN_TOKENS_COL, EMBEDDING_COL
    )


def test_vectors_are_not_collected_to_driver(spark, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "toArrow", None)
    assert embed(spark) == EXPECTED_EMBEDDINGS


def test_vectors_are_broadcast_if_shared_dir_is_not_mounted(spark, monkeypatch):
    monkeypatch.setattr(Folder, "mounted_path", lambda folder: None)
    assert embed(spark) == EXPECTED_EMBEDDINGS


def test_temporary_lookup_files_are_deleted_on_context_exit(spark):
    with ExitStack() as stack:
        lookup = build_vector_lookup(vectors(spark), until=stack)
        known_tokens, matrix = lookup.among(
            pa.array(["swap", None, "bond", "swap", "other"])
        )
        assert (known_tokens.to_pylist(), matrix.tolist()) == (
            ["bond", "swap"],
            [[1.0], [4.0]],
        )
    assert lookup.files and not any(Path(path).exists() for path in lookup.files)
