"""Python workers share executor memory with the JVM heap, so their count and memory footprint must stay low."""

import random
import string
import tracemalloc

import pyarrow as pa
import pytest

from fundlabel.llm import pieces
from fundlabel.llm.pieces import Encoder, PieceModel
from fundlabel.llm.pii.detector import PiiModel, PiiSettings
from tests.llm.support import make_documents_df


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def random_texts(n_texts: int, n_words: int) -> list[str]:
    rng = random.Random(0)
    letters = string.ascii_lowercase
    return [
        " ".join("".join(rng.choices(letters, k=6)) for _ in range(n_words))
        for _ in range(n_texts)
    ]


def test_encoder_cache_uses_few_bytes_per_word(model):
    encoder = Encoder(model)
    texts = pa.array(random_texts(10, 1_000))
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(texts)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - arrow_bytes_before
        )
    finally:
        tracemalloc.stop()
    assert len(encoder.encoded) > 5_000
    assert retained_bytes / len(encoder.encoded) < 60


def test_token_ids_are_stable_after_word_and_pair_cache_eviction(model, monkeypatch):
    texts = [*random_texts(20, 30), "", "ab" * 100, "é🪤"]
    batches = [pa.array(random.Random(seed).choices(texts, k=2)) for seed in range(60)]
    expected = Encoder(model).encode(pa.concat_arrays(batches)).to_pylist()
    monkeypatch.setattr(pieces, "_REMEMBERED", 300)
    monkeypatch.setattr(pieces, "_PAIR_SLOTS", 7)
    small_cache_encoder, actual = Encoder(model), []
    for batch in batches:
        actual += small_cache_encoder.encode(batch).to_pylist()
        assert len(small_cache_encoder.encoded) <= 300
    assert actual == expected


def test_pii_bootstrap_uses_one_python_worker_per_task(spark, monkeypatch):
    docs_df = make_documents_df(spark, random_texts(5, 20))
    map_in_arrow_counts = []
    original_checkpoint = type(docs_df).checkpoint

    def checkpoint_spy(df):
        map_in_arrow_counts.append(
            df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")
        )
        return original_checkpoint(df)

    monkeypatch.setattr(type(docs_df), "checkpoint", checkpoint_spy)
    PiiModel.bootstrap(docs_df, PiiSettings(surrogates=20))
    assert max(map_in_arrow_counts) == 1
