"""Select and run a word vector training method by name."""

from pyspark.sql import DataFrame

from fundlabel.features.context_predictor import CbowSettings, train_cbow_vectors
from fundlabel.features.embedding import DEFAULT_METHOD, DIMENSIONS, WordVectors
from fundlabel.features.word_vectors import WINDOW, train_cooccurrence_vectors
from fundlabel.runtime import materialize

EMBEDDING_METHODS = (DEFAULT_METHOD, "cbow")


def learn_word_vectors(
    sentences: DataFrame,
    method: str,
    dimensions: int = DIMENSIONS,
    window: int = WINDOW,
    seed: int = 42,
) -> WordVectors:
    """Train word vectors on ``TOKENS_COL`` and ``weight``, using ``cooccurrence`` (one pass) or ``cbow`` (five)."""
    if method not in EMBEDDING_METHODS:
        raise ValueError(
            f"Unknown way to learn word vectors {method!r}; choose from {', '.join(EMBEDDING_METHODS)}."
        )
    if method == DEFAULT_METHOD:
        vectors_df = materialize(
            train_cooccurrence_vectors(sentences, dimensions, window, seed)
        )
    else:
        vectors_df = train_cbow_vectors(
            sentences, CbowSettings(dimensions, window, seed=seed)
        )
    return WordVectors(vectors_df, dimensions, method=method)
