"""Feature engineering jobs: word vectors, text embeddings and one-hot encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlabel.features.context_predictor import CbowSettings, train_cbow_vectors
from fundlabel.features.coverage import token_coverage
from fundlabel.features.embedding import (
    EMBEDDING_COL,
    KNOWN_TOKENS_COL,
    TOKENS_COL,
    WordVectors,
)
from fundlabel.features.indicators import Indicators
from fundlabel.features.word_vectors import train_cooccurrence_vectors
from fundlabel.functions.text import word_tokens
from fundlabel.functions.vectors import expand_vector_columns
from fundlabel.operators.labels import build_label_dictionary, with_label_indexes
from fundlabel.runtime import materialize, ensure_min_partitions
from fundlabel.schema import ATTRIBUTES, TARGETS, TEXT_COLUMN
from fundlabel.sources.tables import read_table


def load_word_vectors(spark: SparkSession, data_dir: str) -> WordVectors:
    """Load the word vectors saved from a previously trained model."""
    return WordVectors(read_table(spark, data_dir, "word_vectors"))


def fit_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train co-occurrence word vectors on the training table and return each token's vector and frequency."""
    sentences_df = _build_weighted_sentences(spark, data_dir)
    tokens_df = sentences_df.select(F.explode(TOKENS_COL).alias("token"), "weight")
    frequencies_df = tokens_df.groupBy("token").agg(F.sum("weight").alias("n"))
    return frequencies_df.join(train_cooccurrence_vectors(sentences_df), "token")


def fit_context_predictor(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Train a continuous bag-of-words (CBOW) model on the training table and return the weights of both layers.

    ``settings`` are passed to ``CbowSettings``, e.g. dimensions, window, min_count, passes and seed.
    """
    return train_cbow_vectors(
        _build_weighted_sentences(spark, data_dir), CbowSettings(**settings)
    )


def mean_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each description as the mean of the saved word vectors of its in-vocabulary tokens."""
    records_df = ensure_min_partitions(read_table(spark, data_dir, "fund_records"))
    embedded_df = load_word_vectors(spark, data_dir).embed(
        records_df.withColumn(TOKENS_COL, word_tokens(TEXT_COLUMN))
    )
    return embedded_df.select(
        "row_id",
        F.size(KNOWN_TOKENS_COL).alias("n_known"),
        F.col(EMBEDDING_COL).alias("embedding"),
    )


def embedding_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending records' mean embeddings with one column per dimension, for tools that need a flat matrix."""
    word_vectors = load_word_vectors(spark, data_dir)
    pending_df = ensure_min_partitions(read_table(spark, data_dir, "pending_records"))
    embedded_df = word_vectors.embed(
        pending_df.withColumn(TOKENS_COL, word_tokens(TEXT_COLUMN))
    ).withColumnRenamed(EMBEDDING_COL, "embedding")
    return embedded_df.select(
        "row_id", *expand_vector_columns("embedding", word_vectors.dimensions)
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved word vectors' vocabulary coverage of the pending records, per reporting fund."""
    pending_df = read_table(spark, data_dir, "pending_records")
    return token_coverage(pending_df, load_word_vectors(spark, data_dir), "entity_code")


def one_hot_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the pending records' categorical attributes using the categories in the training table."""
    encoder = Indicators.fit(read_table(spark, data_dir, "fund_records"), ATTRIBUTES)
    return read_table(spark, data_dir, "pending_records").select(
        "row_id",
        encoder.values().alias("indicators"),
        encoder.active_names().alias("active_names"),
    )


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text and attribute features and both label indexes for each training record."""
    records_df = read_table(spark, data_dir, "fund_records")
    # Collect both the attribute categories and the label order in a single scan.
    first_seen_df = materialize(
        records_df.groupBy(*ATTRIBUTES, *TARGETS).agg(F.min("row_id").alias("row_id"))
    )
    encoded_df = with_label_indexes(
        ensure_min_partitions(records_df), build_label_dictionary(first_seen_df)
    )
    embedded_df = load_word_vectors(spark, data_dir).embed(
        encoded_df.withColumn(TOKENS_COL, word_tokens(TEXT_COLUMN))
    )
    features = F.concat(
        EMBEDDING_COL, Indicators.fit(first_seen_df, ATTRIBUTES).values()
    ).alias("features")
    return embedded_df.select("row_id", features, "sector_index", "territory_index")


def _build_weighted_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    records_df = read_table(spark, data_dir, "fund_records")
    return materialize(
        records_df.groupBy(word_tokens(TEXT_COLUMN).alias(TOKENS_COL)).agg(
            F.count("*").alias("weight")
        )
    )
