"""Vocabulary coverage and out-of-vocabulary (OOV) statistics for word vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlabel.features.embedding import TOKENS_COL, WordVectors, bag_of_words_key
from fundlabel.functions.text import word_tokens
from fundlabel.operators.joins import join_lookup
from fundlabel.runtime import materialize
from fundlabel.schema import TEXT_COLUMN

MAX_BROADCAST_TOKENS = 2_000_000


def token_coverage(
    records: DataFrame,
    word_vectors: WordVectors,
    group_col: str,
    text_col: str = TEXT_COLUMN,
) -> DataFrame:
    """Count records, tokens, OOV tokens, distinct OOV tokens and records with no known token, per group.

    ``n_blind`` counts the records with no known token, which a model labels without any signal from the text.
    Token lists are deduplicated before the lookup, and only the ``token`` column of the word vectors is read.
    """
    bags = materialize(
        records.groupBy(
            group_col, F.sort_array(word_tokens(text_col)).alias(TOKENS_COL)
        ).count()
    )
    occurrences = (
        bags.withColumn("bag", bag_of_words_key())
        .withColumn("token", F.explode_outer(TOKENS_COL))
        .drop(TOKENS_COL)
    )
    vocabulary = word_vectors.table.select("token", F.lit(True).alias("known"))
    oov_token = F.when(F.col("known").isNull(), F.col("token"))
    bag_stats = (
        join_lookup(occurrences, vocabulary, ["token"], "left", MAX_BROADCAST_TOKENS)
        .groupBy(group_col, "bag", "count")
        .agg(
            F.count("token").alias("n_all"),
            F.count("known").alias("n_known"),
            F.collect_set(oov_token).alias("lacks"),
        )
    )
    # Each bag explodes to one row per distinct OOV token; weight only the first to avoid double counting.
    exploded_df = bag_stats.select(
        "*", F.posexplode_outer("lacks").alias("position", "unknown")
    )
    weight = F.when(F.col("position") > 0, 0).otherwise(F.col("count"))
    return exploded_df.groupBy(group_col).agg(
        F.sum(weight).alias("n_records"),
        F.sum(weight * F.col("n_all")).alias("n_tokens"),
        F.sum(weight * (F.col("n_all") - F.col("n_known"))).alias("n_unknown"),
        F.count_distinct("unknown").alias("n_distinct_unknown"),
        F.sum(weight * (F.col("n_known") == 0).cast("int")).alias("n_blind"),
    )
