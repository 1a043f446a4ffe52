"""Exact and approximate token frequencies per label. Every occurrence is counted, including repeats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlabel.functions.text import word_tokens
from fundlabel.operators.joins import join_lookup
from fundlabel.operators.labels import LABEL_KEY, unpivot_labels
from fundlabel.operators.ranking import number_rows, top_k_per_group
from fundlabel.runtime import create_local_df, materialize
from fundlabel.schema import TARGETS, TEXT_COLUMN

TOP_TOKENS = 5
# A frequent-items sketch of this capacity has a count error below 0.05% of a label's token occurrences.
SKETCH_CAPACITY = 6_000
# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
SKETCH_REGISTER_BITS = 14


def explode_tokens(
    records: DataFrame, keep_cols: Sequence[str], text_col: str = TEXT_COLUMN
) -> DataFrame:
    """Return one row per ``token`` occurrence, with the ``keep_cols`` of its record."""
    return records.select(*keep_cols, F.explode(word_tokens(text_col)).alias("token"))


def count_tokens(
    records: DataFrame, target: str, text_col: str = TEXT_COLUMN
) -> DataFrame:
    """Count occurrences as ``n`` per label and token for one target. Supports streaming DataFrames."""
    labelled = records.filter(F.col(target).isNotNull())
    return (
        explode_tokens(labelled, [target], text_col)
        .groupBy(target, "token")
        .agg(F.count("*").alias("n"))
    )


def count_tokens_by_label(
    records: DataFrame, targets: Sequence[str] = TARGETS, text_col: str = TEXT_COLUMN
) -> DataFrame:
    """Count occurrences as ``n`` per ``target_name``, ``label`` and token, tokenizing once for all targets."""
    occurrences = unpivot_labels(
        explode_tokens(records, targets, text_col), ["token"], targets
    )
    return occurrences.groupBy(*LABEL_KEY, "token").agg(F.count("*").alias("n"))


def get_top_tokens(
    counts: DataFrame, group_cols: Sequence[str], k: int = TOP_TOKENS
) -> DataFrame:
    """Return each group's ``k`` most frequent tokens with their ``rank_no``, breaking ties by token."""
    return top_k_per_group(counts, group_cols, [F.desc("n"), "token"], k).select(
        *group_cols, "rank_no", "token", "n"
    )


def rank_tokens(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return all tokens with their ``rank_no`` within the group, sorted by group and rank."""
    return number_rows(counts, "rank_no", [F.desc("n"), "token"], group_cols)


def estimate_top_tokens(
    records: DataFrame,
    target: str,
    k: int = TOP_TOKENS,
    capacity: int = SKETCH_CAPACITY,
    text_col: str = TEXT_COLUMN,
) -> DataFrame:
    """Approximate ``get_top_tokens`` with one fixed-size sketch per label to avoid shuffling the vocabulary.

    A sketch reports only the tokens whose counts exceed its error bound. Labels whose token distribution is too
    uniform to yield ``k`` such tokens fall back to exact counts.
    """
    occurrences = explode_tokens(
        records.filter(F.col(target).isNotNull()), [target], text_col
    )
    sketch = F.call_function(
        "approx_top_k", F.col("token"), F.lit(capacity), F.lit(capacity)
    )
    sketches = materialize(
        occurrences.groupBy(target).agg(
            sketch.alias("named"), F.count("*").alias("total")
        )
    )

    reported_total = F.aggregate(
        "named.count", F.lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    is_conclusive = (F.size("named") >= k) | (F.col("total") <= reported_total)
    approx_counts = sketches.filter(is_conclusive).select(
        target, F.inline("named").alias("token", "n")
    )
    fallback_labels = sketches.filter(~is_conclusive).select(target)
    exact_counts = count_tokens(
        join_lookup(records, fallback_labels, [target]), target, text_col
    )
    return get_top_tokens(
        approx_counts.unionByName(exact_counts), [target], k
    ).withColumnRenamed("n", "n_estimate")


def estimate_vocabulary(
    records: DataFrame, targets: Sequence[str] = TARGETS, text_col: str = TEXT_COLUMN
) -> DataFrame:
    """Return exact ``n_tokens`` and approximate distinct token counts per label, with table totals under ``all``."""
    occurrences = records.select(
        *targets,
        F.lit("all").alias("all"),
        F.explode_outer(word_tokens(text_col)).alias("token"),
    )
    # This placeholder row has no token and ensures that an empty table still produces a total.
    placeholder = create_local_df(
        records.sparkSession, [("all", "all")], "target_name string, label string"
    )
    labelled = unpivot_labels(occurrences, ["token"], [*targets, "all"])
    grouped = labelled.unionByName(placeholder, allowMissingColumns=True).groupBy(
        *LABEL_KEY
    )
    approx_distinct = F.hll_sketch_estimate(
        F.hll_sketch_agg("token", SKETCH_REGISTER_BITS)
    )
    return grouped.agg(
        F.count("token").alias("n_tokens"), approx_distinct.alias("n_distinct_estimate")
    )
