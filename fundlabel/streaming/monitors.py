"""Streaming aggregations that keep monitoring tables up to date.

Running totals are held in Spark's state store. There is no watermark because late rows must always be counted.
State size grows with the number of labels, days or distinct tokens, not with the row count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fundlabel.operators.confidence import summarize_review_load
from fundlabel.operators.metrics import compute_class_totals, summarize_totals
from fundlabel.operators.tokens import TOP_TOKENS, count_tokens, get_top_tokens
from fundlabel.storage.versions import VersionedTable
from fundlabel.streaming.sinks import for_each_batch, upsert_rows

TOP_TOKENS_SCHEMA = "territory string, rank_no int, token string, n bigint"
MODEL_METRICS_SCHEMA = (
    "model_name string, target_name string, n_rows bigint, "
    "accuracy double, weighted_precision double, weighted_recall double"
)
DAILY_QUALITY_SCHEMA = (
    "scored_on date, model_name string, target_name string, "
    "n_scored bigint, n_unsure bigint, n_checked bigint, accuracy double"
)


def track_top_tokens(
    records: DataFrame, checkpoint: str, table: VersionedTable, k: int = TOP_TOKENS
) -> DataStreamWriter:
    """Maintain the ``k`` most frequent tokens per territory in a table with ``TOP_TOKENS_SCHEMA``.

    Counts never decrease, so the only candidates are the previous top ``k`` and the tokens updated by the
    micro-batch. State grows with the number of territories times the vocabulary size, so it is stored in RocksDB.
    """

    def upsert_batch(updates_df: DataFrame) -> None:
        candidates_df = upsert_rows(
            table.read().drop("rank_no"), updates_df, ["territory", "token"]
        )
        table.replace(get_top_tokens(candidates_df, ["territory"], k))

    return for_each_batch(
        count_tokens(records, "territory"),
        checkpoint,
        upsert_batch,
        "update",
        large_state=True,
    )


def track_model_quality(
    scored: DataFrame, checkpoint: str, table: VersionedTable
) -> DataStreamWriter:
    """Maintain cumulative metrics per model in a table with ``MODEL_METRICS_SCHEMA``."""

    def upsert_batch(totals_df: DataFrame) -> None:
        metrics_df = summarize_totals(totals_df, ["model_name"])
        table.replace(
            upsert_rows(table.read(), metrics_df, ["model_name", "target_name"])
        )

    return for_each_batch(
        compute_class_totals(scored, ["model_name"]),
        checkpoint,
        upsert_batch,
        "complete",
    )


def track_daily_quality(
    scored: DataFrame, checkpoint: str, table: VersionedTable
) -> DataStreamWriter:
    """Maintain daily volume, low-confidence count and accuracy per model in a table with ``DAILY_QUALITY_SCHEMA``."""

    def upsert_batch(updates_df: DataFrame) -> None:
        table.replace(
            upsert_rows(
                table.read(), updates_df, ["scored_on", "model_name", "target_name"]
            )
        )

    dated_df = scored.withColumn("scored_on", F.col("scored_at").cast("date"))
    return for_each_batch(
        summarize_review_load(dated_df, ["scored_on", "model_name"]),
        checkpoint,
        upsert_batch,
        "update",
    )
