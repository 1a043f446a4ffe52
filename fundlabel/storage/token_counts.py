"""Persisted token counts per label, updated incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlabel.operators.labels import LABEL_KEY
from fundlabel.operators.records import exclude_rows
from fundlabel.operators.tokens import count_tokens_by_label
from fundlabel.runtime import run_in_parallel, materialize
from fundlabel.schema import TARGETS, TEXT_COLUMN
from fundlabel.storage.versions import Version, VersionedTable


class TokenCountStore(VersionedTable):
    """Token count ``n`` per target, label and token; ``n_added`` is the portion contributed by form entries.

    Each version also tracks the entries it has counted, so the counts and the entry IDs are committed atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            "target_name string, label string, token string, n bigint, n_added bigint",
        )
        self._counted = VersionedTable(
            spark, f"{path}/counted_entries", "entry_id bigint"
        )

    def start(self, records: DataFrame) -> Version:
        """Initialize the counts from a record table, replacing any existing counts."""
        return self.replace(
            count_tokens_by_label(records).withColumn("n_added", F.lit(0))
        )

    def merge_entries(self, entries: DataFrame) -> Version:
        """Merge in the token counts of new form entries, counting each entry only once."""
        base = self.current()
        counted_parts = base.notes.get("counted_parts", [])
        distinct_entries = entries.select("entry_id", TEXT_COLUMN, *TARGETS).distinct()
        new_entries = materialize(
            exclude_rows(
                distinct_entries, self._counted.read_parts(counted_parts), "entry_id"
            )
        )
        if new_entries.isEmpty():
            return base
        new_counts = count_tokens_by_label(new_entries).withColumn(
            "n_added", F.col("n")
        )
        merged_counts = (
            self.read(base)
            .unionByName(new_counts)
            .groupBy(*LABEL_KEY, "token")
            .agg(F.sum("n").alias("n"), F.sum("n_added").alias("n_added"))
        )
        counts_part, entries_part = run_in_parallel(
            self.spark,
            [
                lambda: self.write_part(merged_counts),
                lambda: self._counted.write_part(new_entries),
            ],
        )
        return self.publish(
            base.replaced_by(counts_part, counted_parts=[*counted_parts, entries_part])
        )
