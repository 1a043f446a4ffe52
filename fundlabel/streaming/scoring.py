"""Model scoring for streaming records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fundlabel.models.bundle import ModelBundle
from fundlabel.storage.versions import VersionedTable
from fundlabel.streaming.sinks import append_idempotent

SCORED_SCHEMA = (
    "row_id bigint, description string, sector_pred string, territory_pred string, "
    "sector_confidence double, territory_confidence double"
)


def score_stream(
    records: DataFrame, checkpoint: str, bundle: ModelBundle, table: VersionedTable
) -> DataStreamWriter:
    """Score each record as in batch scoring and append it exactly once, with the columns in the table's schema.

    Scoring runs per micro-batch because nearest-neighbour search and large vocabularies need joins that
    streaming DataFrames do not support.
    """
    return append_idempotent(records, checkpoint, table, bundle.score)
