"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables, and processes all
input rows. All stages but the last preserve the input schema, including extra columns. Null texts are treated as
empty and stay null, nulls in other columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlabel.llm.decontamination import remove_contaminated_documents
from fundlabel.llm.mapping import apply_preserving_columns, temp_column_name
from fundlabel.llm.pieces import PieceModel
from fundlabel.llm.pii.detector import PiiModel
from fundlabel.llm.queries import MIN_QUALITY, fit_quality_model, read_corpus_table
from fundlabel.llm.simhash import drop_near_duplicates
from fundlabel.runtime import (
    limit_arrow_batch_size,
    new_work_dir,
    ensure_min_partitions,
)
from fundlabel.sources.tables import write_and_reload_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    model = fit_quality_model(spark, sf_dir)
    meets_threshold = F.col("quality_score") >= MIN_QUALITY
    return apply_preserving_columns(
        _repartition_docs(docs),
        "text",
        lambda df: model.score(df).filter(meets_threshold),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per near-duplicate group and one copy of identical rows."""
    return drop_near_duplicates(_repartition_docs(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark in ``sf_dir``."""
    return remove_contaminated_documents(
        _repartition_docs(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and update ``n_chars`` for modified texts."""
    length_col = "n_chars" if "n_chars" in docs.columns else None
    return PiiModel.bootstrap(docs).redact(_repartition_docs(docs), length=length_col)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the exact original text).

    Existing columns with these names are overwritten. All other columns are preserved.
    """
    temp_names = {name: temp_column_name("kept") for name in docs.columns}
    encoded_df = PieceModel.load().round_trip(
        _repartition_docs(docs).toDF(*temp_names.values()), temp_names["text"]
    )
    token_columns = {
        "token_ids": F.col("token_ids"),
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": F.col("decoded") == F.coalesce(temp_names["text"], F.lit("")),
    }
    columns = {
        name: F.col(temp_name) for name, temp_name in temp_names.items()
    } | token_columns
    return encoded_df.select(*(column.alias(name) for name, column in columns.items()))


def _repartition_docs(docs: DataFrame) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    return ensure_min_partitions(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet under ``output_path`` and read back by the next stage. The path
    defaults to a new subdirectory of the shared directory.
    """
    output_dir = output_path or new_work_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload_table(
            stage(spark, docs, sf_dir), f"{output_dir}/{name}"
        )
    return docs
