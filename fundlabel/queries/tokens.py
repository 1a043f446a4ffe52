"""Jobs that tokenize descriptions and compute token frequencies per sector, territory and country."""

from pyspark.sql import DataFrame, SparkSession

from fundlabel.functions.text import whitespace_tokens, word_tokens
from fundlabel.operators import tokens
from fundlabel.operators.countries import with_country_popups, with_country_tokens
from fundlabel.operators.labels import LABEL_KEY
from fundlabel.operators.records import with_code_meaning, filter_by_value
from fundlabel.runtime import new_work_dir
from fundlabel.schema import TEXT_COLUMN
from fundlabel.sources.tables import read_table, write_and_reload_table
from fundlabel.storage.token_counts import TokenCountStore


def tokenize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each training description with the word tokenizer used by all models and token counts."""
    return read_table(spark, data_dir, "fund_records").select(
        "row_id", word_tokens(TEXT_COLUMN).alias("tokens")
    )


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each pending description on whitespace only, keeping rates and dates intact."""
    return read_table(spark, data_dir, "pending_records").select(
        "row_id", whitespace_tokens(TEXT_COLUMN).alias("tokens")
    )


def top_tokens_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent tokens for each sector and each territory."""
    return tokens.get_top_tokens(
        tokens.count_tokens_by_label(read_table(spark, data_dir, "fund_records")),
        LABEL_KEY,
    )


def territory_token_table(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the per-territory token frequencies used by the map and return the reloaded table."""
    counts_df = with_code_meaning(
        _count_training_tokens(spark, data_dir, "territory"),
        read_table(spark, data_dir, "code_lists"),
        "territory",
    )
    path = output_path or new_work_dir(spark, "territory-tokens")
    return write_and_reload_table(
        counts_df.select("territory", "meaning", "token", "n"), path
    )


def sector_token_table(
    spark: SparkSession,
    data_dir: str,
    sector: str | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Write each sector's tokens ranked by frequency and reload them, optionally filtered to one ``sector``.

    The files are sorted by sector, so filtering on one sector skips the data of the others.
    """
    ranked_df = tokens.rank_tokens(
        _count_training_tokens(spark, data_dir, "sector"), ["sector"]
    )
    enriched_df = with_code_meaning(
        ranked_df, read_table(spark, data_dir, "code_lists"), "sector"
    )
    columns = ["sector", "meaning", "token", "n", "rank_no"]
    stored_df = write_and_reload_table(
        enriched_df.select(*columns),
        output_path or new_work_dir(spark, "sector-tokens"),
    )
    return stored_df if sector is None else filter_by_value(stored_df, "sector", sector)


def country_token_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the map's countries to their token counts, keeping countries without tokens."""
    return with_country_tokens(
        read_table(spark, data_dir, "countries"),
        _count_training_tokens(spark, data_dir, "territory"),
    )


def territory_token_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's popup text and a flag for whether to colour it on the map."""
    countries_df, code_lists_df = (
        read_table(spark, data_dir, name) for name in ("countries", "code_lists")
    )
    return with_country_popups(
        countries_df,
        _count_training_tokens(spark, data_dir, "territory"),
        code_lists_df,
    )


def refresh_token_counts(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Initialize the stored token counts from the training table if absent, then merge in new form entries."""
    store = TokenCountStore(spark, output_path or new_work_dir(spark, "token-counts"))
    if not store.current().number:
        store.start(read_table(spark, data_dir, "fund_records"))
    return store.read(store.merge_entries(read_table(spark, data_dir, "form_entries")))


def approx_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each territory's five most frequent tokens in fixed memory."""
    return tokens.estimate_top_tokens(
        read_table(spark, data_dir, "fund_records"), "territory"
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tokens per label and overall, to size a training run in advance."""
    return tokens.estimate_vocabulary(read_table(spark, data_dir, "fund_records"))


def _count_training_tokens(
    spark: SparkSession, data_dir: str, target: str
) -> DataFrame:
    return tokens.count_tokens(read_table(spark, data_dir, "fund_records"), target)
