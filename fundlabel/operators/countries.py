"""World map data: token counts per territory, joined to a table of countries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlabel.operators.records import with_code_meaning
from fundlabel.operators.tokens import TOP_TOKENS, get_top_tokens
from fundlabel.runtime import materialize


def with_country_tokens(
    countries_df: DataFrame, territory_counts_df: DataFrame
) -> DataFrame:
    """Return one row per country and token; a country without tokens gets one row with null ``token`` and ``n``.

    A left join would shuffle all counts by territory, which is heavily skewed towards one value. An inner
    join unioned with the unmatched countries lets Spark broadcast the countries instead.
    """
    counts_df = materialize(
        territory_counts_df.withColumnRenamed("territory", "iso_a3")
    )
    matched_df = counts_df.join(countries_df, "iso_a3")
    unmatched_df = countries_df.join(
        counts_df.select("iso_a3").distinct(), "iso_a3", "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True).select(
        *countries_df.columns, "token", "n"
    )


def with_country_popups(
    countries_df: DataFrame,
    territory_counts_df: DataFrame,
    code_lists_df: DataFrame,
    k: int = TOP_TOKENS,
) -> DataFrame:
    """Add ``has_tokens`` and a ``popup`` text: a heading, then a ``token:count`` line per top token."""
    line = F.struct("rank_no", F.format_string("%s:%d\n", "token", "n").alias("text"))
    lines_df = (
        get_top_tokens(territory_counts_df, ["territory"], k)
        .groupBy("territory")
        .agg(F.sort_array(F.collect_list(line)).alias("lines"))
    )
    heading = F.format_string(f"%s Top {k}:\n", F.coalesce("meaning", "territory"))
    popups_df = with_code_meaning(lines_df, code_lists_df, "territory").select(
        F.col("territory").alias("iso_a3"),
        F.concat(heading, F.array_join("lines.text", "")).alias("popup"),
    )
    has_tokens = F.col("popup").isNotNull().alias("has_tokens")
    return countries_df.join(popups_df, "iso_a3", "left").select(
        *countries_df.columns, has_tokens, "popup"
    )
