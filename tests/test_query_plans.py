"""Tests for physical plan properties that jobs need in order to scale."""

import pytest

from fundlabel.models.bundle import ModelBundle
from fundlabel.queries import evaluation, features, labels, records, tokens
from fundlabel.sources.files import extract_accepted_records, decode_files
from fundlabel.sources.tables import read_table
from tests.support import collect_sorted_tuples
from tests.toy_records import make_toy_records


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        records.decode_record_codes,
        records.domain_violations,
        records.records_with_token,
        records.split_train_test,
        labels.encode_labels,
        labels.rare_label_records,
        labels.decode_top_class,
        tokens.tokenize_descriptions,
        features.one_hot_attributes,
        evaluation.low_confidence_predictions,
    ],
)
def test_row_wise_jobs_have_no_shuffle_or_python_udf(spark, small_dir, plan_of, query):
    plan = plan_of(query(spark, small_dir))
    assert ") Exchange" not in plan and "Python" not in plan


def test_filters_and_projections_are_pushed_down(spark, small_dir, plan_of):
    assert "EqualTo(sector,S122)" in plan_of(
        records.filter_records_by_label(spark, small_dir)
    )
    assert "ReadSchema: struct<sector:string,territory:string>" in plan_of(
        labels.label_counts(spark, small_dir)
    )
    assert "confidence" not in plan_of(evaluation.class_report(spark, small_dir))


def test_sector_filter_is_pushed_down_to_token_table_scan(spark, small_dir, plan_of):
    sector_tokens_df = tokens.sector_token_table(spark, small_dir, "S122")
    assert "EqualTo(sector,S122)" in plan_of(sector_tokens_df)
    ranks = collect_sorted_tuples(sector_tokens_df, "sector", "rank_no")
    assert ranks and ranks == [("S122", rank) for rank in range(1, len(ranks) + 1)]


@pytest.mark.parametrize(
    "query", [tokens.top_tokens_per_label, evaluation.error_tokens]
)
def test_top_tokens_tokenize_once_and_apply_group_limit_before_shuffle(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert plan.count("regexp_extract_all") == 1
    assert "row_number(), 5, Partial" in plan


def test_files_are_decoded_once_without_shuffle(spark, small_dir, plan_of):
    plan = plan_of(
        extract_accepted_records(
            decode_files(read_table(spark, small_dir, "source_files"))
        )
    )
    assert plan.count(") MapInArrow") == 1 and ") Exchange" not in plan


def test_scoring_uses_single_arrow_udf_without_shuffle(spark, small_dir, plan_of):
    bundle = ModelBundle.fit(make_toy_records(spark), rounds=1)
    plan = plan_of(bundle.score(read_table(spark, small_dir, "pending_records")))
    assert plan.count(") ArrowEvalPython") == plan.count("verdicts(") == 1
    assert ") Exchange" not in plan and "BatchEvalPython" not in plan


def test_vocabulary_coverage_prunes_vector_column_and_has_no_python_udf(
    spark, small_dir, plan_of
):
    plan = plan_of(features.vocabulary_coverage(spark, small_dir))
    assert "Python" not in plan and "vector" not in plan
