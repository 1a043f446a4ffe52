import pytest

from fundlabel.llm.language import LanguageModel
from fundlabel.llm.pii.detector import PiiModel, PiiSettings
from fundlabel.llm.quality import QualityModel
from fundlabel.llm.saving import load_model, save_model
from fundlabel.llm.suffix_scoring import score_texts
from fundlabel.llm.suffix_tree import SuffixTreeModel
from fundlabel.llm.toxicity import ToxicityModel
from fundlabel.runtime import create_local_df
from tests.llm.support import collect_sorted_by_id

MODELS = {
    "language": (lambda df: LanguageModel.fit(df, "label"), LanguageModel.identify),
    "toxicity": (lambda df: ToxicityModel.fit(df, df, "label"), ToxicityModel.score),
    "quality": (lambda df: QualityModel.fit(df, df, "label"), QualityModel.score),
    "personal data": (
        lambda df: PiiModel.bootstrap(df, PiiSettings(surrogates=300)),
        PiiModel.find,
    ),
    "suffix tree": (SuffixTreeModel.fit, score_texts),
}


@pytest.mark.parametrize("name", MODELS)
def test_loaded_model_output_matches_fitted_model(spark, tmp_path, name):
    # The phone number is fictitious.
    rows = [
        (doc_id, ["call 212-555-0147 now", "some other words"][doc_id % 2], doc_id % 2)
        for doc_id in range(40)
    ]
    docs_df, (fit, transform) = (
        create_local_df(spark, rows, "doc_id bigint, text string, label int").coalesce(
            1
        ),
        MODELS[name],
    )
    model = fit(docs_df)
    save_model(spark, model, str(tmp_path))
    assert collect_sorted_by_id(
        transform(load_model(spark, type(model), str(tmp_path)), docs_df)
    ) == collect_sorted_by_id(transform(model, docs_df))


def test_load_raises_for_incomplete_model_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, ToxicityModel, str(tmp_path))
