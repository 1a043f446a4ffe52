import json

import pytest

from fundlabel.cli import main
from fundlabel.models.store import ModelStore
from tests.raw_files import LABELLED_HEADER, csv_bytes
from tests.toy_records import LABELLED_ROWS


def test_end_to_end_from_dataset_to_labelled_uploads(spark, tmp_path, capsys):
    rows = [
        LABELLED_HEADER,
        *([text, sector, territory] for text, _, sector, territory in LABELLED_ROWS),
    ]
    dataset_path = tmp_path / "dataset.csv"
    upload_path = tmp_path / "upload.csv"
    store_path = tmp_path / "store"
    dataset_path.write_bytes(csv_bytes(rows, ","))
    upload_path.write_bytes(csv_bytes(rows[:7]))
    model_args = [
        "--model-path",
        store_path / "models",
        "--model-name",
        "decision_tree",
    ]

    def run_cli(*args) -> str:
        main(list(map(str, args)))
        return capsys.readouterr().out

    run_cli(
        "start-store",
        "--data-path",
        dataset_path,
        "--format",
        "CSV",
        "--store-path",
        store_path,
    )
    retrain_args = [
        "retrain",
        "--data-path",
        upload_path,
        "--store-path",
        store_path,
        "--model-name",
        "decision_tree",
    ]
    assert "weighted_precision" in run_cli(*retrain_args)
    assert "No new records" in run_cli(*retrain_args)
    assert (
        json.loads(run_cli("label", "--description", "Steel Madrid 3%", *model_args))[
            "territory_pred"
        ]
        == "ESP"
    )
    assert "accuracy_sector" in run_cli(
        "eval", "--data-path", dataset_path, "--format", "csv", *model_args
    )
    run_cli(
        "score-uploads",
        "--data-path",
        upload_path,
        "--output-path",
        tmp_path / "out",
        *model_args
    )
    assert len(list((tmp_path / "out" / "predictions").glob("file_id=*"))) == 1
    assert "as it was in version 1" in run_cli("undo", "--store-path", store_path)
    assert "weighted_precision" in run_cli(*retrain_args, "--attributes", "maturity")
    retrained_bundle = ModelStore(spark, str(store_path / "models")).load(
        "decision_tree"
    )
    assert retrained_bundle.featurizer.indicators.attributes == ["maturity"]


def test_rejects_unknown_command():
    with pytest.raises(SystemExit):
        main(["app"])
