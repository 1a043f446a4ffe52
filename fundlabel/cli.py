"""Command-line interface: ``python -m fundlabel <command>``."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fundlabel.features.learning import EMBEDDING_METHODS
from fundlabel.models.bundle import DEFAULT_FAMILY, MODEL_FAMILIES
from fundlabel.models.store import ModelStore
from fundlabel.plans.audit import audit_labels
from fundlabel.plans.importing import import_training_table
from fundlabel.plans.orders import read_dataset, run_order, with_row_ids
from fundlabel.plans.retraining import TrainingStore
from fundlabel.plans.scoring import score_decoded
from fundlabel.plans.study import run_full_study
from fundlabel.runtime import create_session
from fundlabel.schema import ATTRIBUTES
from fundlabel.sources.exports import write_csv
from fundlabel.sources.files import FORMATS
from fundlabel.sources.uploads import decode_uploads

_OPTIONS = {
    "data-path": {"required": True, "help": "a file or a folder of files"},
    "format": {"type": str.lower, "choices": FORMATS, "default": "xlsx"},
    "model-path": {"required": True, "help": "the folder of saved models"},
    "model-name": {
        "default": DEFAULT_FAMILY,
        "help": f"usually one of {', '.join(MODEL_FAMILIES)}",
    },
    "output-path": {"help": "where the result goes"},
    "store-path": {
        "required": True,
        "help": "the folder of training table, models and metrics",
    },
    "code-lists": {
        "required": True,
        "help": "a Parquet table of field_name, code and meaning",
    },
    "description": {"required": True},
    "attributes": {
        "nargs": "*",
        "choices": ATTRIBUTES,
        "help": "coded columns to learn from besides the text",
    },
    "word-vectors": {
        "choices": EMBEDDING_METHODS,
        "help": "how word vectors are learned",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    args.run(create_session(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fundlabel", description="Label fund positions on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, summary: str, options: str, requires_output: bool = False
    ) -> None:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        if requires_output:
            subparser.add_argument(
                "--output-path", required=True, **_OPTIONS["output-path"]
            )

    dataset = "data-path format"
    model = "model-path model-name"
    features = "attributes word-vectors"
    add_command(
        "train",
        _run_pipeline_command,
        "train a model on dataset files and save it",
        f"{dataset} {model} {features}",
    )
    add_command(
        "eval",
        _run_pipeline_command,
        "measure a saved model and log its metrics",
        f"{dataset} {model} output-path",
    )
    add_command(
        "pred",
        _run_pipeline_command,
        "label dataset files and write CSV",
        f"{dataset} {model} output-path",
    )
    add_command(
        "label",
        _score_description,
        "label a single description",
        f"description {model}",
    )
    add_command(
        "score-uploads",
        _score_uploads,
        "label uploads, one CSV for each",
        f"data-path {model}",
        True,
    )
    add_command(
        "start-store",
        _init_store,
        "make dataset files the first training table",
        f"{dataset} store-path",
    )
    add_command(
        "import-csv",
        _import_csv,
        "make a CSV file of any size the training table",
        "data-path store-path",
    )
    add_command(
        "retrain",
        _retrain,
        "add labelled uploads and retrain",
        f"data-path store-path model-name {features}",
    )
    add_command(
        "undo", _rollback, "take back the last retraining of a store", "store-path"
    )
    add_command(
        "audit",
        _audit_labels,
        "list the labels in a store that are probably wrong",
        "store-path",
        True,
    )
    add_command(
        "study",
        _run_study,
        "compare all models and train a final one",
        f"{dataset} code-lists",
        True,
    )
    return parser


def _run_pipeline_command(spark: SparkSession, given: argparse.Namespace) -> None:
    options = {
        name: value
        for name in ("output_path", "attributes", "word_vectors")
        if (value := vars(given).get(name))
    }
    command_args = given.command, given.format, given.model_name
    result_df = run_order(
        spark, given.data_path, given.model_path, *command_args, **options
    )
    if result_df is not None:
        result_df.show()


def _score_description(spark: SparkSession, given: argparse.Namespace) -> None:
    bundle = ModelStore(spark, given.model_path).load(given.model_name)
    print(json.dumps(bundle.score_one(given.description)))


def _score_uploads(spark: SparkSession, given: argparse.Namespace) -> None:
    bundle = ModelStore(spark, given.model_path).load(given.model_name)
    score_decoded(
        bundle, decode_uploads(spark, given.data_path, "predict"), given.output_path
    ).show(10)


def _init_store(spark: SparkSession, given: argparse.Namespace) -> None:
    records = with_row_ids(
        read_dataset(
            spark, given.data_path, given.format, f"{given.store_path}/rejected"
        )
    )
    TrainingStore(spark, given.store_path).start(records)


def _import_csv(spark: SparkSession, given: argparse.Namespace) -> None:
    store = TrainingStore(spark, given.store_path)
    version = import_training_table(store, given.data_path)
    print(
        f"The records are version {version.number} of the table."
        if version
        else "No file was accepted."
    )
    store.rejections.read().show(truncate=False)


def _retrain(spark: SparkSession, given: argparse.Namespace) -> None:
    store = TrainingStore(spark, given.store_path)
    uploads = decode_uploads(spark, given.data_path, "retrain")
    feature_options = {
        "attributes": given.attributes,
        "word_vectors": given.word_vectors,
    }
    if store.retrain_with_decoded(uploads, given.model_name, **feature_options):
        store.report("metrics").show()
    else:
        print("No new records, and the model is up to date; nothing was retrained.")
    store.rejections.read().show(truncate=False)


def _rollback(spark: SparkSession, given: argparse.Namespace) -> None:
    restored_version = TrainingStore(spark, given.store_path).undo()
    print(
        f"The table is as it was in version {restored_version.notes['restores']['table']}."
    )


def _audit_labels(spark: SparkSession, given: argparse.Namespace) -> None:
    flagged_df = (
        audit_labels(TrainingStore(spark, given.store_path).table.read())
        .filter("is_suspect")
        .drop("is_suspect")
    )
    write_csv(flagged_df, given.output_path)
    flagged_df.show()


def _run_study(spark: SparkSession, given: argparse.Namespace) -> None:
    records = with_row_ids(
        read_dataset(
            spark, given.data_path, given.format, f"{given.output_path}/rejected"
        )
    )
    run_full_study(
        records, spark.read.parquet(given.code_lists), given.output_path
    ).show(100)
