"""Save and load fitted models for reuse across runs. They are stored as arrays and Parquet; loading runs no code."""

from dataclasses import fields, is_dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fundlabel.storage.filesystem import Folder

# Written last, so it also acts as the success marker: a directory without it has no complete model.
_ARRAYS_FILE = "arrays.npz"


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a language, toxicity, quality, PII or suffix tree model to a new directory."""
    arrays = {}
    for name, value in vars(model).items():
        if isinstance(value, DataFrame):
            value.write.parquet(f"{path}/{name}")
        elif is_dataclass(value):
            save_model(spark, value, f"{path}/{name}")
        else:
            arrays[name] = np.asarray(value)
    Folder(spark, path).create_arrays(_ARRAYS_FILE, arrays)


def load_model[Model](spark: SparkSession, model_type: type[Model], path: str) -> Model:
    """Load a model of the given type that was written by ``save_model``."""
    folder = Folder(spark, path)
    if not folder.exists(_ARRAYS_FILE):
        raise FileNotFoundError(f"No complete model in {path}.")
    values = {
        name: array if array.ndim else array.item()
        for name, array in folder.read_arrays(_ARRAYS_FILE).items()
    }
    for field in fields(model_type):
        if field.type is DataFrame:
            values[field.name] = spark.read.parquet(f"{path}/{field.name}")
        elif is_dataclass(field.type):
            values[field.name] = load_model(spark, field.type, f"{path}/{field.name}")
    return model_type(**values)
