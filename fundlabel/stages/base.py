"""Parameter handling and persistence shared by all stages."""

from abc import abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame

from fundlabel.storage.filesystem import Folder


def param(name: str, doc: str, converter: Callable | None = None) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class Stage(DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages. Params are passed as keyword arguments and saved with the stage, including defaults."""

    _DEFAULTS: ClassVar[dict] = {}

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**self._DEFAULTS)
        self._set(**params)

    def _with_output(
        self, input_df: DataFrame, extended_df: DataFrame, output: Column
    ) -> DataFrame:
        """Select the input columns plus ``outputCol`` from ``extended_df``, which may have additional columns."""
        if (name := self.getOrDefault("outputCol")) in input_df.columns:
            raise ValueError(f"Output column {name} already exists.")
        return extended_df.select(
            *(f"`{column}`" for column in input_df.columns), output.alias(name)
        )


class FittedStage(Stage, Model):
    """Base class for models. Fitted state is saved next to the params as Parquet, JSON and plain arrays."""

    @abstractmethod
    def _save_state(self, folder: Folder) -> None: ...

    @abstractmethod
    def _load_state(self, folder: Folder) -> None: ...

    def write(self) -> DefaultParamsWriter:
        return _FittedStageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _FittedStageReader(cls)


class _FittedStageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        # Write the params last so that a partially written stage cannot be loaded.
        self.instance._save_state(Folder(self.sparkSession, f"{path}/state"))
        super().saveImpl(path)


class _FittedStageReader(DefaultParamsReader):
    def load(self, path: str) -> FittedStage:
        stage = super().load(path)
        stage._load_state(Folder(self.sparkSession, f"{path}/state"))
        return stage
