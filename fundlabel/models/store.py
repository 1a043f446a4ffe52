"""Versioned storage for named model bundles. Every earlier version is retained as a backup."""

import re

from pyspark.sql import SparkSession

from fundlabel.models.bundle import DEFAULT_FAMILY, ModelBundle
from fundlabel.storage.filesystem import Folder
from fundlabel.storage.versions import Version, VersionedFolder, new_part_name

_MODEL_NAME_PATTERN = re.compile(r"[^\W_][\w.-]*")


class ModelStore:
    """Model registry backed by a folder with one versioned subfolder per model name."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.root = self._folder.path

    def history(self, name: str) -> VersionedFolder:
        """Return the version history of the named model."""
        if not _MODEL_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"A model name is made of letters, digits, '_', '.' and '-', unlike {name!r}."
            )
        return VersionedFolder(self.spark, f"{self.root}/{name}")

    def names(self) -> list[str]:
        """List the model names that have a current bundle."""
        return [
            name
            for name in self._folder.list()
            if _MODEL_NAME_PATTERN.fullmatch(name)
            and self.history(name).current().parts
        ]

    def stage(self, name: str, bundle: ModelBundle) -> str:
        """Write a bundle without making it current, and return its part name for ``publish``."""
        part = new_part_name()
        bundle.save(self.history(name).part_path(part))
        return part

    def publish(self, name: str, part: str) -> Version:
        """Make a staged bundle the model's current version. Idempotent: publishing it again is a no-op."""
        history = self.history(name)
        published = [version for version in history.versions() if part in version.parts]
        return (
            published[0]
            if published
            else history.publish(history.current().replaced_by(part))
        )

    def restore(self, name: str, version: Version) -> Version:
        """Roll back to an earlier version's bundle, unless it is already current. Later bundles remain as backups."""
        current = (history := self.history(name)).current()
        return (
            current
            if current.parts == version.parts
            else history.publish(current.replaced_by(*version.parts))
        )

    def save(self, name: str, bundle: ModelBundle) -> Version:
        return self.publish(name, self.stage(name, bundle))

    def path(self, name: str, version: Version | None = None) -> str:
        """Return the path of a model version (the latest by default) for ``ModelBundle.load``."""
        history = self.history(name)
        parts = (version or history.current()).parts
        if not parts:
            raise FileNotFoundError(f"No model called {name!r} in {self.root}.")
        return history.part_path(parts[0])

    def load(
        self, name: str = DEFAULT_FAMILY, version: Version | None = None
    ) -> ModelBundle:
        return ModelBundle.load(self.spark, self.path(name, version))
