"""Versioned folders that retain every published version.

Data is written to new, timestamped *parts*. A version is a small manifest file that lists its parts and is written
only after they are complete. As a result, an incomplete write never becomes current, an append does not copy
existing rows, and every earlier version remains readable as a backup. Nothing is overwritten or deleted. Each
folder supports a single writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundlabel.runtime import create_local_df
from fundlabel.storage.filesystem import Folder

PARTS_PER_COMPACTION = 8
# Parts of at least this size are not worth rewriting, so automatic compaction skips them.
TARGET_PART_BYTES = 2**30


def _utc_timestamp() -> str:
    return datetime.now(UTC).strftime("%Y%m%dT%H%M%SZ")


def _manifest_path(number: int) -> str:
    return f"versions/{number:08d}.json"


def new_part_name() -> str:
    return f"{_utc_timestamp()}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Version:
    """A numbered snapshot of a folder. ``notes`` holds the metadata a writer needs to resume from it."""

    number: int
    parts: list[str]
    notes: dict = field(default_factory=dict)
    time_stamp: str = field(default_factory=_utc_timestamp)

    def replaced_by(self, *parts: str, **notes) -> "Version":
        """Return the next version, containing only the given parts."""
        return Version(self.number + 1, list(parts), notes)

    def with_notes(self, **notes) -> "Version":
        return replace(self, notes={**self.notes, **notes})


EMPTY_VERSION = Version(0, [], time_stamp="")


class VersionedFolder:
    """Version history for any artifact stored as folders, such as a table or a model."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def versions(self) -> list[Version]:
        """Return all published versions, oldest first."""
        return [self.version(number) for number in range(1, self._count() + 1)]

    def current(self) -> Version:
        """Return the latest published version, or ``EMPTY_VERSION`` if there is none."""
        return self.version(self._count())

    def version(self, number: int) -> Version:
        return (
            Version(**json.loads(self._folder.read(_manifest_path(number))))
            if number
            else EMPTY_VERSION
        )

    def part_path(self, part: str) -> str:
        return f"{self.path}/parts/{part}"

    def publish(self, version: Version) -> Version:
        """Commit a version as current. Raises ``FileExistsError`` if another writer already published its number."""
        self._folder.create(
            _manifest_path(version.number), json.dumps(asdict(version)).encode()
        )
        return version

    def _count(self) -> int:
        """Count the contiguously numbered versions by exponential search; streaming creates too many to list."""

        def is_unpublished(number: int) -> bool:
            return not self._folder.exists(_manifest_path(number))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_unpublished)


class VersionedTable(VersionedFolder):
    """A versioned Parquet table with an explicit schema. It is empty until the first version is published."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the given version, or the current one by default."""
        return self.read_parts((version or self.current()).parts)

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self.part_path, parts))

    def write_part(self, rows: DataFrame) -> str:
        """Write rows to a new, unpublished part and return its name."""
        part = new_part_name()
        rows.select(*self.schema.names).to(self.schema).write.parquet(
            self.part_path(part)
        )
        return part

    def append(self, rows: DataFrame, **notes) -> Version:
        """Publish a new version with ``rows`` appended to the current data."""
        return self.publish(self.extend(self.current(), self.write_part(rows), **notes))

    def extend(self, base: Version, part: str, **notes) -> Version:
        """Return the version after ``base`` with ``part`` added, without publishing it.

        The newest parts are compacted into one once there are at least ``PARTS_PER_COMPACTION`` of them and the
        oldest is no larger than the rest combined. This keeps the part list short under streaming writes while
        rarely rewriting large parts.
        """
        parts = [*base.parts, part]
        if len(parts) >= PARTS_PER_COMPACTION:
            sizes_newest_first = (
                self._folder.size(f"parts/{name}") for name in reversed(parts)
            )
            sizes = list(
                takewhile(lambda size: size < TARGET_PART_BYTES, sizes_newest_first)
            )
            run_lengths = [
                n
                for n in range(PARTS_PER_COMPACTION, len(sizes) + 1)
                if sizes[n - 1] <= sum(sizes[: n - 1])
            ]
            if run_lengths:
                parts[-run_lengths[-1] :] = [
                    self.write_part(
                        self.read_parts(parts[-run_lengths[-1] :]).hint("rebalance")
                    )
                ]
        return base.replaced_by(*parts, **notes)

    def replace(self, rows: DataFrame, **notes) -> Version:
        """Publish a new version containing only ``rows``, which may be derived from the current version."""
        return self.publish(self.current().replaced_by(self.write_part(rows), **notes))

    def compact(self) -> Version:
        """Rewrite the current data as a single part and publish it as a new version."""
        current = self.current()
        return self.replace(self.read(current), **current.notes)
