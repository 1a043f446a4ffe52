"""Small-file I/O and directory listings on any file system, through Spark's Hadoop FileSystem client."""

import io
import re
import uuid
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = (".", "_")


class Folder:
    """A folder on a local disk, HDFS or an object store. It need not exist until something is written."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._client = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str) -> bool:
        return self._client.exists(self._locate(name))

    def is_file(self) -> bool:
        """Return whether the path refers to a single file."""
        return self._client.isFile(self._path_class(self.path))

    def mounted_path(self) -> str | None:
        """Return the folder's absolute local path, or None if it is only accessible through Hadoop."""
        uri = self._client.makeQualified(self._path_class(self.path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def list(self, name: str = "") -> list[str]:
        """Return the sorted names of a subfolder's non-hidden entries, or an empty list if it does not exist."""
        entries = (
            self._client.listStatus(self._locate(name)) if self.exists(name) else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def hidden_files(self) -> Iterator[str]:
        """Recursively yield the paths of files that Spark skips due to a dot or underscore prefix in their path."""
        glob_prefix = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        root = self._path_class(self.path)
        if root.getName().startswith(_HIDDEN_PREFIXES) and self.is_file():
            yield self._client.makeQualified(root).toString()
        while self._client.globStatus(self._path_class(f"{glob_prefix}/*")):
            for entry in self._client.globStatus(
                self._path_class(f"{glob_prefix}/[._]*")
            ):
                files = self._client.listFiles(entry.getPath(), True)
                while files.hasNext():
                    yield files.next().getPath().toString()
            glob_prefix += "/[^._]*"

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subfolder."""
        return self._client.getContentSummary(self._locate(name)).getLength()

    def make_subfolder(self, name: str) -> None:
        self._client.mkdirs(self._locate(name))

    def read(self, name: str) -> bytes:
        stream = self._client.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Write a new file atomically, so readers never see partial content."""
        temp_name = f".{uuid.uuid4().hex}.partial"
        stream = self._client.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def read_arrays(self, name: str) -> dict[str, np.ndarray]:
        return dict(np.load(io.BytesIO(self.read(name))))

    def create_arrays(self, name: str, arrays: Mapping[str, np.ndarray]) -> None:
        buffer = io.BytesIO()
        np.savez(buffer, **arrays)
        self.create(name, buffer.getvalue())

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. Raises ``FileExistsError`` if the destination already exists."""
        target = self._locate(new_name)
        self._client.mkdirs(target.getParent())
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name} exists already.")
        if not self._client.rename(self._locate(name), target):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}.")

    def _locate(self, name: str):
        return self._path_class(f"{self.path}/{name}")
