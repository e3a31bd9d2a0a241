"""Directory utilities and versioned directories for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

_COMMITTED = "_COMMITTED"


class Folder:
    """Lists a directory and manages its small marker files. Data files are read and written by Spark itself."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = self._files.makeQualified(self._new_path(path)).toString()

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the entry ``name`` in it, exists."""
        return self._files.exists(self._at(name))

    def find(self, pattern: str) -> Iterator[str]:
        """Yield the relative paths that match a glob ``pattern``, in descending order."""
        for file_status in reversed(self._files.globStatus(self._at(pattern)) or []):
            yield file_status.getPath().toString().removeprefix(f"{self.path}/")

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory."""
        return self._files.getContentSummary(self._at("")).getLength()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = self._new_path(
            self._at(name).getParent(), f".{uuid.uuid4().hex}.partial"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._at(name)):
            raise OSError(
                f"Could not create {self.path}/{name}; is another job writing here?"
            )


def to_arrow_path(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to the format that Arrow file systems expect, for use inside tasks."""
    return Folder(spark, path).path.removeprefix("file:").replace("s3a://", "s3://", 1)


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as output that this library may overwrite. Fails if an unmarked path already contains files.

    The marker is a hidden file next to the directory, so it survives a failed write.
    """
    folder = Folder(spark, path)
    parent_path, _, name = folder.path.rpartition("/")
    parent = Folder(spark, f"{parent_path}/")
    marker = f".{name}.courtside"
    if not parent.exists(marker):
        if any(folder.find("*")):
            raise FileExistsError(
                f"{path} holds files that are not earlier output, so it won't be replaced."
            )
        parent.write_text(marker, "")


@dataclass(frozen=True)
class Commit:
    """A snapshot of a versioned directory: the path of each part, plus metadata supplied by the writer."""

    parts: dict[str, str]
    note: Any


class VersionedFolder:
    """A directory updated by adding numbered versions, each containing only the parts that it replaces.

    A part is a subdirectory of a version or, if that is partitioned by batch, a single batch partition.

    A version is visible only once committed, so a failed write never affects readers, and their files
    stay in place while a newer version is written. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def _newest_record(self) -> dict | None:
        for version in self.folder.find("v[0-9]*"):
            if self.folder.exists(f"{version}/{_COMMITTED}"):
                return json.loads(self.folder.read_text(f"{version}/{_COMMITTED}"))
        return None

    def _written(self, version_glob: str) -> set[str]:
        batch_dirs = set(self.folder.find(f"{version_glob}/[!_.]*/_batch=*"))
        partitioned_dirs = {batch_dir.rpartition("/")[0] for batch_dir in batch_dirs}
        return batch_dirs | (
            set(self.folder.find(f"{version_glob}/[!_.]*")) - partitioned_dirs
        )

    def path(self, name: str) -> str:
        """Return the full path of a version or one of its parts."""
        return f"{self.folder.path}/{name}"

    def current(self) -> Commit | None:
        """Return the latest commit, or None if nothing has been committed."""
        manifest = self._newest_record()
        if manifest is None:
            return None
        part_paths = {
            part: self.path(f"{version}/{part}")
            for part, version in manifest["parts"].items()
        }
        return Commit(part_paths, manifest["note"])

    def begin(self) -> str:
        """Return the name of the next version, under which parts are written as subdirectories."""
        return f"v{int(next(self.folder.find('v[0-9]*'), 'v0')[1:]) + 1:09d}"

    def commit(
        self, version: str, note: Any = None, replaced_parts: Collection[str] = ()
    ) -> None:
        """Commit all parts of ``version`` atomically, dropping any ``replaced_parts`` that it doesn't contain."""
        previous_parts = (self._newest_record() or {}).get("parts", {})
        parts = {
            part: part_version
            for part, part_version in previous_parts.items()
            if part not in replaced_parts
        }
        parts |= {
            part_path.partition("/")[2]: version
            for part_path in sorted(self._written(version))
        }
        self.folder.write_text(
            f"{version}/{_COMMITTED}", json.dumps({"parts": parts, "note": note})
        )

    def superseded(self) -> list[str]:
        """Return the paths of parts that were replaced or never committed, for a retention job to expire."""
        current_commit = self.current()
        written_paths = {self.path(part) for part in self._written("v[0-9]*")}
        return sorted(
            written_paths - set(current_commit.parts.values() if current_commit else ())
        )
