"""Folder operations on Hadoop-compatible file systems, and shared storage for intermediate tables."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Folder:
    """A folder whose children are published atomically."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{str(self.path).rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def children(self) -> list[str]:
        """Return the sorted child names, excluding the hidden entries that Spark's readers also skip."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` on a hidden staging folder, rename it to ``name`` and return the final path.

        An interrupted write leaves the existing version untouched. After a successful write, the old version is
        moved to ``_previous``, which the caller is responsible for cleaning up.
        """
        version_id = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
        staging = self / "_staging" / f"{name}-{version_id}"
        target = self / name
        write_fn(staging.path)
        if target.exists():
            target._move_to(self / "_previous" / f"{name}-{version_id}")
        staging._move_to(target)
        return target.path

    def current(self, name: str) -> str:
        """Return the path of the latest complete version of ``name``, even after an interrupted ``publish``."""
        versions = (
            [(self / name).path]
            if (self / name).exists()
            else self.replaced_versions(name)
        )
        if not versions:
            raise FileNotFoundError((self / name).path)
        return versions[-1]

    def replaced_versions(self, name: str) -> list[str]:
        """Return the paths of previous versions of ``name``, oldest first, for a retention job to delete."""
        previous = self / "_previous"
        return [
            (previous / child).path
            for child in previous.children()
            if child.rsplit("-", 2)[0] == name
        ]

    def publish_once(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Like ``publish``, but skip the write if ``name`` already exists."""
        target = self / name
        return target.path if target.exists() else self.publish(name, write_fn)

    def write_temporary(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` to create this folder, which must not exist, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        write_fn(self.path)
        self._files.deleteOnExit(self._location)
        return self.path

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small binary file, failing if it already exists."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read_bytes(self, name: str) -> bytes:
        """Read a small binary file."""
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        self.write_bytes(name, text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        return self.read_bytes(name).decode()

    def _move_to(self, target: Folder) -> None:
        parent = target._location.getParent()
        if not self._files.exists(parent):
            self._files.mkdirs(parent)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @functools.cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(str(self.path))

    @functools.cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that the cluster names in ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(_get_process_temp_dir().name)
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def make_unique_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path under the shared folder."""
    return get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to a temporary Parquet table in the shared folder and read it back.

    The table survives executor loss, truncates the lineage, and gives the planner accurate size statistics. It is
    deleted on application exit. ``options`` are passed to the writer.
    """
    spark = df.sparkSession
    path = make_unique_folder(spark, prefix).write_temporary(
        df.write.options(**(options or {})).parquet
    )
    return spark.read.schema(df.schema).parquet(path)


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="shelfcast-", ignore_cleanup_errors=True)
