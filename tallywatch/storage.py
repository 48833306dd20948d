"""File system access through the Hadoop API, and shared storage for intermediate results."""

from __future__ import annotations

import contextlib
import functools
import tempfile
import threading
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_PROCESS_FOLDER_LOCK = threading.Lock()


@dataclass(frozen=True)
class Folder:
    """A path on HDFS, an object store or a local disk. It provides no delete operation."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> Folder:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def find(self, pattern: str) -> list[str]:
        """Return the paths under the folder that match the glob ``pattern``."""
        entries = self._file_system.globStatus((self / pattern)._hadoop_path) or ()
        return [entry.getPath().toString() for entry in entries]

    def mark(self, name: str) -> None:
        """Write an empty marker file to record that the step ``name`` is complete."""
        self.write(name, b"")

    def write(self, name: str, content: bytes) -> None:
        stream = self._file_system.create((self / name)._hadoop_path, True)
        with contextlib.closing(stream):
            stream.write(content)

    def read(self, name: str) -> bytes:
        with contextlib.closing(
            self._file_system.open((self / name)._hadoop_path)
        ) as stream:
            return bytes(stream.readAllBytes())

    def has(self, name: str) -> bool:
        return (self / name).exists()

    def move_to(self, target: Folder) -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    @functools.cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @functools.cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique scratch folder that all executors can access and that survives their loss.

    It is located under ``spark.checkpoint.dir``. That may be unset only in local mode, which
    falls back to a temporary directory that lasts for the lifetime of the process.
    """
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        with _PROCESS_FOLDER_LOCK:
            root = _get_process_temp_dir().name
    return Folder(spark, root) / f"{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a small result to shared storage so that multiple outputs can reuse it."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(
            create_scratch_folder(rows.sparkSession, "checkpoints").path
        )
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet in a scratch folder and read them back.

    Like a checkpoint, this truncates the lineage and survives executor loss. Unlike a checkpoint,
    the data is compressed and columnar, and Spark has accurate size statistics for it, so a later
    join broadcasts it only if it is small enough.
    """
    path = create_scratch_folder(rows.sparkSession, purpose).path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallywatch-", ignore_cleanup_errors=True)
