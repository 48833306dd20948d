"""Parquet table writers that let an interrupted job be rerun safely.

A table supports one writer at a time, unless all writers only overwrite disjoint partitions.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Callable, Container, Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallywatch.sources.schemas import Schema, to_ddl
from tallywatch.storage import Folder, cached

STEP_MARKER_PREFIX = "_step_"
VERSION_MARKER_PREFIX = "_version_"
SCHEMA_FILE = "_common_metadata"
SMALL_WRITE_TASKS = 32


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) `{name}`"
            for name, data_type in schema.items()
        )
    )


@dataclass(frozen=True)
class Table:
    """A plain partitioned Parquet table with a declared schema.

    The first partition column is a day, a month or a batch ID, so its cardinality is low enough
    to list its values. Set ``bulky`` if partition size grows with traffic: the number of write
    tasks then scales with the data. Otherwise each partition is written as a single file.
    """

    folder: Folder
    schema: Schema
    partition_by: Sequence[str]
    bulky: bool = False

    def create_if_absent(self) -> Table:
        self.folder.create()
        return self

    def store_schema(self) -> None:
        """Write the Parquet summary file so that any reader can open the table while it is empty."""
        if not self.folder.has(SCHEMA_FILE):
            buffer = pa.BufferOutputStream()
            empty_df = create_empty_df(self.folder.spark, self.schema)
            pq.write_metadata(to_arrow_schema(empty_df.schema), buffer)
            self.folder.write("_unfinished_schema", buffer.getvalue().to_pybytes())
            (self.folder / "_unfinished_schema").move_to(self.folder / SCHEMA_FILE)

    def read(self) -> DataFrame:
        return self._read(self.folder, self.folder)

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the given values of the first partition column without listing other partitions' files."""
        partition_names = set(map(self._partition_name, values)).intersection(
            self.folder.names()
        )
        return self._read(
            self.folder, *(self.folder / name for name in sorted(partition_names))
        )

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct values of the first partition column in ``df``."""
        return [row[0] for row in df.select(self.partition_by[0]).distinct().collect()]

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self.folder.path)

    def append_new(
        self, df: DataFrame, key_columns: Sequence[str], cache: bool = True
    ) -> None:
        """Append the rows whose key does not yet exist in their partition. Keys must be non-null.

        ``df`` is evaluated twice. Disable ``cache`` if it is already materialized.
        """
        if not self._has_partitions():
            self.append(df)
            return
        cache_context = cached if cache else contextlib.nullcontext
        with cache_context(conform_to_schema(df, self.schema)) as df:
            existing_df = self.read_partitions(self.partitions_of(df))
            self.append(
                df.join(existing_df, [self.partition_by[0], *key_columns], "left_anti")
            )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and leave the others unchanged."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.folder.path)

    def empty_partition(self, value: object) -> None:
        """Truncate one partition, which ``replace_partitions`` cannot do."""
        partition = self.folder / self._partition_name(value)
        if partition.exists():
            empty_df = create_empty_df(self.folder.spark, self.schema).drop(
                *self.partition_by
            )
            empty_df.write.mode("overwrite").parquet(partition.path)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        step_id: str | None = None,
    ) -> None:
        """Merge ``changes_df`` into the affected partitions, at most once per ``step_id``.

        ``merge_fn`` receives the union of those partitions' existing rows and the changes, and
        returns the partitions' new contents.
        """
        self.recover()
        if step_id and self.has_done(step_id):
            return
        changes_df = conform_to_schema(changes_df, self.schema)
        if not self._has_partitions():
            self.rewrite(merge_fn(changes_df), step_id)
            return
        with cached(changes_df):
            existing_df = self.read_partitions(self.partitions_of(changes_df))
            self.rewrite(merge_fn(existing_df.unionByName(changes_df)), step_id)

    def rewrite(self, df: DataFrame, step_id: str | None = None) -> None:
        """Overwrite partitions with a DataFrame derived from those same partitions.

        The rows are written to a staging folder first. If the job is interrupted during the
        overwrite, ``recover`` completes it from the staged copy.
        """
        conform_to_schema(df, self.schema).write.mode("overwrite").parquet(
            self._staged.path
        )
        self._staged.mark(STEP_MARKER_PREFIX + (step_id or uuid.uuid4().hex))
        self.recover()

    def recover(self) -> None:
        """Commit any rewrite that is fully staged but not yet marked done."""
        for name in self._staged.names():
            step_id = name.removeprefix(STEP_MARKER_PREFIX)
            if name.startswith(STEP_MARKER_PREFIX) and not self.has_done(step_id):
                self.replace_partitions(self._read(self._staged, self._staged))
                self.mark_done(step_id)

    def has_done(self, step_id: str) -> bool:
        return (self.folder / "_journal/done").has(step_id)

    def mark_done(self, step_id: str) -> None:
        (self.folder / "_journal/done").mark(step_id)

    @property
    def _staged(self) -> Folder:
        return self.folder / "_journal/staged"

    def _has_partitions(self) -> bool:
        return any(
            name.startswith(self._partition_name("")) for name in self.folder.names()
        )

    def _partition_name(self, value: object) -> str:
        return f"{self.partition_by[0]}={value}"

    def _read(self, root: Folder, *folders: Folder) -> DataFrame:
        if not folders:
            return create_empty_df(root.spark, self.schema)
        reader = root.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", root.path
        )
        return reader.parquet(*(folder.path for folder in folders)).select(*self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self._arrange(conform_to_schema(df, self.schema)).write.partitionBy(
            *self.partition_by
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        if self.bulky:
            return df.hint("rebalance", *self.partition_by)
        num_tasks = min(
            self.folder.spark.sparkContext.defaultParallelism, SMALL_WRITE_TASKS
        )
        return df.repartition(num_tasks, *self.partition_by)


class BatchLog(Table):
    """A table partitioned by batch ID. Writing a batch again overwrites it."""

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        bulky: bool = False,
        within: Sequence[str] = (),
    ) -> None:
        super().__init__(
            folder.create(), {**schema, "batch": "bigint"}, ["batch", *within], bulky
        )

    def has_rows(self, *partition_values: object) -> bool:
        """Return whether a batch or one of its subpartitions has rows, without running a Spark job."""
        path_segments = (
            f"{name}={value}"
            for name, value in zip(self.partition_by, partition_values)
        )
        return self.folder.has("/".join(path_segments))

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as one batch and return the rows read back from storage."""
        self.replace_partitions(df.withColumn("batch", F.lit(batch_id)))
        return self.read_partitions([batch_id])

    def before(self, batch_id: int) -> DataFrame:
        return self.read().where(F.col("batch") < batch_id)

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Repartition unless ``bulky``: all rows share a partition, so rebalancing saves no files."""
        return df if self.bulky else df.repartition("batch")


@dataclass(frozen=True)
class VersionedTable:
    """A table that is fully rewritten on every update.

    Versions rotate through a fixed number of subfolders (slots) and become visible only once their
    commit marker is written. An interrupted update leaves the previous version current, readers
    never see a partial write, and storage does not grow with the number of updates.
    """

    folder: Folder
    schema: Schema
    slots: int = 3

    def read(self) -> DataFrame:
        return self.read_versions([self.version])

    def read_versions(self, versions: Container[int | None]) -> DataFrame:
        """Read the given ``versions``, skipping any that are no longer retained."""
        paths = [
            self._slot(slot).path
            for version, slot in self._complete()
            if version in versions
        ]
        if not paths:
            return create_empty_df(self.folder.spark, self.schema)
        return self.folder.spark.read.schema(to_ddl(self.schema)).parquet(*paths)

    @property
    def version(self) -> int | None:
        return self._current()[0]

    def has_version(self, version: int) -> bool:
        """Return whether ``version`` or a later one has been committed."""
        current_version, _ = self._current()
        return current_version is not None and current_version >= version

    def update(self, transform: Callable[[DataFrame], DataFrame], version: int) -> None:
        """Commit ``transform(current rows)`` as ``version``, unless it is already committed.

        Versions must be consecutive: a skipped one would later be mistaken for a replay and lost.
        """
        if self.has_version(version):
            return
        current_version, slot = self._current()
        if current_version is not None and version != current_version + 1:
            raise ValueError(
                f"{self.folder.path} expects version {current_version + 1}, not {version}"
            )
        target = self._slot(slot + 1)
        conform_to_schema(transform(self.read()), self.schema).write.mode(
            "overwrite"
        ).parquet(target.path)
        target.mark(f"{VERSION_MARKER_PREFIX}{version}")

    def _slot(self, index: int) -> Folder:
        return self.folder / f"slot_{index % self.slots}"

    def _current(self) -> tuple[int | None, int]:
        """Return the latest committed version and its slot."""
        return max(self._complete(), default=(None, -1))

    def _complete(self) -> list[tuple[int, int]]:
        markers = (
            path.split("/")[-2:]
            for path in self.folder.find(f"slot_*/{VERSION_MARKER_PREFIX}*")
        )
        return [
            (
                int(marker.removeprefix(VERSION_MARKER_PREFIX)),
                int(slot.removeprefix("slot_")),
            )
            for slot, marker in markers
        ]


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) `{name}`" for name, data_type in schema.items()
    )
    return spark.range(0).selectExpr(*null_exprs).where("false")
