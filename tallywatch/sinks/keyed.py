"""A table with one row per key, whose upserts write only the changed rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.sinks.tables import Table, VersionedTable
from tallywatch.sources.schemas import Schema
from tallywatch.storage import Folder

COMPACT_EVERY = 8
MAX_BROADCAST_KEYS = 100_000


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that compacts its deltas into a base every ``COMPACT_EVERY`` versions.

    Compaction bounds the number of files a read opens, regardless of the number of updates. Rows
    carry their version and the latest row per key wins, so updates and compactions are idempotent.
    With ``partition_by``, a non-null key column, compaction rewrites only the changed partitions;
    such a table should be read only by its writer. Set ``insert_only`` if updates never repeat an
    existing key, so that lookups can skip deduplication.
    """

    folder: Folder
    schema: Schema
    key: Sequence[str]
    partition_by: str | None = None
    insert_only: bool = False

    def read(self) -> DataFrame:
        """Return the current rows, shuffling the base only if the deltas are too large to broadcast."""
        version = self._deltas.version or 0
        deltas_df = self._unfolded(version, including_it=True)
        if version < COMPACT_EVERY:
            # Until the first compaction, the deltas contain every row.
            return self._latest(deltas_df)
        unchanged_df = _lookup_by_keys(
            self._base.read(), deltas_df.select(*self.key), "left_anti"
        )
        return unchanged_df.drop("version").unionByName(self._latest(deltas_df))

    def before(
        self,
        version: int,
        keys_df: DataFrame | None,
        partitions: Iterable | None = None,
        max_keys: int | None = None,
    ) -> DataFrame:
        """Return the rows that match ``keys_df``, as they were before ``version``.

        ``keys_df`` has a subset of the key columns; None matches every row. It is counted unless
        ``max_keys`` gives an upper bound on its row count. If ``partitions`` is given, only those
        partitions of the base are read.
        """
        self._fold(version)
        base_df = (
            self._base.read()
            if partitions is None
            else self._base.read_partitions(partitions)
        )
        df = base_df.unionByName(self._unfolded(version, including_it=False))
        if keys_df is not None and not self.is_new:
            df = _lookup_by_keys(df, keys_df, "left_semi", max_keys)
        return df.drop("version") if self.insert_only else self._latest(df)

    @property
    def is_new(self) -> bool:
        """Whether no update has been committed yet. Does not trigger a Spark job."""
        return self._deltas.version is None

    def has_version(self, version: int) -> bool:
        return self._deltas.has_version(version)

    def update(self, build_changes: Callable[[], DataFrame], version: int) -> DataFrame:
        """Upsert ``build_changes()`` unless ``version`` is already committed, and return the delta.

        The changes must have one row per key, and versions must be consecutive.
        """

        def build_delta(_: DataFrame) -> DataFrame:
            self._fold(version)
            return build_changes().withColumn("version", F.lit(version))

        self._deltas.update(build_delta, version)
        return self._deltas.read_versions([version]).drop("version")

    def _unfolded(self, version: int, including_it: bool) -> DataFrame:
        first_version = version - version % COMPACT_EVERY
        return self._deltas.read_versions(range(first_version, version + including_it))

    def _fold(self, version: int) -> None:
        """Compact the deltas before ``version`` into the base, if compaction is due."""
        if version % COMPACT_EVERY or self._deltas.version != version - 1:
            return
        deltas_df = self._unfolded(version - 1, including_it=True)
        base_version = version // COMPACT_EVERY
        if self.partition_by:
            self._base.merge(
                deltas_df, self._latest_with_version, f"fold-{base_version}"
            )
        else:
            self._base.update(
                lambda base_df: self._latest_with_version(base_df.union(deltas_df)),
                base_version,
            )

    def _latest(self, df: DataFrame) -> DataFrame:
        return self._latest_with_version(df).drop("version")

    def _latest_with_version(self, df: DataFrame) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("version"))
        )
        return df.withColumn("_age", row_num).filter(F.col("_age") == 1).drop("_age")

    @property
    def _base(self) -> Table | VersionedTable:
        folder = self.folder / "base"
        schema = self._deltas.schema
        if self.partition_by:
            return Table(
                folder, schema, [self.partition_by], bulky=True
            ).create_if_absent()
        return VersionedTable(folder, schema)

    @property
    def _deltas(self) -> VersionedTable:
        # The extra slots keep a delta readable for a while after it has been compacted.
        schema = {**self.schema, "version": "bigint"}
        return VersionedTable(self.folder / "deltas", schema, slots=COMPACT_EVERY + 2)


def can_broadcast(num_keys: int) -> bool:
    """Return whether ``num_keys`` is within the broadcast limit."""
    return num_keys <= MAX_BROADCAST_KEYS


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str, allow_broadcast: bool = False
) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of ``keys_df``.

    A sort-merge join is forced unless ``allow_broadcast`` is set, because Spark decides by
    compressed size and would broadcast millions of keys. A sort-merge join sends all duplicates
    of a key to the same task.
    """
    aliased_df = keys_df.toDF(*(f"_{name}" for name in keys_df.columns))
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_{name}")) for name in keys_df.columns
    ]
    return df.join(
        aliased_df if allow_broadcast else aliased_df.hint("merge"), join_condition, how
    )


def _lookup_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str, max_keys: int | None = None
) -> DataFrame:
    """Filter by keys, checking their count first: a broadcast avoids shuffling the whole table."""
    allow_broadcast = can_broadcast(keys_df.count() if max_keys is None else max_keys)
    return filter_by_keys(
        df, keys_df if allow_broadcast else keys_df.distinct(), how, allow_broadcast
    )
