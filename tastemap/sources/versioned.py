"""Parquet tables with atomic commits on plain file storage.

Each change is written to a new directory and then committed atomically, so readers never see a partial
write and an interrupted job leaves the previous version intact. Write cost scales with the size of the
change rather than the table. Files are never rewritten or deleted.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemap.operators.skew import skew_aware_join, skew_aware_semi_join
from tastemap.sources import files
from tastemap.sources.buckets import make_bucket_pruner, write_buckets

# Tiered compaction: this many changes at one level are merged into a single change at the next level.
_COMPACTION_FACTOR = 8


class Delivery(NamedTuple):
    """Idempotency key that prevents a retried write from being applied twice.

    ``number`` increases monotonically within a ``source``.
    """

    source: str
    number: int


class _Change(NamedTuple):
    """A data directory, its compaction level (``folds``) and its active partitions ('' for the whole directory)."""

    name: str
    folds: int
    partitions: list[str]
    buckets: int = 1

    def keeping(self, predicate: Callable[[str], bool]) -> "_Change":
        return self._replace(partitions=list(filter(predicate, self.partitions)))


class VersionedTable:
    """A single-writer table stored at ``path``.

    Specify at most one of ``key`` and ``partition_by``. ``key`` lists the columns that ``upsert`` matches on
    and need not be unique. ``partition_by`` names a low-cardinality string column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._partition_by = partition_by
        self._stored_schema = StructType.fromDDL(f"{schema}, _removed boolean")
        self._log = files.CommitLog(spark, f"{path}/commits")

    def exists(self) -> bool:
        return self._log.latest()[0] > 0

    def read(self, partitions_of: DataFrame | None = None) -> DataFrame:
        """Return the latest snapshot, optionally pruned to the partition values present in ``partitions_of``.

        Later commits don't affect the result. It is empty if nothing was committed.
        """
        changes = _parse_changes(self._log.latest()[1])
        if partitions_of is not None:
            value_by_dir = {
                name: unquote(name.partition("=")[2])
                for change in changes
                for name in change.partitions
            }
            partition_col = F.col(self._partition_by)
            matched_df = partitions_of.select(partition_col).where(
                partition_col.isin(list(value_by_dir.values()))
            )
            selected_values = {value for (value,) in matched_df.distinct().collect()}
            changes = [
                change.keeping(lambda name: value_by_dir[name] in selected_values)
                for change in changes
            ]
        return self._visible(changes)

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``lookup_df`` on the first key column, scanning only their buckets."""
        changes = _parse_changes(self._log.latest()[1])
        key_col = self._key[0]
        keys = lookup_df.select(
            F.col(key_col).cast(self._stored_schema[key_col].dataType)
        )
        prune_buckets = make_bucket_pruner(
            keys, key_col, max((change.buckets for change in changes), default=1)
        )
        pruned = [
            change._replace(
                partitions=prune_buckets(self._root(change.name), change.buckets)
            )
            for change in changes
        ]
        return skew_aware_semi_join(self._visible(pruned), keys, [key_col])

    def replace(self, df: DataFrame, delivery: Delivery | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        if not self._has_applied(delivery):
            with self._commit(delivery) as changes:
                changes[:] = [self._write(df)]

    def append(self, df: DataFrame, delivery: Delivery | None = None) -> None:
        """Append rows to a table that has no key."""
        if not self._has_applied(delivery):
            with self._commit(delivery) as changes:
                changes.append(self._write(df))

    def upsert(
        self,
        df: DataFrame,
        delivery: Delivery | None = None,
        cleared: DataFrame | None = None,
    ) -> None:
        """Delete the existing rows for every key in ``df`` or ``cleared``, and insert ``df``."""
        if not self._key:
            raise TypeError(f"{self._path} has no key to upsert by")
        if cleared is not None and self.exists():
            tombstones = (
                cleared.select(*self._key)
                .distinct()
                .withColumn("_removed", F.lit(True))
            )
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self.append(df, delivery)

    def replace_partitions(
        self, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``.

        ``check`` receives the new rows as read back from storage and can raise to abort the commit.
        """
        with self._commit(None) as changes:
            staged = self._write(df)
            if check:
                check(self._visible([staged]))
            changes[:] = [
                *(
                    change.keeping(lambda name: name not in staged.partitions)
                    for change in changes
                ),
                staged,
            ]

    def live_folders(self) -> list[str]:
        """Return the directories referenced by the latest snapshot.

        Other directories under ``data`` can be deleted once no reader needs them.
        """
        return [
            folder
            for change in _parse_changes(self._log.latest()[1])
            for folder in self._folders(change)
        ]

    def _has_applied(self, delivery: Delivery | None) -> bool:
        return bool(delivery) and delivery.number <= self._log.latest()[1].get(
            "applied", {}
        ).get(delivery.source, -1)

    @contextmanager
    def _commit(self, delivery: Delivery | None) -> Iterator[list[_Change]]:
        """Yield the table's changes, oldest first, then compact and commit the edited list unless the block raises."""
        version, state = self._log.latest()
        yield (changes := _parse_changes(state))
        changes = [change for change in changes if change.partitions]
        while (
            len(changes) >= _COMPACTION_FACTOR
            and changes[-_COMPACTION_FACTOR].folds == changes[-1].folds
        ):
            changes[-_COMPACTION_FACTOR:] = [
                self._write(
                    self._resolve(changes[-_COMPACTION_FACTOR:]), changes[-1].folds + 1
                )
            ]
        applied = state.get("applied", {}) | (dict([delivery]) if delivery else {})
        self._log.append(
            version + 1,
            {"changes": [change._asdict() for change in changes], "applied": applied},
        )

    def _write(self, df: DataFrame, compaction_level: int = 0) -> _Change:
        name = uuid.uuid4().hex
        if "_removed" not in df.columns:
            df = df.withColumn("_removed", F.lit(None))
        df = df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()})"
                for f in self._stored_schema
            )
        )
        if self._key:
            return _Change(
                name,
                compaction_level,
                [""],
                write_buckets(df, self._key[0], self._root(name)),
            )
        if not self._partition_by:
            (df.hint("rebalance") if compaction_level else df).write.parquet(
                self._root(name)
            )
            return _Change(name, compaction_level, [""])
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        df.hint("rebalance", self._partition_by).write.parquet(
            self._root(name), partitionBy=self._partition_by
        )
        entries = files.list_names(self._spark, self._root(name))
        return _Change(
            name,
            compaction_level,
            sorted(
                entry for entry in entries if entry.startswith(f"{self._partition_by}=")
            ),
        )

    def _visible(self, changes: list[_Change]) -> DataFrame:
        return self._resolve(changes).where(F.col("_removed").isNull()).drop("_removed")

    def _resolve(self, changes: list[_Change]) -> DataFrame:
        """Merge consecutive changes, keeping each key's rows from its latest change, including tombstones."""
        dfs = [
            self._spark.read.schema(self._stored_schema)
            .option("basePath", self._root(change.name))
            .parquet(*self._folders(change))
            .select(*self._stored_schema.names, F.lit(index).alias("_change"))
            for index, change in enumerate(changes)
            if change.partitions
        ]
        if not dfs:
            return self._spark.createDataFrame([], self._stored_schema).limit(0)
        merged = reduce(DataFrame.unionByName, dfs)
        if self._key and len(dfs) > 1:
            # Exclude the oldest change from the aggregation: it is the largest and supersedes nothing.
            latest = (
                reduce(DataFrame.unionByName, dfs[1:])
                .groupBy(*self._key)
                .agg(F.max("_change").alias("_newest"))
            )
            merged = skew_aware_join(merged, latest, self._key, "left").where(
                "_change = coalesce(_newest, _change)"
            )
        return merged.select(*self._stored_schema.names)

    def _root(self, name: str) -> str:
        return f"{self._path}/data/{name}"

    def _folders(self, change: _Change) -> list[str]:
        return [
            f"{self._root(change.name)}/{partition}" for partition in change.partitions
        ]


def _parse_changes(state: dict) -> list[_Change]:
    return [_Change(**change) for change in state.get("changes", [])]
