"""Hash-bucketed Parquet directories that support key lookups without a full scan.

Large datasets are hash-partitioned on one column into buckets of bounded size. The bucket count grows with the
row count, so the amount of data read for a small batch of keys stays bounded.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.limits import BUCKET_ROWS
from tastemap.operators.skew import skew_aware_semi_join
from tastemap.sources import files
from tastemap.sources.scratch import materialize, scratch_folder, scratch_scope


def write_buckets(df: DataFrame, column: str, folder: str) -> int:
    """Write ``df`` to a new ``folder``, bucketed by ``column``, and return the bucket count (a power of two)."""
    with scratch_scope():
        df = materialize(df)
        num_buckets = (
            1 << max(math.ceil(df.count() / BUCKET_ROWS.of(df)) - 1, 0).bit_length()
        )
        if num_buckets == 1:
            df.coalesce(1).write.parquet(folder)
        else:
            bucketed = df.withColumn("_bucket", _bucket(column, num_buckets)).hint(
                "rebalance", "_bucket"
            )
            bucketed.write.parquet(folder, partitionBy="_bucket")
    return num_buckets


def make_bucket_pruner(
    keys: DataFrame, column: str, max_buckets: int
) -> Callable[[str, int], list[str]]:
    """Return a function that maps a directory and its bucket count to the subdirectories to scan for ``keys``.

    An empty name means the whole directory. ``column`` must have the same type it was written with.
    """
    spark = keys.sparkSession
    bucket_ids = (
        keys.select(_bucket(column, max_buckets)).distinct().collect()
        if max_buckets > 1
        else []
    )

    def prune_buckets(folder: str, num_buckets: int) -> list[str]:
        bucket_dirs = {
            f"_bucket={bucket_id % num_buckets}" for (bucket_id,) in bucket_ids
        }
        if num_buckets in (1, len(bucket_dirs)):
            return [""]
        return [
            name
            for name in sorted(bucket_dirs)
            if files.exists(spark, f"{folder}/{name}")
        ]

    return prune_buckets


class BucketedLookupTable:
    """A temporary bucketed copy of a static table, for repeated lookups by ``column``."""

    def __init__(self, table: DataFrame, column: str):
        self._schema, self._column = table.schema, column
        self._folder = f"{scratch_folder(table.sparkSession, 'keyed')}/rows"
        self._buckets = write_buckets(table, column, self._folder)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``keys``."""
        bucket_dirs = make_bucket_pruner(keys, self._column, self._buckets)(
            self._folder, self._buckets
        )
        candidates = keys.sparkSession.read.schema(self._schema).parquet(
            *(f"{self._folder}/{name}" for name in bucket_dirs)
        )
        return skew_aware_semi_join(
            candidates.select(*self._schema.names), keys, [self._column]
        )


def _bucket(column: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_buckets))
