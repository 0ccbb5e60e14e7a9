"""Skew-aware joins for data with hot keys, such as a guest account or a bestseller."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tastemap.limits import GROUP_ROWS

# Number of sampled rows that represent one task's share of a key.
SAMPLES_PER_TASK = 16

# Any key outside the top 1,000 holds under 0.1% of the rows; adaptive query execution handles that skew.
_MAX_SALTED_KEYS = 1_000
_MAX_SALTS = 8_192

_TYPICAL_ROW_BYTES = 48


def sample_by_hash(rows: DataFrame, stride: int) -> DataFrame:
    """Sample about one in ``stride`` rows. Used only to detect skew, never to select result rows.

    Hash-based sampling is deterministic and lets Spark push the filter down to the scan.
    """
    return rows.where(F.pmod(F.xxhash64(*_non_array_columns(rows)), F.lit(stride)) == 0)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes.

    The estimate ignores row fan-out, so materialize exploded lookup tables first.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def fits_one_task(df: DataFrame) -> bool:
    """Return whether ``df`` is so small that detecting hot keys would cost more than the skew itself."""
    return estimate_size_bytes(df) <= GROUP_ROWS.of(df) * _TYPICAL_ROW_BYTES


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with a ``lookup`` table that has few rows per key (inner, left, left_semi or left_anti).

    A small lookup table is broadcast. If both sides are large, each hot key is salted across several
    tasks and only the lookup rows for those keys are replicated. The salt is a hash of the non-array
    columns of ``rows``, so include columns that distinguish rows with the same key.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    if fits_one_task(rows):
        return rows.join(lookup, keys, how)
    salter = KeySalter(rows, keys)
    return salter.spread(rows).join(salter.copy(lookup), salter.keys, how).drop("_salt")


def skew_aware_semi_join(
    rows: DataFrame, other: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the ``rows`` whose join key occurs in ``other``. Either side may have hot keys."""
    return skew_aware_join(rows, other.select(*keys).distinct(), keys, "left_semi")


class KeySalter:
    """Salts the hot keys of ``rows`` to distribute them across tasks.

    Apply ``spread`` to the skewed side and ``copy`` to the lookup side, then join on the ``keys`` attribute.
    """

    def __init__(self, rows: DataFrame, keys: list[str]):
        key_hash = F.xxhash64(*keys)
        hot_keys = (
            sample_by_hash(rows, math.ceil(GROUP_ROWS.of(rows) / SAMPLES_PER_TASK))
            .groupBy(key_hash.alias("key"))
            .agg(F.ceil(F.count("*") / SAMPLES_PER_TASK).alias("tasks"))
            .where("tasks > 1")
            .orderBy(F.desc("tasks"))
            .take(_MAX_SALTED_KEYS)
        )
        num_salts = min(hot_keys[0].tasks, _MAX_SALTS) if hot_keys else 1
        self._salts = F.when(
            key_hash.isin([row.key for row in hot_keys]), num_salts
        ).otherwise(1)
        self.keys = [*keys, "_salt"]

    def spread(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "_salt", F.pmod(F.hash(*_non_array_columns(rows)), self._salts)
        )

    def copy(self, lookup: DataFrame) -> DataFrame:
        return lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._salts - 1))
        )


def _non_array_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if not isinstance(field.dataType, ArrayType)
    ]
