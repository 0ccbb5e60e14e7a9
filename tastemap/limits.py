"""Per-task size limits. Each limit is a Spark config setting, so it can be tuned per cluster."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the Spark session of ``df``, or the default."""
        value = int(df.sparkSession.conf.get(self.setting, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.setting} must be positive, not {value}")
        return value


# Skew threshold: a key with more rows than this is split across tasks in joins and ordered scans.
GROUP_ROWS = Limit("spark.tastemap.groupRows", 100_000)

# Maximum number of vectors for a broadcast search. Larger tables are partitioned into cells and shuffled.
INDEX_ROWS = Limit("spark.tastemap.indexRows", 200_000)

# Approximate maximum rows per hash bucket in lookup tables used by streaming queries.
BUCKET_ROWS = Limit("spark.tastemap.bucketRows", 50_000)

# Approximate maximum purchases or ratings per block. Each block holds one copy of the vectors it references.
BLOCK_ROWS = Limit("spark.tastemap.blockRows", 8_000_000)
