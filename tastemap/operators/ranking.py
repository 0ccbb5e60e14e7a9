"""Top-k per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, keys: list[str], order: list[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with a 1-based ``rank``.

    Spark applies the limit before and after the shuffle, so even a skewed group shuffles only ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)
