"""Arithmetic on ``ARRAY<DOUBLE>`` columns of a known size.

The expressions are written out per dimension: array lambdas are interpreted row by row, whereas plain
sums and products stay inside generated code and aggregate with fixed-width buffers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_VECTOR_SIZE = 5


def get_vector_size(table: DataFrame) -> int:
    """The number of dimensions of ``table.vector``, read from one row."""
    row = table.select(F.size("vector")).first()
    return row[0] if row else DEFAULT_VECTOR_SIZE


def map_dimensions(template: str, size: int) -> Column:
    """The array whose i-th element is the SQL expression ``template`` with ``{i}`` filled in."""
    return F.expr(f"array({', '.join(template.format(i=i) for i in range(size))})")


def cosine(left: str, right: str, size: int) -> Column:
    """Cosine of the angle between two vectors; null if either is null or zero."""
    norms = f"sqrt({_dot(left, left, size)}) * sqrt({_dot(right, right, size)})"
    return F.expr(f"try_divide({_dot(left, right, size)}, {norms})")


def rounded(score: Column, decimals: int) -> Column:
    """The same as in NumPy, and without the detour through decimal text that makes ``round`` slow."""
    return F.rint(score * 10**decimals) / 10**decimals


def distance(left: str, right: str, size: int) -> Column:
    return F.sqrt(
        F.expr(" + ".join(f"pow({left}[{i}] - {right}[{i}], 2)" for i in range(size)))
    )


def squared_norm(vector: str, size: int) -> Column:
    return F.expr(_dot(vector, vector, size))


def is_nonzero(vector: str) -> Column:
    return F.expr(f"array_max({vector}) != 0 OR array_min({vector}) != 0")


def normalize_vectors(table: DataFrame) -> DataFrame:
    """``table`` with each ``vector``, of any size, scaled to length 1, and without the rows where it is zero."""
    # Dividing by the largest element first keeps the squares from overflowing or vanishing.
    peak = "greatest(array_max(vector), -array_min(vector))"
    length = (
        "sqrt(aggregate(vector, 0D, (total, x) -> total + (x / _peak) * (x / _peak)))"
    )
    return (
        table.where(is_nonzero("vector"))
        .withColumn("_peak", F.expr(peak))
        .withColumn(
            "vector",
            F.expr(
                f"transform(array({length}), n -> transform(vector, x -> x / _peak / n))[0]"
            ),
        )
        .drop("_peak")
    )


def vector_sum(vector: str, size: int, weight: str = "1") -> Column:
    """Aggregate: the weighted sum of the non-null vectors, or the zero vector if there are none."""
    return map_dimensions(f"coalesce(sum({vector}[{{i}}] * {weight}), 0D)", size)


def vector_mean(vector: str, size: int, weight: str = "1") -> Column:
    """Aggregate: the weighted mean. A null vector adds nothing but still counts in the divisor."""
    return map_dimensions(
        f"coalesce(sum({vector}[{{i}}] * {weight}), 0D) / sum({weight})", size
    )


def vector_to_columns(vector: str, size: int = DEFAULT_VECTOR_SIZE) -> list[Column]:
    """The vector as separate columns v1, v2, ..."""
    return [F.expr(f"{vector}[{i}] AS v{i + 1}") for i in range(size)]


def _dot(left: str, right: str, size: int) -> str:
    return " + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(size))
