"""Purchase timestamps. All are timezone-naive UTC, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INVALID_DAY = "invalid"

# Matches exactly yyyy-MM-dd HH:mm:ss, excluding year zero.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_purchase_time(column: str = "timestamp") -> Column:
    """Parse a timestamp string, returning null for an unexpected format or an invalid date or time."""
    text = F.col(column)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_day(timestamp: Column) -> Column:
    """Format ``timestamp`` as yyyy-MM-dd, or return 'invalid' if it is null."""
    return F.coalesce(timestamp.cast("date").cast("string"), F.lit(INVALID_DAY))


def minutes(count: int) -> Column:
    return F.expr(f"INTERVAL {count} MINUTES")


def floor_to_half_hour(timestamp: Column) -> Column:
    """Round ``timestamp`` down to a 30-minute boundary."""
    half_hours_since_midnight = F.hour(timestamp) * 2 + F.floor(
        F.minute(timestamp) / 30
    )
    return (
        timestamp.cast("date").cast("timestamp_ntz")
        + minutes(30) * half_hours_since_midnight
    )
