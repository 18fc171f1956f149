"""UTC date and timestamp helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC as ``yyyyMMdd_HHmmss``, for use in file names."""
    # Unlike date_format, to_csv takes the time zone as an option.
    return F.to_csv(
        F.struct(timestamp), {"timeZone": "UTC", "timestampFormat": "yyyyMMdd_HHmmss"}
    )
