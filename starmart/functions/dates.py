"""UTC date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, lit, trunc, unix_seconds

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")


def utc_year_start(year: int) -> Column:
    """Return the start of a UTC year as a timestamp literal, for Parquet predicate pushdown."""
    return lit(f"{year:04d}-01-01T00:00:00Z").cast("timestamp")
