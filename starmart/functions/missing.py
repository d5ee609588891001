"""Detect and replace the sentinel values that the sources use for missing data."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import NumericType, StringType, StructField

# Install reports use -9999, as a number or a string. Sales reports use a single period.
SENTINEL_NUMBER = -9999
SENTINEL_TEXT = "-9999"
NOT_FILED = "."


def is_valid_text(text: Column) -> Column:
    """Check that the string is neither null nor the sentinel."""
    return text.isNotNull() & (text != SENTINEL_TEXT)


def nullify_text_sentinel(text: Column) -> Column:
    """Replace the string sentinel with null."""
    return when(text != SENTINEL_TEXT, text)


def nullify_number_sentinel(number: Column) -> Column:
    """Replace the numeric sentinel with null."""
    return when(number != SENTINEL_NUMBER, number)


def sentinel_to_zero(number: Column) -> Column:
    """Replace the numeric sentinel with 0, preserving nulls."""
    return when(number == SENTINEL_NUMBER, 0).otherwise(number)


def is_missing_marker(field: StructField) -> Column:
    """Check whether the column's value is a missing-value marker for its data type."""
    if isinstance(field.dataType, NumericType):
        return col(field.name) == SENTINEL_NUMBER
    if isinstance(field.dataType, StringType):
        return col(field.name).isin(SENTINEL_TEXT, NOT_FILED)
    return lit(False)
