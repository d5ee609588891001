"""Strict number parsing and safe arithmetic, with the same results in and out of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    isnan,
    raise_error,
    rint,
    substring_index,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType

from starmart.functions.missing import NOT_FILED

_NUMBER_PATTERN = r"\A *-?[0-9]+(?:\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *-?[0-9]+(?:\.0+)? *\z"
_INT64_LIMIT = float(2**63)


def parse_number(text: Column) -> Column:
    """Parse a plain decimal string as a double, returning null for anything else.

    This is stricter than a cast, which also accepts ``NaN`` or ``1d``.
    """
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as a string, integer or double type, returning null for invalid values."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        integer_part = substring_index(text, ".", 1)
        return when(text.rlike(_INTEGER_PATTERN), integer_part.try_cast(data_type))
    return parse_number(text)


def is_unfiled(text: Column) -> Column:
    """Check whether a report value was intentionally omitted (null or ``NOT_FILED``)."""
    return text.isNull() | (text == NOT_FILED)


def is_junk(text: Column) -> Column:
    """Check whether a report value is present but not a plain decimal, such as ``1,250``."""
    return ~is_unfiled(text) & ~text.rlike(_NUMBER_PATTERN)


def parse_measure(text: Column, strict: bool = False) -> Column:
    """Parse a measure as a double. Malformed values become null, or fail the job if ``strict``."""
    if not strict:
        return parse_number(text)
    error_expr = raise_error(format_string("measure is not a number: '%s'", text))
    return when(is_junk(text), error_expr).otherwise(parse_number(text))


def is_fractional(number: Column) -> Column:
    """Check whether a double is fractional or outside the int64 range. False for null and NaN."""
    is_int64 = (
        (number == rint(number)) & (number >= -_INT64_LIMIT) & (number < _INT64_LIMIT)
    )
    return number.isNotNull() & ~isnan(number) & ~is_int64


def to_nullable_int(number: Column, strict: bool = False) -> Column:
    """Cast a count from double to bigint.

    Fractional or out-of-range values become null, or fail the job if ``strict``.
    """
    error_expr = raise_error(format_string("count is not a whole number: %s", number))
    return when(is_fractional(number), error_expr if strict else None).otherwise(
        number.try_cast("bigint")
    )


def scaled_ratio(numerator: Column, denominator: Column, scale: int = 1000) -> Column:
    """Return ``scale * numerator / denominator``, or null when the denominator is 0."""
    return try_divide(numerator * scale, denominator)
