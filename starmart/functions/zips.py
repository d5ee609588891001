"""Normalize zip codes by restoring leading zeros and removing suffixes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, concat, lit, lpad, substring, when

ZIP_LENGTH = 5

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \N{NEXT LINE}\N{NO-BREAK SPACE}\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)


def zero_fill(text: Column) -> Column:
    """Left-pad with zeros to five characters, after any leading sign. Longer text is unchanged."""
    sign = substring(text, 1, 1)
    unsigned = lpad(substring(text, 2, ZIP_LENGTH), ZIP_LENGTH - 1, "0")
    return (
        when(F.length(text) >= ZIP_LENGTH, text)
        .when(sign.isin("+", "-"), concat(sign, unsigned))
        .otherwise(lpad(text, ZIP_LENGTH, "0"))
    )


def zip_from_int(number: Column) -> Column:
    """Convert an integer or integer string to a zero-padded zip code: 501 becomes ``00501``."""
    return zero_fill(number.cast("string"))


def truncate_zip(text: Column) -> Column:
    """Trim surrounding whitespace and keep the first five characters."""
    return substring(btrim(text, lit(WHITE_SPACE)), 1, ZIP_LENGTH)


def repair_zip(text: Column) -> Column:
    """Trim, truncate and zero-pad: ``' 2134 '`` and ``'02134-1234'`` both become ``02134``.

    Values whose first and fifth characters are digits only need truncation. This fast path covers
    nearly every row, and skipping the Unicode trim halves the cost of validating a large table.
    """
    starts_with_digit = (text >= "0") & (text < chr(ord("9") + 1))
    use_fast_path = starts_with_digit & substring(text, ZIP_LENGTH, 1).between("0", "9")
    return when(use_fast_path, substring(text, 1, ZIP_LENGTH)).otherwise(
        zero_fill(truncate_zip(text))
    )


def has_length(text: Column, length: int = ZIP_LENGTH) -> Column:
    """Check whether the string has exactly ``length`` code points. False for null."""
    return F.length(text).eqNullSafe(length)
