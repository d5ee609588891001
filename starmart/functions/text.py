"""String expressions for display labels, name normalization and compact keys."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, lower, regexp_replace, sha2, when

DIGEST_LENGTH = 64


def city_label(
    city: Column | str = "city_name", state: Column | str = "state_name"
) -> Column:
    """Format a ``CITY, ST`` label, returning null if either part is null."""
    return concat(city, lit(", "), state)


def name_form(name: Column) -> Column:
    """Normalize a name to lowercase letters and digits, preserving accents."""
    return regexp_replace(lower(name), r"[^\p{L}\p{Nd}]+", "")


def compact_key(text: Column) -> Column:
    """Return a bounded-length key: the text itself if short, otherwise its SHA-256 hash."""
    return when(length(text) < DIGEST_LENGTH, text).otherwise(sha2(text, 256))
