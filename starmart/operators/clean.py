"""Row and column cleaning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import NumericType, StringType, StructType

from starmart.functions.missing import (
    SENTINEL_TEXT,
    nullify_text_sentinel,
    nullify_number_sentinel,
)


def conform_schema(
    df: DataFrame, schema: StructType, source_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Select, order and cast columns to match ``schema``.

    ``source_columns`` maps target column names to source column names where they differ.
    """
    source_columns = source_columns or {}
    return df.select(
        [
            col(source_columns.get(f.name, f.name)).cast(f.dataType).alias(f.name)
            for f in schema
        ]
    )


def sentinel_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace sentinels with null in ``columns``, by default all numeric and string columns."""
    cleaned = {}
    for name in df.columns if columns is None else columns:
        data_type = df.schema[name].dataType
        if isinstance(data_type, NumericType):
            cleaned[name] = nullify_number_sentinel(col(name))
        elif isinstance(data_type, StringType):
            cleaned[name] = nullify_text_sentinel(col(name))
    return df.withColumns(cleaned)


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, as a CSV round trip does."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: nullif(name, lit("")) for name in string_columns})


def exclude_flagged(df: DataFrame, flag: str) -> DataFrame:
    """Drop rows where ``flag`` is true or null."""
    return df.filter(~col(flag))


def exclude_sentinel(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is the text sentinel. Unlike a plain ``!=``, this keeps nulls."""
    return df.filter(~col(column).eqNullSafe(SENTINEL_TEXT))


def keep_valid_keys(df: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in ``reference``. Duplicates are preserved and null keys dropped."""
    return df.join(reference.select(key), key, "left_semi").select(df.columns)
