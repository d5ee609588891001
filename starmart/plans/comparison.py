"""Diff two loads of the star schema to review a refresh before it is used."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    equal_null,
    greatest,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField

from starmart.operators.clean import empty_to_null
from starmart.operators.combine import union_all
from starmart.plans.build import build_scratch_from_files, build_scratch_from_tables
from starmart.runtime import run_concurrently
from starmart.schemas import IDENTITY_COLUMN, STAR_TABLES, STRING
from starmart.storage.warehouse import Warehouse

TOLERANCE = 1e-6


def _read_with_natural_keys(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a table with its natural key as the first column.

    Surrogate keys are regenerated on every load, so they are dropped or replaced with names.
    """
    df = warehouse.table(table)
    if "primary_installer_id" in df.columns:
        is_primary_installer = col("primary_installer_id") == col("installer_id")
        joined_df = df.join(warehouse.table("installer"), is_primary_installer, "left")
        joined_df = joined_df.withColumn("primary_installer_id", col("installer_name"))
        df = joined_df.select(df.columns)
    return empty_to_null(df.drop(IDENTITY_COLUMN, "installer_id"))


def _max_value_pair(field: StructField) -> Column:
    """Aggregate a column's old and new maximum values into a struct, as numbers or strings."""
    is_text, values = field.dataType == STRING, []
    for kind, data_type in (("number", "double"), ("text", "string")):
        for side in ("old", "new"):
            max_value = F.max(when(col("_side") == side, col(field.name)))
            value = max_value if is_text == (kind == "text") else lit(None)
            values.append(value.cast(data_type).alias(f"{side}_{kind}"))
    return struct(lit(field.name).alias("column_name"), *values)


def diff_tables(
    old_df: DataFrame, new_df: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row per key and column that differs between two tables keyed on the first column.

    A key missing from one side is reported as ``added`` or ``removed`` for every column. Key
    matching is null-safe, and duplicate keys are compared on each column's maximum value. Numbers
    are equal if they differ by at most ``tolerance * max(1, abs(old), abs(new))``.
    """
    key_field, *value_fields = new_df.schema
    tables = {"old": old_df, "new": new_df}
    combined_df = union_all(
        df.withColumn("_side", lit(side)) for side, df in tables.items()
    )
    change_type = (
        when(bool_and(col("_side") == "new"), "added")
        .when(bool_and(col("_side") == "old"), "removed")
        .otherwise("changed")
    )
    old_num = col("old_number")
    new_num = col("new_number")
    is_close = F.abs(new_num - old_num) <= tolerance * greatest(
        lit(1), F.abs(old_num), F.abs(new_num)
    )
    is_equal = coalesce(is_close, old_num.eqNullSafe(new_num)) & equal_null(
        "old_text", "new_text"
    )
    return (
        combined_df.groupBy(col(key_field.name).alias("row_key"))
        .agg(
            change_type.alias("change"),
            array(*map(_max_value_pair, value_fields)).alias("values"),
        )
        .select("row_key", "change", inline("values"))
        .filter((col("change") != "changed") | ~is_equal)
        .select(
            "row_key", "column_name", "change", old_num, new_num, "old_text", "new_text"
        )
    )


def diff_warehouses(old: Warehouse, new: Warehouse) -> DataFrame:
    """Run ``diff_tables`` on all four tables. Neither warehouse is modified."""
    return union_all(
        diff_tables(
            _read_with_natural_keys(old, table), _read_with_natural_keys(new, table)
        ).select(lit(table).alias("table_name"), "*")
        for table in STAR_TABLES
    )


def compare_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one warehouse from files and one from tables, and return every value that differs."""
    old, new = run_concurrently(
        spark,
        lambda: build_scratch_from_files(spark, data_dir),
        lambda: build_scratch_from_tables(spark, data_dir),
    )
    return diff_warehouses(old, new)
