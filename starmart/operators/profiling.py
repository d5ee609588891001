"""Data profiling: table and column statistics, value frequencies and numeric distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc_nulls_first,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from starmart.functions.missing import is_missing_marker
from starmart.operators.aggregate import sum_or_zero
from starmart.operators.numbering import add_row_number, reset_per_group
from starmart.operators.quantiles import QUARTILES, exact_quantiles
from starmart.operators.ranking import descending_order, top_k


def aggregate_rows(
    df: DataFrame, row_specs: Sequence[Mapping[str, Column]], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute one row of aggregates per group and row spec, in a single scan.

    Each spec maps the same output column names to aggregate expressions.
    """
    structs = [
        struct(*[expr.alias(name) for name, expr in spec.items()]) for spec in row_specs
    ]
    return (
        df.groupBy(*keys)
        .agg(array(*structs).alias("_rows"))
        .select(*keys, inline("_rows"))
    )


def profile_table(
    df: DataFrame, key: str | None = None, dedup_col: str | None = None
) -> DataFrame:
    """Return one row with the table's row, column, distinct key and duplicate row counts.

    The duplicate count excludes each row's first occurrence. ``dedup_col`` names a column whose
    equal values identify exact duplicates. If given, it is shuffled instead of whole rows.
    """
    keyed_df = df.withColumn("_key", col(key) if key else lit(None).cast("string"))
    distinct_df = keyed_df.groupBy(
        "_key", *([dedup_col] if dedup_col else df.columns)
    ).agg(count("*").alias("_copies"))
    key_counts = distinct_df.groupBy("_key").agg(
        F.sum("_copies").alias("_rows"), count("*").alias("_distinct")
    )
    has_key = lit(key is not None)
    return key_counts.agg(
        sum_or_zero("_rows").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        when(has_key, count("_key")).alias("distinct_keys"),
        when(has_key, count("*")).alias("distinct_keys_with_null"),
        sum_or_zero(col("_rows") - col("_distinct")).alias("duplicate_rows"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type and non-null, null and missing-marker counts."""
    return aggregate_rows(
        df,
        [
            {
                "column_name": lit(field.name),
                "data_type": lit(field.dataType.simpleString()),
                "non_null_count": count(field.name),
                "null_count": count("*") - count(field.name),
                "marker_count": count_if(is_missing_marker(field)),
            }
            for field in df.schema
        ],
    )


def count_flagged(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return one row per named condition with its matching and total row counts."""
    return aggregate_rows(
        df,
        [
            {
                "condition": lit(name),
                "matching_rows": count_if(cond),
                "total_rows": count("*"),
            }
            for name, cond in conditions.items()
        ],
    )


def _unpivot_non_null(
    df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    typed_df = df.select([col(name).cast(data_type) for name in columns])
    return typed_df.unpivot([], list(columns), "column_name", "value").dropna(
        subset="value"
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full frequency table of each column, ranked from 1. Nulls are excluded."""
    unpivoted_df = _unpivot_non_null(df, columns, "string")
    counts = unpivoted_df.groupBy("column_name", "value").agg(
        count("*").alias("row_count")
    )
    numbered_df = add_row_number(
        counts, ["column_name", *descending_order("row_count", "value")], "rank"
    )
    ranked_df = reset_per_group(numbered_df, ["column_name"], "rank", start=1)
    return ranked_df.select(*counts.columns, "rank")


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles.

    ``df`` is scanned three times, so materialize it first if it is expensive to compute.
    """
    values = {name: col(name).cast("double") for name in columns}
    stats = aggregate_rows(
        df,
        [
            {
                "column_name": lit(name),
                "value_count": count(value),
                "mean": avg(value),
                "stddev": stddev_samp(value),
                "minimum": F.min(value),
                "maximum": F.max(value),
            }
            for name, value in values.items()
        ],
    )
    quartiles = exact_quantiles(
        _unpivot_non_null(df, columns, "double"), ["column_name"], "value", QUARTILES
    )
    return stats.join(quartiles, "column_name", "left").select(
        "column_name", "value_count", "mean", "stddev", "minimum", *QUARTILES, "maximum"
    )


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows in ascending order, with ``side`` and ``position``."""
    ascending = [asc_nulls_last(name) for name in order_by]
    last_rows = df.orderBy([desc_nulls_first(name) for name in order_by]).limit(n)
    head = top_k(df, n, ascending, "position").select(lit("head").alias("side"), "*")
    tail = top_k(last_rows, n, ascending, "position").select(
        lit("tail").alias("side"), "*"
    )
    return head.unionByName(tail)
