"""Aggregations that Spark lacks, written to use partial aggregation before every shuffle."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    grouping,
    lit,
    struct,
    when,
)

from starmart.operators.ranking import top_k_per_group
from starmart.runtime import materialize


def mode_from_counts(value: Column, count: Column) -> Column:
    """Aggregate value counts to the most frequent non-null value, taking the smallest on ties."""
    sort_key = struct((-count).alias("deficit"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for a group with no non-null values."""
    return coalesce(F.sum(value), lit(0))


def group_modes(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    weight: Column | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group with the non-null mode of each column, computed independently.

    Ties resolve to the smallest value, and an all-null group gets null. ``weight`` is an optional
    row weight. ``totals`` maps output names to extra expressions to sum per group in the same scan.

    Rows are first counted by group and value, which spreads a skewed group across all tasks.
    Spark's ``mode`` instead holds all of a group's values in a single task's memory.
    """
    totals = totals or {}
    value_counts = df.groupingSets(
        [[*keys, column] for column in columns], *keys, *columns
    ).agg(
        F.sum(lit(1) if weight is None else weight).alias("_votes"),
        (grouping(columns[0]) == 0).alias("_first_set"),
        *[F.sum(value).alias(name) for name, value in totals.items()],
    )
    return value_counts.groupBy(*keys).agg(
        *[
            mode_from_counts(col(column), col("_votes")).alias(column)
            for column in columns
        ],
        *[F.sum(when(col("_first_set"), col(name))).alias(name) for name in totals],
    )


def group_mode(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    output_column: str,
    weight: Column | None = None,
) -> DataFrame:
    """Compute ``group_modes`` for a single column and return it as ``output_column``."""
    return group_modes(df, keys, [column], weight).withColumnRenamed(
        column, output_column
    )


def count_combinations(df: DataFrame, *column_sets: Sequence[str]) -> list[DataFrame]:
    """Return each column set's distinct values and their ``count``, materialized in one scan."""
    columns = list(dict.fromkeys(chain(*column_sets)))
    counts = materialize(
        df.groupingSets(column_sets, *columns).agg(
            F.count("*").alias("count"),
            array(*map(grouping, columns)).alias("_left_out"),
        )
    )

    def select_counts(column_set: Sequence[str]) -> DataFrame:
        grouping_flags = lit([int(name not in column_set) for name in columns])
        return counts.filter(col("_left_out") == grouping_flags).select(
            *column_set, "count"
        )

    return [select_counts(column_set) for column_set in column_sets]


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` values for each key.

    Each task shuffles only one row per key, so a hot key does not overload a reducer.
    Rows with the same key that tie on ``order_by`` must be exact duplicates.
    """
    return top_k_per_group(
        df, keys, 1, [desc(name) for name in order_by], "_place"
    ).drop("_place")
