"""Globally ordered row numbers and running totals without a single-partition shuffle.

Rows are range-partitioned and materialized, which keeps the partitions stable even if an executor
is lost. Each partition is then offset by the total of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from starmart.operators.combine import with_group_totals
from starmart.runtime import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def _range_partition_and_index(df: DataFrame, order_by: SortOrder) -> DataFrame:
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        ordered.withColumns({"_slice": spark_partition_id(), "_row": row_index})
    )


def _partition_offset(partitioned: DataFrame, weight: Column) -> Column:
    """Return the total weight of all preceding partitions, collecting one sum per partition."""
    if len(partitioned.inputFiles()) <= 1:
        return lit(0)
    totals = dict(partitioned.groupBy("_slice").agg(F.sum(weight)).collect())
    sizes = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    offsets = ", ".join(f"{offset}L" for offset in accumulate(sizes, initial=0))
    return expr(f"array({offsets})[_slice]")


def add_row_number(
    df: DataFrame, order_by: SortOrder, output_column: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as a leading bigint column."""
    partitioned = _range_partition_and_index(df, order_by)
    row_number = col("_row") + _partition_offset(partitioned, lit(1)) + start
    return partitioned.select(row_number.alias(output_column), *df.columns)


def add_running_total(
    df: DataFrame, order_by: SortOrder, count_column: str, output_column: str
) -> DataFrame:
    """Add the sum of integer ``count_column`` over preceding rows. ``order_by`` must have no ties."""
    partitioned = _range_partition_and_index(df, order_by)
    window = (
        Window.partitionBy("_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_total = F.sum(count_column).over(window) - col(count_column)
    total = local_total + _partition_offset(partitioned, col(count_column))
    return partitioned.select(*df.columns, total.alias(output_column))


def reset_per_group(
    df: DataFrame, keys: Sequence[str], column: str, start: int = 0
) -> DataFrame:
    """Restart a row number or running total in each group. It must be ordered by ``keys`` first."""
    with_base = with_group_totals(df, keys, F.min(column).alias("_base"))
    return with_base.withColumn(column, col(column) - col("_base") + start).drop(
        "_base"
    )


def add_surrogate_key(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Add a consecutive surrogate key, ordered by ``keys``.

    Ids start at 0, or right after the maximum id in ``existing`` when appending rows.
    """
    max_id = None if existing is None else existing.agg(F.max(id_column)).first()[0]
    return add_row_number(
        df, keys, id_column, start=0 if max_id is None else max_id + 1
    )
