"""Skyline (Pareto frontier) over three measures, without comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    getbit,
    length,
    lit,
    sequence,
    when,
)


def skyline(
    df: DataFrame, keys: Sequence[str], measures: tuple[str, str, str]
) -> DataFrame:
    """Keep the distinct rows that are unbeaten in their group. Measures must not be null.

    A row is beaten by one that is at least as high on all three measures and higher on one. Such
    a rival comes earlier in descending order, and is in the first half of exactly one block of
    2, 4, 8 ... places whose second half holds the row. Within each block a running maximum then
    settles the other two measures, so a group of ``n`` rows costs ``n log n`` rather than ``n²``.
    Each group is sorted in one task, which suits groups of a bounded size, such as places.
    """
    _, second, third = measures
    group_window = Window.partitionBy(*keys)
    ranked_df = df.withColumn(
        "_place", dense_rank().over(group_window.orderBy(*map(desc, measures))) - 1
    )
    exploded_df = ranked_df.withColumn(
        "_bits", length(F.bin(F.max("_place").over(group_window)))
    ).withColumn("_level", explode(sequence(lit(0), col("_bits") - 1)))
    in_second_half = getbit("_place", "_level") == 1
    block_window = Window.partitionBy(
        *keys, "_level", expr("shiftright(_place, _level + 1)")
    )
    first_half_max = F.max(when(~in_second_half, col(third))).over(
        block_window.orderBy(desc(second))
    )
    return (
        exploded_df.withColumn(
            "_beaten", in_second_half & (first_half_max >= col(third))
        )
        .groupBy(*df.columns)
        .agg(count_if("_beaten").alias("_defeats"))
        .filter(col("_defeats") == 0)
        .drop("_defeats")
    )
