"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects a group's values in one task. This module first uses a coarse
histogram to find the few buckets containing the target positions, then runs a distributed sort on
only their values.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, log1p, signum, when

from starmart.operators.combine import join_null_safe
from starmart.operators.numbering import reset_per_group, add_running_total
from starmart.runtime import broadcast_if_small, materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Buckets are 0.1% wide on a logarithmic scale. All doubles fit in 1.5 million buckets, which
# bounds the histogram size per group; real-world measures use only a few thousand.
_BUCKETS_PER_LOG_UNIT = 1024


def _bucket(value: Column) -> Column:
    return floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def _quantile_position(probability: float) -> Column:
    return (col("_size") - 1) * probability


def _contains_position(position: Column) -> Column:
    return (col("_before") <= position) & (position < col("_before") + col("_rows"))


def _find_quantile_buckets(
    values_df: DataFrame, keys: Sequence[str], positions: list[Column]
) -> DataFrame:
    window = Window.partitionBy(*keys)
    histogram = values_df.groupBy(*keys, "_bucket").agg(count("*").alias("_rows"))
    bucket_offsets = histogram.withColumns(
        {
            "_size": F.sum("_rows").over(window),
            "_before": F.sum("_rows").over(window.orderBy("_bucket")) - col("_rows"),
        }
    )
    conditions = [
        _contains_position(floor(position)) | _contains_position(ceil(position))
        for position in positions
    ]
    return broadcast_if_small(
        materialize(bucket_offsets.filter(reduce(or_, conditions)).drop("_rows"))
    )


def _interpolate(position: Column) -> Column:
    lower = F.max(when(_contains_position(floor(position)), col("_value")))
    upper = F.max(when(_contains_position(ceil(position)), col("_value")))
    return lower + (upper - lower) * (position - floor(position))


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per group, with one column for each named probability.

    The quantile ``p`` of ``n`` values is at zero-based position ``p * (n - 1)`` in sorted order,
    with linear interpolation. Nulls are ignored, and groups with only nulls are omitted.
    """
    value = col(column).cast("double")
    values_df = df.filter(value.isNotNull()).select(
        *keys, value.alias("_value"), _bucket(value).alias("_bucket")
    )
    positions = {
        name: _quantile_position(probability)
        for name, probability in probabilities.items()
    }
    bucket_keys = [*keys, "_bucket"]
    candidates = (
        join_null_safe(
            values_df,
            _find_quantile_buckets(values_df, keys, list(positions.values())),
            bucket_keys,
        )
        .groupBy(*bucket_keys, "_value", "_size", "_before")
        .agg(count("*").alias("_rows"))
    )
    running_counts = add_running_total(
        candidates, [*bucket_keys, "_value"], "_rows", "_in_bucket"
    )
    return (
        reset_per_group(running_counts, bucket_keys, "_in_bucket")
        .withColumn("_before", col("_before") + col("_in_bucket"))
        .groupBy(*keys, "_size")
        .agg(
            *[
                _interpolate(position).alias(name)
                for name, position in positions.items()
            ]
        )
        .drop("_size")
    )
