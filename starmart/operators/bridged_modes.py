"""Compute modes across a many-to-many bridge table without expanding the full join.

Fact rows have a key and value columns, the bridge maps keys to groups, and each joined pair counts
once. Duplicate fact rows are collapsed into weighted rows, which usually leaves a few per key.

A hot key has so many distinct rows that replicating them to all its groups would be quadratic.
However, most of its values cannot be the mode on that key's counts alone, because its top value
outranks them. The key therefore contributes only that top value as a candidate, and its counts
are looked up for the other candidates.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from starmart.operators.aggregate import group_modes, mode_from_counts
from starmart.operators.combine import bridge_join
from starmart.operators.duplicates import count_row_occurrences
from starmart.operators.ranking import descending_order, top_k_per_group
from starmart.runtime import broadcast_if_small, materialize, run_concurrently

_CANDIDATE_KEYS = ["_column", "_value"]


def _get_top_row_per_group(
    df: DataFrame, keys: Sequence[str], measure: str, tie_break: str
) -> DataFrame:
    return top_k_per_group(
        df, keys, 1, descending_order(measure, tie_break), "_place"
    ).drop("_place")


def _count_mode_candidates(
    value_counts: DataFrame,
    bridge: DataFrame,
    hot_keys: DataFrame,
    key: str,
    group: str,
) -> DataFrame:
    """Compute the total count of every value that could be its group's mode."""
    # Defer each value's count for at most one hot key: the one with the most distinct rows
    # among those containing the value.
    deferred_counts = materialize(
        _get_top_row_per_group(
            value_counts.join(hot_keys, key), _CANDIDATE_KEYS, "_variants", key
        )
        .dropna(subset="_value")
        .select(value_counts.columns)
    )
    top_values = _get_top_row_per_group(
        deferred_counts, [key, "_column"], "_lines", "_value"
    )
    candidates = value_counts.join(
        deferred_counts, [key, *_CANDIDATE_KEYS], "left_anti"
    ).unionByName(top_values.withColumn("_lines", lit(0)))
    pair_count = col("_lines") * col("_links")
    return (
        bridge_join(materialize(candidates), bridge, key)
        .groupBy(group, *_CANDIDATE_KEYS)
        .agg(F.sum(pair_count).alias("_votes"))
        .join(deferred_counts, _CANDIDATE_KEYS, "left")
        .join(
            materialize(bridge.join(hot_keys, key, "left_semi")), [group, key], "left"
        )
        .withColumn("_votes", col("_votes") + coalesce(pair_count, lit(0)))
    )


def bridged_modes(
    facts: DataFrame,
    bridge: DataFrame,
    key: str,
    group: str,
    columns: Sequence[str],
    crowded_above: int = 32,
) -> DataFrame:
    """Compute ``group_modes`` of string ``columns`` over the inner join of ``facts`` and ``bridge``.

    ``group`` must be a non-null column of ``bridge``. A key with more than ``crowded_above``
    distinct fact rows is treated as a hot key, which changes the query plan but never the result.
    """
    bridge = bridge.select(group, key)
    distinct_facts = count_row_occurrences(
        facts.dropna(subset=key).select(key, *columns), "_lines"
    )
    hot_keys = count_row_occurrences(distinct_facts.select(key), "_variants").filter(
        col("_variants") > crowded_above
    )
    no_hot_keys, join_side = run_concurrently(
        facts.sparkSession,
        hot_keys.isEmpty,
        partial(broadcast_if_small, distinct_facts),
    )
    if no_hot_keys:
        return group_modes(bridge.join(join_side, key), [group], columns, col("_lines"))

    value_counts = (
        distinct_facts.unpivot([key, "_lines"], list(columns), *_CANDIDATE_KEYS)
        .groupBy(key, *_CANDIDATE_KEYS)
        .agg(F.sum("_lines").alias("_lines"))
    )
    candidate_counts = _count_mode_candidates(
        value_counts,
        count_row_occurrences(bridge, "_links"),
        materialize(hot_keys),
        key,
        group,
    )
    values = {name: when(col("_column") == name, col("_value")) for name in columns}
    return candidate_counts.groupBy(group).agg(
        *[
            mode_from_counts(value, col("_votes")).alias(name)
            for name, value in values.items()
        ]
    )
