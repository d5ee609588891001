"""Unions and joins of multiple sources."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    nvl,
    pmod,
    sequence,
    xxhash64,
)

from starmart.runtime import broadcast_if_small, materialize

JOIN_TYPES = ("outer", "inner", "left", "right")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_keys(dfs: Iterable[DataFrame], key: str) -> DataFrame:
    """Return the distinct keys found in any of the DataFrames."""
    return union_all(df.select(key) for df in dfs).distinct()


def find_unmatched_keys(df: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Return each key missing from ``reference``, including null, with its ``row_count``."""
    key_counts = df.groupBy(key).agg(count("*").alias("row_count"))
    return key_counts.join(reference.select(key), key, "left_anti")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row.

    A window would shuffle a skewed group to one task. This aggregates and joins back instead, so
    adaptive query execution can either broadcast the aggregates or split the skewed partition.
    """
    return join_null_safe(df, df.groupBy(*keys).agg(*aggregates), keys)


def lookup_id(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Look up a dimension's surrogate key by natural key. Unmatched rows get null."""
    return df.join(dimension.select(*keys, id_column), list(keys), "left")


def bridge_join(
    facts: DataFrame, bridge: DataFrame, key: str, lines_per_slice: int = 200
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to spread their fan-out across tasks.

    Adaptive query execution detects skew from a join's input size, so it misses keys whose few
    rows produce a huge output. Here the fact rows of such a key are salted into buckets of about
    ``lines_per_slice`` rows, and only that key's bridge rows are replicated to each bucket. The
    salt is a hash of the whole row, so collapse exact duplicates first.
    """
    num_salts, one = col("_slices"), lit(1)
    salt_counts = facts.groupBy(key).agg(
        ceil(count("*") / lines_per_slice).alias("_slices")
    )
    hot_keys = broadcast_if_small(materialize(salt_counts.filter(num_salts > 1)))
    salted_facts = facts.join(hot_keys, key, "left").select(
        *facts.columns,
        pmod(xxhash64(*facts.columns), nvl(num_salts, one)).alias("_slice"),
    )
    replicated_bridge = bridge.join(hot_keys, key, "left").select(
        *bridge.columns,
        explode(sequence(lit(0), nvl(num_salts, one) - 1)).alias("_slice"),
    )
    return replicated_bridge.join(salted_facts, [key, "_slice"]).drop("_slice")


def merge_sources(dfs: Sequence[DataFrame], key: str, how: str = "outer") -> DataFrame:
    """Join DataFrames from left to right, coalescing the join key at each step."""
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    return reduce(lambda acc, df: acc.join(df, key, how), dfs)


def merge_on_anchor(
    anchor: DataFrame, lookups: Sequence[DataFrame], details: DataFrame, key: str
) -> DataFrame:
    """Join each source to ``anchor`` only, keeping unmatched rows as separate output rows.

    ``lookups`` and ``details`` have the same join semantics, but ``details`` may be large or
    skewed. It stays on the left side of a left join, where Spark can stream it in a broadcast join
    or split skewed partitions; chained full outer joins allow neither. The result is materialized
    so that ``details`` is evaluated only once.
    """
    enriched_anchor = materialize(merge_sources([anchor, *lookups], key, "left"))
    enriched_details = materialize(details.join(enriched_anchor, key, "left"))
    anchor_keys = anchor.select(key).distinct()
    unmatched = [
        enriched_anchor.join(enriched_details.select(key).distinct(), key, "left_anti"),
        *[lookup.join(anchor_keys, key, "left_anti") for lookup in lookups],
    ]
    return union_all([materialize(union_all(unmatched)), enriched_details])
