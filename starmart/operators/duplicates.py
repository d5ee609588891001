"""Count, flag and resolve duplicate rows and keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    xxhash64,
)

from starmart.operators.combine import join_null_safe
from starmart.runtime import materialize, smaller_tasks

# Duplicate keys are hashed into this many buckets, which bounds the lookup for any table size.
# At most half of the buckets are ever broadcast, which fits within ``MAX_BROADCAST_BYTES``.
_KEY_BUCKETS = 1 << 21


def count_row_occurrences(
    df: DataFrame, name: str = "copies", key: str | None = None
) -> DataFrame:
    """Return each distinct row with its occurrence count.

    ``key`` optionally names a mostly unique column, which is counted first. Full rows are then
    shuffled only if their key shares a hash bucket with a duplicate key, or if most buckets contain
    one. The result is the same. This takes three scans, so use it only for wide, materialized tables.
    """
    if key is None:
        return df.groupBy(*df.columns).agg(count("*").alias(name))

    bucket = pmod(xxhash64(key), lit(_KEY_BUCKETS))
    duplicate_keys = count_row_occurrences(df.select(key), "_rows").filter(
        col("_rows") > 1
    )
    # Size tasks so that each counts about as many keys as it would otherwise count full rows.
    with smaller_tasks(df.sparkSession, len(df.columns)):
        duplicate_buckets = materialize(
            duplicate_keys.select(bucket.alias("_bucket")).distinct()
        )
    if duplicate_buckets.count() > _KEY_BUCKETS // 2:
        return count_row_occurrences(df, name)

    bucket_matches = bucket == col("_bucket")
    candidates = df.join(broadcast(duplicate_buckets), bucket_matches, "left_semi")
    unique_rows = df.join(broadcast(duplicate_buckets), bucket_matches, "left_anti")
    # Grouping normalizes -0.0 to 0.0. Adding zero does the same for the rows that are not grouped.
    normalized_floats = {
        c: col(c) + lit(0).cast(t) for c, t in df.dtypes if t in ("float", "double")
    }
    unique_counts = unique_rows.withColumns(
        {**normalized_floats, name: lit(1).cast("bigint")}
    )
    return count_row_occurrences(candidates, name).unionByName(unique_counts)


def flag_duplicate_keys(df: DataFrame, key: str, keep_condition: Column) -> DataFrame:
    """Flag all rows with a duplicate key, including the first, and whether they should be kept.

    Adds ``key_rows``, ``is_repeated``, ``is_kept`` and ``kept_rows``. A row is kept if its key is
    unique or it satisfies ``keep_condition``. Null keys count as duplicates of each other. Only
    the counts of duplicate keys are joined back, so no task has to hold all rows of a key.
    """
    duplicate_counts = (
        df.groupBy(key)
        .agg(count("*").alias("key_rows"), count_if(keep_condition).alias("kept_rows"))
        .filter(col("key_rows") > 1)
    )
    is_duplicate = col("key_rows").isNotNull()
    return join_null_safe(df, duplicate_counts, [key], "left").select(
        *df.columns,
        coalesce("key_rows", lit(1)).alias("key_rows"),
        is_duplicate.alias("is_repeated"),
        (~is_duplicate | keep_condition.eqNullSafe(True)).alias("is_kept"),
        coalesce("kept_rows", lit(1)).alias("kept_rows"),
    )


def resolve_duplicates(df: DataFrame, key: str, keep_condition: Column) -> DataFrame:
    """Keep rows that have a unique key or satisfy ``keep_condition``.

    This does not pick one row per key: a duplicate key is dropped if none of its rows pass, and
    remains duplicated if several do.
    """
    return (
        flag_duplicate_keys(df, key, keep_condition)
        .filter("is_kept")
        .select(df.columns)
    )
