"""Salt duplicate keys so that hashing distributes their rows evenly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from starmart.operators.numbering import add_row_number
from starmart.runtime import broadcast_if_small, materialize


def content_hash(row: Column) -> Column:
    """Hash a struct of arbitrary columns via JSON, since Spark cannot hash map types."""
    return xxhash64(to_json(row))


def salt_duplicate_hashes(df: DataFrame, tolerated: int = 8) -> DataFrame:
    """Salt the ``draw`` hash per row wherever more than ``tolerated`` rows share a value.

    Only those rows are materialized and ranked by content. Exact duplicates are interchangeable,
    so the result is deterministic regardless of partitioning or task retries.
    """
    counts = df.groupBy("draw").count()
    hot_keys = materialize(counts.filter(col("count") > tolerated).select("draw"))
    if hot_keys.isEmpty():
        return df
    hot_keys = broadcast_if_small(hot_keys)
    duplicates = df.join(hot_keys, "draw", "left_semi")
    materialized = materialize(
        duplicates.withColumn("serial", monotonically_increasing_id())
    )
    ranked = add_row_number(
        materialized, [content_hash(struct(df.columns)), "serial"], "rank"
    )
    salted = ranked.withColumn("draw", xxhash64("draw", "rank")).select(df.columns)
    return salted.unionByName(df.join(hot_keys, "draw", "left_anti"))
