"""Shared helpers for similarity joins: exact deduplication, tiling and clustering.

Exact duplicates are compared once, through a single *representative*. A group that is too large for
one task is split into parts, and each pair of parts forms a *tile*. Row pairs never leave the task
that processes their tile. It emits one row per member, with a link count and the root of its local
connected component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from starmart.operators.components import connected_components
from starmart.runtime import broadcast_if_small, materialize

LINK_SUMMARY_SCHEMA = "id long, links long, root long"


def content_digest(*columns: Column | str) -> Column:
    """Return a 128-bit content hash for detecting exact duplicates."""
    halves = [xxhash64(lit(half), *columns).alias(half) for half in ("low", "high")]
    return struct(*halves)


def deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Drop rows with a null ``id`` and keep the row with the greatest ``digest`` per ``id``."""
    other_columns = [name for name in rows.columns if name not in ("id", "digest")]
    max_row = F.max(struct("digest", *other_columns)).alias("row")
    return (
        rows.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(max_row)
        .select("id", "row.*")
    )


def collapse_exact_duplicates(members_df: DataFrame) -> DataFrame:
    """Return one row per non-null ``digest``, with the minimum ``id`` and a ``copies`` count."""
    content_columns = [name for name in members_df.columns if name != "id"]
    valid_df = members_df.filter(col("digest").isNotNull())
    return valid_df.groupBy(*content_columns).agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )


def replicate_to_tiles(rows: DataFrame) -> DataFrame:
    """Hash each row to one of its group's ``parts`` and replicate it to every tile of that part.

    Any two rows of a group should be compared in exactly one tile: the one whose ``low`` and
    ``high`` match their ``part`` values.
    """
    return (
        rows.withColumn("part", pmod(xxhash64("id"), col("parts")))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .drop("parts", "other")
    )


class LinkAccumulator:
    """Accumulate link counts and union-find components for rows with ``id`` and ``copies``."""

    def __init__(self, rows: pa.RecordBatch | pa.Table):
        self._ids = rows["id"].to_numpy()
        self._copies = rows["copies"].to_numpy()
        self._links = np.zeros(len(self._ids), np.int64)
        self._roots = np.arange(len(self._ids))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link the row pairs at the given indices. Each pair must be added only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                self._roots, grandparents := self._roots[self._roots]
            ):
                self._roots = grandparents

    def summary(self) -> pa.RecordBatch:
        """Return one `LINK_SUMMARY_SCHEMA` record for each row with at least one link."""
        columns = {
            "id": self._ids,
            "links": self._links,
            "root": self._ids[self._roots],
        }
        return pa.record_batch(columns).filter(self._links > 0)


def assign_clusters(
    members_df: DataFrame, representatives_df: DataFrame, summaries_df: DataFrame
) -> DataFrame:
    """Return ``id``, ``n_links``, ``component_id`` (cluster's min id) and ``kept`` per member."""
    summaries_df = materialize(summaries_df)
    components_df = connected_components(
        summaries_df.filter("id != root").select("id", "root")
    )
    min_ids_df = materialize(
        components_df.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    labeled_nodes_df = components_df.join(broadcast_if_small(min_ids_df), "component")
    combined_df = (
        representatives_df.select("id", "digest.*", (col("copies") - 1).alias("links"))
        .unionByName(summaries_df.select("id", "links"), allowMissingColumns=True)
        .unionByName(labeled_nodes_df.select(col("node").alias("id"), "smallest"), True)
    )
    link_stats_df = combined_df.groupBy("id").agg(
        struct(F.max("low").alias("low"), F.max("high").alias("high")).alias("digest"),
        F.sum("links").alias("links"),
        coalesce(F.min("smallest"), "id").alias("smallest"),
    )
    component_id = coalesce("smallest", "id")
    return members_df.join(
        materialize(link_stats_df.filter("links > 0").drop("id")), "digest", "left"
    ).select(
        "id",
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )
