"""Connected components by iterative graph contraction.

Each task contracts its edges into stars, with one root per local component. Nodes shared between
tasks connect their roots, forming a smaller graph that is contracted in turn until it fits in one
task. Edges are range-partitioned on both endpoints, which keeps most stars intact but splits
high-degree nodes, so neither such a node nor a giant component ends up in a single task.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode

from starmart.runtime import materialize

# With fewer edges per task, contraction might not merge enough of them to shrink the graph.
_MIN_EDGES_IN_MEMORY = 64


def _find_local_roots(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    """Return ``node, root`` rows, contracting up to about ``2 * edges_in_memory`` edges at once."""

    def contract_batches(batches: list[pd.DataFrame]) -> pd.DataFrame:
        codes, nodes = pd.factorize(pd.concat(batches).to_numpy().ravel(), sort=True)
        # Choose roots by hash; otherwise a chain of sorted ids shrinks by only one node per pass.
        hash_order = np.argsort(
            pd.util.hash_array(nodes, categorize=False), kind="stable"
        )
        nodes = nodes[hash_order]
        endpoints = np.argsort(hash_order)[codes].reshape(-1, 2)
        root = np.arange(len(nodes))
        while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
            np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
        return pd.DataFrame({"node": nodes, "root": nodes[root]})

    def contract_partition(batches):
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += len(batch)
            if num_edges > 2 * edges_in_memory:
                yield contract_batches(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield contract_batches(buffer)

    node_type = edges.schema[0].dataType.simpleString()
    return edges.mapInPandas(contract_partition, f"node {node_type}, root {node_type}")


def connected_components(
    edges: DataFrame, edges_in_memory: int = 1_000_000
) -> DataFrame:
    """Return a ``node, component`` row for each node in a two-column edge list.

    Node ids must be non-null strings or integers. Each component is labelled with the id of an
    arbitrary one of its nodes.
    """
    edges_in_memory = max(edges_in_memory, _MIN_EDGES_IN_MEMORY)
    edges, levels = materialize(edges.distinct()), []
    while (num_edges := edges.count()) > edges_in_memory:
        partitioned = edges.repartitionByRange(
            math.ceil(num_edges / edges_in_memory), *edges.columns
        )
        level = materialize(
            _find_local_roots(partitioned, edges_in_memory)
            .groupBy("node")
            .agg(F.min("root").alias("component"), collect_set("root").alias("roots"))
        )
        levels.append(level.select("node", "component"))
        root_edges = level.select("component", explode("roots").alias("root"))
        edges = materialize(
            root_edges.where(col("component") != col("root")).distinct()
        )

    labels = materialize(
        _find_local_roots(edges.coalesce(1), edges_in_memory).toDF("node", "component")
    )
    for level in reversed(levels):
        merged = level.join(labels.toDF("component", "merged"), "component", "left")
        label = coalesce("merged", "component").alias("component")
        labels = materialize(merged.select("node", label))
    return labels


def with_component(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. An isolated node is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node_column)
    return df.join(labels, node_column, "left").withColumn(
        "component", coalesce("component", node_column)
    )
