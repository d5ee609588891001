"""Exact top-k search, pruned with segment statistics at several resolutions.

Over a segment of ``w`` components, the squared distance of two vectors is at least ``w`` times the
squared difference of their means plus that of their standard deviations: Hwang, Han and Ahn, "A
Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding" (2012). Shorter segments give tighter
bounds. Since both norms are known, a lower bound on the distance gives an upper bound on the inner
product.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from starmart.llm.vectors import as_matrix, is_finite, paired_dot_products
from starmart.runtime import broadcast_if_small, materialize

_QUERIES_PER_BATCH = 128
_FIRST_CANDIDATES, _CANDIDATES_AT_ONCE = 32, 512
# Relax bounds by this fraction of the squared norms so rounding error never prunes a match.
_ROUNDING_TOLERANCE = 1e-9

# Computes a score from the inner product of two vectors and the sum of their squared norms.
Metric = Callable[[np.ndarray, np.ndarray], np.ndarray]


def inner_product(products: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Score a pair by its inner product."""
    return products


def nearness(products: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Score a pair by its negated squared Euclidean distance."""
    return 2 * products - lengths


def compute_segment_statistics(vectors: np.ndarray, width: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so row distances are lower bounds."""
    starts = np.arange(0, vectors.shape[1], width)
    widths = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1) / widths
    sum_sq_deviations = np.add.reduceat(
        (vectors - np.repeat(means, widths, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(widths), np.sqrt(sum_sq_deviations)])


class _VectorBlock(NamedTuple):
    """Vectors sorted by id, with their squared norms and coarse-to-fine segment statistics."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    levels: list[np.ndarray]


def _iter_blocks(
    table: pa.Table, widths: Sequence[int], initial_size: int, max_size: int
) -> Iterator[_VectorBlock]:
    """Yield blocks in id order, doubling in size from ``initial_size`` up to ``max_size``."""
    table = table.sort_by("id")
    start = 0
    size = initial_size
    while start < table.num_rows:
        block = table.slice(start, size)
        vectors = as_matrix(block["vector"])
        levels = [compute_segment_statistics(vectors, width) for width in widths]
        yield _VectorBlock(
            block["id"].to_numpy(), vectors, (vectors**2).sum(axis=1), levels
        )
        start = start + size
        size = min(2 * size, max_size)


def _prune_candidates(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    thresholds: np.ndarray,
    metric: Metric,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpruned index pairs. Candidates pruned for all queries skip the finer levels."""
    pair_mask = queries.ids[:, None] != candidates.ids
    sq_norm_sums = queries.squares[:, None] + candidates.squares
    columns = np.arange(len(candidates.ids))
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        lower_bounds = (
            sq_norm_sums * (1 - _ROUNDING_TOLERANCE)
            - 2 * query_stats @ candidate_stats[columns].T
        )
        pair_mask &= (
            metric((sq_norm_sums - lower_bounds) / 2, sq_norm_sums)
            > thresholds[:, None]
        )
        if not (is_active := pair_mask.any(axis=0)).all():
            pair_mask = pair_mask[:, is_active]
            sq_norm_sums = sq_norm_sums[:, is_active]
            columns = columns[is_active]
    rows, column_indices = np.nonzero(pair_mask)
    return rows, columns[column_indices]


def _search_blocks(
    queries: _VectorBlock, blocks: list[_VectorBlock], k: int, metric: Metric
) -> pa.Table:
    """Return each query's top ``k``. Candidates are sorted by id, so ties keep the smaller id."""
    num_queries = len(queries.ids)
    best_scores = np.full((num_queries, k), -np.inf)
    best_ids = np.zeros((num_queries, k), np.int64)
    for candidates in blocks:
        rows, columns = _prune_candidates(
            queries, candidates, best_scores[:, -1], metric
        )
        sq_norm_sums = queries.squares[rows] + candidates.squares[columns]
        products = paired_dot_products(
            queries.vectors, candidates.vectors, rows, columns
        )
        scores = metric(products, sq_norm_sums)
        is_better = scores > best_scores[rows, -1]
        rows = np.append(np.repeat(np.arange(num_queries), k), rows[is_better])
        scores = np.append(best_scores, scores[is_better])
        ids = np.append(best_ids, candidates.ids[columns[is_better]])
        order = np.lexsort([ids, -scores, rows])
        top_k = order[
            np.searchsorted(rows[order], np.arange(num_queries))[:, None] + np.arange(k)
        ]
        best_scores, best_ids = scores[top_k], ids[top_k]
    matches = [np.repeat(queries.ids, k), best_ids.ravel(), best_scores.ravel()]
    return pa.table(matches, ["query_id", "id", "score"]).filter(
        best_scores.ravel() > -np.inf
    )


def _build_tiles(
    queries: DataFrame, candidates: DataFrame, values_per_block: int
) -> DataFrame:
    """Hash both sides into blocks and replicate each block for every block of the other side."""

    def count_blocks(df: DataFrame, alias: str) -> DataFrame:
        num_blocks = least(ceil(F.sum("size") / values_per_block), count("*"))
        return df.groupBy("size").agg(num_blocks.alias(alias))

    grid = count_blocks(queries, "rows").join(
        count_blocks(candidates, "columns"), "size"
    )
    grid = broadcast_if_small(materialize(grid))

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        return df.join(grid, "size").select(
            *df.columns,
            lit(df is queries).alias("is_query"),
            pmod(xxhash64("id"), col(f"{hash_axis}s")).alias(hash_axis),
            explode(sequence(lit(0), col(f"{replica_axis}s") - 1)).alias(replica_axis),
        )

    return assign_tiles(queries, "row", "column").unionByName(
        assign_tiles(candidates, "column", "row")
    )


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    metric: Metric = inner_product,
    segment_widths: Sequence[int] = (16, 4, 2),
    values_per_block: int = 1 << 19,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Find the ``k`` highest-scoring candidates for each query, or all if there are fewer.

    Returns ``query_id``, ``rank`` (1-based), the candidate's integer ``key`` and its ``score``.
    Ties go to the smaller key, and a query never matches its own key. Scores are doubles, and are
    exact for integer components as long as intermediate sums stay below 2 ** 53.

    A row is dropped if its key is null, or if its vector is null, empty or contains a null or
    non-finite component. Vectors of different dimensions are not compared. Rows are deduplicated
    by key, keeping the lexicographically greatest vector. Extra columns are ignored, and the
    result is empty if either input is empty.

    Neither side is broadcast. A task holds one block of each, of about ``values_per_block``
    components, and emits at most ``k`` rows per query.
    """

    def prepare_vectors(df: DataFrame) -> DataFrame:
        projected = df.select(col(key).cast("long"), col(vector).cast("array<double>"))
        return (
            projected.toDF("id", "vector")
            .filter(col("id").isNotNull() & is_finite(col("vector")))
            .groupBy("id")
            .agg(F.max("vector").alias("vector"))
            .withColumn("size", F.size("vector"))
            .transform(materialize)
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        query_rows = tile.filter(tile["is_query"])
        candidate_rows = tile.filter(pc.invert(tile["is_query"]))
        blocks = list(
            _iter_blocks(
                candidate_rows, segment_widths, _FIRST_CANDIDATES, _CANDIDATES_AT_ONCE
            )
        )
        matches = [
            _search_blocks(query_block, blocks, k, metric)
            for query_block in _iter_blocks(
                query_rows, segment_widths, _QUERIES_PER_BATCH, _QUERIES_PER_BATCH
            )
        ]
        fields = {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
        return pa.concat_tables([pa.schema(fields).empty_table(), *matches])

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return (
        _build_tiles(
            prepare_vectors(queries), prepare_vectors(candidates), values_per_block
        )
        .groupBy("size", "row", "column")
        .applyInArrow(search_tile, "query_id long, id long, score double")
        .select("query_id", row_number().over(rank_window).alias("rank"), "id", "score")
        .filter(col("rank") <= k)
        .withColumnRenamed("id", key)
    )
