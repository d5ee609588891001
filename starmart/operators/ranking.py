"""Top-k selection. Include a tiebreaker in ``order_by`` for deterministic results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last


def descending_order(measure: str, *tiebreakers: str) -> list[Column]:
    """Build a sort order of ``measure`` descending, then ``tiebreakers`` ascending, nulls last."""
    return [desc_nulls_last(measure), *map(asc_nulls_last, tiebreakers)]


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based rank as the first column.

    Each task keeps its local top ``k`` rows; the window only ranks the final ``k``.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank_col), "*")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    k: int,
    order_by: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark plans this with a group limit before the shuffle, so each task shuffles at most ``k``
    rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def restrict_to_top_k(
    df: DataFrame, ranking: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose composite key is in ``ranking``. Keys containing a null never match."""
    return df.join(ranking.select(*keys), list(keys), "left_semi").select(df.columns)


def align_to_ranking(
    ranking: DataFrame,
    results: Sequence[DataFrame],
    keys: Sequence[str],
    rank_col: str = "rank",
) -> DataFrame:
    """Left-join each result to ``ranking`` and sort by rank. Keys without a result are kept."""
    joined_df = ranking
    for result in results:
        joined_df = joined_df.join(result, list(keys), "left")
    result_columns = [name for name in joined_df.columns if name not in ranking.columns]
    return joined_df.select(*ranking.columns, *result_columns).orderBy(rank_col)
