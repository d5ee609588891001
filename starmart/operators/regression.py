"""Ordinary least squares from a single aggregation."""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

# A predictor is collinear if earlier ones leave less than this share of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10


def _matrix_element(row: int, column: int) -> Column:
    return col(f"c{row}_{column}")


def _covariance(a: Column, b: Column) -> Column:
    """Return the population covariance, or exactly 0 if either column is constant.

    Rounding errors from merging partial aggregates would otherwise give a constant a tiny variance.
    """
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return when(both_vary, covar_pop(a, b)).otherwise(0.0)


def _eliminate(matrix: DataFrame, pivot: int, size: int) -> DataFrame:
    """Apply one Gauss-Jordan elimination step. A near-zero pivot sets every element to null."""
    pivot_value = _matrix_element(pivot, pivot)
    divisor = when(
        pivot_value > col(f"variance{pivot}") * _COLLINEARITY_TOLERANCE, pivot_value
    )
    elements = {}
    for row, column in product(range(size), repeat=2):
        scaled = _matrix_element(pivot, column) / divisor
        reduced = _matrix_element(row, column) - _matrix_element(row, pivot) * scaled
        elements[f"c{row}_{column}"] = scaled if row == pivot else reduced
    return matrix.withColumns(elements)


def least_squares(
    df: DataFrame, response: Column, predictors: Mapping[str, Column]
) -> DataFrame:
    """Fit an OLS regression and return rows of ``term, coefficient, observations, r_squared``.

    The intercept comes first, then each predictor. Intended for a few non-null predictors. If the
    solution is not unique, the coefficients are null, whereas Spark ML picks one of the solutions.
    """
    variables = [*predictors.values(), response]
    size = len(variables)
    response_idx = len(predictors)
    matrix = df.agg(
        count("*").alias("observations"),
        *[avg(variable).alias(f"mean{i}") for i, variable in enumerate(variables)],
        *[
            _covariance(variables[min(i, j)], variables[max(i, j)]).alias(f"c{i}_{j}")
            for i, j in product(range(size), repeat=2)
        ],
    ).withColumns({f"variance{i}": _matrix_element(i, i) for i in range(size)})
    for pivot in range(response_idx):
        matrix = _eliminate(matrix, pivot, size)

    slopes = [_matrix_element(i, response_idx) for i in range(response_idx)]
    intercept = col(f"mean{response_idx}") - sum(
        b * col(f"mean{i}") for i, b in enumerate(slopes)
    )
    terms = [
        struct(lit(term).alias("term"), value.alias("coefficient"))
        for term, value in zip(["intercept", *predictors], [intercept, *slopes])
    ]
    r_squared = 1 - try_divide(
        _matrix_element(response_idx, response_idx), col(f"variance{response_idx}")
    )
    return matrix.select(
        inline(array(*terms)), "observations", r_squared.alias("r_squared")
    )
