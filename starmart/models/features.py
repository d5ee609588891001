"""Split, feature and scoring helpers for linear models that avoid test data leakage."""

from collections.abc import Iterable, Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, when

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def assign_split(label: Column, is_test: Column) -> Column:
    """Assign each row to a split. Derive ``is_test`` from the row key to keep it deterministic."""
    return when(label.isNull(), UNLABELLED).when(is_test, TEST).otherwise(TRAIN)


def in_split(name: str) -> Column:
    """Check whether the ``split`` column has the given value."""
    return col("split") == name


def compute_train_means(
    df: DataFrame, columns: Iterable[str]
) -> dict[str, float | None]:
    """Return each column's training mean, or None if it has no non-null training values."""
    means = df.filter(in_split(TRAIN)).agg(*[avg(name).alias(name) for name in columns])
    return means.first().asDict()


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble non-null numeric columns into the ``features`` vector that Spark ML expects."""
    return array_to_vector(array([value.cast("double") for value in features])).alias(
        "features"
    )


def fit_linear_score(
    estimator: Estimator, df: DataFrame, label_column: str, features: Sequence[Column]
) -> Column:
    """Fit a linear model on the training rows and return its score as a column expression.

    The expression runs in Spark's generated code, whereas the model's ``transform`` would call a
    UDF on a boxed vector for every row.
    """
    train = df.filter(in_split(TRAIN)).select(
        col(label_column).alias("label"), feature_vector(features)
    )
    model = estimator.fit(train)
    terms = (
        value * float(weight) for value, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
