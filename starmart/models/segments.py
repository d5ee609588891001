"""Demographic segmentation of zips."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, stddev_pop, struct, try_divide

from starmart.models.features import feature_vector
from starmart.operators.duplicates import count_row_occurrences
from starmart.operators.numbering import add_row_number
from starmart.plans.stages import Stages
from starmart.runtime import materialize, run_concurrently

NUM_SEGMENTS = 6
# With fewer households, a zip's medians are too noisy for clustering.
MIN_HOUSEHOLDS = 100

# k-means can converge to a poor local optimum, so try several seeds and keep the best model.
_SEEDS = range(3)
# A run has converged once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01


def cluster_rows(df: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Add a ``segment`` from 0 to ``k - 1`` by k-means on standardised, non-null features."""
    spark = df.sparkSession
    points = materialize(count_row_occurrences(df.select(*features), "_weight"))
    stat_exprs = [struct(avg(name), stddev_pop(name)) for name in features]
    num_points, feature_stats = run_concurrently(
        spark, points.count, df.agg(*stat_exprs).first
    )
    if num_points <= k:
        segments = add_row_number(points, features, "segment")
    else:
        standardised = [
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(features, feature_stats)
        ]
        vectors = points.select("*", feature_vector(standardised))
        make_kmeans = partial(
            KMeans,
            k=k,
            weightCol="_weight",
            predictionCol="segment",
            maxIter=200,
            tol=_TOLERANCE,
        )
        models = run_concurrently(
            spark, *[partial(make_kmeans(seed=seed).fit, vectors) for seed in _SEEDS]
        )
        segments = min(models, key=lambda model: model.summary.trainingCost).transform(
            vectors
        )
    labels = segments.select(*features, col("segment").cast("int"))
    return df.join(labels, list(features)).select(*df.columns, "segment")


def segment_zips(census: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster zips with enough households by income, age and home ownership rate."""
    households = col("occupied_housing_units")
    profiles = census.filter(households >= MIN_HOUSEHOLDS).select(
        "zip_code",
        "median_income",
        "median_age",
        try_divide("owner_occupied_housing_units", households).alias("owner_share"),
    )
    return cluster_rows(
        profiles.dropna(), ["median_income", "median_age", "owner_share"], num_segments
    )


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zips into six demographic segments for sales targeting."""
    return segment_zips(Stages.open(spark, data_dir).census)
