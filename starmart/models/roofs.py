"""Estimate solar-ready roofs from census data for zips with little or no roof data."""

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    median,
    right,
    when,
)

from starmart.models.features import (
    TEST,
    TRAIN,
    fit_linear_score,
    in_split,
    assign_split,
    compute_train_means,
)
from starmart.plans.places import join_city_and_state
from starmart.plans.stages import Stages
from starmart.runtime import materialize

log = logging.getLogger(__name__)

# Minimum survey coverage for a zip's qualified roof count to be used as a label.
MIN_COVERAGE_PERCENT = 80

# Census counts that scale with zip size, ordered from best to worst proxy for that size.
_COUNT_COLUMNS = (
    "occupied_housing_units",
    "housing_units",
    "total_pop",
    "owner_occupied_housing_units",
    "dwellings_1_units_detached",
    "dwellings_1_units_attached",
    "dwellings_2_units",
    "dwellings_3_to_4_units",
)


def _labels(raw_rooftops: DataFrame) -> DataFrame:
    is_valid_label = (count("*") == 1) & (
        F.max("percent_covered") >= MIN_COVERAGE_PERCENT
    )
    return raw_rooftops.groupBy(col("region_name").alias("zip_code")).agg(
        when(is_valid_label, F.max("count_qualified")).alias("surveyed_roofs")
    )


def _build_predictors(means: dict[str, float | None]) -> list[Column]:
    """Build the census count features and an interaction of detached homes with latitude.

    The interaction reflects that more roofs qualify in the south. A missing count is imputed with
    its training mean, scaled by the zip's relative size as estimated from its other counts.
    """
    scale = coalesce(
        *[col(name) / means[name] for name in _COUNT_COLUMNS if means[name]], lit(1.0)
    )
    counts = {
        name: coalesce(name, scale * (means[name] or 0.0)) for name in _COUNT_COLUMNS
    }
    latitude_offset = coalesce(col("latitude") - (means["latitude"] or 0.0), lit(0.0))
    return [*counts.values(), counts["dwellings_1_units_detached"] * latitude_offset]


def estimate_roofs(
    raw_census: DataFrame, raw_rooftops: DataFrame, zipcodes: DataFrame
) -> DataFrame:
    """Estimate solar-ready roofs per valid census zip by linear regression on well-covered zips.

    Labelled zips ending in 0 or 5 are held out for testing.
    """
    is_test = right("zip_code", lit(1)).isin("0", "5")
    zips = materialize(
        join_city_and_state(
            raw_census.withColumnRenamed("geo_id", "zip_code"), zipcodes, ["latitude"]
        )
        .join(_labels(raw_rooftops), "zip_code", "left")
        .withColumn("split", assign_split(col("surveyed_roofs"), is_test))
    )
    means = compute_train_means(zips, ["surveyed_roofs", "latitude", *_COUNT_COLUMNS])
    prediction = lit(0.0)
    if means["surveyed_roofs"] is not None:
        estimator = LinearRegression(solver="normal", regParam=1e-3)
        score = fit_linear_score(
            estimator, zips, "surveyed_roofs", _build_predictors(means)
        )
        prediction = greatest(score, prediction)
    return zips.select(
        "zip_code", "split", "surveyed_roofs", prediction.alias("estimated_roofs")
    )


def evaluate_roof_estimates(estimates: DataFrame) -> dict[str, float | None]:
    """Compute the test mean absolute error of the model and of a training-median baseline."""
    actual = col("surveyed_roofs")
    train_median = estimates.filter(in_split(TRAIN)).agg(median(actual)).scalar()
    test = estimates.filter(in_split(TEST)).withColumn("train_median", train_median)
    metrics = test.agg(
        count("*").alias("test_zips"),
        avg(F.abs(actual - col("estimated_roofs"))).alias("model_error"),
        avg(F.abs(actual - col("train_median"))).alias("train_median_error"),
    )
    return metrics.first().asDict()


def estimate_rooftop_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate solar-ready roofs for every census zip and log the test error."""
    stages = Stages.open(spark, data_dir)
    sources = stages.sources
    estimates = estimate_roofs(
        sources["raw_census"], sources["raw_rooftops"], stages.zipcodes
    )
    log.info("roof model on held-out zips: %s", evaluate_roof_estimates(estimates))
    return estimates
