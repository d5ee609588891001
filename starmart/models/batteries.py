"""Predict the probability that a system has a battery.

The warehouse treats an unreported battery as absent, which understates battery shares. These
probabilities can be used to impute the missing values.
"""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    floor,
    lit,
    trim,
    try_divide,
    unix_seconds,
    when,
)

from starmart.functions.missing import is_valid_text
from starmart.models.features import (
    TEST,
    fit_linear_score,
    in_split,
    assign_split,
    compute_train_means,
)
from starmart.operators.aggregate import sum_or_zero
from starmart.plans.installs import (
    REPORT_ORDER,
    RESIDENTIAL,
    current_reports,
    with_normalized_zips,
)
from starmart.plans.places import broadcast_zip_lookup
from starmart.plans.stages import Stages
from starmart.runtime import materialize

log = logging.getLogger(__name__)

_ROC_STEPS = 10_000
_SECONDS_PER_YEAR = 31_557_600
# Sizes and prices outside these ranges are unit errors and would act as high-leverage points.
_PLAUSIBLE_KW = (1.0, 100.0)
_PLAUSIBLE_DOLLARS_PER_KW = (1_000.0, 15_000.0)


def _log_if_in_range(value: Column, bounds: tuple[float, float]) -> Column:
    return F.log(when(value.between(*bounds), value))


def _build_report_predictors() -> dict[str, Column]:
    size = col("system_size_kw")
    segment = col("customer_segment")
    is_residential = trim(segment).isin(RESIDENTIAL, RESIDENTIAL.lower())
    is_business = is_valid_text(segment) & ~is_residential
    return {
        "report_year": unix_seconds("reported_at") / _SECONDS_PER_YEAR,
        "home_size": when(~is_business, _log_if_in_range(size, _PLAUSIBLE_KW)),
        "unit_price": _log_if_in_range(
            try_divide("installed_price", size), _PLAUSIBLE_DOLLARS_PER_KW
        ),
        "is_business": is_business.cast("double"),
        "is_self_installed": col("self_installed").eqNullSafe(1).cast("double"),
    }


def _fit_predict_probability(systems: DataFrame, predictors: list[str]) -> Column:
    """Fit the model and return a probability column, imputing nulls with training means."""
    means = compute_train_means(systems, ["battery_system", *predictors])
    base_rate = means["battery_system"]
    if base_rate in (None, 0, 1):
        return lit(0.5 if base_rate is None else base_rate)
    features = [coalesce(name, lit(means[name] or 0.0)) for name in predictors]
    estimator = LogisticRegression(regParam=1e-4, tol=1e-5)
    return 1 / (
        1 + exp(-fit_linear_score(estimator, systems, "battery_system", features))
    )


def predict_batteries(reports: DataFrame, census: DataFrame) -> DataFrame:
    """Predict each system's battery probability by logistic regression on its latest report.

    Labelled systems whose id is divisible by 5 are held out for testing. If the training set lacks
    either class, no model is fitted and all systems get the same probability.
    """
    label = when(col("battery_system").isin(0, 1), col("battery_system"))
    report_features = _build_report_predictors()
    prepared_reports = with_normalized_zips(reports).select(
        "system_id",
        *REPORT_ORDER,
        "zip_code",
        label.alias("battery_system"),
        *[value.alias(name) for name, value in report_features.items()],
    )
    census_features = census.select(
        "zip_code", F.log("median_income").alias("income"), "median_age"
    )
    systems = materialize(
        current_reports(prepared_reports)
        .join(broadcast_zip_lookup(census_features), "zip_code", "left")
        .withColumn(
            "split", assign_split(col("battery_system"), col("system_id") % 5 == 0)
        )
        .drop("zip_code", *REPORT_ORDER)
    )
    probability = _fit_predict_probability(
        systems, [*report_features, "income", "median_age"]
    )
    return systems.select(
        "system_id", "split", "battery_system", probability.alias("probability")
    )


def evaluate_battery_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC, mean predicted probability and actual battery share on the test set.

    AUC is approximated from a fixed-size histogram of the probabilities.
    """
    system_count = col("systems")
    positives = col("batteries")
    negatives = (system_count - positives).cast("double")
    histogram = (
        predictions.filter(in_split(TEST))
        .groupBy("split", floor(col("probability") * _ROC_STEPS).alias("step"))
        .agg(
            count("*").alias("systems"),
            F.sum("battery_system").alias("batteries"),
            F.sum("probability").alias("expected"),
        )
    )
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("split").orderBy("step"))
        - negatives / 2
    )
    concordant_pairs = F.sum(positives * col("outranked"))
    metrics = histogram.withColumn("outranked", negatives_below).agg(
        sum_or_zero(system_count).alias("test_systems"),
        (F.sum(positives) / F.sum(system_count)).alias("battery_share"),
        (F.sum("expected") / F.sum(system_count)).alias("mean_probability"),
        try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "area_under_roc"
        ),
    )
    return metrics.first().asDict()


def battery_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the battery probability for every system and log the test metrics."""
    stages = Stages.open(spark, data_dir)
    predictions = predict_batteries(stages.sources["raw_installs"], stages.census)
    log.info(
        "battery model on held-out systems: %s",
        evaluate_battery_predictions(predictions),
    )
    return predictions
