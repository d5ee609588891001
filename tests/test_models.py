"""Model tests: holdout accuracy, agreement with NumPy, and degenerate training data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from starmart.models import adoption, batteries, roofs, segments
from starmart.plans.stages import Stages
from starmart.queries import equivalent_sql
from tests.builders import make_df
from tests.compare import assert_matches_sql, assert_rows_equal, connect_duckdb


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_adoption_coefficients_match_numpy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    data = (
        connect_duckdb(data_dir)
        .sql(equivalent_sql("adoption_observations"))
        .df()
        .assign(intercept=1.0)
    )
    response = data.pop("response").to_numpy()
    weights, (residual_ss,), *_ = np.linalg.lstsq(data.to_numpy(), response)
    r_squared = float(1 - residual_ss / (response.var() * len(data)))
    expected = [
        (term, w, len(data), r_squared) for term, w in zip(data, weights.tolist())
    ]
    assert_rows_equal(adoption.adoption_drivers(spark, data_dir), expected)


def test_battery_model_is_accurate_without_label_leakage(spark, sample_dir):
    predictions = batteries.battery_propensity(spark, sample_dir)
    labels = predictions.drop("probability")
    assert_matches_sql(labels, equivalent_sql("battery_labels"), sample_dir)
    scored = predictions.orderBy("system_id").toPandas()
    test = scored[scored.split == "test"]
    has_battery = test.battery_system == 1
    mean_rank = test.probability.rank()[has_battery].mean()
    auc = (mean_rank - (has_battery.sum() + 1) / 2) / (~has_battery).sum()
    assert auc >= 0.70 and abs(test.probability.mean() - has_battery.mean()) <= 0.03
    assert batteries.evaluate_battery_predictions(predictions)[
        "area_under_roc"
    ] == pytest.approx(auc, abs=1e-3)

    stages = Stages.open(spark, sample_dir)
    flipped_labels = expr("if(system_id % 5 = 0, 1 - battery_system, battery_system)")
    reports = stages.sources["raw_installs"].withColumn(
        "battery_system", flipped_labels
    )
    rescored = (
        batteries.predict_batteries(reports, stages.census)
        .orderBy("system_id")
        .toPandas()
    )
    np.testing.assert_allclose(rescored.probability, scored.probability, rtol=1e-9)


def test_roof_model_beats_baseline_without_label_leakage(spark, sample_dir):
    estimates = roofs.estimate_rooftop_potential(spark, sample_dir)
    assert_matches_sql(
        estimates.drop("estimated_roofs"), equivalent_sql("roof_labels"), sample_dir
    )
    scored = estimates.orderBy("zip_code").toPandas()
    test = scored[scored.split == "test"]
    train = scored[scored.split == "train"]
    metrics = {
        "test_zips": len(test),
        "model_error": (test.surveyed_roofs - test.estimated_roofs).abs().mean(),
        "train_median_error": (test.surveyed_roofs - train.surveyed_roofs.median())
        .abs()
        .mean(),
    }
    assert metrics["model_error"] <= metrics["train_median_error"] / 2
    assert roofs.evaluate_roof_estimates(estimates) == pytest.approx(metrics)

    stages = Stages.open(spark, sample_dir)
    perturbed_labels = expr(
        "if(right(region_name, 1) IN ('0', '5'), 1000000, count_qualified)"
    )
    rooftops = stages.sources["raw_rooftops"].withColumn(
        "count_qualified", perturbed_labels
    )
    rescored = roofs.estimate_roofs(
        stages.sources["raw_census"], rooftops, stages.zipcodes
    )
    new_estimates = rescored.orderBy("zip_code").toPandas().estimated_roofs
    np.testing.assert_allclose(
        new_estimates, scored.estimated_roofs, rtol=1e-9, atol=1e-6
    )


@pytest.mark.parametrize(
    "kept", ["true", "battery_system = 0", "battery_system IS NULL", "false"]
)
def test_every_system_has_valid_probability(spark, messy_dir, kept):
    stages = Stages.open(spark, messy_dir)
    reports = stages.sources["raw_installs"].where(kept)
    predictions = batteries.predict_batteries(reports, stages.census)
    assert predictions.toPandas().probability.between(0, 1).all()
    has_auc = (
        batteries.evaluate_battery_predictions(predictions)["area_under_roc"]
        is not None
    )
    assert has_auc == (kept == "true")


@pytest.mark.parametrize("label", ["count_qualified", "0", "7", "CAST(NULL AS BIGINT)"])
def test_every_zip_has_valid_roof_estimate(spark, messy_dir, label):
    stages = Stages.open(spark, messy_dir)
    rooftops = stages.sources["raw_rooftops"].withColumn("count_qualified", expr(label))
    estimates = roofs.estimate_roofs(
        stages.sources["raw_census"], rooftops, stages.zipcodes
    )
    values = estimates.toPandas().estimated_roofs
    assert (
        len(values) == stages.census.count()
        and np.isfinite(values).all()
        and values.min() >= 0
    )


def squared_distances_to_centroids(
    points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    centroids = pd.DataFrame(points).groupby(labels).mean().to_numpy()
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def k_means_cost(points: np.ndarray, seed: int) -> float:
    init_centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 6, replace=False
    )
    labels = ((points[:, None] - init_centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
    while True:
        distances = squared_distances_to_centroids(points, labels)
        if np.array_equal(labels, distances.argmin(axis=1)):
            return distances.min(axis=1).sum()
        labels = distances.argmin(axis=1)


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_segment_cost_is_close_to_best_of_ten_k_means_runs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = segments.market_segments(spark, data_dir)
    assert_matches_sql(
        result.drop("segment"), equivalent_sql("segment_profiles"), data_dir
    )
    profiles = result.toPandas().set_index("zip_code")
    labels = profiles.pop("segment").to_numpy()
    points = ((profiles - profiles.mean()) / profiles.std(ddof=0)).to_numpy()
    assert set(labels) == set(range(6))
    distances = squared_distances_to_centroids(points, labels)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.97
    assert assigned_distances.sum() <= 1.1 * min(
        k_means_cost(points, seed) for seed in range(10)
    )


@pytest.mark.parametrize("distinct", [0, 1, 6, 7])
def test_segment_count_is_min_of_k_and_distinct_points(spark, distinct):
    rows = [
        (float(n * n), 0.1) for n in range(distinct) for _ in range(1 if n else 500)
    ]
    points = make_df(spark, rows, "x double, constant double")
    clustered = segments.cluster_rows(points, points.columns, 6)
    assert clustered.count() == len(rows)
    assert_rows_equal(
        clustered.select("segment").distinct(), zip(range(min(distinct, 6)))
    )
