"""Regression of residential solar adoption on demographics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.functions.numbers import scaled_ratio
from starmart.operators.regression import least_squares
from starmart.plans.installs import is_residential
from starmart.plans.places import count_by_zip, filter_valid_census
from starmart.plans.stages import Stages

# With fewer owner-occupied homes, a zip's adoption rate is too sensitive to a single install.
MIN_OWNER_HOMES = 100


def fit_adoption(census: DataFrame, installs: DataFrame) -> DataFrame:
    """Regress residential installs per 1000 owner-occupied homes on income, age and education.

    ``census`` has the raw census columns by ``zip_code``. Income is in units of 10,000 dollars.
    """
    owner_homes = col("owner_occupied_housing_units")
    population = col("total_pop")
    eligible_zips = census.filter(
        (owner_homes >= MIN_OWNER_HOMES) & (population > 0)
    ).dropna(subset=["median_income", "median_age", "bachelors_degree_2"])
    fit = least_squares(
        count_by_zip(installs.filter(is_residential()), eligible_zips, "install_rows"),
        response=scaled_ratio(col("install_rows"), owner_homes),
        predictors={
            "income": col("median_income") / 10_000,
            "age": col("median_age"),
            "degree_share": col("bachelors_degree_2") / population,
        },
    )
    return fit.withColumnRenamed("observations", "zips")


def adoption_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how income, age and education relate to residential solar adoption across zips."""
    stages = Stages.open(spark, data_dir)
    census = filter_valid_census(stages.sources["raw_census"], stages.zipcodes)
    return fit_adoption(census, stages.installs)
