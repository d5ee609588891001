"""Sales targeting by city and zip, and coverage of the underlying data.

These analyses run on rows already aggregated to zip level, so window partitions by city or state
stay bounded in size at any scale.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    grouping,
    lit,
    row_number,
    try_divide,
    when,
)

from starmart.functions.numbers import scaled_ratio
from starmart.operators.aggregate import sum_or_zero
from starmart.operators.numbering import add_row_number
from starmart.operators.ranking import descending_order
from starmart.operators.skyline import skyline
from starmart.plans.fact import merge_fact
from starmart.plans.installs import is_residential
from starmart.plans.places import count_by_zip, join_city_and_state
from starmart.plans.stages import Stages
from starmart.schemas import CITY_KEY


def select_top_potential_zips(
    fact: DataFrame, zipcodes: DataFrame, target_share: float = 0.5
) -> DataFrame:
    """Select the fewest zips per city that cover ``target_share`` of its potential installs."""
    potential = col("potential_installs")
    zips = fact.groupBy("zip_code").agg(F.sum(potential).alias("potential_installs"))
    city_window = Window.partitionBy(*CITY_KEY)
    rank_window = city_window.orderBy(
        descending_order("potential_installs", "zip_code")
    )
    running_total = F.sum(potential).over(rank_window)
    city_total = F.sum(potential).over(city_window)
    return (
        join_city_and_state(zips.filter(potential > 0), zipcodes)
        .select(
            "zip_code",
            *CITY_KEY,
            row_number().over(rank_window).alias("zip_rank"),
            potential,
            (running_total / city_total).alias("cumulative_share"),
            (running_total - potential < city_total * target_share).alias("is_needed"),
        )
        .filter("is_needed")
        .drop("is_needed")
    )


def compute_roof_coverage(
    zipcodes: DataFrame, rooftops: DataFrame, census: DataFrame
) -> DataFrame:
    """Count each city's zips and family homes, in total and with rooftop potential data."""
    surveyed_zips = (
        rooftops.dropna(subset="potential_installs").select("zip_code").distinct()
    )
    is_assessed = col("is_assessed")
    homes = col("family_homes")
    return (
        zipcodes.join(
            surveyed_zips.withColumn("is_assessed", lit(True)), "zip_code", "left"
        )
        .join(census, "zip_code", "left")
        .groupBy(*CITY_KEY)
        .agg(
            count("*").alias("zips"),
            count(is_assessed).alias("surveyed_zips"),
            sum_or_zero(homes).alias("family_homes"),
            sum_or_zero(when(is_assessed, homes)).alias("surveyed_family_homes"),
        )
        .withColumn(
            "surveyed_share", try_divide("surveyed_family_homes", "family_homes")
        )
    )


def roll_up_demand(
    bills: DataFrame, raw_census: DataFrame, zipcodes: DataFrame
) -> DataFrame:
    """Roll up electricity usage and spend to city, state and national level.

    Each zip contributes its household count times its average usage and bill per customer.
    """
    households = col("occupied_housing_units")
    valid_census = raw_census.withColumnRenamed("geo_id", "zip_code").filter(
        households.isNotNull()
    )
    zips = bills.dropna(subset="average_yearly_kwh").join(valid_census, "zip_code")
    level = (
        when(grouping("state_name") == 1, "nation")
        .when(grouping("city_name") == 1, "state")
        .otherwise("city")
    )
    measures = {
        "zips": count("*"),
        "population": sum_or_zero("total_pop"),
        "households": F.sum(households),
        "yearly_kwh": F.sum(households * col("average_yearly_kwh")),
        "yearly_spend": F.sum(households * col("average_yearly_bill")),
    }
    return (
        join_city_and_state(zips, zipcodes)
        .rollup("state_name", "city_name")
        .agg(
            level.alias("level"), *[expr.alias(name) for name, expr in measures.items()]
        )
        .select("level", "state_name", "city_name", *measures)
    )


def compute_adoption_by_income_decile(
    census: DataFrame, installs: DataFrame
) -> DataFrame:
    """Compute residential installs per 1000 owner-occupied homes for each zip income decile."""
    homes = col("owner_occupied_housing_units")
    eligible_zips = census.dropna(subset="median_income").filter(homes > 0)
    ranked_zips = add_row_number(
        eligible_zips.select("zip_code", "median_income", homes),
        ["median_income", "zip_code"],
        "place",
    )
    decile = floor(col("place") * 10 / ranked_zips.agg(count("*")).scalar()) + 1
    return (
        count_by_zip(installs.filter(is_residential()), ranked_zips, "install_rows")
        .withColumn("decile", decile.cast("int"))
        .groupBy("decile")
        .agg(
            count("*").alias("zips"),
            F.min("median_income").alias("lowest_income"),
            F.max("median_income").alias("highest_income"),
            F.sum(homes).alias("owner_homes"),
            F.sum("install_rows").alias("install_rows"),
        )
        .withColumn(
            "installs_per_1000_homes",
            scaled_ratio(col("install_rows"), col("owner_homes")),
        )
    )


def find_pareto_optimal_cities(fact: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Find each state's Pareto-optimal cities by potential installs, bill and income.

    Bill and income are rounded to whole dollars before comparison.
    """
    measures = {
        "potential_installs": F.sum("potential_installs"),
        "average_bill": F.round(avg("average_yearly_electric_bill")).cast("bigint"),
        "average_median_income": F.round(avg("median_income")).cast("bigint"),
    }
    cities = (
        join_city_and_state(fact, zipcodes)
        .groupBy(*CITY_KEY)
        .agg(*[expr.alias(name) for name, expr in measures.items()])
    )
    return skyline(cities.dropna(), ["state_name"], tuple(measures))


def target_zips_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fewest zips per city that cover half of its potential installs."""
    stages = Stages.open(spark, data_dir)
    return select_top_potential_zips(stages.rooftops, stages.zipcodes)


def rooftop_coverage_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each city's homes with rooftop data, to gauge its rank's reliability."""
    stages = Stages.open(spark, data_dir)
    return compute_roof_coverage(stages.zipcodes, stages.rooftops, stages.census)


def electricity_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up residential electricity usage, spend and population by city, state and nation."""
    stages = Stages.open(spark, data_dir)
    return roll_up_demand(stages.bills, stages.sources["raw_census"], stages.zipcodes)


def adoption_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residential solar adoption for each zip income decile."""
    stages = Stages.open(spark, data_dir)
    return compute_adoption_by_income_decile(stages.census, stages.installs)


def undominated_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist each state's Pareto-optimal cities by potential installs, bill and income."""
    stages = Stages.open(spark, data_dir)
    fact = merge_fact([stages.bills, stages.census, stages.rooftops])
    return find_pareto_optimal_cities(fact, stages.zipcodes)
