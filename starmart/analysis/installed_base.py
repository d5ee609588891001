"""Market metrics for installed systems, deduplicated to the latest report per system."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, try_divide, zeroifnull

from starmart.operators.combine import join_null_safe
from starmart.operators.duplicates import resolve_duplicates
from starmart.operators.quantiles import exact_quantiles
from starmart.plans.installs import (
    current_reports,
    is_residential,
    with_normalized_zips,
)
from starmart.plans.places import (
    count_by_zip,
    has_sufficient_coverage,
    broadcast_zip_lookup,
    join_city_and_state,
)
from starmart.plans.stages import Stages
from starmart.runtime import materialize
from starmart.schemas import CITY_KEY


def compute_city_payback(
    reports: DataFrame, bills: DataFrame, zipcodes: DataFrame
) -> DataFrame:
    """Compute the payback period, in years, of a typical residential system in each city.

    Assumes that a system offsets its zip's entire yearly bill and earns its feed-in payment until
    the tariff expires. An unknown tariff duration defaults to one year. ``yearly_saving`` is the
    mean first-year saving, and ``payback_years`` is when mean cumulative savings reach the price.
    The exact median price is used because a few unit errors would distort the mean. Only
    residential systems with a positive price, in zips with a positive bill, are included.
    """
    price = col("installed_price")
    bill = col("average_yearly_bill")
    payment = greatest("feedin_tariff", lit(0.0)).alias("payment")
    tariff_years = greatest("feedin_tariff_years", lit(1)).alias("years")
    residential_reports = with_normalized_zips(
        current_reports(reports).filter(is_residential() & (price > 0))
    )
    systems = materialize(
        join_city_and_state(residential_reports, zipcodes)
        .join(broadcast_zip_lookup(bills.filter(bill > 0)), "zip_code")
        .select(*CITY_KEY, price, bill, payment, tariff_years)
    )
    totals_by_duration = systems.groupBy(*CITY_KEY, "years").agg(
        count("*").alias("homes"),
        F.sum(bill).alias("bills"),
        F.sum("payment").alias("payments"),
    )
    median_prices = exact_quantiles(
        systems, CITY_KEY, "installed_price", {"median_price": 0.5}
    )

    # Cumulative savings are piecewise linear and concave, since the slope drops as tariffs expire.
    # Each extended segment is an upper bound, so payback is the latest of their break-even times.
    city_window = Window.partitionBy(*CITY_KEY)
    duration_window = city_window.orderBy("years")
    city_homes = F.sum("homes").over(city_window)
    first_year_savings = col("bills") + col("payments")
    expired_payout = F.sum(col("payments") * col("years")).over(duration_window)
    active_payments = F.sum("payments").over(
        duration_window.rowsBetween(1, Window.unboundedFollowing)
    )
    savings_rate = F.sum("bills").over(city_window) + zeroifnull(active_payments)
    mean_saving = F.sum(first_year_savings) / F.sum("homes")
    return (
        join_null_safe(totals_by_duration, median_prices, CITY_KEY)
        .withColumn(
            "reached",
            (col("median_price") * city_homes - expired_payout) / savings_rate,
        )
        .groupBy(*CITY_KEY)
        .agg(
            F.sum("homes").alias("systems"),
            mean_saving.alias("yearly_saving"),
            F.max("median_price").alias("median_price"),
            greatest(F.max("median_price") / mean_saving, F.max("reached")).alias(
                "payback_years"
            ),
        )
    )


def compute_city_reporting_gaps(
    reports: DataFrame, raw_rooftops: DataFrame, zipcodes: DataFrame
) -> DataFrame:
    """Compare observed rooftop installs with reported systems for each city.

    Only zips with an observed count are included. ``unreported_installs`` sums the per-zip
    shortfalls, so that excess reports in one zip do not offset missing reports in another.
    """
    observed = col("seen_installs")
    reported = col("reported_systems")
    observed_by_zip = (
        resolve_duplicates(raw_rooftops, "region_name", has_sufficient_coverage())
        .groupBy(col("region_name").alias("zip_code"))
        .agg(F.sum("existing_installs_count").alias("seen_installs"))
        .filter(observed.isNotNull())
    )
    systems = with_normalized_zips(current_reports(reports))
    return (
        count_by_zip(
            systems, join_city_and_state(observed_by_zip, zipcodes), "reported_systems"
        )
        .groupBy(*CITY_KEY)
        .agg(
            count("*").alias("zips"),
            F.sum(observed).alias("seen_installs"),
            F.sum(reported).alias("reported_systems"),
            F.sum(greatest(observed - reported, lit(0))).alias("unreported_installs"),
        )
        .withColumn("unreported_share", try_divide("unreported_installs", observed))
    )


def payback_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly savings and payback period of a residential system in each city."""
    stages = Stages.open(spark, data_dir)
    return compute_city_payback(
        stages.sources["raw_installs"], stages.bills, stages.zipcodes
    )


def unreported_installs_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed but unreported installs per city, to show where competition is understated."""
    stages = Stages.open(spark, data_dir)
    sources = stages.sources
    return compute_city_reporting_gaps(
        sources["raw_installs"], sources["raw_rooftops"], stages.zipcodes
    )
