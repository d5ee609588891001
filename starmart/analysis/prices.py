"""Outlier detection, cross-checks and trends for install prices and electricity bills."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    try_divide,
    when,
    year,
)

from starmart.functions.numbers import scaled_ratio
from starmart.operators.aggregate import sum_or_zero
from starmart.operators.combine import union_all
from starmart.operators.quantiles import exact_quantiles
from starmart.plans.deliveries import accepted, sales_records
from starmart.plans.installs import is_residential
from starmart.plans.utilities import parse_sales_measures
from starmart.sources.files import read_files
from starmart.sources.tables import Sources, read_source, table_path

# Reporting year of raw_utility_sales, which, unlike the workbooks, has no year column.
SALES_TABLE_YEAR = 2018


def find_price_outliers(reports: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Find residential reports whose price per watt is outside the Tukey fences for their year.

    The fences are ``iqr_multiplier`` interquartile ranges beyond the year's exact quartiles.
    """
    price = col("installed_price")
    size_kw = col("system_size_kw")
    is_eligible = (
        is_residential() & isnotnull("installation_date") & (price > 0) & (size_kw > 0)
    )
    prices = reports.filter(is_eligible).select(
        "report_id",
        year("installation_date").alias("install_year"),
        try_divide(price, 1000 * size_kw).alias("price_per_watt"),
    )
    quartiles = exact_quantiles(
        prices, ["install_year"], "price_per_watt", {"q1": 0.25, "q3": 0.75}
    )
    margin = iqr_multiplier * (col("q3") - col("q1"))
    fences = quartiles.select(
        "install_year",
        (col("q1") - margin).alias("lower_fence"),
        (col("q3") + margin).alias("upper_fence"),
    )
    # Safe to broadcast: the fences have one row per calendar year, regardless of report volume.
    return (
        prices.join(broadcast(fences), "install_year")
        .filter(~col("price_per_watt").between(col("lower_fence"), col("upper_fence")))
        .select(*prices.columns, "lower_fence", "upper_fence")
    )


def compare_rates(sales: DataFrame, rate_lookup: DataFrame) -> DataFrame:
    """Compare the price per kWh implied by each utility's sales with its mean published rate."""
    revenue = col("res_revenue_kusd")
    energy = col("res_sales_mwh")
    rate = col("res_rate")
    is_complete = revenue.isNotNull() & energy.isNotNull()
    implied_rate = try_divide(
        F.sum(when(is_complete, revenue)), F.sum(when(is_complete, energy))
    )
    published_rate = avg(when(rate > 0, rate))
    sales_by_utility = (
        parse_sales_measures(sales)
        .dropna(subset="utility_number")
        .groupBy("utility_number")
        .agg(count("*").alias("report_lines"), implied_rate.alias("implied_rate"))
    )
    lookup_by_utility = (
        rate_lookup.dropna(subset="eiaid")
        .groupBy(col("eiaid").alias("utility_number"))
        .agg(count("*").alias("lookup_rows"), published_rate.alias("published_rate"))
    )
    count_cols = ["report_lines", "lookup_rows"]
    rate_cols = ["implied_rate", "published_rate"]
    return (
        sales_by_utility.join(lookup_by_utility, "utility_number", "outer")
        .fillna(0, count_cols)
        .select(
            "utility_number",
            *count_cols,
            *rate_cols,
            try_divide(*rate_cols).alias("rate_ratio")
        )
    )


def compute_yearly_bill_changes(sales: DataFrame) -> DataFrame:
    """Compare each utility's yearly bill per customer with that of the previous calendar year."""
    bill = col("average_yearly_bill")
    customers = sum_or_zero("res_customers")
    prev_year_window = (
        Window.partitionBy("utility_number").orderBy("data_year").rangeBetween(-1, -1)
    )
    return (
        sales.dropna(subset="utility_number")
        .groupBy("utility_number", "data_year")
        .agg(
            customers.alias("customers"),
            scaled_ratio(sum_or_zero("res_revenue_kusd"), customers).alias(
                "average_yearly_bill"
            ),
        )
        .withColumn("previous_bill", F.max(bill).over(prev_year_window))
        .withColumn("bill_ratio", try_divide(bill, "previous_bill"))
    )


def install_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find residential install reports whose price per watt is an outlier for their year."""
    return find_price_outliers(read_source(spark, data_dir, "raw_installs"))


def rate_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each utility's published residential rate with the rate its sales report implies."""
    sources = Sources(spark, data_dir)
    return compare_rates(sources["raw_utility_sales"], sources["raw_utility_zips"])


def utility_bill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each utility's year-over-year residential bill trend from the annual sales reports."""
    historical_sales = accepted(
        sales_records(read_files(spark, table_path(data_dir, "sales_workbooks")))
    )
    parsed_sales = parse_sales_measures(
        read_source(spark, data_dir, "raw_utility_sales")
    )
    latest_sales = parsed_sales.withColumn("data_year", lit(SALES_TABLE_YEAR))
    return compute_yearly_bill_changes(union_all([historical_sales, latest_sales]))
