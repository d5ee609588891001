"""Parse utility sales reports and map them to zips through the utility-to-zip bridge table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide

from starmart.functions.numbers import is_junk, parse_measure, scaled_ratio
from starmart.functions.zips import zip_from_int
from starmart.operators.aggregate import sum_or_zero
from starmart.operators.bridged_modes import bridged_modes
from starmart.operators.combine import bridge_join
from starmart.operators.quality import find_invalid_cells
from starmart.runtime import broadcast_if_small, materialize
from starmart.schemas import SALES_MEASURES, STRING, UTILITY

UTILITY_LABELS = ("utility_name", "service_type", "ownership")


def get_unparsed_measures(sales: DataFrame) -> list[str]:
    """Return the measure columns that are still strings. Workbook rows are already parsed."""
    return [name for name in SALES_MEASURES if sales.schema[name].dataType == STRING]


def parse_sales_measures(sales: DataFrame, strict: bool = False) -> DataFrame:
    """Parse measures as numbers. Invalid values become null, or fail the job if ``strict``."""
    parsed = {
        name: parse_measure(col(name), strict) for name in get_unparsed_measures(sales)
    }
    return sales.withColumns(parsed)


def junk_cells(sales: DataFrame) -> DataFrame:
    """Return the measure cells that are neither numeric nor the marker for an unreported value."""
    return find_invalid_cells(sales, "utility_number", SALES_MEASURES, is_junk)


def normalize_utility_zips(raw_utility_zips: DataFrame) -> DataFrame:
    """Replace ``zip`` with a zero-padded ``zip_code``, without validating or deduplicating."""
    return raw_utility_zips.select(
        zip_from_int(col("zip")).alias("zip_code"), "*"
    ).drop("zip")


def per_customer_metrics() -> list[Column]:
    """Return dollars and kWh per customer, converted from thousands of dollars and MWh."""
    customers = col("res_customers")
    return [
        scaled_ratio(col("res_revenue_kusd"), customers).alias("average_yearly_bill"),
        scaled_ratio(col("res_sales_mwh"), customers).alias("average_yearly_kwh"),
    ]


def _links(bridge: DataFrame) -> DataFrame:
    return bridge.withColumnRenamed("eiaid", "utility_number")


def zip_bills(sales: DataFrame, bridge: DataFrame) -> DataFrame:
    """Compute the yearly bill and kWh per customer for every served zip, as ratios of sums.

    Each sales row counts in full for every bridge row of its utility. Sales are pre-aggregated
    per utility to avoid fan-out in the join.
    """
    sum_exprs = [sum_or_zero(name).alias(name) for name in SALES_MEASURES]
    utility_totals = materialize(
        parse_sales_measures(sales).groupBy("utility_number").agg(*sum_exprs)
    )
    joined = _links(bridge).join(broadcast_if_small(utility_totals), "utility_number")
    return (
        joined.groupBy("zip_code")
        .agg(*sum_exprs)
        .select("zip_code", *per_customer_metrics())
    )


def usual_utilities(sales: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return the most frequent utility name, ownership and service type for every served zip.

    Each mode is computed independently, so the three values may come from different utilities.
    """
    modes = bridged_modes(
        sales, _links(bridge), "utility_number", "zip_code", UTILITY_LABELS
    )
    return modes.select(UTILITY.names)


def compute_line_rates(sales: DataFrame, raw_utility_zips: DataFrame) -> DataFrame:
    """Return the distinct (sales row, served zip) pairs with their implied and published rates.

    Both sides are deduplicated before the join, so the much larger result needs no shuffle.
    """
    sales_metrics = parse_sales_measures(sales).select(
        "utility_number", *UTILITY_LABELS, *per_customer_metrics()
    )
    bridge = _links(normalize_utility_zips(raw_utility_zips)).select(
        "zip_code", "utility_number", "res_rate"
    )
    return bridge_join(
        sales_metrics.distinct(), bridge.distinct(), "utility_number"
    ).select(
        "zip_code",
        *sales_metrics.columns,
        "res_rate",
        try_divide("average_yearly_bill", "average_yearly_kwh").alias(
            "res_rate_recalc"
        ),
    )
