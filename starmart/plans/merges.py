"""Alternatives to the warehouse's source joins, for exploring which rows each one retains."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.functions.missing import is_valid_text
from starmart.operators import combine
from starmart.operators.profiling import profile_table
from starmart.plans.installs import zip_means
from starmart.plans.places import compute_rooftop_potential
from starmart.plans.stages import Stages
from starmart.plans.utilities import compute_line_rates
from starmart.runtime import materialize, run_concurrently, scratch_folder
from starmart.sources.tables import Sources
from starmart.storage.csv_export import export_tables

log = logging.getLogger(__name__)

# One measure from each merged source.
_MEASURES = (
    "average_yearly_bill",
    "battery_system_fraction",
    "median_income",
    "potential_installs",
)


def utility_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bill, consumption and implied price per sales report line and zip served."""
    sources = Sources(spark, data_dir)
    return compute_line_rates(sources["raw_utility_sales"], sources["raw_utility_zips"])


def merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the four per-zip sources with each join type to compare coverage and completeness."""
    stages = Stages.open(spark, data_dir, store=True)
    stage_dfs = stages.together("bills", "install_means", "census", "rooftops")
    return combine.union_all(
        combine.merge_sources(stage_dfs, "zip_code", how).select(
            lit(how).alias("join_type"), "zip_code", *_MEASURES
        )
        for how in combine.JOIN_TYPES
    )


def merge_unvalidated_sources(sources: Sources) -> DataFrame:
    """Join census, install and utility rows to the rooftop rows without validating zips."""
    installs_with_zip = sources["raw_installs"].filter(is_valid_text(col("zip_code")))
    rates = compute_line_rates(
        sources["raw_utility_sales"], sources["raw_utility_zips"]
    )
    merged = combine.merge_on_anchor(
        anchor=compute_rooftop_potential(sources["raw_rooftops"]).select(
            "zip_code", "potential_installs"
        ),
        lookups=[
            sources["raw_census"].select(
                col("geo_id").alias("zip_code"), "median_income"
            ),
            materialize(
                zip_means(installs_with_zip).select(
                    "zip_code", "battery_system_fraction"
                )
            ),
        ],
        details=rates.select("zip_code", "average_yearly_bill"),
        key="zip_code",
    )
    return merged.withColumnRenamed("zip_code", "full_zip")


def merge_on_anchor(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Join the raw sources to the rooftop zips, keeping each unmatched row as a separate row.

    Also exports the result as CSV and logs its counts. Rows far outnumber zips, which shows why
    the warehouse first reduces each source to one row per valid zip.
    """
    merged = merge_unvalidated_sources(Sources(spark, data_dir))
    location = location or scratch_folder(spark, "export")
    folders, stats = run_concurrently(
        spark,
        lambda: export_tables(spark, {"merged": merged}, location),
        profile_table(merged, "full_zip").first,
    )
    log.info(
        "wrote %d rows to %s: %d distinct rows, %d distinct zips",
        stats.row_count,
        folders["merged"],
        stats.row_count - stats.duplicate_rows,
        stats.distinct_keys,
    )
    return merged
