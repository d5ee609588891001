"""Profiling of the raw sources, and summary statistics for the fact table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.functions.missing import NOT_FILED, SENTINEL_NUMBER, SENTINEL_TEXT
from starmart.operators import profiling
from starmart.operators.combine import union_all
from starmart.operators.duplicates import count_row_occurrences
from starmart.plans.fact import merge_fact
from starmart.plans.installs import REPORT_ORDER, is_residential
from starmart.plans.stages import Stages
from starmart.runtime import materialize
from starmart.schemas import MANUFACTURER_COLUMNS, SOURCE_TABLES, ZIP_COLUMNS
from starmart.sources.catalog import list_columns, register_sources
from starmart.sources.tables import read_source

# Row identifier per source: rows with the same value in this column are exact duplicates.
_ROW_ID_COLUMNS = {
    "raw_zipcodes": "zipcode",
    "raw_installs": "report_id",
    "raw_census": "geo_id",
}


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, distinct zips and duplicate rows of each raw source before cleaning."""
    table_stats = union_all(
        profiling.profile_table(
            read_source(spark, data_dir, name),
            ZIP_COLUMNS.get(name),
            _ROW_ID_COLUMNS.get(name),
        ).select(lit(name).alias("source"), "*")
        for name in SOURCE_TABLES
    )
    return table_stats.withColumnsRenamed(
        {
            "distinct_keys": "distinct_zips",
            "distinct_keys_with_null": "distinct_zips_with_null",
        }
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values, nulls and missing-value sentinels in every column of every raw source."""
    return union_all(
        profiling.profile_columns(read_source(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in SOURCE_TABLES
    )


def column_catalog(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Register the raw sources in the catalog and list their columns as a data dictionary."""
    database = database or f"starmart_sources_{uuid.uuid4().hex}"
    register_sources(spark, data_dir, database)
    return list_columns(spark, database, SOURCE_TABLES)


def condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count residential installs, unknown installers, unfiled revenues and decommissioned zips."""
    conditions = {
        "raw_installs": {
            "residential": is_residential(),
            "installer_unknown": (col("self_installed") == SENTINEL_NUMBER)
            & (col("installer_name") == SENTINEL_TEXT),
        },
        "raw_utility_sales": {
            "revenue_not_filed": col("res_revenue_kusd") == NOT_FILED
        },
        "raw_zipcodes": {"decommissioned": col("decommissioned")},
    }
    return union_all(
        profiling.count_flagged(read_source(spark, data_dir, name), flags)
        for name, flags in conditions.items()
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full, ranked frequency tables for installers, manufacturers and self-installation."""
    columns = ["installer_name", *MANUFACTURER_COLUMNS, "self_installed"]
    return profiling.value_counts(read_source(spark, data_dir, "raw_installs"), columns)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct install reports, each with its occurrence count."""
    return count_row_occurrences(
        read_source(spark, data_dir, "raw_installs"), key="report_id"
    )


def preview_rows(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the earliest and latest install reports as a deterministic head and tail."""
    reports = read_source(spark, data_dir, "raw_installs").select(
        "report_id", "reported_at", "zip_code", *MANUFACTURER_COLUMNS
    )
    return profiling.preview_rows(reports, REPORT_ORDER, rows)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, spread and exact quartiles of every fact table measure."""
    stages = Stages.open(spark, data_dir)
    fact = merge_fact(
        [stages.bills, stages.install_means, stages.census, stages.rooftops]
    )
    measures = materialize(fact.drop("zip_code"))
    return profiling.describe_numeric(measures, measures.columns)
