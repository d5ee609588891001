"""Source data audits: pre-load quality checks and reports on rows dropped during cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from starmart.functions.missing import is_valid_text
from starmart.functions.numbers import is_junk, is_unfiled
from starmart.functions.zips import (
    ZIP_LENGTH,
    has_length,
    repair_zip,
    zero_fill,
    zip_from_int,
)
from starmart.operators import duplicates, quality
from starmart.operators.clean import keep_valid_keys
from starmart.operators.combine import union_all, find_unmatched_keys
from starmart.plans import utilities
from starmart.plans.fact import merge_fact
from starmart.plans.places import (
    has_sufficient_coverage,
    broadcast_zip_lookup,
    compute_rooftop_potential,
)
from starmart.plans.stages import Stages
from starmart.runtime import broadcast_if_small, materialize
from starmart.schemas import SALES_MEASURES
from starmart.sources.tables import read_source

# The number of ZIP codes in use in the United States; the combined sources should not exceed it.
MAX_ZIP_CODES = 41_859

MERGED_DATASETS = ("utility", "installs", "census", "rooftops")


def build_zip_checks(
    stage_dfs: Sequence[DataFrame],
    fact: DataFrame,
    zipcodes: DataFrame,
    max_zips: int = MAX_ZIP_CODES,
) -> DataFrame:
    """Build ZIP checks for per-dataset uniqueness, total cardinality and fact referential integrity.

    ``stage_dfs`` holds the per-ZIP stages in the order of ``MERGED_DATASETS``.
    """
    uniqueness_checks = [
        quality.check_unique_keys(df, name, "zip_code", ZIP_LENGTH)
        for name, df in zip(MERGED_DATASETS, stage_dfs, strict=True)
    ]
    cardinality_check = quality.check_key_cardinality(
        stage_dfs, "all_sources", "zip_code", max_zips
    )
    integrity_check = quality.check_referential_integrity(
        fact, "solar_metrics", broadcast_zip_lookup(zipcodes), "zip_code"
    )
    return union_all([*uniqueness_checks, cardinality_check, integrity_check])


def quality_report(
    spark: SparkSession, data_dir: str, max_zips: int = MAX_ZIP_CODES
) -> DataFrame:
    """Return the results of the six pre-load ZIP code checks. Failed checks do not raise."""
    stages = Stages.open(spark, data_dir, store=True)
    stage_dfs = stages.together("bills", "install_means", "census", "rooftops")
    return build_zip_checks(stage_dfs, merge_fact(stage_dfs), stages.zipcodes, max_zips)


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid ZIP codes per state covered by each, any and all of the cleaned sources."""
    stages = Stages.open(spark, data_dir)
    utility_ids = stages.sources["raw_utility_sales"].select(
        col("utility_number").alias("eiaid")
    )
    reporting_utilities = broadcast_if_small(materialize(utility_ids.distinct()))
    # Only key presence matters, so the measures of the per-ZIP stages are never computed.
    source_dfs = {
        "utility_zips": keep_valid_keys(stages.bridge, reporting_utilities, "eiaid"),
        "install_zips": stages.installs,
        "census_zips": stages.census,
        "rooftop_zips": stages.rooftops,
    }
    flags = union_all(
        df.select("zip_code", lit(1).alias(n)) for n, df in source_dfs.items()
    )
    coverage = flags.groupBy("zip_code").agg(
        *[F.max(name).alias(name) for name in source_dfs]
    )
    return (
        stages.zipcodes.join(coverage, "zip_code", "left")
        .groupBy("state_name")
        .agg(
            count("*").alias("valid_zips"),
            *[count(name).alias(name) for name in source_dfs],
            count(coalesce(*source_dfs)).alias("any_source_zips"),
            count(sum(map(col, source_dfs))).alias("all_source_zips"),
        )
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ZIP codes that validation drops from each source, with reason and row count."""
    stages = Stages.open(spark, data_dir)
    sources = stages.sources
    zip_code = col("zip_code")
    cleaned_dfs = {
        "raw_installs": sources["raw_installs"].withColumn(
            "zip_code", repair_zip(zip_code)
        ),
        "raw_utility_zips": utilities.normalize_utility_zips(
            sources["raw_utility_zips"]
        ),
        "raw_census": sources["raw_census"].withColumnRenamed("geo_id", "zip_code"),
        "raw_rooftops": compute_rooftop_potential(sources["raw_rooftops"]),
    }
    orphans = union_all(
        find_unmatched_keys(
            df, broadcast_zip_lookup(stages.zipcodes), "zip_code"
        ).withColumn("source", lit(name))
        for name, df in cleaned_dfs.items()
    )
    master_zips = sources["raw_zipcodes"].select(
        zip_from_int(col("zipcode")).alias("zip_code"), lit(True).alias("is_listed")
    )
    reason = (
        when(~is_valid_text(zip_code), "missing")
        .when(col("is_listed"), "inactive")
        .otherwise("unknown")
    )
    return orphans.join(broadcast_zip_lookup(master_zips), "zip_code", "left").select(
        "source", "zip_code", reason.alias("reason"), "row_count"
    )


def normalize_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw ZIP code in the installs with its normalized forms and validity."""
    stages = Stages.open(spark, data_dir)
    raw_zip = col("raw_zip")
    install_zips = stages.sources["raw_installs"].select(
        col("zip_code").alias("raw_zip")
    )
    valid_zips = stages.zipcodes.select("zip_code")
    return (
        duplicates.count_row_occurrences(install_zips, "row_count")
        .withColumn("short_zip", repair_zip(raw_zip))
        .join(
            broadcast_zip_lookup(valid_zips),
            col("short_zip") == col("zip_code"),
            "left",
        )
        .select(
            raw_zip,
            zero_fill(raw_zip).alias("padded_zip"),
            "short_zip",
            has_length(raw_zip).alias("has_five_chars"),
            isnotnull("zip_code").alias("is_valid"),
            "row_count",
        )
    )


def flag_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each rooftop row has a duplicate ZIP code and passes the coverage filter."""
    rooftops = read_source(spark, data_dir, "raw_rooftops").select(
        "region_name", "percent_covered", "count_qualified"
    )
    return duplicates.flag_duplicate_keys(
        rooftops, "region_name", has_sufficient_coverage()
    )


def parse_measures(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the sales measures as numbers, counting missing and malformed values per row.

    With ``strict``, any malformed value fails the job.
    """
    sales = read_source(spark, data_dir, "raw_utility_sales").select(
        "utility_number",
        "service_type",
        "state",
        *SALES_MEASURES,
        sum(is_unfiled(col(name)).cast("int") for name in SALES_MEASURES).alias(
            "missing_cells"
        ),
        sum(is_junk(col(name)).cast("int") for name in SALES_MEASURES).alias(
            "junk_cells"
        ),
    )
    return utilities.parse_sales_measures(sales, strict)


def junk_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-numeric sales value excluded from the bills, along with its utility."""
    return utilities.junk_cells(read_source(spark, data_dir, "raw_utility_sales"))
