"""Full refresh of the star schema from raw source tables or delivered files."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit

from starmart.operators.aggregate import sum_or_zero
from starmart.operators.clean import empty_to_null
from starmart.operators.combine import union_all
from starmart.operators.profiling import aggregate_rows
from starmart.operators.quality import report_checks, report_findings
from starmart.plans import deliveries
from starmart.plans.audits import build_zip_checks
from starmart.plans.stages import FINDING_DESCRIPTIONS, Stages
from starmart.runtime import run_concurrently, scratch_folder
from starmart.schemas import STRING, staged_schema
from starmart.sources.files import read_files
from starmart.sources.large_csv import read_csv_files
from starmart.sources.tables import Sources, table_path
from starmart.storage.csv_export import export_tables, read_staged
from starmart.storage.folders import VersionedFolder
from starmart.storage.stage_cache import StageCache
from starmart.storage.warehouse import Warehouse

# Maps each file-based source to its reader, its parser and a description of its rejects.
_FILE_SOURCES = {
    "raw_installs": (
        read_csv_files,
        deliveries.install_records,
        "rejected install records",
    ),
    "raw_utility_zips": (
        read_csv_files,
        deliveries.lookup_records,
        "rejected lookup records",
    ),
    "raw_utility_sales": (read_files, deliveries.sales_records, "unreadable workbooks"),
}


def reload_from_staging(
    warehouse: Warehouse,
    tables: dict[str, DataFrame],
    audits: Sequence[Callable[[], object]] = (),
) -> None:
    """Stage the tables as CSV, then bulk load the files to replace the warehouse tables.

    ``audits`` run during staging. If one raises or a load fails, the existing tables are preserved.
    """
    folders = export_tables(
        warehouse.spark, tables, f"{warehouse.location}/staging", audits
    )
    with warehouse.replacing_tables():
        warehouse.bulk_load(folders)


def refresh(
    sources: Sources,
    warehouse: Warehouse,
    cache: StageCache | None = None,
    how: str = "outer",
    strict: bool = False,
) -> list[Row]:
    """Clean, merge and validate the six sources, replace the four tables, and return check results.

    No table is dropped until everything has been computed, checked, staged and loaded. A failed
    check is logged, and aborts the load only if ``strict``. Values excluded during cleaning are
    written to ``findings`` under the warehouse location.
    """
    stages = Stages(sources, cache, store=True, how=how)
    tables = stages.star()
    load_stages = stages.for_loading
    stage_dfs = [
        load_stages[name] for name in ("bills", "installs", "census", "rooftops")
    ]
    check_results = []

    def check_zips() -> None:
        checks = build_zip_checks(
            stage_dfs, tables["solar_metrics"], tables["zipcodes"]
        )
        check_results.extend(report_checks(checks, strict))

    def write_findings() -> None:
        with VersionedFolder(
            warehouse.spark, f"{warehouse.location}/findings"
        ).commit() as path:
            for name in FINDING_DESCRIPTIONS.keys() & load_stages.keys():
                report_findings(
                    load_stages[name], FINDING_DESCRIPTIONS[name], f"{path}/{name}"
                )

    reload_from_staging(warehouse, tables, [check_zips, write_findings])
    return check_results


def filter_latest_year(sales: DataFrame) -> DataFrame:
    """Return the sales report rows for the most recent year."""
    return sales.filter(col("data_year") == sales.agg(F.max("data_year")).scalar())


def refresh_from_files(
    sources: Sources,
    warehouse: Warehouse,
    install_files: str,
    lookup_files: str,
    sales_workbooks: str,
    postal_files: str | None = None,
    **options,
) -> list[Row]:
    """Run ``refresh``, reading installs, the utility lookup and sales from folders of files.

    All other inputs come from ``sources``, unless ``postal_files`` supplies the postal master as
    CSV. Rejected records and unreadable workbooks are logged and stored in ``landing`` under the
    warehouse location. ``options`` are forwarded to ``refresh``.
    """
    spark = warehouse.spark

    def ingest(source: str, path: str, landing_dir: str) -> DataFrame:
        read, parse, reject_label = _FILE_SOURCES[source]
        return deliveries.land_records(
            parse(read(spark, path)), f"{landing_dir}/{source}", reject_label
        ).rows

    paths = zip(_FILE_SOURCES, (install_files, lookup_files, sales_workbooks))
    with VersionedFolder(
        spark, f"{warehouse.location}/landing"
    ).commit() as landing_dir:
        jobs = {
            source: partial(ingest, source, path, landing_dir) for source, path in paths
        }
        if postal_files:
            postal_df = read_csv_files(spark, postal_files)
            jobs["raw_zipcodes"] = partial(deliveries.postal_master, postal_df)
        ingested_dfs = dict(zip(jobs, run_concurrently(spark, *jobs.values())))
    ingested_dfs["raw_utility_sales"] = filter_latest_year(
        ingested_dfs["raw_utility_sales"]
    )
    return refresh(sources.replacing(**ingested_dfs), warehouse, **options)


def load_directly(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a scratch warehouse with the rows ``refresh`` would load, skipping CSV staging."""
    warehouse = Warehouse.in_scratch(spark)
    stages = Stages.open(spark, data_dir, store=True)
    with warehouse.replacing_tables():
        warehouse.insert_rows(
            {name: empty_to_null(df) for name, df in stages.star().items()}
        )
    return warehouse


def build_scratch_from_tables(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a scratch warehouse by running ``refresh`` on the six sources in ``data_dir``."""
    warehouse = Warehouse.in_scratch(spark)
    refresh(Sources(spark, data_dir), warehouse)
    return warehouse


def build_scratch_from_files(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a scratch warehouse by running ``refresh_from_files`` on archives in ``data_dir``."""
    warehouse = Warehouse.in_scratch(spark)
    refresh_from_files(
        Sources(spark, data_dir),
        warehouse,
        install_files=table_path(data_dir, "install_files"),
        lookup_files=table_path(data_dir, "bridge_files"),
        sales_workbooks=table_path(data_dir, "sales_workbooks"),
    )
    return warehouse


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh into a scratch warehouse and return the loaded fact table."""
    return build_scratch_from_tables(spark, data_dir).table("solar_metrics")


def build_warehouse_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh from the delivered files and return the loaded fact table."""
    return build_scratch_from_files(spark, data_dir).table("solar_metrics")


def resume_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table in three separate runs, each resuming from previously cached stages.

    The first run extracts census and rooftop data, the second merges, and the third has no sources
    and returns the cached fact table.
    """
    cache = StageCache(spark, scratch_folder(spark, "stages"))
    Stages(Sources(spark, data_dir), cache).together("census", "rooftops")
    Stages(Sources(spark, data_dir), cache).together("fact")
    return Stages(Sources(spark), cache).fact


def describe_staged(table: str, df: DataFrame) -> DataFrame:
    """Return one row per column of a staged table, with control totals for load reconciliation."""
    null_length = lit(None).cast("bigint")
    return aggregate_rows(
        df,
        [
            {
                "table_name": lit(table),
                "column_name": lit(field.name),
                "position": lit(position),
                "row_count": count("*"),
                "null_count": count("*") - count(field.name),
                "text_length": (
                    sum_or_zero(length(field.name))
                    if field.dataType == STRING
                    else null_length
                ),
            }
            for position, field in enumerate(df.schema, start=1)
        ],
    )


def export_star(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the four star tables to CSV folders and return control totals for every column."""
    tables = Stages.open(spark, data_dir, store=True).star()
    folders = export_tables(spark, tables, location or scratch_folder(spark, "export"))
    return union_all(
        describe_staged(table, read_staged(spark, folder, staged_schema(table)))
        for table, folder in folders.items()
    )


def bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four tables from staged CSV files and join them to show the foreign keys resolve."""
    warehouse = Warehouse.in_scratch(spark)
    reload_from_staging(warehouse, Stages.open(spark, data_dir, store=True).star())
    is_primary_installer = col("primary_installer_id") == col("installer_id")
    return (
        warehouse.table("solar_metrics")
        .join(warehouse.table("zipcodes"), "zip_code", "left")
        .join(warehouse.table("utility"), "zip_code", "left")
        .join(warehouse.table("installer"), is_primary_installer, "left")
        .select(
            "zip_code",
            "potential_installs",
            "battery_system_fraction",
            "city_name",
            "state_name",
            "utility_name",
            "ownership",
            "service_type",
            "installer_name",
        )
    )
