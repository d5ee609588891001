"""Input file layouts, and ingestion of those files into typed rows and rejected records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)

from starmart.functions.zips import ZIP_LENGTH, zero_fill
from starmart.operators.combine import union_all
from starmart.operators.quality import check_unique_keys, log_findings, report_checks
from starmart.runtime import materialize, scratch_folder
from starmart.schemas import BIGINT, DOUBLE, INT
from starmart.sources.csv_files import BAD_ENCODING, WRONG_FIELD_COUNT, parse_csv
from starmart.sources.files import FileColumn, read_files
from starmart.sources.large_csv import read_csv_files
from starmart.sources.tables import table_path
from starmart.sources.workbooks import parse_workbooks

# Headers match the source files exactly, including misspellings.
POSTAL_COLUMNS = (
    FileColumn("Zipcode", "zipcode"),
    FileColumn("City", "city"),
    FileColumn("State", "state"),
    FileColumn("Lat", "lat", DOUBLE),
    FileColumn("Long", "lng", DOUBLE),
    FileColumn("Decommisioned", "decommissioned"),
)

LOOKUP_COLUMNS = (
    FileColumn("zip", "zip"),
    FileColumn("eiaid", "eiaid", BIGINT),
    FileColumn("res_rate", "res_rate", DOUBLE),
)

INSTALL_ENCODING = "ISO-8859-1"
INSTALL_COLUMNS = (
    FileColumn("System ID", "system_id", BIGINT),
    FileColumn("Zip Code", "zip_code"),
    FileColumn("Installer Name", "installer_name"),
    FileColumn("Module Manufacturer #1", "module_manufacturer_1"),
    FileColumn("Module Manufacturer #2", "module_manufacturer_2"),
    FileColumn("Module Manufacturer #3", "module_manufacturer_3"),
    FileColumn("Battery System", "battery_system", INT),
    FileColumn("Feed-in Tariff (Annual Payment)", "feedin_tariff", DOUBLE),
    FileColumn("Customer Segment", "customer_segment"),
    FileColumn("Self-Installed", "self_installed", INT),
)

SALES_HEADER_ROWS = 3
SALES_COLUMNS = (
    FileColumn("Utility Characteristics / Data Year", "data_year", INT),
    FileColumn("Utility Characteristics / Utility Number", "utility_number", BIGINT),
    FileColumn("Utility Characteristics / Utility Name", "utility_name"),
    FileColumn("Utility Characteristics / Service Type", "service_type"),
    FileColumn("Utility Characteristics / State", "state"),
    FileColumn("Utility Characteristics / Ownership", "ownership"),
    FileColumn("RESIDENTIAL / Revenues / Thousand Dollars", "res_revenue_kusd", DOUBLE),
    FileColumn("RESIDENTIAL / Sales / Megawatthours", "res_sales_mwh", DOUBLE),
    FileColumn("RESIDENTIAL / Customers / Count", "res_customers", DOUBLE),
)

_REJECT_COLUMNS = ("file_name", "problem", "record")


def postal_master(files: DataFrame) -> DataFrame:
    """Parse and validate the postal master CSV files into the ``raw_zipcodes`` schema.

    All other sources are validated against a broadcast of this table, so the job fails on a
    malformed record, a duplicate zip, or a zip that is not one to five digits.
    """
    error_message = format_string("postal master %s: %s", "file_name", "problem")
    master = materialize(
        parse_csv(files, POSTAL_COLUMNS)
        .filter(assert_true(isnull("problem"), error_message).isNull())
        .withColumn("decommissioned", col("decommissioned").try_cast("boolean"))
        .drop(*_REJECT_COLUMNS)
    )
    raw_zip = col("zipcode")
    zips = master.select(
        when(raw_zip.rlike(r"\A[0-9]+\z"), zero_fill(raw_zip)).alias("zip_code")
    )
    report_checks(
        check_unique_keys(zips, "postal master", "zip_code", ZIP_LENGTH), strict=True
    )
    return master


def _ignore_cast_errors(records: DataFrame) -> DataFrame:
    is_malformed = col("problem").isin(WRONG_FIELD_COUNT, BAD_ENCODING)
    return records.withColumn("problem", when(is_malformed, col("problem")))


def parse_postal_records(files: DataFrame) -> DataFrame:
    """Parse postal files and zero-pad the zips, without the validation of `postal_master`.

    Non-numeric coordinates and flags other than true or false become null and are not rejected.
    """
    flag = lower("decommissioned")
    normalized_columns = {
        "zipcode": zero_fill(col("zipcode")),
        "decommissioned": when(flag.isin("true", "false"), flag == "true"),
    }
    return _ignore_cast_errors(parse_csv(files, POSTAL_COLUMNS)).withColumns(
        normalized_columns
    )


def lookup_records(files: DataFrame) -> DataFrame:
    """Parse lookup files. Invalid numbers become null; only malformed records are flagged."""
    return _ignore_cast_errors(parse_csv(files, LOOKUP_COLUMNS))


def install_records(files: DataFrame, keep_headers: bool = False) -> DataFrame:
    """Parse install files, flagging records with a wrong field count or an invalid number."""
    return parse_csv(files, INSTALL_COLUMNS, INSTALL_ENCODING, keep_headers)


def sales_records(files: DataFrame) -> DataFrame:
    """Parse sales workbooks, dropping footnotes and empty rows and flagging unreadable files."""
    rows = parse_workbooks(files, SALES_COLUMNS, SALES_HEADER_ROWS)
    records = rows.filter(isnotnull("data_year") | isnotnull("problem"))
    return records.withColumn("record", lit(None).cast("string"))


def accepted(records: DataFrame) -> DataFrame:
    """Return the records that parsed without errors."""
    return records.filter(isnull("problem")).drop("problem", "record")


def rejected(records: DataFrame) -> DataFrame:
    """Return the file name, error and raw text of each record that failed to parse."""
    return records.filter(isnotnull("problem")).select(*_REJECT_COLUMNS)


@dataclass(frozen=True)
class LandedDelivery:
    """The accepted rows and rejected records of a parsed and stored delivery."""

    rows: DataFrame
    rejects: DataFrame


def land_records(records: DataFrame, folder: str, log_label: str) -> LandedDelivery:
    """Write records to a new folder, partitioned by outcome, and log rejects as ``log_label``.

    The source files are decoded only once, however often the rows are read afterwards.
    """
    is_valid = isnull("problem")
    classified = records.withColumn(
        "outcome", when(is_valid, "accepted").otherwise("rejected")
    )
    classified.write.partitionBy("outcome").parquet(folder)
    stored = records.sparkSession.read.schema(classified.schema).parquet(folder)
    landed = LandedDelivery(
        accepted(stored.filter(col("outcome") == "accepted").drop("outcome")),
        rejected(stored.filter(col("outcome") == "rejected")),
    )
    log_findings(
        landed.rejects, landed.rejects.count(), log_label, f"{folder}/outcome=rejected"
    )
    return landed


def scan_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Read the utility-to-zip CSV files, whose schemas differ, into one typed table.

    ``path`` is an optional folder to read instead of the ``bridge_files`` archive.
    """
    files = read_csv_files(spark, path or table_path(data_dir, "bridge_files"))
    return accepted(lookup_records(files))


def scan_csv_parts(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read the Latin-1 install CSV files into one typed table, quarantining malformed records.

    ``path`` is an optional folder to read instead of the ``install_files`` archive.
    """
    records = install_records(
        read_csv_files(spark, path or table_path(data_dir, "install_files"))
    )
    return land_records(
        records, scratch_folder(spark, "installs"), "rejected install records"
    ).rows


def scan_postal_master(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read the postal master CSV files into one typed table, quarantining malformed records.

    ``path`` is an optional file or folder to read instead of the ``postal_files`` archive.
    """
    records = parse_postal_records(
        read_csv_files(spark, path or table_path(data_dir, "postal_files"))
    )
    return land_records(
        records, scratch_folder(spark, "postal"), "rejected postal records"
    ).rows


def scan_workbooks(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read the sales workbooks into one flat, typed table, logging unreadable files by name.

    ``path`` is an optional folder to read instead of the ``sales_workbooks`` archive.
    """
    records = sales_records(
        read_files(spark, path or table_path(data_dir, "sales_workbooks"))
    )
    return land_records(
        records, scratch_folder(spark, "sales"), "unreadable workbooks"
    ).rows


def delivery_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rejected records and unreadable workbooks, to report to their publishers."""
    parsers = {
        "bridge_files": lookup_records,
        "install_files": install_records,
        "sales_workbooks": sales_records,
    }
    return union_all(
        rejected(parse(read_files(spark, table_path(data_dir, name)))).select(
            lit(name).alias("delivery"), "*"
        )
        for name, parse in parsers.items()
    )
