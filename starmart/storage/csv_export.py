"""Export tables as CSV staging files that other warehouses can load and that round-trip exactly."""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import DoubleType, StructField, StructType

from starmart.runtime import run_concurrently
from starmart.storage.folders import (
    VersionedFolder,
    entry_names,
    qualified_path,
    write_text,
)

MANIFEST = "manifest.json"

# By default, Spark escapes quotes with a backslash, trims values on write, and drops NUL
# characters from quoted values on read.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable on read, so cap the size of each file.
_RECORDS_PER_FILE = 1_000_000


def _format_column(field: StructField) -> Column:
    value = col(field.name)
    if not isinstance(field.dataType, DoubleType):
        return value
    as_bigint = value.try_cast("bigint")
    formatted = when(value == as_bigint, as_bigint.cast("string")).otherwise(
        value.cast("string")
    )
    return formatted.alias(field.name)


def sink_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame to a new folder of UTF-8 CSV files, each with a header.

    Nulls and empty strings are both written as empty fields. Whole numbers have no decimal point.
    """
    writer = df.select([_format_column(field) for field in df.schema]).write
    writer.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(folder)


def read_staged(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read staged CSV files, applying ``schema`` by position. A malformed record fails the job."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(folder)


def export_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    location: str,
    audits: Sequence[Callable[[], object]] = (),
) -> dict[str, str]:
    """Write one CSV folder per table and return the folder paths by table name.

    The export atomically replaces the previous one once all tables are written. After the commit,
    ``manifest.json`` in ``location`` lists each table's new files for downstream loaders.
    ``audits`` run concurrently with the writes; if one raises, the previous export stays current.
    """
    with VersionedFolder(spark, location).commit() as path:
        folders = {name: f"{path}/{name}" for name in tables}
        write_tasks = [
            partial(sink_csv, tables[name], folders[name]) for name in tables
        ]
        run_concurrently(spark, *audits, *write_tasks)
    root = qualified_path(spark, path)
    files = {
        t: [f"{root}/{t}/{name}" for name in entry_names(spark, folders[t])]
        for t in tables
    }
    write_text(spark, f"{location}/{MANIFEST}", json.dumps(files, indent=2))
    return folders


def current_export(spark: SparkSession, location: str, table: str) -> str:
    """Return the path of a table's CSV folder in the latest committed export."""
    version = VersionedFolder(spark, location).latest()
    if version is None:
        raise FileNotFoundError(f"no complete export in {location}")
    return f"{version.path}/{table}"
