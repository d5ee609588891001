"""Register source tables in the Spark catalog and build a data dictionary from its metadata."""

import json
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from starmart.runtime import scratch_folder
from starmart.schemas import SOURCE_TABLES
from starmart.sources.database import Database, describe_columns
from starmart.sources.tables import table_path
from starmart.storage.folders import qualified_path

_DATA_DICTIONARY_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "column_name": pa.string(),
        "position": pa.int32(),
        "data_type": pa.string(),
        "is_nullable": pa.bool_(),
        "description": pa.string(),
    }
)


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a catalog database at ``location`` if missing. Spark's default may be a local path."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
        {"name": database, "folder": qualified_path(spark, location)},
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists, leaving its data files in place."""
    if _get_external_location(spark, name):
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})


def _get_external_location(spark: SparkSession, name: str) -> str | None:
    """Return an external table's location, or None if the table does not exist.

    Raises ValueError for other table types, since dropping them would delete their data.
    """
    if not spark.catalog.tableExists(name):
        return None
    describe_df = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
    )
    metadata = json.loads(describe_df.first()[0])
    if metadata["type"] != "EXTERNAL":
        raise ValueError(
            f"{name} exists and is not an external table; choose another database"
        )
    return metadata["location"]


def register_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Register ``path`` as an external Parquet table, refreshing or replacing an existing one."""
    path = qualified_path(spark, path)
    if _get_external_location(spark, name) == path:
        spark.catalog.refreshTable(name)
    else:
        drop_table(spark, name)
        spark.catalog.createTable(name, path, "parquet", schema)


def register_sources(spark: SparkSession, data_dir: str, database: str) -> None:
    """Register the raw source tables with their Parquet schemas and declared column comments."""
    create_database(spark, database, scratch_folder(spark, "catalog"))
    for table, declared_schema in SOURCE_TABLES.items():
        path = table_path(data_dir, table)
        column_metadata = {field.name: field.metadata for field in declared_schema}
        fields = [
            StructField(
                field.name,
                field.dataType,
                field.nullable,
                column_metadata.get(field.name),
            )
            for field in spark.read.parquet(path).schema
        ]
        register_table(spark, f"{database}.{table}", path, StructType(fields))


def list_columns(
    spark: SparkSession, database: str, tables: Iterable[str]
) -> DataFrame:
    """Return one row per column of the given tables, using only catalog metadata."""
    columns = [
        {
            "table_name": table.lower(),
            "column_name": field.name.lower(),
            "position": position,
            "data_type": field.dataType.simpleString(),
            "is_nullable": field.nullable,
            "description": field.metadata.get("comment"),
        }
        for table in tables
        for position, field in enumerate(
            spark.table(f"{database}.{table}").schema, start=1
        )
    ]
    return spark.createDataFrame(pa.Table.from_pylist(columns, _DATA_DICTIONARY_SCHEMA))


def list_remote_columns(
    spark: SparkSession, database: Database, tables: Iterable[str]
) -> DataFrame:
    """Like ``list_columns``, but for an external database, using its native type names."""
    columns = [
        column
        for table in tables
        for column in describe_columns(spark, database, table)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(columns, _DATA_DICTIONARY_SCHEMA))
