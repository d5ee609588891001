"""Read sources from an external database and publish the star schema to one."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from starmart.operators.clean import conform_schema
from starmart.operators.combine import join_null_safe, union_all
from starmart.operators.numbering import add_surrogate_key
from starmart.plans.places import (
    CENSUS_METRICS,
    ROOFTOP_SELECT_LIST,
    census_select_list,
)
from starmart.runtime import materialize, run_concurrently
from starmart.schemas import (
    IDENTITY_COLUMN,
    SOURCE_TABLES,
    STAR_TABLES,
    ZIP_COLUMNS,
    staged_schema,
)
from starmart.sources.database import (
    Database,
    SqliteFile,
    append_rows,
    create_keyed_table,
    read_query,
    read_table,
)
from starmart.storage.folders import read_parquet
from starmart.storage.warehouse import Warehouse

# String boundaries that split the zips into four range partitions for parallel reads.
_ZIP_SPLIT_POINTS = ("25", "50", "75")

# Projections pushed down to the database; a build needs nothing else from these sources.
_PUSHDOWN_SELECT_LISTS = {
    "raw_census": census_select_list(),
    "raw_rooftops": ROOFTOP_SELECT_LIST,
}

_CENSUS_EXTRACT_SCHEMA = StructType(
    [
        StructField("geo_id", StringType()),
        *[StructField(n, DoubleType()) for n in CENSUS_METRICS],
    ]
)


def extract_census(
    spark: SparkSession, database: Database | SqliteFile, table: str
) -> DataFrame:
    """Read census metrics per ``geo_id``, pushing the projection and sums down to the database."""
    sql = f"SELECT {', '.join(census_select_list())} FROM {table}"
    return read_query(
        spark, database, sql, "geo_id", _ZIP_SPLIT_POINTS, _CENSUS_EXTRACT_SCHEMA
    )


def fetch_sources(
    spark: SparkSession, database: Database, tables: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read each source from the database table that ``tables`` maps it to, keyed by source name.

    The census and rooftop projections are pushed down, so only their results are transferred. Rows
    are materialized, so a build queries each table once and sees a single snapshot of it.
    """

    def fetch_source(source: str) -> DataFrame:
        source_schema = SOURCE_TABLES[source]
        zip_column = ZIP_COLUMNS.get(source)
        select_list = _PUSHDOWN_SELECT_LISTS.get(source, source_schema.names)
        sql = f"SELECT {', '.join(select_list)} FROM {tables[source]}"
        df = read_query(
            spark, database, sql, zip_column, _ZIP_SPLIT_POINTS if zip_column else ()
        )
        schema = read_parquet(spark, [], source_schema).selectExpr(*select_list).schema
        return materialize(conform_schema(df, schema))

    return dict(
        zip(
            tables,
            run_concurrently(
                spark, *[partial(fetch_source, source) for source in tables]
            ),
        )
    )


def _get_target_schema(table: str) -> StructType:
    """Return a star table's schema with the primary key and ``zip_code`` marked non-nullable."""
    schema = STAR_TABLES[table]
    required = (schema.names[0], "zip_code")
    return StructType(
        [StructField(f.name, f.dataType, f.name not in required) for f in schema]
    )


def _get_rows_to_append(
    warehouse: Warehouse, database: Database
) -> dict[str, DataFrame]:
    """Return all facts with new surrogate keys, and the dimension rows missing from the database.

    Installers are matched by name because every build regenerates their ids.
    """

    def read_published(table: str, *columns: str) -> DataFrame:
        return materialize(
            read_table(warehouse.spark, database, table).select(*columns)
        )

    join_keys = ["installer_name"]
    source_installers = warehouse.table("installer")
    existing_installers = read_published("installer", "installer_id", *join_keys)
    unmatched = join_null_safe(
        source_installers, existing_installers.select(join_keys), join_keys, "left_anti"
    ).drop("installer_id")
    new_installers = add_surrogate_key(
        unmatched, join_keys, "installer_id", existing=existing_installers
    )
    id_lookup = (
        union_all([existing_installers, new_installers])
        .groupBy(join_keys)
        .agg(F.min("installer_id").alias("new_id"))
    )
    is_primary = col("primary_installer_id") == col("installer_id")
    columns = staged_schema("solar_metrics").names
    facts = (
        warehouse.table("solar_metrics")
        .join(
            join_null_safe(source_installers, id_lookup, join_keys), is_primary, "left"
        )
        .withColumn("primary_installer_id", col("new_id"))
        .select(columns)
    )
    existing_fact_ids = read_published("solar_metrics", IDENTITY_COLUMN)
    new_zip_rows = {
        table: warehouse.table(table).join(
            read_published(table, "zip_code"), "zip_code", "left_anti"
        )
        for table in ("zipcodes", "utility")
    }
    new_facts = add_surrogate_key(
        facts, columns, IDENTITY_COLUMN, existing=existing_fact_ids
    )
    return new_zip_rows | {"installer": new_installers, "solar_metrics": new_facts}


def publish(warehouse: Warehouse, database: Database, append: bool = False) -> None:
    """Write the four star tables to a database, recreating the target tables with primary keys.

    With ``append``, existing rows are left unchanged. Facts are inserted with new surrogate keys,
    along with any zips, utilities and installers missing from the database.
    """
    for table in STAR_TABLES:
        create_keyed_table(
            warehouse.spark,
            database,
            table,
            _get_target_schema(table),
            replace=not append,
        )
    full_tables = {table: warehouse.table(table) for table in STAR_TABLES}
    for table, df in (
        _get_rows_to_append(warehouse, database) if append else full_tables
    ).items():
        append_rows(df, database, table)
