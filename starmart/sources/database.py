"""Read from and append to external SQL databases over JDBC, and read SQLite files."""

import sqlite3
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

_ROWS_PER_ROUND_TRIP = 10_000


@dataclass(frozen=True)
class Database:
    """A JDBC URL that every executor can reach, with connection properties such as ``user``."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class SqliteFile:
    """A SQLite database file, which must be mounted at this path on every executor."""

    path: str


def _to_sql_literal(value: str | int) -> str:
    return (
        "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    )


def range_predicates(column: str, split_points: Sequence[str | int]) -> list[str]:
    """Build predicates that range-partition all rows, including null keys, at ``split_points``."""
    bounds = [_to_sql_literal(point) for point in sorted(set(split_points))]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *[f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)],
        f"{column} >= {bounds[-1]}",
    ]


def _read_sqlite(
    spark: SparkSession,
    database: SqliteFile,
    subquery: str,
    predicates: Sequence[str] | None,
    schema: StructType,
) -> DataFrame:
    """Read a subquery aliased as ``selection``, using one task per predicate."""
    uri = f"{Path(database.path).absolute().as_uri()}?mode=ro"
    # SQLite treats an unknown quoted identifier as a string literal unless it is qualified.
    columns = ", ".join(f'selection."{name}"' for name in schema.names)
    query = f"SELECT {columns} FROM {subquery}"
    statements = (
        [f"{query} WHERE {pred}" for pred in predicates] if predicates else [query]
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches):
        with closing(sqlite3.connect(uri, uri=True)) as connection:
            for index in (n for batch in batches for n in batch["id"].to_pylist()):
                cursor = connection.execute(statements[index])
                while rows := cursor.fetchmany(_ROWS_PER_ROUND_TRIP):
                    # Unlike direct conversion, a cast fails rather than truncating a float to int.
                    yield pa.record_batch(
                        list(zip(*rows)), names=arrow_schema.names
                    ).cast(arrow_schema)

    return spark.range(len(statements), numPartitions=len(statements)).mapInArrow(
        fetch_partition, schema
    )


def read_query(
    spark: SparkSession,
    database: Database | SqliteFile,
    sql: str,
    split_column: str | None = None,
    split_points: Sequence[str | int] = (),
    sqlite_schema: StructType | None = None,
) -> DataFrame:
    """Push a SELECT down to the database and return the result with lowercase column names.

    With ``split_points`` on a ``split_column`` of the result, each range is read by a separate
    task. Unlike Spark's ``partitionColumn``, this also supports string keys such as zip codes.
    SQLite does not report result types, so a `SqliteFile` requires ``sqlite_schema``.
    """
    if bool(split_column) != bool(split_points):
        raise ValueError("give both split_column and split_points, or neither")
    subquery = f"({sql.strip().removesuffix(';')}) selection"
    predicates = range_predicates(split_column, split_points) if split_column else None
    if isinstance(database, SqliteFile):
        if sqlite_schema is None:
            raise ValueError(
                "give sqlite_schema, as SQLite does not report a result's types"
            )
        df = _read_sqlite(spark, database, subquery, predicates, sqlite_schema)
    else:
        properties = {"fetchsize": str(_ROWS_PER_ROUND_TRIP), **database.properties}
        df = spark.read.jdbc(
            database.url, subquery, predicates=predicates, properties=properties
        )
    return df.toDF(*[name.lower() for name in df.columns])


@contextmanager
def _jdbc_connection(spark: SparkSession, database: Database) -> Iterator:
    """Open a JDBC connection on the driver for operations that Spark has no API for."""
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    with closing(connection):
        yield connection


def _normalize_identifier(metadata, name: str) -> str:
    """Convert an unquoted identifier to the case that the database stores it in."""
    if metadata.storesUpperCaseIdentifiers():
        return name.upper()
    return name.lower() if metadata.storesLowerCaseIdentifiers() else name


def _resolve_table_identifier(connection, table: str) -> tuple[None, str, str]:
    """Return the ``(catalog, schema, name)`` tuple expected by JDBC metadata calls."""
    schema, _, name = _normalize_identifier(connection.getMetaData(), table).rpartition(
        "."
    )
    return None, schema or connection.getSchema(), name


def describe_columns(
    spark: SparkSession, database: Database, table: str
) -> Iterator[dict]:
    """Yield each column's metadata from the database catalog without reading any table rows."""
    with _jdbc_connection(spark, database) as connection:
        identifier = _resolve_table_identifier(connection, table)
        result_set = connection.getMetaData().getColumns(*identifier, "%")
        while result_set.next():
            # JDBC treats the table name as a LIKE pattern, where "_" matches any character.
            if result_set.getString("TABLE_NAME") == identifier[-1]:
                yield {
                    "table_name": table.lower(),
                    "column_name": result_set.getString("COLUMN_NAME").lower(),
                    "position": result_set.getInt("ORDINAL_POSITION"),
                    "data_type": result_set.getString("TYPE_NAME").lower(),
                    "is_nullable": result_set.getString("IS_NULLABLE") != "NO",
                    "description": result_set.getString("REMARKS") or None,
                }


def read_table(spark: SparkSession, database: Database, table: str) -> DataFrame:
    """Read a table over JDBC. Spark prunes unused columns from the query."""
    properties = {"fetchsize": str(_ROWS_PER_ROUND_TRIP), **database.properties}
    return spark.read.jdbc(database.url, table, properties=properties)


def create_keyed_table(
    spark: SparkSession,
    database: Database,
    table: str,
    schema: StructType,
    replace: bool = False,
) -> None:
    """Create a table with its first column as the primary key, using the database's native types.

    Non-nullable columns in ``schema`` are NOT NULL, and VARCHAR if they are strings, since not
    every database can index its default text type. With ``replace``, an existing table is dropped
    first. Otherwise its rows are preserved and the primary key is added if missing.
    """
    varchar_cols = [
        f.name for f in schema if not f.nullable and isinstance(f.dataType, StringType)
    ]
    properties = dict(database.properties)
    if varchar_cols:
        properties["createTableColumnTypes"] = ", ".join(
            f"{n} VARCHAR(255)" for n in varchar_cols
        )
    empty_df = spark.createDataFrame(to_arrow_schema(schema).empty_table(), schema)
    empty_df.write.jdbc(
        database.url, table, "overwrite" if replace else "ignore", properties
    )
    with _jdbc_connection(spark, database) as connection:
        metadata = connection.getMetaData()
        if not metadata.getPrimaryKeys(
            *_resolve_table_identifier(connection, table)
        ).next():
            quote = metadata.getIdentifierQuoteString()
            statement = (
                f"ALTER TABLE {table} ADD PRIMARY KEY ({quote}{schema.names[0]}{quote})"
            )
            connection.createStatement().executeUpdate(statement)


def append_rows(df: DataFrame, database: Database, table: str) -> None:
    """Append rows by column name using batched INSERTs, creating the table if it does not exist.

    Each task is one transaction. If its executor is lost right after the commit, the task retry
    inserts duplicates; the primary key from `create_keyed_table` turns that into an error.
    """
    properties = {"batchsize": str(_ROWS_PER_ROUND_TRIP), **database.properties}
    df.write.jdbc(database.url, table, mode="append", properties=properties)
