"""Manage the four star schema tables in the Spark catalog."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, count_distinct, lit, raise_error

from starmart.operators.clean import conform_schema
from starmart.operators.combine import union_all
from starmart.operators.numbering import add_surrogate_key
from starmart.runtime import run_concurrently, scratch_folder
from starmart.schemas import IDENTITY_COLUMN, STAR_TABLES, staged_schema
from starmart.sources.catalog import create_database, drop_table, register_table
from starmart.storage.csv_export import read_staged
from starmart.storage.folders import VersionedFolder, make_folder, read_parquet


class Warehouse:
    """Parquet tables registered in the catalog ``database`` and stored under ``location``.

    The location is the source of truth for which files are current, so a later session can reopen
    the warehouse with ``loaded`` even without a persistent catalog. Warehouses may share a
    ``database``: each reads and writes its own files and re-registers its tables before running
    SQL.
    """

    def __init__(self, spark: SparkSession, location: str, database: str = "starmart"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database
        self._generations = VersionedFolder(spark, f"{self.location}/tables")
        self._loading: str | None = None

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Self:
        """Create an isolated warehouse with a unique database in the shared scratch folder."""
        return cls(
            spark, scratch_folder(spark, "warehouse"), f"starmart_{uuid.uuid4().hex}"
        )

    @classmethod
    def loaded(
        cls, spark: SparkSession, location: str, database: str = "starmart"
    ) -> Self:
        """Open the existing warehouse at ``location``."""
        warehouse = cls(spark, location, database)
        if warehouse._generations.latest() is None:
            raise FileNotFoundError(f"no warehouse has been built in {location}")
        warehouse.create_tables()
        return warehouse

    def table(self, name: str) -> DataFrame:
        """Read a star schema table."""
        return read_parquet(
            self.spark, [f"{self._generation()}/{name}"], STAR_TABLES[name]
        )

    def drop_tables(self) -> None:
        """Drop the tables if they exist. Tables created afterwards start in an empty folder."""
        for name in STAR_TABLES:
            drop_table(self.spark, self._qualified(name))
        self._start_empty()

    def create_tables(self) -> None:
        """Register the tables and their schemas in the catalog, preserving existing data."""
        path = self._generation()
        create_database(self.spark, self.database, f"{self.location}/catalog")
        for name, schema in STAR_TABLES.items():
            register_table(self.spark, self._qualified(name), f"{path}/{name}", schema)

    @contextmanager
    def replacing_tables(self) -> Iterator[None]:
        """Atomically replace all four tables if the block succeeds.

        Inside the block the tables start empty, while other readers still see the old data.
        """
        with self._new_generation() as self._loading:
            try:
                yield
            finally:
                self._loading = None
        self.create_tables()

    def insert_rows(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows to the tables, matching columns by name. Each table commits independently."""
        append = partial(self._append, self._generation())
        run_concurrently(
            self.spark, *[partial(append, *table) for table in tables.items()]
        )

    def bulk_load(self, folders: Mapping[str, str]) -> None:
        """Append staged CSVs by column position. A malformed record fails its table's load."""
        self.insert_rows(
            {
                name: read_staged(self.spark, folder, staged_schema(name))
                for name, folder in folders.items()
            }
        )

    def table_sizes(self) -> DataFrame:
        """Return each table's ``row_count`` and ``distinct_keys`` for load reconciliation."""
        return union_all(
            self.table(name).agg(
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                count_distinct(schema.names[0]).alias("distinct_keys"),
            )
            for name, schema in STAR_TABLES.items()
        )

    def sql(self, query: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run SQL with unqualified table names, binding ``parameters`` to ``:name`` markers."""
        self.create_tables()
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query, dict(parameters or {}))
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def _qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def _generation(self) -> str:
        current = self._generations.latest()
        return self._loading or (current.path if current else self._start_empty())

    @contextmanager
    def _new_generation(self) -> Iterator[str]:
        with self._generations.commit() as path:
            for name in STAR_TABLES:
                make_folder(self.spark, f"{path}/{name}")
            yield path

    def _start_empty(self) -> str:
        with self._new_generation() as path:
            return path

    def _append(self, generation_path: str, name: str, df: DataFrame) -> None:
        input_schema = staged_schema(name)
        table_schema = STAR_TABLES[name]
        key = input_schema.names[0]
        # Parquet tables accept NOT NULL without enforcing it.
        non_null_key = coalesce(key, raise_error(lit(f"{name}.{key} must not be null")))
        df = conform_schema(df, input_schema).withColumn(key, non_null_key)
        if IDENTITY_COLUMN in table_schema.names:
            stored_df = self.table(name)
            existing_df = stored_df if stored_df.inputFiles() else None
            df = add_surrogate_key(df, input_schema.names, IDENTITY_COLUMN, existing_df)
        df.select(table_schema.names).write.parquet(
            f"{generation_path}/{name}", mode="append"
        )
        if not self._loading and self.spark.catalog.tableExists(self._qualified(name)):
            self.spark.catalog.refreshTable(self._qualified(name))
