"""Read the warehouse's six raw source tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import SOURCE_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``. It may be one Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw source with its declared schema."""
    return spark.read.schema(SOURCE_TABLES[name]).parquet(table_path(data_dir, name))


class Sources:
    """Raw source tables by name, loaded lazily on first access.

    DataFrames passed as keyword arguments, such as ``raw_census=df``, override the tables in
    ``data_dir``. Use this to supply a build with data from files or a database.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, **overrides: DataFrame
    ):
        if unknown := overrides.keys() - SOURCE_TABLES.keys():
            raise ValueError(f"unknown sources: {sorted(unknown)}")
        self.spark = spark
        self._data_dir = data_dir
        self._frames = overrides

    def replacing(self, **overrides: DataFrame) -> "Sources":
        """Return a copy with the given sources overridden."""
        return Sources(self.spark, self._data_dir, **(self._frames | overrides))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._data_dir is None:
                raise KeyError(
                    f"{name} was not given and there is no data folder to read it from"
                )
            self._frames[name] = read_source(self.spark, self._data_dir, name)
        return self._frames[name]
