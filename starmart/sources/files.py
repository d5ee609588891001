"""Read input files as binary rows and resolve their columns by header."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    inline,
    lit,
    nullif,
    struct,
    substring_index,
)
from pyspark.sql.types import DataType

from starmart.functions.numbers import parse_as
from starmart.schemas import DELIVERED_FILES, STRING


@dataclass(frozen=True)
class FileColumn:
    """A mapping from a source file header to a target column name and type."""

    header: str
    name: str
    data_type: DataType = STRING

    def position(self, headers: Column) -> Column:
        """Return this column's 1-based position. Evaluate once per file, before exploding rows."""
        return nullif(array_position(headers, self.header), lit(0)).alias(
            f"_at_{self.name}"
        )

    def cell(self, cells: Column) -> Column:
        """Return the raw value at this column's ``position``, or null if the file lacks it."""
        return get(cells, col(f"_at_{self.name}").cast("int") - 1)

    def parse(self, text: Column) -> Column:
        """Parse ``text`` as the target type and alias it to ``name``. Invalid values are null."""
        return parse_as(text, self.data_type).alias(self.name)


def is_archive(path: str) -> bool:
    """Return whether ``path`` names a Parquet table of files rather than a folder of raw files."""
    return path.rstrip("/").endswith(".parquet")


def from_binary_files(binary_files_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's ``binaryFile`` source to ``file_name, file_bytes``."""
    return binary_files_df.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("content").alias("file_bytes"),
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder, glob or Parquet archive into one ``file_name, file_bytes`` row per file.

    Spark limits a binary value to 2 GB; ``read_csv_files`` has no such limit.
    """
    if is_archive(path):
        return spark.read.schema(DELIVERED_FILES).parquet(path)
    return from_binary_files(spark.read.format("binaryFile").load(path))


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Prevent downstream filters from being pushed below the projection of ``df``.

    Pushdown inlines the expressions that a filter references, which would reparse every record in
    a generated method too large to compile. A generator acts as an optimization barrier.
    """
    return df.select(inline(array(struct("*"))))
