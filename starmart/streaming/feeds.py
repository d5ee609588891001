"""Streaming sources for install reports and files, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from starmart.schemas import DELIVERED_FILES, RAW_INSTALLS
from starmart.sources.files import is_archive

# Micro-batch input limit per core. Splits a backlog into batches that commit independently.
_BATCH_BYTES_PER_CORE = 1 << 30

_BINARY_FILES = "path string, modificationTime timestamp, length bigint, content binary"


def _build_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark skips files modified more than a week before the newest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)


def _as_glob(path: str) -> str:
    """Convert a path to a matching glob, since file stream sources reject single-file paths."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def report_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream install reports from a Parquet file or a landing folder of Parquet files."""
    return _build_stream_reader(spark, RAW_INSTALLS, files_per_batch).parquet(
        _as_glob(path)
    )


def file_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each new file in a folder, as its content may not fit in one value.

    A Parquet archive embeds the file contents and yields ``file_name, file_bytes`` instead.
    """
    if is_archive(path):
        return _build_stream_reader(spark, DELIVERED_FILES, files_per_batch).parquet(
            _as_glob(path)
        )
    reader = _build_stream_reader(spark, _BINARY_FILES, files_per_batch).format(
        "binaryFile"
    )
    return reader.load(path).select("path")
