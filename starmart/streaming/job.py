"""Base class for checkpointed, resumable streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.stages import zipcode_dim
from starmart.runtime import scratch_folder

# Reports are accepted however late they arrive, so no watermark can evict state. RocksDB keeps that
# state on executor disks instead of the heap. Explicit session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults. A query copies them when it starts."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes from them.

    After a restart Spark replays the unfinished batch, so ``store`` must be idempotent.
    """

    output_mode = "update"

    def __init__(self, zipcodes: DataFrame, folder: str):
        self.spark = zipcodes.sparkSession
        self.zipcodes = zipcodes
        self.folder = folder

    @classmethod
    def in_scratch(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a job in a new scratch folder, using the ZIP code dimension from ``data_dir``."""
        return cls(zipcode_dim(spark, data_dir), scratch_folder(spark, "stream"))

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result stored so far. Safe to read while the stream is running."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the stream with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.store)
        )
        with _state_settings(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()
