"""Streaming ingestion of install CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, when
from pyspark.sql.types import StructField, StructType

from starmart.functions.zips import repair_zip
from starmart.operators.combine import union_all
from starmart.plans.deliveries import INSTALL_COLUMNS, install_records
from starmart.plans.places import broadcast_zip_lookup
from starmart.schemas import DELIVERED_FILES, STRING
from starmart.sources.csv_files import HEADER
from starmart.sources.large_csv import MAX_WHOLE_FILE_BYTES, read_csv_files
from starmart.sources.tables import table_path
from starmart.storage.folders import VersionedFolder, make_folder, read_parquet
from starmart.streaming.feeds import file_feed
from starmart.streaming.job import StreamJob

LOADED, BAD_ZIP, REJECTED = OUTCOMES = ("loaded", "bad_zip", "rejected")

_LOADED_SCHEMA = StructType(
    [
        StructField("file_name", STRING),
        *[StructField(c.name, c.data_type) for c in INSTALL_COLUMNS],
    ]
)
_QUARANTINE_SCHEMA = StructType(
    [*_LOADED_SCHEMA, StructField("problem", STRING), StructField("record", STRING)]
)
_FILE_AUDIT_SCHEMA = "file_name string, " + ", ".join(
    f"{name}_records bigint" for name in OUTCOMES
)


class InstallFileLoader(StreamJob):
    """Appends valid records to a table, quarantines the rest, and writes per-file audit counts.

    All three outputs commit atomically under the batch ID, so each file is loaded exactly once.
    Files larger than ``whole_file_bytes`` are split across multiple tasks.
    """

    output_mode = "append"

    def __init__(
        self,
        zipcodes: DataFrame,
        folder: str,
        whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    ):
        super().__init__(zipcodes, folder)
        self._whole_file_bytes = whole_file_bytes
        self.batches = VersionedFolder(self.spark, f"{folder}/batches")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.batches.has(str(batch_id)):
            return
        # Keep header rows so that files with no records still get an audit row.
        records = self._with_outcome(
            install_records(self._files(batch_df), keep_headers=True)
        )
        with self.batches.commit(str(batch_id)) as path:
            records.write.partitionBy("outcome").parquet(f"{path}/records")
            for outcome in OUTCOMES:
                make_folder(self.spark, f"{path}/records/outcome={outcome}")
            written_df = read_parquet(self.spark, [f"{path}/records"], records.schema)
            counts = [
                count_if(col("outcome") == o).alias(f"{o}_records") for o in OUTCOMES
            ]
            written_df.groupBy("file_name").agg(*counts).write.parquet(
                f"{path}/accounts"
            )

    def result(self) -> DataFrame:
        return self.batches.read_all("accounts", _FILE_AUDIT_SCHEMA)

    def loaded(self) -> DataFrame:
        """Return all loaded records, with normalized ZIP codes."""
        return self.batches.read_all(f"records/outcome={LOADED}", _LOADED_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Return all quarantined records as delivered, with their file name and ``problem``."""
        return union_all(
            self.batches.read_all(f"records/outcome={outcome}", _QUARANTINE_SCHEMA)
            for outcome in (BAD_ZIP, REJECTED)
        )

    def _files(self, batch_df: DataFrame) -> DataFrame:
        if "path" not in batch_df.columns:
            return batch_df
        # This collects only Spark's file listing for the batch; no file content is read.
        if paths := [row.path for row in batch_df.collect()]:
            return read_csv_files(batch_df.sparkSession, paths, self._whole_file_bytes)
        return read_parquet(batch_df.sparkSession, [], DELIVERED_FILES)

    def _with_outcome(self, df: DataFrame) -> DataFrame:
        zips_df = broadcast_zip_lookup(
            self.zipcodes.select(col("zip_code").alias("valid_zip"))
        )
        is_valid = isnull("problem")
        has_zip = isnotnull("valid_zip")
        outcome_columns = {
            "outcome": (
                when(col("problem") == HEADER, HEADER)
                .when(~is_valid, REJECTED)
                .when(has_zip, LOADED)
                .otherwise(BAD_ZIP)
            ),
            "problem": coalesce("problem", when(~has_zip, "zip is not valid")),
            "zip_code": when(is_valid & has_zip, col("valid_zip")).otherwise(
                col("zip_code")
            ),
        }
        joined_df = df.join(
            zips_df, repair_zip(col("zip_code")) == col("valid_zip"), "left"
        )
        return joined_df.withColumns(outcome_columns).drop("valid_zip")


def stream_install_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest install CSV files as they arrive and count loaded and quarantined records per file."""
    stream_df = file_feed(spark, table_path(data_dir, "install_files"))
    return InstallFileLoader.in_scratch(spark, data_dir).catch_up(stream_df)
