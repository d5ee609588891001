"""Count distinct reports per state and month in a stream with duplicate and late rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from starmart.functions.dates import utc_month
from starmart.plans.installs import is_residential, with_normalized_zips
from starmart.plans.places import join_city_and_state
from starmart.sources.tables import table_path
from starmart.storage.keyed_table import KeyedTable
from starmart.streaming.feeds import report_feed
from starmart.streaming.job import StreamJob
from starmart.streaming.totals import apply_increments_once

_SCHEMA = """state_name string, month_start date, reports bigint, residential_reports bigint,
    battery_reports bigint"""


class MonthlyReportsStream(StreamJob):
    """Counts each report once in the UTC month it was sent, even if it is late or redelivered.

    Deduplicates with an aggregation because ``dropDuplicates`` would send all copies of a report
    to one task. The aggregation combines duplicates before the shuffle and tracks the first and
    last batch containing each report. A report is new if the two are the same.
    """

    def __init__(self, zipcodes: DataFrame, folder: str):
        super().__init__(zipcodes, folder)
        keys = ["state_name", "month_start"]
        self.table = KeyedTable(self.spark, f"{folder}/months", _SCHEMA, keys)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        reports = join_city_and_state(
            with_normalized_zips(stream_df), self.zipcodes, ["state_name"]
        ).select(
            "report_id",
            "state_name",
            utc_month(col("reported_at")).alias("month_start"),
            is_residential().alias("is_residential"),
            (col("battery_system") == 1).alias("has_battery"),
        )
        # In a stream, current_timestamp() is the batch time, which is checkpointed for replays.
        timestamped_df = reports.withColumn("batch_time", current_timestamp())
        is_new = F.min("batch_time") == F.max("batch_time")
        return timestamped_df.groupBy(reports.columns).agg(is_new.alias("is_new"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.filter("is_new").select(
            *self.table.keys,
            lit(1).alias("reports"),
            col("is_residential")
            .eqNullSafe(True)
            .cast("int")
            .alias("residential_reports"),
            col("has_battery").eqNullSafe(True).cast("int").alias("battery_reports"),
        )
        if not apply_increments_once(self.table, increments, batch_id):
            # Spark commits a batch's state only if the batch is consumed, even on a replay.
            batch_df.count()

    def result(self) -> DataFrame:
        return self.table.read()


def stream_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct install reports per state and month, handling duplicate and late rows."""
    stream_df = report_feed(spark, table_path(data_dir, "raw_installs"))
    return MonthlyReportsStream.in_scratch(spark, data_dir).catch_up(stream_df)
