"""Incrementally maintain the fact table's install metrics from the report stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, lit, when

from starmart.operators.aggregate import mode_from_counts
from starmart.operators.combine import union_all
from starmart.plans.installs import (
    clean_reports,
    means_from_totals,
    report_totals,
    summed_totals,
)
from starmart.sources.tables import table_path
from starmart.storage.keyed_table import KeyedTable
from starmart.streaming.feeds import report_feed
from starmart.streaming.job import StreamJob

_SCHEMA = """zip_code string, install_rows bigint, battery_system_fraction double,
    mean_annual_feedin_tariff double, primary_installer_name string,
    primary_installer_rows bigint"""


class ZipMetricsStream(StreamJob):
    """Maintain install metrics per zip code, with a per-batch cost independent of history size.

    The state holds running totals per zip code and per (zip code, installer). Counts only increase,
    so the new primary installer is either the stored one or an installer in the current batch.
    """

    def __init__(self, zipcodes: DataFrame, folder: str):
        super().__init__(zipcodes, folder)
        self.table = KeyedTable(self.spark, f"{folder}/metrics", _SCHEMA, ["zip_code"])

    def transform(self, feed: DataFrame) -> DataFrame:
        # Count each report toward both its zip code total (null installer name) and its installer.
        installer = col("installer_name")
        zip_total_key = lit(None).cast("string")
        rollup_keys = explode(array_distinct(array(zip_total_key, installer)))
        installs = clean_reports(feed, self.zipcodes, replace_markers=False)
        exploded = installs.withColumn("installer_name", rollup_keys)
        return exploded.groupBy("zip_code", installer).agg(*summed_totals())

    def store(self, batch: DataFrame, batch_id: int) -> None:
        installer = col("installer_name")
        row_count = col("install_rows")
        primary_installers = self.table.read().select(
            "zip_code",
            col("primary_installer_name").alias("installer_name"),
            col("primary_installer_rows").alias("install_rows"),
        )
        zip_totals = (
            union_all([batch, primary_installers])
            .groupBy("zip_code")
            .agg(
                *[
                    F.max(when(installer.isNull(), col(c))).alias(c)
                    for c in report_totals()
                ],
                mode_from_counts(installer, row_count).alias("primary_installer_name"),
                F.max(when(installer.isNotNull(), row_count)).alias(
                    "primary_installer_rows"
                ),
            )
        )
        self.table.upsert(
            zip_totals.filter(row_count.isNotNull()).select("*", *means_from_totals())
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("primary_installer_rows")


def stream_installs_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update battery fraction, mean tariff and primary installer per zip code as reports arrive."""
    feed = report_feed(spark, table_path(data_dir, "raw_installs"))
    return ZipMetricsStream.in_scratch(spark, data_dir).catch_up(feed)
