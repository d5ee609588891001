"""Track when each installer first appeared in each city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from starmart.functions.missing import is_valid_text
from starmart.plans.installs import REPORT_ORDER, with_normalized_zips
from starmart.plans.places import join_city_and_state
from starmart.schemas import CITY_KEY
from starmart.sources.tables import table_path
from starmart.storage.keyed_table import KeyedTable
from starmart.streaming.feeds import report_feed
from starmart.streaming.job import StreamJob

_SCHEMA = """city_name string, state_name string, installer_name string,
    first_reported_at timestamp, first_report_id bigint, first_zip string"""


class NewCompetitorsStream(StreamJob):
    """Tracks the earliest report per city and installer, including late-arriving reports."""

    def __init__(self, zipcodes: DataFrame, folder: str):
        super().__init__(zipcodes, folder)
        self.table = KeyedTable(
            self.spark, f"{folder}/entries", _SCHEMA, [*CITY_KEY, "installer_name"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        reports = with_normalized_zips(
            stream_df.filter(is_valid_text(col("installer_name")))
        )
        first_report = F.min(struct(*REPORT_ORDER, "zip_code"))
        return (
            join_city_and_state(reports, self.zipcodes)
            .groupBy(self.table.keys)
            .agg(
                first_report["reported_at"].alias("first_reported_at"),
                first_report["report_id"].alias("first_report_id"),
                first_report["zip_code"].alias("first_zip"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


def stream_new_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each installer first reports an install in a city, as reports arrive."""
    stream_df = report_feed(spark, table_path(data_dir, "raw_installs"))
    return NewCompetitorsStream.in_scratch(spark, data_dir).catch_up(stream_df)
