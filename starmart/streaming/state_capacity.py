"""Maintain installed capacity per state as corrections resize or relocate systems.

Each size is split into an integer ``mantissa`` and a base-2 ``exponent``, and mantissas are summed
per exponent. A retraction therefore cancels its addition exactly, regardless of magnitude.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, unix_micros

from starmart.plans.installs import with_normalized_zips
from starmart.plans.places import broadcast_zip_lookup
from starmart.sources.tables import table_path
from starmart.storage.keyed_table import KeyedTable
from starmart.streaming.feeds import report_feed
from starmart.streaming.job import StreamJob
from starmart.streaming.revisions import ChangelogAggregator, build_changelog
from starmart.streaming.totals import apply_increments_once

_TOTALS_SCHEMA = """state_name string, exponent int, systems bigint, battery_systems bigint,
    mantissa decimal(38, 0)"""
_INCREMENTS_SCHEMA = """state_name string, exponent int, systems bigint, battery_systems bigint,
    mantissa bigint"""
_FRACTION_BITS = 52


def _sum_by_exponent(size_column: str) -> ChangelogAggregator:
    """Build an aggregator that sums signed contributions by state and size ``exponent``."""

    def compute_increments(changes: pa.Table) -> pa.Table:
        counted = changes.filter(changes["is_counted"])
        signs = counted["sign"].to_numpy()
        mantissas, exponents = np.frexp(signs * counted[size_column].to_numpy())
        keys = {"state_name": counted["state_name"], "exponent": exponents - 1}
        measures = {
            "systems": signs,
            "battery_systems": signs * counted["has_battery"].to_numpy(),
            # A bigint fits the sum of 1,024 mantissas; a key bucket has at most 512 of each sign.
            "mantissa": np.ldexp(mantissas, _FRACTION_BITS + 1).astype(np.int64),
        }
        groups = pa.table(keys | measures).group_by(list(keys), use_threads=False)
        sums = groups.aggregate([(name, "sum") for name in measures])
        return sums.rename_columns([*keys, *measures])

    return ChangelogAggregator(compute_increments, _INCREMENTS_SCHEMA)


class StateCapacityStream(StreamJob):
    """Updates per-state totals with the additions and retractions from each newer report.

    Spark's state store holds each system's current contribution, so the cost of a batch depends on
    the systems it contains rather than on the full history.
    """

    def __init__(self, zipcodes: DataFrame, folder: str):
        super().__init__(zipcodes, folder)
        keys = ["state_name", "exponent"]
        self.table = KeyedTable(self.spark, f"{folder}/states", _TOTALS_SCHEMA, keys)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # A report with an invalid ZIP code adds nothing but still retracts the previous report.
        zips_df = self.zipcodes.select(
            "zip_code", "state_name", lit(True).alias("is_counted")
        )
        joined_df = with_normalized_zips(stream_df).join(
            broadcast_zip_lookup(zips_df), "zip_code", "left"
        )
        contributions = joined_df.select(
            "system_id",
            unix_micros("reported_at").alias("sent"),
            "report_id",
            "state_name",
            isnotnull("is_counted").alias("is_counted"),
            col("battery_system").eqNullSafe(1).alias("has_battery"),
            greatest("system_size_kw", lit(0.0)).alias("size_kw"),
        )
        return build_changelog(
            contributions,
            "system_id",
            ["sent", "report_id"],
            _sum_by_exponent("size_kw"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.withColumn(
            "mantissa", col("mantissa").cast("decimal(38, 0)")
        )
        if not apply_increments_once(self.table, increments, batch_id):
            # Spark commits a batch's state only if the batch is consumed, even on a replay.
            batch_df.count()

    def result(self) -> DataFrame:
        mantissa = col("mantissa").cast("double")
        capacity = mantissa / 2.0**_FRACTION_BITS * F.pow(2.0, "exponent")
        by_state = self.table.read().filter(col("systems") > 0).groupBy("state_name")
        counts = [F.sum(name).alias(name) for name in ("systems", "battery_systems")]
        return by_state.agg(*counts, F.sum(capacity).alias("capacity_kw"))


def stream_state_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain system counts and capacity per state as corrections resize or relocate systems."""
    stream_df = report_feed(spark, table_path(data_dir, "raw_installs"))
    return StateCapacityStream.in_scratch(spark, data_dir).catch_up(stream_df)
