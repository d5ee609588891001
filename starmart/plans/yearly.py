"""Yearly incremental updates that merge a batch of install reports into stored results.

A mode cannot be updated from the result alone, so each batch also persists its partial aggregates,
and earlier reports are never reread. Partial aggregates and result are committed together under
the batch name, which is used to detect duplicate batches.
"""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from starmart.functions.dates import utc_year_start
from starmart.operators.clean import keep_valid_keys
from starmart.operators.combine import union_all
from starmart.operators.numbering import add_surrogate_key
from starmart.plans.installs import (
    PRIMARY_MANUFACTURER,
    primary_manufacturers,
    report_totals,
    summed_totals,
    zip_metrics,
)
from starmart.plans.stages import Stages
from starmart.runtime import materialize, scratch_folder
from starmart.storage.folders import VersionedFolder, write_parquet

log = logging.getLogger(__name__)

LATEST_YEAR = 2019


class IncrementalAggregateTable(ABC):
    """A stored result with one row per ``key``, updated from additive partial aggregates."""

    key: str
    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = VersionedFolder(spark, folder)

    @abstractmethod
    def tally(self, installs: DataFrame) -> DataFrame:
        """Reduce a batch to partial aggregates that can be summed across batches."""

    @abstractmethod
    def update(self, stored: DataFrame, partial_aggs: DataFrame) -> DataFrame:
        """Compute the updated result from the old and new partial aggregates of a batch's keys."""

    def read(self) -> DataFrame:
        """Read the result as of the last committed batch."""
        return self._folder.read_latest("result", self.schema)

    def fold(self, installs: DataFrame, batch_name: str) -> None:
        """Merge a batch of reports with valid zips, unless ``batch_name`` is already committed."""
        if self._folder.has(batch_name):
            log.warning(
                "skipped: %s already holds a delivery %r", self._folder.path, batch_name
            )
            return
        with self._folder.commit(batch_name) as path:
            batch_aggs = write_parquet(
                self._folder.spark, path, tallies=self.tally(installs)
            )["tallies"]
            self.update(self.read(), self._with_earlier(batch_aggs)).write.parquet(
                f"{path}/result"
            )

    def _with_earlier(self, batch_aggs: DataFrame) -> DataFrame:
        if self._folder.latest() is None:
            return batch_aggs
        previous_aggs = self._folder.read_all("tallies", batch_aggs.schema)
        affected_keys = materialize(batch_aggs.select(self.key).distinct())
        return batch_aggs.unionByName(
            keep_valid_keys(previous_aggs, affected_keys, self.key)
        )


class InstallMetricsTable(IncrementalAggregateTable):
    """Install metrics per zip, with change tracking for the latest batch."""

    key = "zip_code"
    schema = """zip_code string, change string, install_rows bigint, battery_system_fraction double,
        mean_annual_feedin_tariff double, primary_installer_name string,
        previous_installer_name string"""

    def tally(self, installs: DataFrame) -> DataFrame:
        return installs.groupBy("zip_code", "installer_name").agg(*summed_totals())

    def update(self, stored: DataFrame, partial_aggs: DataFrame) -> DataFrame:
        recomputed = zip_metrics(
            partial_aggs, {name: col(name) for name in report_totals()}
        )
        metrics = struct(recomputed.drop("zip_code").columns)
        joined = stored.select("zip_code", metrics.alias("old")).join(
            recomputed.select("zip_code", metrics.alias("new")), "zip_code", "outer"
        )
        change_type = (
            when(isnull("old"), "inserted")
            .when(isnull("new"), "untouched")
            .otherwise("updated")
        )
        return joined.withColumn("current", coalesce("new", "old")).select(
            "zip_code",
            change_type.alias("change"),
            "current.*",
            col("old.primary_installer_name").alias("previous_installer_name"),
        )


class InstallerTable(IncrementalAggregateTable):
    """The installer dimension. Surrogate keys are stable, so stored foreign keys remain valid."""

    key = "installer_name"
    schema = f"""installer_id bigint, installer_name string, {PRIMARY_MANUFACTURER} string,
        is_new boolean"""

    def tally(self, installs: DataFrame) -> DataFrame:
        with_installer = installs.dropna(subset="installer_name")
        return with_installer.groupBy("installer_name", "module_manufacturer_1").count()

    def update(self, stored: DataFrame, partial_aggs: DataFrame) -> DataFrame:
        manufacturers = materialize(
            primary_manufacturers(partial_aggs, weight=col("count"))
        )
        unchanged = stored.join(manufacturers, self.key, "left_anti")
        updated = stored.drop(PRIMARY_MANUFACTURER).join(manufacturers, self.key)
        new_installers = manufacturers.join(stored, self.key, "left_anti")
        inserted = add_surrogate_key(
            new_installers, [self.key], "installer_id", existing=stored
        )
        existing = unchanged.unionByName(updated).withColumn("is_new", lit(False))
        return union_all([existing, inserted.withColumn("is_new", lit(True))]).select(
            stored.columns
        )


def _update_and_read(
    table: IncrementalAggregateTable, installs: DataFrame, year: int
) -> DataFrame:
    is_historical = col("reported_at") < utc_year_start(year)
    table.fold(installs.filter(is_historical), f"before-{year}")
    table.fold(installs.filter(~is_historical), f"from-{year}")
    return table.read()


def refresh_install_metrics(
    spark: SparkSession, data_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Load per-zip install metrics before ``year``, then merge newer reports and flag changes."""
    table = InstallMetricsTable(spark, scratch_folder(spark, "install-metrics"))
    return _update_and_read(table, Stages.open(spark, data_dir).installs, year)


def extend_installer_dim(
    spark: SparkSession, data_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Load the installer dimension before ``year``, then add new installers, keeping ids stable."""
    table = InstallerTable(spark, scratch_folder(spark, "installers"))
    return _update_and_read(table, Stages.open(spark, data_dir).installs, year)
