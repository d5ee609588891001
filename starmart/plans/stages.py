"""Warehouse pipeline stages derived from the raw sources, with a query for each stage."""

from collections.abc import Callable
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.combine import union_keys
from starmart.operators.quality import report_findings
from starmart.plans import fact, installs, places, utilities
from starmart.plans.installs import InstallAggregates
from starmart.runtime import materialize, run_concurrently, repartition_if_needed
from starmart.schemas import STAR_TABLES
from starmart.sources.tables import Sources
from starmart.storage.stage_cache import StageCache

# Descriptions of the values rejected during cleaning, keyed by findings table name.
FINDING_DESCRIPTIONS = {
    "junk_measures": "sales measures that are not numbers",
    "fractional_counts": "census counts that are not whole numbers",
}


class Stages:
    """Cleaned pipeline stages for one set of sources, each built lazily on first access.

    With ``store``, the per-zip stages are materialized in the shared folder; enable it when
    several actions will read them. With a ``cache``, the census, rooftop and fact stages persist
    across runs. ``how`` is the join type used to build the fact table.
    """

    def __init__(
        self,
        sources: Sources,
        cache: StageCache | None = None,
        store: bool = False,
        how: str = "outer",
    ):
        self.spark = sources.spark
        self.sources = sources
        self._cache = cache
        self._store = store
        self._how = how

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, store: bool = False) -> Self:
        """Create stages from the Parquet sources in ``data_dir``."""
        return cls(Sources(spark, data_dir), store=store)

    @cached_property
    def zipcodes(self) -> DataFrame:
        """The valid zips with their city, state and coordinates."""
        return places.active_zipcodes(self.sources["raw_zipcodes"])

    @cached_property
    def installs(self) -> DataFrame:
        """Install reports with valid zips. Sentinel values are kept because modes count them."""
        reports = self.sources["raw_installs"]
        return installs.clean_reports(reports, self.zipcodes, replace_markers=False)

    @cached_property
    def located_installs(self) -> DataFrame:
        """``installs`` with the city and state of their zip."""
        reports = installs.with_normalized_zips(self.sources["raw_installs"])
        return places.join_city_and_state(reports, self.zipcodes)

    @cached_property
    def bridge(self) -> DataFrame:
        """The utility-to-zip bridge table, filtered to valid zips."""
        utility_zips = utilities.normalize_utility_zips(
            self.sources["raw_utility_zips"]
        )
        return places.filter_by_zips(utility_zips, self.zipcodes)

    @cached_property
    def install_roll_up(self) -> InstallAggregates:
        """Install metrics per zip and the installer dimension. Both are always materialized."""
        return installs.aggregate_installs(self.installs)

    @cached_property
    def install_means(self) -> DataFrame:
        """Install metrics per zip without the primary installer, which is expensive to compute."""
        return self._stored(installs.zip_means(self.installs))

    @cached_property
    def bills(self) -> DataFrame:
        """Yearly bill and consumption per zip."""
        return self._stored(
            utilities.zip_bills(self.sources["raw_utility_sales"], self.bridge)
        )

    @cached_property
    def utility(self) -> DataFrame:
        """The utility dimension."""
        bridge = repartition_if_needed(self.bridge, self.sources["raw_utility_zips"])
        return self._stored(
            utilities.usual_utilities(self.sources["raw_utility_sales"], bridge)
        )

    @cached_property
    def census(self) -> DataFrame:
        """Census metrics per zip."""
        return self._cached(
            "census_by_zip",
            lambda: places.compute_census_metrics(
                self.sources["raw_census"], self.zipcodes
            ),
        )

    @cached_property
    def rooftops(self) -> DataFrame:
        """Rooftop metrics. Unlike the other per-zip stages, a zip can have multiple rows."""
        return self._cached(
            "rooftops_by_zip",
            lambda: places.compute_rooftop_metrics(
                self.sources["raw_rooftops"], self.zipcodes
            ),
        )

    @cached_property
    def fact(self) -> DataFrame:
        """The fact rows, without the surrogate key assigned at load time."""
        return (
            self.for_loading["solar_metrics"]
            if self._cache
            else self._stored(self.merge())
        )

    @cached_property
    def for_loading(self) -> dict[str, DataFrame]:
        """All build inputs: star schema tables, stages to validate and data quality findings.

        They are cached together as one stage per join type, so a resumed build reads no sources
        and its installer ids stay consistent with the dimension loaded alongside them.
        """
        if not self._cache:
            return self._gather(lambda: self.fact)
        stage_name = f"metrics_fact_{self._how}"
        return self._cache.cached_parts(stage_name, partial(self._gather, self.merge))

    def merge(self) -> DataFrame:
        """Build the plan for ``fact`` without materializing it or reading it from the cache."""
        bills, install_aggregates, census, rooftops = self.together(
            "bills", "install_roll_up", "census", "rooftops"
        )
        metric_tables = [
            bills,
            install_aggregates.with_installer_ids(),
            census,
            rooftops,
        ]
        if self._how != "outer" or not self._store:
            return fact.merge_fact(metric_tables, self._how)
        # Chained full outer joins reshuffle at every step. Left joins from the union of all zips
        # avoid that, and materialized stages are cheap to rescan for those keys.
        all_zips = union_keys(
            [bills, install_aggregates.by_zip, census, rooftops], "zip_code"
        )
        return fact.merge_fact([all_zips, *metric_tables], "left")

    def within(self, zipcodes: DataFrame) -> "Stages":
        """Return stages over the same sources, restricted to the given subset of ``zipcodes``."""
        restricted = Stages(self.sources, store=self._store, how=self._how)
        restricted.zipcodes = zipcodes
        return restricted

    def together(self, *names: str) -> list:
        """Return the named stages, running any Spark jobs they trigger concurrently."""
        return run_concurrently(
            self.spark, *[partial(getattr, self, name) for name in names]
        )

    def star(self) -> dict[str, DataFrame]:
        """Return the four star schema tables, keyed by table name."""
        return {name: self.for_loading[name] for name in STAR_TABLES}

    def report_junk_measures(self) -> DataFrame:
        """Store and log the sales measures rejected as non-numeric."""
        invalid_cells = utilities.junk_cells(self.sources["raw_utility_sales"])
        return report_findings(invalid_cells, FINDING_DESCRIPTIONS["junk_measures"])

    def report_fractional_counts(self) -> DataFrame:
        """Store and log the census counts rejected as non-integer."""
        return report_findings(
            fact.fractional_counts(self.census),
            FINDING_DESCRIPTIONS["fractional_counts"],
        )

    def _gather(self, build_fact: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        metrics, utility = run_concurrently(
            self.spark, build_fact, lambda: self.utility
        )
        sales = self.sources["raw_utility_sales"]
        tables = {
            "solar_metrics": metrics,
            "zipcodes": self.zipcodes,
            "utility": utility,
            "installer": self.install_roll_up.installer,
            "bills": self.bills,
            "installs": self.install_roll_up.by_zip,
            "census": self.census,
            "rooftops": self.rooftops,
            "fractional_counts": fact.fractional_counts(self.census),
        }
        if utilities.get_unparsed_measures(sales):
            tables["junk_measures"] = utilities.junk_cells(sales)
        return tables

    def _stored(self, stage: DataFrame) -> DataFrame:
        return materialize(stage) if self._store else stage

    def _cached(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        return (
            self._cache.cached_stage(name, compute)
            if self._cache
            else self._stored(compute())
        )


def zipcode_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geography dimension of active zips, used to validate zips in other tables."""
    return Stages.open(spark, data_dir).zipcodes


def clean_installs(
    spark: SparkSession,
    data_dir: str,
    replace_markers: bool = True,
    short_zips: bool = True,
) -> DataFrame:
    """Return install reports with normalized, valid zips and sentinel values replaced by null."""
    stages = Stages.open(spark, data_dir)
    reports = stages.sources["raw_installs"]
    return installs.clean_reports(reports, stages.zipcodes, replace_markers, short_zips)


def utility_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both utility service area lists as one bridge table with zero-padded, valid zips."""
    return Stages.open(spark, data_dir).bridge


def installer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the installer dimension, with a dense id and primary module manufacturer per name."""
    return installs.installer_dimension(Stages.open(spark, data_dir).installs)


def installs_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the battery share, mean feed-in tariff and most frequent installer for each zip."""
    return Stages.open(spark, data_dir).install_roll_up.with_installer_ids()


def utility_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zip's yearly bill and consumption per customer, and its most frequent utility.

    Non-numeric measures are excluded from the totals and logged.
    """
    stages = Stages.open(spark, data_dir)
    utility, _ = run_concurrently(
        spark, lambda: stages.utility, stages.report_junk_measures
    )
    return stages.bills.join(
        utility.select("zip_code", *utilities.UTILITY_LABELS), "zip_code"
    )


def utility_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the utility dimension: the most frequent name, ownership and service type per zip."""
    return Stages.open(spark, data_dir).utility


def census_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return age, income, housing and mobility metrics for each valid zip."""
    return Stages.open(spark, data_dir).census


def rooftops_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rooftop potential for valid zips, dropping small partial rows of duplicated zips."""
    return Stages.open(spark, data_dir).rooftops


def combine_rooftop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one rooftop potential row per zip, summing partial rows instead of dropping them."""
    stages = Stages.open(spark, data_dir)
    return places.combine_rooftop_metrics(
        stages.sources["raw_rooftops"], stages.zipcodes
    )


def metrics_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table for every zip with utility, install, census or rooftop metrics.

    Non-integer census counts are set to null and logged.
    """
    stages = Stages.open(spark, data_dir, store=True)
    fact_rows = stages.merge()
    stages.report_fractional_counts()
    return fact_rows
