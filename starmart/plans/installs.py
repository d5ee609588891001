"""Install reports: cleaning, the installer dimension and aggregation by zip."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, try_divide, when

from starmart.functions.missing import sentinel_to_zero
from starmart.functions.zips import repair_zip, zero_fill
from starmart.operators.aggregate import (
    group_mode,
    group_modes,
    mode_from_counts,
    get_latest_per_key,
)
from starmart.operators.clean import sentinel_to_null
from starmart.operators.combine import lookup_id
from starmart.operators.numbering import add_surrogate_key
from starmart.plans.places import filter_by_zips
from starmart.runtime import materialize

RESIDENTIAL = "RES"
PRIMARY_MANUFACTURER = "installer_primary_module_manufacturer"

# Sort key that orders reports from oldest to newest.
REPORT_ORDER = ("reported_at", "report_id")

# Maps each per-zip mean to the report column that it averages.
_MEAN_SOURCE_COLUMNS = {
    "battery_system_fraction": "battery_system",
    "mean_annual_feedin_tariff": "feedin_tariff",
}


def is_residential() -> Column:
    """Return whether a report is residential. Variant spellings of the segment do not match."""
    return col("customer_segment") == RESIDENTIAL


def with_normalized_zips(reports: DataFrame, truncate_zips: bool = True) -> DataFrame:
    """Zero-pad ``zip_code``; with ``truncate_zips``, trim and truncate it to five characters first.

    A null zip becomes an empty string, which is still invalid. With a nullable join key, Spark
    would add a not-null filter that normalizes every zip a second time.
    """
    normalize = repair_zip if truncate_zips else zero_fill
    return reports.withColumn("zip_code", coalesce(normalize(col("zip_code")), lit("")))


def clean_reports(
    reports: DataFrame,
    zipcodes: DataFrame,
    replace_markers: bool = True,
    truncate_zips: bool = True,
) -> DataFrame:
    """Normalize zips and keep reports with valid ones, optionally replacing sentinels with null."""
    reports = sentinel_to_null(reports) if replace_markers else reports
    return filter_by_zips(with_normalized_zips(reports, truncate_zips), zipcodes)


def current_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each system, dropping reports with a null ``system_id``."""
    return get_latest_per_key(
        reports.dropna(subset="system_id"), ["system_id"], REPORT_ORDER
    )


def primary_manufacturers(
    installs: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Return the mode of ``module_manufacturer_1`` per installer. Sentinels count as values."""
    with_installer = installs.dropna(subset="installer_name")
    return group_mode(
        with_installer,
        ["installer_name"],
        "module_manufacturer_1",
        PRIMARY_MANUFACTURER,
        weight,
    )


def _add_installer_id(installers: DataFrame) -> DataFrame:
    return add_surrogate_key(installers, ["installer_name"], "installer_id")


def installer_dimension(installs: DataFrame, weight: Column | None = None) -> DataFrame:
    """Build the installer dimension: one row per name, with its primary manufacturer.

    Surrogate keys start at 0 and follow the code point order of the names.
    """
    return _add_installer_id(primary_manufacturers(installs, weight))


def report_totals() -> dict[str, Column]:
    """Return each report's contribution to the sums and counts used for the per-zip means.

    Unlike means, totals are additive across deliveries and batches. An unreported value
    (the sentinel) counts as 0, whereas a null is skipped.
    """
    totals = {"install_rows": lit(1)}
    for column in _MEAN_SOURCE_COLUMNS.values():
        totals[f"{column}_sum"] = sentinel_to_zero(col(column))
        totals[f"{column}_count"] = isnotnull(column).cast("int")
    return totals


def summed_totals() -> list[Column]:
    """Return aggregate expressions that sum ``report_totals`` over a group of reports."""
    return [F.sum(value).alias(name) for name, value in report_totals().items()]


def means_from_totals() -> list[Column]:
    """Return expressions for the battery fraction and mean tariff from summed ``report_totals``."""
    return [
        try_divide(f"{column}_sum", f"{column}_count").alias(mean_name)
        for mean_name, column in _MEAN_SOURCE_COLUMNS.items()
    ]


def zip_means(installs: DataFrame) -> DataFrame:
    """Compute battery fraction and mean tariff per zip, saving a shuffle over ``zip_metrics``."""
    totals = installs.groupBy("zip_code").agg(*summed_totals())
    return totals.select("zip_code", *means_from_totals())


def zip_metrics(
    installs: DataFrame, totals: dict[str, Column] | None = None
) -> DataFrame:
    """Compute the row count, battery fraction, mean tariff and most frequent installer per zip.

    Each row counts as one report, unless ``totals`` defines its contribution to ``report_totals``.
    """
    totals = totals or report_totals()
    summary = group_modes(
        installs,
        ["zip_code"],
        ["installer_name"],
        weight=totals["install_rows"],
        totals=totals,
    )
    primary_installer = col("installer_name").alias("primary_installer_name")
    return summary.select(
        "zip_code", "install_rows", *means_from_totals(), primary_installer
    )


class InstallAggregates(NamedTuple):
    """The install report aggregates needed by the star schema."""

    by_zip: DataFrame
    installer: DataFrame

    def with_installer_ids(self) -> DataFrame:
        """Return ``by_zip`` with each zip's primary installer id, looked up in the dimension."""
        id_lookup = self.installer.toDF(
            *[f"primary_{name}" for name in self.installer.columns]
        )
        with_ids = lookup_id(
            self.by_zip, id_lookup, ["primary_installer_name"], "primary_installer_id"
        )
        return with_ids.select(*self.by_zip.columns, "primary_installer_id")


def aggregate_installs(installs: DataFrame) -> InstallAggregates:
    """Compute the ``zip_metrics`` measures and the ``installer_dimension`` in a single scan.

    The reports are by far the largest source. Grouping sets count them both by (zip, installer)
    and by (installer, manufacturer). Only the resulting modes and totals are materialized.
    """
    zip_code, installer, manufacturer = map(
        col, ("zip_code", "installer_name", "module_manufacturer_1")
    )
    is_zip_group = zip_code.isNotNull()
    mode_value = col("winner")
    modes = materialize(
        installs.groupingSets(
            [[zip_code, installer], [installer, manufacturer]],
            zip_code,
            installer,
            manufacturer,
        )
        .agg(*summed_totals())
        .withColumn("choice", when(is_zip_group, installer).otherwise(manufacturer))
        .groupBy(zip_code, when(~is_zip_group, installer).alias("installer_name"))
        .agg(
            mode_from_counts(col("choice"), col("install_rows")).alias("winner"),
            *[F.sum(total).alias(total) for total in report_totals()],
        )
    )
    installers = modes.filter(installer.isNotNull()).select(
        installer, mode_value.alias(PRIMARY_MANUFACTURER)
    )
    by_zip = modes.filter(is_zip_group).select(
        zip_code, *means_from_totals(), mode_value.alias("primary_installer_name")
    )
    return InstallAggregates(by_zip, _add_installer_id(installers))
