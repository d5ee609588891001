"""Tables with one row per installed system, deduplicated across repeated and corrected reports."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    isnotnull,
    isnull,
    struct,
    when,
)
from pyspark.sql.types import StructType

from starmart.functions.missing import is_valid_text
from starmart.operators.aggregate import count_combinations
from starmart.operators.clean import sentinel_to_null
from starmart.operators.combine import lookup_id
from starmart.operators.numbering import add_surrogate_key
from starmart.plans.installs import (
    REPORT_ORDER,
    clean_reports,
    current_reports,
    installer_dimension,
)
from starmart.plans.stages import Stages
from starmart.runtime import broadcast_if_small, run_concurrently, scratch_folder
from starmart.schemas import MANUFACTURER_COLUMNS, RAW_INSTALLS
from starmart.storage.folders import VersionedFolder, write_parquet
from starmart.storage.keyed_table import KeyedTable

_MODEL_KEY = ["manufacturer_name", "module_model"]
_MEASURES = ["feedin_tariff", "feedin_tariff_years", "module_efficiency"]


def manufacturer_dimension(line_ups: DataFrame) -> DataFrame:
    """Build the module manufacturer dimension, with a surrogate key and report counts.

    Counts the reports that list each manufacturer in any position, and those that list it first.
    ``line_ups`` has the report ``count`` for each combination of the three manufacturer columns.
    """
    first_listed = col(MANUFACTURER_COLUMNS[0])
    manufacturer = col("manufacturer_name")
    report_count = col("count")
    manufacturers = explode(array_distinct(array(*MANUFACTURER_COLUMNS)))
    counts = (
        line_ups.withColumn("manufacturer_name", manufacturers)
        .filter(is_valid_text(manufacturer))
        .groupBy(manufacturer)
        .agg(
            F.sum(report_count).alias("install_rows"),
            F.sum(when(manufacturer == first_listed, report_count).otherwise(0)).alias(
                "first_listed_rows"
            ),
        )
    )
    return add_surrogate_key(counts, ["manufacturer_name"], "manufacturer_id")


def model_dimension(installs: DataFrame) -> DataFrame:
    """Build the module model dimension, with a surrogate key per model.

    Model codes are not unique across manufacturers, so the natural key includes the manufacturer.
    """
    models = installs.withColumnRenamed(
        MANUFACTURER_COLUMNS[0], "manufacturer_name"
    ).select(_MODEL_KEY)
    valid_models = models.filter(
        is_valid_text(col("manufacturer_name")) & is_valid_text(col("module_model"))
    )
    return add_surrogate_key(valid_models.distinct(), _MODEL_KEY, "module_model_id")


def _build_dimensions(installs: DataFrame) -> dict[str, DataFrame]:
    """Build the installer, manufacturer and model dimensions from one scan of the reports."""
    manufacturer_col = MANUFACTURER_COLUMNS[0]
    installer_counts, manufacturer_counts, model_counts = count_combinations(
        installs,
        ["installer_name", manufacturer_col],
        MANUFACTURER_COLUMNS,
        [manufacturer_col, "module_model"],
    )
    jobs = {
        "installer": partial(
            installer_dimension, installer_counts, weight=col("count")
        ),
        "manufacturer": partial(manufacturer_dimension, manufacturer_counts),
        "module_model": partial(model_dimension, model_counts),
    }
    return dict(zip(jobs, run_concurrently(installs.sparkSession, *jobs.values())))


def install_tables(stages: Stages) -> dict[str, DataFrame]:
    """Build the fact table with one row per system, and the three dimensions it references.

    Each system uses its latest report. If that report's zip is invalid, the system is dropped
    with no fallback to an older report.
    """
    dimensions = _build_dimensions(stages.installs)
    installer, manufacturer, model = run_concurrently(
        stages.spark,
        *[partial(broadcast_if_small, dimension) for dimension in dimensions.values()],
    )
    reports = (
        stages.sources["raw_installs"]
        .withColumnRenamed(MANUFACTURER_COLUMNS[0], "manufacturer_name")
        .select(
            "system_id",
            *REPORT_ORDER,
            "zip_code",
            "installer_name",
            *_MODEL_KEY,
            *_MEASURES,
        )
    )
    systems = clean_reports(
        current_reports(reports), stages.zipcodes, replace_markers=False
    )
    systems = lookup_id(systems, manufacturer, ["manufacturer_name"], "manufacturer_id")
    systems = lookup_id(systems, model, _MODEL_KEY, "module_model_id")
    systems = lookup_id(systems, installer, ["installer_name"], "installer_id")
    foreign_keys = ["installer_id", "manufacturer_id", "module_model_id"]
    fact = sentinel_to_null(systems, _MEASURES).select(
        "system_id", "zip_code", *_MEASURES, *foreign_keys
    )
    return {"install_fact": fact, **dimensions}


def write_install_tables(stages: Stages, folder: str) -> dict[str, DataFrame]:
    """Write ``install_tables`` as one new version of ``folder`` and return the written tables."""
    tables = install_tables(stages)
    with VersionedFolder(stages.spark, folder).commit() as path:
        return write_parquet(stages.spark, path, **tables)


def _is_first_report() -> Column:
    return isnull("replaced.system_id")


class CurrentSystemsTable:
    """A persisted table of the latest report per system, maintained by upserting batches.

    Batches may arrive out of order or more than once. ``schema`` defines the stored columns.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str = RAW_INSTALLS
    ):
        self.table = KeyedTable(spark, f"{folder}/systems", schema, ["system_id"])
        self.set_aside = KeyedTable(
            spark, f"{folder}/without_system", schema, ["report_id"]
        )

    def changes(self, batch: DataFrame) -> DataFrame:
        """Return the reports a merge would upsert, each with any previous row in ``replaced``."""
        latest = current_reports(batch).alias("newest")
        stored = self.table.lookup(batch, allow_others=True).alias("stored")
        replaced = when(isnotnull("stored.system_id"), struct("stored.*")).alias(
            "replaced"
        )
        joined = latest.join(stored, "system_id", "left").select("newest.*", replaced)
        stored_order = struct(
            [col("replaced")[name].alias(name) for name in REPORT_ORDER]
        )
        return joined.filter(
            _is_first_report() | (struct(*REPORT_ORDER) > stored_order)
        )

    def apply(self, changes: DataFrame) -> None:
        """Upsert the rows returned by ``changes``."""
        self.table.upsert(changes, is_new=_is_first_report())

    def merge(self, batch: DataFrame) -> None:
        """Upsert the batch's newer reports and quarantine those with a null ``system_id``."""
        missing_system_id = batch.filter(isnull("system_id")).distinct()
        run_concurrently(
            batch.sparkSession,
            partial(self.apply, self.changes(batch)),
            partial(self.set_aside.upsert, missing_system_id),
        )


def manufacturer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manufacturer dimension from the install reports' three manufacturer columns."""
    installs = Stages.open(spark, data_dir).installs
    return manufacturer_dimension(installs.groupBy(*MANUFACTURER_COLUMNS).count())


def module_model_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the module model dimension referenced by the install fact's ``module_model_id``."""
    return model_dimension(Stages.open(spark, data_dir).installs)


def install_fact(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the per-system fact table, with zip, installer, manufacturer and model foreign keys."""
    folder = folder or scratch_folder(spark, "install-tables")
    return write_install_tables(Stages.open(spark, data_dir), folder)["install_fact"]
