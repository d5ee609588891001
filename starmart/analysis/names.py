"""Entity resolution for installer name variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, when

from starmart.functions.missing import is_valid_text
from starmart.functions.text import compact_key, name_form
from starmart.operators.aggregate import mode_from_counts
from starmart.operators.combine import with_group_totals
from starmart.operators.components import with_component
from starmart.operators.duplicates import count_row_occurrences
from starmart.operators.similarity import find_one_edit_edges
from starmart.runtime import materialize
from starmart.sources.tables import read_source

# Below this length, a one-character difference is more likely a different company than a typo.
MIN_TYPO_LENGTH = 8


def group_name_variants(
    reports: DataFrame, min_typo_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Return one row per installer name, with its group's size and most frequent spelling.

    Names match if they are equal or one edit apart after normalizing case and punctuation.
    Groups are the connected components of these matches.
    """
    name = col("installer_name")
    normalized_name = col("form")
    name_counts = count_row_occurrences(
        reports.select(name).filter(is_valid_text(name)), "name_rows"
    )
    names = materialize(name_counts.withColumn("form", name_form(name)))
    edges = find_one_edit_edges(
        names.select(normalized_name).filter(length(normalized_name) >= min_typo_length)
    )
    # Names with no letters or digits use the raw name as key; it cannot equal a normalized name.
    nodes = names.withColumn(
        "node",
        compact_key(when(normalized_name == "", name).otherwise(normalized_name)),
    )
    return with_group_totals(
        with_component(nodes, "node", edges).select(name, "name_rows", "component"),
        ["component"],
        mode_from_counts(name, col("name_rows")).alias("canonical_name"),
        count("*").alias("group_names"),
        F.sum("name_rows").alias("group_rows"),
    ).drop("component")


def installer_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map installer names that differ by typos or formatting to a single canonical name."""
    return group_name_variants(read_source(spark, data_dir, "raw_installs"))
