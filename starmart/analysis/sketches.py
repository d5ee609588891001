"""Approximate profiling of large install datasets.

Each query runs in a single scan and shuffles only small sketches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
    xxhash64,
    year,
)

from starmart.functions.missing import nullify_text_sentinel
from starmart.operators.aggregate import sum_or_zero
from starmart.operators.clean import sentinel_to_null
from starmart.operators.combine import union_all
from starmart.operators.profiling import aggregate_rows
from starmart.operators.quantiles import QUARTILES
from starmart.plans.stages import Stages
from starmart.sources.tables import read_source

# 2^14 HyperLogLog registers give a 0.8% standard error and are nearly exact at low cardinality.
_DISTINCT_PRECISION = 14
# A KLL sketch of this size has a normalized rank error of up to about 0.15%.
_QUANTILE_SKETCH_SIZE = 2_000
# Tracking k / min_share items keeps the frequency error below a small fraction of min_share.
_TRACKED_PER_FREQUENT_VALUE = 40


def estimate_market_reach(located_installs: DataFrame) -> DataFrame:
    """Estimate distinct systems, installers and zips per state, with a national rollup row."""
    columns = {
        "systems": col("system_id"),
        "installers": nullify_text_sentinel(col("installer_name")),
        "zips": col("zip_code"),
    }
    # Hash the values first, because the HLL sketch ignores empty strings.
    hashes = {
        name: when(column.isNotNull(), xxhash64(column))
        for name, column in columns.items()
    }
    state_sketches = located_installs.groupBy("state_name").agg(
        lit("state").alias("level"),
        count("*").alias("install_rows"),
        *[
            hll_sketch_agg(hashes[name], _DISTINCT_PRECISION).alias(name)
            for name in columns
        ],
    )
    national_sketches = state_sketches.agg(
        lit("nation").alias("level"),
        sum_or_zero("install_rows").alias("install_rows"),
        *[hll_union_agg(name).alias(name) for name in columns],
    )
    estimates = [hll_sketch_estimate(name).alias(name) for name in columns]
    return union_all([state_sketches, national_sketches]).select(
        "level", "state_name", "install_rows", *estimates
    )


def estimate_yearly_quartiles(reports: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute exact count, min and max, and approximate quartiles, per measure and install year."""
    cleaned_reports = sentinel_to_null(
        reports.dropna(subset="installation_date"), measures
    ).withColumn("install_year", year("installation_date"))

    def build_summary_exprs(measure: str) -> dict:
        sketch = kll_sketch_agg_double(measure, _QUANTILE_SKETCH_SIZE)
        ranks = lit(list(QUARTILES.values()))
        quartiles = when(
            count(measure) > 0, kll_sketch_get_quantile_double(sketch, ranks)
        )
        return {
            "measure": lit(measure),
            "value_count": count(measure),
            "minimum": F.min(measure),
            **{name: quartiles[index] for index, name in enumerate(QUARTILES)},
            "maximum": F.max(measure),
        }

    summaries = aggregate_rows(
        cleaned_reports,
        [build_summary_exprs(name) for name in measures],
        ["install_year"],
    )
    return summaries.filter(col("value_count") > 0)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the heavy hitters in each of the given string columns.

    Returns every value with a relative frequency of at least ``min_share``, and none below half of
    that. Nulls and sentinel values are excluded. The cutoff is midway between the two bounds,
    leaving a margin much larger than the error of the frequent-items sketch.
    """
    num_candidates = int(2 / min_share)
    max_items_tracked = int(_TRACKED_PER_FREQUENT_VALUE / min_share)
    sketches = aggregate_rows(
        sentinel_to_null(df, columns),
        [
            {
                "column_name": lit(name),
                "total_rows": count(name),
                "top": expr(
                    f"approx_top_k(`{name}`, {num_candidates}, {max_items_tracked})"
                    f" FILTER (WHERE `{name}` IS NOT NULL)"
                ),
            }
            for name in columns
        ],
    )
    estimates = sketches.select(
        "column_name", inline("top").alias("value", "estimated_rows"), "total_rows"
    )
    return estimates.filter(
        col("estimated_rows") >= 0.75 * min_share * col("total_rows")
    )


def approx_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct systems, installers and zips per state and nationally."""
    return estimate_market_reach(Stages.open(spark, data_dir).located_installs)


def approx_install_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of system size, price and panel efficiency for each year."""
    measures = ["system_size_kw", "installed_price", "module_efficiency"]
    return estimate_yearly_quartiles(
        read_source(spark, data_dir, "raw_installs"), measures
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find installers and panel manufacturers in about 1% or more of reports, using a sketch."""
    columns = ["installer_name", "module_manufacturer_1"]
    return find_frequent_values(read_source(spark, data_dir, "raw_installs"), columns)
