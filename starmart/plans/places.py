"""Zip validation against the postal master, and census and rooftop metrics by zip."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, struct, when

from starmart.functions.zips import zip_from_int
from starmart.operators.clean import conform_schema, exclude_flagged, keep_valid_keys
from starmart.operators.duplicates import resolve_duplicates
from starmart.schemas import CITY_KEY, ZIPCODES

# A duplicated rooftop zip usually has one main row and another covering at most this percentage.
COVERAGE_THRESHOLD_PERCENT = 5

# Maps each census metric in the warehouse to the source columns summed to produce it.
CENSUS_METRICS = {
    "median_age": ["median_age"],
    "housing_units": ["housing_units"],
    "median_income": ["median_income"],
    "owner_occupied_housing_units": ["owner_occupied_housing_units"],
    "occupied_housing_units": ["occupied_housing_units"],
    "family_homes": [
        "dwellings_1_units_detached",
        "dwellings_1_units_attached",
        "dwellings_2_units",
        "dwellings_3_to_4_units",
    ],
    "bachelors_degree_2": ["bachelors_degree_2"],
    "moved_recently": [
        "different_house_year_ago_different_city",
        "different_house_year_ago_same_city",
    ],
}

# The rooftop projection in plain SQL, which Spark or an external database can evaluate.
ROOFTOP_SELECT_LIST = [
    "region_name",
    "percent_covered",
    "percent_qualified",
    "number_of_panels_total",
    "kw_median",
    "count_qualified - existing_installs_count AS potential_installs",
]


def broadcast_zip_lookup(df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame that has at most one row per valid zip.

    Valid zips have five digits, so it has at most 100,000 rows at any scale. A broadcast join
    avoids a shuffle, so skew is harmless even when one zip has a third of all rows.
    """
    return broadcast(df)


def active_zipcodes(raw_zipcodes: DataFrame) -> DataFrame:
    """Return known active zips, zero-padded to five digits, with city, state and coordinates."""
    active = exclude_flagged(raw_zipcodes, "decommissioned")
    return conform_schema(
        active.withColumn("zip_code", zip_from_int(col("zipcode"))),
        ZIPCODES,
        {
            "city_name": "city",
            "state_name": "state",
            "latitude": "lat",
            "longitude": "lng",
        },
    )


def filter_by_zips(df: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Keep rows whose ``zip_code`` is one of ``zipcodes``."""
    return keep_valid_keys(df, broadcast_zip_lookup(zipcodes), "zip_code")


def join_city_and_state(
    df: DataFrame, zipcodes: DataFrame, columns: Sequence[str] = CITY_KEY
) -> DataFrame:
    """Keep rows whose ``zip_code`` is one of ``zipcodes``, and add that zip's city and state."""
    return df.join(
        broadcast_zip_lookup(zipcodes.select("zip_code", *columns)), "zip_code"
    )


def count_by_zip(df: DataFrame, zipcodes: DataFrame, count_column: str) -> DataFrame:
    """Add the per-zip row count of ``df`` to ``zipcodes``, using 0 for zips with no rows."""
    counts = df.groupBy("zip_code").agg(count("*").alias(count_column))
    return zipcodes.join(counts, "zip_code", "left").fillna(0, count_column)


def census_select_list() -> list[str]:
    """Return the census projection in plain SQL that Spark or an external database can evaluate."""
    sums = [f"{' + '.join(terms)} AS {name}" for name, terms in CENSUS_METRICS.items()]
    return ["geo_id", *sums]


def _apply_select_list(source: DataFrame, select_list: list[str]) -> DataFrame:
    """Apply ``select_list`` to a source, unless it was already pushed down to the database."""
    output_columns = [expression.split()[-1] for expression in select_list]
    return (
        source if source.columns == output_columns else source.selectExpr(*select_list)
    )


def filter_valid_census(raw_census: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Keep census rows with valid zips, renaming ``geo_id`` to ``zip_code``."""
    return filter_by_zips(raw_census.withColumnRenamed("geo_id", "zip_code"), zipcodes)


def compute_census_metrics(raw_census: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Compute age, income, housing and mobility metrics per valid zip. Sums propagate nulls."""
    return filter_valid_census(
        _apply_select_list(raw_census, census_select_list()), zipcodes
    )


def has_sufficient_coverage() -> Column:
    """Return whether a rooftop row's coverage of its zip exceeds the threshold."""
    return col("percent_covered") > COVERAGE_THRESHOLD_PERCENT


def compute_rooftop_potential(raw_rooftops: DataFrame) -> DataFrame:
    """Compute ``potential_installs`` per rooftop row: qualified roofs minus existing installs."""
    metrics = _apply_select_list(raw_rooftops, ROOFTOP_SELECT_LIST)
    return metrics.withColumnRenamed("region_name", "zip_code")


def compute_rooftop_metrics(raw_rooftops: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Return rooftop rows with valid zips, dropping the low-coverage rows of duplicated zips."""
    resolved = resolve_duplicates(
        compute_rooftop_potential(raw_rooftops), "zip_code", has_sufficient_coverage()
    )
    return filter_by_zips(resolved, zipcodes)


def rooftop_totals(raw_rooftops: DataFrame) -> DataFrame:
    """Count ``fact_rows`` and sum ``potential_installs`` and ``kw_median`` per zip, valid or not.

    Low-coverage rows of duplicated zips are excluded. Reports need no row-level detail, so a
    single aggregation can both detect and resolve the duplicates.
    """

    def aggregate_deduplicated(
        agg_func: Callable[[Column], Column], value: Column
    ) -> Column:
        filtered_agg = agg_func(when(has_sufficient_coverage(), value))
        return when(count("*") > 1, filtered_agg).otherwise(agg_func(value))

    sums = [
        aggregate_deduplicated(F.sum, col(n)).alias(n)
        for n in ("potential_installs", "kw_median")
    ]
    by_zip = compute_rooftop_potential(raw_rooftops).groupBy("zip_code")
    return by_zip.agg(aggregate_deduplicated(count, lit(1)).alias("fact_rows"), *sums)


def combine_rooftop_metrics(raw_rooftops: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Aggregate distinct rooftop rows into exactly one row per valid zip.

    The qualified percentage and the median are non-additive, so both come from the row with the
    highest coverage.
    """
    total_coverage = F.sum("percent_covered")
    max_coverage_row = F.max(
        struct("percent_covered", "kw_median", "percent_qualified")
    )
    valid_rooftops = filter_by_zips(
        compute_rooftop_potential(raw_rooftops.distinct()), zipcodes
    )
    return valid_rooftops.groupBy("zip_code").agg(
        count("*").alias("pieces"),
        when(total_coverage > 100, 100.0)
        .otherwise(total_coverage)
        .alias("percent_covered"),
        max_coverage_row["percent_qualified"].alias("percent_qualified"),
        F.sum("number_of_panels_total").alias("number_of_panels_total"),
        max_coverage_row["kw_median"].alias("kw_median"),
        F.sum("potential_installs").alias("potential_installs"),
    )
