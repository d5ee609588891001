"""The fact table of solar metrics by zip."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.functions.numbers import is_fractional, to_nullable_int
from starmart.operators.combine import merge_sources
from starmart.operators.quality import find_invalid_cells
from starmart.schemas import SOLAR_METRICS

# Maps stage column names to their fact table names.
_FACT_COLUMN_RENAMES = {
    "percent_qualified": "percent_qualified_bldgs",
    "number_of_panels_total": "number_potential_panels",
    "bachelors_degree_2": "collegiates",
    "average_yearly_bill": "average_yearly_electric_bill",
    "average_yearly_kwh": "average_yearly_kwh_used",
}

# Count columns that are doubles in the census source.
_CENSUS_COUNTS = (
    "occupied_housing_units",
    "owner_occupied_housing_units",
    "family_homes",
    "bachelors_degree_2",
    "moved_recently",
)


def merge_fact(stages: Sequence[DataFrame], how: str = "outer") -> DataFrame:
    """Join per-zip stages into fact rows, selecting the fact columns that those stages provide.

    Spark cannot prune an outer join, so a report should pass only the stages it needs.
    """
    merged = merge_sources(stages, "zip_code", how)
    count_columns = [name for name in _CENSUS_COUNTS if name in merged.columns]
    with_int_counts = merged.withColumns(
        {name: to_nullable_int(col(name)) for name in count_columns}
    )
    fact = with_int_counts.withColumnsRenamed(_FACT_COLUMN_RENAMES)
    return fact.select([name for name in SOLAR_METRICS.names if name in fact.columns])


def fractional_counts(census: DataFrame) -> DataFrame:
    """Find non-integer census counts, which become null in the fact table."""
    return find_invalid_cells(census, "zip_code", _CENSUS_COUNTS, is_fractional)
