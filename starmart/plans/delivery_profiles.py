"""Profiling of delivered CSV files: ingest all columns and compute statistics for each."""

import re
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, create_map, explode, lit, when

from starmart.functions.numbers import parse_number
from starmart.operators.aggregate import mode_from_counts, sum_or_zero
from starmart.operators.combine import union_all
from starmart.plans.deliveries import INSTALL_ENCODING, land_records
from starmart.runtime import materialize, run_concurrently, scratch_folder
from starmart.sources.csv_files import UTF_8, csv_headers, parse_csv
from starmart.sources.files import FileColumn
from starmart.sources.large_csv import read_csv_files
from starmart.sources.tables import table_path

# More distinct headers than this indicates that the files have no header row.
MAX_COLUMNS = 5_000

_ENCODINGS = {
    "install_files": INSTALL_ENCODING,
    "bridge_files": UTF_8,
    "postal_files": UTF_8,
}
_METADATA_COLUMNS = ("file_name", "problem", "record", "outcome")
_SENTINEL_PATTERN = r"\A *-0*9999(?:\.0+)? *\z"
_INTEGER_PATTERN = r"\A *-?[0-9]+ *\z"


def build_text_columns(headers: Iterable[str]) -> list[FileColumn]:
    """Build a string column per header, named in snake case with a numeric suffix on collision."""
    columns, used_names = [], set(_METADATA_COLUMNS)
    for header in headers:
        name = base_name = "_".join(re.findall("[a-z0-9]+", header.lower())) or "column"
        suffix = 1
        while name in used_names:
            name = f"{base_name}_{(suffix := suffix + 1)}"
        used_names.add(name)
        columns.append(FileColumn(header, name))
    return columns


def _compute_column_stats(df: DataFrame, columns: list[FileColumn]) -> DataFrame:
    """Compute statistics per ``column_name`` from exact value counts."""
    value, count = col("value"), col("count")
    cells = create_map(
        *[expr for c in columns for expr in (lit(c.header), col(c.name))]
    )
    is_integer = value.rlike(_INTEGER_PATTERN) & value.try_cast("bigint").isNotNull()
    data_type = (
        when(F.count(value) == 0, None)
        .when(count_if(is_integer) == F.count(value), "bigint")
        .when(F.count(parse_number(value)) == F.count(value), "double")
        .otherwise("string")
    )
    return (
        df.select(
            explode(cells.cast("map<string, string>")).alias("column_name", "value")
        )
        .groupBy("column_name", value)
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            sum_or_zero(when(value.isNull(), count)).alias("null_count"),
            sum_or_zero(when(value.rlike(_SENTINEL_PATTERN), count)).alias(
                "marker_count"
            ),
            F.count(value).alias("distinct_values"),
            mode_from_counts(value, count).alias("top_value"),
            F.max(when(value.isNotNull(), count)).alias("top_count"),
            data_type.alias("data_type"),
        )
    )


def profile_delivery(files: DataFrame, folder: str, encoding: str = UTF_8) -> DataFrame:
    """Ingest CSV files into ``folder`` with all columns as strings, and profile each column.

    Returns one row per header found in any file: the number of ``files`` that contain it, its row,
    null, sentinel and distinct counts, its most frequent value, and the narrowest type that fits
    all its values. Records with a wrong field count are quarantined and logged.
    """
    by_header = csv_headers(files, encoding).groupBy(col("header").alias("column_name"))
    header_counts = materialize(by_header.agg(F.count("*").alias("files")))
    headers = [
        row.column_name
        for row in header_counts.orderBy("column_name").take(MAX_COLUMNS + 1)
    ]
    if len(headers) > MAX_COLUMNS:
        raise ValueError(
            f"over {MAX_COLUMNS} different headers; does each file start with one?"
        )
    columns = build_text_columns(headers)
    landed = land_records(
        parse_csv(files, columns, encoding), folder, "records left out of the profile"
    )
    return header_counts.join(
        _compute_column_stats(landed.rows, columns), "column_name", "left"
    ).fillna(0)


def profile_csv_deliveries(
    spark: SparkSession, data_dir: str, folder: str | None = None, **paths: str
) -> DataFrame:
    """Profile the type, nulls, sentinels and most frequent value of every delivered CSV column.

    Each delivery is written under its own name in the new ``folder``. Keyword arguments such as
    ``install_files`` specify folders to read instead of the corresponding archives.
    """
    if unknown := paths.keys() - _ENCODINGS.keys():
        raise ValueError(f"unknown deliveries: {sorted(unknown)}")
    folder = folder or scratch_folder(spark, "landing")

    def profile_source(source: str) -> DataFrame:
        files = read_csv_files(spark, paths.get(source) or table_path(data_dir, source))
        column_stats = profile_delivery(files, f"{folder}/{source}", _ENCODINGS[source])
        return column_stats.select(lit(source).alias("source"), "*")

    return union_all(
        run_concurrently(
            spark, *[partial(profile_source, source) for source in _ENCODINGS]
        )
    )
