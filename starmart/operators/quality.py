"""Data-quality checks and findings.

Each check returns one row of ``check_name, dataset, observed, expected, passed``. Failures are
returned rather than raised, so a caller can union many checks and then decide how to handle them.
"""

import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from starmart.functions.zips import has_length
from starmart.operators.aggregate import sum_or_zero
from starmart.operators.combine import union_keys, find_unmatched_keys
from starmart.runtime import scratch_folder

log = logging.getLogger(__name__)


class QualityError(RuntimeError):
    """Raised when a data-quality check fails in strict mode."""


def _build_check_result(
    df: DataFrame,
    check_name: str,
    dataset: str,
    observed: Column,
    expected: Column,
    passed: Column,
) -> DataFrame:
    return df.agg(
        lit(check_name).alias("check_name"),
        lit(dataset).alias("dataset"),
        observed.alias("observed"),
        expected.cast("bigint").alias("expected"),
        passed.alias("passed"),
    )


def check_unique_keys(df: DataFrame, dataset: str, key: str, length: int) -> DataFrame:
    """Check that every row has a unique key of the expected length."""
    key_counts = df.groupBy(key).agg(F.count("*").alias("_rows"))
    valid_count = count_if(has_length(col(key), length))
    row_count = sum_or_zero("_rows")
    return _build_check_result(
        key_counts,
        "unique_keys",
        dataset,
        valid_count,
        row_count,
        valid_count == row_count,
    )


def check_key_cardinality(
    dfs: Iterable[DataFrame], dataset: str, key: str, limit: int
) -> DataFrame:
    """Check that the DataFrames contain at most ``limit`` distinct keys in total."""
    keys = union_keys(dfs, key)
    key_count = F.count("*")
    return _build_check_result(
        keys, "key_cardinality", dataset, key_count, lit(limit), key_count <= limit
    )


def check_referential_integrity(
    df: DataFrame, dataset: str, reference_df: DataFrame, key: str
) -> DataFrame:
    """Check that every key exists in ``reference_df``. ``observed`` counts distinct orphan keys."""
    orphans = find_unmatched_keys(df, reference_df, key)
    orphan_count = F.count("*")
    return _build_check_result(
        orphans, "referential", dataset, orphan_count, lit(0), orphan_count == 0
    )


def report_checks(checks: DataFrame, strict: bool = False) -> list[Row]:
    """Run the checks and log each result. With ``strict``, raise if any of them failed."""
    results = checks.collect()
    for result in results:
        log.log(
            logging.INFO if result.passed else logging.WARNING,
            "check %s on %s %s: observed %d, expected %d",
            result.check_name,
            result.dataset,
            "passed" if result.passed else "FAILED",
            result.observed,
            result.expected,
        )
    failed_checks = [f"{r.check_name} on {r.dataset}" for r in results if not r.passed]
    if strict and failed_checks:
        raise QualityError("failed checks: " + ", ".join(failed_checks))
    return results


def find_invalid_cells(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    is_invalid: Callable[[Column], Column],
) -> DataFrame:
    """Return one row of ``key, column_name, value`` for each cell that matches ``is_invalid``."""
    return df.unpivot(key, list(columns), "column_name", "value").filter(
        is_invalid(col("value"))
    )


def log_findings(
    findings: DataFrame, count: int, description: str, folder: str, max_rows: int = 20
) -> None:
    """Log the count and location of any findings, with a preview of the first ``max_rows``."""
    if count:
        rows = findings.orderBy(findings.columns).take(max_rows)
        preview = "".join(f"\n  {row.asDict()}" for row in rows) + "\n  ..." * (
            count > max_rows
        )
        log.warning("%s: %d, all listed in %s%s", description, count, folder, preview)


def report_findings(
    findings: DataFrame, description: str, folder: str | None = None
) -> DataFrame:
    """Write all findings as Parquet to a new ``folder``, log the path, and return the stored rows.

    ``folder`` defaults to a directory in the shared scratch space.
    """
    spark = findings.sparkSession
    observation = Observation()
    folder = folder or scratch_folder(spark, "findings")
    findings.observe(observation, F.count("*").alias("rows")).write.parquet(folder)
    stored_df = spark.read.schema(findings.schema).parquet(folder)
    log_findings(stored_df, observation.get["rows"], description, folder)
    return stored_df
