"""Check that every query with a SQL equivalent returns the same rows as that SQL."""

import pytest

from starmart.queries import all_queries, equivalent_sql, sql_files
from tests.compare import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & sql_files().keys())

# These queries number, count or rank their input rows, so they could break on empty input.
SIZE_DEPENDENT_QUERIES = [
    "adoption_by_income",
    "build_warehouse",
    "condition_counts",
    "describe_numeric",
    "extend_installer_dim",
    "nearby_competition",
    "profile_sources",
    "quality_report",
    "stream_state_capacity",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), equivalent_sql(name), sample_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_messy_data_with_many_partitions(
    scattered_spark, messy_dir, name
):
    assert_matches_sql(
        QUERIES[name](scattered_spark, messy_dir), equivalent_sql(name), messy_dir
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_on_empty_sources(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), equivalent_sql(name), empty_dir)


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when their executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name", ["installs_by_zip", "stream_state_capacity", "value_counts"]
)
def test_matches_sql_after_executor_loss(scattered_spark, messy_dir, name):
    result = QUERIES[name](scattered_spark, messy_dir)
    result.collect()
    simulate_executor_loss(scattered_spark)
    assert_matches_sql(result, equivalent_sql(name), messy_dir)
