"""Tests for physical plan properties that affect scalability, such as shuffles and join strategy."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, when

from starmart import runtime
from starmart.operators import duplicates
from starmart.plans import installs, utilities
from starmart.plans.systems import CurrentSystemsTable
from starmart.queries import all_queries
from starmart.schemas import SALES_MEASURES
from starmart.sources.tables import read_source
from starmart.storage.keyed_table import KeyedTable
from tests import builders

QUERIES = all_queries()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange ", get_executed_plan(df)))


@pytest.mark.parametrize("name", ["clean_installs", "utility_bridge", "census_by_zip"])
def test_zip_validation_does_not_shuffle(scattered_spark, messy_dir, name):
    assert count_shuffles(QUERIES[name](scattered_spark, messy_dir)) == 0


@pytest.mark.parametrize(
    "name",
    [
        "competition_growth",
        "fill_income_from_nearest",
        "installer_rivals",
        "nearby_competition",
        "scan_csv",
        "top_cities_by_installs",
        "undominated_cities",
        "utility_by_zip",
        "utility_rates",
    ],
)
def test_plan_has_no_cartesian_product_or_python_udf(scattered_spark, messy_dir, name):
    plan = get_executed_plan(QUERIES[name](scattered_spark, messy_dir))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan)


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, messy_dir, capsys):
    QUERIES["installer_concentration"](spark, messy_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<zip_code:string,installer_name:string>" in plan
    assert "Not(EqualTo(installer_name,-9999))" in plan


def test_top_k_avoids_global_sort(spark, messy_dir):
    plan = get_executed_plan(QUERIES["top_cities_by_installs"](spark, messy_dir))
    assert "TakeOrderedAndProject(limit=100" in plan and "rangepartitioning" not in plan


def test_current_reports_applies_window_group_limit_before_shuffle(spark, messy_dir):
    plan = get_executed_plan(
        installs.current_reports(read_source(spark, messy_dir, "raw_installs"))
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan.partition("Exchange")[2])


def count_shuffled_rows(df: DataFrame) -> int:
    df.collect()
    leaves = (
        df._jdf.queryExecution().executedPlan().executedPlan().plan().collectLeaves()
    )
    nodes = map(leaves.apply, range(leaves.size()))
    stages = [node for node in nodes if node.nodeName() == "ShuffleQueryStage"]
    return sum(stage.getRuntimeStatistics().rowCount().get() for stage in stages)


def test_distinct_rows_shuffles_full_rows_only_for_candidate_duplicates(
    scattered_spark, tmp_path
):
    reports = [{"report_id": report_id} for report_id in [*range(1_000), 7, 7, 8]]
    data_dir = builders.write_sources(tmp_path, {"raw_installs": reports})
    assert count_shuffled_rows(QUERIES["distinct_rows"](scattered_spark, data_dir)) == 2


@pytest.mark.parametrize(("repeated_keys", "is_broadcast"), [(3, True), (1_000, False)])
def test_large_duplicate_key_set_is_not_broadcast(
    spark, monkeypatch, repeated_keys, is_broadcast
):
    monkeypatch.setattr(duplicates, "_KEY_BUCKETS", 16)
    df = spark.range(1_000).union(spark.range(repeated_keys))
    assert (
        "Broadcast" in get_executed_plan(duplicates.count_row_occurrences(df, key="id"))
    ) == is_broadcast


def test_smaller_tasks_increases_partition_count_only_inside_context(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")

    def count_partitions() -> int:
        return (
            session.range(50_000).select(F.hash("id")).distinct().rdd.getNumPartitions()
        )

    with runtime.smaller_tasks(session, 1_000):
        assert count_partitions() > 1
    assert count_partitions() == 1


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (1 << 20, False)])
def test_broadcast_size_estimate_includes_string_length(
    scattered_spark, length, is_broadcast
):
    ids = scattered_spark.range(100)
    lookup = runtime.broadcast_if_small(
        ids.withColumn("note", repeat(F.hex("id"), length))
    )
    assert (
        "BroadcastHashJoin" in get_executed_plan(ids.join(lookup, "id"))
    ) == is_broadcast


@pytest.mark.parametrize("by_zip", [utilities.zip_bills, utilities.usual_utilities])
def test_skewed_utility_key_uses_broadcast_or_skew_join(
    skew_splitting_spark, monkeypatch, by_zip
):
    row_id = col("id")
    sales = skew_splitting_spark.range(2_000).select(
        row_id.alias("utility_number"),
        *[
            lit("1").alias(name)
            for name in (*utilities.UTILITY_LABELS, *SALES_MEASURES)
        ],
    )
    bridge = skew_splitting_spark.range(0, 40_000, 1, 8).select(
        F.hash(row_id).cast("string").alias("zip_code"),
        when(row_id % 3 > 0, 0).otherwise(row_id % 2_000).alias("eiaid"),
    )
    assert "BroadcastHashJoin" in get_executed_plan(by_zip(sales, bridge))

    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1_000)
    result = by_zip(sales, bridge)
    result.collect()
    assert "skew=true" in get_executed_plan(result)


def test_keyed_table_with_few_updates_is_read_without_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(100))
    table.upsert(spark.range(95, 200), is_new=col("id") >= 100)
    assert count_shuffles(table.read()) == 0 and table.read().count() == 200


def test_large_batch_diff_scans_each_side_once_and_joins_once(
    scattered_spark, messy_dir, tmp_path
):
    batch = read_source(scattered_spark, messy_dir, "raw_installs")
    systems = CurrentSystemsTable(scattered_spark, str(tmp_path))
    systems.merge(batch)
    changes = systems.changes(batch).select("report_id", "replaced.system_id")
    plan = get_executed_plan(changes)
    assert (
        plan.count("FileScan") == count_shuffles(changes) == 2
        and plan.count("Join") == 1
    )
    assert "installer_name" not in plan


def test_small_batch_diff_prefilters_systems_with_broadcast_semi_join(
    spark, messy_dir, tmp_path
):
    batch = read_source(spark, messy_dir, "raw_installs")
    systems = CurrentSystemsTable(spark, str(tmp_path))
    systems.merge(batch)
    assert re.search(
        "BroadcastHashJoin .* LeftSemi", get_executed_plan(systems.changes(batch))
    )
