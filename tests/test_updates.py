"""Incremental updates produce the same tables however batches are split, ordered or replayed."""

import pytest

from starmart.cli import main
from starmart.plans.stages import Stages
from starmart.plans.systems import CurrentSystemsTable, write_install_tables
from starmart.plans.yearly import InstallerTable, InstallMetricsTable
from starmart.queries import equivalent_sql
from starmart.schemas import RAW_INSTALLS
from tests import builders
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows


@pytest.fixture
def deliveries(spark, messy_dir):
    installs = Stages.open(spark, messy_dir).installs
    predicates = ["report_id < 9", "report_id BETWEEN 9 AND 690", "report_id > 690"]
    return {predicate: installs.filter(predicate) for predicate in predicates}


def test_current_systems_merge_handles_late_and_replayed_batches(spark, tmp_path):
    reports = builders.generate_messy_sources()["raw_installs"]
    systems = CurrentSystemsTable(spark, str(tmp_path))
    for part in (0, 2, 1, 0):
        systems.merge(builders.make_df(spark, reports[part::3], RAW_INSTALLS))

    sorted_reports = sorted(
        reports, key=lambda report: (report["reported_at"], report["report_id"])
    )
    latest = {
        r["system_id"]: r.values() for r in sorted_reports if r["system_id"] is not None
    }
    assert_rows_equal(systems.table.read(), latest.values())
    null_key_rows = {tuple(r.values()) for r in reports if r["system_id"] is None}
    assert_rows_equal(systems.set_aside.read(), null_key_rows)
    assert spark.read.parquet(f"{systems.table.folder.latest().path}/rows").isEmpty()


@pytest.mark.parametrize("session", ["spark", "scattered_spark"])
def test_merge_handles_nulls_duplicates_and_empty_batches(request, tmp_path, session):
    spark = request.getfixturevalue(session)
    systems = CurrentSystemsTable(spark, str(tmp_path))
    columns = ["report_id", "system_id", "zip_code"]
    common = {"reported_at": builders.TIMESTAMPS[0]}

    def make_batch(*rows):
        return builders.make_df(
            spark, [dict(zip(columns, row)) | common for row in rows], RAW_INSTALLS
        )

    first = make_batch(
        (1, 1, "a"), (5, 2, "b"), (None, 3, "c"), (2, 4, "d"), (3, None, "e")
    )
    second = make_batch(
        *[(6, 1, None), (4, 2, "f"), (7, 3, "g"), (8, 5, "h"), (9, None, None)] * 2
    )
    for reports in (make_batch(), first, make_batch()):
        systems.merge(reports)
    stored = {row.system_id: row for row in systems.table.lookup(second).collect()}
    replaced = {
        row.system_id: row.replaced for row in systems.changes(second).collect()
    }
    assert replaced == {1: stored[1], 3: stored[3], 5: None}

    systems.merge(second)
    expected = [(6, 1, None), (5, 2, "b"), (7, 3, "g"), (2, 4, "d"), (8, 5, "h")]
    assert_rows_equal(systems.table.read().select(columns), expected)
    assert_rows_equal(
        systems.set_aside.read().select(columns), [(3, None, "e"), (9, None, None)]
    )


def test_incremental_metrics_match_full_refresh(spark, messy_dir, deliveries, tmp_path):
    for name, installs in deliveries.items():
        InstallMetricsTable(spark, str(tmp_path)).fold(installs, name)
    table = InstallMetricsTable(spark, str(tmp_path))
    rows_before_replay = collect_rows(table.read())
    for name, installs in deliveries.items():
        table.fold(installs, name)
    assert_rows_equal(table.read(), rows_before_replay)
    metrics = table.read().drop("change", "previous_installer_name")
    assert_matches_sql(metrics, equivalent_sql("zip_install_metrics"), messy_dir)


def test_retrying_failed_update_counts_rows_once(
    spark, deliveries, tmp_path, monkeypatch
):
    table = InstallMetricsTable(spark, str(tmp_path))
    installs = deliveries["report_id < 9"]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table, "update", lambda *_: 1 / 0)
        table.fold(installs, "first")
    assert_rows_equal(table.read(), [])
    table.fold(installs, "first")
    assert table.read().groupBy().sum("install_rows").first()[0] == installs.count()


def test_installer_ids_are_stable_across_updates(
    spark, messy_dir, deliveries, tmp_path
):
    table, known_names = InstallerTable(spark, str(tmp_path)), []
    for batch_name, installs in deliveries.items():
        table.fold(installs, batch_name)
        table.fold(installs, batch_name)
        new_names = sorted(
            {row.installer_name for row in installs.collect()} - {None, *known_names}
        )
        known_names += new_names
        expected = [
            (index, name, name in new_names) for index, name in enumerate(known_names)
        ]
        assert_rows_equal(
            table.read().select("installer_id", "installer_name", "is_new"), expected
        )
    expected_sql = (
        f"SELECT * EXCLUDE (installer_id) FROM ({equivalent_sql('installer_dim')})"
    )
    assert_matches_sql(
        table.read().drop("installer_id", "is_new"), expected_sql, messy_dir
    )


def test_install_fact_is_written_with_dimension_tables(spark, messy_dir, tmp_path):
    write_install_tables(Stages.open(spark, messy_dir), str(tmp_path))
    for dimension in ("installer", "manufacturer", "module_model"):
        stored = spark.read.parquet(str(tmp_path / "v000001" / dimension))
        assert_matches_sql(stored, equivalent_sql(f"{dimension}_dim"), messy_dir)


@pytest.mark.parametrize(
    ("table", "query", "columns"),
    [
        ("systems", "current_reports", "system_id, report_id"),
        ("installers", "installer_dim", "installer_id, installer_name"),
        ("install_metrics", "zip_install_metrics", "zip_code, install_rows"),
    ],
)
def test_cli_update_command(spark, messy_dir, tmp_path, table, query, columns):
    input_path = f"{messy_dir}/raw_installs.parquet"
    output = str(tmp_path / "output")
    command = ["update", table, messy_dir, input_path, "2019", str(tmp_path / "table")]
    assert main(command) == main([*command, "--output", output]) == 0
    stored = spark.read.parquet(output).select(columns.split(", "))
    assert_matches_sql(
        stored, f"SELECT {columns} FROM ({equivalent_sql(query)})", messy_dir
    )
