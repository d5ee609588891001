"""Storage layer tests: data persistence and consistency after failed or interrupted writes."""

import json
import random
import uuid
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from starmart.plans.build import reload_from_staging
from starmart.runtime import materialize, run_concurrently, shared_folder
from starmart.schemas import STAR_TABLES, staged_schema
from starmart.storage import folders
from starmart.storage.csv_export import (
    current_export,
    export_tables,
    read_staged,
    sink_csv,
)
from starmart.storage.folders import VersionedFolder
from starmart.storage.keyed_table import SNAPSHOT_INTERVAL, KeyedTable
from starmart.storage.stage_cache import StageCache
from starmart.storage.warehouse import Warehouse
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows


def make_failing_df(spark):
    """Return a DataFrame whose job fails after some of its tasks have succeeded."""
    value = when(col("id") == 3, raise_error(lit("stopped"))).otherwise(col("id"))
    return spark.range(0, 4, 1, 4).select(
        col("id").cast("string").alias("k"), value.alias("v")
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_only_committed_versions_are_visible(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with folder.commit("2019/Q1: 100%"):
        assert folder.latest() is None
    with pytest.raises(KeyboardInterrupt), folder.commit("stopped"):
        raise KeyboardInterrupt
    with folder.commit() as path:
        assert not list(Path(path).iterdir())
    assert [(v.number, v.label) for v in folder.versions()] == [
        (1, "2019/Q1: 100%"),
        (3, ""),
    ]
    assert folder.has("2019/Q1: 100%") and not folder.has("stopped")


def test_writer_caches_folder_listing_and_reader_sees_new_commits(
    spark, tmp_path, monkeypatch
):
    writer, reader = (VersionedFolder(spark, str(tmp_path)) for _ in range(2))
    with writer.commit("0"):
        assert not reader.has("0")
    assert reader.has("0")
    with monkeypatch.context() as patch:
        patch.setattr(folders, "entry_names", lambda *_: pytest.fail("listed again"))
        for batch in "123":
            assert not writer.has(batch)
            with writer.commit(batch):
                assert len(writer.versions()) == int(batch)
    assert reader.versions() == writer.versions()


def test_upserts_keep_latest_value_per_key_across_snapshots(spark, tmp_path):
    rng, expected = random.Random(1), {}
    table = KeyedTable(spark, str(tmp_path), "k string, v bigint", ["k"])
    assert_rows_equal(table.read(), [])
    for step in range(SNAPSHOT_INTERVAL + 3):
        rows = {
            key: rng.choice([step, step, None])
            for key in rng.sample([None, *"abcde"], 2)
        }
        rows[f"only in {step}"] = step
        table.upsert(make_df(spark, rows.items(), table.schema))
        expected |= rows
        assert_rows_equal(table.read(), expected.items())
    lookup_keys = make_df(
        spark, [("a",), ("a",), ("only in 0",), ("absent",)], "k string"
    )
    assert_rows_equal(
        table.lookup(lookup_keys), [("a", expected["a"]), ("only in 0", 0)]
    )
    versions_read = {Path(file).parent.parent for file in table.read().inputFiles()}
    assert len(versions_read) == 3


def test_table_is_compacted_only_when_upserts_exceed_its_size(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, step int", ["id"])
    num_rows = SNAPSHOT_INTERVAL + 2
    for step in range(2 * SNAPSHOT_INTERVAL + 2):
        table.upsert(spark.range(1 if step else num_rows).withColumn("step", lit(step)))
    assert_rows_equal(
        table.read(), [(0, step), *[(key, 0) for key in range(1, num_rows)]]
    )
    compacted_versions = [path.parent for path in tmp_path.glob("*/snapshot")]
    assert compacted_versions == [
        Path(table.folder.versions()[2 * SNAPSHOT_INTERVAL].path)
    ]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k string, v bigint", ["k"])
    table.upsert(make_df(spark, [("0", 9)], table.schema))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(make_failing_df(spark))
    assert_rows_equal(table.read(), [("0", 9)])


def test_stage_cache_read_and_write_flags_are_independent(spark, tmp_path):
    def run_stage(value, **cache_flags):
        cache = StageCache(spark, str(tmp_path), **cache_flags)
        return (
            cache.cached_stage("s", lambda: make_df(spark, [(value,)], "zip string"))
            .first()
            .zip
        )

    assert run_stage("00001", write=False) == "00001"
    assert run_stage("00002") == "00002"
    assert run_stage("00003") == "00002"
    assert run_stage("00004", read=False, write=False) == "00004"
    assert run_stage("00005", write=False) == "00002"
    assert run_stage("00006", read=False) == "00006"
    assert run_stage("00007") == "00006"


def test_partially_written_stage_is_not_reused(spark, tmp_path):
    cache = StageCache(spark, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        cache.cached_stage("s", lambda: make_failing_df(spark))
    assert not cache.is_reusable("s")
    assert_rows_equal(cache.cached_stage("s", lambda: spark.range(1)), [(0,)])


def test_staged_csv_round_trips(spark, tmp_path):
    rng = random.Random(2)
    texts = ["00501", "null", "\\N", "#x", "\r", "x" * 20_000]
    special_chars = " \t,\"\\\r\né#\0'"
    texts += [
        "".join(rng.choices(special_chars, k=rng.randrange(1, 6))) for _ in range(900)
    ]
    rows = [(text, rng.random() * 10 ** rng.randrange(-9, 25), text) for text in texts]
    source = make_df(spark, [*rows, ("", None, None)], "a string, n double, b string")
    sink_csv(source, str(tmp_path / "out"))
    actual = collect_rows(read_staged(spark, str(tmp_path / "out"), source.schema))
    assert Counter(actual) == Counter([*rows, (None, None, None)])


def test_every_staged_file_has_header_and_no_scientific_notation(spark, tmp_path):
    df = make_df(spark, [(None, 50_000_000.0, 7)] * 2, "a string, b double, c bigint")
    sink_csv(df, str(tmp_path / "out"))
    contents = [file.read_text() for file in (tmp_path / "out").glob("*.csv")]
    assert contents == ["a,b,c\n,50000000,7\n"] * 2


def test_only_complete_export_replaces_previous_export(spark, tmp_path):
    location = str(tmp_path)
    schema = spark.range(1).schema
    with pytest.raises(FileNotFoundError):
        current_export(spark, location, "t")
    export_tables(spark, {"t": spark.range(5)}, location)
    export_tables(spark, {"t": spark.range(1)}, location)
    with pytest.raises(Exception, match="stopped"):
        export_tables(
            spark, {"t": spark.range(9), "other": make_failing_df(spark)}, location
        )
    assert_rows_equal(
        read_staged(spark, current_export(spark, location, "t"), schema), [(0,)]
    )
    manifest = json.loads((tmp_path / "manifest.json").read_text())
    assert list(manifest) == ["t"]
    assert_rows_equal(spark.read.csv(manifest["t"], header=True), [("0",)])


@pytest.fixture
def warehouse(spark):
    scratch_warehouse = Warehouse.in_scratch(spark)
    scratch_warehouse.create_tables()
    return scratch_warehouse


def make_staged_tables(spark, *zips):
    rows = [{"zip_code": code} for code in zips]
    return {"solar_metrics": make_df(spark, rows, staged_schema("solar_metrics"))}


def fact_rows(spark, *zips):
    df = make_staged_tables(spark, *zips)["solar_metrics"]
    return {"solar_metrics": df.select(sorted(df.columns))}


def test_ids_stay_unique_across_appends(spark, warehouse):
    warehouse.insert_rows(fact_rows(spark, "00502", "00501", "00501"))
    warehouse.insert_rows(fact_rows(spark, "00501"))
    expected = [(0, "00501"), (1, "00501"), (2, "00502"), (3, "00501")]
    assert_rows_equal(
        warehouse.table("solar_metrics").select("id", "zip_code"), expected
    )


def test_create_tables_preserves_rows_and_drop_tables_deletes_them(spark, warehouse):
    warehouse.insert_rows(fact_rows(spark, "00501"))
    warehouse.create_tables()
    reopened = Warehouse.loaded(spark, warehouse.location, f"other_{uuid.uuid4().hex}")
    assert (
        reopened.table("solar_metrics").count()
        == warehouse.table("solar_metrics").count()
        == 1
    )
    warehouse.drop_tables()
    warehouse.drop_tables()
    warehouse.create_tables()
    for name, schema in STAR_TABLES.items():
        assert (
            warehouse.table(name).schema == schema and warehouse.table(name).isEmpty()
        )


@pytest.mark.parametrize(
    "record", ["x,Acme,Helio", "1,Acme", "1,Acme,Helio,more", ",Acme,Helio"]
)
def test_malformed_record_fails_only_its_own_table_load(warehouse, tmp_path, record):
    (tmp_path / "installer.csv").write_text(f"any,header,names\n0,Zed,\n{record}\n")
    (tmp_path / "utility.csv").write_text("a,b,c,d\n00501,Coop,,Bundled\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|must not be null"):
        warehouse.bulk_load(
            {t: str(tmp_path / f"{t}.csv") for t in ("installer", "utility")}
        )
    assert_rows_equal(warehouse.table("installer"), [])
    assert_rows_equal(warehouse.table("utility"), [("00501", "Coop", None, "Bundled")])


def test_sql_binds_parameters_and_preserves_current_database(spark, warehouse):
    warehouse.insert_rows(fact_rows(spark, "00501", "O'501"))
    result = warehouse.sql(
        "SELECT id FROM solar_metrics WHERE zip_code = :zip", {"zip": "O'501"}
    )
    assert spark.catalog.currentDatabase() == "default"
    assert_rows_equal(result, [(1,)])


def test_warehouses_sharing_a_database_are_isolated(spark, tmp_path):
    for code in ("00501", "00502"):
        reload_from_staging(
            Warehouse(spark, str(tmp_path / code)), make_staged_tables(spark, code)
        )
    warehouses = {
        code: Warehouse.loaded(spark, str(tmp_path / code))
        for code in ("00501", "00502")
    }
    for code, warehouse in warehouses.items():
        warehouse.insert_rows(fact_rows(spark, code))
        assert_rows_equal(
            warehouse.table("solar_metrics").select("zip_code"), [(code,)] * 2
        )
        assert_rows_equal(
            warehouse.sql("SELECT zip_code FROM solar_metrics"), [(code,)] * 2
        )


def test_failed_reload_preserves_previous_rows(spark, warehouse):
    reload_from_staging(warehouse, make_staged_tables(spark, "00501"))
    null_key_tables = {
        "utility": make_df(spark, [{"ownership": "Municipal"}], STAR_TABLES["utility"])
    }
    with pytest.raises(Exception, match="must not be null"):
        reload_from_staging(
            warehouse, make_staged_tables(spark, "00502") | null_key_tables
        )
    catalog_df = spark.table(f"{warehouse.database}.solar_metrics")
    reopened_df = Warehouse.loaded(spark, warehouse.location).table("solar_metrics")
    for fact_df in (catalog_df, warehouse.table("solar_metrics"), reopened_df):
        assert_rows_equal(fact_df.select("zip_code"), [("00501",)])
