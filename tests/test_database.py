"""Test JDBC reads and appends (using in-memory Derby in the Spark process) and SQLite reads."""

import sqlite3
import uuid
from contextlib import closing

import pytest
from pyspark.sql.types import StructType

from starmart.cli import main
from starmart.plans.external import extract_census, fetch_sources, publish
from starmart.plans.stages import Stages
from starmart.queries import equivalent_sql
from starmart.schemas import STAR_TABLES, staged_schema
from starmart.sources.catalog import list_remote_columns
from starmart.sources.database import Database, SqliteFile, append_rows, read_query
from starmart.sources.tables import Sources, read_source
from starmart.storage.warehouse import Warehouse
from tests.builders import make_df, generate_messy_sources, write_sources
from tests.compare import assert_matches_sql, assert_rows_equal

ROWS = [("00501", 1, 2.0), ("50000", 5, None), ("O'X", None, 0.5)]


@pytest.fixture
def database(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    db = Database(f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true")
    writer = make_df(spark, ROWS, "ZIP string, A int, B double").write
    writer.option("createTableColumnTypes", "ZIP VARCHAR(9)").jdbc(db.url, "figures")
    return db


@pytest.fixture
def sqlite_file(tmp_path):
    db = SqliteFile(str(tmp_path / "100% #1?.sqlite"))
    with closing(sqlite3.connect(db.path)) as connection, connection:
        connection.execute("CREATE TABLE figures (zip text, a int, b double)")
        connection.executemany("INSERT INTO figures VALUES (?, ?, ?)", ROWS)
    return db


@pytest.mark.parametrize(
    ("column", "points"),
    [(None, []), ("zip", ["O'", "50000", "50000"]), ("a", [5, -1, 10])],
)
def test_partitioned_jdbc_read_returns_each_row_once(spark, database, column, points):
    sql = "SELECT zip, a, a + b AS total FROM figures;"
    result = read_query(spark, database, sql, column, points)
    assert result.columns == ["zip", "a", "total"]
    assert result.rdd.getNumPartitions() == len(set(points)) + 1
    assert_rows_equal(
        result, [("00501", 1, 3.0), ("50000", 5, None), ("O'X", None, None)]
    )


@pytest.mark.parametrize(
    ("column", "points"),
    [(None, []), ("zip", ["O'", "50000", "50000"]), ("a", [5, -1, 10])],
)
def test_partitioned_sqlite_read_returns_each_row_once(
    spark, sqlite_file, column, points
):
    sql = "SELECT zip, a, a + b AS total FROM figures;"
    schema = StructType.fromDDL("zip string, a int, total double")
    result = read_query(spark, sqlite_file, sql, column, points, schema)
    assert result.schema == schema
    assert result.rdd.getNumPartitions() == len(set(points)) + 1
    assert_rows_equal(
        result, [("00501", 1, 3.0), ("50000", 5, None), ("O'X", None, None)]
    )


@pytest.mark.parametrize(
    ("columns", "refusal"),
    [
        (None, "give sqlite_schema"),
        ("city string", "no such column"),
        ("b int", "truncated"),
    ],
)
def test_sqlite_read_requires_compatible_schema(spark, sqlite_file, columns, refusal):
    schema = columns and StructType.fromDDL(columns)
    with pytest.raises(Exception, match=refusal):
        read_query(
            spark, sqlite_file, "SELECT * FROM figures", sqlite_schema=schema
        ).collect()


def test_split_points_require_partition_column(spark, database):
    with pytest.raises(ValueError, match="both"):
        read_query(spark, database, "SELECT * FROM figures", split_points=[1])


def test_appends_match_columns_by_name(spark, database):
    append_rows(
        make_df(spark, [(4.0, 3, "z")], "b double, a int, zip string"),
        database,
        "figures",
    )
    assert_rows_equal(
        read_query(spark, database, "SELECT * FROM figures"), [*ROWS, ("z", 3, 4.0)]
    )


def test_lists_remote_table_columns(spark, database):
    columns = [("zip", 1, "varchar"), ("a", 2, "integer"), ("b", 3, "double")]
    expected = [("figures", *column, True, None) for column in columns]
    assert_rows_equal(
        list_remote_columns(spark, database, ["Figures", "f_gures"]), expected
    )


def test_census_metrics_are_pushed_down_to_database(spark, database, messy_dir):
    census_df = read_source(spark, messy_dir, "raw_census")
    writer = census_df.toDF(*map(str.upper, census_df.columns)).write
    writer.option("createTableColumnTypes", "GEO_ID VARCHAR(9)").jdbc(
        database.url, "households"
    )
    metrics_df = extract_census(spark, database, "households")
    assert_matches_sql(metrics_df, equivalent_sql("census_extract"), messy_dir)


def test_rooftop_metrics_are_pushed_down_to_database(spark, database, messy_dir):
    rooftops_df = read_source(spark, messy_dir, "raw_rooftops").dropna(
        subset="region_name"
    )
    writer = rooftops_df.toDF(*map(str.upper, rooftops_df.columns)).write
    writer.option("createTableColumnTypes", "REGION_NAME VARCHAR(9)").jdbc(
        database.url, "roofs"
    )
    fetched = fetch_sources(spark, database, {"raw_rooftops": "roofs"})
    assert "count_qualified" not in fetched["raw_rooftops"].columns
    metrics_df = Stages(Sources(spark, messy_dir, **fetched)).rooftops
    assert_matches_sql(metrics_df, equivalent_sql("rooftops_by_zip"), messy_dir)


def test_cli_builds_from_and_publishes_to_same_database(
    spark, database, messy_dir, tmp_path
):
    census_df = read_source(spark, messy_dir, "raw_census")
    writer = census_df.toDF(*map(str.upper, census_df.columns)).write
    writer.option("createTableColumnTypes", "GEO_ID VARCHAR(9)").jdbc(
        database.url, "households"
    )
    data_dir = write_sources(
        tmp_path / "data", generate_messy_sources() | {"raw_census": []}
    )
    location = str(tmp_path / "warehouse")
    catalog_db = f"cli_{uuid.uuid4().hex}"

    def run_cli(*args: str) -> None:
        assert main(["--database", catalog_db, *args]) == 0

    def read_published(table: str):
        return read_query(spark, database, f"SELECT * FROM {table}")

    run_cli(
        "build",
        data_dir,
        location,
        "--url",
        database.url,
        "--fetch",
        "raw_census=households",
    )
    warehouse = Warehouse.loaded(spark, location, catalog_db)
    run_cli("publish", location, database.url)
    run_cli("publish", location, database.url, "--append")
    fact_count = 2 * warehouse.table("solar_metrics").count()
    assert_rows_equal(
        read_published("solar_metrics").select("id"), zip(range(fact_count))
    )
    assert_rows_equal(read_published("installer"), warehouse.table("installer"))
    run_cli("publish", location, database.url)
    for table in STAR_TABLES:
        assert_rows_equal(read_published(table), warehouse.table(table))
    assert_matches_sql(
        read_published("solar_metrics"), equivalent_sql("build_warehouse"), messy_dir
    )


def test_appends_respect_primary_keys_of_published_tables(spark, database):
    for names in (["Zed"], ["Acme", "Zed"]):
        facts = [
            {"zip_code": name, "primary_installer_id": n}
            for n, name in enumerate(names)
        ]
        tables = {"solar_metrics": facts, "installer": list(enumerate(names))}
        warehouse = Warehouse.in_scratch(spark)
        warehouse.insert_rows(
            {t: make_df(spark, tables[t], staged_schema(t)) for t in tables}
        )
        publish(warehouse, database, append=True)
    fact_df, installer_df = (
        read_query(spark, database, f"SELECT * FROM {table}") for table in tables
    )
    assert_rows_equal(installer_df, [(0, "Zed", None), (1, "Acme", None)])
    expected = [(0, "Zed", 0), (1, "Acme", 1), (2, "Zed", 0)]
    assert_rows_equal(
        fact_df.select("id", "zip_code", "primary_installer_id"), expected
    )
    for row, expected_error in [
        ((0, "00501"), "duplicate key"),
        ((None, "00501"), "NULL value"),
    ]:
        with pytest.raises(Exception, match=expected_error):
            invalid_df = make_df(spark, [row], "id bigint, zip_code string")
            append_rows(invalid_df, database, "solar_metrics")
