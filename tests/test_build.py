"""End-to-end tests for the warehouse refresh. Malformed records and files are synthetic."""

import logging
import uuid

import pytest
from pyspark.errors import PySparkException

from starmart.cli import main
from starmart.operators.quality import QualityError
from starmart.plans import audits, build, deliveries, profiles, reports, stages
from starmart.plans.comparison import compare_warehouses
from starmart.plans.stages import Stages
from starmart.queries import all_queries, equivalent_sql
from starmart.schemas import SOURCE_TABLES, staged_schema
from starmart.sources.tables import Sources, read_source
from starmart.storage.stage_cache import StageCache
from starmart.storage.warehouse import Warehouse
from tests import builders
from tests.compare import assert_matches_sql, assert_rows_equal, connect_duckdb

STAR_SCHEMA_QUERIES = {
    "solar_metrics": "build_warehouse",
    "zipcodes": "zipcode_dim",
    "utility": "utility_dim",
    "installer": "installer_dim",
}
MANUFACTURER_COLUMN = "installer_primary_module_manufacturer"
DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def assert_warehouse_matches_sql(warehouse: Warehouse, data_dir: str) -> None:
    for table, query in STAR_SCHEMA_QUERIES.items():
        assert_matches_sql(warehouse.table(table), equivalent_sql(query), data_dir)


def test_refresh_overwrites_tables_unless_strict_check_fails(
    spark, messy_dir, tmp_path
):
    other_dir = builders.write_sources(
        tmp_path, builders.generate_messy_sources(seed=12)
    )
    warehouse = build.load_directly(spark, other_dir)
    with pytest.raises(QualityError, match="unique_keys on rooftops"):
        build.refresh(Sources(spark, messy_dir), warehouse, strict=True)
    assert_warehouse_matches_sql(warehouse, other_dir)

    check_results = build.refresh(Sources(spark, messy_dir), warehouse)
    assert_rows_equal(
        check_results,
        connect_duckdb(messy_dir).sql(equivalent_sql("quality_report")).fetchall(),
    )
    assert_warehouse_matches_sql(warehouse, messy_dir)


def make_source_files(tables: dict) -> dict[str, dict[str, bytes]]:
    """Serialize the source tables in varying layouts, adding an older workbook and malformed files."""

    def to_csv_files(source, columns, encoding):
        def serialize_rows(rows, columns, line_end):
            records = [[row[column.name] for column in columns] for row in rows]
            header = [column.header for column in columns]
            return builders.csv_bytes([header, *records], encoding, line_end)

        rows = tables[source]
        return {
            "a.csv": serialize_rows(rows[:40], columns, "\n"),
            "b.csv": serialize_rows(rows[40:], columns[::-1], "\r\n"),
        }

    sales_columns = SOURCE_TABLES["raw_utility_sales"].names
    sales_rows = [
        [row[name] for name in sales_columns] for row in tables["raw_utility_sales"]
    ]
    return {
        "install_files": to_csv_files(
            "raw_installs", deliveries.INSTALL_COLUMNS, "latin-1"
        )
        | {"c.csv": b"Zip Code,Battery System\n02134,yes\n"},
        "bridge_files": to_csv_files(
            "raw_utility_zips", deliveries.LOOKUP_COLUMNS, "utf-8"
        ),
        "sales_workbooks": {
            "new.xlsx": builders.sales_workbook([[2018, *row] for row in sales_rows]),
            "old.xlsx": builders.sales_workbook(
                [[2017, *row] for row in sales_rows[:9]]
            ),
            "cut.xlsx": b"PK",
        },
        "postal_files": to_csv_files(
            "raw_zipcodes", deliveries.POSTAL_COLUMNS, "utf-8"
        ),
    }


@pytest.fixture
def latin_sources():
    tables = builders.generate_messy_sources()
    installs = [
        row
        for row in tables["raw_installs"]
        if max(row["installer_name"] or "a") <= "ÿ"
    ]
    return tables | {"raw_installs": installs}


def test_build_from_archived_files_matches_build_from_tables(
    spark, latin_sources, tmp_path, caplog
):
    tables_dir = builders.write_sources(tmp_path / "tables", latin_sources)
    archives = {
        table: [
            {"file_name": name, "file_bytes": content}
            for name, content in files.items()
        ]
        for table, files in make_source_files(latin_sources).items()
    }
    other_tables = {
        name: latin_sources[name]
        for name in ("raw_zipcodes", "raw_census", "raw_rooftops")
    }
    files_dir = builders.write_sources(tmp_path / "files", other_tables | archives)
    with caplog.at_level(logging.WARNING, "starmart"):
        result = build.build_warehouse_from_files(spark, files_dir)
    assert_matches_sql(result, equivalent_sql("build_warehouse"), tables_dir)
    assert "cut.xlsx" in caplog.text and "02134,yes" in caplog.text


def test_cli_builds_from_files_and_runs_reports_and_sql(
    spark, latin_sources, tmp_path, capsys
):
    tables_dir = builders.write_sources(tmp_path / "tables", latin_sources)
    other_tables = {
        name: latin_sources[name] for name in ("raw_census", "raw_rooftops")
    }
    data_dir = builders.write_sources(tmp_path / "data", other_tables)
    input_dirs = []
    for source, files in make_source_files(latin_sources).items():
        (tmp_path / source).mkdir()
        input_dirs.append(str(tmp_path / source))
        for name, content in files.items():
            (tmp_path / source / name).write_bytes(content)
    location = str(tmp_path / "warehouse")
    output = str(tmp_path / "answer")

    def run_cli(*args: str) -> int:
        return main(["--database", f"cli_{uuid.uuid4().hex}", *args])

    assert run_cli("report", location, str(tmp_path / "reports")) == 1
    files = ["--files", *input_dirs[:3], "--postal-files", input_dirs[3]]
    assert run_cli("build", data_dir, location, *files) == 0
    assert_warehouse_matches_sql(
        Warehouse.loaded(spark, location, f"cli_{uuid.uuid4().hex}"), tables_dir
    )
    assert run_cli("report", location, str(tmp_path / "reports")) == 0
    assert "manufacturer_in_top_cities" in capsys.readouterr().out
    statement = "SELECT installer_name FROM installer WHERE installer_id = :id"
    assert (
        run_cli(
            "sql", location, statement, "--parameters", '{"id": 0}', "--output", output
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(output), [(" Acme Solar ",)])


def test_cli_lists_and_runs_queries(spark, messy_dir, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    assert main(["run", "condition_counts", messy_dir]) == 0
    assert "revenue_not_filed" in capsys.readouterr().out


def test_resumed_build_does_not_read_sources_of_cached_stages(
    spark, messy_dir, tmp_path
):
    cache = StageCache(spark, str(tmp_path))
    Stages(Sources(spark, messy_dir), cache).together("census", "rooftops")
    remaining = SOURCE_TABLES.keys() - {"raw_census", "raw_rooftops"}
    sources = Sources(
        spark, **{name: read_source(spark, messy_dir, name) for name in remaining}
    )
    assert_matches_sql(
        Stages(sources, cache).fact, equivalent_sql("metrics_fact"), messy_dir
    )


def test_cached_build_loads_without_sources_and_is_keyed_by_join_type(
    spark, messy_dir, tmp_path
):
    cache = StageCache(spark, str(tmp_path))
    warehouse = Warehouse.in_scratch(spark)
    outer_df = Stages(Sources(spark, messy_dir), cache).fact
    check_results = build.refresh(Sources(spark), warehouse, cache)
    assert_warehouse_matches_sql(warehouse, messy_dir)
    assert_rows_equal(
        check_results,
        connect_duckdb(messy_dir).sql(equivalent_sql("quality_report")).fetchall(),
    )

    inner_df = Stages(Sources(spark, messy_dir), cache, how="inner").fact
    assert inner_df.count() < outer_df.count()
    assert_rows_equal(inner_df, Stages(Sources(spark, messy_dir), how="inner").fact)


def test_all_rejected_fractional_census_counts_are_stored(spark, tmp_path, caplog):
    tables = builders.generate_messy_sources()
    active_rows = [
        row for row in tables["raw_zipcodes"] if row["decommissioned"] is False
    ]
    valid_zips = [row["zipcode"].zfill(5) for row in active_rows]
    tables["raw_census"] = [
        {"geo_id": code, "bachelors_degree_2": 0.5} for code in valid_zips
    ]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with caplog.at_level(logging.WARNING, "starmart"):
        build.refresh(
            Sources(spark, builders.write_sources(tmp_path, tables)), warehouse
        )
    findings_dir = f"{warehouse.location}/findings/v000001/fractional_counts"
    assert (
        len(valid_zips) > 20
        and f"{len(valid_zips)}, all listed in {findings_dir}" in caplog.text
    )
    assert_rows_equal(
        spark.read.parquet(findings_dir),
        [(code, "bachelors_degree_2", 0.5) for code in valid_zips],
    )


def test_reports_and_build_handle_empty_strings_consistently(spark, tmp_path):
    values_to_blank = {
        "city": ("ZION", "alta"),
        "ownership": ("Municipal",),
        "module_manufacturer_1": ("Helio",),
    }
    tables = {
        name: [
            {k: "" if v in values_to_blank.get(k, ()) else v for k, v in row.items()}
            for row in rows
        ]
        for name, rows in builders.generate_messy_sources().items()
    }
    data_dir = builders.write_sources(tmp_path, tables)
    warehouse = build.build_scratch_from_tables(spark, data_dir)
    expected = warehouse.sql(reports.MARKETS_BY_OWNERSHIP_SQL, {"min_income": 50_000})
    assert_rows_equal(reports.sql_over_star(spark, data_dir), expected)
    written_reports = reports.write_reports(warehouse, str(tmp_path / "reports"))
    assert_rows_equal(
        reports.market_report(spark, data_dir), reports.stack_reports(written_reports)
    )


def test_warehouse_diff_ignores_surrogate_keys(spark, tmp_path):
    def load_warehouse(name: str, **tables: list) -> str:
        dfs = {
            t: builders.make_df(spark, rows, staged_schema(t))
            for t, rows in tables.items()
        }
        Warehouse(spark, str(tmp_path / name)).insert_rows(dfs)
        return str(tmp_path / name)

    def make_fact(zip_code: str, installer_id: int, kw: float | None) -> dict:
        return {
            "zip_code": zip_code,
            "primary_installer_id": installer_id,
            "kw_median": kw,
        }

    old_path = load_warehouse(
        "old",
        solar_metrics=[
            make_fact("1", 0, 5e6),
            make_fact("2", 0, 1),
            make_fact("2", 0, 3),
            make_fact("3", 1, None),
        ],
        installer=[(0, "Acme", "Helio"), (1, "Zed", ""), (2, None, "Volt")],
        utility=[("1", "Coop", None, "Bundled")],
    )
    new_path = load_warehouse(
        "new",
        solar_metrics=[
            make_fact("1", 1, 5e6 + 1),
            make_fact("2", 2, 3),
            make_fact("3", 2, 0),
        ],
        installer=[
            (1, "Acme", "Helio"),
            (2, "Zed", None),
            (0, "", "Célula"),
            (3, "Sun", None),
        ],
    )
    assert (
        main(["compare", old_path, new_path, "--output", str(tmp_path / "changes")])
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "changes")),
        [
            (
                "solar_metrics",
                "2",
                "primary_installer_id",
                "changed",
                None,
                None,
                "Acme",
                "Zed",
            ),
            ("solar_metrics", "3", "kw_median", "changed", None, 0.0, None, None),
            (
                "installer",
                None,
                MANUFACTURER_COLUMN,
                "changed",
                None,
                None,
                "Volt",
                "Célula",
            ),
            ("installer", "Sun", MANUFACTURER_COLUMN, "added", None, None, None, None),
            ("utility", "1", "utility_name", "removed", None, None, "Coop", None),
            ("utility", "1", "ownership", "removed", None, None, None, None),
            ("utility", "1", "service_type", "removed", None, None, "Bundled", None),
        ],
    )


def test_file_and_table_builds_differ_only_where_source_rows_differ(
    spark, latin_sources, tmp_path
):
    archives = {
        table: [
            {"file_name": name, "file_bytes": content}
            for name, content in files.items()
        ]
        for table, files in make_source_files(latin_sources).items()
    }
    new_install = {
        "zip_code": "02134",
        "installer_name": "Aardvark",
        "module_manufacturer_1": "Helio",
    }
    tables = latin_sources | {
        "raw_installs": [*latin_sources["raw_installs"], new_install]
    }
    changes = compare_warehouses(
        spark, builders.write_sources(tmp_path, tables | archives)
    )
    assert_rows_equal(
        changes,
        [
            (
                "installer",
                "Aardvark",
                MANUFACTURER_COLUMN,
                "added",
                None,
                None,
                None,
                "Helio",
            )
        ],
    )


def test_invalid_numeric_values_are_logged(spark, messy_dir, caplog):
    with caplog.at_level(logging.WARNING, "starmart"):
        stages.utility_by_zip(spark, messy_dir)
        assert "not numbers" in caplog.text and "1,250" in caplog.text
        stages.metrics_fact(spark, messy_dir)
        assert "not whole numbers" in caplog.text and "150.5" in caplog.text


def test_strict_parsing_raises_on_non_numeric_values(spark, messy_dir):
    with pytest.raises(PySparkException, match="not a number"):
        audits.parse_measures(spark, messy_dir, strict=True).collect()


@pytest.mark.parametrize(
    ("switches", "expected"),
    [
        ({}, [(1, "00501", None), (2, "00501", None)]),
        ({"replace_markers": False}, [(1, "00501", -9999), (2, "00501", -9999)]),
        ({"short_zips": False}, [(1, "00501", None)]),
    ],
)
def test_each_cleaning_step_can_be_disabled(spark, tmp_path, switches, expected):
    installs = [
        {"report_id": report_id, "zip_code": raw_zip, "battery_system": -9999}
        for report_id, raw_zip in enumerate(["501", "00501-1234"], start=1)
    ]
    zipcodes = [{"zipcode": "501", "decommissioned": False}]
    tables = {"raw_zipcodes": zipcodes, "raw_installs": installs}
    cleaned_df = stages.clean_installs(
        spark, builders.write_sources(tmp_path, tables), **switches
    )
    assert_rows_equal(
        cleaned_df.select("report_id", "zip_code", "battery_system"), expected
    )


def test_export_summary_covers_every_column(spark, messy_dir):
    expected = []
    for table, query in (
        STAR_SCHEMA_QUERIES | {"solar_metrics": "metrics_fact"}
    ).items():
        relation = connect_duckdb(messy_dir).sql(equivalent_sql(query))
        for position, (name, dtype) in enumerate(zip(relation.columns, relation.types)):
            values = [row[position] for row in relation.fetchall()]
            length = (
                sum(len(value or "") for value in values)
                if dtype == "VARCHAR"
                else None
            )
            expected.append(
                (table, name, position + 1, len(values), values.count(None), length)
            )
    assert len(expected) == 29
    assert_rows_equal(build.export_star(spark, messy_dir), expected)


def iter_source_columns(data_dir: str):
    for table in SOURCE_TABLES:
        relation = connect_duckdb(data_dir).view(table)
        columns = relation.to_arrow_table().to_pydict()
        for position, (name, dtype) in enumerate(
            zip(columns, map(str, relation.types)), start=1
        ):
            yield table, name, position, DUCKDB_TO_SPARK_TYPES.get(
                dtype, dtype.lower()
            ), columns[name]


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
def test_column_profiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for table, name, _, dtype, values in iter_source_columns(data_dir):
        null_count = values.count(None)
        sentinel_count = sum(v in (-9999, "-9999", ".") for v in values)
        expected.append(
            (table, name, dtype, len(values) - null_count, null_count, sentinel_count)
        )
    assert_rows_equal(profiles.profile_columns(spark, data_dir), expected)


def test_catalog_describes_every_source_column(spark, sample_dir):
    catalog = profiles.column_catalog(spark, sample_dir)
    expected = [(*column[:4], True) for column in iter_source_columns(sample_dir)]
    assert_rows_equal(catalog.drop("description"), expected)
    assert catalog.filter("description IS NULL").isEmpty()
