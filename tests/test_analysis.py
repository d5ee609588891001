"""Test analyses that are hard to express in SQL against brute-force results or error bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starmart.analysis import geography, names, prices, sketches
from starmart.queries import resolve_sql_dependencies
from tests import brute_force, builders
from tests.compare import assert_rows_equal, connect_duckdb, collect_rows


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch(data_dir: str, sql: str, uses: str = "valid_installs") -> list[tuple]:
    return (
        connect_duckdb(data_dir)
        .sql(resolve_sql_dependencies(f"-- uses: {uses}\n{sql}"))
        .fetchall()
    )


def test_installer_name_variants_are_grouped_transitively(spark, data_dir):
    sql = "SELECT installer_name, count(*) FROM raw_installs WHERE installer_name <> '-9999'"
    counts = dict(fetch(data_dir, f"{sql} GROUP BY ALL"))
    normalized = {
        n: "".join(c for c in n.lower() if c.isalpha() or c.isdecimal()) for n in counts
    }

    def is_fuzzy_match(a: str, b: str) -> bool:
        return (
            a == b != ""
            or min(len(a), len(b)) >= 8
            and brute_force.one_edit_apart(a, b)
        )

    edges = [
        (a, b)
        for a, b in combinations(counts, 2)
        if is_fuzzy_match(normalized[a], normalized[b])
    ]
    expected = []
    for group in brute_force.components(counts, edges):
        canonical, total = min(group, key=lambda n: (-counts[n], n)), sum(
            map(counts.get, group)
        )
        expected += [
            (name, counts[name], canonical, len(group), total) for name in group
        ]
    assert_rows_equal(names.installer_name_groups(spark, data_dir), expected)


def test_short_and_punctuation_only_names_are_not_fuzzy_matched(spark):
    unmatched = ["???", "!!", "", "abcdefg", "abcdefh", "abcdefgx"]
    raw_names = [*unmatched, "A-1", "a1", "a1"]
    groups = names.group_name_variants(
        builders.make_df(spark, zip(raw_names), "installer_name string")
    )
    expected = [*zip(unmatched, unmatched), ("A-1", "a1"), ("a1", "a1")]
    assert_rows_equal(groups.select("installer_name", "canonical_name"), expected)


def test_regions_are_connected_components_of_zips_sharing_a_utility(spark, data_dir):
    sql = "SELECT list(zip_code) FROM utility_bridge WHERE eiaid IS NOT NULL GROUP BY eiaid"
    service_areas = [zips for (zips,) in fetch(data_dir, sql, uses="utility_bridge")]
    edges = [edge for zips in service_areas for edge in pairwise(zips)]
    expected = []
    for region in brute_force.components([zips[0] for zips in service_areas], edges):
        summary = (
            min(region),
            len(region),
            sum(zips[0] in region for zips in service_areas),
        )
        expected += [(zip_code, *summary) for zip_code in region]
    assert_rows_equal(geography.utility_service_regions(spark, data_dir), expected)


def test_hotspots_are_connected_components_of_nearby_high_adoption_zips(
    spark, data_dir
):
    high_adoption_zips = fetch(
        data_dir,
        """SELECT zip_code, n, latitude, longitude
        FROM zipcode_dim JOIN raw_census ON geo_id = zip_code
        LEFT JOIN (SELECT zip_code, count(*) AS n FROM valid_installs GROUP BY ALL) USING (zip_code)
        WHERE latitude + longitude IS NOT NULL AND owner_occupied_housing_units > 0
        QUALIFY n / owner_occupied_housing_units
            >= 2 * sum(n) OVER () / sum(owner_occupied_housing_units) OVER ()""",
    )
    install_counts = {zip_code: n for zip_code, n, *_ in high_adoption_zips}
    edges = [
        (a[0], b[0])
        for a, b in combinations(high_adoption_zips, 2)
        if abs(a[2] - b[2]) < 1 and brute_force.haversine_km(a[2:], b[2:]) <= 15
    ]
    expected = []
    for hotspot in brute_force.components(install_counts, edges):
        summary = (min(hotspot), len(hotspot), sum(map(install_counts.get, hotspot)))
        expected += [
            (zip_code, install_counts[zip_code], *summary) for zip_code in hotspot
        ]
    assert_rows_equal(geography.solar_hotspots(spark, data_dir), expected)


def test_bill_trend_compares_only_consecutive_years(spark, tmp_path):
    filings = [
        (2015, 1, 100, 50),
        (2017, 1, 300, 100),
        (2017, 1, ".", 50),
        (2017, 2, ".", 9),
    ]
    rows = [
        (year, u, *[None] * 4, revenue, 1, customers)
        for year, u, revenue, customers in filings
    ]
    latest_sales = [
        (1, "30", "10"),
        (2, "5", "5"),
        (3, "5", "withheld"),
        (None, "1", "1"),
    ]
    columns = ("utility_number", "res_revenue_kusd", "res_customers")
    tables = {
        "sales_workbooks": [
            {"file_name": "a", "file_bytes": builders.sales_workbook(rows)}
        ],
        "raw_utility_sales": [dict(zip(columns, row)) for row in latest_sales],
    }
    assert_rows_equal(
        prices.utility_bill_trend(spark, builders.write_sources(tmp_path, tables)),
        [
            (1, 2015, 50.0, 2000.0, None, None),
            (1, 2017, 150.0, 2000.0, None, None),
            (1, 2018, 10.0, 3000.0, 2000.0, 1.5),
            (2, 2017, 9.0, 0.0, None, None),
            (2, 2018, 5.0, 1000.0, 0.0, None),
            (3, 2018, 0.0, None, None, None),
        ],
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = fetch(
        data_dir,
        """SELECT if(grouping(state_name) = 1, 'nation', 'state'), state_name, count(*),
               count(DISTINCT system_id), count(DISTINCT nullif(installer_name, '-9999')),
               count(DISTINCT zip_code)
        FROM valid_installs GROUP BY ROLLUP (state_name)""",
    )
    estimates = collect_rows(sketches.approx_market_reach(spark, data_dir))
    assert_rows_equal([row[:3] for row in estimates], [row[:3] for row in exact])
    exact_counts = {row[:2]: row[3:] for row in exact}
    for row in estimates:
        for estimate, count in zip(row[3:], exact_counts[row[:2]]):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_approx_quartile_rank_error_is_within_one_percent(spark, data_dir):
    groups = fetch(
        data_dir,
        """SELECT year(installation_date), measure, list(value ORDER BY value)
        FROM (UNPIVOT raw_installs ON system_size_kw, installed_price, module_efficiency
              INTO NAME measure VALUE value)
        WHERE installation_date IS NOT NULL AND value <> -9999 GROUP BY ALL""",
    )
    summaries = sketches.approx_install_quartiles(spark, data_dir)
    exact = [(year, measure, len(v), v[0], v[-1]) for year, measure, v in groups]
    assert_rows_equal(summaries.drop("q1", "median", "q3"), exact)
    quartiles = {row[:2]: row[4:7] for row in collect_rows(summaries)}
    for year, measure, values in groups:
        for p, quartile in zip((0.25, 0.5, 0.75), quartiles[year, measure]):
            low = math.floor((p - 0.01) * len(values))
            high = math.ceil((p + 0.01) * len(values))
            assert (
                values[max(low - 1, 0)]
                <= quartile
                <= values[min(high, len(values) - 1)]
            )


def assert_frequent_items(result, values_by_column: dict[str, list]) -> None:
    estimates = defaultdict(dict)
    for column, value, estimate, total in collect_rows(result):
        assert total == len(values_by_column[column]) and value not in estimates[column]
        estimates[column][value] = estimate
    for column, values in values_by_column.items():
        counts, total = Counter(values), len(values)
        assert {value for value, n in counts.items() if n >= 0.01 * total} <= estimates[
            column
        ].keys()
        for value, estimate in estimates[column].items():
            assert counts[value] >= 0.005 * total >= abs(estimate - counts[value])


def test_finds_frequent_installers_and_manufacturers(spark, data_dir):
    sql = "SELECT {0} FROM raw_installs WHERE {0} <> '-9999'"
    values_by_column = {
        column: [value for (value,) in fetch(data_dir, sql.format(column))]
        for column in ("installer_name", "module_manufacturer_1")
    }
    assert_frequent_items(
        sketches.approx_frequent_values(spark, data_dir), values_by_column
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    value = (
        when(row_id % 100 == 0, "")
        .when(row_id % 202 == 1, "rare")
        .otherwise(F.hex(row_id))
    )
    df = spark.range(0, 200_000, 1, 4).select(value.alias("v"))
    assert_frequent_items(
        sketches.find_frequent_values(df, ["v"]), df.toArrow().to_pydict()
    )
