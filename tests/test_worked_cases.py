"""Test reports and analyses against hand-calculated results on a small synthetic dataset."""

import pytest

from starmart.queries import all_queries
from tests import builders
from tests.compare import assert_rows_equal

ALTA, ZION = ("ALTA", "AA"), ("ZION", "AA")


def records(columns: str, *rows: tuple, **common) -> list[dict]:
    return [dict(zip(columns.split(), row)) | common for row in rows]


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    """Write the source tables for the hand-calculated cases.

    ZIP 1 has two fact rows and one low-coverage rooftop row. The utility bill is 4,000 in ZIP 2
    and 1,000 elsewhere.
    """
    tables = {
        "raw_zipcodes": records(
            "zipcode city state",
            ("1", *ALTA),
            ("2", *ALTA),
            ("3", *ZION),
            decommissioned=False,
        ),
        "raw_rooftops": records(
            "region_name percent_covered count_qualified existing_installs_count kw_median",
            ("00001", 50, 100, 4, 5),
            ("00001", 40, 50, 1, 6),
            ("00001", 2, 999, 99, 99),
            ("00003", 1, 200, 0, 7),
        ),
        "raw_census": records(
            "geo_id median_income",
            ("00001", 30_000),
            ("00002", 60_000),
            ("00003", 35_000),
        ),
        "raw_utility_zips": records("zip eiaid", ("1", 1), ("2", 2), ("3", 1)),
        "raw_utility_sales": records(
            "utility_number res_revenue_kusd res_customers",
            (1, "10", "10"),
            (2, "40", "10"),
        ),
        "raw_installs": records(
            """report_id system_id zip_code installer_name module_manufacturer_1
            installed_price feedin_tariff feedin_tariff_years""",
            (1, 1, "1", "Zed", "Volt", 9_000, 2_000, 20),
            (2, 2, "2", "Acme", "Helio", 21_000, 2_000, -9999),
            (3, 3, "1", "Zed", "Volt", 1, 0, 0),
            (4, 3, "3", "Acme", "Helio", 20_000, 1_000, 5),
            reported_at=builders.TIMESTAMPS[0],
            customer_segment="RES",
        ),
    }
    return builders.write_sources(tmp_path_factory.mktemp("worked"), tables)


EXPECTED_RESULTS = {
    "top_zips_by_installs": [(1, "00003", 200), (2, "00001", 96 + 49)],
    "top_cities_by_installs": [(1, *ZION, 200), (2, *ALTA, 145)],
    "top_cities_by_kw": [(1, *ALTA, 11.0), (2, *ZION, 7.0)],
    "bill_in_top_cities": [(*ALTA, (2 * 1_000 + 4_000) / 3), (*ZION, 1_000.0)],
    "income_in_top_cities": [
        (1, *ALTA, (2 * 30_000 + 60_000) / 3),
        (2, *ZION, 35_000.0),
    ],
    "manufacturer_in_top_cities": [
        (*ALTA, "ALTA, AA", "Volt"),
        (*ZION, "ZION, AA", "Helio"),
    ],
    "unreported_installs_by_city": [
        (*ALTA, 1, 5, 1, 4, 0.8),
        (*ZION, 1, 0, 1, 0, None),
    ],
    "payback_by_city": [
        # Mean annual savings: 4,500 in year one, then 3,500 after the unknown-duration tariff ends.
        (*ALTA, 2, 4_500.0, 15_000.0, 1 + 10_500 / 3_500),
        # Annual savings: 2,000 during the five-year tariff, then only the utility bill.
        (*ZION, 1, 2_000.0, 20_000.0, 5 + 10_000 / 1_000),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_calculated_result(spark, worked_dir, name):
    assert_rows_equal(all_queries()[name](spark, worked_dir), EXPECTED_RESULTS[name])
