"""Builders for small source tables, CSV files and workbooks. All test data is synthetic."""

import csv
import io
import random
import zipfile
from datetime import UTC, date, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.schemas import DELIVERED_FILES, RAW_CENSUS, SOURCE_TABLES

FILE_TABLES = dict.fromkeys(
    ["install_files", "bridge_files", "sales_workbooks", "postal_files"],
    DELIVERED_FILES,
)

NBSP = "\N{NO-BREAK SPACE}"
INSTALLERS = [
    *["Acme Solar"] * 4,
    *[
        "ACME SOLAR",
        "Acme Solor",
        "Acme  Solors",
        " Acme Solar ",
        "Zed",
        "beta",
        "Énergie",
    ],
    *[
        'Sun "Best", Inc',
        "Heat\\Light\\",
        "two\r\nlines\n",
        "#1 Solar",
        "???",
        "-9999",
        None,
    ],
    *["\N{SUN WITH FACE} Power", "\N{FULLWIDTH LATIN CAPITAL LETTER A}cme"],
]
MAKERS = ["Helio", "Helio", "helio", "Célula", "Volt, Ltd.", "-9999", "-9999", None]
TIMESTAMPS = [
    datetime(2015, 6, 1, tzinfo=UTC),
    datetime(2016, 12, 31, 23, 59, 59, tzinfo=UTC),
    datetime(2017, 1, 1, tzinfo=UTC),
    datetime(2018, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    datetime(2019, 1, 1, tzinfo=UTC),
    datetime(2019, 8, 1, 3, tzinfo=UTC),
]


def make_df(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_table(path: Path, rows: list[dict], schema: StructType) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_sources(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all source tables to a data directory. Omitted tables are written empty."""
    for name, schema in (SOURCE_TABLES | FILE_TABLES).items():
        write_table(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def csv_bytes(rows, encoding: str = "utf-8", line_end: str = "\n") -> bytes:
    """Serialize rows to CSV bytes with minimal quoting."""
    lines = []
    for row in rows:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_end)
    return "".join(lines).encode(encoding)


_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def workbook_from_xml(sheet_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an XLSX workbook with the given XML as its first sheet, stored as sheet2.xml."""
    decoy_xml = '<sheetData><row r="4"><c r="A4"><v>1999</v></c></row></sheetData>'
    parts = {
        "xl/workbook.xml": (
            f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets><sheet sheetId="2" r:id="b"/>'
            '<sheet sheetId="1" r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="a" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="sharedStrings.xml"/>'
            "</Relationships>"
        ),
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings_xml}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}>{decoy_xml}</worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_SPREADSHEET_XMLNS}>{sheet_xml}</worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def sales_workbook(
    records, use_shared_strings: bool = True, commercial_first: bool = False
) -> bytes:
    """Build a utility sales workbook.

    Each record holds year, utility number, name, service type, state, ownership and three measures.
    """
    sectors = (
        ["COMMERCIAL", "RESIDENTIAL"]
        if commercial_first
        else ["RESIDENTIAL", "COMMERCIAL"]
    )
    headers = [
        "Data Year",
        "Utility Number",
        "Utility Name",
        "Service Type",
        "State",
        "Ownership",
    ]
    rows = [
        ["Utility Characteristics", *[None] * 5, sectors[0], None, None, sectors[1]],
        [*[None] * 6, *["Revenues", "Sales", "Customers"] * 2],
        [*headers, *["Thousand Dollars", "Megawatthours", "Count"] * 2],
        *[
            [*row[:6], 7, 7, 7, *row[6:]] if commercial_first else [*row, 7]
            for row in records
        ],
        [],
        ["A dot marks a figure that was not filed."],
    ]
    shared_strings = []

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if not use_shared_strings:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    rows_xml = "".join(
        f'<row r="{n}">{"".join(render_cell(f"{c}{n}", v) for c, v in zip("ABCDEFGHIJKL", row))}</row>'
        for n, row in enumerate(rows, start=1)
    )
    merges_xml = "".join(
        f'<mergeCell ref="{ref}"/>' for ref in ("A1:F1", "G1:I1", "J1:L1")
    )
    sheet_xml = (
        f"<sheetData>{rows_xml}</sheetData><mergeCells>{merges_xml}</mergeCells>"
    )
    return workbook_from_xml(sheet_xml, "".join(shared_strings))


def _generate_zipcodes(rng: random.Random) -> list[dict]:
    """Generate zip code clusters, including one across the date line and one around the pole."""
    centres = [
        (40.0, -100.0),
        (40.3, -100.3),
        (10.0, 179.9),
        (10.0, -179.95),
        (89.8, 0.0),
    ]
    rows = []
    for zip_number in [7, 501, 2134, *range(10_000, 10_077)]:
        lat, lng = rng.choice([*centres, (89.8, 170.0), (None, -90.0)])
        rows.append(
            {
                "zipcode": str(zip_number),
                "city": rng.choice(
                    ["O'HARA", "ÉVORA", "alta", "ZION", "MIDWAY", " PAD ", None]
                ),
                "state": rng.choice(["AA", "AA", "BB", "CC", None]),
                "lat": lat and lat + rng.choice([0, 0, 0.05, 0.1, 0.19]),
                "lng": lng + rng.choice([0, 0, 0.07]),
                "decommissioned": rng.choice([*[False] * 12, True, None]),
            }
        )
    return rows


def _generate_reports(rng: random.Random, zips: list[str]) -> list[dict]:
    rows = []
    for report_id in range(700):
        zip_code = rng.choice([zips[2], *rng.choices(zips[:70], k=2)])
        zip_variants = [
            zip_code.lstrip("0"),
            f"{zip_code}-1234",
            f"\t{zip_code} ",
            NBSP + zip_code,
        ]
        invalid_zips = ["-9999", "", " ", "-12", "2134-1234", "99999", "tbd", None]
        report = {
            "report_id": report_id,
            "system_id": rng.choice([5, None, *rng.choices(range(250), k=4)]),
            "reported_at": rng.choice(TIMESTAMPS),
            "installation_date": rng.choice(
                [None, *[date(y, 3, 1) for y in (2014, 2016, 2017)]]
            ),
            "zip_code": rng.choice(
                [zip_code, zip_code, *zip_variants, rng.choice(invalid_zips)]
            ),
            "installer_name": rng.choice(INSTALLERS),
            **{f"module_manufacturer_{n}": rng.choice(MAKERS) for n in (1, 2, 3)},
            "module_model": rng.choice(["X-1", "X-2", "-9999", None]),
            "module_efficiency": rng.choice([0.15, 0.2, -9999, None]),
            "battery_system": rng.choice([0, 0, 1, -9999, None]),
            "feedin_tariff": rng.choice([0, 12.5, -9999, None]),
            "feedin_tariff_years": rng.choice([0, 10, -9999, None]),
            "customer_segment": rng.choice(
                [*["RES"] * 6, "res", "RES ", "COM", "-9999", None]
            ),
            "self_installed": rng.choice([0, 1, -9999, None]),
            "system_size_kw": rng.choice([4.1, 5, 6.3, 7, 5000, 0, -9999, None]),
            "installed_price": rng.choice(
                [rng.randrange(15_000, 30_000)] * 5 + [0, 9e5, -9999]
            ),
        }
        rows += [report] * rng.choice([1, 1, 1, 2, 3])
    rng.shuffle(rows)
    return rows


def generate_messy_sources(seed: int = 11) -> dict[str, list[dict]]:
    """Generate the six raw sources from low-cardinality values to force ties and duplicates."""
    rng = random.Random(seed)
    zipcodes = _generate_zipcodes(rng)
    zips = [row["zipcode"].zfill(5) for row in zipcodes]
    measures = [
        "100",
        "2500.5",
        " 40 ",
        "900",
        "-3.5",
        "0",
        ".",
        "1,250",
        "1e3",
        "",
        None,
    ]
    census = [
        {
            name: rng.choice([0, 99, 100, 150.5, 400, 900, 2000, None])
            for name in RAW_CENSUS.names
        }
        | {
            "geo_id": geo_id,
            "median_income": rng.choice([30_001, 50_000, 80_000, None]),
        }
        for geo_id in [*rng.sample(zips, 65), "501", "99999"]
    ]
    rooftops = [
        {
            "region_name": rng.choice([*zips, "501", None, None]),
            "percent_covered": rng.choice([2, 5, 5.5, 80, 95, 95, None]),
            "percent_qualified": rng.choice([60, 75.25, None]),
            "number_of_panels_total": rng.choice([10, 5_000_000_000, None]),
            "kw_median": rng.choice([8, 9.25, None]),
            "count_qualified": rng.choice([0, 100, 100, 300, None]),
            "existing_installs_count": rng.choice([0, 0, 0, 120, None]),
        }
        for _ in range(110)
    ]
    sales = [
        {
            "utility_number": rng.choice([1, 1, 1, *range(2, 9), None]),
            "utility_name": rng.choice(
                ["Town of Alta", "TOWN OF ALTA", "Coop, Inc", None]
            ),
            "service_type": rng.choice(["Bundled", "Delivery", None]),
            "state": rng.choice(["AA", None]),
            "ownership": rng.choice(["Municipal", "Cooperative", None]),
            "res_revenue_kusd": rng.choice(measures),
            "res_sales_mwh": rng.choice(measures),
            "res_customers": rng.choice(measures),
        }
        for _ in range(28)
    ]
    utility_zips = [
        {
            "zip": rng.choice(
                [*[z.lstrip("0") for z in zips], " 501", "-7", "123456", None]
            ),
            "eiaid": rng.choice([*range(1, 8), 40, None]),
            "res_rate": rng.choice([0, 0.11, 12.5, None]),
            "source_file": rng.choice(["investor_owned", "other"]),
        }
        for _ in range(130)
    ]
    return {
        "raw_zipcodes": zipcodes,
        "raw_installs": _generate_reports(rng, zips),
        "raw_utility_sales": sales + sales[:4],
        "raw_utility_zips": utility_zips + utility_zips[:20],
        "raw_census": census,
        "raw_rooftops": rooftops + rooftops[:10],
    }
