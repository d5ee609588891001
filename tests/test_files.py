"""Test CSV and workbook ingestion. Malformed records and files are synthetic."""

import csv
import html
import io
import logging
import random
import re
import subprocess
import sys
import zipfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql.functions import length, spark_partition_id

from starmart.cli import main
from starmart.operators.quality import QualityError
from starmart.plans import deliveries
from starmart.plans.delivery_profiles import profile_csv_deliveries
from starmart.schemas import DELIVERED_FILES, INT
from starmart.sources import xlsx
from starmart.sources.csv_files import (
    BAD_ENCODING,
    MAX_QUOTED_LINE_FEEDS,
    WRONG_FIELD_COUNT,
    parse_csv,
)
from starmart.sources.files import FileColumn, read_files
from starmart.sources.large_csv import read_csv_files
from starmart.sources.workbooks import parse_workbooks
from tests import brute_force, builders
from tests.compare import assert_rows_equal

COLUMNS = [FileColumn("Name", "name"), FileColumn("Count", "n", INT)]


def delivery(spark, **files: bytes):
    return builders.make_df(spark, list(files.items()), DELIVERED_FILES)


def read_archived_files(data_dir: str, table: str) -> dict[str, bytes]:
    return dict(zip(*pq.read_table(f"{data_dir}/{table}.parquet").to_pydict().values()))


def test_columns_are_resolved_by_header(spark):
    files_df = delivery(
        spark,
        plain=b"Name,Count\na,1\n\n\n,\n",
        swapped=b'\r\n"Count",Other,Name\r\n"2",x,""',
        narrow='\N{ZERO WIDTH NO-BREAK SPACE}Name\n 5" é \n'.encode(),
        header_only=b"Name,Count\n",
        empty=b"",
    )
    rows = [("plain", "a", 1), ("plain", None, None), ("swapped", None, 2)]
    rows.append(("narrow", ' 5" é ', None))
    assert_rows_equal(
        parse_csv(files_df, COLUMNS), [(*row, None, None) for row in rows]
    )


def test_malformed_records_retain_raw_text(spark):
    files_df = delivery(spark, f=b'Name,Count\nshort\na,1,\n"b,c",many\nd,3000000000\n')
    assert_rows_equal(
        deliveries.rejected(parse_csv(files_df, COLUMNS)),
        [
            ("f", WRONG_FIELD_COUNT, "short"),
            ("f", WRONG_FIELD_COUNT, "a,1,"),
            ("f", "bad number in Count", '"b,c",many'),
            ("f", "bad number in Count", "d,3000000000"),
        ],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_with_special_characters_is_parsed_across_partitions(
    spark, line_end
):
    rng = random.Random(3)
    rows = [("".join(rng.choices('aé\x85 ,,""\\\r\n', k=50)), n) for n in range(25_000)]
    rows.append(('"' * 40_000 + "x" * 40_000, -1))
    content = builders.csv_bytes([("Name", "Count"), *rows], "latin-1", line_end)
    parsed_df = parse_csv(delivery(spark, large=content), COLUMNS, "ISO-8859-1")
    assert_rows_equal(parsed_df, [("large", *row, None, None) for row in rows])
    assert parsed_df.select(spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize(
    ("encoding", "line_end"), [("ISO-8859-1", "\r\n"), ("UTF-8", "\n")]
)
def test_records_stay_intact_across_input_splits(
    small_splits_spark, tmp_path, encoding, line_end
):
    rng = random.Random(4)
    rows = [("".join(rng.choices('aé\x85 ,,""\\\r\n', k=9)), n) for n in range(3_000)]
    rows.insert(900, ("a,1\n\n" * 5_000, -1))
    files = {
        "large [1] +50%.csv": builders.csv_bytes(
            [("Name", "Count"), *rows], encoding, line_end
        ),
        "swapped.csv": b"\n" * 20 + b"Count,Name\n" + b"7,x\n" * 999 + b"8,y",
        "small.csv": b"Name,Count\nz,9\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)

    chunks_df = read_csv_files(
        small_splits_spark, str(tmp_path), 100, lines_per_chunk=7
    )
    expected = [("large [1] +50%.csv", *row) for row in rows]
    expected += [("swapped.csv", "x", 7)] * 999 + [
        ("swapped.csv", "y", 8),
        ("small.csv", "z", 9),
    ]
    parsed_df = parse_csv(chunks_df, COLUMNS, encoding)
    assert_rows_equal(parsed_df, [(*row, None, None) for row in expected])
    assert chunks_df.filter(length("file_bytes") > 2_000).count() == 1
    swapped_df = parsed_df.filter("file_name = 'swapped.csv'")
    assert swapped_df.select(spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("lines_per_chunk", [1, 4])
def test_chunked_and_whole_file_reads_match_on_random_bytes(
    spark, tmp_path, lines_per_chunk
):
    rng = random.Random(lines_per_chunk)
    tokens = b'"|""|,"|,|\n|\n|\r\n|\r|5" x|7|\xff|\xc3\xa9'.split(b"|")
    for i in range(30):
        header = rng.choice(
            [b"Name,Count\n", b'\xef\xbb\xbf"a,\nb",Name\r\n', b"\n\n", b""]
        )
        content = header + b"".join(rng.choices(tokens, k=rng.randrange(1, 300)))
        (tmp_path / f"{i}.csv").write_bytes(content)
    chunks_df = read_csv_files(spark, str(tmp_path), 0, lines_per_chunk)
    assert_rows_equal(
        parse_csv(chunks_df, COLUMNS),
        parse_csv(read_files(spark, str(tmp_path)), COLUMNS),
    )


def test_chunk_size_is_bounded_with_unbalanced_quotes_and_multiline_records(
    spark, tmp_path
):
    unquoted_records = b"Sun,1\n" * MAX_QUOTED_LINE_FEEDS
    files = {
        "inches.csv": b'Ace 5" Solar,1\n' + b'"Sun\nWorks",1\n' * 5_000,
        "never closed.csv": b'"Ace,1\n' + unquoted_records,
        "closed too late.csv": b'"Ace,1\n' + unquoted_records + b'"Sun\nWorks",1\n',
    }
    for name, records in files.items():
        (tmp_path / name).write_bytes(b"Name,Count\n\n" + records)
    chunks_df = read_csv_files(spark, str(tmp_path), 0, lines_per_chunk=100)
    assert chunks_df.filter(length("file_bytes") > 1_000).isEmpty()
    expected = {
        'Ace 5" Solar': 1,
        "Sun\nWorks": 5_001,
        '"Ace': 2,
        "Sun": 2 * MAX_QUOTED_LINE_FEEDS,
    }
    for input_df in (chunks_df, read_files(spark, str(tmp_path))):
        counts_df = parse_csv(input_df, COLUMNS).groupBy("problem", "name").count()
        assert_rows_equal(
            counts_df, [(None, *name_count) for name_count in expected.items()]
        )


def test_encoding_error_affects_only_its_own_record(spark):
    content = b"zip,note\n1,\xff\n2," + "\N{REPLACEMENT CHARACTER}".encode()
    records = deliveries.lookup_records(delivery(spark, f=content))
    expected = [("f", "1", BAD_ENCODING), ("f", "2", None)]
    assert_rows_equal(records.select("file_name", "zip", "problem"), expected)


def test_postal_columns_are_cast_but_not_validated(spark, tmp_path, caplog):
    lines = [
        '\N{ZERO WIDTH NO-BREAK SPACE}"Zipcode","Note","Decommisioned","City","Lat"',
        '"501","two\nlines","TRUE"," ÉVORA \\ ""X"", Y","-40.5"',
        *['"n/a","","yes","","north"'] * 2,
        "123456,, false,alta,1e3",
        "502,too few",
    ]
    (tmp_path / "a.csv").write_text("\r\n".join(lines), encoding="utf-8")
    with caplog.at_level(logging.WARNING, "starmart"):
        postal_df = deliveries.scan_postal_master(
            spark, "unused", str(tmp_path / "a.csv")
        )
    expected = [
        ("a.csv", "00501", ' ÉVORA \\ "X", Y', None, -40.5, None, True),
        *[("a.csv", "00n/a", None, None, None, None, None)] * 2,
        ("a.csv", "123456", "alta", None, None, None, None),
    ]
    assert_rows_equal(postal_df, expected)
    assert "502,too few" in caplog.text


def parse_reference_csv(
    files: dict[str, bytes], encoding: str
) -> tuple[Counter, list[dict]]:
    """Return file counts per header and the well-formed records, using Python's CSV reader."""
    header_counts, records = Counter(), []
    for content in files.values():
        header, *rows = filter(
            None, csv.reader(io.StringIO(content.decode(encoding), newline=""))
        )
        header_counts.update(set(header))
        records += [dict(zip(header, row)) for row in rows if len(row) == len(header)]
    return header_counts, records


def test_sample_postal_files_match_reference_parser(spark, sample_dir):
    _, records = parse_reference_csv(
        read_archived_files(sample_dir, "postal_files"), "utf-8-sig"
    )
    expected = [
        (r["Zipcode"].zfill(5) if r["Zipcode"] else None, r["City"]) for r in records
    ]
    postal_df = deliveries.scan_postal_master(spark, sample_dir)
    assert_rows_equal(
        postal_df.select("zipcode", "city"),
        [(code, city or None) for code, city in expected],
    )


def test_sample_csv_profiles_match_reference(spark, sample_dir):
    expected = []
    for source in ("install_files", "bridge_files", "postal_files"):
        encoding = "latin-1" if source == "install_files" else "utf-8-sig"
        header_counts, records = parse_reference_csv(
            read_archived_files(sample_dir, source), encoding
        )
        for header, file_count in header_counts.items():
            counts = Counter(filter(None, (record.get(header) for record in records)))
            numbers = [
                value for value in counts if re.fullmatch(r" *-?\d+(\.\d+)? *", value)
            ]
            dtype = "double" if any("." in number for number in numbers) else "bigint"
            top_value = min(counts, key=lambda value: (-counts[value], value))
            sentinel_count = sum(
                counts[number] for number in numbers if float(number) == -9999
            )
            stats = (
                file_count,
                len(records),
                len(records) - counts.total(),
                sentinel_count,
                len(counts),
            )
            dtype = dtype if len(numbers) == len(counts) else "string"
            expected.append(
                (source, header, *stats, top_value, counts[top_value], dtype)
            )
    assert_rows_equal(profile_csv_deliveries(spark, sample_dir), expected)


def test_unknown_columns_are_landed_and_profiled(spark, empty_dir, tmp_path):
    input_dir, landing_dir, output_dir = (
        tmp_path / name for name in ("inbox", "landing", "profile")
    )
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        f"N,n,N,,record\n-9999.0,1,x,b,\n2,{2**63},y,a,\nshort\n"
    )
    (input_dir / "b.csv").write_text("N,Unused\n")
    assert (
        main(["profile", str(input_dir), str(landing_dir), "--output", str(output_dir)])
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(output_dir)),
        [
            ("N", 2, 2, 0, 1, 2, "-9999.0", 1, "double"),
            ("n", 1, 2, 0, 0, 2, "1", 1, "double"),
            ("", 1, 2, 0, 0, 2, "a", 1, "string"),
            *[
                (header, 1, 2, 2, 0, 0, None, 0, None)
                for header in ("record", "Unused")
            ],
        ],
    )
    landed_df = spark.read.parquet(str(landing_dir))
    assert {"column", "n", "n_2", "record_2", "unused"} < set(landed_df.columns)
    assert_rows_equal(profile_csv_deliveries(spark, empty_dir), [])


def test_invalid_number_in_lookup_becomes_null(spark, tmp_path):
    (tmp_path / "other 1.csv").write_bytes(
        b"eiaid,zip,res_rate\n1.5,00501,low\n7,501\n8,,0.25\n"
    )
    expected = [("other 1.csv", "00501", None, None), ("other 1.csv", None, 8, 0.25)]
    assert_rows_equal(
        deliveries.scan_csv(spark, "unused", path=str(tmp_path)), expected
    )


def test_rejected_installs_are_quarantined_and_logged(spark, tmp_path, caplog):
    content = 'Installer Name,Battery System\n"Solé ""X"", Inc",1\nx,yes\n'.encode(
        "latin-1"
    )
    records = deliveries.install_records(delivery(spark, part=content))
    with caplog.at_level(logging.WARNING, "starmart"):
        landed = deliveries.land_records(records, str(tmp_path / "landing"), "rejects")
    assert_rows_equal(
        landed.rows.select("installer_name", "battery_system"), [('Solé "X", Inc', 1)]
    )
    expected = [("part", "bad number in Battery System", "x,yes")]
    assert_rows_equal(landed.rejects, expected)
    quarantined_df = spark.read.parquet(str(tmp_path / "landing" / "outcome=rejected"))
    assert_rows_equal(deliveries.rejected(quarantined_df), expected)
    assert "x,yes" in caplog.text


@pytest.mark.parametrize(
    ("query", "table", "encoding", "columns"),
    [
        (deliveries.scan_csv, "bridge_files", "utf-8", deliveries.LOOKUP_COLUMNS),
        (
            deliveries.scan_csv_parts,
            "install_files",
            "latin-1",
            deliveries.INSTALL_COLUMNS,
        ),
    ],
)
def test_sample_csv_files_match_reference_parser(
    spark, sample_dir, query, table, encoding, columns
):
    expected = [
        (name, *record)
        for name, content in read_archived_files(sample_dir, table).items()
        for record in brute_force.csv_records(content, encoding, columns)
        if record
    ]
    assert_rows_equal(query(spark, sample_dir), expected)


def test_postal_master_raises_on_malformed_records(spark):
    content = b"Zipcode,City,State,Lat,Long,Decommisioned\n501,ALTA,AA,40.5,,false\n"
    postal_df = deliveries.postal_master(delivery(spark, zips=content))
    assert_rows_equal(postal_df, [("501", "ALTA", "AA", 40.5, None, False)])
    with pytest.raises(PySparkException, match="postal master zips: wrong field count"):
        deliveries.postal_master(
            delivery(spark, zips=content + b"502,ZION\n")
        ).collect()


@pytest.mark.parametrize("second_zip", [b"00501", b"123456", b"5O2", b'""'])
def test_postal_master_requires_valid_unique_zips(spark, second_zip):
    with pytest.raises(QualityError, match="unique_keys on postal master"):
        deliveries.postal_master(delivery(spark, zips=b"Zipcode\n501\n" + second_zip))


def test_workbooks_round_trip_and_corrupt_files_are_reported(spark, tmp_path, caplog):
    rows = [
        (
            2017,
            3_000_000_001,
            " Light & <Power> É ",
            "Bundled",
            "AA",
            "Municipal",
            1.5,
            20.0,
            3.0,
        ),
        (2017, None, "0042", None, None, None, None, -4.0, 0.0),
    ]
    messy_row = ("2016", "n/a", "", "Energy", "BB", None, ".", "1,250", " 12 ")
    content = builders.sales_workbook([*rows, rows[0]])
    (tmp_path / "a.xlsx").write_bytes(content)
    (tmp_path / "b.xlsx").write_bytes(builders.sales_workbook([messy_row], False, True))
    (tmp_path / "no_lines.xlsx").write_bytes(builders.sales_workbook([]))
    (tmp_path / "cut.xlsx").write_bytes(content[: len(content) // 2])
    (tmp_path / "bad_xml.xlsx").write_bytes(builders.workbook_from_xml("<sheetData>"))

    with caplog.at_level(logging.WARNING, "starmart"):
        result = deliveries.scan_workbooks(spark, "unused", path=str(tmp_path))
    parsed_row = ("b.xlsx", 2016, None, None, "Energy", "BB", None, None, None, 12.0)
    assert_rows_equal(
        result, [parsed_row, *[("a.xlsx", *row) for row in [*rows, rows[0]]]]
    )
    assert "bad_xml.xlsx" in caplog.text and "cut.xlsx" in caplog.text
    rejected_df = deliveries.rejected(
        deliveries.sales_records(read_files(spark, str(tmp_path)))
    )
    assert_rows_equal(
        rejected_df.select("file_name"), [("bad_xml.xlsx",), ("cut.xlsx",)]
    )


def test_parses_rich_text_numeric_formula_and_error_cells(spark):
    shared_strings = (
        "<si><t>Name</t></si><si><t>Count</t></si>"
        "<si><r><t>rich_x000D_</t></r><r><t>text</t></r><rPh><t>hint</t></rPh></si>"
    )
    sheet = (
        '<sheetData><row><c t="s"><v>0</v></c><c r="AB1" t="s"><v>1</v></c></row>'
        '<row r="3"><c t="s"><v>2</v></c><c r="AB3"><v>1.2E+3</v></c></row>'
        '<row><c t="str"><f>A1</f><v>formula</v></c><c r="AB4" t="e"><v>#N/A</v></c></row>'
        '</sheetData><mergeCells><mergeCell ref="A1:A2"/></mergeCells>'
    )
    files_df = delivery(spark, f=builders.workbook_from_xml(sheet, shared_strings))
    expected = [("f", "rich\rtext", 1200, None), ("f", "formula", None, None)]
    assert_rows_equal(parse_workbooks(files_df, COLUMNS, header_rows=2), expected)


def test_xlsx_decoder_runs_on_executors_without_starmart_installed():
    pickled_task = cloudpickle.dumps(
        (xlsx.read_first_sheet, builders.sales_workbook([]))
    )
    script = (
        "import pickle, sys; sys.modules['starmart'] = None;"
        "decode, content = pickle.load(sys.stdin.buffer); print(decode(content, 3))"
    )
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled_task, timeout=60
    )
    assert b"RESIDENTIAL" in output


def report_lines(content: bytes) -> list[tuple]:
    """Parse a sample workbook with regular expressions, relying on its fixed layout."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"<t\b[^>]*>(.*?)</t>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    cells = {}
    for address, attrs, body in re.findall(
        r'<c r="(\w+)"([^>]*)>(.*?)</c>', parts[f"xl/{sheet_path}"]
    ):
        value = re.sub("<[^>]*>", "", body)
        cells[address] = html.unescape(
            shared_strings[int(value)] if 't="s"' in attrs else value
        )

    def parse_number(address, convert):
        value = cells.get(address, "")
        return convert(value) if re.fullmatch(r"-?\d+(\.\d+)?", value) else None

    residential_columns = "IJK" if cells["I1"] == "RESIDENTIAL" else "LMN"
    return [
        (
            *[parse_number(f"{column}{row}", int) for column in "AB"],
            *[cells.get(f"{column}{row}") for column in "CEGH"],
            *[parse_number(f"{column}{row}", float) for column in residential_columns],
        )
        for row in range(4, len(cells))
        if parse_number(f"A{row}", int)
    ]


def test_sample_workbooks_match_reference_parser(spark, sample_dir):
    expected = [
        (name, *row)
        for name, content in read_archived_files(sample_dir, "sales_workbooks").items()
        if zipfile.is_zipfile(io.BytesIO(content))
        for row in report_lines(content)
    ]
    assert_rows_equal(deliveries.scan_workbooks(spark, sample_dir), expected)


def test_lists_rejects_from_all_deliveries(spark, tmp_path):
    contents = {
        "bridge_files": b"zip,eiaid\n1,x\n2\n",
        "install_files": b"System ID\n1\nx\n",
        "sales_workbooks": b"not a workbook",
    }
    tables = {
        name: [{"file_name": "f", "file_bytes": contents[name]}] for name in contents
    }
    assert_rows_equal(
        deliveries.delivery_rejects(spark, builders.write_sources(tmp_path, tables)),
        [
            ("bridge_files", "f", WRONG_FIELD_COUNT, "2"),
            ("install_files", "f", "bad number in System ID", "x"),
            (
                "sales_workbooks",
                "f",
                "unreadable workbook: File is not a zip file",
                None,
            ),
        ],
    )
