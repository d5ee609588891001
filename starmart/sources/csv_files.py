"""Parse CSV files with differing headers into a single typed DataFrame.

Spark's CSV source assumes the same column order for every file and cannot distinguish missing
fields from empty ones. Files are parsed with string functions instead, entirely in the JVM.
"""

from codecs import BOM_UTF8
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    decode,
    encode,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    substring,
    transform,
    when,
)

from starmart.runtime import repartition_if_needed
from starmart.schemas import STRING
from starmart.sources.files import FileColumn, prevent_filter_pushdown

WRONG_FIELD_COUNT = "wrong field count"
BAD_ENCODING = "bytes that are not UTF-8"
HEADER = "header"

UTF_8 = "UTF-8"
# Round-trips every byte losslessly. Files are split into records in this encoding, so that a byte
# that is invalid in the actual encoding corrupts only its own record.
BYTE_PRESERVING_ENCODING = "ISO-8859-1"

# Quoted fields may contain commas, line breaks and doubled quotes. Backslashes are literal. So is
# a quote that does not open a field or is not closed within this many lines; otherwise a stray
# quote would consume the rest of the file. The groups are atomic to prevent backtracking.
MAX_QUOTED_LINE_FEEDS = 20_000
_QUOTED_LINE_PATTERN = r'(?>[^"\n]+|"")*+'
QUOTED_FIELD_PATTERN = rf'"{_QUOTED_LINE_PATTERN}(?:\n{_QUOTED_LINE_PATTERN}){{0,{MAX_QUOTED_LINE_FEEDS}}}+"'
FIELD_START_PATTERN = r"(?<![^,\r\n])"
_FIELD_PATTERN = rf"(?:{QUOTED_FIELD_PATTERN})?+[^,]*"
_RECORD_PATTERN = rf'(?>[^"\r\n]+|{FIELD_START_PATTERN}{QUOTED_FIELD_PATTERN}|")++'

_SMALL_FILE_BYTES = 1 << 20
_RECORDS_PER_BLOCK = 5_000


def _extract_all(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def first_record(text: Column) -> Column:
    """Return the first non-blank record of CSV text. For a whole file, this is the header."""
    return regexp_extract(text, _RECORD_PATTERN, 0)


def _split_fields(record: Column) -> Column:
    quote_aware = _extract_all(concat(lit(","), record), f",({_FIELD_PATTERN})", 1)
    return when(record.contains('"'), quote_aware).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"') & field.endswith('"'), unquoted)
        .otherwise(field)
    )


def _decode_record(record: Column, encoding: str) -> Column:
    """Decode a record using the file's actual encoding. The result may be invalid UTF-8."""
    if encoding not in (UTF_8, BYTE_PRESERVING_ENCODING):
        raise ValueError(
            f"the encoding must be {UTF_8} or {BYTE_PRESERVING_ENCODING}, not {encoding!r}"
        )
    if encoding == BYTE_PRESERVING_ENCODING:
        return record
    is_ascii = octet_length(record) == length(record)
    return when(is_ascii, record).otherwise(
        encode(record, BYTE_PRESERVING_ENCODING).cast("string")
    )


def _parse_header(header: Column, encoding: str) -> Column:
    fields = _split_fields(make_valid_utf8(_decode_record(header, encoding)))
    return transform(fields, lambda field: coalesce(_unquote(field), lit("")))


def _read_file_text(files_df: DataFrame) -> DataFrame:
    """Decode each file into a ``text`` column, stripping any leading byte-order mark (BOM)."""
    content = col("file_bytes")
    bom_length = len(BOM_UTF8)
    has_bom = substring(content, 1, bom_length) == lit(BOM_UTF8)
    without_bom = when(has_bom, substr(content, lit(bom_length + 1))).otherwise(content)
    return files_df.select(
        "file_name", decode(without_bom, BYTE_PRESERVING_ENCODING).alias("text")
    )


def csv_headers(files_df: DataFrame, encoding: str = UTF_8) -> DataFrame:
    """Return one ``file_name, header`` row per distinct column header in each file."""
    lines_df = _read_file_text(files_df).select(
        "file_name", first_record(col("text")).alias("line")
    )
    header = explode(_parse_header(col("line"), encoding)).alias("header")
    return (
        prevent_filter_pushdown(lines_df)
        .filter("line != ''")
        .select("file_name", header)
        .distinct()
    )


def _split_into_blocks(files_df: DataFrame) -> DataFrame:
    """Split files into blocks of complete records, each with its file's header line.

    This is the only step that holds a whole file in memory, so it does nothing else. It uses an
    outer explode because Spark adds a filter to an inner one, which would split every file twice.
    """
    text = col("text")
    blocks = when(octet_length(text) <= _SMALL_FILE_BYTES, array(text)).otherwise(
        _extract_all(text, rf"(?:{_RECORD_PATTERN}[\r\n]*+){{1,{_RECORDS_PER_BLOCK}}}+")
    )
    return (
        _read_file_text(files_df)
        .select("file_name", blocks.alias("blocks"))
        .withColumn("header", first_record(get("blocks", 0)))
        .select(
            "file_name",
            "header",
            posexplode_outer("blocks").alias("block_number", "block"),
        )
    )


def parse_csv(
    files_df: DataFrame,
    columns: Sequence[FileColumn],
    encoding: str = UTF_8,
    keep_headers: bool = False,
) -> DataFrame:
    """Parse each data record into ``file_name``, the typed columns, ``problem`` and ``record``.

    Columns are matched by header in each file. Empty fields and missing columns are null, and blank
    lines are skipped. ``problem`` is null for a valid record. Otherwise it is
    ``WRONG_FIELD_COUNT``, ``BAD_ENCODING`` or names the first column that failed type conversion,
    and ``record`` holds the raw text.

    With ``keep_headers``, each file also emits one row whose ``problem`` is ``HEADER``, so that
    files without records still appear in the output.
    """
    headers = col("headers")
    record = col("record")
    fields = col("fields")
    records = posexplode_outer(_extract_all(col("block"), _RECORD_PATTERN)).alias(
        "line", "record"
    )
    record_problem = (
        when(col("is_header"), HEADER)
        .when(size(fields) != col("width"), WRONG_FIELD_COUNT)
        .when(record != col("decoded"), BAD_ENCODING)
    )
    fields_df = (
        repartition_if_needed(_split_into_blocks(files_df), files_df)
        .withColumn("headers", _parse_header(col("header"), encoding))
        .select(
            "*", size(headers).alias("width"), *[c.position(headers) for c in columns]
        )
        .select("*", records)
        .withColumn("is_header", greatest("block_number", "line", lit(0)) == 0)
        .filter(~col("is_header") | lit(keep_headers))
        .withColumn("decoded", _decode_record(record, encoding))
        .withColumn("record", make_valid_utf8("decoded"))
        .withColumn("fields", _split_fields(record))
        .select(
            "file_name",
            record,
            record_problem.alias("problem"),
            *[_unquote(column.cell(fields)).alias(column.name) for column in columns],
        )
    )
    typed_df = fields_df.select(
        "file_name",
        *[column.parse(col(column.name)) for column in columns],
        *[isnotnull(column.name).alias(f"_has_{column.name}") for column in columns],
        "problem",
        record,
    )
    cast_errors = [
        when(col(f"_has_{c.name}") & isnull(c.name), f"bad number in {c.header}")
        for c in columns
        if c.data_type != STRING
    ]
    problem = coalesce("problem", *cast_errors)
    return prevent_filter_pushdown(typed_df).select(
        "file_name",
        *[column.name for column in columns],
        problem.alias("problem"),
        when(problem.isNotNull(), record).alias("record"),
    )
