"""Parse workbooks with multi-row headers into a single typed DataFrame, in parallel by file."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, concat_ws, explode_outer, transform

from starmart.runtime import repartition_if_needed
from starmart.sources import xlsx
from starmart.sources.files import FileColumn, prevent_filter_pushdown

HEADER_SEPARATOR = " / "

_ROWS_PER_BLOCK = 5_000
_SHEET_BLOCKS_SCHEMA = "file_name string, header array<array<string>>, rows array<array<string>>, problem string"

# Serialize the XLSX parser with the task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def _read_sheet_blocks(files_df: DataFrame, header_rows: int) -> DataFrame:
    """Read sheets as blocks of rows with their header. Unreadable files yield a ``problem`` row."""
    rows_type = pa.list_(pa.list_(pa.string()))
    arrow_schema = pa.schema(
        {
            "file_name": pa.string(),
            "header": rows_type,
            "rows": rows_type,
            "problem": pa.string(),
        }
    )

    def iter_blocks(name: str, content: bytes):
        try:
            header, rows = xlsx.read_first_sheet(content, header_rows)
        except xlsx.WORKBOOK_READ_ERRORS as error:
            yield {"file_name": name, "problem": f"unreadable workbook: {error}"}
            return
        for start in range(0, len(rows), _ROWS_PER_BLOCK):
            block = rows[start : start + _ROWS_PER_BLOCK]
            yield {"file_name": name, "header": header, "rows": block}

    def decode(batches):
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["file_bytes"]):
                for block in iter_blocks(name.as_py(), content.as_py()):
                    yield pa.RecordBatch.from_pylist([block], arrow_schema)

    return repartition_if_needed(files_df, files_df).mapInArrow(
        decode, _SHEET_BLOCKS_SCHEMA
    )


def flatten_header(header: Column, header_rows: int) -> Column:
    """Join each column's labels from top to bottom, skipping blanks: ``RESIDENTIAL / Sales``."""
    levels = [f"level{row}" for row in range(header_rows)]
    columns = arrays_zip(
        *[header[row].alias(level) for row, level in enumerate(levels)]
    )
    return transform(
        columns,
        lambda labels: concat_ws(
            HEADER_SEPARATOR, *[labels[level] for level in levels]
        ),
    )


def parse_workbooks(
    files_df: DataFrame, columns: Sequence[FileColumn], header_rows: int
) -> DataFrame:
    """Parse each workbook's first sheet into ``file_name``, the typed columns and ``problem``.

    Columns are matched by their flattened header. Cells that are empty, missing or fail type
    conversion are null. An unreadable file produces a single row with only ``file_name`` and
    ``problem`` set.
    """
    blocks_df = _read_sheet_blocks(files_df, header_rows).withColumn(
        "headers", flatten_header(col("header"), header_rows)
    )
    positions = [column.position(col("headers")) for column in columns]
    rows_df = blocks_df.select("*", *positions).withColumn(
        "cells", explode_outer("rows")
    )
    typed_columns = [column.parse(column.cell(col("cells"))) for column in columns]
    return prevent_filter_pushdown(
        rows_df.select("file_name", *typed_columns, "problem")
    )
