"""Read CSV files of any size in parallel by splitting them into small, self-contained CSV parts.

Spark reads a multiline CSV file in a single task, since a task that starts mid-file cannot tell
whether it is inside a quoted field. This module splits the file into chunks of lines anyway, then
applies the parser's quoting rules to compute each chunk's end state for both possible start states.
Chaining these states identifies the records that span a chunk boundary, and only those are
reassembled. The parsed records therefore do not depend on file size.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    decode,
    desc,
    encode,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    replace,
    struct,
    substr,
    url_decode,
    when,
    zeroifnull,
)

from starmart.runtime import broadcast_if_small, materialize
from starmart.sources.csv_files import (
    BYTE_PRESERVING_ENCODING,
    FIELD_START_PATTERN,
    MAX_QUOTED_LINE_FEEDS,
    QUOTED_FIELD_PATTERN,
    first_record,
)
from starmart.sources.files import from_binary_files, is_archive, read_files

MAX_WHOLE_FILE_BYTES = 32 << 20
LINES_PER_CHUNK = 2_000

_QUOTED_CONTENT_PATTERN = '(?>[^"]+|"")*+'
_CLOSING_QUOTE_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}"'
_UNCLOSED_QUOTE_PATTERN = rf'{FIELD_START_PATTERN}"{_QUOTED_CONTENT_PATTERN}\z'
_UNTIL_UNCLOSED_QUOTE_PATTERN = rf'(?>[^"]+|{FIELD_START_PATTERN}{QUOTED_FIELD_PATTERN}|(?!{_UNCLOSED_QUOTE_PATTERN})")*+((?s:.*))'

_CHUNK_KEY = ["path", "position"]


def _concat_lines(order_by: str) -> Column:
    return expr(f"listagg(text, '\\n') WITHIN GROUP (ORDER BY {order_by})").alias(
        "text"
    )


def _read_chunks(
    spark: SparkSession, paths: Sequence[str], lines_per_chunk: int
) -> DataFrame:
    """Read files as chunks of lines, materialized because positions depend on the input splits.

    If a chunk starts inside a quoted field, ``to_closing`` counts the line feeds before the closing
    quote. ``open_from_outside`` and ``open_from_inside`` count, for each start state, the line
    feeds after a quote that is still open at the end of the chunk.
    """
    lines_df = spark.read.text(escape_glob_paths(paths), lineSep="\n").select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("line"),
        decode(col("value").cast("binary"), BYTE_PRESERVING_ENCODING).alias("text"),
    )
    position = struct("offset", expr(f"line div {lines_per_chunk}").alias("chunk"))
    chunks_df = lines_df.groupBy("path", position.alias("position")).agg(
        _concat_lines("line"), count("*").alias("lines")
    )
    quoted_spans = {
        "to_closing": regexp_extract("text", _CLOSING_QUOTE_PATTERN, 0),
        "open_from_outside": regexp_extract(
            "text", rf"\A{_UNTIL_UNCLOSED_QUOTE_PATTERN}", 1
        ),
        "open_from_inside": regexp_extract(
            "text", _CLOSING_QUOTE_PATTERN + _UNTIL_UNCLOSED_QUOTE_PATTERN, 1
        ),
    }
    line_feed_counts = {
        name: when(col(name) != "", regexp_count(name, lit("\n")))
        for name in quoted_spans
    }
    with_counts_df = chunks_df.withColumns(quoted_spans).withColumns(line_feed_counts)
    return materialize(
        with_counts_df.withColumn("first_record", first_record(col("text")))
    )


def _find_incomplete_chunks(chunks_df: DataFrame) -> DataFrame:
    """Return the chunks that start or end inside a quoted field.

    Each chunk either sets the quote state regardless of its start state, preserves it or flips it.
    """
    file_window = Window.partitionBy("path").orderBy("position")
    reverse_window = Window.partitionBy("path").orderBy(desc("position"))
    lookahead_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    end_line = col("end_line")
    has_closing_quote = isnotnull("to_closing")
    closing_line = end_line - col("lines") + 1 + col("to_closing")

    def ends_in_quoted_field(count_column: str) -> Column:
        total_line_feeds = col(count_column) + col("next_closing_line") - end_line
        return (total_line_feeds <= MAX_QUOTED_LINE_FEEDS).eqNullSafe(True)

    from_outside = ends_in_quoted_field("open_from_outside")
    from_inside = ~has_closing_quote | ends_in_quoted_field("open_from_inside")
    known_state = when(
        from_outside == from_inside, from_outside.cast("int") + col("flips")
    )
    ends_inside = (
        col("flips") + zeroifnull(last(known_state, True).over(file_window))
    ) % 2 == 1
    return materialize(
        chunks_df.withColumn("end_line", F.sum("lines").over(file_window))
        .withColumn("next_closing_line", F.min(closing_line).over(lookahead_window))
        .withColumn("flips", count_if(from_outside & ~from_inside).over(file_window))
        .withColumn("ends_inside", ends_inside)
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(file_window)
        )
        .filter("starts_inside OR ends_inside")
        .select(*_CHUNK_KEY, "starts_inside", "ends_inside")
    )


def _realign_chunks(incomplete_df: DataFrame) -> DataFrame:
    """Align chunks to record boundaries by moving leading partial records to the previous chunk."""

    def extract_continuation(*quote_patterns: str) -> Column:
        token_pattern = "|".join(
            [
                r'[^"\r\n]+',
                FIELD_START_PATTERN + QUOTED_FIELD_PATTERN,
                *quote_patterns,
                '"',
            ]
        )
        return regexp_extract(
            "text", f"{_CLOSING_QUOTE_PATTERN}(?>{token_pattern})*+", 0
        )

    continuation = (
        when(~col("starts_inside"), "")
        .when(isnull("to_closing"), col("text"))
        .when(col("ends_inside"), extract_continuation(_UNCLOSED_QUOTE_PATTERN))
        .otherwise(extract_continuation())
    )
    halves = array("continued", substr("text", length("continued") + 1))
    fragments_df = materialize(
        incomplete_df.withColumn("continued", continuation)
        .select(*_CHUNK_KEY, "starts_inside", posexplode(halves).alias("half", "text"))
        .filter("text != '' OR half = 0 AND starts_inside")
    )
    file_window = Window.partitionBy("path").orderBy("position", "half")
    start = (
        F.max(when(col("half") == 1, col("position"))).over(file_window).alias("start")
    )
    starts_df = broadcast_if_small(
        materialize(fragments_df.select(*_CHUNK_KEY, "half", start))
    )
    grouped = fragments_df.join(starts_df, [*_CHUNK_KEY, "half"]).groupBy(
        "path", "start"
    )
    parts_df = grouped.agg(_concat_lines("position")).withColumnRenamed(
        "start", "position"
    )
    return materialize(parts_df.withColumn("first_record", first_record(col("text"))))


def escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that each path is matched literally."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]


def split_csv(
    spark: SparkSession, paths: Sequence[str], lines_per_chunk: int
) -> DataFrame:
    """Split files into ``file_name, file_bytes`` rows, each with a header and complete records."""
    chunks_df = _read_chunks(spark, paths, min(lines_per_chunk, MAX_QUOTED_LINE_FEEDS))
    incomplete_df = broadcast_if_small(_find_incomplete_chunks(chunks_df))
    realigned_df = _realign_chunks(chunks_df.join(incomplete_df, _CHUNK_KEY))
    parts_df = (
        chunks_df.join(incomplete_df, _CHUNK_KEY, "left_anti")
        .select(realigned_df.columns)
        .unionByName(realigned_df)
    )
    non_empty_df = parts_df.filter(col("first_record") != "")
    headers_df = non_empty_df.groupBy("path").agg(
        F.min("position").alias("first"),
        min_by("first_record", "position").alias("header"),
    )
    with_header = concat("header", lit("\n"), "text")
    text = when(col("position") <= col("first"), col("text")).otherwise(with_header)
    # The text source returns URL-encoded paths in which "+" is a literal plus sign, not a space.
    path = url_decode(replace("path", lit("+"), lit("%2B")))
    content = encode(coalesce(text, lit("")), BYTE_PRESERVING_ENCODING)
    joined_df = parts_df.join(broadcast_if_small(headers_df), "path", "left")
    return from_binary_files(joined_df.withColumns({"path": path, "content": content}))


def read_csv_files(
    spark: SparkSession,
    path: str | Sequence[str],
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    lines_per_chunk: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Like ``read_files``, but split CSV files larger than ``whole_file_bytes`` into many rows.

    Files in a Parquet archive are not split. ``path`` may also be a list of file paths.
    """
    if isinstance(path, str) and is_archive(path):
        return read_files(spark, path)
    files_df = spark.read.format("binaryFile").load(
        path if isinstance(path, str) else escape_glob_paths(path)
    )
    is_large = col("length") > whole_file_bytes
    small_df = from_binary_files(files_df.filter(~is_large))
    # This collects only part of the file listing that Spark holds for any scan; no content is read.
    large_paths = [
        row.path for row in files_df.filter(is_large).select("path").collect()
    ]
    return (
        small_df.unionByName(split_csv(spark, large_paths, lines_per_chunk))
        if large_paths
        else small_df
    )
