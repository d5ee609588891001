"""Extract the main text of web pages using wrappers inferred from pages of the same host.

Large hosts are hash-partitioned into *cohorts*, each with its own wrapper. Every page therefore
contributes to the wrapper used to extract it, and no task holds more than one cohort in memory.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from starmart.llm.articles import article_texts
from starmart.llm.markup import parse_blocks
from starmart.llm.repeats import salt_duplicate_hashes
from starmart.llm.texts import sanitize_text
from starmart.llm.wrappers import infer_wrapper
from starmart.runtime import broadcast_if_small, materialize

COHORT_PAGES = 256

_COHORT_BYTES = 8 << 20
_HOST_PATTERN = r"^\s*(?:[^:/?#]+://|//)?(?:[^/?#@]*@)?([^/?#:]*)"


def _group_into_cohorts(
    pages: DataFrame, cohort_pages: int, key: str, url: str, html: str
) -> GroupedData:
    host = lower(regexp_extract(sanitize_text(url), _HOST_PATTERN, 1))
    rows = pages.select(key, url, sanitize_text(html), host).toDF(
        "key", "url", "html", "host"
    )
    required_cohorts = greatest(
        count("*") / cohort_pages, F.sum(octet_length("html")) / _COHORT_BYTES
    )
    large_hosts = (
        rows.groupBy("host")
        .agg(ceil(required_cohorts).alias("cohorts"))
        .filter("cohorts > 1")
    )
    hashed = salt_duplicate_hashes(rows.withColumn("draw", xxhash64("key", "url")))
    cohort = pmod("draw", coalesce("cohorts", lit(1)))
    joined = hashed.join(broadcast_if_small(materialize(large_hosts)), "host", "left")
    return (
        joined.withColumn("cohort", cohort)
        .drop("cohorts", "draw")
        .groupBy("host", "cohort")
    )


def extract_main_text(
    pages: DataFrame,
    cohort_pages: int = COHORT_PAGES,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return the ``key``, ``url`` and extracted article ``text`` of each page.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line. Null or empty HTML yields empty text, and pages are never
    truncated. Pages without a URL are treated as one host. If a host has only one page, extraction
    relies on that page's structure and markup alone. Duplicate rows are preserved, and other
    columns are ignored.
    """

    def extract_cohort_text(cohort: pa.Table) -> pa.Table:
        html_pages = cohort["html"].to_pylist()
        unique_pages = sorted(set(html_pages))
        texts = dict(
            zip(
                unique_pages,
                article_texts([parse_blocks(page) for page in unique_pages]),
            )
        )
        return cohort.select(["key", "url"]).append_column(
            "text", [[texts[page] for page in html_pages]]
        )

    schema = (
        pages.select(key, url, lit("")).toDF("key", "url", "text").schema.toNullable()
    )
    cohorts = _group_into_cohorts(pages, cohort_pages, key, url, html)
    return cohorts.applyInArrow(extract_cohort_text, schema).toDF(key, url, "text")


def infer_host_wrappers(
    pages: DataFrame,
    cohort_pages: int = COHORT_PAGES,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return the ``host``, number of ``pages`` and inferred ``wrapper`` of each cohort.

    A wrapper looks like ``<article><h1>#text</h1>(<p>#text</p>)+</article>``. An exclamation mark
    after an element name means that its markup identifies it as boilerplate.
    """

    def infer_cohort_wrapper(cohort: pa.Table) -> pa.Table:
        wrapper = infer_wrapper(
            map(parse_blocks, sorted(set(cohort["html"].to_pylist())))
        )
        row = {
            "host": cohort["host"][0].as_py(),
            "pages": cohort.num_rows,
            "wrapper": str(wrapper),
        }
        return pa.Table.from_pylist([row])

    cohorts = _group_into_cohorts(pages, cohort_pages, key, url, html)
    return cohorts.applyInArrow(
        infer_cohort_wrapper, "host string, pages long, wrapper string"
    )
