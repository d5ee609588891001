"""Match strings at edit distance 1, using blocking instead of pairwise comparison.

Each string is split into blocks of about the square root of its length. A single edit changes one
block and leaves its context (the prefix and suffix around it) unchanged, so only blocks with a
repeated context are kept. These are expanded into patterns with one wildcard, either substituted
for a character or inserted. Two strings are one edit apart if and only if they share a context and
a pattern. Each such group has at most one string per character of the alphabet, plus one, and each
string is linked only to the group's minimum key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    left,
    lit,
    right,
    sequence,
    shiftright,
    sqrt,
    substr,
    xxhash64,
)

from starmart.functions.text import compact_key
from starmart.runtime import materialize

WILDCARD = "*"


def _generate_blocking_keys(texts: DataFrame) -> DataFrame:
    """Split each string into blocks twice: for matches of equal length and one character shorter."""
    text = col("text")
    length = col("length")
    match_length = col("shorter")
    start, width = col("start"), col("width")
    suffix_length = greatest(match_length - start - width, lit(0))
    context = concat_ws(
        WILDCARD, left(text, start), match_length, right(text, suffix_length)
    )
    return (
        texts.select(
            text, compact_key(text).alias("key"), F.length(text).alias("length")
        )
        .withColumn("shorter", explode(array(length, length - 1)))
        .withColumn("width", ceil(sqrt(match_length + 2)).cast("int"))
        .withColumn("start", explode(sequence(lit(0), F.abs(match_length), width)))
        .select(
            "key",
            (match_length == length).alias("is_own_cut"),
            compact_key(context).alias("context"),
            substr(text, start + 1, length - start - suffix_length).alias("block"),
        )
    )


def find_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges between strings that differ by one insertion, deletion or substitution.

    ``texts`` has a single column, whose values must not contain ``WILDCARD``. Vertices are the
    strings' ``compact_key`` values. Not every matching pair is returned, but the connected
    components are the same.
    """
    blocks = _generate_blocking_keys(texts.toDF("text").distinct()).withColumn(
        "hash", xxhash64("context")
    )
    can_link = (count("*") > 1) & bool_or("is_own_cut")
    candidate_hashes = (
        blocks.groupBy("hash").agg(can_link.alias("can_link")).filter("can_link")
    )

    # Even steps insert the wildcard between characters; odd steps substitute it for a character.
    block, step = col("block"), col("step")
    prefix = left(block, shiftright(step, 1))
    suffix = substr(block, shiftright(step + 1, 1) + 1)
    patterns = (
        blocks.join(materialize(candidate_hashes), "hash", "left_semi")
        .withColumn("step", explode(sequence(lit(0), 2 * F.length(block))))
        .select(
            "key", "context", concat(prefix, lit(WILDCARD), suffix).alias("pattern")
        )
    )
    min_key = F.min("key").over(Window.partitionBy("context", "pattern"))
    return patterns.select("key", min_key.alias("linked")).filter(
        col("key") != col("linked")
    )
