"""Mix sources to target weights by Poisson resampling.

A source's sampling rate is its target size divided by its actual size. Each document's copy count
is Poisson-distributed with that mean and derived from a hash of its key. Sampling is deterministic,
so a retried task yields the same rows.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from starmart.llm.repeats import salt_duplicate_hashes
from starmart.runtime import broadcast_if_small, materialize

# Maps a source's name and size to its weight. Weights need not sum to 1.
WeightFunction = Callable[[Column, Column], Column]

_COPIES_PER_CHUNK = 64
_UNIFORM_BITS = 52


def fixed_weights(by_source: Mapping[str | None, float]) -> WeightFunction:
    """Assign fixed weights. ``None`` matches the null source, and unlisted sources are excluded."""

    def get_weight(source: Column, size: Column) -> Column:
        cases = [
            when(source.eqNullSafe(name), float(weight))
            for name, weight in by_source.items()
        ]
        return coalesce(*cases, lit(0.0))

    return get_weight


def tempered_weights(power: float) -> WeightFunction:
    """Weight sources by ``size ** power``: 1 keeps the original proportions, 0 is uniform."""
    return lambda source, size: F.pow(size, power)


def poisson_quantile(mean: Column, uniform: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``uniform``.

    Probabilities are computed relative to a count nine standard deviations below the mean, since
    the tail mass below it is under double precision. This avoids underflow and limits the number of
    iterations for large means.
    """
    half_width = 9 * sqrt(mean)
    min_count = greatest(floor(mean - half_width), lit(0))
    counts = sequence(min_count, ceil(mean + half_width) + 10)

    def scan_cdf(target: Column) -> Column:
        def accumulate(acc: Column, count: Column) -> Column:
            total = acc["total"] + acc["mass"]
            return struct(
                (acc["mass"] * mean / (count + 1)).alias("mass"),
                total.alias("total"),
                acc["target"].alias("target"),
                (acc["passed"] + (total <= acc["target"]).cast("long")).alias("passed"),
            )

        initial_fields = (
            lit(1.0).alias("mass"),
            lit(0.0).alias("total"),
            target.alias("target"),
        )
        return aggregate(
            counts, struct(*initial_fields, min_count.alias("passed")), accumulate
        )

    return scan_cdf(uniform * scan_cdf(lit(0.0))["total"])["passed"]


def _compute_sampling_rates(
    df: DataFrame, weights: WeightFunction, epochs: float
) -> DataFrame:
    """Return ``source, rate`` for each source with a positive weight and size."""
    sizes_df = df.groupBy("source").agg(F.sum("size").alias("size")).filter("size > 0")
    weight = greatest(weights(col("source"), col("size")), lit(0.0))
    sizes_df = materialize(sizes_df.withColumn("weight", weight))
    total_size, total_weight = sizes_df.agg(F.sum("size"), F.sum("weight")).first()
    size_per_weight = epochs * total_size / total_weight if total_weight else 0.0
    rate = col("weight") * size_per_weight / col("size")
    return sizes_df.select("source", rate.alias("rate")).filter("rate > 0")


def _explode_copy_chunks(df: DataFrame) -> DataFrame:
    chunk_starts = sequence(lit(0), col("copies") - 1, lit(_COPIES_PER_CHUNK))
    return df.withColumn("first", explode(when(col("copies") > 0, chunk_starts)))


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Upsample or downsample each source to its target weight, then shuffle documents globally.

    The expected output size is ``epochs`` times the input size, measured by ``size`` (such as a
    token count) or by default in documents. The output has the columns of ``docs`` plus the
    source's ``rate``, a zero-based ``copy`` index and the ``shuffle_key`` that it is sorted by.
    These three overwrite input columns of the same names.

    A null source is treated as a separate source. A null or negative size or weight counts as 0,
    and sources with zero size or weight are excluded. Rows with duplicate or null keys are sampled
    and shuffled independently. Empty input produces empty output.
    """
    doc_size = lit(1.0) if size is None else greatest(size.cast("double"), lit(0.0))
    hashed_df = docs.select(
        struct("*").alias("row"),
        col(source).alias("source"),
        xxhash64(lit(seed), key).alias("draw"),
        doc_size.alias("size"),
    )
    rates_df = _compute_sampling_rates(hashed_df, weights, epochs)
    uniform = shiftrightunsigned("draw", 64 - _UNIFORM_BITS) / float(1 << _UNIFORM_BITS)
    lookup_df = broadcast_if_small(rates_df.toDF("rated", "rate"))
    salted_df = salt_duplicate_hashes(hashed_df, tolerated=1)
    joined_df = salted_df.join(lookup_df, col("source").eqNullSafe(col("rated")))
    copy_counts_df = joined_df.withColumn(
        "copies", poisson_quantile(col("rate"), uniform)
    )

    # Repartition heavily upsampled sources to avoid skew in the few tasks that scan them.
    is_high_rate = col("rate") > _COPIES_PER_CHUNK
    chunks_df = _explode_copy_chunks(copy_counts_df.filter(~is_high_rate))
    if not rates_df.filter(is_high_rate).isEmpty():
        num_partitions = docs.sparkSession.sparkContext.defaultParallelism
        repartitioned_df = _explode_copy_chunks(
            copy_counts_df.filter(is_high_rate)
        ).repartition(num_partitions, "draw", "first")
        chunks_df = chunks_df.unionByName(repartitioned_df)

    chunk_end = least(col("first") + _COPIES_PER_CHUNK, col("copies")) - 1
    output_row = (
        col("row")
        .withField("rate", col("rate"))
        .withField("copy", col("copy"))
        .withField("shuffle_key", xxhash64("draw", "copy"))
    )
    copies_df = chunks_df.withColumn("copy", explode(sequence("first", chunk_end)))
    return (
        copies_df.select(output_row.alias("row")).select("row.*").orderBy("shuffle_key")
    )
