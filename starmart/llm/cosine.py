"""Near-duplicate detection for embeddings, prefiltered with randomly rotated binary codes.

A vector's code is the sign bits of its rotated unit vector, and its correction factor is the cosine
similarity between the code and that unit vector. The inner product of another unit vector with the
code, divided by the factor, is an unbiased estimate of their cosine similarity with a known error
bound: Gao and Long, "RaBitQ" (2024). Exact similarity is computed only for pairs whose upper
confidence bound reaches the threshold.

A group too large for one task is split into tiles. If tiling would replicate each vector more than
locality-sensitive hashing (LSH) does, the group is first bucketed by additional sign bits, using
enough bands that the false negative rate of LSH is no higher than that of the confidence bound.
The cost is then close to linear in the group size. Each pair is evaluated only in the first band
in which it collides.
"""

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    exists,
    get,
    least,
    lit,
    log2,
    posexplode,
    size,
    when,
)

from starmart.llm.arrays import sizes_to_bounds, concat_ranges
from starmart.llm.links import (
    LINK_SUMMARY_SCHEMA,
    LinkAccumulator,
    assign_clusters,
    content_digest,
    replicate_to_tiles,
    deduplicate_by_id,
    collapse_exact_duplicates,
)
from starmart.llm.texts import to_binary_array, flat_bytes
from starmart.llm.vectors import as_matrix, is_finite, paired_dot_products
from starmart.runtime import broadcast_if_small, materialize

_GROUP_KEYS = ["group", "size"]
_BUCKET_KEYS = [*_GROUP_KEYS, "band", "bucket"]
_MAX_BITS = 40
_ROWS_PER_BATCH = 256
# Estimates are computed in single precision.
_ROUNDING_TOLERANCE = 1e-4


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, keeping cosines exact and squared values in range."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class SignCodes:
    """Sign-bit quantizer for estimating cosine similarity.

    ``seed`` seeds the random rotation, and ``deviations`` is the width of the confidence bound in
    standard deviations. A pair that reaches the threshold is filtered out with probability below
    ``exp(-deviations ** 2 / 2)``.
    """

    deviations: float = 6.0
    seed: int = 0
    _rotations: dict = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def directions(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize non-zero vectors and apply a uniform random rotation, cached per dimension."""
        vectors, dim = _rescale_vectors(vectors), vectors.shape[1]
        if dim not in self._rotations:
            q, r = np.linalg.qr(
                np.random.default_rng(self.seed).normal(size=(dim, dim))
            )
            self._rotations[dim] = q * np.sign(np.diag(r))
        return (
            vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True)
            @ self._rotations[dim]
        )

    def encode(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's ``code`` (one bit per component) and correction ``factor``."""
        dims = pc.list_value_length(vectors).to_numpy()
        widths = (dims + 7) // 8
        bounds = sizes_to_bounds(widths)
        codes = np.empty(bounds[-1], np.uint8)
        factors = np.empty(len(dims))
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            directions = self.directions(as_matrix(vectors.take(rows)))
            codes[concat_ranges(bounds[rows], widths[rows])] = np.packbits(
                directions > 0, axis=1
            ).ravel()
            factors[rows] = np.abs(directions).sum(axis=1) / np.sqrt(dim)
        return pa.StructArray.from_arrays(
            [to_binary_array(codes, bounds), factors], ["code", "factor"]
        )

    @staticmethod
    def estimators(codes: pa.Array, factors: np.ndarray, dim: int) -> np.ndarray:
        """Decode codes into rows whose dot product with a direction estimates cosine similarity."""
        bits = np.unpackbits(
            flat_bytes(codes)[0].reshape(len(codes), -1), axis=1, count=dim
        )
        return ((2.0 * bits - 1) / (np.sqrt(dim) * factors[:, None])).astype(np.float32)

    def margins(self, factors: np.ndarray, dim: int, cosine: float) -> np.ndarray:
        """Return the underestimation margins for a true similarity of at least ``cosine``."""
        variance = np.maximum(factors**-2 - 1, 0) * (1 - cosine**2) / max(dim - 1, 1)
        return self.deviations * np.sqrt(variance) + _ROUNDING_TOLERANCE

    def bands(self, bits: int, cosine: float) -> int:
        """Return how many bands of ``bits`` sign bits a pair at ``cosine`` needs to collide."""
        collision_prob = (1 - math.acos(cosine) / math.pi) ** bits
        return (
            math.ceil(self.deviations**2 / -2 / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    def buckets(
        self, vectors: np.ndarray, bits: int, num_bands: int
    ) -> list[np.ndarray]:
        """Return the random-hyperplane LSH buckets for each of the first ``num_bands`` bands."""
        vectors, rng = _rescale_vectors(vectors), np.random.default_rng(
            [self.seed, bits]
        )
        shape = (vectors.shape[1], bits)
        bit_weights = 1 << np.arange(bits)
        return [
            (vectors @ rng.normal(size=shape) > 0) @ bit_weights
            for _ in range(num_bands)
        ]


def _compute_tile_links(tile: pa.Table, threshold: float, codes: SignCodes) -> pa.Table:
    vectors = _rescale_vectors(as_matrix(tile["vector"]))
    factors = tile["factor"].to_numpy()
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    dim = vectors.shape[1]
    low, high, bits, band = (
        tile[name][0].as_py() for name in ("low", "high", "bits", "band")
    )
    parts = tile["part"].to_numpy()
    earlier_buckets = codes.buckets(vectors, bits, band)
    query_rows = np.flatnonzero(parts == low)
    target_rows = np.flatnonzero(parts == high)
    directions = codes.directions(vectors).astype(np.float32)
    estimators = codes.estimators(tile["code"].combine_chunks(), factors, dim)[
        target_rows
    ]
    cutoffs = (threshold - codes.margins(factors[target_rows], dim, threshold)).astype(
        np.float32
    )

    accumulator = LinkAccumulator(tile)
    for start in range(0, len(query_rows), _ROWS_PER_BATCH):
        batch_rows = query_rows[start : start + _ROWS_PER_BATCH]
        offset = start if low == high else 0
        rows, columns = np.nonzero(
            directions[batch_rows] @ estimators[offset:].T >= cutoffs[offset:]
        )
        left = batch_rows[rows]
        right = target_rows[offset + columns]
        is_unique_pair = (left < right) | (low != high)
        left = left[is_unique_pair]
        right = right[is_unique_pair]
        for buckets in earlier_buckets:
            is_new_pair = buckets[left] != buckets[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
        dot_products = paired_dot_products(vectors, vectors, left, right)
        is_match = (
            dot_products / np.sqrt(squared_norms[left] * squared_norms[right])
            >= threshold
        )
        accumulator.add(left[is_match], right[is_match])
    return pa.Table.from_batches([accumulator.summary()])


def _find_shared_keys(
    df: DataFrame, keys: list[str], values_per_part: int
) -> DataFrame:
    """Return the ``keys`` shared by multiple vectors, with the number of ``parts`` each needs."""
    num_parts = least(ceil(col("count") * col("size") / values_per_part), "count")
    counts = df.groupBy(keys).count().filter("count > 1")
    return materialize(counts.select(*keys, num_parts.alias("parts")))


def _assign_buckets(
    unique_vectors: DataFrame, threshold: float, codes: SignCodes, values_per_part: int
) -> DataFrame:
    """Return one row per vector and shared bucket. A group with 0 ``bits`` is a single bucket."""
    bands_by_bits = [
        min(codes.bands(bits, threshold), 2**31 - 1) for bits in range(_MAX_BITS + 1)
    ]
    required_bits = least(ceil(log2("parts")), lit(_MAX_BITS)).cast("int")
    is_hashing_cheaper = get(lit(bands_by_bits), required_bits) < col("parts")
    groups = _find_shared_keys(unique_vectors, _GROUP_KEYS, values_per_part)
    groups = groups.withColumn(
        "bits", when(is_hashing_cheaper, required_bits).otherwise(0)
    )
    rows = unique_vectors.join(broadcast_if_small(groups), _GROUP_KEYS)
    unhashed = rows.filter("bits = 0").withColumns({"band": lit(0), "bucket": lit(0)})
    if groups.filter("bits > 0").isEmpty():
        return unhashed

    @arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array, bits: pa.Array) -> pa.Array:
        hash_shapes = np.column_stack([pc.list_value_length(vectors), bits])
        band_counts = np.take(bands_by_bits, hash_shapes[:, 1])
        bounds = sizes_to_bounds(band_counts)
        bucket_ids = np.empty(bounds[-1], np.int64)
        for shape in np.unique(hash_shapes, axis=0):
            indices = np.flatnonzero((hash_shapes == shape).all(axis=1))
            by_band = codes.buckets(
                as_matrix(vectors.take(indices)), shape[1], bands_by_bits[shape[1]]
            )
            bucket_ids[concat_ranges(bounds[indices], band_counts[indices])] = (
                np.column_stack(by_band).ravel()
            )
        return pa.ListArray.from_arrays(bounds, bucket_ids)

    band_buckets = posexplode(compute_buckets("vector", "bits")).alias("band", "bucket")
    entries = materialize(
        rows.filter("bits > 0").select("id", "bits", *_GROUP_KEYS, band_buckets)
    )
    shared_buckets = broadcast_if_small(
        _find_shared_keys(entries, _BUCKET_KEYS, values_per_part)
    )
    return unhashed.unionByName(
        entries.join(shared_buckets, _BUCKET_KEYS)
        .drop(*_GROUP_KEYS)
        .join(unique_vectors, "id")
    )


def cluster_by_cosine(
    embeddings: DataFrame,
    threshold: float = 0.93,
    codes: SignCodes = SignCodes(),
    values_per_part: int = 1 << 18,
    key: str = "vec_id",
    vector: str = "embedding",
    group: str = "label",
) -> DataFrame:
    """Cluster vectors within each ``group`` by cosine similarity.

    Two vectors are linked if their double-precision similarity is at least ``threshold``. Returns
    one row per vector: its integer ``key``, ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the smallest key in its connected component) and ``kept`` (whether it has
    that smallest key).

    A vector has no links if its group is null, or if it is null, empty, zero or contains a null or
    non-finite value. Vectors of different lengths are not compared. Rows with a null key are
    dropped, and duplicate keys are resolved to one vector, chosen by hash. Other columns are
    ignored, and an empty input returns an empty result.

    Each task holds at most two parts of about ``values_per_part`` vector elements each.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    rows = embeddings.select(
        col(key).cast("long").alias("id"),
        col(group).alias("group"),
        col(vector).cast("array<double>").alias("vector"),
    )
    is_valid_vector = is_finite(col("vector")) & exists(
        "vector", lambda value: value != 0
    )
    digest = when(
        col("group").isNotNull() & is_valid_vector, content_digest("group", "vector")
    )
    members = materialize(deduplicate_by_id(rows.withColumn("digest", digest)))

    @arrow_udf("code binary, factor double")
    def encode(vectors: pa.Array) -> pa.Array:
        return codes.encode(vectors)

    def compute_links(tile: pa.Table) -> pa.Table:
        return _compute_tile_links(tile, threshold, codes)

    encoded = collapse_exact_duplicates(members).withColumns(
        {"size": size("vector"), "coded": encode("vector")}
    )
    unique_vectors = materialize(encoded.select("*", "coded.*").drop("coded"))
    tiled = replicate_to_tiles(
        _assign_buckets(
            unique_vectors.drop("digest"), threshold, codes, values_per_part
        )
    )
    summaries = tiled.groupBy(*_BUCKET_KEYS, "low", "high").applyInArrow(
        compute_links, LINK_SUMMARY_SCHEMA
    )
    return assign_clusters(members, unique_vectors, summaries).withColumnRenamed(
        "id", key
    )
