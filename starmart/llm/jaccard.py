"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

1. Each distinct text gets a MinHash signature, whose bands are hashed into LSH buckets.
2. Within a bucket, signatures are compared incrementally, and a pair is pruned as soon as it is
   unlikely to reach the threshold. Each pair is evaluated only in its first matching band.
3. Texts are fetched only for the remaining candidate pairs, which are then verified exactly.

Large buckets are split into tiles, never truncated, and pairs are never written or shuffled.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    bounds_to_segment_ids,
    concat_ranges,
    reduce_segments,
    iter_slices_by_weight,
    run_start_mask,
)
from starmart.llm.links import (
    LINK_SUMMARY_SCHEMA,
    LinkAccumulator,
    assign_clusters,
    content_digest,
    replicate_to_tiles,
    deduplicate_by_id,
    collapse_exact_duplicates,
)
from starmart.llm.minhash import MinHash, exact_jaccard, prune_candidate_pairs
from starmart.llm.texts import flat_bytes, map_text_batches, sanitize_text
from starmart.runtime import broadcast_if_small, materialize

_TILE_KEYS = ("bucket", "low", "high")
_SHINGLES_PER_PART = 400_000
_PAIRS_PER_BATCH = 1 << 17

PruningSteps = list[tuple[slice, int]]
TileFunction = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def _map_tiles(
    df: DataFrame, func: TileFunction, schema: StructType | str
) -> DataFrame:
    """Call ``func`` with the rows and bounds of several complete tiles, as most tiles are tiny."""

    def process_in_chunks(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        weights = reduce_segments(batch["size"].to_numpy()[: bounds[-1]], bounds)
        for tiles in iter_slices_by_weight(weights, _SHINGLES_PER_PART):
            chunk_bounds = bounds[tiles.start : tiles.stop + 1]
            yield func(
                batch[chunk_bounds[0] : chunk_bounds[-1]],
                chunk_bounds - chunk_bounds[0],
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            key_changes = [
                run_start_mask(batch[name].to_numpy()) for name in _TILE_KEYS
            ]
            tile_starts = np.flatnonzero(np.any(key_changes, axis=0))
            yield from process_in_chunks(batch, tile_starts)
            pending = [batch[tile_starts[-1] :]]
        for batch in pending:
            yield func(batch, np.array([0, batch.num_rows]))

    sorted_df = df.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "part", "id"
    )
    return sorted_df.mapInArrow(process_partition, schema)


def _iter_candidate_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray, minhash: MinHash, steps: PruningSteps
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of candidate pair row indices, skipping pairs that match in an earlier band."""
    part, low, high, band, size = (
        batch[name].to_numpy() for name in ("part", "low", "high", "band", "size")
    )
    signatures = flat_bytes(batch["signature"])[0].reshape(-1, minhash.values)
    powers = np.cumprod(np.full(minhash.band_width, GOLDEN_GAMMA))
    band_keys = (
        signatures.reshape(-1, minhash.bands, minhash.band_width) @ powers
    ).T.copy()

    tile_ids = bounds_to_segment_ids(bounds)
    row_indices = np.arange(batch.num_rows)
    high_part_start = (bounds[:-1] + reduce_segments(part == low, bounds))[tile_ids]
    right_starts = np.where(low == high, row_indices + 1, high_part_start)
    pair_counts = np.where(part == low, bounds[1:][tile_ids] - right_starts, 0)
    for chunk in iter_slices_by_weight(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(row_indices[chunk], pair_counts[chunk])
        right = concat_ranges(right_starts[chunk], pair_counts[chunk])
        for earlier_band, keys in enumerate(band_keys[: band[chunk].max()]):
            is_new_pair = (keys[left] != keys[right]) | (band[left] <= earlier_band)
            left = left[is_new_pair]
            right = right[is_new_pair]
        sizes = size[left], size[right]
        passes_size_filter = (
            np.minimum(*sizes) / np.maximum(*sizes) >= minhash.threshold
        )
        yield prune_candidate_pairs(
            signatures, left[passes_size_filter], right[passes_size_filter], steps
        )


def _build_bucket_tiles(
    unique_docs: DataFrame, minhash: MinHash, rows_per_part: int
) -> DataFrame:
    """Replicate each unique document to its tiles in every bucket it shares with another."""
    width = minhash.band_width
    buckets = [
        xxhash64(lit(band), substring("signature", band * width + 1, width))
        for band in range(minhash.bands)
    ]
    entries = unique_docs.select(
        "id", "size", posexplode(array(buckets)).alias("band", "bucket")
    )
    required_parts = greatest(
        col("rows") / rows_per_part, col("shingles") / _SHINGLES_PER_PART
    )
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(count("*").alias("rows"), F.sum("size").alias("shingles"))
        .filter("rows > 1")
        .select("bucket", least(ceil(required_parts), "rows").alias("parts"))
    )
    colliding = entries.drop("size").join(broadcast_if_small(shared_buckets), "bucket")
    return replicate_to_tiles(colliding.join(unique_docs, "id"))


def _filter_candidate_rows(
    tiled: DataFrame, minhash: MinHash, steps: PruningSteps
) -> DataFrame:
    """Keep the rows that are in at least one candidate pair of their tile after pruning."""

    def prune(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        is_candidate = np.zeros(batch.num_rows, bool)
        for left, right in _iter_candidate_pairs(batch, bounds, minhash, steps):
            is_candidate[left] = is_candidate[right] = True
        return batch.filter(is_candidate)

    return materialize(_map_tiles(tiled, prune, tiled.schema))


def _join_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    candidate_ids = broadcast_if_small(materialize(candidates.select("id").distinct()))
    candidate_texts = (
        texts.join(candidate_ids, "id", "left_semi").select("id", "text").distinct()
    )
    return candidates.join(
        candidate_texts.withColumn("digest", content_digest("text")), ["id", "digest"]
    )


def _verify_candidates(
    candidates: DataFrame, minhash: MinHash, steps: PruningSteps
) -> DataFrame:
    def verify(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        shingles, shingle_bounds = minhash.shingle_sets(batch["text"])
        accumulator = LinkAccumulator(batch)
        for left, right in _iter_candidate_pairs(batch, bounds, minhash, steps):
            similarity = np.empty(len(left))
            pair_bounds = np.searchsorted(left, bounds)
            for tile in np.flatnonzero(np.diff(pair_bounds)):
                pairs = slice(*pair_bounds[tile : tile + 2])
                start = bounds[tile]
                offsets = shingle_bounds[start : bounds[tile + 1] + 1]
                similarity[pairs] = exact_jaccard(
                    shingles[offsets[0] : offsets[-1]],
                    offsets - offsets[0],
                    left[pairs] - start,
                    right[pairs] - start,
                )
            is_match = similarity >= minhash.threshold
            accumulator.add(left[is_match], right[is_match])
        return accumulator.summary()

    return _map_tiles(candidates.drop("digest"), verify, LINK_SUMMARY_SCHEMA)


def cluster_by_jaccard(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    rows_per_part: int = 1024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Link documents with similar shingle sets and cluster them into connected components.

    Returns one row per document: its integer ``key``, ``n_links`` (the number of directly linked
    documents, including exact duplicates), ``class_id`` (the smallest key in its connected
    component) and ``kept`` (whether it has that smallest key). The threshold is inclusive, and
    pairs below it are never linked.

    A text shorter than a shingle is treated as one shingle. A null or blank text has no links. Rows
    with a null key are dropped, and duplicate keys are resolved to one text, chosen by hash. Other
    columns are ignored, and an empty input returns an empty result.
    """
    texts = docs.select(
        col(key).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    sketch = map_text_batches("text", minhash.sketch, "size long, signature binary")
    sketches = texts.select(
        "id", content_digest("text").alias("digest"), sketch.alias("sketch")
    )
    digest = when(col("sketch.size") > 0, col("digest")).alias("digest")
    members = materialize(deduplicate_by_id(sketches.select("id", digest, "sketch.*")))
    unique_docs = materialize(collapse_exact_duplicates(members))

    steps = minhash.required_matches()
    candidates = _filter_candidate_rows(
        _build_bucket_tiles(unique_docs, minhash, rows_per_part), minhash, steps
    )
    summaries = _verify_candidates(_join_texts(candidates, texts), minhash, steps)
    return assign_clusters(members, unique_docs, summaries).toDF(
        key, "n_links", "class_id", "kept"
    )


def deduplicate_by_cluster(
    docs: DataFrame, clusters: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Drop the documents that `cluster_by_jaccard` marks as duplicates, preserving all columns."""
    duplicate_keys = materialize(clusters.filter(~col("kept")).select(key))
    return docs.join(
        broadcast_if_small(duplicate_keys),
        docs[key] == duplicate_keys[key],
        "left_anti",
    )
