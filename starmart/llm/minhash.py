"""MinHash signatures of word shingles, Bayesian candidate pruning and exact Jaccard similarity.

Pruning follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012), using the variant that verifies the remaining candidates exactly.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    sizes_to_bounds,
    bounds_to_segment_ids,
    reduce_segments,
    mix64,
    run_start_mask,
)
from starmart.llm.texts import to_binary_array, shingles, split, flatten_with_newlines

# Each MinHash value is truncated to one byte, so distinct values collide with this probability.
_RANDOM_COLLISION_PROBABILITY = 1 / 256
_POSTERIOR_GRID = 2000
_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and search parameters for MinHash LSH.

    Texts are lowercased and split on ASCII whitespace. With the defaults, the false negative rate
    is about 1 in 100,000 for pairs at the threshold, and far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 5
    values_per_step: int = 32
    tolerance: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def values(self) -> int:
        """The length of a signature in bytes."""
        return self.bands * self.band_width

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes as a flat array with segment bounds."""
        hashes, bounds = shingles(
            split(*flatten_with_newlines(pc.utf8_lower(texts))), self.shingle_words
        )
        for start, stop in pairwise(bounds.tolist()):
            hashes[start:stop].sort()
        is_first = run_start_mask(hashes) | run_start_mask(
            bounds_to_segment_ids(bounds)
        )
        return hashes[is_first], sizes_to_bounds(reduce_segments(is_first, bounds))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute the shingle set ``size`` and MinHash ``signature`` of each text."""
        hashes, bounds = self.shingle_sets(texts)
        hashes32 = hashes.astype(np.uint32) | np.uint32(1)
        multipliers = np.random.default_rng(self.seed).integers(
            0, 2**32, self.values, np.uint32
        )
        min_hashes = [
            reduce_segments(hashes32 * multiplier, bounds, np.minimum)
            for multiplier in multipliers | 1
        ]
        signature_bytes = mix64(np.column_stack(min_hashes).astype(np.uint64)).astype(
            np.uint8
        )
        signatures = to_binary_array(
            signature_bytes.ravel(), np.arange(len(bounds)) * self.values
        )
        return pa.StructArray.from_arrays(
            [np.diff(bounds), signatures], ["size", "signature"]
        )

    def required_matches(self) -> list[tuple[slice, int]]:
        """Return the signature slice and minimum cumulative match count for each pruning step.

        With fewer matches, the posterior probability that a pair's similarity reaches the threshold
        is below the tolerance, under a uniform prior. Identical signatures are never pruned.
        """
        similarity = (np.arange(_POSTERIOR_GRID) + 0.5) / _POSTERIOR_GRID
        match_prob = similarity + (1 - similarity) * _RANDOM_COLLISION_PROBABILITY
        steps = []
        for start in range(0, self.values, self.values_per_step):
            num_compared = min(start + self.values_per_step, self.values)
            matches = np.arange(num_compared)[:, None]
            log_likelihood = matches * np.log(match_prob) + (
                num_compared - matches
            ) * np.log1p(-match_prob)
            density = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
            posterior = density[:, similarity >= self.threshold].sum(
                axis=1
            ) / density.sum(axis=1)
            steps.append(
                (slice(start, num_compared), int((posterior < self.tolerance).sum()))
            )
        return steps


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    steps: list[tuple[slice, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs that pass every step of `MinHash.required_matches`."""
    matches = np.zeros(len(left), np.int64)
    for signature_slice, min_matches in steps:
        is_match = (
            signatures[left, signature_slice] == signatures[right, signature_slice]
        )
        matches += is_match.sum(axis=1, dtype=np.int32)
        keep_mask = matches >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
    return left, right


def exact_jaccard(
    items: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity of set pairs, using bitsets over items in multiple sets."""
    _, item_ids, item_counts = np.unique(items, return_inverse=True, return_counts=True)
    is_shared = (item_counts > 1)[item_ids]
    word_index, bit_index = np.divmod(
        (np.cumsum(item_counts > 1) - 1)[item_ids[is_shared]], 64
    )
    words_per_set = word_index.max(initial=0) + 1
    sizes = np.diff(bounds)
    bitsets = np.zeros(len(sizes) * words_per_set, np.uint64)
    np.add.at(
        bitsets,
        bounds_to_segment_ids(bounds)[is_shared] * words_per_set + word_index,
        np.uint64(1) << bit_index.view(np.uint64),
    )
    bitsets = bitsets.reshape(-1, words_per_set)
    intersection_sizes = np.empty(len(left), np.int64)
    batch_size = max(1, _WORDS_PER_BATCH // words_per_set)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        intersection_sizes[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
