"""Text quality classifier using gradient-boosted trees on document-level statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from starmart.llm.arrays import (
    bounds_to_segment_ids,
    reduce_segments,
    unique_counts,
    run_start_mask,
)
from starmart.llm.boosting import BoostingConfig, Forest
from starmart.llm.labelled import sample_labelled_docs
from starmart.llm.texts import (
    Spans,
    build_byte_mask,
    map_text_batches,
    shingles,
    split,
    flatten_with_newlines,
)

# Treat non-ASCII bytes as letters, since nearly all of them encode letters in natural text.
_LETTER_MASK = build_byte_mask(string.ascii_letters.encode() + bytes(range(128, 256)))
_SENTENCE_END_MASK = build_byte_mask(b'.!?"')
_BYTE_CLASSES = {
    "letter_share": _LETTER_MASK,
    "capital_share": build_byte_mask(string.ascii_uppercase.encode()),
    "digit_share": build_byte_mask(string.digits.encode()),
    "stop_share": build_byte_mask(b".,;:"),
    "exclamation_share": build_byte_mask(b"!?"),
    "symbol_share": build_byte_mask(b"#$%&*+/<=>@[\\]^_`{|}~"),
}
_HASH_BITS = np.uint64(44)


def _segment_mean(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return reduce_segments(values, bounds) / np.maximum(np.diff(bounds), 1)


def _compute_repetition_ratios(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate items, overall and for its most frequent item."""
    text_ids = bounds_to_segment_ids(bounds).view(np.uint64)
    keys, counts = unique_counts(
        text_ids << _HASH_BITS | hashes >> (np.uint64(64) - _HASH_BITS)
    )
    key_bounds = np.searchsorted(
        keys >> _HASH_BITS, np.arange(len(bounds), dtype=np.uint64)
    )
    item_counts = np.maximum(np.diff(bounds), 1)
    return tuple(
        reduce_segments(counts - 1, key_bounds, ufunc) / item_counts
        for ufunc in (np.add, np.maximum)
    )


def _compute_byte_statistics(
    data: np.ndarray, bounds: np.ndarray
) -> dict[str, np.ndarray]:
    sizes = np.diff(bounds)
    histograms = np.bincount(
        bounds_to_segment_ids(bounds) << 8 | data, minlength=256 * len(sizes)
    )
    freqs = histograms.reshape(-1, 256) / sizes[:, None]
    return {
        "bytes": sizes - 1,
        "byte_entropy": -(freqs * np.log2(np.where(freqs > 0, freqs, 1))).sum(axis=1),
        **{name: freqs[:, mask].sum(axis=1) for name, mask in _BYTE_CLASSES.items()},
    }


def _compute_word_statistics(data: np.ndarray, words: Spans) -> dict[str, np.ndarray]:
    duplicate_ratio, top_word_ratio = _compute_repetition_ratios(
        words.hashes, words.bounds
    )
    is_consecutive_repeat = ~(
        run_start_mask(words.hashes)
        | run_start_mask(bounds_to_segment_ids(words.bounds))
    )
    first_bytes = data[words.starts]
    last_bytes = data[words.starts + words.lengths - 1]
    return {
        "words": np.diff(words.bounds),
        "mean_word_length": _segment_mean(words.lengths, words.bounds),
        "longest_word": reduce_segments(words.lengths, words.bounds, np.maximum),
        "short_word_share": _segment_mean(words.lengths <= 3, words.bounds),
        "letter_first_share": _segment_mean(_LETTER_MASK[first_bytes], words.bounds),
        "letter_last_share": _segment_mean(_LETTER_MASK[last_bytes], words.bounds),
        "repeated_word_share": duplicate_ratio,
        "top_word_share": top_word_ratio,
        "stutter_share": _segment_mean(is_consecutive_repeat, words.bounds),
        "repeated_phrase_share": _compute_repetition_ratios(*shingles(words, 3))[0],
    }


def _compute_line_statistics(data: np.ndarray, lines: Spans) -> dict[str, np.ndarray]:
    last_bytes = data[lines.starts + lines.lengths - 1]
    return {
        "mean_line_length": _segment_mean(lines.lengths, lines.bounds),
        "finished_line_share": _segment_mean(
            _SENTENCE_END_MASK[last_bytes], lines.bounds
        ),
        "repeated_line_share": _compute_repetition_ratios(lines.hashes, lines.bounds)[
            0
        ],
    }


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the classifier's features by name, with one value per text. No word list is needed."""
    data, bounds = flatten_with_newlines(texts)
    return {
        **_compute_byte_statistics(data, bounds),
        **_compute_word_statistics(data, split(data, bounds)),
        **_compute_line_statistics(data, split(data, bounds, b"\r\n")),
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values())).astype(
        np.float32
    )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_training_rows: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> Forest:
    """Train the classifier on the binary ``label`` of at most ``max_training_rows`` documents.

    Features are computed on the executors, so the driver collects only about 100 bytes per
    document. Null labels and labels with no matching document are ignored, and null text is
    treated as empty. A model trained without labels scores every text 0.5.
    """
    sample = sample_labelled_docs(docs, labels, label, max_training_rows, key, text)
    features = map_text_batches(
        "text", lambda texts: pa.array([*_build_feature_matrix(texts)]), "array<float>"
    )
    train_table = (
        sample.select(features.alias("features"), "label").distinct().toArrow()
    )
    if not train_table.num_rows:
        return boosting.fit(np.empty((0, 0)), np.empty(0))
    feature_matrix = np.stack(train_table["features"].to_numpy())
    targets = train_table["label"].to_numpy()
    order = np.lexsort([targets, *feature_matrix.T])
    return boosting.fit(feature_matrix[order], targets[order])


def quality_score(model: Forest, text: Column | str = "text") -> Column:
    """Return the probability that a text of any length is high quality. Null is scored as empty."""
    return map_text_batches(
        text,
        lambda texts: pa.array(model.probabilities(_build_feature_matrix(texts))),
        "double",
    )
