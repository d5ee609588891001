"""Utilities for processing texts as bytes and word hashes, in chunks that fit the CPU cache."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    concat_ranges,
    reduce_segments,
    mix64,
    iter_slices_by_weight,
)

WHITE_SPACE = b" \t\n\v\f\r"

_CHUNK_BYTES = 1 << 19
_BYTES_PER_ROW = 128
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Spans(NamedTuple):
    """Word or line spans for a batch of texts. ``bounds`` delimits the spans of each text."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def sanitize_text(text: Column | str) -> Column:
    """Make text safe to decode: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def chunks(texts: pa.Array, target_bytes: int = _CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``target_bytes`` bytes without splitting any text."""
    weights = pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW
    return (
        texts[row_slice] for row_slice in iter_slices_by_weight(weights, target_bytes)
    )


def map_text_batches(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to chunks of whole texts in an Arrow UDF that returns ``return_type``."""

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunks(texts)])

    return apply_in_chunks(sanitize_text(text))


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and their bounds."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build one binary value per segment of ``data``. This is the inverse of `flat_bytes`."""
    buffers = [None, pa.py_buffer(bounds * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def flatten_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `flat_bytes`, but append a newline to each text so that no word spans two texts."""
    empty = pa.scalar("", texts.type)
    newline = pa.scalar("\n", texts.type)
    return flat_bytes(pc.binary_join_element_wise(texts, empty, newline))


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    mask = np.zeros(256, bool)
    mask[list(byte_values)] = True
    return mask


def split(
    data: np.ndarray, bounds: np.ndarray, separators: bytes = WHITE_SPACE
) -> Spans:
    """Split the output of `flatten_with_newlines` on ``separators`` into non-empty spans."""
    in_span = (~build_byte_mask(separators)).take(data)
    edges = np.flatnonzero(np.diff(in_span, prepend=False))
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    return Spans(
        starts,
        lengths,
        _hash_spans(data, starts, lengths),
        np.searchsorted(starts, bounds),
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each entire span, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    read_counts = (lengths + 7) >> 3
    offsets = concat_ranges(0, read_counts) << 3
    remaining = np.repeat(lengths, read_counts) - offsets
    values = (
        uint64_view[np.repeat(starts, read_counts) + offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return reduce_segments(
        mix64(values + remaining.view(np.uint64) * GOLDEN_GAMMA),
        sizes_to_bounds(read_counts),
    )


def shingles(words: Spans, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles, including duplicates, and per-text bounds.

    A text with fewer words yields one shingle of all its words. A text with no words yields none.
    """
    word_counts = np.diff(words.bounds)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], width - 1), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = hashes * GOLDEN_GAMMA + padded[offset : offset + len(hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = words.bounds[:-1] + np.arange(len(word_counts)) * (width - 1)
    return mix64(hashes[concat_ranges(starts, shingle_counts)]), sizes_to_bounds(
        shingle_counts
    )
