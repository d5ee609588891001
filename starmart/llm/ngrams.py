"""Tokenization and n-gram counting for blocks of texts, with compact encodings for shuffles."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    mix64,
    iter_slices_by_weight,
)
from starmart.llm.automaton import EOS_ID, NgramLevel
from starmart.llm.texts import (
    Spans,
    to_binary_array,
    chunks,
    flat_bytes,
    split,
    flatten_with_newlines,
)

_EOS_HASH = np.uint64(1)
_NUMBERS_PER_BATCH = 1 << 16
_CONTINUATION_BIT = 0x80


def words_of(texts: pa.Array) -> Spans:
    """Lowercase ASCII letters and split texts into words on ASCII whitespace."""
    return split(*flatten_with_newlines(pc.ascii_lower(texts)))


class NgramBlock:
    """Texts encoded as a single stream of token ids, with `EOS_ID` terminating each text.

    For each length up to ``order``, ``levels`` holds the distinct n-grams, ``hashes`` their 64-bit
    hashes (consistent across blocks) and ``counts`` their frequencies in the training texts. An
    n-gram may start with the `EOS_ID` preceding its text, but never extends further back.
    """

    def __init__(self, texts: pa.Array, is_training: np.ndarray, order: int):
        token_hashes, sizes = [[_EOS_HASH]], []
        for words in map(words_of, chunks(texts)):
            token_hashes.append(np.insert(words.hashes, words.bounds[1:], _EOS_HASH))
            sizes.append(np.diff(words.bounds) + 1)
        ngram_ids, vocabulary = pd.factorize(
            np.concatenate(token_hashes), size_hint=_NUMBERS_PER_BATCH
        )
        self.tokens = ngram_ids[1:].astype(np.int32)
        self.bounds = sizes_to_bounds(np.concatenate(sizes))
        train_mask = np.repeat(is_training, np.diff(self.bounds))

        zeros = np.zeros(len(vocabulary), np.int32)
        self.levels = [
            NgramLevel(zeros, zeros, np.arange(len(vocabulary), dtype=np.int32))
        ]
        self.hashes = [vocabulary]
        self.counts = [np.bincount(self.tokens[train_mask], minlength=len(vocabulary))]
        # Id of the n-gram ending at each stream position, or -1 if it cannot be extended.
        context_ids = ngram_ids
        for _ in range(1, order):
            positions = np.flatnonzero(context_ids[:-1] >= 0)
            pair_keys = (
                context_ids[positions] * len(vocabulary) + self.tokens[positions]
            )
            codes, pair_keys = pd.factorize(pair_keys)
            prefixes, last_tokens = (
                part.astype(np.int32) for part in np.divmod(pair_keys, len(vocabulary))
            )
            suffixes = np.empty(len(pair_keys), np.int32)
            suffixes[codes] = ngram_ids[positions + 1]
            self.levels.append(NgramLevel(prefixes, suffixes, last_tokens))
            self.hashes.append(
                mix64(
                    self.hashes[-1][prefixes] * GOLDEN_GAMMA + vocabulary[last_tokens]
                )
            )
            self.counts.append(
                np.bincount(codes[train_mask[positions]], minlength=len(pair_keys))
            )
            ngram_ids = np.full(len(ngram_ids), -1)
            ngram_ids[positions + 1] = codes
            context_ids = np.append(
                -1, np.where(self.tokens == EOS_ID, -1, ngram_ids[1:])
            )


def encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Varint-encode each segment of unsigned integers as one binary value, seven bits per byte."""
    encoded = []
    for segment_slice in iter_slices_by_weight(np.diff(bounds), _NUMBERS_PER_BATCH):
        batch_bounds = bounds[segment_slice.start : segment_slice.stop + 1]
        batch = values[batch_bounds[0] : batch_bounds[-1]].astype(np.uint64)
        byte_lengths = np.ones(len(batch), np.int64)
        for bits in range(7, int(batch.max(initial=0)).bit_length(), 7):
            byte_lengths += batch >= 1 << bits
        byte_offsets = sizes_to_bounds(byte_lengths)
        data = np.empty(byte_offsets[-1], np.uint8)
        positions = byte_offsets[:-1]
        while len(batch):
            has_more = batch >= _CONTINUATION_BIT
            data[positions] = batch.astype(np.uint8) | has_more * np.uint8(
                _CONTINUATION_BIT
            )
            batch = batch[has_more] >> np.uint64(7)
            positions = positions[has_more] + 1
        encoded.append(
            to_binary_array(data, byte_offsets[batch_bounds - batch_bounds[0]])
        )
    return pa.concat_arrays(encoded)


def decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varints` into a flat array of values and its segment bounds."""
    decoded, sizes = [], []
    for data, bounds in map(flat_bytes, chunks(encoded)):
        end_positions = np.flatnonzero(data < _CONTINUATION_BIT)
        values = data[end_positions].astype(np.uint64)
        byte_lengths = np.diff(end_positions, prepend=-1)
        for offset in range(1, byte_lengths.max(initial=0)):
            extended = values << np.uint64(7) | data[end_positions - offset] & (
                _CONTINUATION_BIT - 1
            )
            values = np.where(byte_lengths > offset, extended, values)
        decoded.append(values)
        sizes.append(np.diff(np.searchsorted(end_positions, bounds)))
    return np.concatenate(decoded), sizes_to_bounds(np.concatenate(sizes))


def encode_counts(counts: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode with `encode_varints`, then compress with zstd, since nearly all counts are 0 or 1."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        map(compress, encode_varints(counts, bounds).to_pylist()), pa.binary()
    )


def decode_counts(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of `encode_counts` into a flat array of counts."""
    decompress = zstandard.ZstdDecompressor().decompress
    return decode_varints(pa.array(map(decompress, encoded.to_pylist()), pa.binary()))[
        0
    ]
