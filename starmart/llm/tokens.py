"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from starmart.llm.arrays import (
    sizes_to_bounds,
    bounds_to_segment_ids,
    concat_ranges,
    iter_slices_by_weight,
)
from starmart.llm.texts import to_binary_array, chunks, sanitize_text

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_COLUMNS = "piece int, start long, length long, ids binary"
_BATCH_BYTES = 2 << 20
_REMEMBERED_BYTES = 48 << 20
_SPACING_PROBE = " It's a  test,\tof 12 3\r\nwords .\n\nAnd more "


def _extend(values: np.ndarray, new_values: np.ndarray) -> None:
    size = len(values)
    values.resize(size + len(new_values), refcheck=False)
    values[size:] = new_values


class Encoder:
    """Tokenizer wrapper that caches ids per word if the tokenizer is whitespace-insensitive."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        full_text_ids, _ = self._encode_each(pa.array([_SPACING_PROBE]))
        per_word_ids, _ = self._encode_each(pa.array(_SPACING_PROBE.split()))
        self._by_word = np.array_equal(full_text_ids, per_word_ids)
        self._forget()

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.string())
        self._ids, self._bounds = np.empty(0, self._id_type), np.zeros(1, np.int32)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks = [np.empty(0, self._id_type)]
        sizes = []
        for chunk in chunks(texts):
            encodings = self._tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            id_chunks.append(np.fromiter(chain.from_iterable(ids), self._id_type))
            sizes.extend(map(len, ids))
        return np.concatenate(id_chunks), sizes_to_bounds(sizes)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and caching any misses."""
        if (
            self._words.nbytes + self._ids.nbytes + self._bounds.nbytes
            > _REMEMBERED_BYTES
        ):
            self._forget()
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid().to_numpy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids, bounds = self._encode_each(words.take(misses))
        # Grow all three arrays without copying, since a copy would double the worker's memory use.
        self._words = pa.chunked_array([*self._words.chunks, words.take(misses)])
        _extend(self._bounds, len(self._ids) + bounds[1:])
        _extend(self._ids, ids)
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text bounds. No special tokens are added."""
        if not self._by_word:
            return self._encode_each(texts)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = self._bounds[cache_indices]
        sizes = (self._bounds[cache_indices + 1] - starts)[word_indices]
        return (
            self._ids[concat_ranges(starts[word_indices], sizes)],
            sizes_to_bounds(sizes)[word_lists.offsets.to_numpy()],
        )


def _split_into_pieces(
    keys: pa.Array, ids: np.ndarray, bounds: np.ndarray, max_tokens: int
) -> list:
    """Split ids into pieces and return the output columns. Each document needs at least one id."""
    piece_counts = -(-np.diff(bounds) // max_tokens)
    doc_indices = bounds_to_segment_ids(sizes_to_bounds(piece_counts))
    piece_indices = concat_ranges(0, piece_counts)
    piece_bounds = np.append(bounds[doc_indices] + piece_indices * max_tokens, len(ids))
    position_columns = (
        piece_indices.astype(np.int32),
        piece_indices * max_tokens,
        np.diff(piece_bounds),
    )
    return [
        keys.take(doc_indices),
        *position_columns,
        to_binary_array(ids, piece_bounds),
    ]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split after every ``max_tokens`` ids.

    Returns one row per piece: ``key``, ``piece`` (0-based), ``start`` (token offset within the
    document), ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one piece
    containing only ``end_id``. Rows with a null or duplicate key are encoded like any other, and
    extra columns are ignored.

    ``tokenizer_file`` is a JSON definition for the tokenizers library. It is read on the driver
    and broadcast to the executors.
    """
    schema = StructType([*docs.select(key).schema, *StructType.fromDDL(_PIECE_COLUMNS)])
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so extra tokenizer threads would only consume memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Python workers reuse broadcast values across tasks, which preserves the word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        for batch in batches:
            keys, texts = batch.columns
            for row_slice in iter_slices_by_weight(
                pc.binary_length(texts).to_numpy(), _BATCH_BYTES
            ):
                ids, bounds = broadcast_state.value["encoder"].encode(texts[row_slice])
                ids = np.insert(ids.astype(TOKEN_ID_DTYPE), bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                yield pa.record_batch(
                    _split_into_pieces(keys[row_slice], ids, bounds, max_tokens),
                    schema.names,
                )
                pa.default_memory_pool().release_unused()

    return (
        docs.select(key, sanitize_text(text))
        .toDF("key", "text")
        .mapInArrow(tokenize_partition, schema)
    )
