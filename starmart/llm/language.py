"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, plus an escape cost for each longer context (method C, with exclusion). The model is not
updated during scoring, and the predicted language is the one with the shortest code length.

An n-gram (*gram*) is a context and the next byte, packed into one integer with that byte in the
lowest position. A leading 1 bit marks its length, so n-grams and contexts of all orders share one
key space.
"""

import math
import string
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType

from starmart.llm.arrays import (
    sizes_to_bounds,
    reduce_segments,
    unique_counts,
    run_start_mask,
)
from starmart.llm.language_model import assign_blocks
from starmart.llm.texts import (
    build_byte_mask,
    chunks,
    map_text_batches,
    flatten_with_newlines,
    sanitize_text,
)
from starmart.runtime import materialize

UNDETERMINED = "und"
MAX_ORDER = 6

_LETTER_MASK = build_byte_mask(string.ascii_lowercase.encode() + bytes(range(128, 256)))
# This byte never occurs in valid UTF-8, so it is safe to use as start-of-text padding.
_START_PADDING_BYTE = 0xFF
_MAX_BUFFERED_NGRAMS = 2_000_000
_EMPTY_CONTEXT = 1
_PREDICTION_SCHEMA = "language string, score double"


def extract_max_order_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's n-gram with ``order`` bytes of context, and the bounds of each text.

    Texts are lowercased, and the ASCII digits, symbols and whitespace after each word are collapsed
    to one trailing space, so formatting and numbers do not affect the prediction.
    """
    data, bounds = flatten_with_newlines(pc.utf8_lower(texts))
    is_letter = _LETTER_MASK.take(data)
    keep_mask = is_letter | np.roll(is_letter, 1)
    data = np.where(is_letter, data, ord(" "))[keep_mask]
    bounds = sizes_to_bounds(reduce_segments(keep_mask, bounds))
    ngrams = data.astype(np.int64) | 1 << 8 * (order + 1)
    for distance in range(1, order + 1):
        data = np.roll(data, 1)
        data[bounds[bounds < len(data)]] = _START_PADDING_BYTE
        ngrams |= data.astype(np.int64) << 8 * distance
    return ngrams, bounds


def _truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    marker = 1 << 8 * (order + 1)
    return ngrams & (marker - 1) | marker


class ContextTree:
    """Static PPM model for one language. The input must include every suffix of each n-gram."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.order = order
        self._grams = pd.Index(ngrams)
        self._counts = counts
        context_ids, contexts = pd.factorize(ngrams >> 8)
        self._contexts = pd.Index(contexts)
        self._totals = np.bincount(context_ids, counts)
        self._escapes = np.bincount(context_ids)
        parent_counts = np.zeros(len(ngrams))
        for ngram_order in range(1, order + 1):
            mask = ngrams >> 8 * (ngram_order + 1) == 1
            parent_counts[mask] = counts[
                self._grams.get_indexer(_truncate_ngrams(ngrams[mask], ngram_order - 1))
            ]
        # After an escape, the bytes seen in this context are excluded from its parent's total.
        self._excluded = np.bincount(context_ids, parent_counts)
        self._unseen_bytes = 256 - np.count_nonzero(ngrams >> 8 == 1)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits needed for the last byte of each n-gram from `extract_max_order_ngrams`."""
        bits, excluded = np.zeros((2, len(ngrams)))
        pending_rows = np.arange(len(ngrams))
        for order in range(self.order, -1, -1):
            keys = _truncate_ngrams(ngrams[pending_rows], order)
            ngram_ids = self._grams.get_indexer(keys)
            context_ids = self._contexts.get_indexer(keys >> 8)
            has_context = context_ids >= 0
            rows = pending_rows[has_context]
            context = context_ids[has_context]
            ngram = ngram_ids[has_context]
            total_counts = (
                self._totals[context] - excluded[rows] + self._escapes[context]
            )
            symbol_counts = np.where(
                ngram >= 0, self._counts[ngram], self._escapes[context]
            )
            bits[rows] += np.log2(total_counts / symbol_counts)
            excluded[rows] = self._excluded[context]
            pending_rows = pending_rows[ngram_ids < 0]
        bits[pending_rows] += np.log2(self._unseen_bytes)
        return bits


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Return ``language, gram, count`` rows for all orders, pre-aggregating within each task."""

    def sum_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by(
            ["language", "gram"], use_threads=False
        )
        return groups.aggregate([("count", "sum")]).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            for language in batch["language"].unique():
                for texts in chunks(
                    batch["text"].filter(pc.equal(batch["language"], language))
                ):
                    ngrams, counts = unique_counts(
                        extract_max_order_ngrams(texts, order)[0]
                    )
                    columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                    buffer.append(pa.table(columns, ["language", "gram", "count"]))
                    if (
                        buffered_rows := buffered_rows + len(ngrams)
                    ) > _MAX_BUFFERED_NGRAMS:
                        yield from sum_counts(buffer)
                        buffer, buffered_rows = [], 0
        if buffer:
            yield from sum_counts(buffer)

    markers = [1 << 8 * length for length in range(1, order + 2)]
    suffixes = [
        col("gram").bitwiseAND(marker - 1).bitwiseOR(marker) for marker in markers
    ]
    return (
        labelled.mapInArrow(
            count_partition, "language string, gram long, count_sum long"
        )
        .select("language", explode(array(suffixes)).alias("gram"), "count_sum")
        .groupBy("language", "gram")
        .agg(F.sum("count_sum").alias("count"))
    )


def _materialize_ngram_counts(
    docs: DataFrame, order: int, language: str, text: str
) -> DataFrame:
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    language_col = col(language).cast("string").alias("language")
    labelled = docs.select(language_col, sanitize_text(text).alias("text"))
    return materialize(
        _count_ngrams(labelled.where(col("language").isNotNull()), order)
    )


def _build_tree(counts: pa.Table, order: int) -> ContextTree:
    counts = counts.sort_by("gram")
    return ContextTree(counts["gram"].to_numpy(), counts["count"].to_numpy(), order)


def _collect_trees(counts: DataFrame, order: int) -> dict[str, ContextTree]:
    table = counts.toArrow()
    languages = sorted(table["language"].unique().to_pylist())
    return {
        name: _build_tree(table.filter(pc.equal(table["language"], name)), order)
        for name in languages
    }


def _select_top_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep each language's most frequent n-grams, up to ``max_grams`` rows in total.

    Small languages keep all their n-grams, and larger ones split the remaining budget equally.
    """
    sizes = np.sort(counts.groupBy("language").count().toArrow()["count"].to_numpy())
    if sizes.sum() <= max_grams:
        return counts
    quota = int(
        (
            (max_grams - sizes_to_bounds(sizes)[:-1]) // np.arange(len(sizes), 0, -1)
        ).max()
    )
    # Keep or drop n-grams with equal counts together, so none is kept without its suffixes and the
    # window processes one row per distinct count instead of one per n-gram.
    window = Window.partitionBy("language").orderBy(desc("count"))
    histogram = counts.groupBy("language", "count").agg(count("*").alias("grams"))
    top_counts = histogram.withColumn("grams", F.sum("grams").over(window)).where(
        col("grams") <= quota
    )
    return counts.join(broadcast(top_counts), ["language", "count"], "left_semi")


def train_language_trees(
    docs: DataFrame,
    order: int = 3,
    max_grams: int = 2_000_000,
    language: str = "lang",
    text: str = "text",
) -> dict[str, ContextTree]:
    """Train one context tree per language on the full text of all labelled documents.

    The trees are sent to every executor, so they are limited to ``max_grams`` n-grams in total. If
    that limit is exceeded, the rarest n-grams of the largest languages are pruned and their bytes
    back off to a shorter context; `identify_languages` never prunes. Rows with a null language or
    no letters are ignored, and duplicate rows are counted each time.
    """
    counts = _materialize_ngram_counts(docs, order, language, text)
    return _collect_trees(_select_top_ngrams(counts, max_grams), order)


def compute_code_lengths(
    trees: Mapping[str, ContextTree], texts: pa.Array
) -> np.ndarray:
    """Return the code length of each text in bits, with one row per language."""
    ngrams, bounds = extract_max_order_ngrams(
        texts, max(tree.order for tree in trees.values())
    )
    inverse, unique_ngrams = pd.factorize(ngrams, size_hint=1 << 14)
    return np.array(
        [
            reduce_segments(t.code_lengths(unique_ngrams)[inverse], bounds)
            for t in trees.values()
        ]
    )


def _build_predictions(
    texts: pa.Array, best_languages: pa.Array, posterior: np.ndarray
) -> pa.StructArray:
    has_letter = pc.match_substring_regex(texts, r"\pL")
    fields = [
        pc.if_else(has_letter, best_languages, UNDETERMINED),
        pc.if_else(has_letter, posterior, 0),
    ]
    return pa.StructArray.from_arrays(fields, ["language", "score"])


def predict_language(
    trees: Mapping[str, ContextTree], text: Column | str = "text"
) -> Column:
    """Return a struct of the ``language`` that best compresses the full text, and its ``score``.

    The score is that language's posterior probability under a uniform prior. Ties go to the first
    language in ``trees``. The result is ``und`` with score 0 if the text is null or has no letters,
    or if ``trees`` is empty.
    """
    if not trees:
        return struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))

    def predict(texts: pa.Array) -> pa.Array:
        bits = compute_code_lengths(trees, texts)
        best_languages = pa.array(list(trees)).take(bits.argmin(axis=0))
        return _build_predictions(
            texts, best_languages, 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        )

    return map_text_batches(text, predict, _PREDICTION_SCHEMA)


def _predict_sequentially(
    texts: pa.Array, counts_by_language: Iterable[pa.Table], order: int
) -> pa.StructArray:
    """Predict like `predict_language`, holding only one language's counts in memory at a time."""
    ngrams, bounds = extract_max_order_ngrams(texts, order)
    inverse, unique_ngrams = pd.factorize(ngrams, size_hint=1 << 14)
    languages = []
    best_indices = np.zeros(len(texts), int)
    min_bits = np.full(len(texts), np.inf)
    normalizer = np.zeros(len(texts))
    for counts in counts_by_language:
        bits = reduce_segments(
            _build_tree(counts, order).code_lengths(unique_ngrams)[inverse], bounds
        )
        best_indices[bits < min_bits] = len(languages)
        languages.append(counts["language"][0].as_py())
        prev_min_bits = min_bits
        min_bits = np.minimum(min_bits, bits)
        normalizer = normalizer * np.exp2(min_bits - prev_min_bits) + np.exp2(
            min_bits - bits
        )
    return _build_predictions(
        texts, pa.array(languages).take(best_indices), 1 / normalizer
    )


def _group_by_block_and_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.Table]:
    """Yield one table per run of consecutive rows with the same ``block`` and ``language``."""

    def iter_segments() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language_ids = (
                batch["language"].dictionary_encode("encode").indices.to_numpy()
            )
            is_run_start = run_start_mask(batch["block"].to_numpy()) | run_start_mask(
                language_ids
            )
            for start, stop in pairwise(
                [*np.flatnonzero(is_run_start), batch.num_rows]
            ):
                yield batch.slice(start, stop - start)

    runs = groupby(
        iter_segments(),
        lambda segment: (segment["block"][0], segment["language"][0].as_py()),
    )
    return (pa.Table.from_batches(run) for _, run in runs)


def _predict_by_join(
    df: DataFrame, counts: DataFrame, order: int, block_bytes: int
) -> DataFrame:
    """Score each block of texts by joining it to all n-gram counts for the contexts it contains.

    Totals, escapes and exclusions depend only on the n-grams of a context and its parent, so they
    match those of the full trees.
    """

    def extract_contexts(block: pa.Table) -> pa.Table:
        ngrams = pd.unique(
            extract_max_order_ngrams(block["text"].combine_chunks(), order)[0]
        )
        contexts_by_order = [
            _truncate_ngrams(ngrams, length) >> 8 for length in range(1, order + 1)
        ]
        contexts = np.unique(np.concatenate([[_EMPTY_CONTEXT], *contexts_by_order]))
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(contexts)), "context": contexts}
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(
            _group_by_block_and_language(batches), lambda run: run["block"][0]
        ):
            # Text rows have a null language, so they sort first within their block.
            block = next(runs)
            predictions = _predict_sequentially(
                block["text"].combine_chunks(), runs, order
            )
            columns = [block["key"], block["held_out"], *predictions.flatten()]
            yield from pa.table(columns, schema.names).to_batches()

    schema = StructType(
        [*df.drop("text").schema.toNullable(), *StructType.fromDDL(_PREDICTION_SCHEMA)]
    )
    total_bytes = df.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    block_texts = assign_blocks(df, math.ceil(total_bytes / block_bytes))
    block_contexts = block_texts.groupBy("block").applyInArrow(
        extract_contexts, "block long, context long"
    )
    block_counts = block_contexts.join(
        counts.withColumn("context", shiftright("gram", 8)), "context"
    )
    return (
        block_texts.unionByName(block_counts.drop("context"), allowMissingColumns=True)
        .repartition("block")
        .sortWithinPartitions("block", "language")
        .mapInArrow(score_partition, schema)
    )


def identify_languages(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    max_collected_ngrams: int = 2_000_000,
    block_bytes: int = 4 << 20,
    key: str = "doc_id",
    language: str = "lang",
    text: str = "text",
) -> DataFrame:
    """Train unpruned trees on the rows that are not ``held_out`` and predict every row's language.

    Returns ``key``, ``held_out``, and the ``language`` and ``score`` of `predict_language`. Rows
    with a null ``held_out`` or language are excluded from training. Rows with a null or duplicate
    key are still scored and counted, and other columns are ignored.

    Trees with at most ``max_collected_ngrams`` n-grams in total are sent to every executor. For
    larger trees, each block of about ``block_bytes`` of text is joined to the counts it needs.
    Neither setting changes the result.
    """
    counts = _materialize_ngram_counts(docs.where(~held_out), order, language, text)
    rows = docs.select(key, held_out, sanitize_text(text)).toDF(
        "key", "held_out", "text"
    )
    if counts.count() > max_collected_ngrams:
        predictions = _predict_by_join(rows, counts, order, block_bytes)
    else:
        prediction_col = predict_language(_collect_trees(counts, order))
        predictions = rows.withColumn("best", prediction_col).select(
            "key", "held_out", "best.*"
        )
    return predictions.withColumnRenamed("key", key)
