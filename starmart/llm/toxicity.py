"""Toxicity classifier using logistic regression on character n-grams scaled by naive Bayes.

Each feature is multiplied by its log-count ratio between toxic and non-toxic texts, so the most
discriminative n-grams are regularized least: Wang and Manning, "Baselines and Bigrams" (2012).
Only n-grams positively associated with toxicity are used, so benign words cannot offset toxic ones.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    log,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)

from starmart.llm.arrays import (
    sizes_to_bounds,
    bounds_to_segment_ids,
    reduce_segments,
    unique_counts,
)
from starmart.llm.labelled import sample_labelled_docs, logistic, prior_log_odds
from starmart.llm.texts import chunks, map_text_batches
from starmart.runtime import materialize

SHORTEST_GRAM, LONGEST_GRAM = 4, 8

_BUCKET_BITS = 22
_BUCKETS = 1 << _BUCKET_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_FOLDED_ASCII = np.array(
    [code if chr(code).isalnum() else _SPACE for code in range(128)], "u4"
)

# Added to the text length so that a single word cannot dominate the score of a very short text.
_PADDING_CHARACTERS = 500
# G-test critical value for p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.1
_MIN_RATIO = 0.3
_PRIOR_TEXTS = 4.0
_STEPS = 600


def count_hashed_ngrams(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return text indices, n-gram hash buckets and counts, sorted by text and then by bucket.

    N-grams lie within one lowercased word and its surrounding spaces. ASCII symbols are treated as
    spaces. If ``bucket_mask`` is given, only n-grams in the buckets it selects are counted.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    code_points = np.where(
        code_points < 128, _FOLDED_ASCII.take(code_points & 127), code_points
    )
    in_word = code_points != _SPACE
    text_ids = bounds_to_segment_ids(sizes_to_bounds(list(map(len, padded))))
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    is_valid = np.ones_like(in_word)
    keys = []
    for length in range(1, LONGEST_GRAM + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _MULTIPLIER
        hashes ^= hashes >> 15
        if length > 2:
            is_valid = is_valid[: len(hashes)] & in_word[length - 2 : -1]
        if length >= SHORTEST_GRAM:
            starts = np.flatnonzero(is_valid)
            buckets = hashes[starts] >> (32 - _BUCKET_BITS)
            selected = slice(None) if bucket_mask is None else bucket_mask.take(buckets)
            keys.append(text_ids[starts[selected]] << _BUCKET_BITS | buckets[selected])
    keys, counts = unique_counts(np.concatenate(keys))
    return keys >> _BUCKET_BITS, keys & (_BUCKETS - 1), counts


@dataclass(frozen=True)
class NgramFeatures:
    """The selected n-gram hash ``buckets``, in ascending order, and their log-count ``ratios``."""

    buckets: np.ndarray
    ratios: np.ndarray

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one sparse row per text in CSR form: column indices, values and row bounds.

        Counts are normalized by the square root of the text length, since the noise from random
        matches grows at that rate.
        """
        bucket_mask = np.zeros(_BUCKETS, bool)
        bucket_mask[self.buckets] = True
        rows, buckets, counts = count_hashed_ngrams(texts, bucket_mask)
        columns = np.searchsorted(self.buckets, buckets)
        length_norms = np.sqrt(
            1 + pc.utf8_length(texts).to_numpy() / _PADDING_CHARACTERS
        )
        values = counts / length_norms[rows] * self.ratios[columns]
        return columns, values, np.searchsorted(rows, np.arange(len(texts) + 1))

    def feature_lists(self, texts: pa.Array) -> pa.Array:
        """Return each text's `features` as a struct of ``columns`` and ``values`` lists."""
        columns, values, bounds = self.features(texts)
        list_arrays = [
            pa.ListArray.from_arrays(bounds, array) for array in (columns, values)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


@dataclass(frozen=True)
class ToxicityModel:
    """Non-negative n-gram weights and a bias, the log-odds of a text with no selected n-grams."""

    grams: NgramFeatures
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        columns, values, bounds = self.grams.features(texts)
        return pa.array(
            logistic(
                self.bias + reduce_segments(self.weights[columns] * values, bounds)
            )
        )


def _count_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents that contain each n-gram ``bucket``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(2 * _BUCKETS, np.int32)
        for batch in batches:
            for label in (0, 1):
                for texts in chunks(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    np.add.at(
                        doc_freqs,
                        count_hashed_ngrams(texts)[1] + label * _BUCKETS,
                        np.int32(1),
                    )
        clean, toxic = np.split(doc_freqs, 2)
        buckets = np.flatnonzero(clean | toxic)
        yield pa.record_batch(
            {"bucket": buckets, "clean": clean[buckets], "toxic": toxic[buckets]}
        )

    counts = sample.mapInArrow(
        count_partition, "bucket long, clean int, toxic int"
    ).groupBy("bucket")
    return counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _select_ngram_features(sample: DataFrame) -> tuple[NgramFeatures, int]:
    """Select the n-grams that are significantly more frequent in toxic texts.

    Returns the features and the number of nonzero entries in the resulting feature matrix.
    """
    counts = materialize(_count_document_frequencies(sample))
    toxic = col("toxic")
    clean = col("clean")
    toxic_rate = counts.agg(try_divide(F.sum(toxic), F.sum(toxic + clean))).first()[0]
    if toxic_rate in (None, 0, 1):
        return NgramFeatures(np.empty(0, np.int64), np.empty(0)), 0

    def g_test_term(count: Column, expected_rate: float) -> Column:
        return (
            2 * count * log(greatest(count, lit(1)) / (toxic + clean) / expected_rate)
        )

    log_ratio = log(
        (toxic / toxic_rate + _PRIOR_TEXTS) / (clean / (1 - toxic_rate) + _PRIOR_TEXTS)
    )
    g_statistic = g_test_term(toxic, toxic_rate) + g_test_term(clean, 1 - toxic_rate)
    selected = (
        counts.withColumns(
            {"ratio": log_ratio, "evidence": g_statistic, "texts": toxic + clean}
        )
        .filter(
            (col("evidence") > _SIGNIFICANCE_THRESHOLD) & (col("ratio") > _MIN_RATIO)
        )
        .select("bucket", "ratio", "texts")
        .toArrow()
        .sort_by("bucket")
    )
    ngrams = NgramFeatures(selected["bucket"].to_numpy(), selected["ratio"].to_numpy())
    return ngrams, int(selected["texts"].to_numpy().sum())


class _SparseMatrix(NamedTuple):
    """Labelled CSR matrix. Its gradient and curvature cover ``width`` weights plus the bias."""

    width: int
    labels: np.ndarray
    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def _by_parameter(self, row_weights: np.ndarray) -> np.ndarray:
        weighted_values = self.values * np.repeat(row_weights, np.diff(self.bounds))
        return np.append(
            np.bincount(self.columns, weighted_values, self.width), row_weights.sum()
        )

    def curvature(self) -> np.ndarray:
        """Return a per-parameter upper bound on the curvature of these rows' logistic loss."""
        return self._by_parameter(reduce_segments(self.values, self.bounds) + 1) / 4

    def gradient(self, at: np.ndarray) -> np.ndarray:
        """Return the gradient of these rows' logistic loss for the parameter vector ``at``."""
        log_odds = reduce_segments(at[self.columns] * self.values, self.bounds) + at[-1]
        return self._by_parameter(logistic(log_odds) - self.labels)


def _build_matrix(rows: pa.Table, width: int) -> _SparseMatrix:
    """Build a sparse matrix, sorting the rows so the result is independent of input order."""
    rows = rows.sort_by([("hash", "ascending"), ("label", "ascending")])
    bounds = sizes_to_bounds(pc.list_value_length(rows["values"]).to_numpy())
    columns, values = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("columns", "values")
    )
    return _SparseMatrix(width, rows["label"].to_numpy(), bounds, columns, values)


_SumFunction = Callable[[Callable[[_SparseMatrix], np.ndarray]], np.ndarray]


@contextmanager
def _matrix_aggregator(
    rows: DataFrame, width: int, blocks: int
) -> Iterator[_SumFunction]:
    """Yield an aggregator that applies a function to each matrix block and sums the results.

    A single block is collected to the driver. Multiple blocks are persisted on the executors.
    """
    if blocks <= 1:
        matrix = _build_matrix(rows.toArrow(), width)
        yield lambda func: func(matrix)
        return

    def serialize_block(block: pa.Table) -> pa.Table:
        return pa.table({"matrix": [pickle.dumps(tuple(_build_matrix(block, width)))]})

    def aggregate(func: Callable[[_SparseMatrix], np.ndarray]) -> np.ndarray:
        return block_rdd.map(
            lambda block: func(_SparseMatrix(*pickle.loads(block)))
        ).reduce(np.add)

    num_partitions = min(blocks, rows.sparkSession.sparkContext.defaultParallelism)
    with_block_ids = rows.withColumn("block", pmod("hash", blocks).cast("int"))
    by_block = with_block_ids.repartitionById(num_partitions, "block").groupBy("block")
    block_rdd = by_block.applyInArrow(serialize_block, "matrix binary").rdd.map(
        lambda row: row.matrix
    )
    block_rdd.persist(StorageLevel.DISK_ONLY)
    try:
        yield aggregate
    finally:
        block_rdd.unpersist()


def _fit_logistic_regression(
    aggregate: _SumFunction, width: int, prior: float, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias using accelerated projected gradient descent."""
    # Limit each step size by the upper bound on the curvature of the loss.
    step_sizes = 1 / (aggregate(_SparseMatrix.curvature) + penalty)
    initial_params = np.append(np.zeros(width), prior)
    lower_bounds = np.append(np.zeros(width), -np.inf)
    params = lookahead = initial_params
    for step in range(_STEPS):
        gradient = aggregate(
            partial(_SparseMatrix.gradient, at=lookahead)
        ) + penalty * (lookahead - initial_params)
        next_params = np.maximum(lookahead - step_sizes * gradient, lower_bounds)
        params, lookahead = next_params, next_params + step / (step + 3) * (
            next_params - params
        )
    return params[:-1], float(params[-1])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_training_rows: int = 50_000,
    block_entries: int = 2_000_000,
    penalty: float = 0.05,
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train the classifier on the binary ``label`` of at most ``max_training_rows`` documents.

    All significant n-grams in the sample are used. A sparse matrix of up to ``block_entries``
    entries is collected to the driver. A larger one stays on the executors, in blocks of about
    that size, and Spark aggregates the gradient at each step. This is slower but produces the
    same model.

    The sample is deduplicated by text and label. Null labels and labels with no matching document
    are ignored, and null text is treated as empty. A model trained without labels scores every
    text 0.5.
    """
    sample = sample_labelled_docs(docs, labels, label, max_training_rows, key, text)
    sample = materialize(sample.distinct())
    ngrams, num_entries = _select_ngram_features(sample)
    features = map_text_batches(
        "text", ngrams.feature_lists, "columns array<long>, values array<double>"
    )
    rows = sample.select(
        features.alias("features"), "label", xxhash64("text").alias("hash")
    )
    prior = prior_log_odds(
        *sample.agg(zeroifnull(F.sum("label")), F.count("*")).first()
    )
    width = len(ngrams.buckets)
    blocks = math.ceil(num_entries / block_entries)
    with _matrix_aggregator(
        rows.select("features.*", "label", "hash"), width, blocks
    ) as aggregate:
        return ToxicityModel(
            ngrams, *_fit_logistic_regression(aggregate, width, prior, penalty)
        )


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return the probability that a text of any length is toxic. Null is scored as empty."""
    return map_text_batches(text, model.probabilities, "double")
