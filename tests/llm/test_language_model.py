"""Tests for the n-gram backoff automaton against a recursive reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.llm.arrays import sizes_to_bounds
from starmart.llm.automaton import BackoffAutomaton, DirichletSmoothing
from starmart.llm.language_model import assign_blocks, score_texts
from starmart.llm.ngrams import (
    NgramBlock,
    encode_counts,
    encode_varints,
    decode_counts,
    decode_varints,
)
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm import corpus

DOC_SCHEMA = "doc_id bigint, text string, apart boolean"


def expected_scores(rows: list[tuple], order: int) -> list[tuple]:
    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = [None, *(text or "").encode().lower().split(), None]
        return [
            tuple(tokens[max(0, i + 1 - order) : i + 1]) for i in range(1, len(tokens))
        ]

    train_ngrams = [
        ngram
        for _, text, held_out in rows
        if held_out is False
        for ngram in extract_ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / (len(train_ngrams) + 0.5 * (vocab_size + 1))
        context_count = counts[ngram[:-1]]
        backoff_prob = probability(ngram[1:])
        prior = 8 * context_count**0.75
        return (
            (counts[ngram] + prior * backoff_prob) / (context_count + prior)
            if context_count
            else backoff_prob
        )

    def score_document(doc_id, text, held_out) -> tuple:
        ngrams = Counter(extract_ngrams(text))
        num_in_vocab = sum(freq for ngram, freq in ngrams.items() if counts[ngram[-1:]])
        base_score = sum(
            freq * math.log10(probability(ngram[-1:])) for ngram, freq in ngrams.items()
        )
        score = sum(
            freq * math.log10(probability(ngram)) for ngram, freq in ngrams.items()
        )
        return (
            doc_id,
            held_out is not False,
            ngrams.total(),
            num_in_vocab,
            len(train_ngrams),
            base_score,
            score,
        )

    return [score_document(*row) for row in rows]


@pytest.mark.parametrize(
    ("order", "block_bytes", "max_fan_out"),
    [(1, 10**5, 99), (2, 10**7, 99), (3, 10**5, 99), (3, 50_000, 3), (5, 10**5, 4)],
)
def test_scores_are_independent_of_block_partitioning(
    scattered_spark, order, block_bytes, max_fan_out
):
    rng = random.Random(order)
    texts = [corpus.prose(rng, rng.randint(1, 30), ["a", "b", "É"]) for _ in range(60)]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        *corpus.EDGE_CASE_TEXTS[:3],
        "A\x0bb\x1ca\N{NO-BREAK SPACE}b",
    ]
    rows = [
        (doc_id, text, rng.choice([False, False, True, None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [*rows[:5], (None, "a b never seen", True)]
    docs = corpus.with_conflicting_columns(make_df(scattered_spark, rows, DOC_SCHEMA))
    scores_df = score_texts(
        docs, col("apart"), order, DirichletSmoothing(), block_bytes, max_fan_out
    )
    assert_rows_equal(scores_df, expected_scores(rows, order))


@pytest.mark.parametrize("rows", [[], [(1, "never seen", True)], [(1, None, False)]])
def test_handles_empty_or_minimal_training_set(spark, rows):
    assert_rows_equal(
        score_texts(make_df(spark, rows, DOC_SCHEMA), col("apart")),
        expected_scores(rows, 3),
    )


def test_transition_probabilities_sum_to_one():
    texts = pa.array(["a b a b c", "a b", "", "c a b b", "a unknown b"])
    block = NgramBlock(texts, np.array([True] * 4 + [False]), order=3)
    smoothing = DirichletSmoothing()
    counts = block.counts[0]
    unigram = smoothing.unigram(counts, counts.sum(), np.count_nonzero(counts))
    automaton = BackoffAutomaton(block.levels, block.counts, unigram, smoothing)
    vocab_ids, state = np.arange(len(counts)), 0
    for token in block.tokens:
        next_states, log_probs = automaton.step(np.full(len(counts), state), vocab_ids)
        assert (10**log_probs).sum() == pytest.approx(1)
        state = next_states[token]


@given(st.lists(st.lists(st.integers(0, 2**64 - 1)), min_size=1))
def test_varint_and_count_encodings_round_trip(segments):
    values = np.array([value for segment in segments for value in segment], np.uint64)
    bounds = sizes_to_bounds(list(map(len, segments)))
    decoded, decoded_bounds = decode_varints(encode_varints(values, bounds))
    assert np.array_equal(decoded, values) and np.array_equal(decoded_bounds, bounds)
    assert np.array_equal(decode_counts(encode_counts(values, bounds)), values)


def test_heavily_duplicated_row_does_not_skew_blocks(scattered_spark):
    rows = [(doc_id, f"a b {doc_id % 7}", doc_id % 5 == 0) for doc_id in range(600)]
    rows += [(None, "b a b", False)] * 300
    docs = make_df(scattered_spark, rows, DOC_SCHEMA)
    block_sizes = (
        assign_blocks(docs.withColumnRenamed("doc_id", "key"), 9)
        .groupBy("block")
        .count()
    )
    assert block_sizes.agg(F.max("count")).first()[0] < 140
    assert_rows_equal(
        score_texts(docs, col("apart"), block_bytes=1_500), expected_scores(rows, 3)
    )
