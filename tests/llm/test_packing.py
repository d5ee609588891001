"""Tests for tokenization and sequence packing: round trips and packing efficiency against brute force."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starmart.llm import tokens
from starmart.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    plan_bins,
)
from starmart.llm.tokens import TOKEN_ID_DTYPE, Encoder, tokenize_into_pieces
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm import corpus


def get_tokenizer_path(filename: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def count_gapless_sequences(placements: list[tuple], capacity: int) -> int:
    """Validate (sequence_id, offset, length) placements and return the number of sequences."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        *starts, end = accumulate((length for _, length in pieces), initial=0)
        assert [offset for offset, _ in pieces] == starts and end <= capacity
    assert list(sequences) == list(range(len(sequences)))
    return len(sequences)


@given(st.lists(st.integers(1, 40), max_size=10), st.integers(0, 100))
def test_subset_sum_is_optimal(lengths, capacity):
    reachable_sums = {0}
    for length in lengths:
        reachable_sums |= {
            total + length for total in reachable_sums if total + length <= capacity
        }
    subset = solve_subset_sum(Counter(lengths), capacity)
    assert subset <= Counter(lengths) and sum(subset.elements()) == max(reachable_sums)


def test_plan_bins_outperforms_best_fit():
    assert (
        sum(num_bins for _, num_bins in plan_bins(Counter([5, 4, 4, 3, 2, 2]), 10)) == 2
    )


def test_plan_bins_scales_to_billions_of_pieces():
    histogram = {length: 10**12 // (length + 50) ** 2 for length in range(1, 513)}
    plan = list(plan_bins(histogram, 512))
    packed_counts = Counter()
    for pattern, num_bins in plan:
        packed_counts.update(
            {length: count * num_bins for length, count in pattern.items()}
        )
    lower_bound = sum(length * count for length, count in histogram.items()) / 512
    assert (
        packed_counts == Counter(histogram)
        and sum(num_bins for _, num_bins in plan) < 1.0001 * lower_bound
    )


def test_cached_word_encoding_matches_reference_tokenizer(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 50_000)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    fragments = [*"aZ1.' \t\n\x0b\x1c\x85\xa0́ İΣß語", "'s", "the", "<|endoftext|>"]
    encoder = Encoder(tokenizer.to_str())
    for _ in range(8):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(200)
        ]
        token_ids, bounds = encoder.encode(pa.array(["cut off", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            segment.tolist() for segment in np.split(token_ids, bounds[1:-1])
        ] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(scattered_spark, name):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = [corpus.prose(rng, rng.randint(1, 30)) for _ in range(80)]
    texts += [*corpus.EDGE_CASE_TEXTS, " a" * 255, " a" * 256, *texts[:5]]
    docs = corpus.documents(scattered_spark, texts)
    packed = pack_pieces(
        tokenize_into_pieces(docs, get_tokenizer_path(name), 256, end_id=7), 256
    )
    placements = collect_rows(
        packed.select("doc_id", "piece", "start", "sequence_id", "offset", "length")
    )
    sequences = dict(collect_rows(assemble_sequences(packed).drop("offsets")))
    assert count_gapless_sequences(
        [placement[3:] for placement in placements], 256
    ) == len(sequences)

    unpacked = [[] for _ in texts]
    for doc_id, piece, start, sequence_id, offset, length in sorted(placements):
        assert start == len(unpacked[doc_id]) == 256 * piece
        unpacked[doc_id] += np.frombuffer(sequences[sequence_id], TOKEN_ID_DTYPE)[
            offset:
        ][:length].tolist()
    assert unpacked == [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, 7] for t in texts
    ]


def test_packs_duplicate_rows_and_leaves_invalid_lengths_unassigned(scattered_spark):
    lengths_df = make_df(
        scattered_spark, zip([3] * 300 + [7] * 300 + [None, 0, -1, 11]), "length int"
    )
    input_df = corpus.with_conflicting_columns(lengths_df)
    packed = pack_pieces(input_df.withColumn("offset", lit("replaced")), capacity=10)
    assert_rows_equal(packed.select(input_df.columns), input_df)
    placements = collect_rows(
        packed.dropna(subset="sequence_id").select("sequence_id", "offset", "length")
    )
    assert len(placements) == 600 and count_gapless_sequences(placements, 10) == 300


@pytest.mark.parametrize("keys", [[], [None, 1, 1]])
def test_handles_empty_input_and_null_or_duplicate_keys(spark, keys):
    docs = make_df(spark, [(key, None) for key in keys], corpus.DOCUMENTS_SCHEMA)
    packed = pack_pieces(tokenize_into_pieces(docs, get_tokenizer_path()))
    assert_rows_equal(
        packed.select("doc_id", "length", "sequence_id"), [(key, 1, 0) for key in keys]
    )


def test_preserves_map_column(spark):
    pieces = spark.range(4).selectExpr("5L AS length", "map('number', id) AS tags")
    packed = pack_pieces(pieces, capacity=10)
    assert_rows_equal(
        packed.select("sequence_id", "offset"), [(0, 0), (0, 5), (1, 0), (1, 5)]
    )
    assert_rows_equal(packed.select("tags.number"), [(number,) for number in range(4)])
