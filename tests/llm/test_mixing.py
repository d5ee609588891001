"""Tests for source mixing: Poisson sampling, target weights and shuffling."""

import math
import random
from collections import Counter
from itertools import count

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, length, lit

from starmart.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_quantile,
    tempered_weights,
)
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm import corpus


def sources(spark, row_counts: dict):
    names = [name for name, num_rows in row_counts.items() for _ in range(num_rows)]
    rows = [
        (doc_id, "x" * (1 + 9 * (name == "long")), None, name)
        for doc_id, name in enumerate(names)
    ]
    return make_df(spark, rows, corpus.DOCUMENTS_SCHEMA)


def test_poisson_quantile_inverts_cdf_for_any_mean(either_mode_spark):
    def expected_quantile(mean: float, uniform: float) -> int:
        cdf = 0.0
        for k in count():
            cdf += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            if cdf > uniform:
                return k

    rng = random.Random(1)
    uniforms = [1e-6, 1 - 1e-6, *[rng.random() for _ in range(20)]]
    rows = [
        (mean, u)
        for mean in (1e-9, 0.3, 1.0, 7.5, 81.0, 900.0, 20_000.0)
        for u in uniforms
    ]
    input_df = make_df(either_mode_spark, rows, "mean double, u double")
    actual = input_df.withColumn("count", poisson_quantile(col("mean"), col("u")))
    assert_rows_equal(actual, [(*row, expected_quantile(*row)) for row in rows])


def test_mix_matches_target_weights_with_deterministic_order(scattered_spark):
    docs = sources(
        scattered_spark, {"hot": 6_000, None: 1_000, "tiny": 4, "unnamed": 996}
    )
    weights = fixed_weights({"hot": 2, None: 1, "tiny": 1, "absent": 5})
    mixed, mixed_repartitioned = (
        mix_sources(df, weights, epochs=2) for df in (docs, docs.repartition(5))
    )
    rows = collect_rows(mixed.select("doc_id", "source", "copy"))
    assert rows == collect_rows(mixed_repartitioned.select("doc_id", "source", "copy"))
    source_counts = Counter(source for _, source, _ in rows)
    assert source_counts == pytest.approx(
        {"hot": 8_000, None: 4_000, "tiny": 4_000}, rel=0.05
    )

    copy_counts = Counter(doc_id for doc_id, _, _ in rows)
    expected_copies = {
        (doc_id, copy) for doc_id in copy_counts for copy in range(copy_counts[doc_id])
    }
    assert {(doc_id, copy) for doc_id, _, copy in rows} == expected_copies
    assert np.var([copy_counts[doc_id] for doc_id in range(6_000)]) == pytest.approx(
        8 / 6, rel=0.1
    )
    assert (
        abs(np.corrcoef([doc_id for doc_id, _, _ in rows], range(len(rows)))[0, 1])
        < 0.03
    )
    assert (
        collect_rows(
            mix_sources(docs, weights, 2, seed=1).select("doc_id", "source", "copy")
        )
        != rows
    )


def test_supports_weighting_by_text_length(spark):
    docs = sources(spark, {"long": 900, "short": 1_000})
    mixed = mix_sources(docs, tempered_weights(0.5), size=length("text"))
    expected_rates = [("long", 7_500 / 9_000), ("short", 2.5)]
    assert_rows_equal(mixed.select("source", "rate").distinct(), expected_rates)


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (doc_id, text, None, "a") for doc_id, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ]
    rows += [(None, "no key", None, "a"), rows[3], (9, None, None, "without text")]
    docs = corpus.with_conflicting_columns(
        make_df(spark, rows, corpus.DOCUMENTS_SCHEMA)
    )
    input_df = docs.withColumn("copy", lit("replaced"))
    mixed = mix_sources(input_df, tempered_weights(0), epochs=20, size=length("text"))
    assert sorted(mixed.columns) == sorted(
        [*docs.columns, "rate", "copy", "shuffle_key"]
    )
    assert_rows_equal(
        mixed.filter("copy = 0").select(docs.columns), docs.filter("source = 'a'")
    )


def test_empty_input_or_no_positive_weight_returns_no_rows(spark):
    assert_rows_equal(mix_sources(sources(spark, {}), tempered_weights(1)), [])
    assert_rows_equal(
        mix_sources(sources(spark, {"a": 5}), fixed_weights({"a": -1})), []
    )


@pytest.mark.parametrize("shared_key", [None, -1])
def test_rows_with_duplicate_keys_are_sampled_and_shuffled_independently(
    scattered_spark, shared_key
):
    rows = [(doc_id, "x", None, "keyed") for doc_id in range(4_000)]
    rows += [(shared_key, "xy"[i % 2], None, "shared") for i in range(2_000)]
    docs = make_df(scattered_spark, rows, corpus.DOCUMENTS_SCHEMA)
    docs = docs.withColumn("tags", create_map("source", "text"))
    weights = fixed_weights({"keyed": 1, "shared": 1})
    mixed, mixed_repartitioned = (
        collect_rows(mix_sources(df, weights).select("source", "text", "shuffle_key"))
        for df in (docs, docs.repartition(5))
    )
    assert mixed == mixed_repartitioned
    source_counts = Counter(source for source, _, _ in mixed)
    assert source_counts == pytest.approx({"keyed": 3_000, "shared": 3_000}, rel=0.06)
    assert len({shuffle_key for _, _, shuffle_key in mixed}) == len(mixed)
