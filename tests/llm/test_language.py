"""Tests for language identification against a reference prediction by partial matching (PPM) model."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from starmart.llm.language import (
    identify_languages,
    predict_language,
    compute_code_lengths,
    train_language_trees,
)
from tests.builders import make_df
from tests.compare import collect_rows
from tests.llm import corpus

SYLLABLES = {
    "aa": "ba de ki lo mu na".split(),
    "bb": "ba de schü ng ö ta".split(),
    "cc": "да не ки ло".split(),
}


def extract_byte_ngrams(text: str, order: int) -> list[tuple[bytes, int]]:
    words = re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    data = b"\xff" * order + b"".join(word + b" " for word in words)
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def expected_code_length(train_texts: list[str], text: str, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for context, byte in (
        ngram for doc in train_texts for ngram in extract_byte_ngrams(doc, order)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in extract_byte_ngrams(text, order):
        excluded = set()
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order + 1))
        ):
            total = sum(counts[symbol] for symbol in counts.keys() - excluded) + len(
                counts
            )
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def make_labelled_docs(spark, rng: random.Random, docs_per_lang: int):
    rows = [
        (0, corpus.prose(rng, 3, SYLLABLES[lang]), lang)
        for lang in [*SYLLABLES] * docs_per_lang
    ]
    edge_cases = [
        (1, None, "aa"),
        (None, "12", "letterless"),
        (2, "no language", None),
        rows[0],
    ]
    docs = make_df(spark, rows + edge_cases, corpus.DOCUMENTS_SCHEMA)
    return [*rows, rows[0]], corpus.with_conflicting_columns(docs)


def collect_predictions(spark, trees, texts) -> list[tuple]:
    predictions = corpus.documents(spark, texts).select(
        "doc_id", predict_language(trees).alias("best")
    )
    return [
        row[1:] for row in sorted(collect_rows(predictions.select("doc_id", "best.*")))
    ]


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(scattered_spark, order):
    rows, docs = make_labelled_docs(scattered_spark, random.Random(1), 4)
    trees = train_language_trees(docs, order)
    texts = ["Bade, kilo!", "", "x", "schüng да qq", "...", rows[1][1]]
    expected = [
        [
            expected_code_length([row[1] for row in rows if row[2] == lang], t, order)
            for t in texts
        ]
        for lang in SYLLABLES
    ]
    assert compute_code_lengths(trees, pa.array(texts)) == pytest.approx(
        np.array(expected)
    )


@pytest.mark.parametrize("max_grams", [2_000_000, 150])
def test_predicts_language_of_held_out_and_edge_case_texts(spark, max_grams):
    rng = random.Random(2)
    trees = train_language_trees(
        make_labelled_docs(spark, rng, 10)[1], max_grams=max_grams
    )
    labels = [*SYLLABLES] * 20
    texts = [corpus.prose(rng, 1, SYLLABLES[lang]).upper() for lang in labels]
    predictions = collect_predictions(spark, trees, texts + corpus.EDGE_CASE_TEXTS)
    assert [lang for lang, _ in predictions[:60]] == labels
    for text, (lang, score) in zip(corpus.EDGE_CASE_TEXTS, predictions[60:]):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            lang in SYLLABLES and 0 < score <= 1
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_many_rare_languages_do_not_cause_pruning_of_majority_language(spark):
    text = corpus.prose(random.Random(3), 20)
    rows = [(0, text, "aa"), *((i, "x", f"stray {i}") for i in range(50))]
    trees = train_language_trees(
        make_df(spark, rows, corpus.DOCUMENTS_SCHEMA), max_grams=2_000
    )
    actual = compute_code_lengths(trees, pa.array([text]))[0, 0]
    assert actual == pytest.approx(expected_code_length([text], text, 3))


@pytest.mark.parametrize(
    ("order", "gathered_grams"), [(3, 2_000_000), (3, 10), (6, 10)]
)
def test_scores_match_reference_for_any_tree_size(
    scattered_spark, order, gathered_grams
):
    rows, docs = make_labelled_docs(scattered_spark, random.Random(4), 4)
    texts = ["ba", "Bade, kilo!", "de", "x", "schüng да qq", "", None, "12", "ba"]
    eval_docs = corpus.documents(scattered_spark, texts).withColumn(
        "source", lit("probe")
    )
    held_out = col("source").eqNullSafe("probe")
    actual = collect_rows(
        identify_languages(docs.union(eval_docs), held_out, order, gathered_grams, 300)
    )
    assert len(actual) == docs.count() + len(texts)
    train_texts = {
        lang: [row[1] for row in rows if row[2] == lang] for lang in SYLLABLES
    }
    for text, row in zip(texts, sorted(row for row in actual if row[1]), strict=True):
        likelihoods = {
            lang: 2 ** -expected_code_length(train_texts[lang], text or "", order)
            for lang in SYLLABLES
        }
        best_lang = max(likelihoods, key=likelihoods.get)
        expected = best_lang, pytest.approx(
            likelihoods[best_lang] / sum(likelihoods.values())
        )
        assert row[2:] == (
            expected if any(map(str.isalpha, text or "")) else ("und", 0)
        )


def test_ties_are_broken_alphabetically(spark):
    tied_docs = make_df(
        spark, [(1, "same", "zz"), (2, "same", "aa")], corpus.DOCUMENTS_SCHEMA
    )
    assert collect_predictions(spark, train_language_trees(tied_docs), ["some"]) == [
        ("aa", 0.5)
    ]


def test_empty_training_set_predicts_undetermined(spark):
    trees = train_language_trees(corpus.documents(spark, []))
    assert collect_predictions(spark, trees, ["text"]) == [("und", 0)]
    assert collect_predictions(spark, trees, []) == []
