"""Tests for the quality and toxicity classifiers. All junk text and insults are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.boosting import BoostingConfig
from starmart.llm.labelled import sample_labelled_docs
from starmart.llm.quality import quality_score, compute_text_statistics, train_quality
from starmart.llm.toxicity import count_hashed_ngrams, toxicity_score, train_toxicity
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm import corpus

CLASSIFIERS = [(train_quality, quality_score), (train_toxicity, toxicity_score)]
INSULTS = ["grumpwad", "flurxhead", "wicklejaw"]


def collect_scores(docs, score_col) -> list[float]:
    return [
        value for _, value in sorted(collect_rows(docs.select("doc_id", score_col)))
    ]


def junk(pick: random.Random) -> str:
    words = corpus.words(pick, 40)
    return pick.choice(
        ["$$$ ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 50]
    )


def insulting(pick: random.Random) -> str:
    words = corpus.prose(pick).split()
    for _ in range(2):
        words.insert(
            pick.randrange(len(words)),
            pick.choice(INSULTS) + pick.choice(["", "s", "y"]),
        )
    return " ".join(words)


def test_text_statistics_match_hand_computed_values():
    stats = compute_text_statistics(
        pa.array(["", "Go go go 12\nGo go go 12\n\nEnd.", "word"])
    )
    expected = {
        "bytes": 29,
        "words": 9,
        "mean_word_length": 20 / 9,
        "capital_share": 3 / 30,
        "digit_share": 4 / 30,
        "repeated_word_share": 5 / 9,
        "top_word_share": 3 / 9,
        "stutter_share": 2 / 9,
        "repeated_phrase_share": 2 / 7,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 1 / 3,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)
    assert not any(values[0] for values in stats.values())


def test_vectorized_forest_matches_tree_traversal_and_learns_xor():
    rows = np.random.default_rng(1).normal(size=(3_000, 4))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0.5)).astype(float)
    forest = BoostingConfig(feature_share=1).fit(rows[500:], labels[500:])

    def predict_by_traversal(row: np.ndarray) -> float:
        logit = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            logit += leaves[node - len(features)]
        return 1 / (1 + math.exp(-logit))

    predicted = forest.probabilities(rows[:500])
    assert predicted == pytest.approx([predict_by_traversal(row) for row in rows[:500]])
    assert np.mean((predicted > 0.5) == labels[:500]) > 0.97


def test_ngrams_do_not_cross_word_boundaries():
    texts = ["Ab, ab-ÉTÉ!", "", "a", "mississippi mississippi"]
    row_indices, _, counts = count_hashed_ngrams(pa.array(texts))
    for row_index, text in enumerate(texts):
        padded = [f" {word} " for word in re.findall(r"[^\W_]+", text.lower())]
        ngrams = Counter(
            w[i : i + n]
            for w in padded
            for n in range(4, 9)
            for i in range(len(w) - n + 1)
        )
        assert sorted(counts[row_indices == row_index]) == sorted(ngrams.values())


@pytest.mark.parametrize(
    ("train", "score", "makers"),
    [
        (*CLASSIFIERS[0], (junk, corpus.prose)),
        (*CLASSIFIERS[1], (corpus.prose, insulting)),
    ],
)
def test_scores_held_out_and_edge_case_texts(scattered_spark, train, score, makers):
    rng = random.Random(2)
    y_true = [rng.randrange(2) for _ in range(500)]
    docs = corpus.documents(
        scattered_spark, [makers[y](rng) for y in y_true] + corpus.EDGE_CASE_TEXTS
    )
    labels = [(doc_id, label, label) for doc_id, label in enumerate(y_true[:400])]
    labels += [*labels[:9], (500, 0, 0)]
    labels += [(None, 1, 1), (450, None, None), (451, 7, 7), (9_999, 1, 1)]
    scores = collect_scores(
        docs, score(train(docs, make_df(scattered_spark, labels, corpus.LABELS_SCHEMA)))
    )
    assert [int(value > 0.5) for value in scores[400:500]] == y_true[400:]
    assert all(0 <= value <= 1 for value in scores) and scores[500] == scores[501]


def test_detects_insults_at_end_of_long_text_and_in_unseen_spellings(spark):
    rng = random.Random(3)
    texts = [
        (insulting if doc_id % 4 == 0 else corpus.prose)(rng) for doc_id in range(300)
    ]
    labels = [(doc_id, None, int(doc_id % 4 == 0)) for doc_id in range(300)]
    model = train_toxicity(
        corpus.documents(spark, texts), make_df(spark, labels, corpus.LABELS_SCHEMA)
    )
    long_text = corpus.prose(rng, 400)
    eval_texts = [
        long_text,
        f"{long_text} {' '.join(INSULTS * 8)}",
        "You GRUMPWADDING, flurxheaded one",
    ]
    scores = collect_scores(corpus.documents(spark, eval_texts), toxicity_score(model))
    assert [value >= 0.7 for value in scores] == [False, True, True]
    assert (model.grams.ratios > 0).all() and (model.weights >= 0).all()


def test_toxic_near_duplicates_do_not_displace_insult_features(spark, monkeypatch):
    rng = random.Random(4)
    y_true = [int(doc_id % 4 == 0) for doc_id in range(1_200)]
    texts = [(insulting if toxic else corpus.prose)(rng) for toxic in y_true]
    duplicated_text = f"{corpus.prose(rng, 70)} {INSULTS[0]}"
    texts += [f"{duplicated_text} {i}" for i in range(600)]
    labels = [(doc_id, None, toxic) for doc_id, toxic in enumerate(y_true + [1] * 600)]
    docs = corpus.documents(spark, texts)
    labels = make_df(spark, labels, corpus.LABELS_SCHEMA)
    # Each distributed step runs a Spark job; a few are enough to check parity with local training.
    with monkeypatch.context() as patch:
        patch.setattr("starmart.llm.toxicity._STEPS", 5)
        distributed_model = train_toxicity(docs, labels)
        for insult in INSULTS:
            assert np.isin(
                count_hashed_ngrams(pa.array([insult]))[1],
                distributed_model.grams.buckets,
            ).all()
        local_model = train_toxicity(docs, labels, block_entries=10**9)
    assert distributed_model.weights == pytest.approx(local_model.weights)
    assert distributed_model.bias == pytest.approx(local_model.bias)
    model = train_toxicity(docs, labels, block_entries=10**9)
    eval_texts = pa.array(
        [(insulting if toxic else corpus.prose)(rng) for toxic in y_true[:100]]
    )
    assert [
        int(value >= 0.7) for value in model.probabilities(eval_texts).to_pylist()
    ] == y_true[:100]


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_handles_empty_inputs_and_single_class_labels(spark, train, score):
    docs = corpus.documents(spark, ["one text", "another", None])
    empty_docs = corpus.documents(spark, [])
    positive_labels = make_df(
        spark, [(doc_id, 1, 1) for doc_id in range(3)], corpus.LABELS_SCHEMA
    )
    assert (
        collect_scores(
            docs, score(train(docs, make_df(spark, [], corpus.LABELS_SCHEMA)))
        )
        == [0.5] * 3
    )
    assert min(collect_scores(docs, score(train(docs, positive_labels)))) > 0.7
    assert collect_scores(empty_docs, score(train(empty_docs, positive_labels))) == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = corpus.documents(spark, list(map(str, range(100))))
    labels = make_df(
        spark, [(doc_id, 1, 0) for doc_id in range(1_000)], corpus.LABELS_SCHEMA
    )
    sample, repartitioned_sample = (
        sample_labelled_docs(df, labels, "quality", 10, "doc_id", "text")
        for df in (docs, docs.repartition(7))
    )
    assert sample.count() == 10
    assert_rows_equal(sample, repartitioned_sample)


def test_training_sample_is_deduplicated_by_key(scattered_spark):
    rows = [(max(i - 296, 0), f"text {i}") for i in range(300)]
    docs = make_df(scattered_spark, rows, corpus.DOCUMENTS_SCHEMA)
    labels = make_df(
        scattered_spark,
        [(key, int(key == 0), 0) for key in range(4)],
        corpus.LABELS_SCHEMA,
    )
    sample, repartitioned_sample = (
        sample_labelled_docs(df, labels, "quality", 4, "doc_id", "text")
        for df in (docs, docs.repartition(7))
    )
    assert_rows_equal(sample.groupBy("label").count(), [(0.0, 3), (1.0, 1)])
    assert_rows_equal(sample, repartitioned_sample)
