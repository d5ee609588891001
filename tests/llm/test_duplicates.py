"""Tests for text and vector near-duplicate detection against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.cosine import SignCodes, cluster_by_cosine
from starmart.llm.jaccard import deduplicate_by_cluster, cluster_by_jaccard
from starmart.llm.minhash import MinHash, prune_candidate_pairs
from starmart.llm.texts import flat_bytes
from tests import brute_force
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm import corpus

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def expected_clusters(keys, edges: list[tuple]) -> list[tuple]:
    degrees = Counter(key for edge in edges for key in edge)
    groups = brute_force.components(keys, edges)
    return [
        (key, degrees[key], min(group), key == min(group))
        for group in groups
        for key in group
    ]


def expected_text_clusters(
    texts: dict[int, str | None], threshold: float = 0.8
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        tokens = (text or "").lower().encode().split()
        return {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }

    def is_similar(a: set, b: set) -> bool:
        return len(a & b) / (len(a) + len(b) - len(a & b)) >= threshold

    sets = {
        key: shingles for key, text in texts.items() if (shingles := get_shingles(text))
    }
    return expected_clusters(
        texts,
        [(a, b) for a, b in combinations(sets, 2) if is_similar(sets[a], sets[b])],
    )


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for replacement in corpus.words(rng, num_edits):
        words[rng.randrange(len(words))] = replacement
    return words


@pytest.mark.parametrize("rows_per_part", [1024, 7])
def test_jaccard_clusters_match_brute_force(scattered_spark, rows_per_part):
    rng = random.Random(1)
    base = corpus.words(rng, 120)
    prefix = corpus.words(rng, 60)
    chain = [corpus.words(rng, 90)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    word_lists = [
        *[base] * 30,
        *[apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(60)],
        *chain,
    ]
    word_lists += [prefix + corpus.words(rng, rng.randint(3, 60)) for _ in range(40)]
    texts = [
        *map(" ".join, word_lists),
        "\n".join(base).upper(),
        "two words",
        "Two  words",
        "two",
    ]
    texts += corpus.EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    clusters = cluster_by_jaccard(
        corpus.documents(scattered_spark, texts), rows_per_part=rows_per_part
    )
    assert_rows_equal(clusters, expected_text_clusters(dict(enumerate(texts))))


def test_jaccard_uses_inclusive_threshold_and_handles_duplicate_and_null_keys(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    docs = make_df(
        spark,
        [*rows, rows[0], (None, rows[0][1]), (4, "a"), (4, "b")],
        corpus.DOCUMENTS_SCHEMA,
    )
    clusters = cluster_by_jaccard(docs)
    assert_rows_equal(
        clusters, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]
    )
    deduplicated = deduplicate_by_cluster(docs, clusters)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(deduplicated.select("doc_id"), zip([1, 1, 3, 4, 4, None]))


def test_pruning_drops_dissimilar_pairs_early_and_keeps_pairs_at_threshold():
    minhash, pair_ids = MinHash(), np.arange(1_000)

    def count_retained_pairs(shared_shingles: int, steps: list) -> int:
        texts = [
            " ".join(
                f"{pair_id}-{i}{side * (i >= shared_shingles + 4)}" for i in range(94)
            )
            for pair_id in pair_ids
            for side in "ab"
        ]
        signatures = flat_bytes(minhash.sketch(pa.array(texts)).field("signature"))[0]
        matrix = signatures.reshape(-1, minhash.values)
        return len(
            prune_candidate_pairs(matrix, 2 * pair_ids, 2 * pair_ids + 1, steps)[0]
        )

    steps = minhash.required_matches()
    assert count_retained_pairs(80, steps) == 1_000
    assert count_retained_pairs(60, steps) < 10
    assert count_retained_pairs(30, steps[:1]) < 20


def expected_vector_clusters(rows: list[tuple], threshold: float) -> list[tuple]:
    def normalize(vector):
        if (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        ):
            return np.array(vector) / math.hypot(*vector)

    valid_rows = [
        (key, normalize(vector), label)
        for key, vector, label in rows
        if label is not None
    ]
    valid_rows = [row for row in valid_rows if row[1] is not None]
    edges = [
        (a[0], b[0])
        for a, b in combinations(valid_rows, 2)
        if a[2] == b[2] and len(a[1]) == len(b[1]) and a[1] @ b[1] >= threshold
    ]
    return expected_clusters([row[0] for row in rows], edges)


@pytest.mark.parametrize("values_per_part", [1 << 18, 5_000])
def test_cosine_clusters_match_brute_force(scattered_spark, values_per_part):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 48))
    vectors = (
        centres[rng.integers(6, size=700)] + 0.33 * rng.normal(size=(700, 48))
    ).tolist()
    vectors += [
        *[vectors[0]] * 40,
        *rng.normal(size=(30, 3)).tolist(),
        [1.0],
        [2.0],
        [-1.0],
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors += [*invalid_vectors, [1e300, 1e300], [1e-300, 1e-300]] * 3
    rows = [
        (key, vector, [1, 1, 1, 2, None][key % 5]) for key, vector in enumerate(vectors)
    ]
    df = make_df(
        scattered_spark, [*rows, *rows[:9], (None, vectors[0], 1)], EMBEDDINGS_SCHEMA
    )
    clusters = cluster_by_cosine(
        corpus.with_conflicting_columns(df), values_per_part=values_per_part
    )
    assert_rows_equal(clusters, expected_vector_clusters(rows, 0.93))


def test_lsh_banding_does_not_drop_or_duplicate_edges(spark):
    rng = np.random.default_rng(3)
    bases = rng.normal(size=(1_000, 16))
    base_ids = np.append(np.arange(1_000), np.zeros(150, int))
    vectors = np.vstack(
        [bases, bases[base_ids] + 0.37 * rng.normal(size=(len(base_ids), 16))]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.93, 1)).tolist()
    rows = [(key, vector, 0) for key, vector in enumerate(vectors.tolist())]
    df = make_df(spark, [*rows, (-2, [1.0], 1), (-1, [2.0], 1)], EMBEDDINGS_SCHEMA)
    assert SignCodes().bands(6, 0.93) < len(rows) / 50
    expected = expected_clusters(range(-2, len(rows)), [*edges, (-2, -1)])
    assert_rows_equal(cluster_by_cosine(df, values_per_part=50 * 16), expected)


def test_cosine_estimates_are_unbiased_and_within_error_bound():
    pair, errors = np.zeros((2, 64)), []
    pair[0, 0], pair[1, :2] = 1, (0.93, math.sqrt(1 - 0.93**2))
    for seed in range(300):
        encoder = SignCodes(seed=seed)
        code, factor = encoder.encode(pa.array([pair[0]])).flatten()
        estimate = (
            encoder.estimators(code, factor.to_numpy(), 64)[0]
            @ encoder.directions(pair)[1]
        )
        errors.append(
            (estimate - 0.93) / encoder.margins(factor.to_numpy(), 64, 0.93)[0]
        )
    assert abs(np.mean(errors)) < 0.03 and np.abs(errors).max() < 1
    assert np.std(errors) == pytest.approx(1 / encoder.deviations, rel=0.2)


def test_empty_input_returns_no_clusters(spark):
    assert_rows_equal(cluster_by_jaccard(corpus.documents(spark, [])), [])
    assert_rows_equal(cluster_by_cosine(make_df(spark, [], EMBEDDINGS_SCHEMA)), [])
