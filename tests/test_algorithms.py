"""Tests for the distributed algorithms against brute-force references on multi-partition input."""

import random
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starmart.functions.text import compact_key
from starmart.operators import numbering
from starmart.operators.bridged_modes import bridged_modes
from starmart.operators.components import connected_components
from starmart.operators.quantiles import exact_quantiles
from starmart.operators.regression import least_squares
from starmart.operators.similarity import find_one_edit_edges
from starmart.operators.skyline import skyline
from starmart.operators.spatial import join_within_radius
from tests import brute_force
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture
def pick():
    return random.Random(5)


def test_surrogate_keys_are_dense_in_code_point_order_and_continue_from_existing(
    scattered_spark, pick
):
    names = [
        "beta",
        "Zed",
        "-9999",
        "Acme",
        "É",
        "\N{SUN WITH FACE}",
        "\N{FULLWIDTH TILDE}",
    ]
    names += [f"name {n}" for n in pick.sample(range(999), 200)]
    input_df = make_df(scattered_spark, [(name,) for name in names], "name string")
    initial_df = numbering.add_surrogate_key(input_df, ["name"], "id")
    assert len(initial_df.inputFiles()) > 1
    assert_rows_equal(initial_df, enumerate(sorted(names)))
    incremental_df = numbering.add_surrogate_key(
        input_df, ["name"], "id", existing=initial_df
    )
    assert_rows_equal(incremental_df, enumerate(sorted(names), start=len(names)))


def test_running_totals_reset_per_group(scattered_spark, pick):
    counts = {
        group: [pick.randrange(2**33) for _ in range(40)] for group in (None, "a", "b")
    }
    rows = [(group, i, n) for group in counts for i, n in enumerate(counts[group])]
    input_df = make_df(scattered_spark, rows, "g string, i int, n bigint")
    totals = numbering.add_running_total(input_df, ["g", "i"], "n", "before")
    prefix_sums = {
        group: list(accumulate(counts[group], initial=0)) for group in counts
    }
    expected = [(group, i, n, prefix_sums[group][i]) for group, i, n in rows]
    assert_rows_equal(numbering.reset_per_group(totals, ["g"], "before"), expected)


def test_quantiles_are_exact_for_any_distribution(scattered_spark, pick):
    groups = {
        "wide": [
            pick.uniform(-1, 1) * 10 ** pick.randrange(-8, 200) for _ in range(301)
        ],
        "one bucket": [1000 + pick.random() / 10 for _ in range(200)],
        "hot value": [3.0] * 100 + [pick.uniform(0, 9) for _ in range(150)],
        "single": [4.0],
        None: [1.0, 100.0],
    }
    rows = [(group, value) for group in groups for value in [*groups[group], None]]
    input_df = make_df(
        scattered_spark, [*rows, ("only null", None)], "g string, v double"
    )
    quantiles = {"least": 0.0, "q1": 0.25, "middle": 0.5, "p99": 0.99, "most": 1.0}
    expected = [
        (g, *np.quantile(groups[g], list(quantiles.values())).tolist()) for g in groups
    ]
    assert_rows_equal(exact_quantiles(input_df, ["g"], "v", quantiles), expected)


@pytest.mark.parametrize(
    ("kind", "node"), [("bigint", lambda n: 2**60 + n), ("string", str)]
)
def test_connected_components_when_graph_exceeds_in_memory_limit(
    scattered_spark, pick, kind, node
):
    chain = [(n, n + 1) for n in range(150)]
    star = [(1000, 1001 + n) for n in range(100)]
    sparse = [
        (pick.randrange(2000, 2200), pick.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = [
        (node(a), node(b)) for a, b in [*chain, *star, *sparse, *star[:5], (9999, 9999)]
    ]
    edges_df = make_df(scattered_spark, edges, f"a {kind}, b {kind}")
    labels = collect_rows(connected_components(edges_df, edges_in_memory=1))
    assert len(labels) == len(dict(labels))
    assert brute_force.group_by_label(labels) == brute_force.components([], edges)


def test_empty_graph_has_no_components(spark):
    assert_rows_equal(
        connected_components(make_df(spark, [], "a string, b string")), []
    )


@pytest.mark.parametrize("radius_km", [0.5, 25, 30_000])
def test_radius_join_near_pole_and_antimeridian(scattered_spark, pick, radius_km):
    points = [(89.9, pick.uniform(-180, 180)) for _ in range(20)] + [(0.0, 0.0)] * 2
    for lat, lng in [(0, 179.9), (0, -179.9), (45, -100)]:
        points += [
            (lat + pick.uniform(0, 0.4), lng + pick.uniform(-0.1, 0.1))
            for _ in range(20)
        ]
    rows = [*[(n, *point) for n, point in enumerate(points)], (-1, None, 3.0)]
    points_df = make_df(
        scattered_spark, rows, "a int, latitude double, longitude double"
    )
    distances = [
        (a, b, brute_force.haversine_km(p, q))
        for a, p in enumerate(points)
        for b, q in enumerate(points)
    ]
    pairs = join_within_radius(
        points_df, points_df.withColumnRenamed("a", "b"), radius_km
    )
    assert_rows_equal(pairs, [row for row in distances if row[2] <= radius_km])


def test_matches_edit_distance_one_at_any_position_but_not_distance_two(
    scattered_spark, pick
):
    def make_random_word(length, alphabet):
        return "".join(pick.choices(alphabet, k=length))

    texts = {"", *[make_random_word(pick.randrange(1, 9), "abé") for _ in range(90)]}
    for length in (8, 14, 23, 63, 64, 700):
        for pos in range(length + 1) if length < 30 else (0, length // 2, length):
            for inserted, num_deleted in (("X", 0), ("X", 1), ("XY", 1)):
                base = make_random_word(length, "defghijklmn\N{SUN WITH FACE}")
                texts |= {base, base[:pos] + inserted + base[pos + num_deleted :]}
    input_df = make_df(scattered_spark, [(text,) for text in texts], "text string")
    text_by_key = dict(collect_rows(input_df.select(compact_key(col("text")), "text")))
    edges = [
        (text_by_key[a], text_by_key[b])
        for a, b in collect_rows(find_one_edit_edges(input_df))
    ]
    expected_edges = [
        pair for pair in combinations(texts, 2) if brute_force.one_edit_apart(*pair)
    ]
    assert all(brute_force.one_edit_apart(*edge) for edge in edges)
    assert brute_force.components(texts, edges) == brute_force.components(
        texts, expected_edges
    )


def test_skyline_with_many_ties(scattered_spark, pick):
    rows = [(n, pick.choice("ab"), *pick.choices(range(8), k=2)) for n in range(300)]
    rows = [(n, g, x, y, pick.randrange(3) - x - y) for n, g, x, y in rows] + [
        (-1, "c", 0, 0, 0)
    ]

    def dominates(other, row):
        weakly_dominates = all(a >= b for a, b in zip(other[2:], row[2:]))
        return other[1] == row[1] and weakly_dominates and other[2:] != row[2:]

    input_df = make_df(scattered_spark, rows, "n int, g string, x int, y int, z int")
    expected = [row for row in rows if not any(dominates(other, row) for other in rows)]
    assert_rows_equal(skyline(input_df, ["g"], ("x", "y", "z")), expected)


@pytest.mark.parametrize("crowded_above", [0, 3, 12, 1000])
def test_bridged_modes_are_independent_of_hot_key_threshold(
    scattered_spark, pick, crowded_above
):
    names = [*"abcdefghijklmnop", None]
    kinds = ["x", "y", None]
    keys = [*[1] * 25, *[2] * 12, *range(3, 40), None]
    fact_rows = [
        (pick.choice(keys), pick.choice(names), pick.choice(kinds)) for _ in range(150)
    ]
    bridge_rows = [(pick.choice([*keys, 99]), pick.randrange(150)) for _ in range(500)]
    fact_rows, bridge_rows = [*fact_rows, (50, None, None)], [*bridge_rows, (50, -1)]

    def mode(values):
        counts = Counter(value for value in values if value is not None)
        return min(counts, key=lambda value: (-counts[value], value), default=None)

    joined_rows = [
        (g, *fact[1:])
        for k, g in bridge_rows
        for fact in fact_rows
        if k is not None and k == fact[0]
    ]
    expected = [
        (
            group,
            *[
                mode(row[column] for row in joined_rows if row[0] == group)
                for column in (1, 2)
            ],
        )
        for group in {row[0] for row in joined_rows}
    ]
    modes = bridged_modes(
        make_df(scattered_spark, fact_rows, "k int, name string, kind string"),
        make_df(scattered_spark, bridge_rows, "k int, g int"),
        key="k",
        group="g",
        columns=["name", "kind"],
        crowded_above=crowded_above,
    )
    assert_rows_equal(modes, expected)


def test_hot_key_does_not_cause_join_explosion(spark):
    """A naive join on the hot key would produce ten billion rows."""
    row_id = col("id")
    fact_df = spark.range(100_000).select(
        lit(1).alias("k"), row_id.cast("string").alias("name")
    )
    bridge_df = spark.range(100_000).select(lit(1).alias("k"), row_id.alias("g"))
    modes = bridged_modes(
        fact_df.union(make_df(spark, [(2, "77")], fact_df.schema)),
        bridge_df.union(make_df(spark, [(2, 5)], bridge_df.schema)),
        "k",
        "g",
        ["name"],
    )
    mode_counts = modes.groupBy("name").agg(count("*"), F.min("g"))
    assert_rows_equal(mode_counts, [("0", 99_999, 0), ("77", 1, 5)])


def fit(spark, rows):
    input_df = make_df(spark, rows, "a double, b double, y double")
    return least_squares(input_df, col("y"), {"a": col("a"), "b": col("b")})


def test_least_squares_recovers_plane_coefficients(spark):
    rows = [(a, b, 3 + 2 * a - b) for a, b in [(0, 0), (1, 0), (0, 1), (5, 7)]]
    expected = [("intercept", 3.0, 4, 1.0), ("a", 2.0, 4, 1.0), ("b", -1.0, 4, 1.0)]
    assert_rows_equal(fit(spark, rows), expected)


def test_constant_response_has_coefficients_but_null_r_squared(spark):
    rows = [(0, 0, 0.1), (1, 0, 0.1), (0, 1, 0.1)]
    expected = [("intercept", 0.1, 3, None), ("a", 0.0, 3, None), ("b", 0.0, 3, None)]
    assert_rows_equal(fit(spark, rows), expected)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 2, 3), (2, 1, 5)],
        [(n, 0.1 * n + 7, n * n) for n in range(9)],
        [(0.1, n, n * n) for n in range(9)],
    ],
    ids=["empty", "too few", "collinear", "constant predictor"],
)
def test_rank_deficient_input_returns_null_coefficients(spark, rows):
    expected = [(term, None, len(rows), None) for term in ("intercept", "a", "b")]
    assert_rows_equal(fit(spark, rows), expected)


def test_constant_predictor_is_detected_after_merging_partial_aggregates(spark):
    input_df = spark.range(0, 88, 1, 8)
    actual = least_squares(input_df, col("id"), {"constant": lit(0.1)})
    assert_rows_equal(
        actual, [("intercept", None, 88, None), ("constant", None, 88, None)]
    )
