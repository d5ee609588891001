"""Unit tests for the cleaning, aggregation, join, ranking and data quality operators."""

import logging
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from starmart.operators import (
    aggregate,
    clean,
    combine,
    duplicates,
    profiling,
    quality,
    ranking,
)
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows


def keys(spark, *values):
    return make_df(spark, [(value,) for value in values], "k string")


def test_conform_schema_renames_reorders_and_casts(spark):
    source = make_df(spark, [(1, "x", True)], "n int, old string, extra boolean")
    schema = StructType.fromDDL("new string, n double")
    result = clean.conform_schema(source, schema, {"new": "old"})
    assert result.dtypes == [("new", "string"), ("n", "double")]
    assert_rows_equal(result, [("x", 1.0)])


def test_sentinel_to_null_replaces_only_exact_matches(spark):
    rows = [(-9999, -9999.0, "-9999"), (2**53 + 1, -9999.5, " -9999")]
    source = make_df(spark, rows, "a bigint, b double, c string")
    assert_rows_equal(clean.sentinel_to_null(source), [(None, None, None), rows[1]])
    assert_rows_equal(
        clean.sentinel_to_null(source, ["c"]), [(-9999, -9999.0, None), rows[1]]
    )


def test_filters_treat_nulls_as_documented(spark):
    flags = make_df(spark, [(True,), (False,), (None,)], "flag boolean")
    assert_rows_equal(clean.exclude_flagged(flags, "flag"), [(False,)])
    assert_rows_equal(
        clean.exclude_sentinel(keys(spark, "-9999", "a", None), "k"), [("a",), (None,)]
    )


def test_key_validation_does_not_deduplicate_or_fan_out_rows(spark):
    reference = keys(spark, "a", "a", None)
    valid = clean.keep_valid_keys(keys(spark, "a", "a", "b", None), reference, "k")
    assert_rows_equal(valid, [("a",), ("a",)])


def test_group_mode_ignores_nulls_and_breaks_ties_by_smallest_value(scattered_spark):
    groups = {
        1: ["b", "b", "a"],
        2: ["b", "a"],
        3: [None, None, "a"],
        4: [None],
        None: ["z"],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    result = aggregate.group_mode(
        make_df(scattered_spark, rows, "k int, v string"), ["k"], "v", "m"
    )
    assert_rows_equal(result, [(1, "b"), (2, "a"), (3, "a"), (4, None), (None, "z")])


def test_modes_are_per_column_and_totals_count_each_row_once(spark):
    rows = [
        (0, "a", 1, 2),
        (0, "a", 2, 2),
        (0, "b", 3, 1),
        (0, "c", 3, 2),
        (0, None, None, 9),
    ]
    source = make_df(spark, rows, "k int, name string, kind int, w int")
    result = aggregate.group_modes(
        source, ["k"], ["name", "kind"], col("w"), {"w": col("w")}
    )
    assert_rows_equal(result, [(0, "a", 3, 16)])


def test_count_combinations_distinguishes_nulls_from_ungrouped_columns(spark):
    source = make_df(
        spark, [("a", None), ("a", "x"), (None, None)], "k string, v string"
    )
    by_key, by_both = aggregate.count_combinations(source, ["k"], ["v", "k"])
    assert_rows_equal(by_key, [("a", 2), (None, 1)])
    assert_rows_equal(by_both, [(None, "a", 1), ("x", "a", 1), (None, None, 1)])


@pytest.mark.parametrize("buckets", [1, 16, 1 << 21])
def test_duplicate_counts_match_with_and_without_key(
    either_mode_spark, monkeypatch, buckets
):
    monkeypatch.setattr(duplicates, "_KEY_BUCKETS", buckets)
    duplicate_rows = [(1, "a", 1.0), (2, None, None), (None, None, None)] * 3
    same_key_rows = [(1, "A", 1.0), (None, "", 0.0), (3, "b", 0.0), (3, "b", -0.0)]
    unique_rows = [(key, None, -0.0) for key in range(4, 60)]
    for rows in (
        [*duplicate_rows, *same_key_rows, *unique_rows],
        [(None, "c", 2.0), *unique_rows],
        [],
    ):
        source = make_df(either_mode_spark, rows, "k bigint, note string, size double")
        unkeyed = duplicates.count_row_occurrences(source)
        keyed = duplicates.count_row_occurrences(source, key="k")
        assert keyed.schema == unkeyed.schema
        assert sorted(map(repr, keyed.collect())) == sorted(
            map(repr, unkeyed.collect())
        )


def test_get_latest_per_key_returns_entire_latest_row(spark):
    rows = [(1, 1, 9, "old"), (1, 2, 3, "tied"), (1, 2, 4, None), (1, 2, 4, None)]
    source = make_df(spark, rows, "k int, day int, serial int, note string")
    assert_rows_equal(
        aggregate.get_latest_per_key(source, ["k"], ["day", "serial"]), [rows[2]]
    )


def test_resolve_duplicates_filters_by_condition_instead_of_ranking(spark):
    coverage = {"a": [2], "b": [90, 2], "c": [90, 5, None], "d": [3, 2], "e": [90, 90]}
    source = make_df(
        spark, [(k, c) for k in coverage for c in coverage[k]], "k string, c int"
    )
    result = duplicates.resolve_duplicates(source, "k", col("c") > 5)
    assert_rows_equal(result, [("a", 2), ("b", 90), ("c", 90), ("e", 90), ("e", 90)])


def test_unions_match_columns_by_name(spark):
    dfs = [make_df(spark, [(1, "a")], "n int, k string"), keys(spark, "a", "b")]
    assert_rows_equal(combine.union_all(dfs), [(1, "a"), (None, "a"), (None, "b")])
    assert_rows_equal(combine.union_keys(dfs, "k"), [("a",), ("b",)])


@pytest.fixture
def three_sources(spark):
    return [
        make_df(spark, [(key, 1) for key in join_keys], f"k string, {name} int")
        for name, join_keys in {"x": "ab", "y": "bc", "z": "bcd"}.items()
    ]


@pytest.mark.parametrize(
    ("how", "kept"),
    [("outer", "abcd"), ("inner", "b"), ("left", "ab"), ("right", "bcd")],
)
def test_merge_sources_with_each_join_type(three_sources, how, kept):
    rows = {
        "a": (1, None, None),
        "b": (1, 1, 1),
        "c": (None, 1, 1),
        "d": (None, None, 1),
    }
    assert_rows_equal(
        combine.merge_sources(three_sources, "k", how), [(k, *rows[k]) for k in kept]
    )


def test_merge_sources_rejects_unsupported_join_type(three_sources):
    with pytest.raises(ValueError, match="how must be one of"):
        combine.merge_sources(three_sources, "k", "semi")


def test_merge_on_anchor_keeps_unmatched_rows_separate(three_sources):
    anchor, lookup, details = three_sources
    matched = [("a", 1, None, None), ("b", 1, 1, 1)]
    unmatched = [("c", None, 1, None), ("c", None, None, 1), ("d", None, None, 1)]
    assert_rows_equal(
        combine.merge_on_anchor(anchor, [lookup], details, "k"), matched + unmatched
    )


def test_bridge_join_splits_skewed_key_across_partitions_without_losing_rows(
    scattered_spark,
):
    lines = [(1, n) for n in range(60)] + [(2, 0), (3, 0), (None, 0)]
    links = [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (4, "d"), (None, "e")]
    joined = combine.bridge_join(
        make_df(scattered_spark, lines, "k int, line int"),
        make_df(scattered_spark, links, "k int, link string"),
        "k",
        lines_per_slice=5,
    )
    assert_rows_equal(
        joined, [(k, link, n) for k, n in lines for j, link in links if k and k == j]
    )
    assert (
        len(Counter(collect_rows(joined.filter("k = 1").select(spark_partition_id()))))
        > 1
    )


def test_top_k_breaks_ties_and_sorts_nulls_last(spark):
    source = make_df(
        spark, [("b", 2), (None, 2), ("a", 2), ("c", None), ("d", 1)], "k string, n int"
    )
    top = ranking.top_k(source, 4, ranking.descending_order("n", "k"))
    assert collect_rows(top) == [(1, "a", 2), (2, "b", 2), (3, None, 2), (4, "d", 1)]


def test_top_cities_are_joined_on_city_and_state(spark):
    join_keys = ["city", "state"]
    ranked_rows = [(2, "O'HARA", "AA"), (1, "ALTA", "BB"), (3, None, "AA")]
    top = make_df(spark, ranked_rows, "rank int, city string, state string")
    metric_rows = [("O'HARA", "AA", 1), ("ALTA", "AA", 2), (None, "AA", 3)]
    source = make_df(spark, metric_rows, "city string, state string, n int")
    assert_rows_equal(
        ranking.restrict_to_top_k(source, top, join_keys), metric_rows[:1]
    )
    assert_rows_equal(ranking.restrict_to_top_k(source, top.limit(0), join_keys), [])
    aligned = collect_rows(ranking.align_to_ranking(top, [source], join_keys))
    assert aligned == [
        (1, "ALTA", "BB", None),
        (2, "O'HARA", "AA", 1),
        (3, None, "AA", None),
    ]


@pytest.mark.parametrize(
    ("zips", "passed"),
    [
        (["00501", "00502"], True),
        (["00501"] * 2, False),
        (["501"], False),
        ([None], False),
        ([], True),
    ],
)
def test_unique_key_check(spark, zips, passed):
    assert (
        quality.check_unique_keys(keys(spark, *zips), "d", "k", 5).first().passed
        is passed
    )


@pytest.mark.parametrize(("limit", "passed"), [(3, True), (2, False)])
def test_cardinality_check(spark, limit, passed):
    dfs = [keys(spark, "a", "b"), keys(spark, "b", "c")]
    check = quality.check_key_cardinality(dfs, "d", "k", limit)
    assert_rows_equal(check, [("key_cardinality", "d", 3, limit, passed)])


def test_failed_check_is_logged_and_raises_only_in_strict_mode(spark, caplog):
    check = quality.check_referential_integrity(
        keys(spark, "a", "x", "x"), "d", keys(spark, "a"), "k"
    )
    with caplog.at_level(logging.WARNING, "starmart"):
        assert_rows_equal(
            quality.report_checks(check), [("referential", "d", 1, 0, False)]
        )
    assert "referential on d FAILED" in caplog.text
    with pytest.raises(quality.QualityError, match="referential on d"):
        quality.report_checks(check, strict=True)


def test_describe_numeric_with_many_one_and_no_values(spark):
    rows = [(1, 7, None), (2, None, None), (3, None, None), (4, None, None)]
    assert_rows_equal(
        profiling.describe_numeric(
            make_df(spark, rows, "a int, b int, c int"), ["a", "b", "c"]
        ),
        [
            ("a", 4, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0),
            ("b", 1, 7.0, None, *[7.0] * 5),
            ("c", 0, *[None] * 7),
        ],
    )


def test_preview_head_and_tail_overlap_for_small_table(spark):
    expected = [
        (side, *row) for side in ("head", "tail") for row in [(1, "a"), (2, "b")]
    ]
    assert_rows_equal(profiling.preview_rows(keys(spark, "b", "a"), ["k"]), expected)
