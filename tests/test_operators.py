"""Tests for the generic operators, checked against plain Python on small and skewed inputs."""

from __future__ import annotations

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, date_add, date_from_unix_date, floor

from tests.helpers import make_df, jan, sort_rows, collect_tuples
from windrow.operators.asof import asof_join
from windrow.operators.components import connected_components
from windrow.operators.dedup import (
    deduplicate_responses,
    keep_last,
    keep_last_with_aggregates,
)
from windrow.operators.intervals import explode_blocks, merge_spans
from windrow.operators.median import exact_medians
from windrow.operators.skew import detect_hot_keys, salted_join, scan_groups
from windrow.operators.union import select_shards, union_by_name

_VERSIONED_ROWS = [(1, "A", 1), (2, None, 2), (3, "A", None), (4, None, 4), (5, "", 5)]


@pytest.fixture(scope="module")
def skewed():
    """Return (n, key) rows where about a third share a hot key and a third have a null key."""
    rng = random.Random(3)
    return [(n, rng.choice(["hot", None, f"k{rng.randrange(50)}"])) for n in range(600)]


@pytest.mark.parametrize("partitions", [1, 4])
def test_keep_last_keeps_entire_row_and_treats_null_keys_as_equal(spark, partitions):
    df = make_df(spark, "n int, key string, value int", _VERSIONED_ROWS).repartition(
        partitions
    )
    latest_df = keep_last(df, ["key"], ["n"])
    assert collect_tuples(latest_df) == _VERSIONED_ROWS[2:]
    assert collect_tuples(keep_last(latest_df, ["key"], ["n"])) == _VERSIONED_ROWS[2:]
    counts_df = keep_last_with_aggregates(df, ["key"], ["n"], versions=F.count("*"))
    assert collect_tuples(counts_df) == [
        (3, "A", None, 2),
        (4, None, 4, 2),
        (5, "", 5, 1),
    ]


@pytest.mark.parametrize("value_type", ["int", "string"])
def test_keep_last_returns_one_intact_row_for_tied_or_null_order_values(
    spark, value_type
):
    rows = [(None, "A", 1, 1), (-5, "A", 2, 2), (None, "B", 3, 3)]
    rows += [(7, "C", value, value) for value in range(50)]
    versions_df = make_df(spark, "n int, key string, a int, b int", rows).repartition(4)
    latest_df = keep_last(
        versions_df.withColumn("b", col("b").cast(value_type)), ["key"], ["n"]
    )
    first, second, tied = collect_tuples(latest_df, "key", "a", col("b").cast("int"))
    assert (first, second, tied[1]) == (("A", 2, 2), ("B", 3, 3), tied[2])


def test_dedup_warns_and_uses_remaining_keys_when_key_column_is_missing(spark, caplog):
    df = make_df(
        spark, "n int, code string, shares double", [(1, "A", 1.0), (2, "A", 2.0)]
    )
    assert collect_tuples(deduplicate_responses(df, ["code", "holder"], ["n"])) == [
        (2, "A", 2.0)
    ]
    assert "['holder'] are missing" in caplog.text


def test_dedup_without_key_columns_drops_only_exact_duplicates(spark):
    df = make_df(
        spark, "n int, shares double", [(1, math.nan), (2, None), (3, 1.0), (4, 1.0)]
    )
    assert collect_tuples(deduplicate_responses(df, ["code"], ["n"])) == [
        (1, None),
        (3, 1.0),
    ]


def test_union_aligns_columns_by_name(spark):
    dfs = [
        make_df(spark, "k int, v int", [(1, 2)]),
        make_df(spark, "v int, k int, x int", [(4, 3, 5)]),
    ]
    assert collect_tuples(union_by_name(dfs)) == [(1, 2, None), (3, 4, 5)]


def test_shards_are_numbered_by_last_requested_position(spark):
    df = make_df(spark, "exchange string", [("A",), ("B",), ("a",), (None,)])
    assert collect_tuples(select_shards(df, "exchange", ["A", "B", "C", "A"])) == [
        ("A", 4),
        ("B", 2),
    ]
    assert select_shards(df, "exchange", []).count() == 4


def test_detect_hot_keys_flags_only_skewed_keys(spark, skewed):
    salt_counts = detect_hot_keys(
        make_df(spark, "n int, key string", skewed), ["key"]
    ).pieces
    assert len(salt_counts) == 2
    assert all(count >= 8 for count in salt_counts.values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    df = make_df(spark, "n int, key string", skewed)
    lookup_df = make_df(
        spark, "key string, value int", [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)]
    )
    salted_df = salted_join(df, lookup_df, ["key"], how, spread_by=["n"])
    assert collect_tuples(salted_df) == collect_tuples(
        df.join(lookup_df, "key", how), *salted_df.columns
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        salted_join(spark.range(1), spark.range(1), ["id"], "full", spread_by=["id"])


@pytest.mark.parametrize("slice_size", [1, 7, 1000])
def test_sliced_scan_matches_sequential_scan(spark, skewed, slice_size):
    seen_by_key, expected = {}, []
    for n, key in skewed:
        preceding = seen_by_key.setdefault(key, [])
        expected.append(
            (n, key, len(preceding) + 1, preceding[-1] if preceding else None)
        )
        preceding.append(n)
    df = make_df(spark, "n int, key string", skewed)
    scanned_df = scan_groups(df, ["key"], "n", slice_by=floor(col("n") / slice_size))
    assert collect_tuples(scanned_df, "n", "key", "running", "previous.n") == expected


def test_medians_are_exact_within_and_across_bins(spark):
    rng = random.Random(8)
    candidates = [-3.0, 0.0, 1.0, 1.0001, 1.0002, 7.5, 1e18]
    groups = [rng.choices(candidates, k=size) for size in range(1, 40)]
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    medians_df = exact_medians(make_df(spark, "g int, v double", rows), ["g"], "v")
    assert collect_tuples(medians_df) == list(enumerate(map(statistics.median, groups)))


def test_merges_nested_overlapping_and_adjacent_intervals(spark):
    intervals = [(1, 10), (2, 3), (5, 6), (11, 11), (13, 14), (13, 20)]
    df = make_df(
        spark, "g int, a date, b date", [(0, jan(a), jan(b)) for a, b in intervals]
    )
    assert collect_tuples(merge_spans(df, ["g"], "a", "b")) == [
        (0, jan(1), jan(11)),
        (0, jan(13), jan(20)),
    ]


def test_block_masks_cover_each_day_once_including_pre_epoch_dates(spark):
    start = date_from_unix_date((col("id") - 70).cast("int"))
    df = spark.range(100).select("id", start.alias("a"))
    df = df.withColumn("b", date_add("a", col("id").cast("int")))
    day_counts_df = (
        explode_blocks(df, "a", "b").groupBy("id").agg(F.sum(bit_count("mask")))
    )
    assert collect_tuples(day_counts_df) == [(n, n + 1) for n in range(100)]


def test_asof_join_selects_version_valid_on_fact_date(spark):
    facts = [
        (1, "A", jan(1)),
        (2, "A", jan(5)),
        (3, "A", jan(9)),
        (4, None, jan(9)),
        (5, "B", jan(9)),
    ]
    versions = [
        ("A", jan(5), 1, "x"),
        ("A", jan(5), 2, "y"),
        ("A", jan(8), 0, None),
        (None, jan(1), 3, "z"),
    ]
    joined_df = asof_join(
        make_df(spark, "n int, key string, day date", facts),
        make_df(spark, "key string, since date, rank int, value string", versions),
        ["key"],
        day="day",
        valid_from="since",
        order=["rank"],
        spread_by=["n"],
    )
    assert collect_tuples(joined_df, "n", "since", "value") == [
        (1, None, None),
        (2, jan(5), "y"),
        (3, jan(8), None),
        (4, None, None),
        (5, None, None),
    ]


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((200, leaf) for leaf in range(201, 260))]
    edges += [(300, 301), (301, 302), (302, 300), (301, 300), (400, 400)]
    labels_df = connected_components(make_df(spark, "left int, right int", edges))
    components_df = labels_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    expected = [(0, 99, 100), (200, 259, 60), (300, 302, 3)]
    assert sort_rows(row[1:] for row in components_df.collect()) == expected
