"""Tests for weighted fair queueing source mixing against pure-Python allocation and scheduling."""

from __future__ import annotations

import collections
import itertools
import random

import pytest

from tests.helpers import sort_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, tokenize_words
from windrow.llm import Recipe, plan_mix
from windrow.llm.jobs import MIX_RECIPE, source_mix
from windrow.session import temporary_conf


def _reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, itertools.cycle((3, 1, 2))))
    targets = {}
    while True:
        unit_share = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if unit_share * weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: unit_share * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def _assert_sizes_and_targets(report, rows):
    sizes = collections.Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize_words(text))
    expected = [
        (doc_id, len(tokenize_words(text)), sizes[source])
        for doc_id, text, source in rows
    ]
    assert sort_rows(row[:3] for row in report) == sort_rows(expected)
    assert {row.source: row.target for row in report} == pytest.approx(
        _reference_targets(sizes)
    )
    assert all(row.taken == row.copies * row.size and row.copies <= 2 for row in report)


def _make_skewed_docs(spark):
    rng = random.Random(9)
    sources = ["hot"] * 10 + ["a", "a", "b", "b", "b", None, "tiny"]
    rows = [
        (n, "w " * rng.randint(0, 9), "en", rng.choice(sources)) for n in range(1500)
    ]
    return documents(spark, rows)


def test_job_approximates_each_source_target(spark, sample_dir, sample_documents):
    report = source_mix(spark, sample_dir).collect()
    _assert_sizes_and_targets(
        report, collect_tuples(sample_documents, "doc_id", "text", "source")
    )
    for source in {row.source for row in report}:
        source_rows = [row for row in report if row.source == source]
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)


def test_schedule_follows_fair_queueing_regardless_of_partitioning(spark):
    weights = {"hot": 1, "a": 2, None: 0.5, "tiny": 9}
    recipe = Recipe(weights, budget=0.9, epochs=3)
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        mix = plan_mix(_make_skewed_docs(spark), recipe)
    report = mix.report().collect()
    assert sort_rows(report) == collect_tuples(
        plan_mix(_make_skewed_docs(spark).repartition(7), recipe).report()
    )

    schedule = sorted(
        mix.schedule().collect(), key=lambda row: (row.start, row.size, row.finish)
    )
    scheduled_sizes = collections.Counter()
    for entry in schedule:
        assert entry.start == sum(scheduled_sizes.values())
        scheduled_sizes[entry.source] += entry.size
        assert entry.finish == scheduled_sizes[entry.source] / weights[entry.source]
    assert [entry.finish for entry in schedule] == sorted(
        entry.finish for entry in schedule
    )
    assert (
        0 <= 0.9 * sum(row.size for row in report) - sum(scheduled_sizes.values()) < 9
    )
    assert all(abs(scheduled_sizes[row.source] - row.target) <= 18 for row in report)

    copies = collections.Counter({row.doc_id: row.copies for row in report})
    assert collections.Counter(entry.doc_id for entry in schedule) == copies
    assert (
        collections.Counter(row.doc_id for row in mix.documents().collect()) == copies
    )


def test_different_seeds_sample_different_documents(spark):
    first, second = (
        plan_mix(_make_skewed_docs(spark), Recipe([1], 0.5, seed=seed))
        for seed in (1, 2)
    )
    assert collect_tuples(first.documents(), "doc_id") != collect_tuples(
        second.documents(), "doc_id"
    )


def test_sizes_and_resamples_edge_case_rows_preserving_schema(odd_documents):
    mix = plan_mix(odd_documents, MIX_RECIPE)
    report = mix.report().collect()
    mixed_df = mix.documents()
    _assert_sizes_and_targets(
        report, [(doc_id, text, source) for doc_id, text, _, source in EDGE_CASE_ROWS]
    )
    assert mixed_df.schema == odd_documents.schema
    expected = [(row.doc_id, row.source) for row in report for _ in range(row.copies)]
    assert collect_tuples(mixed_df, "doc_id", "source") == sort_rows(expected)


def test_accepts_empty_input_and_rejects_invalid_recipe(spark, no_documents):
    assert plan_mix(no_documents, MIX_RECIPE).report().isEmpty()
    blank_report_df = plan_mix(
        documents(spark, [(1, None), (2, " ")]), MIX_RECIPE
    ).report()
    assert (
        collect_tuples(blank_report_df, "size", "target", "taken") == [(0, 0.0, 0)] * 2
    )
    with pytest.raises(ValueError):
        Recipe({"web": -1})
