"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import pytest

from tests.helpers import assert_tables_equal, collect_tuples
from tests.llm.corpus import (
    documents,
    replace_words,
    find_similar_components,
    random_text,
    run_sql,
    get_shingles,
)
from windrow.llm import (
    NearDedupOptions,
    drop_near_duplicates,
    find_near_duplicates,
    similarity,
)
from windrow.llm.jobs import near_duplicates
from windrow.llm.sql import NEAR_DUPLICATES_SQL

FOUR_WORD_OPTIONS = NearDedupOptions(shingle_words=4)


def test_job_matches_reference_sql(spark, sample_dir, sample_documents):
    expected = run_sql(NEAR_DUPLICATES_SQL, documents=sample_documents)
    assert_tables_equal(near_duplicates(spark, sample_dir), expected)


def test_edge_cases_match_reference_sql(odd_documents):
    expected = run_sql(
        NEAR_DUPLICATES_SQL, documents=odd_documents.select("doc_id", "text")
    )
    assert_tables_equal(
        find_near_duplicates(odd_documents, FOUR_WORD_OPTIONS), expected
    )


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = random_text("at", 103).split()
    below_threshold = random_text("below", 103).split()
    word_lists = [
        at_threshold,
        at_threshold[:83],
        below_threshold,
        below_threshold[:82],
    ]
    docs = documents(
        spark, [(n, " ".join(words)) for n, words in enumerate(word_lists)]
    )
    actual = collect_tuples(find_near_duplicates(docs, FOUR_WORD_OPTIONS))
    assert actual == [
        (0, 100, 0, True),
        (1, 80, 0, False),
        (2, 100, 2, True),
        (3, 79, 3, True),
    ]


@pytest.mark.parametrize("block_shingles", [500_000, 4_000])
def test_finds_sparse_clusters_and_transitive_matches_at_any_block_size(
    spark, block_shingles
):
    rng = random.Random(3)
    original = random_text("family", 200)
    # Most variants are too dissimilar to match each other, but each gets one near-duplicate.
    variants = [
        replace_words(original, rng.sample(range(200), 5), n) for n in range(60)
    ]
    texts = [
        *variants,
        *(replace_words(text, [7], "twin") for text in variants),
        random_text("chain", 200),
    ]
    texts += [replace_words(original, [position]) for position in range(30)]
    texts += [
        replace_words(texts[120], range(0, 15 * steps, 5)) for steps in range(1, 12)
    ]
    rng.shuffle(texts)

    options = NearDedupOptions(block_shingles=block_shingles)
    result_df = find_near_duplicates(documents(spark, enumerate(texts)), options)
    expected = find_similar_components([get_shingles(text, 5) for text in texts])
    assert 20 < len(set(expected)) < 70
    assert collect_tuples(result_df, "doc_id", "component_id") == list(
        enumerate(expected)
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of texts in each tile passed to ``link_tiles``."""
    original_link_tiles = similarity.link_tiles
    sizes = []

    def spy_link_tiles(members_df, sketcher):
        sizes.extend(
            size
            for (size,) in collect_tuples(members_df.groupBy("tile").count(), "count")
        )
        return original_link_tiles(members_df, sketcher)

    monkeypatch.setattr(similarity, "link_tiles", spy_link_tiles)
    return sizes


def test_shared_passage_alone_does_not_trigger_cross_block_comparison(
    spark, tile_sizes
):
    docs = documents(
        spark,
        [
            (n, f"{random_text('shared', 120)} {random_text(n, 40)}")
            for n in range(1000)
        ],
    )
    result_df = find_near_duplicates(docs, NearDedupOptions(block_shingles=20_000))
    assert result_df.filter("kept").count() == 1000
    assert 1000 < sum(tile_sizes) <= 2 * 1000


def test_large_cluster_is_split_into_blocks_without_all_pairs_comparison(
    spark, tile_sizes
):
    original = random_text("hot", 200)
    texts = [original] * 1000 + [f"{original} tail{n}" for n in range(1000)]
    docs = documents(spark, enumerate(texts))
    result_df = find_near_duplicates(docs, NearDedupOptions(block_shingles=20_000))
    assert collect_tuples(result_df.groupBy("component_id").count()) == [(0, 2000)]
    assert max(tile_sizes) < 100 and sum(tile_sizes) <= 2 * 1001


def test_keeps_one_row_per_cluster_and_preserves_schema(odd_documents):
    deduped_df = drop_near_duplicates(odd_documents)
    assert deduped_df.schema == odd_documents.schema
    assert collect_tuples(deduped_df, "doc_id", "source") == [
        *[
            (None, "web"),
            (-(2**63), "web"),
            (1, None),
            (2, "web"),
            (3, None),
            (4, "web"),
        ],
        *[(6, "𠀀"), (7, "～"), (8, "news"), (8, "web"), (2**63 - 1, "books")],
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert find_near_duplicates(no_documents).isEmpty()
