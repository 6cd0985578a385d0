"""Tests for paragraph and substring deduplication against a brute-force reference."""

from __future__ import annotations

import random

import pytest

from tests.helpers import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    tokenize_lowercase,
    find_similar_components,
    random_text,
    get_shingles,
    tokenize_words,
)
from windrow.llm import SubstringOptions, find_repeats, remove_repeats
from windrow.llm.jobs import repeated_passages


def _reference_window_duplicates(texts, window_size):
    first_doc_by_window = {}
    for doc_id, text in enumerate(texts):
        words = tokenize_lowercase(text)
        starts = range(len(words) - window_size + 1)
        first_doc_ids = [
            first_doc_by_window.setdefault(tuple(words[i : i + window_size]), doc_id)
            for i in starts
        ]
        yield {
            i + offset
            for i in starts
            if first_doc_ids[i] != doc_id
            for offset in range(window_size)
        }


def _reference_paragraph_duplicates(texts, min_words):
    paragraphs = []
    for doc_id, text in enumerate(texts):
        offset = 0
        for line in text.split("\n"):
            positions = range(offset, offset := offset + len(tokenize_words(line)))
            if len(positions) >= min_words:
                paragraphs.append((doc_id, positions, get_shingles(line, 5)))
    removed = [set() for _ in texts]
    for (doc_id, positions, _), component in zip(
        paragraphs, find_similar_components([p[2] for p in paragraphs])
    ):
        if paragraphs[component][0] != doc_id:
            removed[doc_id].update(positions)
    return removed


@pytest.mark.parametrize("min_words", [50, 21])
def test_removed_words_match_reference_on_synthetic_corpus(spark, min_words):
    rng = random.Random(min_words)
    shared_passages = [random_text(f"shared {n}", 130).split() for n in range(6)]

    def make_segment(tag):
        words = rng.choice(shared_passages)
        start = rng.randrange(60)
        excerpt = " ".join(
            words[start : start + rng.choice([min_words - 1, min_words, 70])]
        )
        near_duplicate = replace_words(
            " ".join(words), rng.sample(range(130), rng.randint(1, 3)), tag
        )
        unique_texts = random_text(tag, 30), random_text(tag, 80)
        return rng.choice(
            [excerpt, excerpt.upper(), f"\n{near_duplicate}\n", *unique_texts]
        )

    texts = [
        rng.choice(" \n").join(make_segment(f"{n}.{k}") for k in range(3))
        for n in range(50)
    ]
    result_df = find_repeats(
        documents(spark, enumerate(texts)), SubstringOptions(min_words)
    )
    expected = zip(
        _reference_window_duplicates(texts, min_words),
        _reference_paragraph_duplicates(texts, min_words),
    )
    for row, text, (exact_dups, near_dups) in zip(
        sorted(result_df.collect()), texts, expected, strict=True
    ):
        words, removed = tokenize_words(text), exact_dups | near_dups
        assert tokenize_words(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        span_words = [
            word
            for start, end in row.removed_spans
            for word in tokenize_words(text[start:end])
        ]
        assert span_words == [words[i] for i in sorted(removed)]
        assert (row.n_words, row.n_removed_words) == (len(words), len(removed))


def test_span_removal_preserves_surrounding_lines(spark):
    paragraph = random_text("paragraph", 90)
    passage = random_text("passage", 60)
    suffix = f"{random_text('rest', 40)}\nnotice"
    texts = [
        f"{paragraph}\n{passage}",
        f"é title\n\n{replace_words(paragraph, [45])}\nnotice",
        f"股 before {passage} {suffix}",
        f" {passage}\n",
        f"{random_text('own', 60)}\n{random_text('own', 60)}",
    ]
    rows = sorted(find_repeats(documents(spark, enumerate(texts))).collect())
    expected = [texts[0], "é title\n\nnotice", f"股 before {suffix}", "", texts[4]]
    assert [row.text for row in rows] == expected
    assert [row.n_removed_paragraphs for row in rows] == [0, 1, 0, 1, 0]
    assert rows[2].removed_spans == [(9, 9 + len(passage))]


def test_job_removes_long_passages_duplicated_across_documents(
    spark, sample_dir, sample_documents
):
    texts = [text for _, text in collect_tuples(sample_documents, "doc_id", "text")]
    rows = sorted(repeated_passages(spark, sample_dir).collect())
    for row, text, exact_dups in zip(
        rows, texts, _reference_window_duplicates(texts, 50), strict=True
    ):
        assert row.n_removed_words >= len(exact_dups)
        if not row.n_removed_paragraphs:
            assert row.n_removed_words == len(exact_dups)
            assert (row.text == text) == (not exact_dups)


def test_edge_case_rows_drop_only_duplicate_with_higher_id(odd_documents):
    rows = find_repeats(odd_documents).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert [(row.doc_id, row.text) for row in rows if row.n_removed_words] == [(9, "")]

    deduped_df = remove_repeats(odd_documents)
    assert deduped_df.dtypes == odd_documents.dtypes
    expected_df = odd_documents.filter("doc_id IS DISTINCT FROM 9")
    assert collect_tuples(deduped_df, "doc_id", "text", "source") == collect_tuples(
        expected_df, "doc_id", "text", "source"
    )


def test_empty_input_returns_no_rows(no_documents):
    assert find_repeats(no_documents).isEmpty()
