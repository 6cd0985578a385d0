"""Tests for language identification, using held-out accuracy and synthetic languages."""

from __future__ import annotations

import collections

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from windrow.llm import LanguageOptions, fit_languages
from windrow.llm.jobs import document_languages
from windrow.llm.language_id import _count_ngrams

# The first language uses two scripts, which a single centroid can't represent well.
_ALPHABETS = [
    ("two", "abcdefg"),
    ("two", "абвгдеж"),
    ("latin", "efghijk"),
    ("han", "股票市场公司"),
]


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [
        (n, random_text(n, 60, alphabet), lang, "web")
        for lang, alphabet in _ALPHABETS
        for n in range(40)
    ]
    return documents(spark, rows)


def test_classifies_held_out_documents_accurately(spark, sample_dir, sample_documents):
    rows = (
        document_languages(spark, sample_dir).join(sample_documents, "doc_id").collect()
    )
    held_out_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert (
        len(rows) == sample_documents.count()
        and 0.2 < len(held_out_correct) / len(rows) < 0.3
    )
    assert np.mean(held_out_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.rejected for row in rows]) < 0.02


def test_fits_centroid_per_script_and_rejects_unseen_script(spark, made_up):
    model = fit_languages(made_up, LanguageOptions(sample_per_language=30))
    alphabets = [alphabet for _, alphabet in _ALPHABETS] + ["αβγδεζη"]
    texts = [random_text("new", 60, alphabet).upper() for alphabet in alphabets]
    predictions = sorted(model.identify(documents(spark, enumerate(texts))).collect())
    assert [row.lang for row in predictions] == ["two", "two", "latin", "han", "und"]
    assert min(row.score for row in predictions[:4]) > 0.55
    assert predictions[4].nearest in model.languages
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_idf_uses_all_documents_regardless_of_sample_size(made_up):
    small_model, repartitioned_model, large_model = (
        fit_languages(
            made_up.repartition(num_partitions),
            LanguageOptions(sample_per_language=sample_size),
        )
        for num_partitions, sample_size in ((2, 1), (5, 1), (3, 100))
    )
    assert (small_model.idf == large_model.idf).all() and (
        small_model.centroids == repartitioned_model.centroids
    ).all()
    assert small_model.languages == ("han", "latin", "two")


def test_counts_ngrams_per_document():
    texts = ["Ab, ab!", "", "é"]
    _, counts, offsets = _count_ngrams(
        pa.array(texts), LanguageOptions(feature_bits=20)
    )
    for padded, doc_counts in zip(
        [" ab ab ", " ", " é "], np.split(counts, offsets[1:-1])
    ):
        ngrams = (
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        )
        assert sorted(doc_counts) == sorted(collections.Counter(ngrams).values())


def test_only_documents_without_letters_have_no_nearest_language(odd_documents):
    predictions_df = fit_languages(odd_documents).identify(odd_documents)
    assert (
        predictions_df.filter("nearest IN ('en', 'de')").count()
        == len(EDGE_CASE_ROWS) - 4
    )
    undetermined = collect_tuples(predictions_df.filter("nearest = 'und'"))
    assert undetermined == [(n, "und", 0.0, True, "und") for n in (1, 2, 3, 7)]


def test_model_fit_on_empty_input_predicts_undetermined(odd_documents, no_documents):
    model = fit_languages(no_documents)
    assert set(collect_tuples(model.identify(odd_documents), "nearest", "score")) == {
        ("und", 0.0)
    }
    assert model.identify(no_documents).isEmpty()


def test_rejects_model_too_large_to_broadcast(made_up):
    with pytest.raises(ValueError, match="max_model_bytes"):
        fit_languages(made_up, LanguageOptions(max_model_bytes=2 << 20))
