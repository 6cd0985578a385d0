"""Tests for weakly supervised toxicity scoring. The abusive texts are synthetic test data."""

from __future__ import annotations

import collections
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import make_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from windrow.llm import score_toxicity
from windrow.llm.jobs import toxicity_scores
from windrow.llm.label_model import fit_label_model
from windrow.llm.voters import PATTERNS, find_cues, induce_voters

_LABELS_SCHEMA = "doc_id bigint, toxic int"


def _get_flagged_ids(scores_df):
    return [
        doc_id
        for (doc_id,) in collect_tuples(scores_df.filter("score >= 0.5"), "doc_id")
    ]


def test_held_out_predictions_match_labels(spark, sample_dir):
    # Only the largest sample has enough held-out toxic documents for a meaningful evaluation.
    data_dir = Path(sample_dir).with_name("sf0.1")
    docs, labels_df = (
        spark.read.parquet(f"{data_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    scores_df = toxicity_scores(spark, str(data_dir))
    assert scores_df.filter("score BETWEEN 0 AND 1").count() == docs.count()
    rows = scores_df.join(labels_df, "doc_id").collect()
    confusion = collections.Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion[1, 1] >= 4 * (confusion[1, 0] + confusion[0, 1])
        and confusion[1, 1] > 50
    )


def test_label_model_learns_accuracies_and_correlations_without_labels(spark):
    rng = np.random.default_rng(1)
    toxic = rng.random(40_000) < 0.2
    vote_probs = np.where(
        toxic[:, None], [0.7, 0.6, 0.5, 0.5], [0.01, 0.02, 0.03, 0.25]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack([votes, votes[:, 3] ^ (rng.random(len(votes)) < 0.02)])
    vote_patterns, doc_counts = np.unique(votes, axis=0, return_counts=True)
    null_labels = pa.nulls(len(vote_patterns), pa.bool_())
    vote_table = pa.table(
        {
            "votes": vote_patterns.tolist(),
            "toxic": null_labels,
            "docs": doc_counts.astype(float),
        }
    )

    model = fit_label_model(
        spark.createDataFrame(vote_table), np.full(5, 0.7), 40, tolerance=0.002
    )
    assert model.accuracies == pytest.approx(
        [toxic[fired].mean() for fired in votes.T], abs=0.06
    )
    assert model.parents[4] == 3 or model.parents[3] == 4
    assert model.correlations[:, 3, 4].min() > 0.9
    p_correlated_pair, p_accurate_pair = model.posterior(
        np.array([[0, 0, 0, 1, 1], [1, 1, 0, 0, 0]], bool)
    )
    assert p_correlated_pair < 0.2 and p_accurate_pair > 0.9


def test_find_cues_matches_whole_words_stems_levels_and_patterns(spark):
    texts = [
        "An IDIOT, idiots!",
        f"idiot idiot {random_text(1, 2000)}",
        "unidiotic",
        "Oh, shut up.",
    ]
    cues = ["/dismissal", "idiot", "idiot*", "idiot*+1", "idiot*+2"]
    matches_df = find_cues(documents(spark, enumerate(texts)), cues, PATTERNS)
    assert [row[1] for row in collect_tuples(matches_df)] == [
        cues[1:],
        cues[1:4],
        [],
        cues[:1],
    ]


def test_induced_voters_cover_examples_twice_with_unrelated_terms():
    examples = [(["abc*", "abcd", "xyz*", "the"], True)] * 4 + [
        (["abc*", "the"], True)
    ] * 2
    examples += [(["rare"], True), *[(["the"], False)] * 9]
    voters = induce_voters(examples, clean_weight=2, most=9, support=2, precision=0.5)
    assert [voter.name for voter in voters] == ["abc*", "xyz*"]


def test_learns_out_of_lexicon_stem_from_few_labels(spark):
    def make_text(n):
        toxic_text = (
            f"zorv{random_text(n, 1)} zorv{random_text(-n, 1)}" if n % 6 == 0 else ""
        )
        return f"{random_text(n, 40 + n)} {toxic_text}"

    docs = documents(spark, [(n, make_text(n)) for n in range(300)])
    labels_df = make_df(
        spark, _LABELS_SCHEMA, [(n, int(n % 6 == 0)) for n in range(90)]
    )
    scores_df, model = score_toxicity(docs, labels_df)
    assert _get_flagged_ids(scores_df) == list(range(0, 300, 6))
    unseen_docs = documents(
        spark,
        enumerate([f"{random_text('long', 3000)} Zorvish", random_text("clean", 3000)]),
    )
    assert _get_flagged_ids(model.score(unseen_docs)) == [0]


def test_lexicons_and_patterns_flag_toxic_text_without_labels(spark):
    toxic_phrases = [
        "you stupid idiot",
        "shut up, worthless scum",
        "pathetic moron, human trash",
    ]
    texts = [
        f"{random_text(n, 50)} {toxic_phrases[n % 3] if n % 10 == 0 else ''}"
        for n in range(300)
    ]
    scores_df, _ = score_toxicity(documents(spark, enumerate(texts)))
    assert _get_flagged_ids(scores_df) == list(range(0, 300, 10))


def test_scores_every_row_with_edge_case_documents_and_labels(spark, odd_documents):
    labels_df = make_df(
        spark,
        _LABELS_SCHEMA,
        [(None, 1), (1, 0), (2, None), (7, 0), (7, 1), (8, 0), (99, 1)],
    )
    scores = score_toxicity(odd_documents, labels_df)[0].collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < row.score < 1 for row in scores
    )
    (blank_text_score,) = {row.score for row in scores if row.doc_id in (1, 2, 3)}
    assert blank_text_score < 0.5


def test_empty_input_returns_no_rows(spark, no_documents):
    assert score_toxicity(no_documents, make_df(spark, _LABELS_SCHEMA, []))[0].isEmpty()
