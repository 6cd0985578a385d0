"""A generative label model of labelling function (LF) votes given a latent binary label.

Each LF depends on the label and on at most one other LF. Dependencies between strongly correlated
LFs form trees that maximise mutual information (Chow and Liu, 1968), so redundant LFs are not
double-counted. The trees and firing rates are fitted by expectation maximisation (EM) over all
documents. Ground-truth labels replace the latent labels where available.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.llm.runtime import Columns, map_arrow_partitions

# Pseudo-count that smooths an LF's rate given its parent's vote towards its marginal rate.
_SMOOTHING = 2.0
# Ignore weaker dependencies: allowing all of them could explain away the latent label.
_MIN_CORRELATION = 0.5


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. Labels are 0 (clean) or 1 (toxic); votes are 0 (abstain) or 1 (fire).

    Attributes:
        shares: The class prior of each label.
        parents: The index of each LF's parent, or its own index if it has none.
        rates: The firing probability, indexed by label, LF and parent vote.
        accuracies: The precision of each LF: the probability of toxicity given that it fires.
        correlations: The pairwise correlation of LF votes, per label.
    """

    shares: np.ndarray
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(toxic | votes) for each row of a boolean matrix with one column per LF."""
        rates = self.rates[
            :, np.arange(len(self.parents)), votes[:, self.parents].astype(int)
        ]
        log_likelihood = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        log_clean, log_toxic = log_likelihood + np.log(self.shares)[:, None]
        return np.exp(log_toxic - np.logaddexp(log_clean, log_toxic))


def fit_label_model(
    votes_df: DataFrame,
    precisions: np.ndarray,
    max_iterations: int,
    tolerance: float = 0.005,
) -> LabelModel:
    """Fit the label model with EM.

    Each iteration runs one Spark job, whose tasks return two co-occurrence count matrices.

    Args:
        votes_df: Rows of ``votes``, a ``toxic`` label (null if unknown), and ``docs``, the number
            of documents with that combination.
        precisions: A prior estimate of each LF's precision. Used to initialise the soft labels,
            and then as one pseudo-document on which only that LF fires.
        tolerance: Stop early once no value in ``accuracies`` changes by more than this.
    """
    prior_votes = np.vstack(
        [np.eye(len(precisions), dtype=bool), np.zeros(len(precisions), bool)]
    )
    abstain_count = 10.0 * len(precisions)
    prior_counts = _count_cooccurrences(
        prior_votes,
        np.append(precisions, 0.01),
        np.append(np.ones(len(precisions)), abstain_count),
    )
    model = _m_step(
        prior_counts + _e_step(votes_df, lambda votes: (votes * precisions).max(axis=1))
    )
    for _ in range(max_iterations):
        prev_model = model
        model = _m_step(prior_counts + _e_step(votes_df, model.posterior))
        if np.abs(model.accuracies - prev_model.accuracies).max() <= tolerance:
            break
    return model


def compute_soft_labels(
    posterior: Callable[[np.ndarray], np.ndarray], batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's vote matrix and soft labels: the known label if any, else the posterior."""
    votes = (
        batch["votes"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    )
    known_labels = batch["toxic"].cast(pa.float64()).to_numpy(zero_copy_only=False)
    return votes, np.where(np.isnan(known_labels), posterior(votes), known_labels)


def _e_step(
    votes_df: DataFrame, posterior: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray | int:
    partial_counts = map_arrow_partitions(
        votes_df,
        functools.partial(_count_partition_cooccurrences, posterior),
        "cell long, docs double",
    )
    counts = [
        count
        for _, count in sorted(partial_counts.groupBy("cell").sum("docs").collect())
    ]
    dim = round((len(counts) / 2) ** 0.5)
    return np.reshape(counts, (2, dim, dim)) if counts else 0


def _count_partition_cooccurrences(
    posterior: Callable[[np.ndarray], np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    batch_counts = (
        _count_cooccurrences(*compute_soft_labels(posterior, b), b["docs"].to_numpy())
        for b in batches
    )
    total = sum(batch_counts)
    if np.ndim(total):
        yield np.arange(total.size), total.ravel()


def _count_cooccurrences(
    votes: np.ndarray, soft_labels: np.ndarray, doc_counts: np.ndarray
) -> np.ndarray:
    """Count the documents on which each pair of LFs fires, per label.

    An always-firing LF is appended, so the last row and column hold the marginal counts.
    """
    augmented = np.column_stack([votes, np.ones(len(votes))])
    return np.stack(
        [
            (augmented.T * (doc_counts * prob)) @ augmented
            for prob in (1 - soft_labels, soft_labels)
        ]
    )


def _m_step(counts: np.ndarray) -> LabelModel:
    n_both = counts[:, :-1, :-1]
    fire_counts = counts[:, :-1, -1]
    label_counts = counts[:, -1, -1]
    n_i = fire_counts[:, :, None]
    n_j = fire_counts[:, None, :]
    n_total = label_counts[:, None, None]
    marginal_rates = fire_counts / label_counts[:, None]
    std = np.sqrt(marginal_rates * (1 - marginal_rates))
    covariance = (
        n_both / n_total - marginal_rates[:, :, None] * marginal_rates[:, None, :]
    )
    correlations = covariance / (std[:, :, None] * std[:, None, :])

    # Contingency table of document counts, indexed by [vote of i, vote of j, label, LF i, LF j].
    contingency = np.array(
        [[n_total - n_i - n_j + n_both, n_j - n_both], [n_i - n_both, n_both]]
    )
    contingency = np.maximum(contingency, 1e-9)
    expected = (
        contingency.sum(axis=0, keepdims=True)
        * contingency.sum(axis=1, keepdims=True)
        / n_total
    )
    mutual_info = (contingency * np.log(contingency / expected)).sum(axis=(0, 1, 2))
    is_correlated = np.abs(correlations).max(axis=0) >= _MIN_CORRELATION
    parents = _max_spanning_forest(np.where(is_correlated, mutual_info, 0))

    lf_indices = np.arange(len(parents))
    joint_counts = contingency[:, :, :, lf_indices, parents]
    conditional_rates = (joint_counts[1] + _SMOOTHING * marginal_rates) / (
        joint_counts.sum(axis=0) + _SMOOTHING
    )
    rates = np.clip(
        np.where(parents == lf_indices, marginal_rates, conditional_rates),
        1e-12,
        1 - 1e-12,
    )
    class_priors = label_counts / label_counts.sum()
    accuracies = fire_counts[1] / fire_counts.sum(axis=0)
    return LabelModel(
        class_priors, parents, rates.transpose(1, 2, 0), accuracies, correlations
    )


def _max_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest of the positive-weight edges."""
    parents = np.arange(len(weights))
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        visited[child] = True
        if weights[parent, child] > 0:
            parents[child] = parent
    return parents
