"""Toxicity scoring with weak supervision.

1. Labeling functions (voters) are built from handwritten lexicons and patterns. More are induced
   from the words and stems that predict toxicity in a bounded sample of labeled texts, which covers
   languages that have no lexicon.
2. A label model estimates their accuracies and correlations from the votes on all documents.
3. A logistic regression over a wider set of cues is trained on the label model's posteriors.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_overlap,
    broadcast,
    col,
    exp,
    from_json,
    inline,
    lit,
    nvl2,
    size,
    struct,
    xxhash64,
)

from windrow.llm.label_model import LabelModel, fit_label_model, compute_soft_labels
from windrow.llm.runtime import map_arrow_partitions, stage
from windrow.llm.voters import (
    LEXICONS,
    PATTERNS,
    LabelingFunction,
    find_cues,
    build_heuristic_voters,
    induce_voters,
    select_top_cues,
)
from windrow.llm.words import sanitized_text

_TRAINING_SCHEMA = "cues array<string>, label double, docs double"


@dataclass(frozen=True)
class ToxicityOptions:
    """Options for heuristic voters, voter induction and model training.

    Attributes:
        lexicons: Terms by voter name; see :mod:`windrow.llm.voters`.
        patterns: RE2 patterns by voter name.
        examples_per_label: Maximum number of labeled texts sampled per class to induce voters.
            The label model and the classifier use all documents and all labels.
        induced_cues: Maximum number of classifier cues selected from those examples.
        induced_voters: Maximum number of these cues that become voters.
        support: Minimum number of toxic examples that an induced cue or voter must match.
        precision: Minimum precision of an induced voter on the examples.
        label_weight: Sample weight of a labeled document, so that the unlabeled majority does not
            outweigh the few labeled documents.
        iterations: Maximum number of expectation-maximization iterations for the label model.
        penalty: The classifier's L2 penalty, in units of documents.
    """

    lexicons: Mapping[str, str] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)
    examples_per_label: int = 5000
    induced_cues: int = 1000
    induced_voters: int = 60
    support: int = 3
    precision: float = 0.5
    label_weight: float = 10.0
    iterations: int = 10
    penalty: float = 1.0

    def __post_init__(self) -> None:
        if not self.lexicons and not self.patterns:
            raise ValueError("at least one lexicon or pattern is needed")


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the voters, their label model and the classifier's weight for each cue."""

    voters: tuple[LabelingFunction, ...]
    label_model: LabelModel
    patterns: Mapping[str, str]
    weights: Mapping[str, float]
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents the same way :func:`score_toxicity` scores its training set."""
        return self.score_cues(
            find_cues(_select_texts(docs), list(self.weights), self.patterns)
        )

    def score_cues(self, doc_cues: DataFrame) -> DataFrame:
        """Score documents whose ``cues`` have already been extracted."""
        weight_map = from_json(lit(json.dumps(self.weights)), "map<string, double>")
        margin = aggregate(
            "cues", lit(self.intercept), lambda acc, cue: acc + weight_map[cue]
        )
        return doc_cues.select(
            "doc_id", (1 / (1 + exp(-margin))).alias("score"), "cues"
        )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    options: ToxicityOptions = ToxicityOptions(),
) -> tuple[DataFrame, ToxicityModel]:
    """Fit a model to ``docs`` and return ``doc_id``, ``score`` (0 to 1) and ``cues`` for each row.

    A score depends only on the full ``text``. Null and empty texts have no cues and get the same
    low score as any text without cues. Each input row produces one output row, regardless of its
    ID. Other columns are ignored, and empty input produces empty output.

    Args:
        labels: Optional ``doc_id`` and ``toxic`` (0 or 1) for a subset of documents. Null labels
            and IDs are ignored, and a document with conflicting labels is treated as toxic.
    """
    texts = _select_texts(docs)
    known_labels = _stage_known_labels(texts, labels)
    heuristic_voters = build_heuristic_voters(options.lexicons, options.patterns)
    cues, induced_voters = _induce_cues_and_voters(
        texts, known_labels, heuristic_voters, options
    )
    voters = (*heuristic_voters, *induced_voters)
    cues = sorted({*cues, *(cue for voter in voters for cue in voter.cues)})
    doc_cues = stage(find_cues(texts, cues, options.patterns), "cues")

    # Aggregate documents with the same cues and label into a single weighted row.
    cue_groups = (
        doc_cues.join(known_labels, "doc_id", "left").groupBy("cues", "toxic").count()
    )
    weight = col("count") * nvl2("toxic", lit(float(options.label_weight)), lit(1.0))
    cue_groups = stage(
        cue_groups.select("cues", _vote_vector(voters), "toxic", weight.alias("docs")),
        "kinds",
    )
    vote_counts = stage(
        cue_groups.groupBy("votes", "toxic").agg(F.sum("docs").alias("docs")), "ballots"
    )
    precisions = np.array([voter.precision for voter in voters])
    label_model = fit_label_model(vote_counts, precisions, options.iterations)

    weights, intercept = _fit_classifier(cue_groups, cues, voters, label_model, options)
    model = ToxicityModel(voters, label_model, options.patterns, weights, intercept)
    return model.score_cues(doc_cues), model


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), sanitized_text())


def _stage_known_labels(texts: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        labels = texts.select("doc_id", lit(0).alias("toxic")).limit(0)
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    return stage(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )


def _induce_cues_and_voters(
    texts: DataFrame,
    known_labels: DataFrame,
    heuristic_voters: list[LabelingFunction],
    options: ToxicityOptions,
) -> tuple[list[str], list[LabelingFunction]]:
    """Induce cues and voters for the toxic examples that high-precision heuristic voters miss."""
    sample = _sample_per_label(texts, known_labels, options.examples_per_label)
    label_counts, sample_counts = (
        dict(df.groupBy("toxic").count().collect()) for df in (known_labels, sample)
    )
    if len(sample_counts) < 2:
        return [], []
    clean_weight = (label_counts[False] / sample_counts[False]) / (
        label_counts[True] / sample_counts[True]
    )
    thresholds = {"support": options.support, "precision": options.precision}

    def match_examples(examples: DataFrame, cues: list[str]) -> DataFrame:
        matches = find_cues(examples, cues, options.patterns).filter(size("cues") > 0)
        return matches.join(examples.select("doc_id", "toxic"), "doc_id")

    precise_cues = {
        cue
        for v in heuristic_voters
        if v.precision >= options.precision
        for cue in v.cues
    }
    covered_ids = (
        match_examples(sample, sorted(precise_cues)).filter("toxic").select("doc_id")
    )
    examples = stage(
        sample.join(broadcast(covered_ids), "doc_id", "left_anti"), "examples"
    )
    cues = select_top_cues(examples, clean_weight, options.induced_cues, **thresholds)
    matched_rows = match_examples(examples, cues).select("cues", "toxic").collect()
    return cues, induce_voters(
        matched_rows, clean_weight, options.induced_voters, **thresholds
    )


def _sample_per_label(
    texts: DataFrame, known_labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample up to ``max_per_label`` texts per label, which bounds every broadcast of their IDs."""
    toxic, clean = (
        known_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_label)
        for label in (True, False)
    )
    sampled = texts.join(broadcast(toxic.union(clean)), "doc_id")
    deduped_by_id = sampled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    # Deduplicate by text, since copies of a text would make all of its words look predictive.
    return stage(
        deduped_by_id.groupBy("text", "toxic").agg(F.min("doc_id").alias("doc_id")),
        "sample",
    )


def _vote_vector(voters: tuple[LabelingFunction, ...]) -> Column:
    votes = [arrays_overlap("cues", lit(list(voter.cues))) for voter in voters]
    return array(*votes).alias("votes")


def _fit_classifier(
    cue_groups: DataFrame,
    cues: list[str],
    voters: tuple[LabelingFunction, ...],
    label_model: LabelModel,
    options: ToxicityOptions,
) -> tuple[dict[str, float], float]:
    """Fit a logistic regression on soft labels, weighting each row per class by its posterior."""
    soft_labeled = map_arrow_partitions(
        cue_groups,
        lambda batches: (
            (
                batch["cues"],
                compute_soft_labels(label_model.posterior, batch)[1],
                batch["docs"],
            )
            for batch in batches
        ),
        _TRAINING_SCHEMA,
    )
    # Add a pseudo-document per voter cue, so the cue gets weight even if it never occurs alone.
    pseudo_docs = [
        {"cues": [cue], "label": accuracy, "docs": float(options.label_weight)}
        for voter, accuracy in zip(voters, label_model.accuracies.tolist())
        for cue in voter.cues
    ]
    pseudo_docs.append(
        {"cues": [], "label": 0.0, "docs": sum(row["docs"] for row in pseudo_docs)}
    )
    prior = cue_groups.sparkSession.createDataFrame(
        pa.Table.from_pylist(pseudo_docs), _TRAINING_SCHEMA
    )
    weighted_labels = [
        struct(lit(label).alias("label"), (col("docs") * probability).alias("weight"))
        for label, probability in ((1.0, col("label")), (0.0, 1 - col("label")))
    ]
    training_df = stage(
        soft_labeled.union(prior).select("cues", inline(array(*weighted_labels))),
        "training",
    )

    reg_param = options.penalty / training_df.agg(F.sum("weight")).first()[0]
    regression = LogisticRegression(
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        cues, "cues", "features", binary=True
    )
    model = regression.fit(vectorizer.transform(training_df))
    return dict(zip(cues, model.coefficients.toArray().tolist())), model.intercept
