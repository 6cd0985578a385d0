"""Classify a company's industry from its business description.

Chinese has no spaces between words, so the features are character bigram counts over the full
text. Naive Bayes trains on them in a single aggregation and predicts without a shuffle.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    concat_ws,
    isnull,
    least,
    lit,
    mode,
    regexp_extract_all,
    when,
)

from windrow.marts.securities import get_latest_industries, get_latest_per_code

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

_LETTER_BIGRAM_PATTERN = r"(?=(\p{L}\p{L}))"


def build_labelled_profiles(
    companies_df: DataFrame, securities_df: DataFrame
) -> DataFrame:
    """Return each company's latest ``description`` and ``industry``, with its ``subset`` assignment.

    Labelled codes whose number ends in 0 or 5 form the test set, so the split is deterministic.
    """
    text_cols = ("main_business", "business_scope")
    subset = when(isnull("industry"), UNLABELLED).when(
        col("ts_code").rlike(r"[05]\."), TEST
    )
    return (
        get_latest_per_code(companies_df, *text_cols)
        .join(get_latest_industries(securities_df), "ts_code", "left")
        .select(
            "ts_code",
            subset.otherwise(TRAIN).alias("subset"),
            "industry",
            concat_ws(" ", *text_cols).alias("description"),
        )
    )


def classify_industries(profiles_df: DataFrame, hash_buckets: int = 2**16) -> DataFrame:
    """Fit on the training set and add ``predicted_industry`` and ``confidence`` to every row.

    Both are null if the training set is empty. Every bigram is hashed into one of
    ``hash_buckets`` features, so the model size is independent of the vocabulary.
    """
    passthrough_cols = profiles_df.drop("description").columns
    is_train = col("subset") == TRAIN
    if profiles_df.filter(is_train).isEmpty():
        return profiles_df.select(
            *passthrough_cols,
            lit(None).cast("string").alias("predicted_industry"),
            lit(None).cast("double").alias("confidence"),
        )

    indexer = StringIndexer(inputCol="industry", outputCol="label").fit(
        profiles_df.filter(is_train)
    )
    bigrams_df = profiles_df.withColumn(
        "pairs", regexp_extract_all("description", lit(_LETTER_BIGRAM_PATTERN))
    )
    hashing_tf = HashingTF(
        inputCol="pairs", outputCol="features", numFeatures=hash_buckets
    )
    features_df = hashing_tf.transform(bigrams_df)

    # Most buckets are empty, so add-one smoothing would outweigh a small industry's observed counts.
    model = NaiveBayes(smoothing=0.05).fit(
        indexer.transform(features_df.filter(is_train))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_industry", labels=indexer.labels
    )
    confidence = least(array_max(vector_to_array(col("probability"))), lit(1.0))
    predictions_df = label_decoder.transform(model.transform(features_df))
    return predictions_df.select(
        *passthrough_cols, "predicted_industry", confidence.alias("confidence")
    )


def accuracies(predictions: DataFrame) -> dict[str, float | None]:
    """Return the test set accuracy of the model and of a majority-class baseline."""
    subset = col("subset")
    industry = col("industry")
    majority_class = (
        predictions.filter(subset == TRAIN).agg(mode(industry, True)).scalar()
    )
    test_df = predictions.filter(subset == TEST).withColumn("commonest", majority_class)
    metrics_df = test_df.agg(
        avg((col("predicted_industry") == industry).cast("int")).alias(
            "model_accuracy"
        ),
        avg((col("commonest") == industry).cast("int")).alias("baseline_accuracy"),
    )
    return metrics_df.first().asDict()
