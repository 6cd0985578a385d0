"""Nearest-centroid language identification with multiple TF-IDF centroids per language."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    isnotnull,
    lit,
    map_from_arrays,
    row_number,
    when,
    xxhash64,
)

from windrow.llm.arrays import run_start_mask, segment_ids
from windrow.llm.runtime import (
    MAX_CHUNK_ROWS,
    Columns,
    map_text_chunks,
    map_arrow_partitions,
    pieces,
)
from windrow.llm.words import to_letter_code_points, sanitized_text

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Knuth's multiplier for hashing 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)
_DROPPED_SENTINEL = np.iinfo(np.uint32).max
_MAX_FEATURE_BITS = 32 - MAX_CHUNK_ROWS.bit_length()

# A sparse unit vector, as (feature indices, weights).
_SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageOptions:
    """Options for feature extraction, training limits and the rejection threshold.

    Attributes:
        longest_ngram: Maximum length of the character n-grams, taken from lower-cased letters.
        feature_bits: Number of bits for feature hashing. No n-grams are pruned.
        centroids: Maximum number of clusters per language.
        iterations: Number of spherical k-means iterations.
        sample_per_language: Maximum number of full texts per language used to fit the centroids.
            Document frequencies are computed over all labelled texts.
        tolerance: A text is rejected if its cosine similarity is below this fraction of the
            1st-percentile similarity among the nearest cluster's training members.
        max_model_bytes: Size limit for the broadcast model. Training fails early if the model
            would exceed it.
    """

    longest_ngram: int = 4
    feature_bits: int = 16
    centroids: int = 4
    iterations: int = 8
    sample_per_language: int = 2000
    tolerance: float = 0.5
    max_model_bytes: int = 512 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.feature_bits <= _MAX_FEATURE_BITS:
            raise ValueError(f"feature_bits must be from 1 to {_MAX_FEATURE_BITS}")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: IDF weights, and centroids with their languages and similarity thresholds.

    ``centroids`` has one row per feature and one column per centroid. ``floors`` holds the minimum
    cosine similarity accepted for each centroid.
    """

    options: LanguageOptions
    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    floors: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each document from its full ``text``.

        Returns ``doc_id``, the ``nearest`` language, its cosine similarity as ``score``,
        ``rejected`` and ``lang``. ``lang`` is the nearest language, or ``und`` if the text is
        rejected for scoring below the threshold. If the text is null or has no letters, or the
        model had no training data, ``nearest`` and ``lang`` are ``und`` and the score is 0. Ties
        go to the language that sorts first.

        Each input row produces one output row, regardless of its id. Other columns are ignored,
        and empty input produces empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        has_letters = coalesce(col("text").rlike(_LETTER_PATTERN), lit(False)).alias(
            "readable"
        )
        predictions = map_text_chunks(
            docs.select(col("doc_id").cast("long"), sanitized_text(), has_letters),
            lambda chunk: _classify_batch(broadcast_model.value, chunk),
            "doc_id long, nearest string, score double, rejected boolean",
        )
        lang = when(col("rejected"), UNDETERMINED).otherwise(col("nearest"))
        return predictions.withColumn("lang", lang)


def fit_languages(
    docs: DataFrame, options: LanguageOptions = LanguageOptions()
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``."""
    labelled_df = docs.filter(isnotnull("lang") & col("text").rlike(_LETTER_PATTERN))
    labelled_df = labelled_df.select(col("lang").cast("string"), sanitized_text())
    num_features = 1 << options.feature_bits
    max_languages = options.max_model_bytes // (4 * num_features * options.centroids)
    # Duplicates are sampled together and count once, so sampling fractions use distinct counts.
    distinct_count = approx_count_distinct(xxhash64("text")).alias("texts")
    counts_df = labelled_df.groupBy("lang").agg(
        F.count("*").alias("docs"), distinct_count
    )
    lang_counts = counts_df.limit(max_languages + 1).collect()
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages would exceed max_model_bytes"
        )
    if not lang_counts:
        zero_centroid = np.zeros((num_features, 1), np.float32)
        return LanguageModel(
            options, zero_centroid[:, 0] + 1, zero_centroid, (UNDETERMINED,), np.ones(1)
        )

    idf = _compute_idf(labelled_df, sum(row["docs"] for row in lang_counts), options)
    sample_df = _sample_per_language(
        labelled_df, {row["lang"]: row["texts"] for row in lang_counts}, options
    )
    clusters_df = map_arrow_partitions(
        sample_df,
        functools.partial(_cluster_languages, idf, options),
        "lang string, cluster int, floor double, centroid binary",
    )
    languages, _, thresholds, centroids = zip(*sorted(clusters_df.collect()))
    centroid_matrix = np.stack(
        [np.frombuffer(centroid, "<f4") for centroid in centroids], axis=1
    )
    return LanguageModel(options, idf, centroid_matrix, languages, np.array(thresholds))


def _compute_idf(
    docs: DataFrame, num_docs: int, options: LanguageOptions
) -> np.ndarray:
    num_features = 1 << options.feature_bits

    def count_doc_freq(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(num_features, np.int64)
        for chunk in pieces(batches):
            counts += np.bincount(
                _count_ngrams(chunk["text"], options)[0], minlength=num_features
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_arrow_partitions(
        docs.select("text"), count_doc_freq, "feature long, docs long"
    )
    total_counts = (
        partial_counts.groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow()
    )
    doc_freq = np.zeros(num_features)
    doc_freq[total_counts["feature"].to_numpy()] = total_counts["docs"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freq))).astype(np.float32)


def _sample_per_language(
    labelled_df: DataFrame, distinct_counts: dict[str, int], options: LanguageOptions
) -> DataFrame:
    """Sample the lowest-hash texts per language, partitioned by language and sorted by hash.

    Each language is first filtered to about twice the sample size, so that a hot key is never
    shuffled to one partition in full.
    """
    fractions = [
        2.0 * (options.sample_per_language + 10) / count
        for count in distinct_counts.values()
    ]
    fraction = map_from_arrays(lit(list(distinct_counts)), lit(fractions))[col("lang")]
    hashed_df = labelled_df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    candidates_df = hashed_df.filter(col("draw") <= fraction).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample_df = candidates_df.withColumn("place", rank).filter(
        col("place") <= options.sample_per_language
    )
    return sample_df.sortWithinPartitions("lang", "draw")


def _cluster_languages(
    idf: np.ndarray, options: LanguageOptions, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    labelled_vectors = (
        pair
        for chunk in pieces(batches)
        for pair in zip(
            chunk["lang"].to_pylist(), _vectors(chunk["text"], idf, options)
        )
    )
    for language, pairs in itertools.groupby(
        labelled_vectors, key=lambda pair: pair[0]
    ):
        centroids, similarities = _spherical_k_means(
            [vector for _, vector in pairs], len(idf), options
        )
        assignments = similarities.argmax(axis=1)
        for cluster in np.unique(assignments).tolist():
            member_similarities = similarities[assignments == cluster, cluster]
            threshold = options.tolerance * float(
                np.quantile(member_similarities, 0.01)
            )
            yield [language], [cluster], [threshold], [
                centroids[:, cluster].astype("<f4").tobytes()
            ]


def _spherical_k_means(
    vectors: list[_SparseVector], num_features: int, options: LanguageOptions
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit centroids and the cosine similarity of each vector to each centroid.

    Clusters are initialised by bucketing the vectors into quantiles of non-zero feature count.
    """
    rank = np.argsort(
        np.argsort([len(indices) for indices, _ in vectors], kind="stable")
    )
    assignments = rank * options.centroids // len(vectors)
    for _ in range(options.iterations):
        sums = np.zeros((num_features, options.centroids), np.float32)
        for (indices, weights), cluster in zip(vectors, assignments):
            sums[indices, cluster] += weights
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=0), np.finfo(np.float32).tiny
        )
        similarities = _cosine_similarities(vectors, centroids)
        assignments = similarities.argmax(axis=1)
    return centroids, similarities


def _classify_batch(model: LanguageModel, batch: pa.RecordBatch) -> Columns:
    similarities = _cosine_similarities(
        _vectors(batch["text"], model.idf, model.options), model.centroids
    )
    has_letters = batch["readable"].to_numpy(zero_copy_only=False)
    nearest = similarities.argmax(axis=1)
    scores = np.where(has_letters, np.clip(similarities.max(axis=1), 0, 1), 0).astype(
        float
    )
    languages = np.where(
        has_letters, np.array(model.languages, object)[nearest], UNDETERMINED
    )
    return (
        batch["doc_id"],
        languages,
        scores,
        ~has_letters | (scores < model.floors[nearest]),
    )


def _cosine_similarities(
    vectors: list[_SparseVector], centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [weights @ centroids.take(indices, axis=0) for indices, weights in vectors]
    )


def _vectors(
    texts: pa.Array, idf: np.ndarray, options: LanguageOptions
) -> list[_SparseVector]:
    """Return the L2-normalised TF-IDF vector of each text, using sublinear term frequencies."""
    features, counts, offsets = _count_ngrams(texts, options)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    weights /= np.repeat(
        np.sqrt(np.add.reduceat(weights**2, offsets[:-1])), np.diff(offsets)
    )
    return list(
        zip(np.split(features, offsets[1:-1]), np.split(weights, offsets[1:-1]))
    )


def _count_ngrams(
    texts: pa.Array, options: LanguageOptions
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of each text in a chunk, their counts, and text offsets.

    Every text has at least one feature: its leading space.
    """
    codepoints, text_offsets = to_letter_code_points(texts)
    bits = options.feature_bits
    row_prefixes = segment_ids(np.diff(text_offsets)).astype(np.uint32) << bits
    keys = np.full(
        (options.longest_ngram, len(codepoints)), _DROPPED_SENTINEL, np.uint32
    )
    hashes = np.ones(len(codepoints) + 1, np.uint32)
    for shift in range(min(options.longest_ngram, len(codepoints))):
        hashes = (hashes[:-1] + codepoints[shift:]) * _HASH_MULTIPLIER
        start_prefixes = row_prefixes[: len(hashes)]
        ngram_keys = start_prefixes | (hashes >> (32 - bits))
        np.copyto(
            keys[shift, : len(hashes)],
            ngram_keys,
            where=start_prefixes == row_prefixes[shift:],
        )
    keys = keys.reshape(-1)
    keys.sort()
    keys = keys[: np.searchsorted(keys, np.uint32(_DROPPED_SENTINEL))]
    run_starts = np.flatnonzero(run_start_mask(keys))
    distinct_keys = keys[run_starts].astype(np.int64)
    offsets = np.searchsorted(distinct_keys, np.arange(len(text_offsets)) << bits)
    return (
        distinct_keys & ((1 << bits) - 1),
        np.diff(run_starts, append=len(keys)),
        offsets,
    )
