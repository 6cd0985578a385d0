"""Near-duplicate detection via SetSketch LSH, joint likelihood estimation and exact Jaccard."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, to_json, xxhash64

from windrow.llm.runtime import stage
from windrow.llm.similarity import BLOCK_SHINGLES, similarity_classes, text_key
from windrow.llm.sketches import SetSketch, tune_bands


@dataclass(frozen=True)
class NearDedupOptions:
    """Similarity and recall settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity of two documents' shingle sets for them to match.
        registers: Maximum number of registers per sketch.
        recall: Minimum probability that a pair exactly at the threshold shares an LSH band.
        block_shingles: See :func:`similarity_classes`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    registers: int = 240
    recall: float = 0.99999
    block_shingles: int = BLOCK_SHINGLES


def find_near_duplicates(
    docs: DataFrame, options: NearDedupOptions = NearDedupOptions()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. Every match is verified on the full shingle sets of the whole texts.

    A text shorter than one shingle counts as a single shingle. Null or blank text has no shingles
    and matches nothing. Rows with duplicate ids are each evaluated on their own text. Null ids
    sort last. Other columns are ignored, and empty input produces empty output.
    """
    return _compute_similarity_classes(docs, options).select(
        "key.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        col("key.doc_id").eqNullSafe(col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, options: NearDedupOptions = NearDedupOptions()
) -> DataFrame:
    """Keep one row, with all its columns, per component of :func:`find_near_duplicates`.

    The row with the smallest id is kept. Ties are broken by content, so results are deterministic.
    """
    classes_df = _compute_similarity_classes(docs, options)
    canonical_keys_df = (
        classes_df.filter(col("key") == col("first")).select("key").distinct()
    )
    keyed_df = docs.select(
        text_key(xxhash64("text")).alias("key"), struct("*").alias("row")
    )
    dedup_window = Window.partitionBy("key").orderBy(
        to_json(col("row").dropFields("text"))
    )
    deduped_df = keyed_df.withColumn("rank", row_number().over(dedup_window)).filter(
        col("rank") == 1
    )
    # Use an inner join: Spark would push a semi join below the window, where heavily duplicated
    # rows still cause skew.
    return deduped_df.join(stage(canonical_keys_df, "survivors"), "key").select("row.*")


def _compute_similarity_classes(
    docs: DataFrame, options: NearDedupOptions
) -> DataFrame:
    banding = tune_bands(options.registers, options.threshold, options.recall)
    sketcher = SetSketch(options.shingle_words, options.threshold, banding)
    return similarity_classes(docs, sketcher, options.block_shingles)
