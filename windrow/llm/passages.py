"""Detect passages duplicated verbatim across documents, regardless of paragraph boundaries.

Every window of ``length`` words has an *anchor*: the minimum hash of its half-length shingles,
i.e. a single-register MinHash. Identical windows have identical anchors, and adjacent windows
usually share one, so the corpus-wide shuffle carries about four anchors per ``length`` words. Only
windows whose anchor occurs in multiple documents are then compared by a hash of all their words.

Both steps are plain aggregations whose results are joined back to the single document that owns
each hash. This avoids skew: even a passage shared by a third of all documents is partially
aggregated before each shuffle and is never used as a join key.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnotnull

from windrow.llm.arrays import run_start_mask, from_list_array, segment_ids
from windrow.llm.runtime import Columns, map_text_chunks, stage
from windrow.llm.words import WordBatch

_HASHES_SCHEMA = "doc_id long, hash long"


def with_owned_window_hashes(texts_df: DataFrame, length: int) -> DataFrame:
    """Add the columns :func:`repeated_word_mask` needs to a table of ``doc_id`` and ``text``.

    ``own_anchors`` lists the anchors unique to the document. ``own_windows`` lists the hashes of
    its remaining windows that don't occur in any document with a smaller id.
    """
    valid_df = texts_df.filter(isnotnull("doc_id"))
    anchors_df = map_text_chunks(
        valid_df, functools.partial(_extract_anchors, length), _HASHES_SCHEMA
    )
    min_max_ids = F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    id_ranges_df = anchors_df.groupBy("hash").agg(*min_max_ids)
    own_anchors_df = _collect_hashes_per_document(
        id_ranges_df.filter(col("doc_id") == col("last")), "own_anchors"
    )

    with_anchors_df = valid_df.join(own_anchors_df, "doc_id", "left")
    windows_df = map_text_chunks(
        with_anchors_df,
        functools.partial(_extract_candidate_windows, length),
        _HASHES_SCHEMA,
    )
    window_owners_df = windows_df.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
    own_windows_df = _collect_hashes_per_document(window_owners_df, "own_windows")
    return texts_df.join(own_anchors_df, "doc_id", "left").join(
        own_windows_df, "doc_id", "left"
    )


def repeated_word_mask(
    piece: pa.RecordBatch, words: WordBatch, length: int
) -> np.ndarray:
    """Return a mask of the words in windows that also occur in a document with a smaller id."""
    starts, row_indices, hashes = _find_candidate_windows(piece, words, length)
    has_id = piece["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    repeated_starts = starts[
        has_id[row_indices]
        & ~_is_in_row_list(hashes, row_indices, piece["own_windows"])
    ]
    coverage_deltas = np.zeros(words.offsets[-1] + 1, np.int32)
    coverage_deltas[repeated_starts] += 1
    coverage_deltas[repeated_starts + length] -= 1
    return np.cumsum(coverage_deltas[:-1]) > 0


def _collect_hashes_per_document(hashes_df: DataFrame, column_name: str) -> DataFrame:
    """Collect each document's owned hashes into a list, which is bounded by its word count."""
    return stage(
        hashes_df.groupBy("doc_id").agg(collect_list("hash").alias(column_name)),
        "owners",
    )


def _extract_anchors(length: int, piece: pa.RecordBatch) -> Columns:
    _, row_indices, anchors = _compute_window_anchors(WordBatch(piece["text"]), length)
    is_run_start = run_start_mask(anchors) | run_start_mask(row_indices)
    return piece["doc_id"].take(row_indices[is_run_start]), anchors[is_run_start]


def _extract_candidate_windows(length: int, piece: pa.RecordBatch) -> Columns:
    _, row_indices, hashes = _find_candidate_windows(
        piece, WordBatch(piece["text"]), length
    )
    return piece["doc_id"].take(row_indices), hashes


def _compute_window_anchors(
    words: WordBatch, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starting word index, row index and anchor of every window."""
    shingle_size = (length + 1) // 2
    min_hashes = words.hash_runs(
        np.arange(words.offsets[-1] - shingle_size + 1), shingle_size
    ).view(np.int64)
    span = 1
    shingles_per_window = length - shingle_size + 1
    while span < shingles_per_window:
        step = min(span, shingles_per_window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    starts, windows_per_text = words.windows(length)
    return starts, segment_ids(windows_per_text), min_hashes[starts]


def _find_candidate_windows(
    piece: pa.RecordBatch, words: WordBatch, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, row index and hash of each window whose anchor another document shares."""
    starts, row_indices, anchors = _compute_window_anchors(words, length)
    is_shared = ~_is_in_row_list(anchors, row_indices, piece["own_anchors"])
    return (
        starts[is_shared],
        row_indices[is_shared],
        words.hash_runs(starts[is_shared], length).view(np.int64),
    )


def _is_in_row_list(
    hashes: np.ndarray, row_indices: np.ndarray, hash_lists: pa.ListArray
) -> np.ndarray:
    """Return a mask of the hashes that appear in their own row's list."""
    flat_hashes, lengths = from_list_array(hash_lists)
    found = pc.is_in(
        hashes + row_indices, value_set=pa.array(flat_hashes + segment_ids(lengths))
    )
    return found.to_numpy(zero_copy_only=False)
