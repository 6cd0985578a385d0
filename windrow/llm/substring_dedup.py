"""Deduplicate paragraphs and passages across documents, keeping those in the earliest document."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from windrow.llm.passages import repeated_word_mask, with_owned_window_hashes
from windrow.llm.runtime import Columns, map_text_chunks, stage
from windrow.llm.similarity import BLOCK_SHINGLES, similarity_classes
from windrow.llm.sketches import MinHash, tune_bands
from windrow.llm.words import WORD_PATTERN, WordBatch

_DEDUP_RESULT_SCHEMA = (
    "doc_id long, text_hash long, n_words long, n_removed_words long, n_removed_paragraphs long, "
    "removed_spans array<struct<start: int, end: int>>, text string"
)


@dataclass(frozen=True)
class SubstringOptions:
    """Options for substring deduplication.

    Attributes:
        min_words: Minimum length of a duplicate. Shorter paragraphs and passages, such as headings
            and notices, are always kept.
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity of two paragraphs' shingle sets for them to match.
        registers: Maximum number of MinHash values in a paragraph's sketch.
        recall: Minimum probability that two paragraphs exactly at the threshold share an LSH band.
        block_shingles: See :func:`similarity_classes`.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    registers: int = 64
    recall: float = 0.999
    block_shingles: int = BLOCK_SHINGLES


def find_repeats(
    docs: DataFrame, options: SubstringOptions = SubstringOptions()
) -> DataFrame:
    """Find and remove content that also appears in a document with a smaller id.

    Each line is treated as a paragraph. Candidate pairs are generated with MinHash LSH and verified
    by exact Jaccard similarity, and each connected component of matching paragraphs is kept only in
    its first document. A passage copied into the middle of a paragraph, or across several, overlaps
    too little to be detected this way, so exact matches of ``min_words`` consecutive words are also
    removed from later documents.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed_words``,
    ``n_removed_paragraphs``, ``removed_spans`` (zero-based code point offsets into the input text,
    ``end`` exclusive) and the remaining ``text``.

    Null and blank texts are unchanged, and a text with all its words removed becomes empty.
    Duplicates within a document are kept, and rows that share an id count as one document. Rows
    with a null id are neither compared nor modified. Other columns are ignored, and empty input
    produces empty output.
    """
    return _deduplicate_texts(docs, options).drop("text_hash")


def remove_repeats(
    docs: DataFrame, options: SubstringOptions = SubstringOptions()
) -> DataFrame:
    """Return ``docs`` with ``text`` deduplicated as in :func:`find_repeats`.

    Rows with all their words removed are dropped. All other columns pass through unchanged.
    """
    join_keys = ["doc_id", "text_hash"]
    changed = _deduplicate_texts(docs, options).filter(col("n_removed_words") > 0)
    edits = stage(changed.select(*join_keys, "text").distinct(), "edits")
    keyed_docs = docs.select(col("doc_id").cast("long"), xxhash64("text"), struct("*"))
    keyed_docs = keyed_docs.toDF(*join_keys, "row")
    edited = keyed_docs.join(edits, join_keys, "left").filter(
        ~col("text").eqNullSafe("")
    )
    updated_row = col("row").withField("text", coalesce("text", "row.text"))
    return edited.select(updated_row.alias("row")).select("row.*")


def _deduplicate_texts(docs: DataFrame, options: SubstringOptions) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), "text")
    duplicate_paragraphs = _find_duplicate_paragraphs(texts, options)
    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    annotated = (
        with_owned_window_hashes(texts, options.min_words)
        .join(duplicate_paragraphs, "doc_id", "left")
        .withColumn("lines", when(isnotnull("repeated_lines"), line_hashes))
        .withColumn("text_hash", xxhash64("text"))
    )
    return map_text_chunks(
        annotated,
        functools.partial(_deduplicate_chunk, options.min_words),
        _DEDUP_RESULT_SCHEMA,
    )


def _find_duplicate_paragraphs(
    texts: DataFrame, options: SubstringOptions
) -> DataFrame:
    """Collect per document the hashes of paragraphs whose component has an earlier document."""
    lines = texts.filter(isnotnull("doc_id")).select(
        "doc_id", explode(split("text", "\n")).alias("text")
    )
    min_words_pattern = rf"^\s*+(?:{WORD_PATTERN}+\s*+){{{options.min_words}}}"
    banding = tune_bands(options.registers, options.threshold, options.recall)
    classes = similarity_classes(
        lines.filter(col("text").rlike(min_words_pattern)),
        MinHash(options.shingle_words, options.threshold, banding),
        options.block_shingles,
    )
    duplicates = classes.filter(col("key.doc_id") != col("first.doc_id")).select(
        "key.*"
    )
    hashes = duplicates.groupBy("doc_id").agg(
        collect_set("text_hash").alias("repeated_lines")
    )
    return stage(hashes, "repeated-paragraphs")


def _deduplicate_chunk(min_words: int, piece: pa.RecordBatch) -> Columns:
    words = WordBatch(piece["text"])
    removal_masks = np.split(
        repeated_word_mask(piece, words, min_words), words.offsets[1:-1]
    )
    contents = piece["text"].cast(pa.large_binary()).to_pylist()
    n_paragraphs = [0] * len(piece)
    spans = [[] for _ in range(len(piece))]
    for row, repeated_lines in enumerate(piece["repeated_lines"].to_pylist()):
        if not contents[row] or not (repeated_lines or removal_masks[row].any()):
            continue
        starts, ends = words.byte_spans(row)
        if repeated_lines:
            is_repeated = np.isin(piece["lines"][row].values.to_numpy(), repeated_lines)
            newline_offsets = np.flatnonzero(
                np.frombuffer(contents[row], np.uint8) == ord("\n")
            )
            removal_masks[row] |= is_repeated[np.searchsorted(newline_offsets, starts)]
            n_paragraphs[row] = int(is_repeated.sum())
        contents[row], spans[row] = _remove_word_spans(
            contents[row], starts, ends, removal_masks[row]
        )
    n_removed = [int(mask.sum()) for mask in removal_masks]
    texts = pa.array(contents, pa.binary()).view(pa.string())
    return (
        piece["doc_id"],
        piece["text_hash"],
        words.counts,
        n_removed,
        n_paragraphs,
        spans,
        texts,
    )


def _remove_word_spans(
    content: bytes, starts: np.ndarray, ends: np.ndarray, removal_mask: np.ndarray
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove runs of masked words, returning the remaining text and the removed code point spans.

    For a run in the middle of the text, keep the whitespace on whichever side has more newlines.
    """
    boundaries = np.flatnonzero(np.diff(removal_mask, prepend=False, append=False))
    run_starts = boundaries[0::2]
    run_stops = boundaries[1::2]
    parts, cursor = [], 0
    for run_start, run_stop in zip(run_starts, run_stops):
        left = ends[run_start - 1] if run_start else 0
        right = starts[run_stop] if run_stop < len(starts) else len(content)
        parts.append(content[cursor:left])
        if run_start and run_stop < len(starts):
            gaps = (
                content[left : starts[run_start]],
                content[ends[run_stop - 1] : right],
            )
            parts.append(max(gaps, key=lambda gap: gap.count(b"\n")))
        cursor = right
    code_point_offsets = np.flatnonzero(np.frombuffer(content, np.uint8) & 0xC0 != 0x80)
    spans = np.searchsorted(
        code_point_offsets, [starts[run_starts], ends[run_stops - 1]]
    )
    return b"".join(parts) + content[cursor:], list(zip(*spans.tolist()))
