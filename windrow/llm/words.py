"""Word splitting and shingling, as Spark column expressions and as array operations within tasks.

A *word* is a run of characters other than ASCII whitespace. A *shingle* is a sequence of
consecutive words with A-Z lowercased, represented by a 64-bit hash.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, regexp_count

from windrow.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    from_string_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_BYTE = 0x20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def count_words(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == SPACE_BYTE) | (data - np.uint8(0x09) < 5)


class ShingleSets(NamedTuple):
    """The sorted, distinct shingles of each text in a batch, as flat values with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint of each set, as two columns, for testing set equality."""
        hash_pairs = np.stack([self.values, mix64(self.values ^ GOLDEN_GAMMA)], axis=1)
        prefix_sums = np.zeros((len(hash_pairs) + 1, 2), np.uint64)
        np.cumsum(hash_pairs, axis=0, out=prefix_sums[1:])
        return np.diff(prefix_sums[self.offsets], axis=0)


class WordBatch:
    """The words in a batch of texts, indexed consecutively across all texts.

    Attributes:
        offsets: The index of each text's first word, followed by the total word count.
        counts: The number of words in each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        content, byte_offsets = from_string_array(texts)
        # Separate texts with a leading space, and pad the end with eight to allow 8-byte reads.
        data = np.insert(
            content, np.append(byte_offsets, [byte_offsets[-1]] * 7), SPACE_BYTE
        )
        data += (data - np.uint8(ord("A")) < 26) * np.uint8(32)
        is_whitespace = is_space(data)
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self._text_starts = byte_offsets + np.arange(1, len(byte_offsets) + 1)
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.offsets)

        # Polynomial rolling hash: prefix sums give the hash of any n-gram in constant time.
        hashes = _hash_spans(data, self._starts, self._ends - self._starts)
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=self._sums[1:]
        )
        self._unshift = np.cumprod(np.full(len(hashes), _GOLDEN_INVERSE))

    def hash_runs(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return a position-independent hash of the ``length`` words at each of ``starts``."""
        return mix64(
            (self._sums[starts + length] - self._sums[starts]) * self._unshift[starts]
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``length``-word window and the window count per text."""
        window_counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.offsets[:-1], window_counts), window_counts

    def shingle_sets(self, length: int) -> ShingleSets:
        """Return the distinct shingles of each text.

        A text with fewer than ``length`` words has one shingle, and a text with no words has none.
        """
        shingle_counts = np.maximum(self.counts - length + 1, self.counts > 0)
        lengths = np.repeat(np.minimum(self.counts, length), shingle_counts)
        shingles = self.hash_runs(
            concat_ranges(self.offsets[:-1], shingle_counts), lengths
        )
        offsets = lengths_to_offsets(shingle_counts)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:stop].sort()
        distinct_mask = run_start_mask(shingles)
        distinct_mask[offsets[:-1][shingle_counts > 0]] = True
        return ShingleSets(
            shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]
        )

    def byte_spans(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end UTF-8 byte offsets of the words in one text."""
        word_slice = slice(self.offsets[text_index], self.offsets[text_index + 1])
        text_start = self._text_starts[text_index]
        return (
            self._starts[word_slice] - text_start,
            self._ends[word_slice] - text_start,
        )


def to_letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letters and marks of texts as code points, with per-text offsets.

    Each run of other characters collapses to one space, and each text starts and ends with one.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = _case_folding_table()[
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    ]
    keep_mask = (code_points != SPACE_BYTE) | run_start_mask(code_points)
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    return code_points[keep_indices], np.searchsorted(keep_indices, offsets)


@functools.cache
def _case_folding_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return np.fromiter(map(ord, folded), "<u4")


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash variable-length byte strings by summing the hashes of their 8-byte blocks."""
    uint64_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(blocks + remaining.astype(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    block_offsets = 8 * concat_ranges(1, extra_block_counts)
    span_ids = np.repeat(long_spans, extra_block_counts)
    np.add.at(
        hashes,
        span_ids,
        hash_blocks(
            starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
        ),
    )
    return hashes
