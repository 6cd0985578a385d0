"""Tokenizer file loading and text encoding with a word-level token cache."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from windrow.llm.arrays import from_string_array
from windrow.llm.words import is_space
from windrow.storage.files import read_text

TOKEN_LISTS = pa.list_(pa.int32())

# Size limit of an encoder's word-to-token cache, per Python worker.
_CACHE_BYTES = 40 << 20
_WORDS_PER_CALL = 20_000

# Split from the preceding letter, so a word is cached once rather than once per punctuation mark.
_PUNCTUATION = '!"#$%&()*,.:;?'
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))

# Split patterns whose matches never contain whitespace after a non-whitespace character, or one of
# the punctuation marks above after a letter.
_WORDWISE_PATTERNS = (
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
)
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON from a URI or a driver-local file, to be shipped to tasks."""
    return read_text(spark, path) if "://" in path else Path(path).read_text("utf-8")


def get_pipeline_steps(component: dict | None) -> list[dict]:
    """Return the flattened steps of a tokenizer's normalizer or pre-tokenizer."""
    if component and component["type"] == "Sequence":
        children = component.get("normalizers") or component.get("pretokenizers") or []
        return [step for child in children for step in get_pipeline_steps(child)]
    return [component] if component else []


def is_word_splittable(spec: dict) -> bool:
    """Return whether splitting text at word ends is known to leave the tokens unchanged."""

    def is_word_splitter(step: dict) -> bool:
        if step["type"] == "Split":
            keeps_matches = (step["behavior"], step["invert"]) in (
                ("Removed", True),
                ("Isolated", False),
            )
            return keeps_matches and step["pattern"].get("Regex") in _WORDWISE_PATTERNS
        return is_plain_byte_level(step) and step.get("use_regex", True)

    def is_plain_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def is_split_safe(token: dict) -> bool:
        options = ("single_word", "lstrip", "rstrip", "normalized")
        has_delimiter = any(
            char.isspace() or char in _PUNCTUATION for char in token["content"]
        )
        return not any(map(token.get, options)) and not has_delimiter

    pre_tokenizers = get_pipeline_steps(spec["pre_tokenizer"])
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_pipeline_steps(spec["normalizer"])
        )
        and any(map(is_word_splitter, pre_tokenizers[:1]))
        and all(
            is_word_splitter(step) or is_plain_byte_level(step)
            for step in pre_tokenizers
        )
        and all(map(is_split_safe, spec["added_tokens"]))
    )


class WordTokenCache:
    """Text encoder that caches the tokens of each distinct word.

    The tokenizer must satisfy :func:`is_word_splittable`. When the cache is full, it evicts the
    least frequently used third of its words, counting one use per batch.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.ListArray]) -> None:
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_string())
        self._tokens = pa.array([], TOKEN_LISTS)
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        words, text_offsets = _split_after_words(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)
        token_ids = concat_list_groups(
            self._tokens.take(cache_indices).take(dict_encoded.indices), text_offsets
        )
        while self._words.nbytes + self._tokens.nbytes > _CACHE_BYTES:
            retained = np.argsort(-self._uses, kind="stable")[
                : len(self._uses) * 2 // 3
            ]
            self._words, self._tokens = self._words.take(retained), self._tokens.take(
                retained
            )
            self._uses = self._uses[retained]
        return token_ids

    def _learn(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any missing words, then return the cache index of every word."""
        batch_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        new_tokens = [
            self._encode_words(new_words.slice(start, _WORDS_PER_CALL).to_pylist())
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._tokens = pa.concat_arrays([self._tokens, *new_tokens])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[cache_indices] += 1
        return cache_indices


def concat_list_groups(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _split_after_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words (with leading whitespace) and punctuation, with per-text offsets."""
    data, byte_offsets = from_string_array(texts)
    is_whitespace = is_space(data)
    word_ends = np.flatnonzero(is_whitespace[1:] & ~is_whitespace[:-1]) + 1
    # Non-ASCII whitespace starts with one of these lead bytes. Skipping a split is always safe.
    two_back = data.take(word_ends - 2, mode="clip")
    three_back = data.take(word_ends - 3, mode="clip")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        word_ends[(two_back != 0xC2) & ((three_back < 0xE1) | (three_back > 0xE3))]
    ] = True
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    after_letters = (
        np.flatnonzero(is_letter[:-1] & ~(is_letter | is_whitespace)[1:]) + 1
    )
    is_boundary[after_letters[_IS_PUNCTUATION[data[after_letters]]]] = True
    is_boundary[byte_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
    return words, np.searchsorted(word_offsets, byte_offsets)
