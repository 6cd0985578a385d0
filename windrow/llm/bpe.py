"""BPE encoding and decoding of documents with a tokenization automaton.

The merges are compiled once and broadcast; their tables are bounded by the vocabulary. Documents
are then encoded within each partition, without a shuffle. The ``tokenizers`` library is used only
for normalization and pre-tokenization, so that both follow the tokenizer file's configuration. It
does not apply any merges.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Tokenizer

from windrow.llm.arrays import lengths_to_offsets, to_binary_array, to_list_array
from windrow.llm.automaton import compile_merges
from windrow.llm.runtime import Columns, map_arrow_partitions
from windrow.llm.tokenizing import (
    TOKEN_LISTS,
    WordTokenCache,
    concat_list_groups,
    read_tokenizer,
    is_word_splittable,
    get_pipeline_steps,
)
from windrow.llm.words import sanitized_text

# Byte-level vocabularies map these bytes to the same code points, and the rest in order from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), 0x100)
)
_EMPTY_BPE_MODEL = {"type": "BPE", "vocab": {}, "merges": []}


class BpeTokenizer:
    """A byte-level BPE tokenizer from a ``tokenizers`` JSON file, with an optional end-of-word suffix.

    Token ids and decoded text match that library's output with no special tokens added or skipped,
    and without truncation or padding. Special token strings in the text are encoded as their ids.

    Each input row produces one output row, regardless of its id. Null text is treated as an empty
    string and produces no tokens. Other columns are ignored, and empty input produces empty output.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._codec = spark.sparkContext.broadcast(
            BpeCodec(json.loads(read_tokenizer(spark, path)))
        )

    def encode(
        self, docs: DataFrame, packed: bool = False, decoded: bool = False
    ) -> DataFrame:
        """Tokenize each document's full ``text``, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

        Args:
            packed: Return the ids as little-endian unsigned 32-bit integers in one binary value.
            decoded: Add a ``decoded`` column with the text decoded from the ids in the same pass.
        """
        codec = self._codec

        def encode_batch(batch: pa.RecordBatch) -> Columns:
            tokens = codec.value.encode(batch["text"])
            offsets = tokens.offsets.to_numpy().astype(np.int64)
            token_ids = (
                to_binary_array(tokens.values.to_numpy(), offsets) if packed else tokens
            )
            decoded_columns = [codec.value.decode(tokens)] if decoded else []
            return batch["doc_id"], np.diff(offsets), token_ids, *decoded_columns

        schema = f"doc_id long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
        return map_arrow_partitions(
            docs.select(col("doc_id").cast("long"), sanitized_text()),
            lambda batches: map(encode_batch, batches),
            f"{schema}, decoded string" if decoded else schema,
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``token_ids``, skipping null and unknown ids, and return ``doc_id`` and ``text``."""
        codec = self._codec
        vocab_size = self._codec.value.size
        token_ids = coalesce(col("token_ids").cast("array<long>"), array())
        valid_ids = F.filter(
            token_ids, lambda token_id: token_id.between(0, vocab_size - 1)
        ).alias("token_ids")

        def decode_batch(batch: pa.RecordBatch) -> Columns:
            return batch["doc_id"], codec.value.decode(batch["token_ids"])

        return map_arrow_partitions(
            encoded_df.select(col("doc_id").cast("long"), valid_ids),
            lambda batches: map(decode_batch, batches),
            "doc_id long, text string",
        )


class BpeCodec:
    """Executor-side encoder and decoder holding the automaton, its input symbols and arc labels."""

    def __init__(self, spec: dict) -> None:
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        vocab = model["vocab"]
        end_of_word_suffix = model.get("end_of_word_suffix") or ""
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        self.size = max(id_to_token) + 1

        # Symbol id for each alphabet character: row 0 within a word, row 1 at the end of a word.
        self._symbols = np.zeros((2, max(_CODEPOINT_TO_BYTE) + 1), np.int64)
        for codepoint in _CODEPOINT_TO_BYTE:
            self._symbols[:, codepoint] = (
                vocab[chr(codepoint)],
                vocab[chr(codepoint) + end_of_word_suffix],
            )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        symbols = np.unique(self._symbols[:, list(_CODEPOINT_TO_BYTE)]).tolist()
        self.automaton = compile_merges(self.size, symbols, merges)

        # Without a decoder, the raw vocabulary strings are joined with spaces.
        self._separator = b"" if spec["decoder"] else b" "
        to_bytes = _token_to_bytes if spec["decoder"] else str.encode
        self._labels = pa.array(
            [to_bytes(id_to_token.get(token_id, "")) for token_id in range(self.size)]
        )
        preprocessing_config = {
            key: spec[key] for key in ("normalizer", "pre_tokenizer")
        }
        self._splitting = json.dumps(
            {"version": "1.0", "model": _EMPTY_BPE_MODEL, **preprocessing_config}
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return self._cache.encode(texts)

    def decode(self, tokens: pa.ListArray) -> list[str]:
        """Decode each list of token ids by joining their labels. Invalid UTF-8 becomes U+FFFD."""
        labels = pa.ListArray.from_arrays(
            tokens.offsets, self._labels.take(tokens.values)
        )
        joined = pc.binary_join(labels, self._separator)
        return [
            text_bytes.decode(errors="replace") for text_bytes in joined.to_pylist()
        ]

    @functools.cached_property
    def _cache(self) -> WordTokenCache:
        return WordTokenCache(
            functools.partial(self._encode_words, Tokenizer.from_str(self._splitting))
        )

    def _encode_words(self, preprocessor: Tokenizer, words: list[str]) -> pa.ListArray:
        """Split words into added tokens and pre-tokenized pieces; run the automaton on the pieces."""
        added_longest_first = sorted(self._added, key=len, reverse=True)
        added_token_pattern = re.compile(
            f"({'|'.join(map(re.escape, added_longest_first)) or '(?!)'})"
        )
        normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        pre_tokenize = preprocessor.pre_tokenizer.pre_tokenize_str
        added_token_to_index = {token: index for index, token in enumerate(self._added)}

        pieces, indices, offsets = [], [], [0]
        for word in words:
            for part in added_token_pattern.split(word):
                if part in added_token_to_index:
                    indices.append(added_token_to_index[part])
                    continue
                for piece, _ in pre_tokenize(normalize(part)):
                    indices.append(len(added_token_to_index) + len(pieces))
                    pieces.append(piece)
            offsets.append(len(indices))
        added_token_ids = pa.array(
            [[token_id] for token_id in self._added.values()], TOKEN_LISTS
        )
        tokens = pa.concat_arrays([added_token_ids, self._encode_pieces(pieces)])
        return concat_list_groups(
            tokens.take(pa.array(indices, pa.int64())), np.array(offsets)
        )

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        codepoints = np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2")
        offsets = lengths_to_offsets([len(piece) for piece in pieces])
        is_word_end = np.zeros(len(codepoints), np.int64)
        is_word_end[offsets[1:] - 1] = 1
        tokens, token_offsets = self.automaton.encode(
            self._symbols[is_word_end, codepoints], offsets
        )
        return to_list_array(tokens.astype(np.int32), token_offsets)


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if model.get("type") != "BPE" or any(map(model.get, unsupported_options)):
        raise ValueError(
            f"the model must be plain BPE, without {', '.join(unsupported_options)}"
        )
    is_byte_level = [
        step["type"] for step in get_pipeline_steps(spec["pre_tokenizer"])
    ].count("ByteLevel") == 1
    if not is_byte_level or not is_word_splittable(spec):
        raise ValueError(
            "the tokenizer must work on bytes and split text at white space"
        )
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError("the decoder must be ByteLevel or absent")


def _token_to_bytes(name: str) -> bytes:
    in_alphabet = all(ord(char) in _CODEPOINT_TO_BYTE for char in name)
    return (
        name.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
        if in_alphabet
        else name.encode()
    )
