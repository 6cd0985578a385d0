"""Tests for the tokenization automaton against reference BPE and the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import itertools
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.helpers import sort_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS
from windrow.llm import BpeTokenizer, tokenizer_file, tokenizing
from windrow.llm.arrays import lengths_to_offsets
from windrow.llm.automaton import compile_merges
from windrow.llm.bpe import BpeCodec
from windrow.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip

_TEXT_FRAGMENTS = [
    *(
        "the",
        "THE",
        "ing",
        "aaa",
        "'s",
        "'LL",
        "'",
        "12",
        "²",
        "!!",
        "...",
        "<|endoftext|>",
        "<|",
    ),
    *(
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "é",
        "e\u0301",
        "\u0301",
        "İ",
        "ΣΑΣ",
        "ß",
        "股票",
    ),
    *(
        "한",
        "🙂",
        "\u200d",
        "\x00",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u1680",
        "\u2003",
        "\u3000",
        "—",
        "«",
    ),
    *(" ", " ", " ", " ", "\n", "\r\n", "\t", "\x0b", ",", ";", "(", "$"),
]


def generate_edge_case_texts(count: int) -> list[str]:
    """Generate texts that exercise every normalization and pre-tokenization rule."""
    rng = random.Random(5)
    return [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


def _reference_bpe_merge(word, merges):
    for left, right, merged_token in merges:
        merged = []
        for token in word:
            if merged and (merged[-1], token) == (left, right):
                merged[-1] = merged_token
            else:
                merged.append(token)
        word = merged
    return list(word)


@pytest.mark.parametrize("seed", range(12))
def test_automaton_matches_reference_bpe(seed):
    rng = random.Random(seed)
    vocab, merges = [(0,), (1,)], []
    while len(vocab) < 12:
        left, right = (
            rng.randrange(len(vocab)) // rng.choice([1, 2]) for _ in range(2)
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = compile_merges(len(vocab), [0, 1], merges)

    words = [
        word
        for length in range(10)
        for word in itertools.product((0, 1), repeat=length)
    ]
    words += [rng.choices((0, 1), k=900), (1, *[0] * 600), (0, *[1] * 600)]
    symbols = np.array([symbol for word in words for symbol in word])
    for chunk_size in (1, 3, 256):
        tokens, offsets = automaton.encode(
            symbols, lengths_to_offsets(list(map(len, words))), chunk_size
        )
        encoded = [part.tolist() for part in np.split(tokens, offsets[1:-1])]
        assert encoded == [_reference_bpe_merge(word, merges) for word in words]
    for sequence in itertools.product(range(len(vocab)), repeat=3):
        word = [symbol for token in sequence for symbol in vocab[token]]
        assert automaton.accepts(sequence) == (
            _reference_bpe_merge(word, merges) == list(sequence)
        )


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="out of order"):
        compile_merges(4, [0, 1], [(2, 0, 3), (0, 1, 2)])


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_codec_matches_tokenizers_library_on_edge_cases(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 20_000)
    hf_tokenizer = Tokenizer.from_file(tokenizer_file(name))
    codec = BpeCodec(json.loads(Path(tokenizer_file(name)).read_text()))
    texts = [*generate_edge_case_texts(6000), "a" * 2000, "=" * 700, "股" * 500]
    for start in range(0, len(texts), 1000):
        batch = texts[start : start + 1000]
        expected = [
            hf_tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert codec.encode(pa.array(batch)).to_pylist() == expected

    rng = random.Random(1)
    id_lists = [
        *expected,
        *(rng.choices(range(codec.size), k=n % 5) for n in range(3000)),
    ]
    assert codec.decode(pa.array(id_lists)) == hf_tokenizer.decode_batch(
        id_lists, skip_special_tokens=False
    )


def test_rejects_tokenizer_that_cannot_split_on_whitespace():
    spec = json.loads(Path(tokenizer_file(BYTE_TOKENIZER)).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="white space"):
        BpeCodec(spec)


def test_job_checksums_match_tokenizers_library(spark, sample_dir, sample_documents):
    hf_tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    expected = []
    for doc_id, text in collect_tuples(sample_documents, "doc_id", "text"):
        ids = hf_tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4"),
            hf_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert collect_tuples(bpe_round_trip(spark, sample_dir)) == expected


def test_byte_level_tokenizer_round_trips_edge_cases(
    spark, odd_documents, no_documents
):
    tokenizer = BpeTokenizer(spark, tokenizer_file(BYTE_TOKENIZER))
    decoded_df = tokenizer.decode(tokenizer.encode(odd_documents))
    assert collect_tuples(decoded_df) == sort_rows(
        (row[0], row[1] or "") for row in EDGE_CASE_ROWS
    )
    assert tokenizer.decode(tokenizer.encode(no_documents)).isEmpty()

    invalid_df = spark.sql(
        "VALUES (1, NULL), (2, array(-1, 64, NULL, 99999)) AS t(doc_id, token_ids)"
    )
    assert collect_tuples(tokenizer.decode(invalid_df)) == [(1, ""), (2, "a")]
