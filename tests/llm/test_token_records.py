"""Tests for the token record binary format, index and write/read round trips."""

from __future__ import annotations

import itertools
import json
import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from tests.helpers import sort_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.llm.test_bpe import generate_edge_case_texts
from windrow.llm import (
    read_index,
    read_token_records,
    tokenizer_file,
    write_token_records,
)
from windrow.llm.jobs import BYTE_TOKENIZER, token_record_export
from windrow.llm.token_records import CorruptRecord, serialize_record, parse_record
from windrow.session import temporary_conf


def _reference_encode(texts, path=None):
    tokenizer = Tokenizer.from_file(path or tokenizer_file(BYTE_TOKENIZER))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def sharded(spark, tmp_path_factory):
    """Write edge-case texts to multiple shards and return the output directory."""
    output_dir = tmp_path_factory.mktemp("records") / "two words 100%"
    docs = documents(spark, enumerate(generate_edge_case_texts(3000)))
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        write_token_records(docs, str(output_dir), tokenizer_file(BYTE_TOKENIZER))
    return output_dir


def test_job_round_trip_matches_reference_tokenizer(
    spark, sample_dir, sample_documents
):
    doc_ids, texts = zip(*collect_tuples(sample_documents, "doc_id", "text"))
    tokens = [np.array([*ids, 2], "<u4") for ids in _reference_encode(texts)]
    starts = itertools.accumulate(map(len, tokens), initial=0)
    expected = list(zip(doc_ids, starts, map(len, tokens), map(zlib.crc32, tokens)))
    assert collect_tuples(token_record_export(spark, sample_dir)) == expected


def test_shards_can_be_read_sequentially_without_index(sharded):
    shards = sorted(sharded.glob("shards/*"))
    assert len(shards) > 3
    content = b"".join(shard.read_bytes() for shard in shards)
    records = []
    while content:
        record_size = struct.unpack_from("<Q", content)[0] + 16
        doc_id, tokens = parse_record(content[:record_size])
        records.append((doc_id, tokens.tolist()))
        content = content[record_size:]
    assert records == list(enumerate(_reference_encode(generate_edge_case_texts(3000))))


def test_shuffled_read_is_deterministic_permutation(spark, sharded):
    ordered, shuffled, same_seed, other_seed = (
        read_token_records(spark, str(sharded), seed).collect()
        for seed in (None, 1, 1, 2)
    )
    assert [row.doc_id for row in ordered] == list(range(3000))
    assert [row.start for row in ordered[1:]] == [
        r.start + r.n_tokens for r in ordered[:-1]
    ]
    assert ordered != shuffled == same_seed != other_seed
    assert sorted(shuffled) == ordered


def test_detects_bit_flip_and_truncation_at_every_offset():
    record = serialize_record(7, np.array([1, 2, 3], "<u2"))
    for offset in range(len(record)):
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for corrupted in (flipped, record[:offset]):
            with pytest.raises(CorruptRecord):
                parse_record(corrupted)


def test_corrupt_shard_fails_read_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    write_args = (
        documents(spark, [(1, "some text")]),
        str(tmp_path),
        tokenizer_file(BYTE_TOKENIZER),
    )
    write_token_records(*write_args)
    (shard,) = tmp_path.glob("shards/*")
    shard.write_bytes(truncated := shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecord"):
        read_token_records(spark, str(tmp_path)).collect()
    with pytest.raises(AnalysisException, match="exists"):
        write_token_records(*write_args)
    assert shard.read_bytes() == truncated


def test_edge_case_rows_round_trip_with_eos_id_above_uint16(
    spark, odd_documents, tmp_path
):
    write_token_records(
        odd_documents, str(tmp_path), tokenizer_file(BYTE_TOKENIZER), 70_000
    )
    records = read_token_records(spark, str(tmp_path)).collect()
    tokens = _reference_encode(row[1] for row in EDGE_CASE_ROWS)
    expected = sort_rows(
        (row[0], [*ids, 70_000]) for row, ids in zip(EDGE_CASE_ROWS, tokens)
    )
    assert sort_rows((row.doc_id, row.token_ids) for row in records) == expected
    assert [row.doc_id for row in records[-3:]] == [2**63 - 1, None, None]


def test_prefix_space_tokenizer_encodes_unsplit_text(spark, tmp_path):
    spec = json.loads(Path(tokenizer_file(BYTE_TOKENIZER)).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "tokenizer.json"
    texts = generate_edge_case_texts(50)
    path.write_text(json.dumps(spec))
    write_token_records(
        documents(spark, enumerate(texts)), str(tmp_path), path.as_uri()
    )
    records_df = read_token_records(spark, str(tmp_path))
    assert collect_tuples(records_df, "doc_id", "token_ids") == list(
        enumerate(_reference_encode(texts, str(path)))
    )


def test_empty_input_writes_empty_index(spark, no_documents, tmp_path):
    write_token_records(no_documents, str(tmp_path), tokenizer_file(BYTE_TOKENIZER))
    assert read_index(spark, str(tmp_path)).isEmpty()
    assert read_token_records(spark, str(tmp_path)).isEmpty()
