"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

import collections

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import documents, replace_words, random_text
from windrow.llm import tokenizer_file
from windrow.llm.jobs import WORD_TOKENIZER


def _run_stages(spark, docs, output_dir):
    for name, stage_fn in corpus_pipeline.STAGES:
        stage_fn(spark, docs, str(output_dir)).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        yield docs


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    passage = random_text("passage", 60)
    texts = [random_text(n, 150) for n in range(60)]
    texts[:2] = [f"{text} {passage}" for text in texts[:2]]
    texts += [
        "too short",
        random_text("junk", 80).replace(" ", "### "),
        texts[5],
        replace_words(texts[6], [9]),
    ]
    docs = documents(
        spark, [(n, text, "en", f"source {n % 3}") for n, text in enumerate(texts)]
    )
    outputs = list(_run_stages(spark, docs, tmp_path))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    filtered, doc_deduped, passage_deduped, mixed, encoded = (
        sorted(output.collect()) for output in outputs
    )

    assert [row.doc_id for row in filtered] == [*range(60), 62, 63]
    assert [row.text for row in doc_deduped] == texts[:60]
    assert [row.text for row in passage_deduped] == [
        texts[0],
        random_text(1, 150),
        *texts[2:60],
    ]
    assert all(row.n_chars == len(row.text) for row in passage_deduped)
    assert set(mixed) <= set(passage_deduped)
    source_counts = collections.Counter(row.source for row in mixed)
    assert [source_counts[f"source {n}"] for n in range(3)] == pytest.approx(
        [40, 17, 33], abs=1
    )
    hf_tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    expected_ids = [hf_tokenizer.encode(row.text).ids for row in mixed]
    assert [row.token_ids for row in encoded] == expected_ids
    assert [row.decoded for row in encoded] == hf_tokenizer.decode_batch(expected_ids)


@pytest.mark.parametrize("apply", [stage_fn for _, stage_fn in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_case_rows(spark, odd_documents, apply):
    result_df = apply(spark, odd_documents, "")
    assert (
        result_df.dtypes == odd_documents.dtypes
        or apply is corpus_pipeline.encode_tokens
    )
    assert {None, 8} <= {row.doc_id for row in result_df.collect()}


def test_empty_input_returns_no_rows(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
