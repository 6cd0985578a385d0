"""Tests for text quality statistics (against reference SQL) and per-group outlier thresholds."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import array, avg, col, expr, inline

from tests.helpers import assert_tables_equal, get_physical_plan, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    run_sql,
    with_conflicting_columns,
)
from windrow.llm import drop_low_quality, judge_quality
from windrow.llm.jobs import quality_verdicts
from windrow.llm.quality import compute_text_stats
from windrow.llm.sql import QUALITY_COUNTS_SQL


def _assert_counts(verdicts_df, docs):
    expected = run_sql(QUALITY_COUNTS_SQL, documents=docs.select("doc_id", "text"))
    assert_tables_equal(verdicts_df.select(expected.column_names), expected)


def _make_table_row_text(seed):
    return random_text(seed, 60).replace(" ", " | ")


def test_job_matches_reference_sql_and_labels(spark, sample_dir, sample_documents):
    verdicts_df = quality_verdicts(spark, sample_dir)
    _assert_counts(verdicts_df, sample_documents)
    assert verdicts_df.where("base_failed AND kept").isEmpty()
    labeled_df = verdicts_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    rates_df = (
        labeled_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(avg(expr("int(kept)")))
    )
    keep_rates = dict(rates_df.collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.15


def test_edge_case_and_repetitive_text_counts_match_reference_sql(spark):
    rng = random.Random(8)
    parts = ["a ", "a ", "a\n", "b ", "A ", "\n", "\r\n", "#& ", "𠀀\u00a0"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(texts)])
    )
    _assert_counts(judge_quality(docs), docs)


def test_counts_character_classes_and_splits_only_on_ascii_whitespace(spark):
    text = "Ab\x0bÉé\x0c#1\x1c中\x85e\u0301\u2003Ж\t|.\rz\n"
    counts = (
        documents(spark, [(1, text)]).select(compute_text_stats(col("text"))).first()[0]
    )
    assert (counts.n_words, counts.word_chars) == (5, 16)
    assert (counts.n_symbols, counts.n_capitals, counts.n_non_letters) == (2, 3, 7)


def test_outlier_thresholds_are_computed_per_group(spark):
    rows = [(n, random_text(n, 60), "en", "news") for n in range(200)]
    rows += [(n, _make_table_row_text(n), None, None) for n in range(200, 260)]
    table_text = _make_table_row_text("probe")
    # The last two groups are too small to get their own outlier thresholds.
    groups = [
        ("en", "news"),
        (None, None),
        (None, "new source"),
        ("new language", "news"),
    ]
    rows += [(1000 + n, table_text, *group) for n, group in enumerate(groups)]
    rejected_df = judge_quality(documents(spark, rows)).where("NOT kept")
    assert [
        (n, "symbols" in outliers)
        for n, outliers in collect_tuples(rejected_df, "doc_id", "outliers")
    ] == [
        (1000, True),
        (1003, True),
    ]


def test_duplicate_heavy_source_retains_its_unique_documents(spark):
    rows = [
        (n, random_text("copied", 80) if n < 400 else random_text(n, 20 + n % 99))
        for n in range(500)
    ]
    assert drop_low_quality(documents(spark, rows)).count() == 500


def test_filtering_preserves_schema_and_duplicate_rows(odd_documents, no_documents):
    filtered_df = drop_low_quality(odd_documents)
    assert filtered_df.schema == odd_documents.schema
    assert [n for (n,) in collect_tuples(filtered_df, "doc_id")] == [
        None,
        None,
        6,
        8,
        8,
        8,
        9,
        2**63 - 1,
    ]
    assert judge_quality(no_documents).isEmpty()


def test_plan_tokenizes_once_without_python_udfs(sample_documents):
    plan = get_physical_plan(
        sample_documents.select(inline(array(compute_text_stats(col("text")))))
    )
    assert (
        len(re.findall(r"regexp_extract_all\(coalesce\(text#\d+, \), \\S\+", plan)) == 1
    )
    assert not re.search("Python|Arrow|Pandas", plan)
