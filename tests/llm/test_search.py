"""Tests for top-k vector search against a brute-force reference."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_tables_equal, collect_tuples
from tests.llm.corpus import run_sql, with_conflicting_columns
from windrow.llm import SearchLayout, quantize, top_k_search
from windrow.llm.jobs import nearest_embeddings
from windrow.llm.sql import NEAREST_EMBEDDINGS_SQL


def _vectors(spark, rows, element_type=pa.int64()):
    schema = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(element_type)})
    records = [dict(zip(schema.names, row)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, schema))
    )


def _brute_force_top_k(queries, rows, k):
    for query_id, query in sorted(queries):
        dot_products = [
            (sum(map(math.prod, zip(query, vector))), n)
            for n, vector in rows
            if n != query_id
        ]
        top_k = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), n) for score, n in dot_products
        )[:k]
        yield from (
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_k, 1)
        )


def test_job_matches_reference_sql(spark, sample_dir):
    embeddings = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    expected = run_sql(NEAREST_EMBEDDINGS_SQL, embeddings=embeddings)
    assert_tables_equal(nearest_embeddings(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "layout", [SearchLayout(), SearchLayout(3, 7, 20), SearchLayout(9, 50, 3)]
)
def test_ties_duplicates_and_negative_scores_rank_consistently_across_layouts(
    spark, layout
):
    rng = random.Random(2)
    vectors = [[rng.randint(1, 3) for _ in range(7)] for _ in range(100)] + [
        [3] * 7
    ] * 50
    rows = list(zip(rng.sample(range(1000), 150), vectors))
    queries = [
        *rows[::6],
        (2000, [0] * 7),
        (2001, [-2] * 7),
        (2002, [5, -5, 1, -1, 0, 2, -3]),
    ]
    result_df = top_k_search(
        _vectors(spark, queries), _vectors(spark, rows), 10, layout
    )
    assert collect_tuples(result_df) == list(_brute_force_top_k(queries, rows, 10))


@pytest.mark.parametrize("scale", [2**29, 2**40])
def test_large_components_give_exact_or_saturated_scores(spark, scale):
    rows = list(enumerate([[scale, 1], [scale, 2], [scale, 3], [-scale, 1], [1, 1]]))
    vectors_df = _vectors(spark, rows)
    assert collect_tuples(top_k_search(vectors_df, vectors_df, 3)) == list(
        _brute_force_top_k(rows, rows, 3)
    )


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [None]),
        (7, [math.nan]),
        (8, [1.0, -math.inf]),
    ]
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.75, 0.0]),
        (2, [1.0]),
        (2, [1.0]),
        (3, []),
        *invalid_rows,
    ]
    vectors_df = _vectors(spark, rows, pa.float32())
    vectors_df = vectors_df.withColumn("vector", quantize(col("vector"), 64))
    valid_rows = [(1, [32, -1]), (2, [64]), (3, [])]
    assert collect_tuples(top_k_search(vectors_df, vectors_df, 20)) == list(
        _brute_force_top_k(valid_rows, valid_rows, 20)
    )


def test_empty_queries_or_corpus_returns_no_rows(spark):
    non_empty_df = _vectors(spark, [(1, [1])])
    empty_df = _vectors(spark, [])
    assert (
        top_k_search(non_empty_df, empty_df, 1).isEmpty()
        and top_k_search(empty_df, non_empty_df, 1).isEmpty()
    )
