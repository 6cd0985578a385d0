"""Exact top-k inner-product search by three-phase uniform threshold (Cao and Wang, PODC 2004).

The dimensions are split into ``lists`` slices, so a score is the sum of one partial score per
list. Queries and rows are hash-partitioned into blocks, and a task holds the lists of one tile:
a query block paired with a row block.

1. Each task computes full scores for the top entries of its lists and emits the best few. The k-th
   best score emitted for a query is its cutoff, a lower bound on its true top-k scores.
2. The cutoff is sent to all blocks. A row can only reach it by scoring at least ``cutoff / lists``
   in some list, so only entries that meet this uniform threshold are candidates.
3. The candidates are scored exactly, and those that reach the cutoff are ranked.

Together, the blocks emit about k results per query; the full pairwise scores are never shuffled.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from windrow.llm.arrays import from_list_array
from windrow.llm.runtime import prepare_workers, stage

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_QUERIES_PER_MATMUL = 128
_TILE_KEY = ("query_block", "row_block")
_SCORES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class SearchLayout:
    """Partitioning settings: the number of dimension slices and approximate vectors per block."""

    lists: int = 2
    queries_per_block: int = 2048
    rows_per_block: int = 4096


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(all_finite, transform(doubles, lambda x: floor(x * float(scale))))


def top_k_search(
    queries: DataFrame, rows: DataFrame, k: int, layout: SearchLayout = SearchLayout()
) -> DataFrame:
    """Return each query's top ``k`` rows as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ranks start at 1. A query never matches
    its own id, and ties go to the smaller id. The result doesn't depend on ``layout``.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Shorter vectors are zero-padded, and scores are clamped to
    the int64 range. Other columns are ignored, and empty input produces empty output.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(rows.sparkSession)
    queries, num_query_blocks = _assign_blocks(
        queries, "query_block", layout.queries_per_block
    )
    rows, num_row_blocks = _assign_blocks(rows, "row_block", layout.rows_per_block)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def replicate_to_tiles(
        vectors_df: DataFrame, block_col: str, num_blocks: int
    ) -> DataFrame:
        replicated_df = vectors_df.withColumn(
            block_col, explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        return replicated_df.repartition(num_partitions, *_TILE_KEY)

    def score_and_rank(
        queries_df: DataFrame, score_tile: Callable[[_Tile], Iterator[tuple]]
    ) -> DataFrame:
        tiles = replicate_to_tiles(queries_df, "row_block", num_row_blocks).groupBy(
            *_TILE_KEY
        )
        tiles = tiles.cogroup(
            replicate_to_tiles(rows, "query_block", num_query_blocks).groupBy(
                *_TILE_KEY
            )
        )
        scores_df = tiles.applyInArrow(
            lambda left, right: _to_scores_table(
                score_tile(_Tile(left, right, layout.lists))
            ),
            "query_id long, vec_id long, score long",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return scores_df.withColumn("rank", row_number().over(rank_window))

    # Blocks are random samples, so taking twice each block's share of k approximates the top k.
    results_per_block = min(k, 2 * math.ceil(k / num_row_blocks))
    candidates_df = score_and_rank(
        queries,
        functools.partial(_score_top_candidates, depth=k, reports=results_per_block),
    )
    cutoffs_df = (
        candidates_df.filter(col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "cutoff")
    )
    queries_with_cutoff_df = stage(
        queries.join(cutoffs_df, "vec_id", "left"), "cutoffs"
    )
    ranked_df = score_and_rank(
        queries_with_cutoff_df, functools.partial(_score_candidates_above_cutoff, k=k)
    )
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _assign_blocks(
    vectors_df: DataFrame, block_col: str, block_size: int
) -> tuple[DataFrame, int]:
    is_valid = isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull())
    deduped_df = stage(
        vectors_df.filter(is_valid)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(col("vector").cast("array<long>")).alias("vector")),
        "vectors",
    )
    num_blocks = max(math.ceil(deduped_df.count() / block_size), 1)
    return (
        deduped_df.withColumn(
            block_col, pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
        ),
        num_blocks,
    )


class _Tile:
    """A query block and a row block, stored in the fastest dtype that keeps scores exact."""

    def __init__(self, queries: pa.Table, rows: pa.Table, num_lists: int) -> None:
        self.queries, self.lists = queries, num_lists
        self.query_ids = queries["vec_id"].to_numpy()
        self.ids = rows["vec_id"].to_numpy()
        ragged_arrays = [
            from_list_array(table["vector"].combine_chunks())
            for table in (queries, rows)
        ]
        width = max(lengths.max(initial=0) for _, lengths in ragged_arrays)
        score_bound = width * math.prod(
            np.abs(v.astype(float)).max(initial=0) for v, _ in ragged_arrays
        )
        dtype = (
            np.float64
            if score_bound < 2**52
            else np.int64 if score_bound < 2**62 else object
        )
        self._asked, self._vectors = (
            _to_padded_matrix(*ragged, width).astype(dtype) for ragged in ragged_arrays
        )

    def score_lists(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and its partial scores, with shape (lists, rows)."""
        row_slices = np.array_split(self._vectors, self.lists, axis=1)
        for start in range(
            0, len(self._asked) if len(self.ids) else 0, _QUERIES_PER_MATMUL
        ):
            query_slices = np.array_split(
                self._asked[start : start + _QUERIES_PER_MATMUL], self.lists, 1
            )
            partial_scores = np.stack(
                [q @ r.T for q, r in zip(query_slices, row_slices)], axis=1
            )
            yield from enumerate(partial_scores, start)

    def resolve(
        self, query_idx: int, candidates: np.ndarray, cutoff: int, limit: int
    ) -> tuple:
        """Return query ids, row ids and exact scores for the top candidates reaching ``cutoff``."""
        candidates = candidates[self.ids[candidates] != self.query_ids[query_idx]]
        scores = self._vectors[candidates] @ self._asked[query_idx]
        scores = np.clip(scores, _LOWEST, _HIGHEST).astype(np.int64)
        ids = self.ids[candidates][scores >= cutoff]
        scores = scores[scores >= cutoff]
        top_idx = np.lexsort((ids, ~scores))[:limit]
        return (
            np.full(len(top_idx), self.query_ids[query_idx]),
            ids[top_idx],
            scores[top_idx],
        )


def _score_top_candidates(tile: _Tile, depth: int, reports: int) -> Iterator[tuple]:
    # Take one extra candidate, since the query's own row may be among them.
    depth = min(depth + 1, len(tile.ids))
    for query_idx, partial_scores in tile.score_lists():
        candidates = np.unique(
            np.argpartition(partial_scores, -depth, axis=1)[:, -depth:]
        )
        yield tile.resolve(query_idx, candidates, _LOWEST, reports)


def _score_candidates_above_cutoff(tile: _Tile, k: int) -> Iterator[tuple]:
    cutoffs = tile.queries["cutoff"].fill_null(_LOWEST).to_pylist()
    for query_idx, partial_scores in tile.score_lists():
        cutoff = cutoffs[query_idx]
        threshold = -math.inf if cutoff == _LOWEST else -(-cutoff // tile.lists)
        yield tile.resolve(
            query_idx,
            np.flatnonzero((partial_scores >= threshold).any(axis=0)),
            cutoff,
            k,
        )


def _to_padded_matrix(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _to_scores_table(results: Iterator[tuple]) -> pa.Table:
    columns = [np.concatenate(parts) for parts in zip(*results)]
    return (
        pa.table(columns, schema=_SCORES_SCHEMA)
        if columns
        else _SCORES_SCHEMA.empty_table()
    )
