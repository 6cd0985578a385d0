"""Task-level similarity search: exact Jaccard verification within bounded-size tiles of texts."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges
from windrow.llm.runtime import Columns, map_arrow_partitions, pieces
from windrow.llm.sketches import Sketcher
from windrow.llm.words import WordBatch

_EDGES_PER_BATCH = 50_000


class _TileMember(NamedTuple):
    tile: int
    side: int
    label: int
    shingles: np.ndarray
    sketch: np.ndarray


def link_tiles(members: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Return edges (``left``, ``right``) connecting the labels of similar texts within each tile.

    ``members`` has the columns ``tile``, ``side``, ``label`` and ``text``. Texts on side 0 are
    compared pairwise, while texts on side 1 are compared only with those on side 2. Texts that
    share a label are treated as already connected. Each tile produces a spanning forest, so it has
    fewer edges than members.
    """
    # Comparison costs far more than I/O, so fix the partition count to prevent coalescing.
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = members.repartition(n_partitions, "tile").sortWithinPartitions("tile")
    return map_arrow_partitions(
        partitioned,
        functools.partial(_generate_edge_batches, sketcher),
        "left long, right long",
    )


def _generate_edge_batches(
    sketcher: Sketcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    tiles = itertools.groupby(
        _iter_tile_members(batches, sketcher), key=lambda member: member.tile
    )
    edges = (
        edge for _, tile in tiles for edge in _find_spanning_edges(list(tile), sketcher)
    )
    while edge_batch := list(itertools.islice(edges, _EDGES_PER_BATCH)):
        yield [list(endpoints) for endpoints in zip(*edge_batch)]


def _iter_tile_members(
    batches: Iterator[pa.RecordBatch], sketcher: Sketcher
) -> Iterator[_TileMember]:
    for chunk in pieces(batches):
        sets = WordBatch(chunk["text"]).shingle_sets(sketcher.shingle_words)
        metadata_columns = (
            chunk[name].to_pylist() for name in ("tile", "side", "label")
        )
        shingles = np.split(sets.values, sets.offsets[1:-1])
        yield from map(_TileMember, *metadata_columns, shingles, sketcher.sketch(sets))


def _find_spanning_edges(
    tile: list[_TileMember], sketcher: Sketcher
) -> set[tuple[int, int]]:
    """Return the edges of a spanning forest over the tile's labels.

    Processes one member at a time, verifying only the pairs that are not yet connected, share an
    LSH band and pass the sketcher's prefilter.
    """
    _, sides, labels, shingles, sketches = zip(*tile)
    sides = np.array(sides)
    sketches = np.array(sketches)
    roots = np.array(labels)
    multipliers = np.cumprod(np.full(sketcher.banding.rows, GOLDEN_GAMMA))
    band_hashes = sketches.reshape(len(tile), *sketcher.banding) @ multipliers
    sets = _DenseSets(shingles)
    threshold = sketcher.exact_threshold
    sizes = sets.sizes

    for i in range(len(tile) - 1):
        remaining = slice(i + 1, None)
        is_comparable = (sides[remaining] != sides[i]) | (sides[i] == 0)
        candidates = (
            i + 1 + np.flatnonzero(is_comparable & (roots[remaining] != roots[i]))
        )
        candidates = candidates[(band_hashes[candidates] == band_hashes[i]).any(axis=1)]
        if not len(candidates):
            continue
        candidates = candidates[
            sketcher.worth_verifying(
                sketches[i], sizes[i], sketches[candidates], sizes[candidates]
            )
        ]
        intersection = sets.intersections(i, candidates)
        union = sizes[i] + sizes[candidates] - intersection
        matches = candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        if len(matches):
            roots_to_merge = roots[np.append(matches, i)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return {edge for edge in zip(roots.tolist(), labels) if edge[0] != edge[1]}


class _DenseSets:
    """Sets with elements encoded as dense zero-based ids, so membership is one array lookup."""

    def __init__(self, sets: tuple[np.ndarray, ...]) -> None:
        self.sizes = np.array([len(elements) for elements in sets])
        self._offsets = lengths_to_offsets(self.sizes)
        unique_elements, dense_ids = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._numbers = dense_ids.astype(np.int32)
        self._marked = np.zeros(len(unique_elements), bool)

    def intersections(self, index: int, others: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``index`` with each set in ``others``.

        All sets must be non-empty.
        """
        element_ids = self._numbers[self._offsets[index] : self._offsets[index + 1]]
        self._marked[element_ids] = True
        is_shared = self._marked[
            self._numbers[concat_ranges(self._offsets[others], self.sizes[others])]
        ]
        self._marked[element_ids] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[others])[:-1], dtype=np.int64
        )
