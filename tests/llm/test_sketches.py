"""Unit tests for shingle sets, SetSketch and MinHash. No Spark session is required."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import get_shingles, tokenize_words
from windrow.llm.arrays import lengths_to_offsets, mix64
from windrow.llm.runtime import MAX_CHUNK_BYTES, MAX_CHUNK_ROWS, pieces
from windrow.llm.sketches import Banding, MinHash, SetSketch, tune_bands
from windrow.llm.words import ShingleSets, WordBatch

SET_SKETCH = SetSketch(5, 0.8, Banding(40, 6))


def _make_shingle_sets(*ranges):
    values = [np.sort(mix64(np.arange(*bounds, dtype=np.uint64))) for bounds in ranges]
    return ShingleSets(
        np.concatenate(values), lengths_to_offsets(list(map(len, values)))
    )


def test_shingle_hashes_match_only_for_equal_shingles():
    rng = random.Random(1)
    parts = [
        "a",
        "A",
        "é",
        "É",
        "abcdefgh",
        "\x00",
        " ",
        " ",
        "\n",
        "\x0b",
        "\u00a0",
        "𠀀",
    ]
    texts = [
        None,
        *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(400)),
    ]
    words = WordBatch(pa.array(["cut off", *texts])[1:])
    assert words.counts.tolist() == [len(tokenize_words(text)) for text in texts]

    sets = words.shingle_sets(2)
    hashes = [
        set(values.tolist()) for values in np.split(sets.values, sets.offsets[1:-1])
    ]
    shingles = [get_shingles(text, 2) for text in texts]
    fingerprints = sets.fingerprints().tolist()
    assert sets.sizes.tolist() == list(map(len, shingles))
    for i in range(len(texts)):
        for j in range(i):
            assert len(hashes[i] & hashes[j]) == len(shingles[i] & shingles[j])
            assert (fingerprints[i] == fingerprints[j]) == (shingles[i] == shingles[j])


def test_chunking_preserves_rows_and_respects_size_limits():
    texts = ["x"] * 3000 + [None, "y" * 3 * MAX_CHUNK_BYTES] + ["z" * 100_000] * 20
    chunks = list(pieces([pa.record_batch({"text": texts})]))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert all(len(chunk) <= MAX_CHUNK_ROWS for chunk in chunks)
    assert all(
        chunk[:-1].nbytes < MAX_CHUNK_BYTES + 5 * MAX_CHUNK_ROWS for chunk in chunks
    )


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = SET_SKETCH.sketch(
        _make_shingle_sets((0, 3), (2, 900), (0, 900), (0, 0))
    )
    assert (SetSketch.merge(left, right) == union).all()
    assert (SetSketch.merge(left, empty) == left).all()


def test_sketch_is_independent_of_other_sets_in_batch():
    batch_sketches = SET_SKETCH.sketch(_make_shingle_sets((0, 1), (5, 5000), (0, 40)))
    assert (
        batch_sketches[2] == SET_SKETCH.sketch(_make_shingle_sets((0, 40)))[0]
    ).all()


@pytest.mark.parametrize("size", [9, 90, 9000])
@pytest.mark.parametrize("sketcher", [SET_SKETCH, MinHash(5, 0.8, Banding(40, 6))])
def test_register_and_band_collision_rates_match_theory(sketcher, size):
    starts = range(0, 200 * 2 * size, 2 * size)
    left = sketcher.sketch(
        _make_shingle_sets(*[(start, start + size) for start in starts])
    )
    right = sketcher.sketch(
        _make_shingle_sets(*[(s + size // 9, s + size + size // 9) for s in starts])
    )
    assert (left == right).mean() == pytest.approx(0.8, abs=0.01)
    assert (left == right).reshape(-1, 6).all(axis=1).mean() == pytest.approx(
        0.8**6, abs=0.02
    )


@pytest.mark.parametrize(("other", "truth"), [((100, 1000), 0.8), ((0, 300), 1 / 3)])
def test_jaccard_estimate_maximizes_joint_likelihood(other, truth):
    sets = _make_shingle_sets((0, 900), other)
    left, right = SET_SKETCH.sketch(sets)
    (estimate,) = SetSketch.estimate(left, sets.sizes[0], right[None], sets.sizes[1:])

    u, v = sets.sizes / sets.sizes.sum()
    grid = np.linspace(0, min(u / v, v / u), 10_000)[1:-1]
    base = SetSketch.BASE
    p_greater, p_less = (
        -np.log(1 - fraction * (base - 1) / base) / np.log(base)
        for fraction in (u - v * grid, v - u * grid)
    )
    counts = [(left > right).sum(), (left < right).sum(), (left == right).sum()]
    log_likelihood = counts @ np.log([p_greater, p_less, 1 - p_greater - p_less])
    assert estimate == pytest.approx(grid[log_likelihood.argmax()], abs=0.002)
    assert estimate == pytest.approx(truth, abs=0.08)


def test_tune_bands_selects_longest_bands_meeting_target_recall():
    assert tune_bands(240, 0.8, 0.99999) == Banding(40, 6)
    assert tune_bands(64, 0.8, 0.999) == Banding(16, 4)
    with pytest.raises(ValueError, match="recall"):
        tune_bands(2, 0.5, 0.99)
