"""Shingle set sketches with 16-bit registers, for candidate generation by LSH banding."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from windrow.llm.arrays import GOLDEN_GAMMA, segment_ids, mix64
from windrow.llm.words import ShingleSets


class Banding(NamedTuple):
    """LSH parameters. Two sketches collide if all ``rows`` registers match in any one band."""

    bands: int
    rows: int

    @property
    def registers(self) -> int:
        """The number of registers in a sketch."""
        return self.bands * self.rows

    def recall(self, similarity: float) -> float:
        """Return the collision probability of two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def tune_bands(registers: int, similarity: float, recall: float) -> Banding:
    """Return the most selective banding that achieves ``recall`` for pairs at ``similarity``."""
    for rows in range(registers, 0, -1):
        banding = Banding(registers // rows, rows)
        if banding.recall(similarity) >= recall:
            return banding
    raise ValueError(
        f"{registers} registers can't reach a recall of {recall} at {similarity}"
    )


@dataclass(frozen=True)
class Sketcher(ABC):
    """Base class that defines the similarity criterion and how candidate pairs are generated."""

    shingle_words: int
    threshold: float
    banding: Banding

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so float rounding can't reject a pair exactly at it."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @abstractmethod
    def sketch(self, sets: ShingleSets) -> np.ndarray:
        """Compute one row of registers per shingle set."""

    def worth_verifying(
        self,
        sketch: np.ndarray,
        size: int,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the candidates whose similarity to this set may reach the threshold."""
        return (
            np.minimum(size, other_sizes)
            >= self.threshold * np.maximum(size, other_sizes) - 1
        )


class MinHash(Sketcher):
    """b-bit MinHash: keeps the low 16 bits of a set's minimum element under each permutation."""

    def sketch(self, sets: ShingleSets) -> np.ndarray:
        n_registers = self.banding.registers
        multipliers = mix64(
            np.arange(1, n_registers + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).astype(np.uint32)
        elements = sets.values.astype(np.uint32)
        non_empty = np.flatnonzero(sets.sizes)
        registers = np.zeros((len(sets.sizes), n_registers), np.uint16)
        for i, multiplier in enumerate(multipliers | 1):
            min_hashes = np.minimum.reduceat(
                elements * multiplier, sets.offsets[non_empty]
            )
            registers[non_empty, i] = min_hashes.astype(np.uint16)
        return registers


class SetSketch(Sketcher):
    """SetSketch (Ertl, VLDB 2021): minima of exponential variables, stored as truncated logarithms.

    Each element generates ascending points with exponential spacings and assigns them to random
    registers, so its first point in a register is exponentially distributed with the same rate for
    all elements. A register stores ``floor(1 - log_BASE(x))``, where ``x`` is its minimum point.
    """

    # The paper's configuration for two-byte registers. Supports sets of up to 10^18 elements.
    BASE = 1.001
    RATE = 20.0
    # Prune a pair only if its estimate is more than this many standard errors below the threshold.
    MARGIN = 5.0

    def sketch(self, sets: ShingleSets) -> np.ndarray:
        n_registers = self.banding.registers
        minima = np.full((len(sets.sizes), n_registers), np.inf)
        elements = sets.values
        set_ids = segment_ids(sets.sizes)
        last_points, n_drawn = np.zeros(len(elements)), 0
        while len(elements):
            # Roughly double the points drawn for each element that may still lower a minimum.
            draw_ids = np.arange(n_drawn + 1, 2 * n_drawn + 2, dtype=np.uint64)
            bits = mix64(elements + (draw_ids * GOLDEN_GAMMA)[:, None])
            spacings = -np.log((bits.astype(np.uint32) + 0.5) / 2**32)
            points = last_points + np.cumsum(spacings, axis=0)
            register_ids = (
                (bits >> np.uint64(32)) * np.uint64(n_registers) >> np.uint64(32)
            ).view(np.int64)
            np.minimum.at(
                minima.reshape(-1),
                (register_ids + set_ids * n_registers).ravel(),
                points.ravel(),
            )
            active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
            elements = elements[active]
            set_ids = set_ids[active]
            last_points = points[-1][active]
            n_drawn += len(draw_ids)
        levels = np.floor(
            1 - np.log(minima / (self.RATE * n_registers)) / math.log(self.BASE)
        )
        return np.clip(levels, 0, np.iinfo(np.uint16).max).astype(np.uint16)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the sketch of the union of two sets."""
        return np.maximum(left, right)

    @staticmethod
    def estimate(
        sketch: np.ndarray,
        size: int,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the maximum-likelihood Jaccard similarity between one set and each other set.

        Let ``u`` and ``v`` be the two set sizes as fractions of their sum. A register is greater,
        smaller or equal with probability ``u - vJ``, ``v - uJ`` and ``J`` respectively, up to terms
        in ``BASE - 1``. The likelihood of the three counts is maximized at the smaller root of a
        quadratic in ``J``.
        """
        n_registers = len(sketch)
        n_greater = np.count_nonzero(sketch > other_sketches, axis=1)
        n_smaller = np.count_nonzero(sketch < other_sketches, axis=1)
        n_equal = n_registers - n_greater - n_smaller
        u = size / (size + other_sizes)
        v = other_sizes / (size + other_sizes)
        linear_coef = u * u * (n_equal + n_smaller) + v * v * (n_equal + n_greater)
        discriminant = np.maximum(
            linear_coef**2 - 4 * n_registers * n_equal * (u * v) ** 2, 0
        )
        return (linear_coef - np.sqrt(discriminant)) / (2 * n_registers * u * v)

    def worth_verifying(
        self,
        sketch: np.ndarray,
        size: int,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
    ) -> np.ndarray:
        std_error = math.sqrt(
            self.threshold * (1 - self.threshold) / len(sketch)
        ) + 1 / len(sketch)
        return (
            self.estimate(sketch, size, other_sketches, other_sizes)
            >= self.threshold - self.MARGIN * std_error
        )
