"""SetSketch registers: mergeable, locality-sensitive summaries of sets.

Every register keeps the smallest of the exponentially distributed values that a hash
function gives to the elements of a set, as an integer on a logarithmic scale with base
``BASE`` and cut off at both ends.  The register of a union is the maximum of the two
registers.  Equal registers are the likelier the more two sets overlap, so groups of
registers serve as keys that bring similar sets together, and the counts of larger,
smaller and equal registers give the likelihood of each Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

REGISTERS = 128
BASE = 1.001
RATE = 20.0
TOP = 65_535

_RANDOM = np.random.Generator(np.random.PCG64(7))
_LOW = _RANDOM.integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_HIGH = _RANDOM.integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_BLOCK = 1 << 17


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Registers of the sets ``hashes[offsets[i]:offsets[i + 1]]``; all 0 for empty sets."""
    smallest = np.full((REGISTERS, len(offsets) - 1), 2**32 - 1, dtype=np.uint32)
    full = np.flatnonzero(np.diff(offsets))
    # sets in runs of about _BLOCK elements, so that the working arrays stay in the cache
    cuts = np.searchsorted(offsets[full], np.arange(0, len(hashes) + _BLOCK, _BLOCK))
    for first, last in zip(cuts[:-1], cuts[1:], strict=True):
        if first == last:
            continue
        own = full[first:last]
        part = hashes[offsets[own[0]] : offsets[own[-1] + 1]]
        at = offsets[own] - offsets[own[0]]
        low, high = part.astype(np.uint32), (part >> np.uint64(32)).astype(np.uint32)
        value, other = np.empty_like(low), np.empty_like(low)
        for j in range(REGISTERS):
            np.multiply(low, _LOW[j], out=value)
            np.multiply(high, _HIGH[j], out=other)
            value += other
            smallest[j, own] = np.minimum.reduceat(value, at)
    uniform = (smallest.astype(np.float64) + 0.5) / 2**32
    exponential = -np.log1p(-uniform) / RATE
    registers = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP)
    registers[:, np.diff(offsets) == 0] = 0
    return registers.T.astype(np.uint16)


def may_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray,
              similarity: float, deviations: float) -> tuple[np.ndarray, np.ndarray]:
    """Whether pairs of sets may have the given Jaccard similarity, and their estimates.

    The estimate maximises the joint likelihood of the register comparisons, given the
    exact set sizes.  A pair is ruled out only if ``similarity`` is less likely than the
    estimate by more than ``deviations`` standard deviations.
    """
    larger = (a > b).sum(axis=1)
    smaller = (a < b).sum(axis=1)
    u = size_a / (size_a + size_b)
    v = 1 - u
    most = np.minimum(u / v, v / u)
    step = (BASE - 1) / BASE

    def likelihood(jaccard: np.ndarray) -> np.ndarray:
        above = -np.log1p(-step * np.maximum(u - v * jaccard, 1e-12)) / np.log(BASE)
        below = -np.log1p(-step * np.maximum(v - u * jaccard, 1e-12)) / np.log(BASE)
        equal = np.maximum(1 - above - below, 1e-12)
        return larger * np.log(above) + smaller * np.log(below) + (REGISTERS - larger - smaller) * np.log(equal)

    low, high = np.zeros_like(most), most.copy()
    for _ in range(24):  # the likelihood has one peak
        third = (high - low) / 3
        left = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(left, low + third, low), np.where(left, high, high - third)
    best = (low + high) / 2
    gap = likelihood(best) - likelihood(np.full_like(best, similarity))
    possible = (most >= similarity - 1e-9) & ((best >= similarity) | (2 * gap <= deviations**2))
    return possible, best
