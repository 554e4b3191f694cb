"""SetSketch (Ertl, 2021) with one-byte registers that store logarithmically quantised minima.

Each set element generates an ascending sequence of points with exponentially distributed spacings, and each point is
assigned to a random register. A register stores the minimum of its points. Equal elements generate equal points, so the
probability that two sets match in a register is at least their Jaccard similarity, and the sketch of a union is the
register-wise maximum.
"""

import math

import numpy as np

from riskloom.llm.hashing import GOLDEN_GAMMA, mix64

# With this base and rate, one byte covers cardinalities from one to tens of millions.
BASE = 2 ** (1 / 8)
RATE = 20

_BISECTION_STEPS = 10


def compute_sketch(elements: np.ndarray, num_registers: int) -> np.ndarray:
    """Compute the sketch registers for a set of 64-bit hashes. All registers are 0 for the empty set."""
    minima = np.full(num_registers, np.inf)
    last_points = 0.0
    num_drawn = 0
    draws_per_round = math.ceil(
        num_registers * (math.log(num_registers) + 3) / max(len(elements), 1)
    )
    while len(elements):
        random_bits = mix64(
            elements
            + GOLDEN_GAMMA
            * np.arange(
                num_drawn + 1, num_drawn + draws_per_round + 1, dtype=np.uint64
            )[:, None]
        )
        spacings = -np.log(((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40)
        spacings[0] += last_points
        points = spacings.cumsum(axis=0)
        np.minimum.at(
            minima,
            ((random_bits.view(np.int64) & 0xFFFFFF) * num_registers >> 24).ravel(),
            points.ravel(),
        )
        # Points only increase, so an element can be dropped once it exceeds the largest register minimum.
        is_active = points[-1] < minima.max()
        elements = elements[is_active]
        last_points = points[-1][is_active]
        num_drawn = num_drawn + draws_per_round
    return (
        np.floor(1 - np.log(minima / (RATE * num_registers)) / math.log(BASE))
        .clip(0, 255)
        .astype(np.uint8)
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return row-wise maximum-likelihood Jaccard estimates for pairs of non-empty sets, given sketches and sizes.

    The counts of higher, lower and equal registers follow a multinomial distribution. The log-likelihood is concave in
    the similarity, so bisection on its derivative finds the maximum.
    """
    num_higher = np.count_nonzero(left > right, axis=1)
    num_lower = np.count_nonzero(left < right, axis=1)
    num_equal = left.shape[1] - num_higher - num_lower
    size_fraction = left_sizes / (left_sizes + right_sizes)
    step = np.minimum(left_sizes, right_sizes) / np.maximum(left_sizes, right_sizes) / 2
    similarity = step
    for _ in range(_BISECTION_STEPS):
        p_higher, neg_slope_higher = _higher_register_probability(
            size_fraction, 1 - size_fraction, similarity
        )
        p_lower, neg_slope_lower = _higher_register_probability(
            1 - size_fraction, size_fraction, similarity
        )
        equal_term = (
            num_equal * (neg_slope_higher + neg_slope_lower) / (1 - p_higher - p_lower)
        )
        unequal_term = (
            num_higher * neg_slope_higher / p_higher
            + num_lower * neg_slope_lower / p_lower
        )
        step = step / 2
        similarity = similarity + np.copysign(step, equal_term - unequal_term)
    return similarity


def _higher_register_probability(
    size_fraction: np.ndarray, other_fraction: np.ndarray, similarity: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the probability that a set's register exceeds the other's, and its negated derivative by similarity."""
    log_argument = 1 - (size_fraction - other_fraction * similarity) * (1 - 1 / BASE)
    return (
        -np.log(log_argument) / math.log(BASE),
        other_fraction * ((1 - 1 / BASE) / math.log(BASE)) / log_argument,
    )
