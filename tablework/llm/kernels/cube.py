"""The flight and landing phases of the cube method for balanced sampling, applied to one block of units.

A unit is a group of identical documents, described by its row count and its word count per document.
The flight phase is a random walk on the inclusion probabilities that preserves the expected document
and word totals. Each step fixes at least one unit at 0 or 1 and preserves every probability in expectation.
"""

import numpy as np

# The flight phase leaves at most this many units undecided, few enough to enumerate every rounding.
LANDING_UNITS = 8

_PROBABILITY_TOLERANCE = 1e-9


def undecided_indices(probs: np.ndarray) -> np.ndarray:
    """Return the indices of the inclusion probabilities strictly between 0 and 1."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def _compute_flight_direction(
    probs: np.ndarray, word_counts: np.ndarray, row_counts: np.ndarray
) -> np.ndarray:
    """Project a step of the largest movable unit onto the null space of both balancing constraints.

    The other units compensate in proportion to their inclusion variance. Long documents are thus decided
    first, while enough units remain to balance them, and short ones are left for the landing phase.
    """
    weights = row_counts * probs * (1 - probs)
    weights /= weights.sum()
    deviations = word_counts - word_counts[0] - weights @ (word_counts - word_counts[0])
    slope = deviations / (weights @ deviations**2 or 1)
    can_move = weights * (1 + deviations * slope) < 1 - 1e-6
    pivot = np.argmax(np.where(can_move, row_counts * word_counts, -1))
    direction = -weights * (1 + deviations * slope[pivot])
    direction[pivot] += 1
    return direction / row_counts


def run_flight_phase(
    probs: np.ndarray,
    word_counts: np.ndarray,
    row_counts: np.ndarray,
    draws: np.ndarray,
) -> np.ndarray:
    """Move probabilities to 0 or 1 until at most `LANDING_UNITS` remain. `draws` has one U[0, 1) sample per unit."""
    probs = probs.copy()
    for draw in draws:
        units = undecided_indices(probs)
        if len(units) <= LANDING_UNITS:
            break
        direction = _compute_flight_direction(
            probs[units], word_counts[units], row_counts[units]
        )
        units = units[direction != 0]
        direction = direction[direction != 0]
        forward = (((direction > 0) - probs[units]) / direction).min()
        backward = ((probs[units] - (direction < 0)) / direction).min()
        updated = probs[units] + direction * (
            forward if draw * (forward + backward) < backward else -backward
        )
        probs[units] = np.where(
            np.abs(updated - updated.round()) < _PROBABILITY_TOLERANCE,
            updated.round(),
            updated,
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, word_counts: np.ndarray, row_counts: np.ndarray
) -> np.ndarray:
    """Round the remaining units to minimize the word count error, keeping the unit count error below two."""
    probs, units = probs.copy(), undecided_indices(probs)
    outcomes = np.arange(1 << len(units))[:, None] >> np.arange(len(units)) & 1
    residuals = outcomes - probs[units]
    errors = np.where(
        np.abs(residuals.sum(axis=1)) < 2,
        np.abs(residuals @ (row_counts * word_counts)[units]),
        np.inf,
    )
    probs[units] = outcomes[errors.argmin()]
    return probs
