"""Balanced sampling with the cube method, constrained on unit count and total size."""

import itertools

import numpy as np

LANDING_UNITS = 14
_LARGEST_FIRST = 32
_TOLERANCE = 1e-9
# Landing phase: weight of a size error of one median unit, relative to a count error of one.
_SIZE_PRIORITY = 20


def find_fractional_units(probabilities: np.ndarray) -> np.ndarray:
    """Return the indices of units with an inclusion probability strictly between 0 and 1."""
    return np.flatnonzero((probabilities > 0) & (probabilities < 1))


def flight(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run the flight phase until at most `LANDING_UNITS` probabilities remain fractional.

    Each step moves forward or backward along a direction in the null space of the constraints
    until a probability reaches 0 or 1, preserving the expected count and total size. The largest
    units move first, balanced against all others, because they could not be offset later. Then
    all triples of adjacent units move at once, which resolves a third of them per step.
    """
    probabilities = probabilities.copy()
    for iteration in itertools.count():
        units = find_fractional_units(probabilities)
        if len(units) <= LANDING_UNITS:
            return probabilities
        if iteration < _LARGEST_FIRST and len(np.unique(sizes[units])) > 2:
            groups = units[None]
            direction = _largest_unit_direction(probabilities[units], sizes[units])
        else:
            n_triples = min(len(units) // 3, len(units) - LANDING_UNITS)
            groups = units[: 3 * n_triples].reshape(n_triples, 3)
            direction = np.cross(sizes[groups], np.ones(3))
            direction[~direction.any(axis=1)] = (1, -1, 0)
        probabilities[groups] = _random_step(probabilities[groups], direction, rng)


def landing(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining fractional probabilities by exhaustive search for the closest totals."""
    units = find_fractional_units(probabilities)
    rounded = probabilities.copy()
    if len(units):
        subsets = (np.arange(2 ** len(units))[:, None] >> np.arange(len(units))) & 1
        deltas = subsets - probabilities[units]
        size_errors = (deltas * sizes[units]).sum(axis=1) / max(
            np.median(sizes[units]), 1
        )
        costs = np.hypot(_SIZE_PRIORITY * size_errors, deltas.sum(axis=1))
        rounded[units] = subsets[costs.argmin()]
    return rounded


def _largest_unit_direction(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a direction that increases the largest unit's inclusion probability.

    The other units compensate, weighted by their Bernoulli variance p * (1 - p).
    """
    largest = sizes.argmax()
    weights = probabilities * (1 - probabilities)
    weights[largest] = 0
    centred_sizes = sizes - np.average(sizes, weights=weights)
    slope = centred_sizes[largest] / np.sum(weights * centred_sizes**2)
    direction = -weights * (1 / weights.sum() + slope * centred_sizes)
    direction[largest] = 1
    return direction


def _random_step(
    start: np.ndarray, direction: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly move each row forward or backward to a cube face, preserving its expected value."""
    forward = _max_step_size(start, direction)
    backward = _max_step_size(start, -direction)
    step = np.where(
        rng.random(len(start)) * (forward + backward) < backward, forward, -backward
    )
    updated = start + step[:, None] * direction
    return np.where(
        np.abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
    )


def _max_step_size(start: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each row's largest step along `direction` that stays within the unit cube."""
    face_distances = np.where(direction > 0, 1 - start, start)
    with np.errstate(divide="ignore"):
        return (face_distances / np.abs(direction)).min(axis=1)
