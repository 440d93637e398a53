"""The cube method of balanced sampling for one block of units (Deville and Tillé, 2004).

Each unit has an inclusion probability and two balancing variables: document count and token count.
"""

from collections.abc import Sequence

import numpy as np

_ROUNDING_TOLERANCE = 1e-9


def run_flight_phase(
    probs: Sequence[float],
    doc_counts: Sequence[int],
    token_counts: Sequence[int],
    max_undecided: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``max(max_undecided, 2)`` remain fractional.

    Each step moves three undecided units along a direction that preserves both totals, until one reaches
    a bound. The sign of the step is sampled so that every probability is preserved in expectation.
    """
    probs = [_snap_to_bounds(prob) for prob in probs]
    undecided = [unit for unit, prob in enumerate(probs) if 0 < prob < 1]
    while len(undecided) > max(max_undecided, 2):
        units = [undecided.pop() for _ in range(3)]
        direction = _null_vector(
            [doc_counts[unit] for unit in units], [token_counts[unit] for unit in units]
        )
        unit_slopes = [
            (unit, slope) for unit, slope in zip(units, direction, strict=True) if slope
        ]
        max_forward = min(
            ((slope > 0) - probs[unit]) / slope for unit, slope in unit_slopes
        )
        max_backward = min(
            (probs[unit] - (slope < 0)) / slope for unit, slope in unit_slopes
        )
        step = (
            max_forward
            if rng.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for unit, slope in unit_slopes:
            probs[unit] = _snap_to_bounds(probs[unit] + step * slope)
        undecided += [unit for unit in units if 0 < probs[unit] < 1]
    return np.array(probs, float)


def run_landing_phase(
    probs: np.ndarray,
    doc_counts: np.ndarray,
    token_counts: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Round the few remaining fractional probabilities by enumerating all possible roundings.

    Keeps the roundings with the smallest token total error (within 1% of the mean undecided unit's token
    count), then those with the smallest document total error. One of them is sampled in proportion to
    its likelihood under ``probs``.
    """
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    if not len(undecided):
        return probs
    token_error, doc_error, log_likelihood = np.zeros((3, 1))
    for unit in undecided:
        delta = np.array([[-probs[unit]], [1 - probs[unit]]])
        token_error = (token_error + delta * token_counts[unit]).ravel()
        doc_error = (doc_error + delta * doc_counts[unit]).ravel()
        log_likelihood = (log_likelihood + np.log(1 - np.abs(delta))).ravel()
    candidates = np.flatnonzero(
        np.abs(token_error)
        <= np.abs(token_error).min() + token_counts[undecided].mean() / 100
    )
    floored_doc_error = np.floor(np.abs(doc_error[candidates]) + _ROUNDING_TOLERANCE)
    best_candidates = candidates[floored_doc_error == floored_doc_error.min()]
    selection_bitmask = best_candidates[
        np.argmax(
            log_likelihood[best_candidates] + rng.gumbel(size=len(best_candidates))
        )
    ]
    rounded_probs = probs.copy()
    rounded_probs[undecided] = selection_bitmask >> np.arange(len(undecided)) & 1
    return rounded_probs


def _null_vector(doc_counts: Sequence[int], token_counts: Sequence[int]) -> list[int]:
    """Return a vector orthogonal to both inputs: their cross product, or a two-unit exchange if they are collinear."""
    cross_product = [
        doc_counts[unit - 2] * token_counts[unit - 1]
        - doc_counts[unit - 1] * token_counts[unit - 2]
        for unit in range(3)
    ]
    return cross_product if any(cross_product) else [doc_counts[1], -doc_counts[0], 0]


def _snap_to_bounds(prob: float) -> float:
    return (
        0.0
        if prob < _ROUNDING_TOLERANCE
        else 1.0 if prob > 1 - _ROUNDING_TOLERANCE else prob
    )
