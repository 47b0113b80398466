"""Minimise a smooth objective where each evaluation of the value and gradient requires a table scan.

Uses L-BFGS with a strong Wolfe line search (Nocedal and Wright, 2006, algorithms 7.4, 3.5 and 3.6).
The constants match MLlib's, so both take the same steps on the same objective.
"""

import math
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_TRIALS = 10
_DECREASE, _FLATTENING = 1e-4, 0.9


class _LineSearchTrial(NamedTuple):
    length: float
    value: float
    slope: float
    gradient: np.ndarray


def minimise(
    objective: Objective,
    initial_point: np.ndarray,
    max_iterations: int,
    has_converged: Callable[[float, np.ndarray], bool],
) -> tuple[np.ndarray, list[float]]:
    """Run L-BFGS and return the final point and the objective history, including the initial value.

    Stops early if ``has_converged(value, gradient)`` is true, or if the line search fails even for steepest descent.
    """
    point, (value, gradient), history = (
        initial_point,
        objective(initial_point),
        deque(maxlen=_HISTORY_SIZE),
    )
    values = [value]
    while len(values) <= max_iterations and not has_converged(value, gradient):
        direction = _compute_descent_direction(gradient, history)
        step_length = 1 / np.linalg.norm(direction) if len(values) == 1 else 1.0
        trial = _line_search(
            objective,
            point,
            direction,
            _LineSearchTrial(0.0, value, gradient @ direction, gradient),
            step_length,
        )
        if trial is not None:
            step = trial.length * direction
            history.append((step, trial.gradient - gradient))
            point = point + step
            value = trial.value
            gradient = trial.gradient
            values.append(value)
        elif history:
            history.clear()
        else:
            break
    return point, values


def _compute_descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over the stored (step, gradient difference) pairs."""
    direction, alphas = -gradient, []
    for step, gradient_diff in reversed(history):
        alphas.append(step @ direction / (step @ gradient_diff))
        direction -= alphas[-1] * gradient_diff
    if history:
        step, gradient_diff = history[-1]
        direction *= step @ gradient_diff / (gradient_diff @ gradient_diff)
    for step, gradient_diff in history:
        direction += (
            alphas.pop() - gradient_diff @ direction / (step @ gradient_diff)
        ) * step
    return direction


def _line_search(
    objective: Objective,
    point: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchTrial,
    step_length: float,
) -> _LineSearchTrial | None:
    """Return a trial that satisfies the strong Wolfe conditions, or None if none is found within the trial limit."""
    low = start
    high = None
    remaining_trials = _MAX_LINE_SEARCH_TRIALS
    while remaining_trials and start.slope < 0:
        remaining_trials -= 1
        value, gradient = objective(point + step_length * direction)
        trial = _LineSearchTrial(step_length, value, gradient @ direction, gradient)
        was_unbracketed = high is None
        if (
            not value <= start.value + _DECREASE * step_length * start.slope
            or value >= low.value
        ):
            high = trial
        elif abs(trial.slope) <= -_FLATTENING * start.slope:
            return trial
        else:
            overshot = (
                trial.slope * (1 if was_unbracketed else high.length - low.length) >= 0
            )
            low, high = trial, low if overshot else high
        if was_unbracketed and high is not None:
            remaining_trials = _MAX_LINE_SEARCH_TRIALS
        step_length = (
            1.5 * step_length
            if high is None
            else _interpolate_cubic(
                *sorted([low, high], key=lambda bound: bound.length)
            )
        )
    return None


def _interpolate_cubic(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the minimiser of the cubic through both trials, clamped to the middle 80% of the interval."""
    width = right.length - left.length
    with np.errstate(all="ignore"):
        d1 = left.slope + right.slope - 3 * np.divide(right.value - left.value, width)
        d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
        fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.length - width * (
        min(max(fraction, 0.1), 0.9) if math.isfinite(fraction) else 0.5
    )
