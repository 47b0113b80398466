"""From raw network outputs to probabilities, predictions and losses.

Functions on a list of logits take the number of classes and spell the sum out, which keeps
them inside generated code. Logits in the thousands do not overflow.
"""

import json
import operator
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    exp,
    expr,
    lit,
    negative,
    when,
)

from lumagrade.settings import N_GRADES


def is_finite(value: Column | str) -> Column:
    """False for null, NaN and both infinities."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def finite_or_null(name: str) -> Column:
    """The column's value, with null in place of NaN and the infinities."""
    return when(is_finite(name), col(name))


def all_finite(logits: str, n_classes: int = N_GRADES) -> Column:
    """Whether the list holds exactly one finite number per class."""
    entries = " AND ".join(
        f"abs(get({logits}, {index})) < double('inf')" for index in range(n_classes)
    )
    return expr(f"coalesce(size({logits}) = {n_classes} AND {entries}, false)")


def argmax(scores: Column | str) -> Column:
    """Index, from 0, of the largest score; the lowest on ties."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def sigmoid(logit: Column | str) -> Column:
    """The probability that a single logit stands for."""
    return 1 / (1 + exp(negative(logit)))


def threshold(probability: Column, cut: float = 0.5) -> Column:
    """1 strictly above ``cut``, else 0."""
    return (probability > cut).cast("int")


def softmax(logits: str, n_classes: int = N_GRADES) -> Column:
    """The list of class probabilities."""
    terms = _shifted_exponentials(logits, n_classes)
    total = " + ".join(terms)
    shares = ", ".join(f"{term} / ({total})" for term in terms)
    return expr(f"array({shares})")


def cross_entropy(logits: str, label: str, n_classes: int = N_GRADES) -> Column:
    """The softmax loss of one row; null without a label."""
    total = " + ".join(_shifted_exponentials(logits, n_classes))
    return expr(f"ln({total}) + (double(array_max({logits})) - get({logits}, {label}))")


def binary_cross_entropy(logit: str, label: str) -> Column:
    """The loss of one logit against a label of 0 or 1."""
    return expr(
        f"greatest(double({logit}), 0D) - double({logit}) * {label} + log1p(exp(-abs({logit})))"
    )


def deterministic_mean(values: list[Column]) -> Column:
    """A mean that adds its terms in a fixed order, so that it is the same to the last bit in every run."""
    return reduce(operator.add, values) / len(values)


def linear_logits(features: str, weight: np.ndarray, bias: np.ndarray) -> Column:
    """``weight @ features + bias`` in double precision.

    The weights enter the plan as array constants, so new weights need no new generated code.
    """
    products = f"zip_with(row, {features}, (w, x) -> w * x)"
    return expr(
        f"zip_with({_array_literal(weight)}, {_array_literal(bias)}, "
        f"(row, bias) -> aggregate({products}, bias, (total, term) -> total + term))"
    )


def _array_literal(values: np.ndarray) -> str:
    if values.ndim == 0:
        return (
            f"{float(values)!r}D"
            if np.isfinite(values)
            else f"double('{json.dumps(float(values))}')"
        )
    return f"array({', '.join(map(_array_literal, values))})"


def _shifted_exponentials(logits: str, n_classes: int) -> list[str]:
    return [
        f"exp(double(get({logits}, {index})) - array_max({logits}))"
        for index in range(n_classes)
    ]
