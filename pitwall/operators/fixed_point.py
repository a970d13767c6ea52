"""Solving one equation per key by repeated correction, with every unknown kept in a table."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.runtime.scratch import stage_with_metrics

# How many past corrections are mixed into the next guess.
_HISTORY_SIZE = 8
# A correction this many times longer than the shortest remembered one means the mix went astray.
_RESTART_FACTOR = 3.0

Correction = Callable[[DataFrame], DataFrame]


def solve(
    keys: DataFrame, correct: Correction, tolerance: float, max_passes: int = 1000
) -> DataFrame:
    """Find a `value` for each of `keys`, starting from 0, at which no error exceeds `tolerance`.

    `correct` gets the current guess. It returns, per key, the `step` that would improve the value
    and a bound on its `error`.

    Each guess mixes the last few corrected guesses so that their steps cancel (Walker and Ni,
    "Anderson Acceleration for Fixed-Point Iterations", 2011), which takes a fraction of the passes
    of plain iteration. Only the inner products of the steps leave the cluster.
    """
    key = keys.columns
    nothing = F.expr("CAST(array() AS array<double>)")
    state = keys.withColumns(
        {"value": F.lit(0.0), "steps": nothing, "targets": nothing}
    )
    products = np.empty((0, 0))
    remember = [
        f"slice(array_prepend(steps, step), 1, {_HISTORY_SIZE}) AS steps",
        f"slice(array_prepend(targets, value + step), 1, {_HISTORY_SIZE}) AS targets",
    ]
    measures = [
        F.expr("coalesce(max(error), 0) AS error"),
        *(
            F.expr(f"sum(steps[0] * get(steps, {age})) AS product_{age}")
            for age in range(_HISTORY_SIZE)
        ),
    ]
    for _ in range(max_passes):
        corrected = correct(state.select(*key, "value")).join(state, key)
        state, measured = stage_with_metrics(
            corrected.selectExpr(*key, "value", "error", *remember), *measures
        )
        if measured["error"] <= tolerance:
            return state.select(*key, "value")
        products = _update_gram_matrix(
            products, [measured[f"product_{age}"] for age in range(_HISTORY_SIZE)]
        )
        next_guess = _weighted_sum("targets", _anderson_weights(products))
        state = state.drop("error").withColumn("value", next_guess)
    raise ArithmeticError(f"No solution within {tolerance} after {max_passes} passes.")


def _update_gram_matrix(products: np.ndarray, latest: list[float]) -> np.ndarray:
    """Put the latest step first in the matrix of inner products; forget the rest on a setback."""
    if len(products) and latest[0] > _RESTART_FACTOR**2 * products.diagonal().min():
        return np.array([[latest[0]]])
    size = min(len(products) + 1, _HISTORY_SIZE)
    grown = np.empty((size, size))
    grown[1:, 1:] = products[: size - 1, : size - 1]
    grown[0, :] = grown[:, 0] = latest[:size]
    return grown


def _anderson_weights(products: np.ndarray) -> list[float]:
    """Find the weights, adding up to 1, under which the remembered steps are shortest."""
    lengths = np.sqrt(products.diagonal())
    cosines = products / np.outer(lengths, lengths) + 1e-10 * np.eye(len(lengths))
    weights = np.linalg.solve(cosines, 1 / lengths) / lengths
    return (weights / weights.sum()).tolist()


def _weighted_sum(values: str, weights: list[float]) -> Column:
    # As an array the weights stay out of the generated code, which each pass can then reuse.
    listed = ", ".join(f"{weight}D" for weight in weights)
    terms = f"transform(array({listed}), (weight, age) -> weight * {values}[age])"
    return F.expr(f"aggregate({terms}, 0D, (total, term) -> total + term)")
