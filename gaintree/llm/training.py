"""Shared training utilities for the small classifiers: bounded sampling and an optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, desc, lit

from gaintree.llm.columns import unit_hash


def balanced_sample(df: DataFrame, max_rows: int, *columns: Column | str) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows with a non-null ``label``, roughly class-balanced.

    Sampling uses a hash of ``id``, so it is independent of partitioning, and only sampled rows are
    shuffled. The result contains ``columns``, ``label``, ``draw`` (the hash value it is sorted by)
    and ``weight`` (the number of input rows that each sampled row represents).
    """
    labelled = df.where("label IS NOT NULL")
    class_counts = (
        labelled.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .limit(max_rows)
    )
    class_counts = dict(class_counts.collect())
    weight_entries = [
        lit(x)
        for label, n in class_counts.items()
        for x in (label, max(1.0, n * len(class_counts) / max_rows))
    ]
    weight = create_map(*weight_entries)[col("label")] if class_counts else lit(1.0)
    weighted = labelled.withColumns({"draw": unit_hash(col("id")), "weight": weight})
    sample = (
        weighted.where("draw * weight < 1")
        .distinct()
        .select(*columns, "label", "draw", "weight")
    )
    return sample.orderBy("draw", "label").limit(max_rows)


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -x))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS. ``objective`` returns (value, gradient)."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_steps):
        direction = -_lbfgs_direction(gradient, history)
        for n_backtracks in range(30):
            step = direction * 0.5**n_backtracks
            new_value, new_gradient = objective(x + step)
            if new_value <= value + 1e-4 * np.vdot(gradient, step):
                break
        if value - new_value <= 1e-7 * abs(value):
            break
        if np.vdot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient
    return x


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / max(1.0, float(np.linalg.norm(gradient)))
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(np.vdot(step, result) / np.vdot(step, grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= np.vdot(step, grad_delta) / np.vdot(grad_delta, grad_delta)
    for step, grad_delta in history:
        result += (
            alphas.pop() - np.vdot(grad_delta, result) / np.vdot(step, grad_delta)
        ) * step
    return result
