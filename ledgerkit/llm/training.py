"""Shared training utilities: bounded sampling of labelled texts and a small L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.columns import quoted_col, as_valid_text

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_columns: Sequence[str],
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample at most ``max_rows`` texts as ``id``, ``text`` and an array of 0/1 ``labels``.

    The ids with the lowest hashes are selected, so the sample does not depend on the partitioning.
    It is drawn from the labels, so that the corpus is only scanned, never shuffled. Rows with a
    null id or a label other than 0 or 1 are ignored. Duplicate ids are resolved by taking the
    maximum label array and the maximum text in sort order.
    """
    values = F.array(*(quoted_col(name).try_cast("double") for name in label_columns))
    valid_labels = labels.select(
        quoted_col(id_column).alias("id"), values.alias("labels")
    ).filter("id IS NOT NULL AND forall(labels, label -> label IN (0, 1))")
    sampled_labels = valid_labels.orderBy(F.xxhash64("id"), "id", "labels").limit(
        max_rows
    )
    texts = docs.select(
        quoted_col(id_column).alias("id"), as_valid_text(text_column).alias("text")
    )
    return (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id")
        .agg(F.max("text").alias("text"), F.max("labels").alias("labels"))
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def log_loss(log_odds: np.ndarray, y_true: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's logistic loss and its derivative with respect to the log odds."""
    return np.logaddexp(0, log_odds) - y_true * log_odds, sigmoid(log_odds) - y_true


def minimize(
    objective: Objective,
    x0: np.ndarray,
    max_iterations: int = 150,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Find the minimiser of a smooth function by L-BFGS, given its value and gradient."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=12)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(x + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 1e-12:
            history.append((step, grad_diff))
        improvement, x, (value, gradient) = value - trial[0], x + step, trial
        if improvement <= tolerance * max(abs(value), 1):
            break
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
