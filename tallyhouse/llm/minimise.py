"""Limited-memory BFGS (L-BFGS) optimizer for models fitted on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimise(loss: Loss, x0: np.ndarray, tolerance: float) -> np.ndarray:
    """Minimise ``loss`` (value, gradient) until relative improvement is at most ``tolerance``."""
    x, (value, grad) = x0, loss(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    while True:
        step = -_newton_step(grad, history)
        while (trial := loss(x + step))[0] > value + 1e-4 * (grad @ step):
            step = step / 2
            if np.abs(step).max() < 1e-12:
                return x
        if step @ (grad_diff := trial[1] - grad) > 0:
            history.append((step, grad_diff))
        improvement, x, (value, grad) = value - trial[0], x + step, trial
        if not improvement > tolerance * abs(value):
            return x


def _newton_step(grad: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return grad / (np.linalg.norm(grad) or 1)
    result, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += step * (alpha - grad_diff @ result / (step @ grad_diff))
    return result
