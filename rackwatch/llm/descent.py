"""Gradient-based optimizers for small models fitted on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np


def minimise_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    init_params: np.ndarray,
    n_steps: int,
    rate: float,
    floor: np.ndarray | float = -np.inf,
    epsilon: float = 1.0,
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015), clipping parameters to the lower bound `floor`.

    Parameters with gradients well below `epsilon`, such as for features seen in one or two examples, update slowly.
    """
    params = init_params.astype(float)
    grad_avg = np.zeros(len(init_params))
    grad_sq_avg = np.zeros(len(init_params))
    for step in range(1, n_steps + 1):
        grad = grad_fn(params)
        grad_avg += 0.2 * (grad - grad_avg)
        grad_sq_avg += 0.1 * (grad**2 - grad_sq_avg)
        params -= (
            rate
            * grad_avg
            / (1 - 0.8**step)
            / (np.sqrt(grad_sq_avg / (1 - 0.9**step)) + epsilon)
        )
        np.maximum(params, floor, out=params)
    return params


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    init_params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a smooth, strictly convex function with L-BFGS (Liu and Nocedal, 1989).

    `objective` returns the loss and its gradient.
    """
    params, (loss, grad) = init_params, objective(init_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iter):
        if np.abs(grad).max() < 1e-3:
            break
        direction, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction -= alphas[-1] * grad_delta
        param_delta, grad_delta = (
            history[-1] if history else (grad / np.linalg.norm(grad), grad)
        )
        direction *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta
        for step in (direction / 2**n_backtracks for n_backtracks in range(10)):
            new_loss, new_grad = objective(params + step)
            if new_loss < loss:
                break
        else:
            break
        history.append((step, new_grad - grad))
        params = params + step
        loss = new_loss
        grad = new_grad
    return params
