"""Batched Newton's method solver for fitting many logistic regressions at once.

Arrays have one entry per model along their first axis. A model's coefficients are its intercept
followed by its feature weights. The solver handles only the small-matrix operations and delegates
passes over the data to an ``Objective``.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Feature quantiles used for robust scaling.
QUANTILES = (0.0, 0.1, 0.5, 0.9, 1.0)

MAX_PASSES = 200

# Maps coefficients for scaled features to the mean log loss, its gradient and its Hessian.
Objective = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


class Scaling(NamedTuple):
    """Feature scaling parameters, applied as ``(value - centre) / spread``."""

    centre: np.ndarray
    spread: np.ndarray


def fit_robust_scaling(quantiles: np.ndarray) -> Scaling:
    """Compute quantile-based scaling so that a few outliers cannot dominate a feature's scale."""
    minimum, p10, median, p90, maximum = np.moveaxis(quantiles, -1, 0)
    spread = np.where(p90 > p10, p90 / 2 - p10 / 2, maximum / 2 - minimum / 2)
    return Scaling(median, np.where(spread > 0, spread, 1.0))


def minimise(
    objective: Objective, scaling: Scaling, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the objective and return each model's unscaled coefficients and loss.

    Intercepts start at ``log_odds``. A step that increases the loss is halved and retried on the
    next pass. Separable classes have no finite optimum, but the same stopping criterion applies:
    the fit ends once the remaining improvement is negligible.
    """
    coefs = np.column_stack([log_odds, np.zeros_like(scaling.centre)])
    loss, gradient, hessian = objective(coefs)
    step = _newton_step(gradient, hessian)

    for _ in range(MAX_PASSES):
        # An outlier can shrink the predicted loss reduction long before the gradient nears zero.
        is_active = ((gradient * step).sum(axis=1) > 1e-8) | (
            abs(gradient).max(axis=1) > 1e-5
        )
        if not (is_active & (coefs - step != coefs).any(axis=1)).any():
            break
        new_loss, new_gradient, hessian = objective(coefs - step)
        accepted = is_active & (new_loss <= loss + 1e-13)
        coefs[accepted] -= step[accepted]
        loss[accepted], gradient[accepted] = new_loss[accepted], new_gradient[accepted]
        step = np.where(
            accepted[:, None], _newton_step(new_gradient, hessian), step / 2
        )
    else:
        raise RuntimeError(f"A logistic fit has not converged in {MAX_PASSES} passes.")

    weights = coefs[:, 1:] / scaling.spread
    return (
        np.column_stack(
            [coefs[:, 0] - (weights * scaling.centre).sum(axis=1), weights]
        ),
        loss,
    )


def fit_in_memory(
    features: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit one model from label counts per distinct feature row; return coefficients and loss."""
    scaling = fit_robust_scaling(
        np.quantile(features, QUANTILES, axis=0, method="lower").T[None]
    )
    num_examples = positives.sum() + negatives.sum()
    pos_weights = positives / num_examples
    neg_weights = negatives / num_examples

    def objective(coefs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        margin = design @ coefs[0]
        pos_loss = np.logaddexp(0, -margin)
        neg_loss = np.logaddexp(0, margin)
        pos_prob = np.exp(-pos_loss)
        neg_prob = np.exp(-neg_loss)
        loss = pos_weights @ pos_loss + neg_weights @ neg_loss
        gradient = (neg_weights * pos_prob - pos_weights * neg_prob) @ design
        hessian = (
            design.T * ((pos_weights + neg_weights) * pos_prob * neg_prob)
        ) @ design
        return np.array([loss]), gradient[None], hessian[None]

    with np.errstate(over="ignore", invalid="ignore"):
        scaled_features = (features - scaling.centre) / scaling.spread
        design = np.column_stack([np.ones(len(features)), scaled_features])
        coefs, loss = minimise(
            objective, scaling, np.log([pos_weights.sum() / neg_weights.sum()])
        )
    return coefs[0], loss[0]


def _newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Compute each model's Newton step, or a zero step if its gradient or Hessian is not finite.

    The pseudo-inverse handles constant and collinear features.
    """
    is_finite = np.isfinite(hessian).all(axis=(1, 2)) & np.isfinite(gradient).all(
        axis=1
    )
    gradient = np.where(is_finite[:, None], gradient, 0)
    hessian = np.where(is_finite[:, None, None], hessian, 0)

    scale = np.sqrt(np.diagonal(hessian, axis1=1, axis2=2))
    scale = np.where(scale > 0, scale, 1)
    scaled_hessian = hessian / scale[:, :, None] / scale[:, None, :]
    inverse = np.linalg.pinv(scaled_hessian, rcond=1e-12, hermitian=True)
    return np.einsum("mij,mj->mi", inverse, gradient / scale) / scale
