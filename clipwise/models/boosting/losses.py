"""Loss derivatives for a block of distinct feature rows with their label counts.

Derivatives are packed into complex numbers, with the gradient as the real part and the Hessian as
the imaginary part, so every sum, difference and shuffle handles both at once.
"""

import math

import numpy as np

from clipwise.models.boosting.settings import EXPONENTIAL, LOG_LOSS, SQUARED_ERROR

_MAX_EXPONENT = 300


def compute_base_margin(loss: str, positives: int, negatives: int) -> float:
    """Return the optimal constant margin for log loss or squared error, and 0 for other losses."""
    if loss == LOG_LOSS:
        return math.log(max(positives, 0.5) / max(negatives, 0.5))
    return positives / max(positives + negatives, 1) if loss == SQUARED_ERROR else 0.0


def derivatives(loss: str, margin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the gradient and Hessian of a pointwise loss at each margin.

    ``counts`` holds the positive and negative label counts, in that order.
    """
    positives, negatives = counts
    if loss == EXPONENTIAL:
        return (1j - 1) * positives * _clipped_exp(-margin) + (
            1j + 1
        ) * negatives * _clipped_exp(margin)
    totals = positives + negatives
    prediction = margin if loss == SQUARED_ERROR else 1 / (1 + _clipped_exp(-margin))
    result = np.empty(len(margin), complex)
    result.real = totals * prediction - positives
    result.imag = (
        totals if loss == SQUARED_ERROR else totals * prediction * (1 - prediction)
    )
    return result


def _clipped_exp(exponent: np.ndarray) -> np.ndarray:
    return np.exp(np.minimum(exponent, _MAX_EXPONENT))
