"""Sparse multinomial logistic regression trained with FTRL-Proximal and calibrated by temperature scaling.

See McMahan et al., "Ad click prediction: a view from the trenches" (2013), and Guo et al., "On calibration of
modern neural networks" (2017).
"""

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Ftrl:
    """Online learner with per-coordinate learning rates. ``l1`` induces sparsity, and ``l2`` shrinks the weights."""

    def __init__(
        self,
        features: int,
        classes: int,
        rate: float = 2.0,
        l1: float = 0.01,
        l2: float = 0.01,
    ):
        self._rate, self._l1, self._l2 = rate, l1, l2
        self._sums = np.zeros((features, classes), np.float32)
        self._norms = np.zeros((features, classes), np.float32)

    def weights(self) -> np.ndarray:
        return self._leader(self._sums, self._norms)

    def learn(
        self, feature_indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the model with one example. ``feature_indices`` must not contain duplicates."""
        sums = self._sums.take(feature_indices, axis=0)
        norms = self._norms.take(feature_indices, axis=0)
        weights = self._leader(sums, norms)
        errors = softmax(values @ weights)
        errors[label] -= 1
        gradient = values[:, None] * errors
        new_norms = np.sqrt(norms * norms + gradient * gradient)
        self._sums[feature_indices] = (
            sums + gradient - (new_norms - norms) / self._rate * weights
        )
        self._norms[feature_indices] = new_norms

    def _leader(self, sums: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative linearized loss plus the regularization terms."""
        return (sums.clip(-self._l1, self._l1) - sums) / (
            (0.1 + norms) / self._rate + self._l2
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximizes the likelihood of the held-out labels, or 1 if there are none.

    Labels are smoothed as in Platt scaling; otherwise a sample with no errors would drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    observed_logit_sum = (
        (1 - smoothing) * logits[np.arange(len(labels)), labels]
        + smoothing * logits.mean(axis=1)
    ).sum()
    # The loss is convex in the inverse temperature and minimized where the expected logit equals the observed one.
    low, high = 1e-2, 1e2
    for _ in range(40):
        mid = (low * high) ** 0.5
        low, high = (
            (mid, high)
            if (softmax(logits / mid) * logits).sum() > observed_logit_sum
            else (low, mid)
        )
    return float(low)
