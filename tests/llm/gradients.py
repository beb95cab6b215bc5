"""Gradient checking of backpropagation against finite differences."""

import numpy as np
import pytest


def assert_gradients_correct(forward, weights, targets):
    """Check ``forward(weights).gradients`` against finite differences of the mean cross-entropy of its ``scores``."""
    rng = np.random.default_rng(0)
    weights = {name: rng.normal(0, 0.2, value.shape) for name, value in weights.items()}

    def compute_loss(name, delta):
        scores = forward(weights | {name: weights[name] + delta}).scores
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    gradients = forward(weights).gradients(targets)
    for name in weights:
        step = rng.normal(0, 1e-6, weights[name].shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradients[name] * step).sum() == pytest.approx(
            central_difference, rel=1e-4
        ), name
