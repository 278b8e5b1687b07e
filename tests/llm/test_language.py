import random

import numpy as np
import pytest
from tallyhouse.llm.ftrl import Ftrl, fit_temperature, softmax

# Syllables for three synthetic languages; the last is the minority class.
SYLLABLES = {"aa": "ka lo mi ren tu", "bb": "ak ol im ner ut", "cc": "가 나 다 ра бо"}


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    model = Ftrl(203, 3, l1=1.0)
    for label in rng.integers(3, size=600):
        model.learn(
            np.array([label, *rng.choice(200, 4, replace=False) + 3]),
            np.full(5, 0.4, np.float32),
            label,
        )
    weights = model.weights()
    assert (
        list(weights[:3].argmax(axis=1)) == [0, 1, 2]
        and np.mean(weights[3:] == 0) > 0.95
    )


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(scale=6, size=(5000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits / 3)])
    assert fit_temperature(logits, labels) == pytest.approx(3, rel=0.1)
