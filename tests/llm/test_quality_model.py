"""Test the quality classifier's features and optimiser against reference implementations."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from chargetrace.llm.linear import minimize, sigmoid
from chargetrace.llm.quality import QualityModel
from chargetrace.llm.ragged import Ragged
from chargetrace.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    plain_hash,
    reference_hash_mix,
    generate_text,
)


def reference_probability(model, text):
    data = (text or "").encode()
    hashes = [plain_hash(word) for word in data.split()]
    feature_indices = [
        hashed >> 46
        for hashed in (
            *hashes,
            *(reference_hash_mix(3 * left + right) for left, right in pairwise(hashes)),
        )
    ]
    feature_indices += [
        int.from_bytes(data[i : i + 3], "little") * 0x9E3779B1 % 2**32 >> 14
        for i in range(len(data) - 2)
    ]
    return 1 / (
        1
        + math.exp(
            -model.bias
            - sum(model.weights[feature_indices]) / max(len(feature_indices), 1)
        )
    )


def test_probabilities_match_reference_scorer():
    model = QualityModel(np.random.default_rng(1).normal(0, 5, 1 << 18), 0.3)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab",
        *(generate_text(seed, 10 * seed) for seed in range(20)),
    ]
    data = Ragged.of_bytes(pa.array(texts))
    assert model.probabilities(data, Words.of(data)) == pytest.approx(
        [reference_probability(model, x) for x in texts]
    )


def test_optimiser_matches_newton_method_on_logistic_regression():
    rng = np.random.default_rng(2)
    features = rng.standard_normal((300, 6))
    labels = rng.random(300) < sigmoid(features @ rng.standard_normal(6))

    def loss_and_gradient(weights):
        margins = features @ weights
        return (np.logaddexp(0, margins) - labels * margins).sum(), features.T @ (
            sigmoid(margins) - labels
        )

    expected = np.zeros(6)
    for _ in range(20):
        expected -= np.linalg.solve(
            features.T
            * (sigmoid(features @ expected) * sigmoid(-features @ expected))
            @ features,
            loss_and_gradient(expected)[1],
        )
    assert minimize(loss_and_gradient, np.zeros(6), 60) == pytest.approx(
        expected, abs=1e-4
    )
