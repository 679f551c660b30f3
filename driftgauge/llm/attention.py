"""Gated attention pooling for multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A *bag* has one label and one or more instances. Bags are passed as a feature matrix of all
instances, ordered by bag, together with the number of instances in each bag.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from driftgauge.llm.arrays import enumerate_runs, lengths_to_offsets

_HIDDEN_UNITS = 24
_ATTENTION_UNITS = 12
_TRAINING_STEPS = 800
_BAGS_PER_STEP = 256
_LEARNING_RATE = 0.01
_WEIGHT_PENALTY = 1e-3
_MIN_FEATURE_SCALE = 0.1
_ADAM_DECAYS = (0.9, 0.999)


class Activations(NamedTuple):
    """Forward-pass activations. The first five fields are per instance and the last two are per bag."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    """Gated attention model, holding the feature standardisation parameters and learned weights keyed by name."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        seed: int = 0,
    ) -> "AttentionNetwork":
        """Minimise bag-level log loss with Adam. With no training bags, the network scores everything 0.5."""
        rng = np.random.default_rng(seed)
        num_features = features.shape[1]
        if not len(bag_sizes):
            return cls(
                np.zeros(num_features),
                np.ones(num_features),
                _init_weights(num_features, rng),
            )
        scale = np.maximum(features.std(axis=0, dtype=np.float64), _MIN_FEATURE_SCALE)
        network = cls(
            features.mean(axis=0, dtype=np.float64),
            scale,
            _init_weights(num_features, rng),
        )

        starts = lengths_to_offsets(bag_sizes)
        first_moments = dict.fromkeys(network.weights, 0.0)
        second_moments = dict.fromkeys(network.weights, 0.0)
        beta1, beta2 = _ADAM_DECAYS
        for step in range(1, _TRAINING_STEPS + 1):
            batch = rng.choice(
                len(bag_sizes), min(_BAGS_PER_STEP, len(bag_sizes)), replace=False
            )
            bag_indices, positions = enumerate_runs(bag_sizes[batch])
            gradients = network.gradients(
                features[starts[batch][bag_indices] + positions],
                bag_sizes[batch],
                labels[batch],
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / (_TRAINING_STEPS + 1))
                * np.sqrt(1 - beta2**step)
                / (1 - beta1**step)
            )
            for name, weight in network.weights.items():
                gradient = gradients[name] + _WEIGHT_PENALTY * weight
                first_moments[name] = (
                    beta1 * first_moments[name] + (1 - beta1) * gradient
                )
                second_moments[name] = (
                    beta2 * second_moments[name] + (1 - beta2) * gradient**2
                )
                weight -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
        return network

    def forward(self, features: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        """Encode the instances, pool each bag with softmax attention, and score the pooled vectors."""
        weights = self.weights
        starts = lengths_to_offsets(bag_sizes)[:-1]
        inputs = (features - self.centre) / self.spread
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        attn_logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, starts).repeat(bag_sizes)
        )
        attention /= np.add.reduceat(attention, starts).repeat(bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(inputs, encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean log loss with respect to each weight."""
        weights = self.weights
        inputs, encoded, content, gate, attention, pooled, scores = self.forward(
            features, bag_sizes
        )
        d_logits = (scores - labels) / len(labels)
        weighted_d_logits = attention * d_logits.repeat(bag_sizes)
        d_attn_logits = weighted_d_logits * (
            encoded @ weights["output"] - (pooled @ weights["output"]).repeat(bag_sizes)
        )
        d_gated = np.outer(d_attn_logits, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = np.outer(weighted_d_logits, weights["output"])
        d_encoded += d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_encoder = d_encoded * (1 - encoded**2)
        return {
            "encoder": inputs.T @ d_encoder,
            "encoder_bias": d_encoder.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_attn_logits @ (content * gate),
            "output": d_logits @ pooled,
            "output_bias": d_logits.sum(keepdims=True),
        }


def _init_weights(num_features: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(scale=0.5 / np.sqrt(shape[0]), size=shape)

    return {
        "encoder": sample_normal(num_features, _HIDDEN_UNITS),
        "encoder_bias": np.zeros(_HIDDEN_UNITS),
        "content": sample_normal(_HIDDEN_UNITS, _ATTENTION_UNITS),
        "gate": sample_normal(_HIDDEN_UNITS, _ATTENTION_UNITS),
        "attention": sample_normal(_ATTENTION_UNITS),
        "output": np.zeros(_HIDDEN_UNITS),
        "output_bias": np.zeros(1),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
