"""A gated-attention multiple-instance classifier for bags of passages (Ilse, Tomczak and Welling, 2018).

Each passage is encoded as ``h = tanh(W x + b)``. Its attention weight is the softmax, over its bag, of
``w . (tanh(V h) * sigmoid(U h))``, and a logistic output layer scores the weighted sum of the
encodings. The model is trained end to end from one label per bag.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cinetally.llm.arrays import counts_to_offsets
from cinetally.llm.passages import PassageBags

ENCODING_WIDTH = 32
ATTENTION_WIDTH = 16
BAGS_PER_STEP = 64
LEARNING_RATE = 0.01
WEIGHT_PENALTY = 1e-3
# Prevents standardisation from over-amplifying features with near-zero variance in the training data.
_MIN_SCALE = 0.1


class _ForwardPass(NamedTuple):
    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class GatedAttention:
    """A gated-attention network. An unfitted model scores every bag 0.5. Bags must be non-empty."""

    def __init__(self, num_features: int, seed: int):
        self._random = np.random.default_rng(seed)
        self._centre = np.zeros(num_features)
        self._scale = np.ones(num_features)
        random_init_shapes = {
            "encoder": (num_features, ENCODING_WIDTH),
            "content": (ENCODING_WIDTH, ATTENTION_WIDTH),
            "gate": (ENCODING_WIDTH, ATTENTION_WIDTH),
            "attention": (ATTENTION_WIDTH,),
        }
        zero_init_sizes = {
            "encoder_bias": ENCODING_WIDTH,
            "output": ENCODING_WIDTH,
            "output_bias": 1,
        }
        self.weights = {
            name: self._random.normal(0, shape[0] ** -0.5, shape)
            for name, shape in random_init_shapes.items()
        }
        self.weights |= {name: np.zeros(size) for name, size in zero_init_sizes.items()}

    def forward(self, bags: PassageBags) -> _ForwardPass:
        """Return the activations of every layer, including per-passage ``attention`` and per-bag ``scores``."""
        weights = self.weights
        bag_offsets = counts_to_offsets(bags.sizes)[:-1]
        inputs = (bags.features - self._centre) / self._scale
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, bag_offsets), bags.sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, bag_offsets), bags.sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_offsets)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return _ForwardPass(inputs, encoded, content, gate, attention, pooled, scores)

    def gradients(self, bags: PassageBags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each entry in ``weights``."""
        weights = self.weights
        inputs, encoded, content, gate, attention, pooled, scores = self.forward(bags)
        d_output = (scores - labels) / len(labels)
        d_pooled = np.repeat(np.outer(d_output, weights["output"]), bags.sizes, axis=0)
        d_logits = attention * (
            d_pooled * (encoded - np.repeat(pooled, bags.sizes, axis=0))
        ).sum(axis=1)
        d_gated = np.outer(d_logits, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_encoder = d_encoded * (1 - encoded**2)
        return {
            "encoder": inputs.T @ d_encoder,
            "encoder_bias": d_encoder.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": (content * gate).T @ d_logits,
            "output": pooled.T @ d_output,
            "output_bias": d_output.sum(keepdims=True),
        }

    def fit(self, bags: PassageBags, labels: np.ndarray, num_steps: int) -> None:
        """Train on 0/1 labels using Adam, with a learning rate that decays linearly towards zero."""
        self._centre = bags.features.mean(axis=0, dtype=np.float64)
        self._scale = np.maximum(bags.features.std(axis=0), _MIN_SCALE)
        first_moment = dict.fromkeys(self.weights, 0.0)
        second_moment = dict.fromkeys(self.weights, 0.0)
        for step in range(1, num_steps + 1):
            batch_indices = self._random.integers(len(labels), size=BAGS_PER_STEP)
            step_size = (
                LEARNING_RATE
                * (1 - (step - 1) / num_steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(
                bags.take(batch_indices), labels[batch_indices]
            ).items():
                if not name.endswith("bias"):
                    gradient += WEIGHT_PENALTY * self.weights[name]
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
                self.weights[name] -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )
