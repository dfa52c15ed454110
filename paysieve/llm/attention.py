"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Labels apply to bags, not to individual instances. For an instance with features x:

    h = relu(x E + e)                                   instance embedding
    a = softmax((tanh(h V) * sigmoid(h U)) w)           attention weight within the bag
    p = sigmoid((sum of a h) c + b)                     bag score

Instances from multiple bags are stacked in one matrix; bag `i` is rows `bounds[i]:bounds[i + 1]`.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from paysieve.llm.arrays import sizes_to_bounds, get_segment_ids, concat_ranges

_ADAM_BETAS = (0.9, 0.999)


class ForwardPass(NamedTuple):
    """Intermediate activations and output `scores` of a forward pass."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    """Gated attention model with parameters E, e, V, U, w, c and b, in field order."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray

    @classmethod
    def random(
        cls, input_dim: int, width: int, rng: np.random.Generator
    ) -> GatedAttention:
        def init(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        attention_dim = width // 2
        bias = np.zeros(width, np.float32)
        attention = (
            init(width, attention_dim),
            init(width, attention_dim),
            init(attention_dim),
        )
        return cls(
            init(input_dim, width),
            bias,
            *attention,
            init(width),
            np.zeros(1, np.float32),
        )

    def forward(self, instances: np.ndarray, bounds: np.ndarray) -> ForwardPass:
        """Run a forward pass to score each bag. Bags must be non-empty."""
        bag_ids = get_segment_ids(bounds)
        bag_starts = bounds[:-1]
        encoded = np.maximum(instances @ self.encoder + self.encoder_bias, 0)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        energy = (content * gate) @ self.attention
        attention = np.exp(energy - np.maximum.reduceat(energy, bag_starts)[bag_ids])
        attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        scores = _sigmoid(pooled @ self.classifier + self.classifier_bias)
        return ForwardPass(encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, instances: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Compute the gradient of the mean bag cross-entropy with respect to each parameter."""
        bag_ids = get_segment_ids(bounds)
        fwd = self.forward(instances, bounds)
        d_logit = (fwd.scores - labels) / len(labels)
        d_instance = d_logit[bag_ids] * fwd.attention
        d_energy = d_instance * ((fwd.encoded - fwd.pooled[bag_ids]) @ self.classifier)
        d_product = np.outer(d_energy, self.attention)
        d_content = d_product * fwd.gate * (1 - fwd.content**2)
        d_gate = d_product * fwd.content * fwd.gate * (1 - fwd.gate)
        d_encoded = (fwd.encoded > 0) * (
            np.outer(d_instance, self.classifier)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        return GatedAttention(
            encoder=instances.T @ d_encoded,
            encoder_bias=d_encoded.sum(axis=0),
            content=fwd.encoded.T @ d_content,
            gate=fwd.encoded.T @ d_gate,
            attention=d_energy @ (fwd.content * fwd.gate),
            classifier=d_logit @ fwd.pooled,
            classifier_bias=d_logit.sum(keepdims=True),
        )


def train(
    instances: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    *,
    seed: int,
    width: int = 32,
    steps: int = 1500,
    bags_per_step: int = 64,
    learning_rate: float = 0.01,
    l2_penalty: float = 1e-4,
) -> GatedAttention:
    """Train with Adam on random mini-batches of bags.

    If there are no bags, return a model with all-zero weights that always scores 0.5.
    """
    rng = np.random.default_rng(seed)
    model = GatedAttention.random(instances.shape[1], width, rng)
    if not len(labels):
        return GatedAttention(*map(np.zeros_like, model))

    sizes, (beta1, beta2) = np.diff(bounds), _ADAM_BETAS
    moments = [np.zeros((2, *weights.shape), np.float32) for weights in model]
    for step in range(1, steps + 1):
        bag_ids = rng.choice(
            len(labels), min(bags_per_step, len(labels)), replace=False
        )
        batch = instances[concat_ranges(bounds[bag_ids], sizes[bag_ids])].astype(
            np.float32
        )
        gradients = model.gradients(
            batch, sizes_to_bounds(sizes[bag_ids]), labels[bag_ids]
        )
        lr = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - beta2**step) ** 0.5
            / (1 - beta1**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            model, gradients, moments
        ):
            gradient += l2_penalty * weights
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            weights -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
