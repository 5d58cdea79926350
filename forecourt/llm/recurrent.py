"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape ``(steps, windows, features)``. Internally, the two directions are stacked and windows are the last
axis, so that each gate is one contiguous block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardPass(NamedTuple):
    """One logit per window, plus the activations cached for the backward pass."""

    logits: np.ndarray
    attention: np.ndarray
    outputs: np.ndarray
    states: np.ndarray
    steps: list[tuple[np.ndarray, ...]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(
    rng: np.random.Generator, input_dim: int, hidden_dim: int
) -> Weights:
    """Initialize random weights for ``hidden_dim`` units per direction. Gate order is update, reset, candidate."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_dim, input_dim),
        "recurrent": sample_normal(2, 3 * hidden_dim, hidden_dim) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_dim, 1), np.float32),
        "attention": sample_normal(2 * hidden_dim),
        "output": sample_normal(2 * hidden_dim),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, inputs: np.ndarray, training: bool = False
) -> ForwardPass:
    """Run the GRU over each window in both directions and apply attention pooling to the hidden states."""
    seq_len, num_windows, _ = inputs.shape
    hidden_dim = weights["recurrent"].shape[2]
    states = np.zeros((seq_len + 1, 2, hidden_dim, num_windows), inputs.dtype)
    step_cache = []
    for step in range(seq_len):
        step_input = inputs[[step, seq_len - 1 - step]]
        input_proj = (
            weights["input"] @ step_input.transpose(0, 2, 1) + weights["gate_bias"]
        )
        hidden_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(
            input_proj[:, : 2 * hidden_dim] + hidden_proj[:, : 2 * hidden_dim]
        )
        update = gates[:, :hidden_dim]
        reset = gates[:, hidden_dim:]
        candidate_proj = hidden_proj[:, 2 * hidden_dim :]
        candidate = np.tanh(input_proj[:, 2 * hidden_dim :] + reset * candidate_proj)
        np.add(states[step], update * (candidate - states[step]), out=states[step + 1])
        if training:
            step_cache.append((step_input, update, reset, candidate_proj, candidate))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores = weights["attention"] @ outputs
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (weights["output"] @ outputs)).sum(axis=0) + weights[
        "output_bias"
    ]
    return ForwardPass(logits, attention, outputs, states, step_cache)


def backward(
    weights: Weights, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` through a training-mode forward pass and return the weight and input gradients."""
    seq_len = len(cache.steps)
    hidden_dim = weights["recurrent"].shape[2]
    d_step_logits = cache.attention * d_logits
    d_scores = d_step_logits * (
        weights["output"] @ cache.outputs - (cache.logits - weights["output_bias"])
    )
    gradients = {
        name: np.zeros_like(weights[name])
        for name in ("input", "recurrent", "gate_bias")
    } | {
        "attention": np.einsum("tw,thw->h", d_scores, cache.outputs),
        "output": np.einsum("tw,thw->h", d_step_logits, cache.outputs),
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_outputs = (
        weights["output"][:, None] * d_step_logits[:, None]
        + weights["attention"][:, None] * d_scores[:, None]
    )
    d_states = np.stack(
        [d_outputs[:, :hidden_dim], d_outputs[::-1, hidden_dim:]], axis=1
    )

    d_inputs = np.zeros(
        (seq_len, len(d_logits), weights["input"].shape[2]), d_states.dtype
    )
    d_prev_state = np.zeros_like(d_states[0])
    for step in reversed(range(seq_len)):
        step_input, update, reset, candidate_proj, candidate = cache.steps[step]
        d_state = d_states[step] + d_prev_state
        prev_state = cache.states[step]
        d_candidate = d_state * update * (1 - candidate * candidate)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        gradients["input"] += d_input_proj @ step_input
        gradients["recurrent"] += d_hidden_proj @ prev_state.transpose(0, 2, 1)
        gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_forward_input, d_reverse_input = (
            d_input_proj.transpose(0, 2, 1) @ weights["input"]
        )
        d_inputs[step] += d_forward_input
        d_inputs[seq_len - 1 - step] += d_reverse_input
        d_prev_state = (
            d_state * (1 - update)
            + weights["recurrent"].transpose(0, 2, 1) @ d_hidden_proj
        )
    return gradients, d_inputs


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with the paper's default decay rates."""

    def __init__(self, learning_rate: float) -> None:
        self._rate, self._steps = learning_rate, 0
        self._means: Weights = {}
        self._squares: Weights = {}

    def step(self, weights: Weights, gradients: Weights) -> None:
        """Update the weights in place, skipping any without a gradient."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name] = (
                0.9 * self._means.get(name, 0) + 0.1 * gradient
            )
            second_moment = self._squares[name] = (
                0.999 * self._squares.get(name, 0) + 0.001 * gradient * gradient
            )
            weights[name] -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
