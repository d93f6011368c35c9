"""NumPy implementation of a bidirectional GRU (Cho et al. 2014) with attention pooling (Yang et al. 2016).

The network outputs one logit per window of word embeddings. Inputs have shape (words, windows, embedding_dim).
Internally, windows are the last axis so that each gate is contiguous in memory.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
# Backward pass: maps the output gradient to the weight gradients and the input gradient.
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]

DIRECTIONS = {"ahead": slice(None), "back": slice(None, None, -1)}


def initialise_weights(
    embedding_dim: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights for inputs of size ``embedding_dim`` and ``hidden_size`` units per direction."""
    shapes = {
        "attention": (hidden_size, 2 * hidden_size),
        "query": (hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {"bias": np.zeros(1)}
    for name in DIRECTIONS:
        shapes |= {
            f"{name}_input": (3 * hidden_size, embedding_dim),
            f"{name}_state": (3 * hidden_size, hidden_size),
        }
        weights[f"{name}_bias"] = np.zeros((3 * hidden_size, 1))
    weights |= {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, training: bool = False
) -> tuple[np.ndarray, Backward]:
    """Return each window's logit, pooled where ``mask`` is true, and a backward function valid only if ``training``."""
    layer_outputs = [
        _run_recurrent_layer(weights, name, inputs[order], training)
        for name, order in DIRECTIONS.items()
    ]
    states = np.concatenate(
        [
            output[order]
            for (output, _), order in zip(layer_outputs, DIRECTIONS.values())
        ],
        axis=1,
    )
    keys = np.tanh(weights["attention"] @ states)
    scores = np.where(mask, weights["query"] @ keys, -np.inf)
    attention_weights = np.exp(scores - scores.max(axis=0))
    attention_weights /= attention_weights.sum(axis=0)
    pooled = np.einsum("tn,thn->hn", attention_weights, states)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_pooled = np.outer(weights["output"], d_logits)
        d_scores = attention_weights * np.einsum(
            "hn,thn->tn", d_pooled, states - pooled
        )
        d_keys = d_scores[:, None] * weights["query"][:, None] * (1 - keys**2)
        d_states = (
            attention_weights[:, None] * d_pooled + weights["attention"].T @ d_keys
        )
        gradients = {
            "bias": d_logits.sum(keepdims=True),
            "output": pooled @ d_logits,
            "query": np.einsum("tn,tkn->k", d_scores, keys),
            "attention": (d_keys @ states.mT).sum(axis=0),
        }
        d_inputs = np.zeros_like(inputs)
        for (_, layer_backward), order, d_output in zip(
            layer_outputs, DIRECTIONS.values(), np.split(d_states, 2, axis=1)
        ):
            layer_gradients, d_layer_inputs = layer_backward(d_output[order])
            gradients |= layer_gradients
            d_inputs += d_layer_inputs[order]
        return gradients, d_inputs

    return weights["output"] @ pooled + weights["bias"], backward


def _run_recurrent_layer(
    weights: Weights, direction: str, inputs: np.ndarray, training: bool
) -> tuple[np.ndarray, Backward]:
    input_weights, state_weights, bias = (
        weights[f"{direction}_{suffix}"] for suffix in ("input", "state", "bias")
    )
    seq_len, batch_size, _ = inputs.shape
    hidden_size = state_weights.shape[1]
    states = np.zeros((seq_len + 1, hidden_size, batch_size), inputs.dtype)
    activations = []
    for step in range(seq_len):
        input_proj = input_weights @ inputs[step].T + bias
        state_proj = state_weights @ states[step]
        gates = sigmoid(input_proj[: 2 * hidden_size] + state_proj[: 2 * hidden_size])
        update, reset, recurrent_term = (
            gates[:hidden_size],
            gates[hidden_size:],
            state_proj[2 * hidden_size :],
        )
        candidate = np.tanh(input_proj[2 * hidden_size :] + reset * recurrent_term)
        states[step + 1] = states[step] + update * (candidate - states[step])
        if training:
            activations.append((update, reset, recurrent_term, candidate))

    def backward(d_states: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_input_proj, d_state_proj = np.empty(
            (2, seq_len, 3 * hidden_size, batch_size), inputs.dtype
        )
        d_state = np.zeros_like(states[0])
        for step, (update, reset, recurrent_term, candidate) in reversed(
            list(enumerate(activations))
        ):
            d_state += d_states[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - states[step]) * update * (1 - update)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_input_proj[step] = np.concatenate([d_update, d_reset, d_candidate])
            d_state_proj[step] = np.concatenate(
                [d_update, d_reset, d_candidate * reset]
            )
            d_state = d_state * (1 - update) + state_weights.T @ d_state_proj[step]
        gradients = {
            f"{direction}_input": (d_input_proj @ inputs).sum(axis=0),
            f"{direction}_state": (d_state_proj @ states[:-1].mT).sum(axis=0),
            f"{direction}_bias": d_input_proj.sum(axis=(0, 2))[:, None],
        }
        return gradients, d_input_proj.mT @ input_weights

    return states[1:], backward


class Adam:
    """Adam optimiser (Kingma and Ba 2015). Updates weights in place using running moments of the gradients."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._moments = {}
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimisation step using ``gradients``."""
        self._steps += 1
        for name, gradient in gradients.items():
            mean, mean_sq = self._moments.get(name, (0.0, 0.0))
            mean, mean_sq = self._moments[name] = (
                0.9 * mean + 0.1 * gradient,
                0.99 * mean_sq + 0.01 * gradient**2,
            )
            rms = np.sqrt(mean_sq / (1 - 0.99**self._steps)) + 1e-8
            self._weights[name] -= learning_rate * mean / (1 - 0.9**self._steps) / rms
