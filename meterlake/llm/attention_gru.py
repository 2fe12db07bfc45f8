"""A bidirectional GRU with attention pooling that outputs one logit per window of words.

``inputs`` has one row per distinct word. ``windows`` holds row indices with shape (position, window), padded with -1.
Arrays are laid out as (gate, direction, window, unit), so that both directions of all windows advance in one step.
"""

import numpy as np

Weights = dict[str, np.ndarray]

UPDATE, RESET, CANDIDATE = range(3)
# Negative enough to saturate a gate at zero or to mask a position out of the attention softmax.
CLOSED_GATE_LOGIT = -1e4


def init_weights(n_inputs: int, n_units: int, rng: np.random.Generator) -> Weights:
    def sample_normal(fan_in: int, *shape: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(n_inputs, 3, 2, n_inputs, n_units),
        "bias": np.zeros((3, 2, 1, n_units), np.float32),
        "recurrent": sample_normal(4 * n_units, 3, 2, n_units, n_units),
        # Two output heads per hidden state: its attention score and its contribution to the logit.
        "heads": sample_normal(2 * n_units, 2, n_units, 2),
        "offset": np.zeros(1, np.float32),
    }


def predict(
    weights: Weights, inputs: np.ndarray, windows: np.ndarray, batch_size: int
) -> np.ndarray:
    """Compute the logits of all windows in batches of ``batch_size``."""
    projected = _project_inputs(weights, inputs)
    logits = [np.zeros(0)]
    for start in range(0, windows.shape[1], batch_size):
        # Append a padding window: a batch of one would use a different matmul routine and round differently.
        padded = np.pad(
            windows[:, start : start + batch_size], ((0, 0), (0, 1)), constant_values=-1
        )
        logits.append(_forward_projected(weights, projected, padded)[:-1])
    return np.concatenate(logits)


def forward(
    weights: Weights, inputs: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, list]:
    """Run the forward pass, returning the logits and the tape of activations that ``backward`` needs."""
    tape = []
    return (
        _forward_projected(weights, _project_inputs(weights, inputs), windows, tape),
        tape,
    )


def _project_inputs(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Precompute the input projection for each gate. Each direction has a padding row, then one row per word."""
    n_units = weights["bias"].shape[-1]
    projected = np.zeros((3, 2, len(inputs) + 1, n_units), weights["bias"].dtype)
    projected[UPDATE, :, 0] = CLOSED_GATE_LOGIT
    np.matmul(inputs, weights["input"], out=projected[:, :, 1:])
    projected += weights["bias"]
    return projected.reshape(3, -1, n_units)


def _forward_projected(
    weights: Weights,
    projected: np.ndarray,
    windows: np.ndarray,
    tape: list | None = None,
) -> np.ndarray:
    _, n_rows, n_units = projected.shape
    state = np.zeros((2, windows.shape[1], n_units), projected.dtype)
    head_outputs = []
    for row_indices in np.stack([windows, windows[::-1] + n_rows // 2], axis=1) + 1:
        gates = projected.take(row_indices, axis=1)
        hidden_proj = state @ weights["recurrent"]
        gates[:CANDIDATE] += hidden_proj[:CANDIDATE]
        sigmoid(gates[:CANDIDATE], out=gates[:CANDIDATE])
        gates[CANDIDATE] += gates[RESET] * hidden_proj[CANDIDATE]
        np.tanh(gates[CANDIDATE], out=gates[CANDIDATE])
        prev_state = state
        state = state + gates[UPDATE] * (gates[CANDIDATE] - state)
        head_outputs.append(state @ weights["heads"])
        if tape is not None:
            tape.append((prev_state, gates, hidden_proj[CANDIDATE], state))
    stacked_outputs = np.stack(head_outputs)
    scores, value = np.moveaxis(stacked_outputs[:, 0] + stacked_outputs[::-1, 1], -1, 0)
    scores = np.where(windows < 0, CLOSED_GATE_LOGIT, scores)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * value).sum(axis=0)
    if tape is not None:
        tape.append((attention, value - pooled))
    return pooled + weights["offset"]


def backward(
    weights: Weights,
    inputs: np.ndarray,
    windows: np.ndarray,
    tape: list,
    d_logits: np.ndarray,
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits``, returning the gradients with respect to the weights and the inputs."""
    *steps, (attention, centered_value) = tape
    d_value = attention * d_logits
    d_outputs = np.stack([d_value * centered_value, d_value], axis=-1)
    d_outputs = np.stack([d_outputs, d_outputs[::-1]], axis=1)
    gradients = {name: np.zeros_like(weights[name]) for name in ("heads", "recurrent")}
    d_state, d_projected = 0.0, []
    for (prev_state, (update, reset, candidate), hidden_proj, state), d_output in zip(
        steps[::-1], d_outputs[::-1]
    ):
        gradients["heads"] += state.mT @ d_output
        d_state = d_state + d_output @ weights["heads"].mT
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_projected.append([d_update, d_reset, d_candidate])
        d_hidden_proj = np.array([d_update, d_reset, d_candidate * reset])
        gradients["recurrent"] += prev_state.mT @ d_hidden_proj
        d_state = d_state * (1 - update) + (
            d_hidden_proj @ weights["recurrent"].mT
        ).sum(axis=0)

    d_reversed = np.array(d_projected)
    d_by_position = np.stack([d_reversed[::-1, :, 0], d_reversed[:, :, 1]]).transpose(
        2, 0, 1, 3, 4
    )
    d_by_position = d_by_position.reshape(3, 2, windows.size, -1)
    gradients["input"] = inputs[windows.ravel()].T @ d_by_position
    gradients["bias"] = d_by_position.sum(axis=2, keepdims=True)
    gradients["offset"] = d_logits.sum(keepdims=True)
    d_inputs = np.zeros_like(inputs)
    np.add.at(
        d_inputs,
        windows.ravel(),
        (d_by_position @ weights["input"].mT).sum(axis=(0, 1)),
    )
    return gradients, d_inputs


def sigmoid(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    out = np.multiply(values, 0.5, out=out)
    np.tanh(out, out=out)
    out += 1
    out *= 0.5
    return out


class Adam:
    """Adam optimizer, using moving averages of the gradients and their squares."""

    def __init__(self):
        self._moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self._n_steps = 0

    def step(self, weights: Weights, gradients: Weights, learning_rate: float) -> None:
        self._n_steps += 1
        for name, gradient in gradients.items():
            mean, mean_sq = self._moments.get(name, (0.0, 0.0))
            self._moments[name] = mean, mean_sq = (
                0.9 * mean + 0.1 * gradient,
                0.99 * mean_sq + 0.01 * gradient**2,
            )
            rms = np.sqrt(mean_sq / (1 - 0.99**self._n_steps))
            weights[name] -= (
                learning_rate * mean / (1 - 0.9**self._n_steps) / (rms + 1e-6)
            )
