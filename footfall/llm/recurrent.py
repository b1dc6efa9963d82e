"""A bidirectional GRU with attention pooling, and an Adam optimizer to train it.

Inputs have shape (steps, windows, features), where windows is the batch dimension. Internally the
batch is the last axis, so that each time step operates on long contiguous rows.
"""

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = (slice(None), slice(None, None, -1))


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(values * 0.5)
    result += 1
    result *= 0.5
    return result


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": np.zeros(2 * hidden_size, np.float32),
        "output": np.zeros(2 * hidden_size, np.float32),
        "offset": np.zeros(1, np.float32),
    }


def _gru_forward(
    input_projs: np.ndarray,
    recurrent: np.ndarray,
    states: np.ndarray,
    trace: list | None,
) -> None:
    """Run the GRU in one direction, writing the hidden states to ``states`` in place.

    ``input_projs`` stacks the input projections of the update gate, reset gate and candidate state.
    """
    hidden_size = recurrent.shape[1]
    state = np.zeros_like(states[0])
    for step, input_proj in enumerate(input_projs):
        hidden_proj = recurrent @ state
        gates = sigmoid(input_proj[: 2 * hidden_size] + hidden_proj[: 2 * hidden_size])
        update = gates[:hidden_size]
        reset = gates[hidden_size:]
        candidate = np.tanh(
            input_proj[2 * hidden_size :] + reset * hidden_proj[2 * hidden_size :]
        )
        if trace is not None:
            trace.append(
                (state, update, reset, candidate, hidden_proj[2 * hidden_size :])
            )
        state = np.add(candidate, update * (state - candidate), out=states[step])


def _gru_backward(
    grad_states: np.ndarray, recurrent: np.ndarray, trace: list
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients for the input projections and recurrent weights of one direction."""
    grad_input_projs = []
    grad_recurrent = np.zeros_like(recurrent)
    grad_hidden = 0
    for grad_state, (prev_state, update, reset, candidate, hidden_proj) in zip(
        grad_states[::-1], trace[::-1]
    ):
        grad_hidden = grad_hidden + grad_state
        grad_candidate = grad_hidden * (1 - update) * (1 - candidate**2)
        grad_update = grad_hidden * (prev_state - candidate) * update * (1 - update)
        grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
        grad_input_projs.append(
            np.concatenate([grad_update, grad_reset, grad_candidate])
        )
        grad_hidden_proj = np.concatenate(
            [grad_update, grad_reset, grad_candidate * reset]
        )
        grad_recurrent += grad_hidden_proj @ prev_state.T
        grad_hidden = grad_hidden * update + recurrent.T @ grad_hidden_proj
    return np.stack(grad_input_projs[::-1]), grad_recurrent


class ForwardPass:
    """A forward pass that computes ``logits``. Attention masks the steps beyond ``lengths``."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        lengths: np.ndarray,
        learning: bool = False,
    ):
        self._weights, self._inputs = weights, inputs
        self._traces = [[] if learning else None for _ in _DIRECTIONS]
        seq_len, batch_size, _ = inputs.shape
        states = np.empty(
            (seq_len, 2, weights["recurrent"].shape[2], batch_size), inputs.dtype
        )
        for direction, order in enumerate(_DIRECTIONS):
            input_projs = weights["input"][direction] @ inputs.transpose(0, 2, 1)
            input_projs += weights["bias"][direction]
            _gru_forward(
                input_projs[order],
                weights["recurrent"][direction],
                states[order, direction],
                self._traces[direction],
            )
        self._states = states.reshape(seq_len, -1, batch_size)

        scores = weights["attention"] @ self._states
        scores[np.arange(seq_len)[:, None] >= np.maximum(lengths, 1)] = -np.inf
        attention = np.exp(scores - scores.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        # The output layer is linear, so it can be applied before pooling.
        self._votes = weights["output"] @ self._states
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["offset"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the weight and input gradients."""
        weights = self._weights
        grad_step_logits = self._attention * grad_logits
        grad_scores = grad_step_logits * (self._votes - self._pooled)
        grads = {
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "bias")
        }
        grads["offset"] = grad_logits.sum(keepdims=True)
        grads["output"] = np.einsum("tub,tb->u", self._states, grad_step_logits)
        grads["attention"] = np.einsum("tub,tb->u", self._states, grad_scores)
        grad_states = (
            weights["output"][:, None] * grad_step_logits[:, None]
            + weights["attention"][:, None] * grad_scores[:, None]
        )
        grad_inputs = np.zeros_like(self._inputs)
        for direction, (order, grad_hidden) in enumerate(
            zip(_DIRECTIONS, np.split(grad_states, 2, axis=1))
        ):
            grad_input_projs, grads["recurrent"][direction] = _gru_backward(
                grad_hidden[order],
                weights["recurrent"][direction],
                self._traces[direction],
            )
            grad_input_projs = grad_input_projs[order]
            grads["input"][direction] = (grad_input_projs @ self._inputs).sum(axis=0)
            grads["bias"][direction, :, 0] = grad_input_projs.sum(axis=(0, 2))
            grad_inputs += (
                grad_input_projs.transpose(0, 2, 1) @ weights["input"][direction]
            )
        return grads, grad_inputs


class Adam:
    """Adam optimizer that updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights, learning_rates: dict[str, float]) -> None:
        self._steps += 1
        bias_correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rates[name]
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )
