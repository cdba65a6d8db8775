"""A bidirectional GRU with attention pooling, and its gradients.

Array axes are ordered (step, gate, direction, window, unit), so that one NumPy call
advances both directions of every window. The gates are update, reset and candidate.
"""

from typing import NamedTuple

import numpy as np


class Weights(NamedTuple):
    """Model parameters. ``readout`` maps a hidden state to an attention score and a step logit."""

    inward: np.ndarray
    bias: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    offset: np.ndarray

    @classmethod
    def random(cls, input_dim: int, units: int, rng: np.random.Generator) -> "Weights":
        shapes = [
            (3, 2, input_dim, units),
            (3, 2, 1, units),
            (3, 2, units, units),
            (2, units, 2),
            1,
        ]
        return cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))


class ForwardPass:
    """A forward pass over a batch of windows, producing one logit per window.

    Args:
        projected: input projections returned by ``project_inputs``.
        input_ids: row index into those inputs for each step and window.
        lengths: number of unmasked attention steps per window, clamped to at least one.
        for_training: whether to cache the activations that ``gradients`` needs.
    """

    def __init__(
        self,
        weights: Weights,
        projected: np.ndarray,
        input_ids: np.ndarray,
        lengths: np.ndarray,
        for_training: bool = False,
    ):
        self._weights, self._steps = weights, []
        self._codes = np.stack([input_ids, input_ids[::-1]], axis=1)
        units = projected.shape[-1]
        table = projected.reshape(3, -1, units)
        state = np.zeros((2, input_ids.shape[1], units), projected.dtype)
        outputs = np.empty((*self._codes.shape, 2), projected.dtype)
        for step, indices in enumerate(
            self._codes + np.array([[0], [projected.shape[2]]])
        ):
            gates = table.take(indices, axis=1)
            hidden_proj = state @ weights.recurrent
            update, reset = sigmoid(gates[:2] + hidden_proj[:2])
            candidate = np.tanh(gates[2] + reset * hidden_proj[2])
            prev_state = state
            state = state + update * (candidate - state)
            np.matmul(state, weights.readout, out=outputs[step])
            if for_training:
                self._steps.append(
                    (prev_state, update, reset, candidate, hidden_proj[2], state)
                )

        scores, self._votes = np.moveaxis(outputs[:, 0] + outputs[::-1, 1], -1, 0)
        scores = np.where(
            np.arange(len(input_ids))[:, None] < np.maximum(lengths, 1), scores, -np.inf
        )
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights.offset

    def gradients(
        self, inputs: np.ndarray, d_logits: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time to the weights and to each row of ``inputs``."""
        weights = self._weights
        d_step_logits = self._attention * d_logits
        d_outputs = np.stack(
            [d_step_logits * (self._votes - self._pooled), d_step_logits], axis=-1
        )
        d_outputs = np.stack([d_outputs, d_outputs[::-1]], axis=1)
        d_states = d_outputs @ weights.readout.mT
        prev_states, update, reset, candidate, hidden_proj, states = map(
            np.stack, zip(*self._steps)
        )

        candidate_grad = update * (1 - candidate**2)
        update_grad = (candidate - prev_states) * update * (1 - update)
        reset_grad = candidate_grad * hidden_proj * reset * (1 - reset)
        d_gates = np.stack([update_grad, reset_grad, candidate_grad], axis=1)
        d_hidden_proj = np.stack(
            [update_grad, reset_grad, candidate_grad * reset], axis=1
        )
        d_prev_state = 0
        for step in reversed(range(len(d_states))):
            d_states[step] += d_prev_state
            d_hidden_proj[step] *= d_states[step]
            d_prev_state = (d_hidden_proj[step] @ weights.recurrent.mT).sum(axis=0)
            d_prev_state += d_states[step] * (1 - update[step])
        d_gates *= d_states[:, None]

        d_step_inputs = (
            (d_gates @ weights.inward.mT).sum(axis=1).reshape(-1, inputs.shape[1])
        )
        d_weights = Weights(
            inward=(inputs[self._codes].mT[:, None] @ d_gates).sum(axis=0),
            bias=d_gates.sum(axis=0).sum(axis=2, keepdims=True),
            recurrent=(prev_states.mT[:, None] @ d_hidden_proj).sum(axis=0),
            readout=(states.mT @ d_outputs).sum(axis=0),
            offset=d_logits.sum(keepdims=True),
        )
        d_inputs = [
            np.bincount(self._codes.ravel(), d_feature, len(inputs))
            for d_feature in d_step_inputs.T
        ]
        return d_weights, np.column_stack(d_inputs).astype(inputs.dtype)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = [np.zeros((2, *param.shape), param.dtype) for param in weights]

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, gradient, (mean, mean_square) in zip(
            self._weights, gradients, self._moments
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient**2 - mean_square)
            param -= learning_rate * mean / (np.sqrt(mean_square) + 1e-6)


def project_inputs(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Precompute the gate projections once per distinct input vector instead of once per step."""
    projected = inputs @ weights.inward
    projected += weights.bias
    return projected


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5
