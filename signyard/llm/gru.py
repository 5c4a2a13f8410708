"""A small bidirectional GRU for byte-level sequence labeling.

Input windows are the columns of a matrix of byte values, padded with ``PAD``. Both directions run
in a single batch, so arrays have the axes (gate, direction, window, unit).
"""

from collections.abc import Callable, Iterator

import numpy as np

PAD = 256
_UPDATE, _RESET, _CANDIDATE = range(3)
_VOCAB_SIZE = PAD + 1


class ByteTagger:
    """A bidirectional GRU byte tagger trained with backpropagation through time."""

    def __init__(self, labels: int, units: int, rng: np.random.Generator):
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        # Embedding table holding each byte's input projection for all three gates, including bias.
        self.inputs = init_weights(0.3, 3, 2 * _VOCAB_SIZE, units)
        # Saturate the update gate on padding so the hidden state passes through unchanged.
        self.inputs[_UPDATE, PAD::_VOCAB_SIZE] = 1e4
        self.recurrent = init_weights(0.5 / np.sqrt(units), 3, 2, units, units)
        self.outputs = init_weights(1 / np.sqrt(units), 2, labels, units)
        self.bias = np.zeros((labels, 1), np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (position, label, window); 0 for padding."""
        states = self._blank_states(windows)
        for _ in self._run(_input_table_indices(windows), states):
            pass
        return self._label(states, windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean per-byte cross-entropy; each byte has its window's label."""
        input_ids = _input_table_indices(windows)
        states = self._blank_states(windows)
        activations = list(self._run(input_ids, states))
        is_byte = windows != PAD
        d_logits = self._label(states, windows)
        d_logits[:, labels, np.arange(len(labels))] -= is_byte
        d_logits /= is_byte.sum()
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_hidden = d_logits.swapaxes(2, 3) @ self.outputs

        d_inputs = np.empty((3, *d_hidden.shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for step, (gates, candidate, candidate_proj) in reversed(
            list(enumerate(activations))
        ):
            d_state = d_state + d_hidden[step]
            prev_state = states[step]
            d_preact = d_inputs[:, step]
            d_preact[_CANDIDATE] = d_state * (1 - gates[_UPDATE]) * (1 - candidate**2)
            d_preact[_UPDATE] = d_state * (prev_state - candidate)
            d_preact[_RESET] = d_preact[_CANDIDATE] * candidate_proj
            d_preact[:_CANDIDATE] *= 2 * gates * (1 - gates)
            d_hidden_proj = d_preact.copy()
            d_hidden_proj[_CANDIDATE] *= gates[_RESET]
            d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
            d_state = d_state * gates[_UPDATE] + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(0)

        d_embeddings = np.empty_like(self.inputs)
        for gate, unit in np.ndindex(3, states.shape[-1]):
            unit_grads = d_inputs[gate, ..., unit].ravel()
            d_embeddings[gate, :, unit] = np.bincount(
                input_ids.ravel(), unit_grads, 2 * _VOCAB_SIZE
            )
        d_bias = d_logits[:, 0].sum(axis=(0, 2))[:, None]
        return [d_embeddings, d_recurrent, (d_logits @ states[1:]).sum(0), d_bias]

    def train(
        self,
        sample_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
        steps: int,
        learning_rate: float = 0.05,
    ) -> None:
        """Run Adam with linear learning rate decay on (windows, labels) from ``sample_batch``."""
        moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in self.weights
        ]
        for step in range(1, steps + 1):
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            grads = self.gradients(*sample_batch())
            for weight, grad, (exp_avg, exp_avg_sq) in zip(
                self.weights, grads, moments
            ):
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
                weight -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)

    def _blank_states(self, windows: np.ndarray) -> np.ndarray:
        seq_len, batch_size = windows.shape
        return np.zeros(
            (seq_len + 1, 2, batch_size, self.inputs.shape[-1]), self.inputs.dtype
        )

    def _run(
        self, input_ids: np.ndarray, states: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run the forward pass, updating ``states`` in place.

        Yields each step's gates, candidate state and the candidate's recurrent projection.
        """
        for step, step_ids in enumerate(input_ids):
            prev_state = states[step]
            next_state = states[step + 1]
            input_proj = self.inputs.take(step_ids, axis=1)
            hidden_proj = prev_state @ self.recurrent
            gates = input_proj[:_CANDIDATE]
            candidate = input_proj[_CANDIDATE]
            gates += hidden_proj[:_CANDIDATE]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2 to avoid overflow.
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=next_state)
            next_state *= gates[_UPDATE]
            next_state += candidate
            yield gates, candidate, hidden_proj[_CANDIDATE]

    def _label(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        direction_logits = self.outputs @ states[1:].swapaxes(2, 3)
        scores = direction_logits[:, 0] + direction_logits[::-1, 1]
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= ((windows != PAD) / scores.sum(axis=1))[:, None]
        return scores


def _input_table_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the embedding table, with shape (step, direction, window)."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1, dtype=np.intp)
