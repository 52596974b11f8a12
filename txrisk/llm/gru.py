"""A single-task GRU (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

Arrays have shape (features, tokens), so gates are contiguous and softmax uses whole-row operations.
Symbol 0 is the end-of-document token; as an input, it resets the hidden state for the next document.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from txrisk.llm.arrays import lengths_to_offsets

END = 0

_MAX_BATCH_SIZE = 384
_MIN_UPDATES = 64


class Weights(NamedTuple):
    """Views into a flat parameter vector. The last column of ``class_output`` and ``symbol_output`` is the bias."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    class_output: np.ndarray
    symbol_output: np.ndarray


class _StepCache(NamedTuple):
    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


def _softmax(logits: np.ndarray, targets: np.ndarray, compute_grad: bool) -> np.ndarray:
    """Return the log probability of each column's target.

    Overwrites ``logits``. If ``compute_grad`` is set, it holds the gradient of the loss on return.
    """
    target_indices = targets * logits.shape[1] + np.arange(logits.shape[1])
    logits -= logits.max(axis=0)
    target_logits = logits.ravel()[target_indices]
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits *= 1 / exp_sums
        logits.ravel()[target_indices] -= 1
    return target_logits - np.log(exp_sums)


@dataclass(frozen=True)
class Gru:
    """GRU architecture. The output vocabulary is split into about sqrt(``symbols``) softmax classes."""

    symbols: int
    hidden: int = 32
    embedding: int = 16
    window: int = 16

    @property
    def classes(self) -> int:
        return math.isqrt(self.symbols - 1) + 1

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        gate_size = 3 * self.hidden
        output_shape = (self.classes, self.hidden + 1)
        recurrent_shapes = [
            (gate_size, self.embedding),
            (gate_size, self.hidden),
            (gate_size, 1),
        ]
        return [
            (self.symbols, self.embedding),
            *recurrent_shapes,
            output_shape,
            (self.classes, *output_shape),
        ]

    def view(self, params: np.ndarray) -> Weights:
        parts = np.split(
            params, np.cumsum([math.prod(shape) for shape in self._shapes])[:-1]
        )
        return Weights(*map(np.reshape, parts, self._shapes))

    def initial_weights(self, unigram_probs: np.ndarray) -> np.ndarray:
        """Return initial weights that predict ``unigram_probs`` regardless of context.

        Update gate biases are spread out so that hidden units cover both short and long time scales.
        """
        params = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        rng = np.random.default_rng(0)
        weights = self.view(params)
        for matrix in (weights.embedding, weights.from_input, weights.from_state):
            matrix[:] = rng.normal(0, 0.5 / math.sqrt(matrix.shape[1]), matrix.shape)
        weights.gate_bias[self.hidden : 2 * self.hidden, 0] = np.linspace(
            -1, 3, self.hidden
        )
        probs = np.pad(
            unigram_probs, (0, self.classes**2 - self.symbols), constant_values=1e-20
        ).reshape(self.classes, -1)
        weights.class_output[:, -1] = np.log(probs.sum(axis=1))
        weights.symbol_output[:, :, -1] = np.log(
            probs / probs.sum(axis=1, keepdims=True)
        )
        return params

    def _recur(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[_StepCache]]:
        """Run the forward pass over ``inputs``, one row per time step.

        Returns the hidden states, with a trailing bias feature of ones, and the caches needed for backpropagation.
        """
        size, caches = self.hidden, []
        states = np.ones((size + 1, *inputs.shape), state.dtype)
        for t, symbols in enumerate(inputs):
            state[:, symbols == END] = 0
            gates = weights.from_input @ weights.embedding.take(symbols, axis=0).T
            state_proj = weights.from_state @ state
            gates += weights.gate_bias
            sigmoid_gates = gates[: 2 * size]
            candidate = gates[2 * size :]
            sigmoid_gates += state_proj[: 2 * size]
            sigmoid_gates *= 0.5
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += sigmoid_gates[:size] * state_proj[2 * size :]
            np.tanh(candidate, out=candidate)
            caches.append(
                _StepCache(
                    state,
                    sigmoid_gates[:size],
                    sigmoid_gates[size:],
                    state_proj[2 * size :],
                    candidate,
                )
            )
            states[:size, t] = state = candidate + sigmoid_gates[size:] * (
                state - candidate
            )
        return states, caches

    def _emit(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ):
        """Return log P(class) + log P(symbol | class) for each target, and the gradient with respect to ``states``.

        If ``grads`` is given, the output layer's gradients are written to it; otherwise the state gradient is None.
        """
        class_ids, member_ids = np.divmod(targets.astype(np.int64), self.classes)
        order = np.argsort(class_ids.astype(np.int16), kind="stable")
        offsets = lengths_to_offsets(
            np.bincount(class_ids, minlength=self.classes)
        ).tolist()
        class_slices = [
            (class_id, slice(*span))
            for class_id, span in enumerate(zip(offsets, offsets[1:]))
        ]
        class_logits = weights.class_output @ states
        sorted_states = states.take(order, axis=1)
        symbol_logits = np.empty_like(class_logits)
        for class_id, columns in class_slices:
            np.matmul(
                weights.symbol_output[class_id],
                sorted_states[:, columns],
                out=symbol_logits[:, columns],
            )
        log_probs = _softmax(class_logits, class_ids, grads is not None)
        log_probs[order] += _softmax(
            symbol_logits, member_ids[order], grads is not None
        )
        if grads is None:
            return log_probs, None
        grads.class_output[:] = class_logits @ states.T
        for class_id, columns in class_slices:
            np.matmul(
                symbol_logits[:, columns],
                sorted_states[:, columns].T,
                out=grads.symbol_output[class_id],
            )
            np.matmul(
                weights.symbol_output[class_id].T,
                symbol_logits[:, columns],
                out=sorted_states[:, columns],
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs, weights.class_output.T @ class_logits + sorted_states.take(
            inverse_order, axis=1
        )

    def backpropagate(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ):
        """Return the loss, truncated gradient and final hidden state for one window of shape (steps, batch size)."""
        flat_grad = np.zeros_like(params)
        size = self.hidden
        weights = self.view(params)
        grads = self.view(flat_grad)
        states, caches = self._recur(weights, inputs, state.copy())
        log_probs, d_outputs = self._emit(
            weights, states.reshape(size + 1, -1), targets.ravel(), grads
        )
        d_outputs = d_outputs.reshape(states.shape)
        d_state = np.zeros_like(state)
        d_gates = np.empty((3 * size, inputs.shape[1]), params.dtype)
        d_embedded = np.empty((self.embedding, *inputs.shape), params.dtype)
        for t, cache in reversed(list(enumerate(caches))):
            d_state += d_outputs[:size, t]
            d_prev_state = d_state * cache.update
            d_state -= d_prev_state
            np.multiply(d_state, 1 - np.square(cache.proposal), out=d_gates[2 * size :])
            np.multiply(
                d_state * cache.update,
                cache.before - cache.proposal,
                out=d_gates[size : 2 * size],
            )
            d_state_proj = d_gates[2 * size :] * cache.reset
            np.multiply(
                d_state_proj * cache.recalled, 1 - cache.reset, out=d_gates[:size]
            )
            grads.from_input[:] += d_gates @ weights.embedding.take(inputs[t], axis=0)
            grads.gate_bias[:, 0] += d_gates @ states[size, t]
            d_embedded[:, t] = weights.from_input.T @ d_gates
            d_gates[2 * size :] = d_state_proj
            grads.from_state[:] += d_gates @ cache.before.T
            d_state = d_prev_state + weights.from_state.T @ d_gates
            d_state[:, inputs[t] == END] = 0
        symbols = inputs.ravel().astype(np.intp)
        grads.embedding[:] = np.transpose(
            [np.bincount(symbols, row.ravel(), self.symbols) for row in d_embedded]
        )
        return -log_probs.sum(dtype=np.float64), flat_grad, states[:size, -1]

    def log_likelihoods(
        self, params: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each full document. Documents are batched by length, one per
        batch column, and the hidden state is carried across windows."""
        weights = self.view(params)
        lengths = np.diff(offsets)
        totals = np.zeros(len(offsets) - 1)
        for batch in np.split(
            np.argsort(-lengths, kind="stable"),
            range(_MAX_BATCH_SIZE, len(lengths), _MAX_BATCH_SIZE),
        ):
            state = np.zeros((self.hidden, len(batch)), params.dtype)
            start = 0
            while len(batch := batch[lengths[batch] > start]):
                steps = np.arange(
                    start,
                    min(
                        start + self.window * _MAX_BATCH_SIZE // len(batch),
                        lengths[batch[0]],
                    ),
                )[:, None]
                indices = np.minimum(offsets[batch] + steps, len(symbols) - 1)
                states, _ = self._recur(
                    weights, symbols[indices - 1], state[:, : len(batch)].copy()
                )
                log_probs, _ = self._emit(
                    weights,
                    states.reshape(self.hidden + 1, -1),
                    symbols[indices].ravel(),
                )
                totals[batch] += log_probs.reshape(indices.shape).sum(
                    axis=0, dtype=np.float64, where=steps < lengths[batch]
                )
                state = states[: self.hidden, -1]
                start = start + len(steps)
        return totals


class Trainer:
    """Truncated backpropagation through time with Adam (Kingma and Ba, 2015)."""

    def __init__(self, network: Gru, params: np.ndarray, learning_rate: float):
        self.network = network
        self.flat = params.copy()
        self.rate = learning_rate
        self.mean = np.zeros_like(params)
        self.square = np.zeros_like(params)
        self.updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one epoch on concatenated documents, split into a batch of contiguous sequences. Hidden state
        carries across windows but gradients do not; the last sequence wraps around to the start of the input.
        """
        window = self.network.window
        batch_size = min(len(symbols) // (window * _MIN_UPDATES) + 1, _MAX_BATCH_SIZE)
        indices = (
            np.arange(math.ceil(len(symbols) / batch_size) * batch_size)
            .reshape(batch_size, -1)
            .T
        )
        inputs = symbols.take(indices - 1, mode="wrap")
        targets = symbols.take(indices, mode="wrap")
        state = np.zeros((self.network.hidden, batch_size), self.flat.dtype)
        for steps in (
            slice(start, start + window) for start in range(0, len(indices), window)
        ):
            _, grad, state = self.network.backpropagate(
                self.flat, inputs[steps], targets[steps], state
            )
            self._update(grad / (window * batch_size))

    def _update(self, grad: np.ndarray) -> None:
        self.updates += 1
        # The epsilons keep the moments of unused weights from decaying into denormals, which are slow.
        self.mean += 0.1 * (grad + 1e-20 - self.mean)
        self.square += 0.01 * (np.square(grad) + 1e-10 - self.square)
        bias_correction = math.sqrt(1 - 0.99**self.updates) / (1 - 0.9**self.updates)
        self.flat -= self.rate * bias_correction * self.mean / np.sqrt(self.square)
