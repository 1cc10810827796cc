"""GRU language model (Cho et al., 2014) over symbols, with a class-factored softmax.

P(symbol) = P(class) * P(symbol | class), with classes binned by frequency (Mikolov et al., 2011).
Each prediction therefore needs a few dozen logits instead of one per symbol.

Arrays have features on one axis and lanes (the batch dimension of parallel sequences) on the last.
``END_SYMBOL`` terminates every document. As an input, it starts the next document and resets the
hidden state.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from footreach.llm.texts import Ragged, lengths_to_offsets, run_starts

END_SYMBOL = 0
PAD_SYMBOL = -1

_SCORING_BATCH_SIZE = 8192
_MAX_GRADIENT_NORM = 1.0
_ADAM_BETAS = 0.9, 0.99


class Weights(NamedTuple):
    """Views into a flat parameter vector. The last column of an output layer holds its biases."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    to_symbol: np.ndarray


class _ForwardCache(NamedTuple):
    """Forward activations of one window, cached per time step for the backward pass."""

    inputs: np.ndarray
    embedded: np.ndarray
    carried: np.ndarray
    entering: np.ndarray
    recurrent: np.ndarray
    gates: np.ndarray
    states: np.ndarray


class Network:
    """Model architecture for the given symbol frequencies. Parameters are passed to each method."""

    def __init__(self, frequencies: np.ndarray, hidden_size: int, num_classes: int):
        self.hidden = hidden_size
        self._frequencies = frequencies
        by_frequency = np.argsort(-frequencies, kind="stable")
        sqrt_freqs = np.sqrt(frequencies[by_frequency])
        is_class_start = run_starts(
            (sqrt_freqs.cumsum() - sqrt_freqs) * num_classes // sqrt_freqs.sum()
        )
        self._class_offsets = np.append(np.flatnonzero(is_class_start), len(sqrt_freqs))
        self._classes = len(self._class_offsets) - 1
        self._row_of = np.argsort(by_frequency)
        # The extra last entry is for PAD_SYMBOL, which sorts after all classes.
        class_ids = np.append(
            (is_class_start.cumsum() - 1)[self._row_of], self._classes
        )
        self._class_of = class_ids.astype(np.min_scalar_type(self._classes))
        self._shapes = Weights(
            (hidden_size, len(sqrt_freqs)),
            (3 * hidden_size, hidden_size),
            (3 * hidden_size, hidden_size),
            (3 * hidden_size, 1),
            (self._classes, hidden_size + 1),
            (len(sqrt_freqs), hidden_size + 1),
        )
        self._offsets = lengths_to_offsets(np.prod(self._shapes, axis=1))

    def weights(self, params: np.ndarray) -> Weights:
        parts = np.split(params, self._offsets[1:-1])
        return Weights(*map(np.reshape, parts, self._shapes))

    def initial_vector(self, seed: int = 0) -> np.ndarray:
        """Initialize inner weights randomly and output layers to the unigram distribution."""
        params = np.zeros(self._offsets[-1], dtype=np.float32)
        weights = self.weights(params)
        rng = np.random.default_rng(seed)
        for matrix in (weights.embedding, weights.from_input, weights.from_state):
            matrix[:] = rng.normal(0, self.hidden**-0.5, matrix.shape)
        # Spread the update gate biases so that initial time scales range from one word to dozens.
        weights.gate_bias[: self.hidden, 0] = np.linspace(-1, 3, self.hidden)
        frequencies = np.sort(self._frequencies)[::-1] / self._frequencies.sum()
        weights.to_class[:, -1] = np.log(
            np.add.reduceat(frequencies, self._class_offsets[:-1])
        )
        weights.to_symbol[:, -1] = np.log(frequencies)
        return params

    def log_likelihoods(self, params: np.ndarray, documents: Ragged) -> np.ndarray:
        """Return the total log-likelihood (natural log) of each document.

        Each document gets its own lane, and its hidden state carries over between windows. Lanes
        are sorted by descending length, so the active batch shrinks from the end as they finish.
        """
        weights = self.weights(params)
        order = np.argsort(-documents.lengths)
        starts = documents.offsets[order]
        lengths = documents.lengths[order]
        state = np.zeros((self.hidden, len(order)), dtype=params.dtype)
        totals, offset = np.zeros(len(order)), 0
        while lanes := np.count_nonzero(lengths > offset):
            steps = min(max(_SCORING_BATCH_SIZE // lanes, 1), lengths[0] - offset)
            positions = np.arange(offset - 1, offset + steps)[:, None]
            symbols = documents.values.take(
                starts[:lanes] + positions, mode="clip"
            ).astype(np.intp)
            inputs = np.where(positions[:-1] < 0, END_SYMBOL, symbols[:-1])
            targets = np.where(positions[1:] < lengths[:lanes], symbols[1:], PAD_SYMBOL)
            cache = self._forward(weights, inputs, state[:, :lanes])
            log_probs, _ = self._predict(weights, cache.states, targets)
            totals[order[:lanes]] += log_probs.sum(axis=0, dtype=np.float64)
            state, offset = cache.states[-1], offset + steps
        return totals

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of one window's negative log-likelihood and the final hidden state.

        Uses truncated backpropagation through time: the incoming state is treated as a constant.
        """
        weights = self.weights(params)
        gradient = np.zeros_like(params)
        grads = self.weights(gradient)
        cache = self._forward(weights, inputs, state)
        _, state_grads = self._predict(weights, cache.states, targets, grads)
        self._backward(weights, cache, state_grads, grads)
        return gradient, cache.states[-1]

    def trained(
        self,
        params: np.ndarray,
        streams: Iterable[np.ndarray],
        lanes: int,
        steps: int,
        rate: float,
    ) -> np.ndarray:
        """Return the parameters after one epoch of Adam over streams of whole documents."""
        params, first_moment, second_moment = (
            params.copy(),
            np.zeros_like(params),
            np.zeros_like(params),
        )
        num_updates = 0
        for stream in streams:
            state = np.zeros((self.hidden, lanes), dtype=params.dtype)
            for inputs, targets in _windows(stream, lanes, steps):
                gradient, state = self.gradient(params, inputs, targets, state)
                gradient /= max(
                    lanes * steps, float(np.linalg.norm(gradient)) / _MAX_GRADIENT_NORM
                )
                num_updates += 1
                first_moment += (1 - _ADAM_BETAS[0]) * (gradient - first_moment)
                second_moment += (1 - _ADAM_BETAS[1]) * (
                    gradient * gradient - second_moment
                )
                bias_corr1, bias_corr2 = (1 - beta**num_updates for beta in _ADAM_BETAS)
                params -= (
                    rate
                    * bias_corr2**0.5
                    / bias_corr1
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-7)
                )
        return params

    def _forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        size = self.hidden
        embedded = weights.embedding.take(inputs, axis=1).transpose(1, 0, 2)
        carry_mask = (inputs != END_SYMBOL).astype(state.dtype)
        gates = weights.from_input @ embedded
        gates += weights.gate_bias
        recurrent = np.empty_like(gates)
        prev_states, states = np.empty((2, *embedded.shape), dtype=state.dtype)
        for t, (gate, state_proj) in enumerate(zip(gates, recurrent, strict=True)):
            prev_state = np.multiply(state, carry_mask[t], out=prev_states[t])
            np.matmul(weights.from_state, prev_state, out=state_proj)
            update_reset = gate[: 2 * size]
            candidate = gate[2 * size :]
            update_reset += state_proj[: 2 * size]
            _sigmoid_inplace(update_reset)
            candidate += update_reset[size:] * state_proj[2 * size :]
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=states[t])
            state *= update_reset[:size]
            state += candidate
        return _ForwardCache(
            inputs, embedded, carry_mask, prev_states, recurrent, gates, states
        )

    def _backward(
        self,
        weights: Weights,
        cache: _ForwardCache,
        state_grads: np.ndarray,
        grads: Weights,
    ) -> None:
        """Backpropagate through one window, writing the parameter gradients to ``grads``.

        Overwrites ``cache.gates`` and ``cache.recurrent`` with the pre-activation gradients.
        """
        size, next_grad = self.hidden, 0
        for t in reversed(range(len(cache.inputs))):
            gate = cache.gates[t]
            state_proj = cache.recurrent[t]
            update = gate[:size]
            reset = gate[size : 2 * size]
            candidate = gate[2 * size :]
            grad = state_grads[t] + next_grad
            carry_grad = grad * update
            grad -= carry_grad
            update *= grad * (cache.entering[t] - candidate)
            np.multiply(grad, 1 - candidate * candidate, out=candidate)
            gated_grad = candidate * reset
            np.multiply(gated_grad * state_proj[2 * size :], 1 - reset, out=reset)
            state_proj[: 2 * size], state_proj[2 * size :] = (
                gate[: 2 * size],
                gated_grad,
            )
            next_grad = weights.from_state.T @ state_proj
            next_grad += carry_grad
            next_grad *= cache.carried[t]
        grads.from_input[:] = (cache.gates @ cache.embedded.mT).sum(axis=0)
        grads.from_state[:] = (cache.recurrent @ cache.entering.mT).sum(axis=0)
        grads.gate_bias[:, 0] = cache.gates.sum(axis=0).sum(axis=1)
        embedded_grads = (weights.from_input.T @ cache.gates).transpose(1, 0, 2)
        for row, values in zip(grads.embedding, embedded_grads, strict=True):
            np.add.at(row, cache.inputs.ravel(), values.ravel())

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the target log probabilities and, if ``grads`` is given, the state gradients.

        The output layer gradients are written to ``grads``.
        """
        steps, size, lanes = states.shape
        classes = self._class_of[targets.ravel()]
        order = np.argsort(classes, kind="stable")
        classes = classes[order]
        bounds = np.searchsorted(
            classes, np.arange(self._classes + 1, dtype=classes.dtype)
        )
        order, classes = order[: bounds[-1]], classes[: bounds[-1]]
        rows = self._row_of[targets.ravel()[order]]
        features = np.ones((steps, lanes, size + 1), dtype=states.dtype)
        features[..., :size] = states.mT
        features = features.reshape(-1, size + 1).take(order, axis=0)

        is_training = grads is not None
        log_probs, logit_grads = _softmax(
            weights.to_class @ features.T, classes, is_training
        )
        if is_training:
            grads.to_class[:] = logit_grads @ features
            feature_grads = logit_grads.T @ weights.to_class
        class_ranges = zip(
            pairwise(bounds.tolist()), pairwise(self._class_offsets), strict=True
        )
        for (start, end), (row_start, row_end) in class_ranges:
            if start == end or row_end - row_start == 1:
                continue
            layer = weights.to_symbol[row_start:row_end]
            class_features = features[start:end]
            symbol_log_probs, logit_grads = _softmax(
                layer @ class_features.T, rows[start:end] - row_start, is_training
            )
            log_probs[start:end] += symbol_log_probs
            if is_training:
                grads.to_symbol[row_start:row_end] = logit_grads @ class_features
                feature_grads[start:end] += logit_grads.T @ layer

        def scatter_to_time_major(values: np.ndarray) -> np.ndarray:
            scattered = np.zeros((steps * lanes, *values.shape[1:]), dtype=values.dtype)
            scattered[order] = values
            return scattered.reshape(steps, lanes, *values.shape[1:])

        state_grads = (
            scatter_to_time_major(feature_grads).mT[:, :size] if is_training else None
        )
        return scatter_to_time_major(log_probs), state_grads


def _windows(
    stream: np.ndarray, lanes: int, steps: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a stream into one contiguous segment per lane and yield (inputs, targets) windows."""
    length = -(-len(stream) // lanes)
    symbols = np.full(length * lanes + 1, PAD_SYMBOL, dtype=np.int32)
    symbols[0], symbols[1 : len(stream) + 1] = END_SYMBOL, stream
    inputs, targets = (
        part.reshape(lanes, length).T for part in (symbols[:-1], symbols[1:])
    )
    for start in range(0, length, steps):
        yield tuple(
            part[start : start + steps].astype(np.intp, "C")
            for part in (inputs, targets)
        )


def _sigmoid_inplace(values: np.ndarray) -> None:
    """Apply the sigmoid in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5


def _softmax(
    logits: np.ndarray, targets: np.ndarray, with_grads: bool
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each column's target log probability and, optionally, the cross-entropy gradients."""
    logits -= logits.max(axis=0)
    flat_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    log_probs = logits.take(flat_indices)
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    log_probs -= np.log(exp_sums)
    if not with_grads:
        return log_probs, None
    logits *= 1 / exp_sums
    logits.ravel()[flat_indices] -= 1
    return log_probs, logits
