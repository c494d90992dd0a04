"""A small GRU over symbols, with a class-factored softmax, that runs within a single task.

Texts are processed in parallel *lanes* (the batch dimension). Symbol arrays have shape
(steps, lanes) and hidden states have shape (hidden, lanes). ``END_SYMBOL`` terminates a text and
resets the lane's hidden state for the next one.
"""

import heapq
from collections.abc import Iterable
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import counts_to_offsets, concat_ranges

END_SYMBOL = 0

# Backpropagation is truncated to this many steps. The hidden state carries over between windows.
WINDOW = 16

MAX_LANES = 512

# A short stream gets fewer lanes, so that it still yields about this many updates.
_MIN_UPDATES = 100

# Logits are bounded by this value, so the softmax fits in float32 without subtracting the max.
_MAX_LOGIT = 80.0

_HALF = np.array(0.5, np.float32)


class NetworkShape(NamedTuple):
    """Network dimensions. Symbol s is member ``s % members`` of class ``s // members``."""

    hidden: int = 16
    classes: int = 64
    members: int = 64

    @property
    def symbols(self) -> int:
        return self.classes * self.members


class Network:
    """Model parameters, or their gradients, stored as named views of one ``flat`` array."""

    def __init__(self, shape: NetworkShape, flat: np.ndarray | None = None):
        hidden_size = shape.hidden
        param_shapes = [
            (shape.symbols, hidden_size),
            (3 * hidden_size, hidden_size),
            (3 * hidden_size, hidden_size),
            (3 * hidden_size, 1),
            (shape.classes, hidden_size + 1),
            (shape.classes, shape.members, hidden_size + 1),
        ]
        offsets = counts_to_offsets([prod(dims) for dims in param_shapes])
        self.shape = shape
        self.flat = (
            np.zeros(offsets[-1], np.float32)
            if flat is None
            else flat.astype(np.float32)
        )
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.bias,
            self.to_class,
            self.to_member,
        ) = (
            self.flat[a:b].reshape(dims)
            for (a, b), dims in zip(pairwise(offsets), param_shapes)
        )


def init_network(
    shape: NetworkShape, frequencies: np.ndarray, seed: int = 0
) -> Network:
    """Initialise small random weights, with output biases that match the symbol frequencies."""
    network = Network(shape)
    network.flat[:] = np.random.default_rng(seed).normal(0, 0.1, len(network.flat))
    # Bias the update gates toward the previous state, so context is retained early in training.
    network.bias[shape.hidden : 2 * shape.hidden, 0] = np.linspace(0, 3, shape.hidden)
    freqs = frequencies.reshape(shape.classes, shape.members)
    for weights, counts in (
        (network.to_class, freqs.sum(axis=1)),
        (network.to_member, freqs),
    ):
        weights[..., -1] = np.log(counts / counts.max(axis=-1, keepdims=True))
    return network


def train(network: Network, streams: Iterable[np.ndarray], learning_rate: float) -> int:
    """Train for one epoch with Adam and truncated backpropagation, and return the symbol count.

    Each stream is a concatenation of complete texts, and is split into lanes of equal length.
    """
    first_moment, second_moment = np.zeros((2, len(network.flat)), np.float32)
    n_symbols = n_updates = 0
    for stream in streams:
        n_lanes = int(np.clip(len(stream) // (WINDOW * _MIN_UPDATES), 8, MAX_LANES))
        n_steps = -(-len(stream) // n_lanes)
        # Pad the last lane by wrapping around to the start of the stream.
        inputs = np.resize(np.roll(stream, 1), (n_lanes, n_steps)).T
        targets = np.resize(stream, (n_lanes, n_steps)).T
        state = np.zeros((network.shape.hidden, n_lanes), np.float32)
        for start in range(0, n_steps, WINDOW):
            window = slice(start, start + WINDOW)
            grads, state = compute_gradient(
                network, inputs[window], targets[window], state
            )
            n_updates += 1
            first_moment += (grads.flat - first_moment) * max(0.1, 1 / n_updates)
            second_moment += (grads.flat**2 - second_moment) * max(0.01, 1 / n_updates)
            network.flat -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
            for weights in (network.to_class, network.to_member):
                weights /= np.maximum(
                    np.abs(weights).sum(axis=-1, keepdims=True) / _MAX_LOGIT, 1
                )
        n_symbols += len(stream)
    return n_symbols


def log_likelihoods(
    network: Network, stream: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the natural log-probability of each text in a stream, given the text ``lengths``."""
    n_lanes = int(np.clip(len(stream) // lengths.max(), 1, MAX_LANES))
    text_lanes, text_starts = np.zeros((2, len(lengths)), np.int64)
    lane_heap = [(0, lane) for lane in range(n_lanes)]
    for text_index in np.argsort(-lengths).tolist():
        text_starts[text_index], text_lanes[text_index] = end, lane = lane_heap[0]
        heapq.heapreplace(lane_heap, (end + int(lengths[text_index]), lane))

    n_steps = max(lane_heap)[0]
    positions = concat_ranges(text_lanes * (n_steps + 1) + text_starts + 1, lengths)
    padded = np.full((n_lanes, n_steps + 1), END_SYMBOL, stream.dtype)
    padded.ravel()[positions] = stream

    scores = np.zeros(padded.shape, np.float32)
    state = np.zeros((network.shape.hidden, n_lanes), np.float32)
    window_size = WINDOW * MAX_LANES // n_lanes
    for start in range(0, n_steps, window_size):
        symbols = padded[:, start : start + window_size + 1].T
        outputs, state, _ = _forward_pass(network, symbols[:-1], state)
        log_probs = _HierarchicalSoftmax(
            network, outputs, symbols[1:].ravel()
        ).log_chances()
        scores[:, start + 1 : start + window_size + 1] = log_probs.reshape(
            -1, n_lanes
        ).T
    return np.add.reduceat(
        scores.ravel()[positions], counts_to_offsets(lengths)[:-1], dtype=float
    )


def compute_gradient(
    network: Network, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[Network, np.ndarray]:
    """Return the gradient of a window's mean negative log-likelihood, and the final state."""
    hidden_size = network.shape.hidden
    grads = Network(network.shape)
    outputs, state, tape = _forward_pass(network, inputs, state)
    d_output = _HierarchicalSoftmax(network, outputs, targets.ravel()).backward(grads)
    d_output = d_output.reshape(*inputs.shape, hidden_size + 1)

    d_input_projs = np.empty((3 * hidden_size, *inputs.shape), np.float32)
    d_gates = np.empty((3 * hidden_size, inputs.shape[1]), np.float32)
    d_reset, d_update, d_candidate = np.split(d_gates, 3)
    d_state = np.zeros_like(state)
    for step in reversed(range(len(inputs))):
        mask, prev_state, gates, recurrent, candidate = tape[step]
        reset = gates[:hidden_size]
        update = gates[hidden_size:]
        d_state += d_output[step, :, :hidden_size].T
        d_carry = d_state * update
        np.multiply(d_state - d_carry, 1 - candidate * candidate, out=d_candidate)
        np.multiply(d_state, prev_state - candidate, out=d_update)
        np.multiply(d_candidate, recurrent, out=d_reset)
        d_gates[: 2 * hidden_size] *= gates - gates * gates

        d_input_projs[:, step] = d_gates
        d_candidate *= reset
        grads.from_state += d_gates @ prev_state.T
        d_state = (d_carry + network.from_state.T @ d_gates) * mask

    # The input projection depends only on the symbol, so sum its gradients per symbol first.
    order = np.argsort(inputs.ravel(), kind="stable")
    counts = np.bincount(inputs.ravel())
    seen_symbols = np.flatnonzero(counts)
    d_input_projs = d_input_projs.reshape(3 * hidden_size, -1).take(order, axis=1)
    d_symbol_projs = np.add.reduceat(
        d_input_projs, counts_to_offsets(counts)[seen_symbols], axis=1
    )
    grads.from_input[:] = d_symbol_projs @ network.embedding[seen_symbols]
    grads.embedding[seen_symbols] = d_symbol_projs.T @ network.from_input
    grads.bias[:, 0] = d_symbol_projs.sum(axis=1)
    grads.flat /= inputs.size
    return grads, state


def _forward_pass(
    network: Network, inputs: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    """Return the per-step outputs, the final state and the activations for backpropagation.

    Each output row ends in a constant 1 for the bias term.
    """
    dim = network.shape.hidden
    outputs = np.ones((*inputs.shape, dim + 1), np.float32)
    tape = []
    masks = (inputs != END_SYMBOL).astype(np.float32, order="C")
    x_projs = (network.embedding @ network.from_input.T + network.bias.T).take(
        inputs, axis=0
    )
    for x_proj, mask, output in zip(x_projs.mT, masks, outputs):
        prev_state = state * mask
        h_proj = network.from_state @ prev_state
        x_proj = x_proj.copy()
        gates = x_proj[: 2 * dim]
        candidate = x_proj[2 * dim :]
        recurrent = h_proj[2 * dim :]
        gates += h_proj[: 2 * dim]
        _sigmoid_inplace(gates)
        candidate += gates[:dim] * recurrent
        np.tanh(candidate, out=candidate)
        state = candidate + gates[dim:] * (prev_state - candidate)
        output[:, :dim] = state.T
        tape.append((mask, prev_state, gates, recurrent, candidate))
    return outputs.reshape(-1, dim + 1), state, tape


def _sigmoid_inplace(values: np.ndarray) -> None:
    """Apply the sigmoid in place, using tanh to avoid overflow."""
    values *= _HALF
    np.tanh(values, out=values)
    values *= _HALF
    values += _HALF


class _HierarchicalSoftmax:
    """Two-level softmax: P(symbol) = P(class) * P(symbol | class).

    Member probabilities are computed only for the target's class.
    """

    def __init__(self, network: Network, outputs: np.ndarray, targets: np.ndarray):
        classes, members = np.divmod(targets, network.shape.members)
        self._network = network
        self._order = np.argsort(classes, kind="stable")
        self._outputs = outputs.take(self._order, axis=0)
        offsets = counts_to_offsets(
            np.bincount(classes, minlength=network.shape.classes)
        )
        self._rows_of_class = [slice(*pair) for pair in pairwise(offsets.tolist())]

        member_logits = np.empty((len(targets), network.shape.members), np.float32)
        for weights, rows in zip(network.to_member, self._rows_of_class):
            np.matmul(self._outputs[rows], weights.T, out=member_logits[rows])
        self._factors = []
        for scores, labels in (
            (self._outputs @ network.to_class.T, classes),
            (member_logits, members),
        ):
            np.exp(scores, out=scores)
            indices = np.arange(0, scores.size, scores.shape[1]) + labels[self._order]
            self._factors.append(
                (scores, scores @ np.ones(scores.shape[1], np.float32), indices)
            )

    def log_chances(self) -> np.ndarray:
        sorted_log_probs = sum(
            np.log(scores.ravel()[indices]) - np.log(sums)
            for scores, sums, indices in self._factors
        )
        return sorted_log_probs[self._original_order()]

    def backward(self, grads: Network) -> np.ndarray:
        """Write the output weights' gradients to ``grads`` and return the outputs' gradients."""
        for scores, sums, indices in self._factors:
            scores /= sums[:, None]
            scores.ravel()[indices] -= 1
        (d_class, *_), (d_member, *_) = self._factors
        grads.to_class[:] = d_class.T @ self._outputs
        d_output = d_class @ self._network.to_class
        for class_id, rows in enumerate(self._rows_of_class):
            grads.to_member[class_id] = d_member[rows].T @ self._outputs[rows]
            d_output[rows] += d_member[rows] @ self._network.to_member[class_id]
        return d_output.take(self._original_order(), axis=0)

    def _original_order(self) -> np.ndarray:
        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = np.arange(len(inverse_order))
        return inverse_order
