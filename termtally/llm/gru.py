"""A gated recurrent unit (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

This code runs within a single task on one block of documents. Symbols are integer ids below
``classes * members``, and a symbol's class is ``id // members``. `END_SYMBOL` terminates every
document and resets the hidden state. Documents are batched into parallel sequences (lanes), and
arrays have shape (step, feature, lane) so that every operation is vectorized across lanes.
"""

import heapq
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

END_SYMBOL = 0

_MAX_LANES = 256
_MIN_UPDATES = 64
_SYMBOLS_PER_WINDOW = 4096


@dataclass(frozen=True)
class GruSettings:
    """Network dimensions and training settings; `window` is the truncated BPTT length."""

    embedding: int = 12
    hidden: int = 16
    classes: int = 32
    members: int = 32
    window: int = 16
    learning_rate: float = 0.01
    seed: int = 0

    @property
    def symbols(self) -> int:
        """The vocabulary size."""
        return self.classes * self.members

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """The layer weight shapes; an extra column beyond the input size holds the bias."""
        return [
            (self.symbols, self.embedding),
            (3 * self.hidden, self.embedding + 1),
            (3 * self.hidden, self.hidden),
            (self.classes, self.hidden + 1),
            (self.classes, self.members, self.hidden + 1),
        ]


class Gru:
    """A GRU network whose layers are views into one flat weight vector."""

    def __init__(
        self, settings: GruSettings, weights: np.ndarray | None = None
    ) -> None:
        sizes = [math.prod(shape) for shape in settings.shapes]
        self.settings = settings
        self.weights = np.zeros(sum(sizes), np.float32) if weights is None else weights
        layers = map(
            np.reshape, np.split(self.weights, np.cumsum(sizes)[:-1]), settings.shapes
        )
        (
            self.embeddings,
            self.entry,
            self.recurrence,
            self.class_layer,
            self.member_layers,
        ) = layers

    @classmethod
    def initial(cls, settings: GruSettings, unigram_probs: np.ndarray) -> "Gru":
        """Initialize a network that predicts `unigram_probs` regardless of context."""
        network = cls(settings)
        rng = np.random.default_rng(settings.seed)
        network.embeddings[:] = rng.normal(0, 0.1, network.embeddings.shape)
        for layer in (network.entry[:, :-1], network.recurrence):
            layer[:] = rng.normal(0, layer.shape[1] ** -0.5, layer.shape)
        # Initialize the update gate biases for timescales from 2 to about 50 steps.
        _, update_gates, _ = np.split(network.entry, 3)
        update_gates[:, -1] = np.linspace(0, 4, settings.hidden)
        by_class = np.maximum(unigram_probs, 1e-20).reshape(settings.classes, -1)
        network.class_layer[:, -1] = np.log(by_class.sum(axis=1))
        network.member_layers[:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return network

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document concatenated in `symbols`.

        Each document stays in one lane and the hidden state carries over between windows, so
        every symbol is conditioned on all preceding symbols in its document.
        """
        positions, n_steps, n_lanes = _assign_lanes(lengths)
        batch = np.full((n_steps + 1, n_lanes), END_SYMBOL, np.int32)
        batch[1:].reshape(-1)[positions] = symbols
        log_probs = np.empty((n_steps, n_lanes), self.weights.dtype)
        state = np.zeros((self.settings.hidden, n_lanes), self.weights.dtype)
        window = max(1, _SYMBOLS_PER_WINDOW // n_lanes)
        for start in range(0, n_steps, window):
            chunk = batch[start : start + window + 1]
            states = _UnrolledWindow(self, chunk[:-1], state).states
            log_probs[start : start + window] = _HierarchicalSoftmax(
                self, states, chunk[1:]
            ).log_probabilities()
            state = states[-1]
        starts = np.cumsum(lengths) - lengths
        return np.add.reduceat(
            log_probs.reshape(-1)[positions], starts, dtype=np.float64
        )

    def gradient(
        self, chunk: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the loss gradient for one window and the final hidden state.

        The inputs are ``chunk[:-1]`` and the targets are ``chunk[1:]``. The initial state is
        treated as a constant, which truncates backpropagation.
        """
        gradient = Gru(self.settings, np.zeros_like(self.weights))
        unrolled = _UnrolledWindow(self, chunk[:-1], state)
        unrolled.backward(
            _HierarchicalSoftmax(self, unrolled.states, chunk[1:]).backward(gradient),
            gradient,
        )
        return gradient.weights, unrolled.states[-1]


class Trainer:
    """Trains a network in place using truncated backpropagation through time (BPTT) and Adam."""

    def __init__(self, network: Gru) -> None:
        self.network = network
        self._mean, self._square = np.zeros((2, len(network.weights)), np.float32)
        self._updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Run one training pass over concatenated documents, split into equal-length lanes."""
        settings = self.network.settings
        n_lanes = min(
            max(len(symbols) // (settings.window * _MIN_UPDATES), 1), _MAX_LANES
        )
        n_steps = -(-len(symbols) // n_lanes)
        # Wrapping around pads the last lane and makes the final END_SYMBOL the first input.
        positions = np.arange(-1, n_steps)[:, None] + n_steps * np.arange(n_lanes)
        batch = symbols.take(positions, mode="wrap")
        state = np.zeros((settings.hidden, n_lanes), np.float32)
        for start in range(0, n_steps, settings.window):
            chunk = batch[start : start + settings.window + 1]
            gradient, state = self.network.gradient(chunk, state)
            # Lower the learning rate for smaller batches, which have noisier gradients.
            learning_rate = settings.learning_rate * math.sqrt(n_lanes / _MAX_LANES)
            self._step(gradient / (settings.window * n_lanes), learning_rate)

    def _step(self, gradient: np.ndarray, learning_rate: float) -> None:
        gradient /= max(1.0, float(np.linalg.norm(gradient)))
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        learning_rate *= math.sqrt(1 - 0.99**self._updates) / (1 - 0.9**self._updates)
        self.network.weights -= (
            learning_rate * self._mean / (np.sqrt(self._square) + 1e-5)
        )


class _UnrolledWindow:
    """The GRU forward pass over one window, with activations cached for the backward pass."""

    def __init__(self, network: Gru, inputs: np.ndarray, state: np.ndarray) -> None:
        hidden = network.settings.hidden
        self._network, self._inputs = network, inputs
        self._goes_on = (inputs != END_SYMBOL).astype(state.dtype)
        self._embedded = _add_bias_term(network.embeddings).take(inputs, axis=0)
        self._steps = []
        self.states = np.empty((len(inputs), *state.shape), state.dtype)
        input_projs = network.entry @ self._embedded.transpose(0, 2, 1)
        for step, input_proj in enumerate(input_projs):
            prev_state = state * self._goes_on[step]
            state_proj = network.recurrence @ prev_state
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[:-hidden] + state_proj[:-hidden])
            )
            reset = gates[:hidden]
            update = gates[hidden:]
            recurrent_term = state_proj[-hidden:]
            candidate = np.tanh(input_proj[-hidden:] + reset * recurrent_term)
            state = np.add(
                candidate, update * (prev_state - candidate), out=self.states[step]
            )
            self._steps.append((prev_state, reset, update, recurrent_term, candidate))

    def backward(self, d_states: np.ndarray, gradient: Gru) -> None:
        """Backpropagate `d_states`, writing the GRU and embedding gradients to `gradient`."""
        network = self._network
        n_steps, hidden, n_lanes = d_states.shape
        d_input_projs = np.empty((n_steps, 3 * hidden, n_lanes), d_states.dtype)
        d_state = np.zeros_like(d_states[0])
        for step in reversed(range(n_steps)):
            prev_state, reset, update, recurrent_term, candidate = self._steps[step]
            d_state += d_states[step]
            d_carry = d_state * update
            d_new = d_state - d_carry
            d_candidate = d_new * (1 - candidate * candidate)
            d_proj = d_input_projs[step]
            d_recurrent_term = np.multiply(d_candidate, reset, out=d_proj[-hidden:])
            np.multiply(
                d_recurrent_term * recurrent_term, 1 - reset, out=d_proj[:hidden]
            )
            np.multiply(
                d_new * update, prev_state - candidate, out=d_proj[hidden:-hidden]
            )
            gradient.recurrence += d_proj @ prev_state.T
            d_state = (d_carry + network.recurrence.T @ d_proj) * self._goes_on[step]
            # Unlike the recurrent term, the candidate's input term bypasses the reset gate.
            d_proj[-hidden:] = d_candidate
        gradient.entry[:] = (d_input_projs @ self._embedded).sum(axis=0)
        d_embedded = (network.entry[:, :-1].T @ d_input_projs).transpose(1, 0, 2)
        inputs = self._inputs.ravel().astype(np.intp)
        for column, values in zip(gradient.embeddings.T, d_embedded):
            column[:] = np.bincount(inputs, values.ravel(), len(column))


class _HierarchicalSoftmax:
    """Two-level softmax over a window. Targets are sorted by class for one matmul per class."""

    def __init__(self, network: Gru, states: np.ndarray, targets: np.ndarray) -> None:
        settings = network.settings
        classes, members = np.divmod(targets.ravel(), settings.members)
        self._network = network
        self._shape = targets.shape
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        columns = np.arange(targets.size)
        self._unsort = np.empty_like(order)
        self._unsort[order] = columns
        bounds = np.append(
            0, np.cumsum(np.bincount(classes, minlength=settings.classes))
        ).tolist()
        self._runs = [slice(*run) for run in pairwise(bounds)]
        rows = _add_bias_term(states.transpose(0, 2, 1)).reshape(targets.size, -1)
        self._rows = rows.take(order, axis=0)
        member_logits = np.empty((settings.members, targets.size), states.dtype)
        for layer, run in zip(network.member_layers, self._runs):
            np.matmul(layer, self._rows[run].T, out=member_logits[:, run])
        self._chances = _softmax(network.class_layer @ self._rows.T), _softmax(
            member_logits
        )
        self._wanted = [
            labels[order] * targets.size + columns for labels in (classes, members)
        ]

    def log_probabilities(self) -> np.ndarray:
        """Return ``log(P(class) * P(member | class))`` for each target."""
        class_probs, member_probs = map(np.take, self._chances, self._wanted)
        log_probs = np.log(
            np.maximum(class_probs * member_probs, np.finfo(class_probs.dtype).tiny)
        )
        return log_probs[self._unsort].reshape(self._shape)

    def backward(self, gradient: Gru) -> np.ndarray:
        """Write the output layer gradients to `gradient` and return the hidden state gradients."""
        network = self._network
        for probs, target_indices in zip(self._chances, self._wanted):
            probs.reshape(-1)[target_indices] -= 1
        d_classes, d_members = self._chances
        gradient.class_layer[:] = d_classes @ self._rows
        d_rows = d_classes.T @ network.class_layer
        for layer, d_layer, run in zip(
            network.member_layers, gradient.member_layers, self._runs
        ):
            np.matmul(d_members[:, run], self._rows[run], out=d_layer)
            d_rows[run] += d_members[:, run].T @ layer
        d_states = d_rows.take(self._unsort, axis=0).reshape(*self._shape, -1)[..., :-1]
        return np.ascontiguousarray(d_states.transpose(0, 2, 1))


def _assign_lanes(lengths: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Assign each document to the least-loaded lane, longest document first.

    Returns:
        Each symbol's flat index in the batch, the number of steps and the number of lanes.
    """
    n_lanes = int(min(max(lengths.sum() // lengths.max(), 1), _MAX_LANES))
    lane_heap = [(0, lane) for lane in range(n_lanes)]
    starts = np.empty(len(lengths), np.int64)
    for doc_index in np.argsort(-lengths).tolist():
        step, lane = lane_heap[0]
        starts[doc_index] = step * n_lanes + lane
        heapq.heapreplace(lane_heap, (step + int(lengths[doc_index]), lane))
    offsets = np.repeat(starts - (np.cumsum(lengths) - lengths) * n_lanes, lengths)
    return offsets + np.arange(len(offsets)) * n_lanes, max(lane_heap)[0], n_lanes


def _add_bias_term(values: np.ndarray) -> np.ndarray:
    augmented = np.ones((*values.shape[:-1], values.shape[-1] + 1), values.dtype)
    augmented[..., :-1] = values
    return augmented


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits
