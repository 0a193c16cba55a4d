"""GRU language model that predicts the next unit of a text with a two-level hierarchical softmax.

A unit is an entry in the network's vocabulary. Unit ID ``u`` is member ``u % members`` of class
``u // members``, and its probability is P(class) * P(member | class), so a prediction needs
``classes + members`` outputs rather than their product. ``END_TOKEN_ID`` terminates every sequence and
is also the first input of the next one. Arrays inside the recurrence have one column per sequence.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from curbsight.llm.adam import AdamOptimizer
from curbsight.llm.batches import TimeMajorLayout

END_TOKEN_ID = 0

# Maximum training batch size. A smaller batch is used if a shard would otherwise get too few optimizer updates.
_LANES, _LEAST_UPDATES = 512, 200
_SCORING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class NetworkSettings:
    """Model and training hyperparameters. Backpropagation is truncated to ``window`` time steps."""

    hidden: int = 16
    classes: int = 32
    members: int = 32
    window: int = 16
    learning_rate: float = 0.03

    @property
    def units(self) -> int:
        """Vocabulary size of the network."""
        return self.classes * self.members


class GruNetwork:
    """GRU whose layers are views into one flat weight array, which simplifies updates and model averaging."""

    def __init__(self, settings: NetworkSettings, weights: np.ndarray | None = None):
        hidden = settings.hidden
        # The last column of the two output layers is their bias.
        shapes = [
            (settings.units, hidden),
            (3 * hidden, hidden),
            (3 * hidden, hidden),
            (3 * hidden, 1),
            (settings.classes, hidden + 1),
            (settings.classes, settings.members, hidden + 1),
        ]
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        self.settings = settings
        self.weights = (
            np.zeros(ends[-1], np.float32)
            if weights is None
            else weights.astype(np.float32)
        )
        layers = [
            part.reshape(shape)
            for part, shape in zip(np.split(self.weights, ends[:-1]), shapes)
        ]
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.gate_bias,
            self.to_class,
            self.to_member,
        ) = layers

    @classmethod
    def untrained(
        cls, settings: NetworkSettings, frequencies: np.ndarray
    ) -> GruNetwork:
        """Initialize a network that predicts the unigram distribution. All ``frequencies`` must be positive."""
        network = cls(settings)
        rng = np.random.default_rng(0)
        network.embedding[:] = rng.normal(0, 1, network.embedding.shape)
        for layer in (network.from_input, network.from_state):
            layer[:] = rng.normal(0, settings.hidden**-0.5, layer.shape)
        # Bias some update gates toward retaining state, so long-range context gets a gradient from the start.
        network.gate_bias[settings.hidden : 2 * settings.hidden, 0] = np.linspace(
            -1, 3, settings.hidden
        )
        by_class = frequencies.reshape(settings.classes, settings.members)
        network.to_class[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        network.to_member[:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return network

    def log_likelihoods(self, unit_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural-log likelihood of each sequence. ``unit_ids`` holds the concatenated sequences.

        Outputs are computed in batches of time steps, and the hidden state carries over the whole sequence.
        """
        hidden = self.settings.hidden
        layout = TimeMajorLayout(lengths)
        inputs = np.roll(unit_ids, 1)[layout.order]
        targets = unit_ids[layout.order]
        scores = np.empty(len(unit_ids), np.float32)
        state = np.zeros((hidden, len(lengths)), np.float32)
        state_buffer = np.ones(
            (_SCORING_BATCH_SIZE + len(lengths), hidden + 1), np.float32
        )
        n_scored = 0
        for start, stop in layout.steps:
            state, _ = self._step(inputs[start:stop], state[:, : stop - start])
            state_buffer[start - n_scored : stop - n_scored, :hidden] = state.T
            if stop - n_scored >= _SCORING_BATCH_SIZE or stop == len(unit_ids):
                output = _HierarchicalSoftmax(
                    self, state_buffer[: stop - n_scored], targets[n_scored:stop]
                )
                scores[layout.order[n_scored:stop][output.order]] = (
                    output.log_probabilities()
                )
                n_scored = stop
        return np.add.reduceat(scores, np.cumsum(lengths) - lengths, dtype=np.float64)

    def learn(self, unit_ids: np.ndarray) -> None:
        """Run one epoch of truncated backpropagation over concatenated sequences, with linear learning rate decay."""
        window = self.settings.window
        batch_size = int(np.clip(len(unit_ids) // (window * _LEAST_UPDATES), 1, _LANES))
        steps = math.ceil(len(unit_ids) / batch_size)
        # np.resize pads the end of the batch by wrapping around to the first sequence.
        inputs, targets = (
            np.resize(ids, (batch_size, steps)).T.copy()
            for ids in (np.roll(unit_ids, 1), unit_ids)
        )
        optimizer = AdamOptimizer(self.weights, floor=1e-5)
        state = np.zeros((self.settings.hidden, batch_size), np.float32)
        for start in range(0, steps, window):
            gradient, state = self.gradient(
                inputs[start : start + window], targets[start : start + window], state
            )
            optimizer.descend(
                gradient, self.settings.learning_rate * (1 - start / steps)
            )

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean loss over one (steps, batch size) window, and the final hidden state."""
        hidden = self.settings.hidden
        grads = GruNetwork(self.settings)
        caches = []
        carry_mask = (inputs != END_TOKEN_ID).astype(np.float32)
        states = np.ones((*inputs.shape, hidden + 1), np.float32)
        for step, unit_ids in enumerate(inputs):
            state, cache = self._step(unit_ids, state * carry_mask[step])
            states[step, :, :hidden] = state.T
            caches.append(cache)

        d_outputs = _HierarchicalSoftmax(
            self, states.reshape(-1, hidden + 1), targets.ravel()
        ).backward(grads)
        d_outputs = d_outputs.reshape(*inputs.shape, hidden)
        d_embedded = np.empty_like(d_outputs)
        d_state = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            d_embedded[step], d_state = self._step_back(
                d_state + d_outputs[step].T, caches[step], grads
            )
            d_state *= carry_mask[step]
        input_ids = inputs.ravel().astype(np.intp)
        for column, values in enumerate(d_embedded.reshape(-1, hidden).T):
            grads.embedding[:, column] = np.bincount(
                input_ids, values, self.settings.units
            )
        return grads.weights / inputs.size, state

    def _step(
        self, unit_ids: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Run one forward step. Return the next hidden state and the activations cached for the backward pass."""
        hidden = self.settings.hidden
        embedded = self.embedding.take(unit_ids, axis=0)
        input_proj = self.from_input @ embedded.T
        state_proj = self.from_state @ state
        input_proj += self.gate_bias
        gates = 0.5 + 0.5 * np.tanh(
            0.5 * (input_proj[: 2 * hidden] + state_proj[: 2 * hidden])
        )
        reset, update = gates[:hidden], gates[hidden:]
        candidate = np.tanh(input_proj[2 * hidden :] + reset * state_proj[2 * hidden :])
        return candidate + update * (state - candidate), (
            embedded,
            state,
            gates,
            state_proj[2 * hidden :],
            candidate,
        )

    def _step_back(
        self, d_next_state: np.ndarray, cache: tuple, grads: GruNetwork
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate one step into ``grads``. Return the gradients of the embedded input and the previous state."""
        hidden = self.settings.hidden
        embedded, state, gates, state_proj, candidate = cache
        d_carry = d_next_state * gates[hidden:]
        d_candidate = (d_next_state - d_carry) * (1 - candidate * candidate)
        d_gates = np.concatenate(
            [d_candidate * state_proj, d_next_state * (state - candidate), d_candidate]
        )
        d_gates[: 2 * hidden] *= gates * (1 - gates)
        grads.from_input += d_gates @ embedded
        grads.gate_bias += d_gates.sum(axis=1, keepdims=True)
        d_embedded = d_gates.T @ self.from_input
        d_gates[2 * hidden :] *= gates[:hidden]
        grads.from_state += d_gates @ state.T
        return d_embedded, d_carry + self.from_state.T @ d_gates


class _HierarchicalSoftmax:
    """Class and member softmaxes for a batch of states, sorted by target so each class needs one matrix product."""

    def __init__(self, network: GruNetwork, states: np.ndarray, targets: np.ndarray):
        settings = network.settings
        self.network = network
        self.order = np.argsort(targets, kind="stable")
        self.states = states.take(self.order, axis=0)
        columns = np.arange(len(targets))
        classes, members = np.divmod(targets[self.order], settings.members)
        self.true_class = (classes, columns)
        self.true_member = (members, columns)
        bounds = pairwise(
            np.searchsorted(classes, np.arange(settings.classes + 1)).tolist()
        )
        self.spans = [
            (class_id, slice(start, stop))
            for class_id, (start, stop) in enumerate(bounds)
            if start < stop
        ]
        logits = np.empty((settings.members, len(targets)), np.float32)
        for class_id, span in self.spans:
            np.matmul(
                network.to_member[class_id], self.states[span].T, out=logits[:, span]
            )
        self.of_class = _softmax(network.to_class @ self.states.T)
        self.of_member = _softmax(logits)

    def log_probabilities(self) -> np.ndarray:
        """Return the log probability of each target, in sorted order."""
        return np.log(self.of_class[self.true_class]) + np.log(
            self.of_member[self.true_member]
        )

    def backward(self, grads: GruNetwork) -> np.ndarray:
        """Write the output layer gradients to ``grads`` and return the state gradients in the original input order."""
        self.of_class[self.true_class] -= 1
        self.of_member[self.true_member] -= 1
        grads.to_class[:] = self.of_class @ self.states
        d_states = self.of_class.T @ self.network.to_class[:, :-1]
        for class_id, span in self.spans:
            grads.to_member[class_id] = self.of_member[:, span] @ self.states[span]
            d_states[span] += (
                self.of_member[:, span].T @ self.network.to_member[class_id, :, :-1]
            )
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(inverse_order))
        return d_states.take(inverse_order, axis=0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits
