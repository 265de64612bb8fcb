"""A gated recurrent network (Cho et al., 2014) with a class-factored softmax, as tasks run it on their own documents.

A token's probability is that of its class times that of the token within the class. Words are numbered by frequency
and fill equal classes in that order; the stand-in for rare words and the end of a document are classes of their own.
All weights live in one flat vector, which makes them cheap to send, update and average.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from modelmill.llm.arrays import counts_to_offsets, slice_by_cost, ranges
from modelmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

_TOKENS_PER_SCORED_WINDOW = 8192


class _Layers(NamedTuple):
    """Views into the flat vector. Both outputs take the state followed by a 1, so their last column is the bias."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    class_output: np.ndarray
    word_output: np.ndarray


@dataclass(frozen=True)
class Network:
    """The shape of the network: ``hidden`` units, and ``classes`` of ``class_size`` words each."""

    hidden: int = 16
    classes: int = 64
    class_size: int = 64

    @property
    def rare(self) -> int:
        """The token for every word outside the vocabulary, which is also the number of words in it."""
        return self.classes * self.class_size

    @property
    def end(self) -> int:
        return self.rare + 1

    def initial(self, shares: np.ndarray, seed: int = 0) -> np.ndarray:
        """Weights that predict the tokens' overall ``shares`` whatever came before."""
        weights = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        layers = self._layers(weights)
        random = np.random.default_rng(seed)
        for layer in (layers.embedding, layers.from_input, layers.from_state):
            layer[:] = random.normal(0, 0.5 / math.sqrt(self.hidden), layer.shape)
        # The units start with memories of 2 to 50 words.
        layers.gate_bias[: self.hidden, 0] = -np.linspace(0, math.log(50), self.hidden)
        shares = np.maximum(shares, 1e-12)
        words = shares[: self.rare].reshape(self.classes, self.class_size)
        layers.class_output[:, -1] = np.log([*words.sum(axis=1), *shares[self.rare :]])
        layers.word_output[:, :, -1] = np.log(words / words.sum(axis=1, keepdims=True))
        return weights

    def log_probabilities(
        self, weights: np.ndarray, tokens: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """The natural log probability of each whole document; ``bounds`` says where they lie in ``tokens``.

        The documents advance side by side, longest first, and each keeps its state from one window to the next.
        """
        layers = self._layers(weights)
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        inputs = np.roll(tokens, 1)
        inputs[bounds[:-1]] = self.end
        state = np.zeros((self.hidden, len(order)), weights.dtype)
        totals = np.zeros(len(order))
        for window in slice_by_cost(running, _TOKENS_PER_SCORED_WINDOW):
            documents = order[ranges(0, running[window])]
            places = bounds[documents] + np.repeat(
                np.arange(window.start, window.stop), running[window]
            )
            driven = (
                layers.from_input @ layers.embedding.take(inputs[places], axis=0).T
                + layers.gate_bias
            )
            states = np.ones((len(places), self.hidden + 1), weights.dtype)
            for start, end in pairwise(counts_to_offsets(running[window]).tolist()):
                state = self._step(
                    layers, driven[:, start:end], state[:, : end - start]
                )[0]
                states[start:end, :-1] = state.T
            totals += np.bincount(
                documents, self._predict(layers, states, tokens[places])[0], len(totals)
            )
        return totals

    def gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Backpropagate through one window of steps by lanes: its summed loss, the gradient and the state after it."""
        gradient = np.zeros_like(weights)
        size = self.hidden
        layers = self._layers(weights)
        slopes = self._layers(gradient)
        embedded = layers.embedding.take(inputs, axis=0)
        continues = (inputs != self.end).astype(weights.dtype)
        states = np.ones((*inputs.shape, size + 1), weights.dtype)
        steps = []
        for time in range(len(inputs)):
            before = state * continues[time]
            state, *inner = self._step(
                layers, layers.from_input @ embedded[time].T + layers.gate_bias, before
            )
            states[time, :, :-1] = state.T
            steps.append((before, *inner))

        logs, by_state = self._predict(
            layers, states.reshape(-1, size + 1), targets.ravel(), slopes
        )
        by_state = by_state.reshape(states.shape)
        by_embedded = np.empty((size, *inputs.shape), weights.dtype)
        carried = np.zeros_like(state)
        by_gates = np.empty((3 * size, inputs.shape[1]), weights.dtype)
        for time, (before, gates, recalled, candidate) in reversed(
            list(enumerate(steps))
        ):
            carried += by_state[time, :, :-1].T
            by_gates[2 * size :] = carried * gates[:size] * (1 - candidate * candidate)
            by_gates[:size], by_gates[size : 2 * size] = (
                carried * (candidate - before),
                by_gates[2 * size :] * recalled,
            )
            by_gates[: 2 * size] *= gates * (1 - gates)
            slopes.from_input[:] += by_gates @ embedded[time]
            slopes.gate_bias[:, 0] += by_gates.sum(axis=1)
            by_embedded[:, time] = layers.from_input.T @ by_gates
            by_gates[2 * size :] *= gates[size:]
            slopes.from_state[:] += by_gates @ before.T
            carried = (
                carried * (1 - gates[:size]) + layers.from_state.T @ by_gates
            ) * continues[time]
        for unit, values in enumerate(by_embedded):
            slopes.embedding[:, unit] = np.bincount(
                inputs.ravel(), values.ravel(), self.end + 1
            )
        return -float(logs.sum()), gradient, state

    def _step(
        self, layers: _Layers, driven: np.ndarray, before: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """The next state, and what backpropagation needs: both gates, the recalled state and the candidate."""
        size = self.hidden
        recurrent = layers.from_state @ before
        gates = recurrent[: 2 * size]
        recalled = recurrent[2 * size :]
        gates += driven[: 2 * size]
        # The logistic function by way of tanh, which cannot overflow.
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate = np.tanh(driven[2 * size :] + gates[size:] * recalled)
        return before + gates[:size] * (candidate - before), gates, recalled, candidate

    def _predict(
        self,
        layers: _Layers,
        states: np.ndarray,
        targets: np.ndarray,
        slopes: _Layers | None = None,
    ):
        """Each target's log probability. Given ``slopes``, fills in the outputs' and returns the states' gradient."""
        classes = np.where(
            targets < self.rare,
            targets // self.class_size,
            targets - self.rare + self.classes,
        )
        bounds = counts_to_offsets(
            np.bincount(classes, minlength=self.classes)[: self.classes]
        )
        words = np.argsort(classes.astype(np.uint16), kind="stable")[: bounds[-1]]
        members = [
            (index, slice(*ends))
            for index, ends in enumerate(pairwise(bounds.tolist()))
            if ends[0] < ends[1]
        ]

        by_class = layers.class_output @ states.T
        word_states = states.take(words, axis=0)
        by_word = np.empty((self.class_size, len(words)), states.dtype)
        for index, part in members:
            np.matmul(
                layers.word_output[index], word_states[part].T, out=by_word[:, part]
            )
        logs = _log_softmax(by_class, classes, slopes is not None)
        logs[words] += _log_softmax(
            by_word, targets[words] % self.class_size, slopes is not None
        )
        if slopes is None:
            return logs, None

        slopes.class_output[:] = by_class @ states
        by_state = by_class.T @ layers.class_output
        by_word_state = np.empty_like(word_states)
        for index, part in members:
            np.matmul(
                by_word[:, part], word_states[part], out=slopes.word_output[index]
            )
            np.matmul(
                by_word[:, part].T, layers.word_output[index], out=by_word_state[part]
            )
        by_state[words] = by_state.take(words, axis=0) + by_word_state
        return logs, by_state

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        size, gates = self.hidden, 3 * self.hidden
        outputs = (self.classes + 2, size + 1), (
            self.classes,
            self.class_size,
            size + 1,
        )
        return [
            (self.end + 1, size),
            (gates, size),
            (gates, size),
            (gates, 1),
            *outputs,
        ]

    def _layers(self, weights: np.ndarray) -> _Layers:
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in self._shapes[:-1]])
        )
        return _Layers(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes))
        )


class Learner:
    """Truncated backpropagation with Adam (Kingma and Ba, 2015), over however many token streams it is given."""

    MAX_LANES = 512
    MIN_UPDATES_PER_STREAM = 128

    def __init__(self, network: Network, weights: np.ndarray, rate: float, window: int):
        self.network = network
        self.weights = weights.copy()
        self.rate = rate
        self.window = window
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._updates = 0

    def learn(self, tokens: np.ndarray) -> None:
        """Cut whole documents in a row into lanes, whose states carry over from window to window."""
        lanes = min(
            max(len(tokens) // (self.window * self.MIN_UPDATES_PER_STREAM), 16),
            self.MAX_LANES,
            len(tokens),
        )
        shape = lanes, -(-len(tokens) // lanes)
        inputs, targets = (
            np.resize(stream, shape).T for stream in (np.roll(tokens, 1), tokens)
        )
        state = np.zeros((self.network.hidden, lanes), self.weights.dtype)
        for start in range(0, len(inputs), self.window):
            some = [
                stream[start : start + self.window].astype(np.intp, order="C")
                for stream in (inputs, targets)
            ]
            _, gradient, state = self.network.gradient(self.weights, *some, state)
            self._update(gradient)

    def _update(self, gradient: np.ndarray) -> None:
        self._updates += 1
        # The offset keeps the moments of idle weights from decaying into slow subnormal numbers.
        gradient += 1e-12
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        unbiased = math.sqrt(1 - 0.99**self._updates) / (1 - 0.9**self._updates)
        self.weights -= (
            self.rate * unbiased * self._mean / (np.sqrt(self._square) + 1e-3)
        )


def _log_softmax(
    scores: np.ndarray, targets: np.ndarray, differentiate: bool
) -> np.ndarray:
    """The log probability of each column's target. ``scores`` is overwritten, on request with the loss's gradient."""
    chosen = targets * np.int64(len(targets)) + np.arange(len(targets))
    flat = scores.reshape(-1)
    scores -= scores.max(axis=0)
    logs = flat[chosen]
    np.exp(scores, out=scores)
    totals = scores.sum(axis=0)
    if differentiate:
        scores *= 1 / totals
        flat[chosen] -= 1
    return logs - np.log(totals)
