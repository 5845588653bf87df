"""A small gated recurrent network over words in classes, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


#: The score of a place that no word has; its probability is 0.
NEVER = -1e4


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function of ``x``, in its place."""
    x = np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


class GatedNetwork:
    """Predicts the next class of a sequence, and the next word within it, from all classes before.

    ``shares`` has a row per class and a column per word: the logs of the words' shares, up to a constant, as they are
    before anything is learned.  A class of one word has that in the first column and -inf in the others.  A word is
    given as its place in ``shares``, counted row by row.

    ``parts`` are the weights: class to gates, state to gates, state to class scores, the scores' offsets, state to
    word scores, and their offsets.  The gates are update, reset and candidate.  Offsets are kept as the weights of one
    more unit, which is always 1, so that the product with the state adds them.
    """

    def __init__(self, shares: np.ndarray, size: int = 24, weights: np.ndarray | None = None, seed: int = 1):
        self.classes, self.slots, self.size = *shares.shape, size
        self.shared = np.isfinite(shares[:, 1:]).any(1)
        shapes = [(self.classes, 3 * size), (size, 3 * size), (size + 1, self.classes), (*shares.shape, size + 1)]
        cuts = np.cumsum([np.prod(s) for s in shapes])
        if weights is None:
            weights = np.random.default_rng(seed).normal(0, size**-0.5, cuts[-1])
            words = weights[cuts[2] :].reshape(shapes[3])
            words[:] = 0
            words[:, :, -1] = np.maximum(shares - shares.max(1, keepdims=True), NEVER)
        self.weights = np.array(weights, np.float32)
        self.inputs, self.recurrent, self.outputs, self.words = self.split(self.weights, cuts, shapes)
        self.parts = [
            self.inputs, self.recurrent, self.outputs[:size], self.outputs[size:], self.words[:, :, :size], self.words[:, :, size:]
        ]
        self.split_like = lambda values: self.split(values, cuts, shapes)

    @staticmethod
    def split(values: np.ndarray, cuts: np.ndarray, shapes: list[tuple]) -> list[np.ndarray]:
        return [p.reshape(s) for p, s in zip(np.split(values, cuts[:-1]), shapes)]

    def forward(self, given: np.ndarray, state: np.ndarray):
        """States after each step of ``given``, classes by step and sequence, and what :meth:`backward` needs.

        A state has a row per unit and a column per sequence, so that parts of it are contiguous.
        """
        inputs, recurrent = self.inputs, np.ascontiguousarray(self.recurrent.T)
        n, states, kept = self.size, np.empty((len(given) + 1, *state.shape), np.float32), []
        states[0] = state
        for t, classes in enumerate(given):
            x, s = np.ascontiguousarray(inputs[classes].T), recurrent @ states[t]
            gates = _sigmoid(x[: 2 * n] + s[: 2 * n])
            update, reset = gates[:n], gates[n:]
            candidate = np.tanh(x[2 * n :] + reset * s[2 * n :])
            states[t + 1] = candidate + update * (states[t] - candidate)
            kept.append((update, reset, candidate, s[2 * n :]))
        return states, kept

    @staticmethod
    def after(states: np.ndarray) -> np.ndarray:
        """A column for the state after each step of each sequence, step by step, with a further unit that is 1."""
        units = np.ones((states.shape[1] + 1, len(states) - 1, states.shape[2]), np.float32)
        units[:-1] = states[1:].transpose(1, 0, 2)
        return units.reshape(len(units), -1)

    def class_scores(self, after: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Some columns of ``after`` at a time, and there a row per class: logs of the next class's probability, up to a constant.

        So few columns that their scores stay in the processor's cache.
        """
        output = np.ascontiguousarray(self.outputs.T)
        # Units lie between -1 and 1. Scores that stay within 80 of 0 have exponentials that a 32-bit number holds.
        small = np.abs(output).sum(1).max() < 80
        for at in range(0, after.shape[1], 256):
            scores = output @ after[:, at : at + 256]
            if not small:
                scores -= scores.max(0)
            yield slice(at, at + 256), scores

    def by_class(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order that sorts ``classes``, and where each class begins in it, with the end after the last."""
        order = np.argsort(classes.astype(np.uint8 if self.classes <= 256 else np.int64), kind="stable")
        return order, np.concatenate([[0], np.cumsum(np.bincount(classes, minlength=self.classes))])

    def word_scores(self, words: np.ndarray, counts: np.ndarray, after: np.ndarray) -> Iterator[tuple]:
        """For each class of several words: its number, the steps that want one of them, and the words' scores there.

        Steps are places in ``words``, counted row by row.  Of each, the state before and the word's column follow.
        Scores have a row per word and are logs of probabilities up to a constant for each step.
        """
        classes, columns = np.divmod(words.ravel(), self.slots)
        steps = np.flatnonzero(self.shared[classes] & (counts.ravel() > 0))
        order, starts = self.by_class(classes[steps])
        steps = steps[order]
        before = after[:, steps]
        for c, (start, end) in enumerate(pairwise(starts.tolist())):
            if start < end:
                state = before[:, start:end]
                scores = self.words[c] @ state
                scores -= scores.max(0)
                yield c, steps[start:end], state, columns[steps[start:end]], scores

    def backward(self, given: np.ndarray, words: np.ndarray, counts: np.ndarray, states: np.ndarray, kept: list) -> np.ndarray:
        """The gradient of the mean loss over a window; ``counts`` is 0 at steps after a sequence's end."""
        n, gradient = self.size, np.zeros_like(self.weights)
        recurrent, output = self.recurrent, self.outputs[:n]
        d_inputs, d_recurrent, d_output, d_words = self.split_like(gradient)
        after = self.after(states)
        tokens = max(1, counts.sum())
        share, wanted = counts.ravel() / tokens, words.ravel() // self.slots
        above = np.zeros((n, words.size), np.float32)
        for c, steps, state, columns, error in self.word_scores(words, counts, after):
            np.exp(error, out=error)
            error /= error.sum(0) * tokens
            error[columns, np.arange(len(steps))] -= 1 / tokens
            d_words[c] = error @ state.T
            above[:, steps] = self.words[c, :, :n].T @ error
        for at, error in self.class_scores(after):
            np.exp(error, out=error)
            error *= share[at] / error.sum(0)
            error[wanted[at], np.arange(error.shape[1])] -= share[at]
            d_output += after[:, at] @ error.T
            above[:, at] += output @ error
        above = np.ascontiguousarray(above.reshape(n, *words.shape).transpose(1, 0, 2))
        d_inner, d_state = np.empty((len(given), 3 * n, given.shape[1]), np.float32), np.zeros_like(states[0])
        for t in range(len(given) - 1, -1, -1):
            update, reset, candidate, s = kept[t]
            d = d_state + above[t]
            d_gates = d_inner[t]
            d_candidate = d * (1 - update) * (1 - candidate * candidate)
            d_gates[:n] = d * (states[t] - candidate) * update * (1 - update)
            d_gates[n : 2 * n] = d_candidate * s * reset * (1 - reset)
            d_gates[2 * n :] = d_candidate
            d_scaled = d_gates.copy()
            d_scaled[2 * n :] *= reset  # as the state's part of the candidate sees it
            d_recurrent += states[t] @ d_scaled.T
            d_state = d * update + recurrent @ d_scaled
        steps, starts = self.by_class(given.ravel())
        present = starts[:-1] < starts[1:]
        d_inner = d_inner.transpose(1, 0, 2).reshape(3 * n, -1)[:, steps]
        d_inputs[present] = np.add.reduceat(d_inner, starts[:-1][present], axis=1).T
        return gradient


def windows(sequences: list[np.ndarray], start: int, steps: int, words: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words given, wanted and counted, by step and sequence, window after window.

    ``sequences`` are longest first, so that those that go on are always the first ones.  Each begins after ``start``.
    A window has ``steps`` steps, or as many more as it takes to hold ``words`` words where few sequences go on.
    """
    lengths = np.array([len(s) for s in sequences])
    at = 0
    while at < lengths.max(initial=0):
        live = int((lengths > at).sum())
        width = min(max(steps, words // live), int(lengths[0]) - at)
        wanted = np.zeros((width + 1, live), np.int64)
        for i, s in enumerate(sequences[:live]):
            part = s[max(0, at - 1) : at + width]
            wanted[(at == 0) : (at == 0) + len(part), i] = part
        if at == 0:
            wanted[0] = start
        yield wanted[:-1], wanted[1:], (np.arange(at, at + width)[:, None] < lengths[:live]).astype(np.float32)
        at += width


class Trainer:
    """Truncated backpropagation with a step size of its own for each weight."""

    def __init__(self, network: GatedNetwork, rate: float = 0.01):
        self.network, self.rate, self.steps = network, rate, 0
        self.mean = np.zeros_like(network.weights)
        self.square = np.zeros_like(network.weights)

    def learn(self, sequences: list[np.ndarray], start: int, steps: int = 32) -> None:
        """One pass over ``sequences``, longest first; the state goes on from window to window, the gradient does not."""
        state = np.zeros((self.network.size, len(sequences)), np.float32)
        for given, wanted, counts in windows(sequences, start, steps):
            given = given // self.network.slots
            states, kept = self.network.forward(given, state[:, : given.shape[1]])
            gradient = self.network.backward(given, wanted, counts, states, kept)
            state = states[-1]
            self.steps += 1
            self.mean += 0.1 * (gradient - self.mean)
            self.square += 0.01 * (gradient**2 - self.square)
            scale = np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-6
            self.network.weights -= self.rate * self.mean / (1 - 0.9**self.steps) / scale


def log_likelihoods(network: GatedNetwork, sequences: list[np.ndarray], start: int, steps: int = 32) -> np.ndarray:
    """Natural log-probability of each whole sequence; ``sequences`` are longest first."""
    total, state = np.zeros(len(sequences)), np.zeros((network.size, len(sequences)), np.float32)
    for given, wanted, counts in windows(sequences, start, steps, words=8192):
        states, _ = network.forward(given // network.slots, state[:, : given.shape[1]])
        state, after = states[-1], network.after(states)
        for _, at, _, columns, scores in network.word_scores(wanted, counts, after):
            own = scores[columns, np.arange(len(at))]
            own -= np.log(np.exp(scores, out=scores).sum(0))
            total[: wanted.shape[1]] += np.bincount(at % wanted.shape[1], own, wanted.shape[1])
        logs, classes = np.empty(wanted.size), wanted.ravel() // network.slots
        for at, scores in network.class_scores(after):
            own = scores[classes[at], np.arange(scores.shape[1])]
            logs[at] = own - np.log(np.exp(scores, out=scores).sum(0))
        total[: wanted.shape[1]] += (logs.reshape(wanted.shape) * counts).sum(0)
    return total
