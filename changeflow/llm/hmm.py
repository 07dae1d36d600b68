"""Hidden Markov models over sequences of word classes, for many sequences at once.

Sequences are sorted by length and advance together, one position at a time,
so every step is one small matrix product over all sequences still running.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Parameters(NamedTuple):
    """Probabilities of first states, of state changes, and of classes by state (classes x states)."""

    first: np.ndarray
    change: np.ndarray
    emit: np.ndarray


class Counts(NamedTuple):
    """Expected counts with the same shapes."""

    first: np.ndarray
    change: np.ndarray
    emit: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self])

    @classmethod
    def of_flat(cls, values: np.ndarray, states: int) -> Counts:
        first, change, emit = np.split(values, [states, states + states * states])
        return cls(first, change.reshape(states, states), emit.reshape(-1, states))


def columns(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of sequences from long to short, and how many run at each position."""
    order = np.argsort(-lengths, kind="stable")
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    return order, running


def log_likelihood(classes: np.ndarray, lengths: np.ndarray, model: Parameters) -> np.ndarray:
    """The natural log probability of each sequence, by the scaled forward recursion."""
    order, running = columns(lengths)
    start = (np.cumsum(lengths) - lengths)[order]
    total = np.zeros(len(lengths))
    state = np.tile(model.first, (len(lengths), 1))
    for t, live in enumerate(running):
        state = state[:live] @ model.change if t else state[:live]
        state *= model.emit[classes[start[:live] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:live] += np.log(scale)
    out = np.empty(len(lengths))
    out[order] = total
    return out


def expected_counts(classes: np.ndarray, lengths: np.ndarray, model: Parameters) -> Counts:
    """Baum-Welch counts of all sequences (of at least one class each)."""
    states = len(model.first)
    order, running = columns(lengths)
    start = (np.cumsum(lengths) - lengths)[order]
    place = np.concatenate([[0], np.cumsum(running)])
    by_time = np.concatenate([classes[start[:live] + t] for t, live in enumerate(running)])
    emitted = model.emit[by_time]
    forward = np.empty_like(emitted)
    scales = np.empty((len(by_time), 1), dtype=emitted.dtype)
    state = np.tile(model.first, (len(lengths), 1))
    for t, live in enumerate(running):
        here = slice(place[t], place[t + 1])
        state = (state[:live] @ model.change if t else state[:live]) * emitted[here]
        scales[here] = state.sum(axis=1, keepdims=True)
        state /= scales[here]
        forward[here] = state
    change = np.zeros((states, states))
    backward = np.ones((running[-1], states), dtype=emitted.dtype)
    for t in range(len(running) - 1, 0, -1):
        here, before = slice(place[t], place[t + 1]), slice(place[t - 1], place[t])
        onward = backward * emitted[here] / scales[here]
        change += forward[before][: running[t]].T @ onward
        forward[here] *= backward
        backward = np.ones((running[t - 1], states), dtype=emitted.dtype)
        backward[: running[t]] = onward @ model.change.T
    forward[: place[1]] *= backward
    emit = np.stack([np.bincount(by_time, forward[:, k], minlength=len(model.emit)) for k in range(states)], axis=1)
    return Counts(forward[: place[1]].sum(axis=0), change * model.change, emit)


def maximise(counts: Counts, background: np.ndarray, weight: float = 50.0) -> Parameters:
    """New parameters; each state's classes are smoothed with ``weight`` words of the background."""
    first = (counts.first + 1) / (counts.first + 1).sum()
    change = counts.change + 1
    emit = counts.emit + weight * background[:, None]
    return Parameters(
        first.astype(np.float32),
        (change / change.sum(axis=1, keepdims=True)).astype(np.float32),
        (emit / emit.sum(axis=0)).astype(np.float32),
    )


def pieces(classes: np.ndarray, lengths: np.ndarray, longest: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut sequences into pieces of at most ``longest``, and hand out about ``most`` classes at a time."""
    count = -(-lengths // longest)
    size = np.full(count.sum(), longest)
    size[np.cumsum(count)[count > 0] - 1] = (lengths - (count - 1) * longest)[count > 0]
    ends = np.cumsum(size)
    at = 0
    while at < len(size):
        start = ends[at] - size[at]
        stop = max(int(np.searchsorted(ends, start + most, side="right")), at + 1)
        yield classes[start : ends[stop - 1]], size[at:stop]
        at = stop


def first_guess(background: np.ndarray, states: int) -> Parameters:
    """States that last for some words and prefer classes by chance, the same in every run."""
    rng = np.random.default_rng(0)
    noise = rng.gamma(1.0, size=(len(background), states)) * background[:, None]
    change = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return Parameters(
        np.full(states, 1 / states, dtype=np.float32), change.astype(np.float32), (noise / noise.sum(axis=0)).astype(np.float32)
    )
