"""A linear-chain conditional random field in numpy.

Sequences are padded and handled together, one step along all of them at a
time, both when fitting (forward-backward, gradient ascent) and when decoding
(Viterbi).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class RandomField:
    """Weights of each feature for each label, and of each step between labels."""

    labels: list[str]
    features: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray
    allowed: np.ndarray  # added to steps: 0, or a large penalty where a step can't be

    def scores(self, words: Sequence[Sequence[str]]) -> np.ndarray:
        """Label scores of words given by their features; unknown features count nothing."""
        out = np.zeros((len(words), len(self.labels)))
        for i, names in enumerate(words):
            out[i] = self.weights[[self.features[f] for f in names if f in self.features]].sum(axis=0)
        return out

    def decode(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Best labels of consecutive sequences whose words' scores lie one after the other."""
        order = np.argsort(-lengths, kind="stable")
        begins = (np.cumsum(lengths) - lengths)[order]
        sorted_lengths = lengths[order]
        steps = self.steps + self.allowed
        best = scores[begins] + steps[0]  # label 0 stands before each sequence
        back = np.zeros(scores.shape, dtype=np.int64)
        last = np.zeros(len(lengths), dtype=np.int64)
        for t in range(1, int(sorted_lengths[0]) + 1 if len(lengths) else 0):
            going = int(np.searchsorted(-sorted_lengths, -t, "left"))  # sequences longer than t
            last[going:len(best)] = (best[going:]).argmax(axis=1)
            ways = best[:going, :, None] + steps
            back[begins[:going] + t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[begins[:going] + t]
        labels = np.zeros(len(scores), dtype=np.int64)
        label = last
        for t in range(int(sorted_lengths[0]) - 1 if len(lengths) else -1, -1, -1):
            going = int(np.searchsorted(-sorted_lengths, -t, "left"))
            at = begins[:going] + t
            labels[at] = label[:going]
            if t:
                label = label.copy()
                label[:going] = back[at, label[:going]]
        return labels


def fit_field(sequences: Sequence[tuple[Sequence[Sequence[str]], Sequence[str]]], labels: Sequence[str],
              rounds: int = 300, rate: float = 0.2, penalty: float = 0.02) -> RandomField:
    """Fit to (features of each word, label of each word) pairs; labels[0] is "nothing".

    A label "I-x" can only follow "B-x" or "I-x".
    """
    features = {f: i for i, f in enumerate(sorted({f for words, _ in sequences for w in words for f in w}))}
    n, longest, k = len(sequences), max(len(w) for w, _ in sequences), len(labels)
    x = np.zeros((n, longest, len(features)))
    y = np.zeros((n, longest, k))
    real = np.zeros((n, longest, 1))
    for i, (words, names) in enumerate(sequences):
        for t, (word, name) in enumerate(zip(words, names)):
            x[i, t, [features[f] for f in word]] = 1
            y[i, t, labels.index(name)] = 1
            real[i, t] = 1
    allowed = np.array([[0.0 if b[0] != "I" or a[1:] == b[1:] and a[0] in "BI" else -1e4
                         for b in labels] for a in labels])
    before = np.concatenate([np.tile(np.eye(k)[0], (n, 1, 1)), y[:, :-1]], axis=1)
    seen_steps = np.einsum("nta,ntb->ab", before, y)
    weights, steps = np.zeros((len(features), k)), np.zeros((k, k))
    moments = [np.zeros_like(weights), np.zeros_like(steps)]
    for _ in range(rounds):
        score, move = x @ weights, steps + allowed
        forward, backward = np.zeros((n, longest, k)), np.zeros((n, longest, k))
        forward[:, 0] = score[:, 0] + move[0]
        for t in range(1, longest):
            new = _log_sum(forward[:, t - 1, :, None] + move, 1) + score[:, t]
            forward[:, t] = np.where(real[:, t] > 0, new, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            new = _log_sum(move + (score[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1] > 0, new, 0.0)
        total = _log_sum(forward[:, -1], 1)[:, None, None]
        chance = np.exp(forward + backward - total) * real
        expected = np.zeros((k, k))
        expected[0] += chance[:, 0].sum(axis=0)
        for t in range(1, longest):
            pair = forward[:, t - 1, :, None] + move + (score[:, t] + backward[:, t])[:, None, :] - total
            expected += (np.exp(pair) * real[:, t, :, None]).sum(axis=0)
        slopes = [np.einsum("ntf,ntk->fk", x, y - chance) - penalty * weights, seen_steps - expected - penalty * steps]
        for value, slope, moment in zip((weights, steps), slopes, moments):
            moment += slope ** 2
            value += rate * slope / (np.sqrt(moment) + 1e-8)
    return RandomField(list(labels), features, weights, steps, allowed)
