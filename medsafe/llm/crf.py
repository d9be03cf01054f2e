"""A linear-chain conditional random field in numpy, over batches of padded sequences."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


def _padded(sequences: Sequence[Sequence[Sequence[int]]], spare: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers in one array, filled up with ``spare``, and the lengths."""
    lengths = np.array([len(s) for s in sequences])
    width = len(sequences[0][0])
    out = np.full((len(sequences), lengths.max(), width), spare, np.int64)
    for i, s in enumerate(sequences):
        out[i, : len(s)] = s
    return out, lengths


class Field(NamedTuple):
    """``weights[feature, label]`` (the last row is 0, for unknown features) and ``moves[label, next label]``."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, sequences: Sequence[Sequence[Sequence[int]]]) -> list[np.ndarray]:
        """The best labels of each sequence, by Viterbi; similar lengths are decoded together."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(sequences)
        order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
        first = 0
        while first < len(order):
            most = max(8, 2 * len(sequences[order[first]]))
            last = first
            while last < len(order) and last - first < 4096 and len(sequences[order[last]]) <= most:
                last += 1
            part = order[first:last]
            features, lengths = _padded([sequences[i] for i in part], len(self.weights) - 1)
            scores = self.weights[features].sum(axis=2)
            best, back = scores[:, 0], []
            for t in range(1, scores.shape[1]):
                ways = best[:, :, None] + self.moves
                came, value = ways.argmax(1), ways.max(1) + scores[:, t]
                running = (t < lengths)[:, None]
                back.append(np.where(running, came, np.arange(scores.shape[2])))
                best = np.where(running, value, best)
            labels = [best.argmax(1)]
            for came in reversed(back):
                labels.append(came[np.arange(len(part)), labels[-1]])
            table = np.stack(labels[::-1], axis=1)
            for row, i in enumerate(part):
                out[i] = table[row, : lengths[row]]
            first = last
        return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def fit(sequences: Sequence[Sequence[Sequence[int]]], labels: Sequence[Sequence[int]], n_features: int, n_labels: int, rounds: int = 120) -> Field:
    """Maximum likelihood with a small quadratic penalty, by adaptive gradient steps over all sequences."""
    features, lengths = _padded(sequences, n_features)
    n, longest, width = features.shape
    inside = np.arange(longest) < lengths[:, None]
    truth = np.zeros((n, longest, n_labels))
    for i, own in enumerate(labels):
        truth[i, np.arange(len(own)), own] = 1
    pairs = np.einsum("ntk,ntl->kl", truth[:, :-1], truth[:, 1:])
    weights, moves = np.zeros((n_features + 1, n_labels)), np.zeros((n_labels, n_labels))
    seen_w, seen_m = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(rounds):
        s = weights[features].sum(axis=2)
        ahead, behind = [s[:, 0]], [np.zeros((n, n_labels))]
        for t in range(1, longest):
            ahead.append(np.where(inside[:, t, None], _log_sum(ahead[-1][:, :, None] + moves, 1) + s[:, t], ahead[-1]))
        for t in range(longest - 1, 0, -1):
            behind.append(np.where(inside[:, t, None], _log_sum(moves + (s[:, t] + behind[-1])[:, None, :], 2), 0))
        a, b = np.stack(ahead, 1), np.stack(behind[::-1], 1)
        whole = _log_sum(ahead[-1], 1)
        chance = np.exp(a + b - whole[:, None, None]) * inside[:, :, None]
        joint = a[:, :-1, :, None] + moves + (s + b)[:, 1:, None, :] - whole[:, None, None, None]
        expected = (np.exp(np.minimum(joint, 0)) * inside[:, 1:, None, None]).sum((0, 1))
        gain = np.zeros_like(weights)
        for f in range(width):
            np.add.at(gain, features[:, :, f], truth - chance)
        gain, turn = gain - 0.05 * weights, pairs - expected - 0.05 * moves
        gain[-1] = 0
        seen_w += gain**2
        seen_m += turn**2
        weights += 0.5 * gain / np.sqrt(seen_w)
        moves += 0.5 * turn / np.sqrt(seen_m)
    return Field(weights, moves)
