"""A linear-chain conditional random field with two labels.

A chain is a sequence of tokens labelled 0 or 1.  A token's features give a
score for label 1 over label 0, and neighbouring labels have scores for each
pair.  All functions work on many chains at once: ``scores`` has one row per
chain, filled up at the end, and ``lengths`` says how much of a row counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def pad(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of all chains one after the other as one row per chain, and where they are."""
    inside = np.arange(lengths.max(initial=1)) < lengths[:, None]
    table = np.zeros(inside.shape)
    table[inside] = values
    return table, inside


def _forward_backward(scores: np.ndarray, lengths: np.ndarray, pairs: np.ndarray):
    """Normalized forward and backward weights of each token, and the tokens' own weights."""
    own = np.empty((scores.shape[1], 2, len(scores)))
    own[:, 1] = 1 / (1 + np.exp(-np.clip(scores.T, -30, 30)))
    own[:, 0] = 1 - own[:, 1]
    own = np.maximum(own, 1e-13)
    step = np.exp(pairs)
    forward, backward = np.empty_like(own), np.ones_like(own)
    forward[0] = own[0]
    for t in range(1, len(own)):
        f = (step.T @ forward[t - 1]) * own[t]
        forward[t] = f / (f[0] + f[1])
    for t in range(len(own) - 2, -1, -1):
        b = step @ (own[t + 1] * backward[t + 1])
        backward[t] = np.where(t + 1 < lengths, b / (b[0] + b[1]), 1.0)
    return forward, backward, own


def marginals(scores: np.ndarray, lengths: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each token, given its whole chain."""
    forward, backward, _ = _forward_backward(scores, lengths, pairs)
    both = forward * backward
    return (both[:, 1] / (both[:, 0] + both[:, 1])).T


def viterbi(scores: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Most probable labels of one chain."""
    best, came = np.array([0.0, scores[0]]), np.zeros((len(scores), 2), dtype=int)
    for t in range(1, len(scores)):
        options = best[:, None] + pairs
        came[t] = options.argmax(axis=0)
        best = options.max(axis=0) + (0.0, scores[t])
    labels = np.empty(len(scores), dtype=int)
    labels[-1] = best.argmax()
    for t in range(len(scores) - 1, 0, -1):
        labels[t - 1] = came[t, labels[t]]
    return labels


@dataclass
class ChainModel:
    """Weight of each feature for label 1, and scores ``pairs[before, after]``."""

    weights: dict[str, float]
    pairs: np.ndarray


def train(chains: list[list[tuple[list[str], int]]], steps: int = 150, rate: float = 0.5, penalty: float = 1e-4) -> ChainModel:
    """Fit a model to chains of ``(features, label)`` by gradient ascent on the likelihood."""
    lengths = np.array([len(chain) for chain in chains])
    names: dict[str, int] = {}
    feature, token, labels = [], [], []
    for chain in chains:
        for features, label in chain:
            feature += [names.setdefault(name, len(names)) for name in features]
            token += [len(labels)] * len(features)
            labels.append(label)
    feature, token = np.array(feature), np.array(token)
    truth, inside = pad(np.array(labels, dtype=float), lengths)
    weights, pairs = np.zeros(len(names)), np.zeros((2, 2))
    seen_weights, seen_pairs = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    follows = inside[:, 1:]
    observed = np.array(
        [[np.sum((truth[:, :-1] == a) & (truth[:, 1:] == b) & follows) for b in (0, 1)] for a in (0, 1)]
    )
    for _ in range(steps):
        scores, _ = pad(np.bincount(token, weights[feature], len(labels)), lengths)
        forward, backward, own = _forward_backward(scores, lengths, pairs)
        both = forward * backward
        expected = (both[:, 1] / (both[:, 0] + both[:, 1])).T
        error = (truth - expected)[inside]
        slope = np.bincount(feature, error[token], len(names)) / len(labels) - penalty * weights
        joint = forward[:-1, :, None] * np.exp(pairs)[None, :, :, None] * (own * backward)[1:, None]
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        pair_slope = (observed - (joint * follows.T[:, None, None]).sum(axis=(0, 3))) / len(labels) - penalty * pairs
        seen_weights += slope**2
        seen_pairs += pair_slope**2
        weights += rate * slope / np.sqrt(seen_weights)
        pairs += rate * pair_slope / np.sqrt(seen_pairs)
    return ChainModel({name: float(weights[i]) for name, i in names.items()}, pairs)
