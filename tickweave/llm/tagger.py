"""A small linear-chain conditional random field over word shapes, in numpy."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

EDGES = ".,;:!?\"'`<>[]{}|*#=/\\"
SHAPES = ((re.compile(r"[0-9]+"), "9"), (re.compile(r"[A-Z]+"), "A"),
          (re.compile(r"[^\W\d_A-Z]+"), "a"))
DIGIT_STEPS = (1, 3, 4, 5, 9, 12, 20)


def shape_features(word: str) -> list[str]:
    """What the tagger sees of a word: its letters and digits in outline."""
    core = word.strip(EDGES) or word
    shape = core
    for pattern, letter in SHAPES:
        shape = pattern.sub(letter, shape)
    digits = sum(letter.isdigit() for letter in core)
    bucket = sum(digits >= step for step in DIGIT_STEPS)
    features = ["any", f"digits {bucket}"]
    if len(shape) <= 12:
        features.append(f"shape {shape}")
    features += [f"has {sign}" for sign in "@+()-._%:" if sign in core]
    if "9" not in shape and "@" not in shape:
        features.append("letters only" if core.isalpha() else "no digits")
    return features


@dataclass
class Tagger:
    """Weights of the field; label 0 is "outside" and also stands before and after a text."""

    labels: tuple[str, ...]
    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def emission(self, word: str) -> np.ndarray:
        known = [self.features[f] for f in shape_features(word) if f in self.features]
        return self.weights[known].sum(axis=0)

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """Best labels of many sequences of emissions (Viterbi), all advancing together."""
        order = sorted(range(len(sequences)), key=lambda k: -len(sequences[k]))
        lengths = np.array([len(sequences[k]) for k in order])
        if not len(order):
            return []
        scores = np.full((len(order), len(self.labels)), -1e9)
        scores[:, 0] = 0
        came = []
        for step in range(int(lengths[0])):
            active = int(np.searchsorted(-lengths, -step, side="left"))
            reach = scores[:active, :, None] + self.moves
            came.append(reach.argmax(axis=1))
            scores[:active] = reach.max(axis=1) + np.stack(
                [sequences[k][step] for k in order[:active]])
        label = (scores + self.moves[:, 0]).argmax(axis=1)
        found = [np.empty(length, dtype=np.int64) for length in lengths]
        for step in range(int(lengths[0]) - 1, -1, -1):
            for k in range(len(came[step])):
                found[k][step] = label[k]
            label[:len(came[step])] = came[step][np.arange(len(came[step])),
                                                 label[:len(came[step])]]
        result: list[np.ndarray] = [found[0]] * len(order)
        for k, place in enumerate(order):
            result[place] = found[k]
        return result


def train_tagger(rows: list[tuple[list[str], list[str]]], labels: tuple[str, ...],
                 rounds: int = 300, penalty: float = 0.02) -> Tagger:
    """Fit the field to ``(words, labels)`` rows by gradient steps on its log-likelihood."""
    seen = [[shape_features(word) for word in words] for words, _ in rows]
    features = {f: k for k, f in enumerate(sorted({f for row in seen for w in row for f in w}))}
    longest = max(len(words) for words, _ in rows)
    inputs = np.zeros((len(rows), longest, len(features)))
    truth = np.zeros((len(rows), longest, len(labels)))
    mask = np.zeros((len(rows), longest))
    for r, (words, marks) in enumerate(rows):
        mask[r, :len(words)] = 1
        for w, mark in enumerate(marks):
            inputs[r, w, [features[f] for f in seen[r][w]]] = 1
            truth[r, w, labels.index(mark)] = 1
    # Padding behaves like "outside" words without features.
    truth[..., 0] += 1 - mask
    outside = np.zeros((len(rows), 1, len(labels)))
    outside[..., 0] = 1
    path = np.concatenate([outside, truth, outside], axis=1)
    moves_seen = np.einsum("rti,rtj->ij", path[:, :-1], path[:, 1:])
    weights, moves = np.zeros((len(features), len(labels))), np.zeros((len(labels),) * 2)
    memory = [np.zeros_like(weights), np.zeros_like(moves)]
    closed = np.where(mask[..., None] == 0, np.where(np.arange(len(labels)) == 0, 0, -1e9), 0)
    for _ in range(rounds):
        emission = inputs @ weights + closed
        ahead = [np.where(np.arange(len(labels)) == 0, 0.0, -1e9)[None].repeat(len(rows), 0)]
        for step in range(longest):
            ahead.append(_log_sum(ahead[-1][:, :, None] + moves, 1) + emission[:, step])
        total = _log_sum(ahead[-1] + moves[:, 0], 1)
        back = moves[:, 0][None].repeat(len(rows), 0)
        expected, moves_expected = np.zeros_like(truth), np.zeros_like(moves)
        moves_expected[:, 0] += np.exp(ahead[-1] + back - total[:, None]).sum(0)
        for step in range(longest - 1, -1, -1):
            expected[:, step] = np.exp(ahead[step + 1] + back - total[:, None])
            onward = emission[:, step] + back
            pair = ahead[step][:, :, None] + moves + onward[:, None] - total[:, None, None]
            moves_expected += np.exp(pair).sum(0)
            back = _log_sum(moves + onward[:, None], 2)
        slopes = (np.einsum("rtf,rtl->fl", inputs, truth - expected) - penalty * weights,
                  moves_seen - moves_expected - penalty * moves)
        for values, slope, squares in zip((weights, moves), slopes, memory):
            squares += slope ** 2
            values += 0.5 * slope / np.sqrt(squares + 1e-9)
    return Tagger(labels, features, weights, moves)


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis)
    return top + np.log(np.exp(values - np.expand_dims(top, axis)).sum(axis=axis))
