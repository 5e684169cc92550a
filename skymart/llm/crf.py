"""Linear-chain conditional random fields over named binary features, in numpy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LinearChain:
    """``weights``: scores by label for each feature; ``moves``: from one label to the next."""

    labels: tuple[str, ...]
    weights: dict[str, np.ndarray]
    moves: np.ndarray

    def scores(self, features: Sequence[str]) -> np.ndarray:
        """Scores by label of one position; unknown features count nothing."""
        total = np.zeros(len(self.labels))
        for name in features:
            if (row := self.weights.get(name)) is not None:
                total += row
        return total

    def decode(self, sequences: Sequence[np.ndarray], cells: int = 1_000_000) -> list[np.ndarray]:
        """The best labels of each sequence (scores by position and label), by Viterbi.

        Sequences of similar length are decoded together, at most ``cells`` positions at once.
        """
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(sequences)
        order = sorted((i for i, s in enumerate(sequences) if len(s)), key=lambda i: -len(sequences[i]))
        while order:
            longest = len(sequences[order[0]])
            batch, order = order[: max(1, cells // longest)], order[max(1, cells // longest) :]
            lengths = np.array([len(sequences[i]) for i in batch])
            scores = np.zeros((longest, len(batch), len(self.labels)))
            for k, i in enumerate(batch):
                scores[: lengths[k], k] = sequences[i]
            back = np.zeros(scores.shape, np.int8)
            best, final = scores[0], np.empty_like(scores[0])
            for t in range(longest):
                if t:
                    through = best[:, :, None] + self.moves
                    back[t] = through.argmax(axis=1)
                    best = through.max(axis=1) + scores[t]
                ended = lengths == t + 1
                final[ended] = best[ended]
            label = final.argmax(axis=1)
            path = np.zeros((longest, len(batch)), np.int64)
            for t in range(longest - 1, -1, -1):
                inside = t < lengths
                path[t] = np.where(inside, label, 0)
                if t:
                    label = np.where(inside, back[t][np.arange(len(batch)), label], label)
            for k, i in enumerate(batch):
                out[i] = path[: lengths[k], k]
        return out


def train(sequences: Sequence[Sequence[Sequence[str]]], labels: Sequence[Sequence[str]], names: Sequence[str], penalty: float = 0.02, steps: int = 300) -> LinearChain:
    """Fit weights to labelled sequences of feature lists.

    Maximises the conditional log-likelihood less ``penalty`` times the squared weights, by
    gradient ascent with momentum and per-weight step sizes. The result depends on the
    input only.
    """
    known = {name: i for i, name in enumerate(sorted({f for s in sequences for position in s for f in position}))}
    lengths = np.array([len(s) for s in sequences])
    n, longest, k = len(sequences), int(lengths.max()), len(names)
    inputs = np.zeros((n, longest, len(known)))
    truth = np.zeros((n, longest, k))
    for i, (sequence, own) in enumerate(zip(sequences, labels, strict=True)):
        for t, (position, label) in enumerate(zip(sequence, own, strict=True)):
            inputs[i, t, [known[f] for f in position]] = 1
            truth[i, t, names.index(label)] = 1
    inside = np.arange(longest) < lengths[:, None]
    moved = np.einsum("ita,itb->ab", truth[:, :-1], truth[:, 1:])

    theta = np.zeros((len(known) + k, k))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    flat = inputs.reshape(-1, len(known))
    for step in range(1, steps + 1):
        moves = theta[len(known) :]
        scores = (flat @ theta[: len(known)]).reshape(n, longest, k)
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, longest):
            ahead = np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1) + scores[:, t]
            forward[:, t] = np.where(inside[:, t, None], ahead, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            behind = np.logaddexp.reduce(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(inside[:, t + 1, None], behind, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        chance = np.exp(forward + backward - total[:, None, None]) * inside[:, :, None]
        between = np.exp(forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]) * inside[:, 1:, None, None]
        gradient = np.concatenate([flat.T @ (truth - chance).reshape(-1, k), moved - between.sum(axis=(0, 1))]) - 2 * penalty * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LinearChain(tuple(names), {name: theta[i] for name, i in known.items()}, theta[len(known) :])
