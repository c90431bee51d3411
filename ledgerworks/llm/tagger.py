"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Works on windows of equal length, given as arrays of character classes
(windows x characters), with one label per character.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1.0)


@dataclass
class Tagger:
    """Parameters by name; ``forward`` and ``backward`` are the LSTM's directions."""

    classes: int
    labels: int
    hidden: int = 24
    embedding: int = 12
    seed: int = 0
    parameters: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        rng, h, e = np.random.default_rng(self.seed), self.hidden, self.embedding
        self.parameters = {"embedding": rng.normal(0, 0.3, (self.classes, e))}
        for way in ("forward", "backward"):
            self.parameters[f"{way}_in"] = rng.normal(0, e**-0.5, (e, 4 * h))
            self.parameters[f"{way}_own"] = rng.normal(0, h**-0.5, (h, 4 * h))
            self.parameters[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], h)
        self.parameters["out"] = rng.normal(0, h**-0.5, (2 * h, self.labels))
        self.parameters["out_bias"] = np.zeros(self.labels)
        self.parameters["transitions"] = np.zeros((self.labels, self.labels))
        self.parameters = {k: v.astype(np.float32) for k, v in self.parameters.items()}

    def _lstm(self, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        p, h = self.parameters, self.hidden
        fed = x @ p[f"{way}_in"] + p[f"{way}_bias"]
        state = cell = np.zeros((len(x), h), np.float32)
        states, steps = np.empty((*x.shape[:2], h), np.float32), []
        for t in range(x.shape[1]) if way == "forward" else reversed(range(x.shape[1])):
            z = fed[:, t] + state @ p[f"{way}_own"]
            gates, new = _sigmoid(z[:, : 3 * h]), np.tanh(z[:, 3 * h :])
            i, f, o = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h :]
            before, cell_before = state, cell
            cell = f * cell + i * new
            squashed = np.tanh(cell)
            state = states[:, t] = o * squashed
            steps.append((t, i, f, o, new, before, cell_before, squashed))
        return states, steps

    def emissions(self, chars: np.ndarray) -> np.ndarray:
        """Score of every label for every character (windows x characters x labels)."""
        x = self.parameters["embedding"][chars]
        states = np.concatenate([self._lstm(way, x)[0] for way in ("forward", "backward")], axis=2)
        return states @ self.parameters["out"] + self.parameters["out_bias"]

    def _gradient(self, chars: np.ndarray, truth: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        p, (n, length) = self.parameters, chars.shape
        x = p["embedding"][chars]
        runs = {way: self._lstm(way, x) for way in ("forward", "backward")}
        states = np.concatenate([runs["forward"][0], runs["backward"][0]], axis=2)
        scores = states @ p["out"] + p["out_bias"]
        loss, d_scores, d_transitions = self._crf(scores, truth)
        grad = {"transitions": d_transitions, "out_bias": d_scores.sum(axis=(0, 1))}
        grad["out"] = np.einsum("nth,ntl->hl", states, d_scores, optimize=True)
        d_states = d_scores @ p["out"].T
        d_x = np.zeros_like(x)
        for way, part in (("forward", d_states[..., : self.hidden]), ("backward", d_states[..., self.hidden :])):
            own, d_fed = p[f"{way}_own"], np.empty((n, length, 4 * self.hidden), np.float32)
            d_own, d_state, d_cell = np.zeros_like(own), 0.0, 0.0
            for t, i, f, o, new, before, cell_before, squashed in reversed(runs[way][1]):
                d_state = d_state + part[:, t]
                d_cell = d_cell + d_state * o * (1 - squashed**2)
                d_z = np.concatenate(
                    [d_cell * new * i * (1 - i), d_cell * cell_before * f * (1 - f),
                     d_state * squashed * o * (1 - o), d_cell * i * (1 - new**2)], axis=1)
                d_fed[:, t] = d_z
                d_own += before.T @ d_z
                d_state, d_cell = d_z @ own.T, d_cell * f
            grad[f"{way}_own"], grad[f"{way}_bias"] = d_own, d_fed.sum(axis=(0, 1))
            grad[f"{way}_in"] = np.einsum("nte,ntg->eg", x, d_fed, optimize=True)
            d_x += d_fed @ p[f"{way}_in"].T
        grad["embedding"] = np.zeros_like(p["embedding"])
        np.add.at(grad["embedding"], chars, d_x)
        return loss, grad

    def _crf(self, scores: np.ndarray, truth: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean negative log-likelihood of the true labels and its gradients."""
        moves, (n, length, _) = self.parameters["transitions"], scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = scores[:, t] + _logsumexp(ahead[:, t - 1, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            behind[:, t] = _logsumexp(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _logsumexp(ahead[:, -1], 1)
        chance = np.exp(ahead + behind - total[:, None, None])
        pairs = ahead[:, :-1, :, None] + moves + (scores[:, 1:] + behind[:, 1:])[:, :, None, :]
        d_moves = np.exp(pairs - total[:, None, None, None]).sum(axis=(0, 1))
        np.add.at(d_moves, (truth[:, :-1], truth[:, 1:]), -1.0)
        rows, cols = np.arange(n)[:, None], np.arange(length)
        chance[rows, cols, truth] -= 1.0
        right = scores[rows, cols, truth].sum(axis=1) + moves[truth[:, :-1], truth[:, 1:]].sum(axis=1)
        return float((total - right).mean()), chance / n, d_moves / n

    def fit(self, chars: np.ndarray, truth: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.01) -> None:
        """Adam on random batches, with a rate that falls to zero."""
        rng = np.random.default_rng(self.seed)
        first = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        second = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(chars), batch)
            _, grad = self._gradient(chars[chosen], truth[chosen])
            size = np.sqrt(sum(float((g**2).sum()) for g in grad.values()))
            for k, g in grad.items():
                g = g * min(1.0, 5.0 / (size + 1e-9))
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g**2
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.parameters[k] = (self.parameters[k] - rate * (1 - step / (steps + 1)) * move).astype(np.float32)

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best labels of one stretch (characters x labels)."""
        moves, value, came = self.parameters["transitions"], scores[0], []
        for row in scores[1:]:
            paths = value[:, None] + moves
            came.append(paths.argmax(axis=0))
            value = paths.max(axis=0) + row
        labels = [int(value.argmax())]
        for step in reversed(came):
            labels.append(int(step[labels[-1]]))
        return np.array(labels[::-1])
