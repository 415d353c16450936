"""A character tagger in numpy: a bidirectional LSTM under a linear-chain CRF."""

from __future__ import annotations

import numpy as np

EMBEDDING = 8
HIDDEN = 16
SYMBOLS = 130  # 0 pads, 129 stands for all characters beyond ASCII
OUTSIDE, BEGIN, INSIDE = range(3)


def encode(windows: list[str], length: int) -> np.ndarray:
    """Characters as small integers, padded to ``length``."""
    codes = np.zeros((len(windows), length), np.int64)
    for row, text in enumerate(windows):
        found = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        codes[row, :len(found)] = np.minimum(found + 1, SYMBOLS - 1)
    return codes


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x, axis):
    top = x.max(axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis, keepdims=True)) + top).squeeze(axis)


class Tagger:
    """Tags every character as outside, at the beginning of or inside a span."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.p = {"embed": draw.normal(0, 0.3, (SYMBOLS, EMBEDDING)), "out": draw.normal(0, 0.3, (2 * HIDDEN, 3)),
                  "bias": np.array([1.0, 0.0, 0.0]), "next": np.zeros((3, 3)), "start": np.zeros(3)}
        for way in "lr":
            self.p[way + "x"] = draw.normal(0, 0.3, (EMBEDDING, 4 * HIDDEN))
            self.p[way + "h"] = draw.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
            self.p[way + "b"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)  # input, forget, output gate, candidate
        self._forbid()

    def _forbid(self):
        self.p["next"][OUTSIDE, INSIDE] = self.p["start"][INSIDE] = -30.0

    def _read(self, x: np.ndarray, way: str, keep: bool):
        """Run one direction over (time, rows, embedding)."""
        state, cell, states, trace = np.zeros((x.shape[1], HIDDEN)), np.zeros((x.shape[1], HIDDEN)), [], []
        inputs = x @ self.p[way + "x"] + self.p[way + "b"]
        for step in inputs:
            z = step + state @ self.p[way + "h"]
            gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = np.split(gates, 3, axis=1)
            before, last = cell, state
            cell = f * cell + i * new
            squashed = np.tanh(cell)
            state = o * squashed
            states.append(state)
            if keep:
                trace.append((i, f, o, new, before, last, squashed))
        return np.array(states), trace

    def _unread(self, slopes: np.ndarray, x: np.ndarray, way: str, trace, grad: dict) -> np.ndarray:
        """Carry the slopes of one direction's states back to its inputs."""
        down, dstate, dcell = np.empty((len(x), x.shape[1], 4 * HIDDEN)), 0.0, 0.0
        for t in range(len(x) - 1, -1, -1):
            i, f, o, new, before, last, squashed = trace[t]
            dh = slopes[t] + dstate
            dc = dcell + dh * o * (1 - squashed ** 2)
            down[t] = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o),
                                      dc * i * (1 - new ** 2)], axis=1)
            grad[way + "h"] += last.T @ down[t]
            dstate, dcell = down[t] @ self.p[way + "h"].T, dc * f
        grad[way + "x"] += np.einsum("tne,tng->eg", x, down)
        grad[way + "b"] += down.sum((0, 1))
        return down @ self.p[way + "x"].T

    def scores(self, codes: np.ndarray, keep: bool = False):
        """Score of every tag at every place, as (time, rows, 3)."""
        x = self.p["embed"][codes.T]
        left, trace_l = self._read(x, "l", keep)
        right, trace_r = self._read(x[::-1], "r", keep)
        states = np.concatenate([left, right[::-1]], axis=2)
        return states @ self.p["out"] + self.p["bias"], (x, states, trace_l, trace_r)

    def gradient(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of ``tags`` and its slopes."""
        emit, (x, states, trace_l, trace_r) = self.scores(codes, keep=True)
        steps, rows, _ = emit.shape
        chain, tags, every = self.p["next"], tags.T, np.arange(rows)
        ahead, behind = np.empty_like(emit), np.zeros_like(emit)
        ahead[0] = self.p["start"] + emit[0]
        for t in range(1, steps):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + chain, 1) + emit[t]
        for t in range(steps - 2, -1, -1):
            behind[t] = _log_sum(chain[None] + (emit[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        slope = np.exp(ahead + behind - total[None, :, None])
        grad = {k: np.zeros_like(v) for k, v in self.p.items()}
        pairs = np.exp(ahead[:-1, :, :, None] + chain + (emit + behind)[1:, :, None, :] - total[None, :, None, None])
        grad["next"] = pairs.sum((0, 1))
        np.add.at(grad["next"], (tags[:-1], tags[1:]), -1)
        grad["start"] = slope[0].sum(0)
        np.add.at(grad["start"], tags[0], -1)
        gold = np.take_along_axis(emit, tags[:, :, None], 2).sum() + chain[tags[:-1], tags[1:]].sum() + self.p["start"][tags[0]].sum()
        slope[np.arange(steps)[:, None], every, tags] -= 1
        grad["out"], grad["bias"] = np.einsum("tnh,tnk->hk", states, slope), slope.sum((0, 1))
        down = slope @ self.p["out"].T
        dx = self._unread(down[:, :, :HIDDEN], x, "l", trace_l, grad)
        dx += self._unread(down[::-1, :, HIDDEN:], x[::-1], "r", trace_r, grad)[::-1]
        np.add.at(grad["embed"], codes.T, dx)
        return (total.sum() - gold) / rows, {k: v / rows for k, v in grad.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 160, batch: int = 64, rate: float = 0.03, seed: int = 3):
        """Adam on random batches; returns the tagger."""
        draw = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1 if len(codes) else 1):
            rows = draw.integers(0, len(codes), min(batch, len(codes)))
            _, grad = self.gradient(codes[rows], tags[rows])
            scale = min(1.0, 5 / (1e-9 + np.sqrt(sum((g * g).sum() for g in grad.values()))))
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grad.items():
                first[k] = 0.9 * first[k] + 0.1 * scale * g
                second[k] = 0.99 * second[k] + 0.01 * (scale * g) ** 2
                self.p[k] -= pace * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
            self._forbid()
        return self

    def decode(self, codes: np.ndarray) -> list[tuple[int, int, int, float]]:
        """Spans of the best tag sequences: (row, begin, end, gain).

        ``gain`` is how much better the tags score than leaving the span outside.
        """
        emit, _ = self.scores(codes)
        chain, best, came = self.p["next"], self.p["start"] + emit[0], []
        for step in emit[1:]:
            options = best[:, :, None] + chain
            came.append(options.argmax(1))
            best = options.max(1) + step
        tags = np.empty((len(emit), len(codes)), np.int64)
        tags[-1] = best.argmax(1)
        for t in range(len(came) - 1, -1, -1):
            tags[t] = came[t][np.arange(len(codes)), tags[t + 1]]
        over = np.take_along_axis(emit, tags[:, :, None], 2)[:, :, 0] - emit[:, :, OUTSIDE]
        before = np.vstack([np.zeros((1, len(codes)), np.int64), tags[:-1]])
        over += np.where((tags > 0) | (before > 0), chain[before, tags] - chain[OUTSIDE, OUTSIDE], 0)
        sums, found = np.vstack([np.zeros(len(codes)), over.cumsum(0)]), []
        for row in np.flatnonzero((tags > 0).any(0)):
            column = tags[:, row]
            for begin in np.flatnonzero(column == BEGIN):
                rest = np.flatnonzero(column[begin + 1:] != INSIDE)
                end = begin + 1 + (int(rest[0]) if len(rest) else len(column) - begin - 1)
                found.append((int(row), int(begin), end, float(sums[end, row] - sums[begin, row])))
        return found
