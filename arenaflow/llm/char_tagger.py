"""A character tagger in numpy: a bidirectional LSTM with CRF transitions over its tags.

It works on batches of equally long windows of character codes. Tags are outside, and begin and inside of
each kind of span.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 12
CODES = 97  # printable ASCII, one code for all other characters, and one for the padding after a text
PAD = 96
BATCH = 64


def codes(text: str) -> np.ndarray:
    """One small number per character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) - 32
    return np.where((points >= 0) & (points < 95), points, 95)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _lstm(x: np.ndarray, look: np.ndarray, back: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States of one direction; ``look`` holds a row of gate inputs for each character code."""
    h = c = np.zeros((len(x), HIDDEN))
    out, trace = np.empty((x.shape[1], len(x), HIDDEN)), []
    for t in range(x.shape[1]):
        gates = look[x[:, t]] + h @ back
        act = _sigmoid(gates[:, : 3 * HIDDEN])
        i, f, o = act[:, :HIDDEN], act[:, HIDDEN : 2 * HIDDEN], act[:, 2 * HIDDEN :]
        g = np.tanh(gates[:, 3 * HIDDEN :])
        before, c = c, f * c + i * g
        th = np.tanh(c)
        if keep:
            trace.append((h, i, f, o, g, before, th))
        h = o * th
        out[t] = h
    return out.transpose(1, 0, 2), trace


def _lstm_gradient(x: np.ndarray, back: np.ndarray, trace: list, dout: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    every, dback = np.empty((x.shape[1], len(x), 4 * HIDDEN)), np.zeros_like(back)
    dh = dc = np.zeros((len(x), HIDDEN))
    for t in range(x.shape[1] - 1, -1, -1):
        h, i, f, o, g, before, th = trace[t]
        dh = dh + dout[:, t]
        dc = dc + dh * o * (1 - th * th)
        gates = np.concatenate(
            [dc * g * i * (1 - i), dc * before * f * (1 - f), dh * th * o * (1 - o), dc * i * (1 - g * g)], 1
        )
        every[t] = gates
        dback += h.T @ gates
        dh, dc = gates @ back.T, dc * f
    # Sums the gradients of each character code's row.
    is_code = (np.arange(CODES)[:, None] == x.T.ravel()).astype(float)
    return is_code @ every.reshape(-1, 4 * HIDDEN), dback


class Tagger:
    """Parameters, learning and decoding for ``tags`` tags."""

    def __init__(self, tags: int, seed: int = 7):
        draw = np.random.default_rng(seed)
        shape = {
            "look_f": (CODES, 4 * HIDDEN), "back_f": (HIDDEN, 4 * HIDDEN), "look_b": (CODES, 4 * HIDDEN),
            "back_b": (HIDDEN, 4 * HIDDEN), "out": (2 * HIDDEN, tags), "bias": (tags,), "step": (tags, tags),
        }
        self.p = {k: draw.normal(0, 0.3, s) if len(s) == 2 and k != "step" else np.zeros(s) for k, s in shape.items()}
        self.m = {k: (np.zeros(s), np.zeros(s)) for k, s in shape.items()}
        self.t = 0

    def emissions(self, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Scores of each tag at each character."""
        forward, tf = _lstm(x, self.p["look_f"], self.p["back_f"], keep)
        backward, tb = _lstm(x[:, ::-1], self.p["look_b"], self.p["back_b"], keep)
        states = np.concatenate([forward, backward[:, ::-1]], 2)
        return states @ self.p["out"] + self.p["bias"], (states, tf, tb)

    def marginals(self, e: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tag probabilities at each character, and the expected number of each transition."""
        step = np.exp(self.p["step"])
        here = np.exp(e - e.max(2, keepdims=True)).transpose(1, 0, 2)
        # Products of many factors are kept near 1 by dividing each character's by their sum.
        ahead, behind, size = np.empty_like(here), np.ones_like(here), np.empty((*here.shape[:2], 1))
        for t in range(len(here)):
            ahead[t] = here[t] if t == 0 else (ahead[t - 1] @ step) * here[t]
            size[t] = ahead[t].sum(1, keepdims=True)
            ahead[t] /= size[t]
        here /= size
        for t in range(len(here) - 2, -1, -1):
            behind[t] = (here[t + 1] * behind[t + 1]) @ step.T
        tags = here.shape[2]
        pairs = step * (ahead[:-1].reshape(-1, tags).T @ (here * behind)[1:].reshape(-1, tags))
        return (ahead * behind).transpose(1, 0, 2), pairs

    def learn(self, x: np.ndarray, y: np.ndarray, rate: float) -> None:
        """One step of Adam on the negative log-likelihood of the tags ``y``."""
        e, (states, tf, tb) = self.emissions(x, keep=True)
        de, dstep = self.marginals(e)
        np.subtract.at(de, (np.arange(len(x))[:, None], np.arange(x.shape[1]), y), 1)
        np.subtract.at(dstep, (y[:, :-1], y[:, 1:]), 1)
        ds = de @ self.p["out"].T
        grads = {"out": np.einsum("bth,btk->hk", states, de), "bias": de.sum((0, 1)), "step": dstep}
        grads["look_f"], grads["back_f"] = _lstm_gradient(x, self.p["back_f"], tf, ds[:, :, :HIDDEN])
        grads["look_b"], grads["back_b"] = _lstm_gradient(
            x[:, ::-1], self.p["back_b"], tb, ds[:, ::-1, HIDDEN:]
        )
        self.t += 1
        for k, g in grads.items():
            g = g / len(x)
            m, v = self.m[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            self.p[k] -= rate * m / (1 - 0.9**self.t) / (np.sqrt(v / (1 - 0.99**self.t)) + 1e-8)

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int, rate: float = 0.02, seed: int = 7) -> Tagger:
        draw = np.random.default_rng(seed)
        for epoch in range(epochs):
            order = draw.permutation(len(x))
            for i in range(0, len(x), BATCH):
                self.learn(x[order[i : i + BATCH]], y[order[i : i + BATCH]], rate / (1 + epoch / 3))
        return self

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tag sequence of each window, and the probability of each chosen tag."""
        e, _ = self.emissions(x)
        best, came = e[:, 0], []
        for t in range(1, e.shape[1]):
            options = best[:, :, None] + self.p["step"]
            came.append(options.argmax(1))
            best = options.max(1) + e[:, t]
        path = [best.argmax(1)]
        for step in reversed(came):
            path.append(step[np.arange(len(x)), path[-1]])
        path = np.stack(path[::-1], 1)
        sure, _ = self.marginals(e)
        return path, np.take_along_axis(sure, path[:, :, None], 2)[:, :, 0]
