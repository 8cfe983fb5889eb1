"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Input is a batch of windows (windows x steps x features) with the number of steps
each window fills; output is one logit a window.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 8


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.minimum(np.maximum(x, -30), 30)))


def fresh(features: int, seed: int) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)
    net = {"v": np.zeros(2 * HIDDEN), "w": draw.normal(0, 0.3, 2 * HIDDEN), "b": np.zeros(1)}
    for way in "fb":
        net |= {
            f"W{way}": draw.normal(0, 0.3, (features, 3 * HIDDEN)),
            f"U{way}": draw.normal(0, 0.3, (HIDDEN, 3 * HIDDEN)),
            f"c{way}": np.zeros(3 * HIDDEN),
        }
    return {k: x.astype(np.float32) for k, x in net.items()}


def _run(net: dict, way: str, x: np.ndarray, keep: list | None) -> np.ndarray:
    """States (steps x windows x HIDDEN) of one direction over x (steps x windows x features)."""
    h, m = np.zeros((x.shape[1], HIDDEN), np.float32), HIDDEN
    states = np.empty((*x.shape[:2], m), np.float32)
    given = x @ net[f"W{way}"] + net[f"c{way}"]
    for t in range(len(x)) if way == "f" else reversed(range(len(x))):
        own = h @ net[f"U{way}"]
        gates = sigmoid(given[t, :, : 2 * m] + own[:, : 2 * m])
        z, r = gates[:, :m], gates[:, m:]
        new = np.tanh(given[t, :, 2 * m :] + r * own[:, 2 * m :])
        if keep is not None:
            keep.append((t, h, z, r, new, own[:, 2 * m :]))
        h = new + z * (h - new)
        states[t] = h
    return states


def _pool(net: dict, states: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention weights, pooled states and logits."""
    mask = np.arange(len(states))[:, None] < np.maximum(filled, 1)
    pull = np.where(mask, states @ net["v"], -1e9)
    weight = np.exp(pull - pull.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", weight, states)
    return weight, pooled, pooled @ net["w"] + net["b"][0]


def logits(net: dict, x: np.ndarray, filled: np.ndarray) -> np.ndarray:
    x = np.ascontiguousarray(x.transpose(1, 0, 2))
    return _pool(net, np.concatenate([_run(net, "f", x, None), _run(net, "b", x, None)], axis=2), filled)[2]


def gradients(net: dict, x: np.ndarray, filled: np.ndarray, y: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the mean logistic loss, by the weights and by x."""
    x, m = np.ascontiguousarray(x.transpose(1, 0, 2)), HIDDEN
    kept: dict[str, list] = {"f": [], "b": []}
    states = np.concatenate([_run(net, way, x, kept[way]) for way in "fb"], axis=2)
    weight, pooled, logit = _pool(net, states, filled)
    error = ((sigmoid(logit) - y) / len(y)).astype(np.float32)
    out = {"w": pooled.T @ error, "b": error.sum(keepdims=True)}
    back = error[:, None] * net["w"]
    pull = weight * (np.einsum("tnh,nh->tn", states, back) - np.einsum("nh,nh->n", pooled, back))
    out["v"] = np.einsum("tn,tnh->h", pull, states)
    d_states = weight[:, :, None] * back + pull[:, :, None] * net["v"]
    d_x, steps = np.zeros_like(x), x.reshape(-1, x.shape[2])
    for i, way in enumerate("fb"):
        dh, back_way = np.zeros((x.shape[1], m), np.float32), net[f"U{way}"].T
        given, through = np.empty((2, *x.shape[:2], 3 * m), x.dtype)
        before = np.empty((*x.shape[:2], m), x.dtype)
        for t, h, z, r, new, own in reversed(kept[way]):
            dh = dh + d_states[t, :, i * m : (i + 1) * m]
            d_new = dh * (1 - z) * (1 - new**2)
            given[t, :, :m] = dh * (h - new) * z * (1 - z)
            given[t, :, m : 2 * m] = d_new * own * r * (1 - r)
            given[t, :, 2 * m :] = d_new
            through[t] = given[t]
            through[t, :, 2 * m :] *= r
            before[t] = h
            dh = dh * z + through[t] @ back_way
        given, through = given.reshape(-1, 3 * m), through.reshape(-1, 3 * m)
        out |= {f"W{way}": steps.T @ given, f"U{way}": before.reshape(-1, m).T @ through, f"c{way}": given.sum(axis=0)}
        d_x += (given @ net[f"W{way}"].T).reshape(x.shape)
    return out, d_x.transpose(1, 0, 2)


class Adam:
    def __init__(self, net: dict, rate: float) -> None:
        self.net, self.rate, self.n = net, rate, 0
        self.mean = {k: np.zeros_like(x) for k, x in net.items()}
        self.square = {k: np.zeros_like(x) for k, x in net.items()}

    def step(self, slopes: dict[str, np.ndarray]) -> None:
        self.n += 1
        for k, g in slopes.items():
            g = g.astype(np.float32)
            self.mean[k] += np.float32(0.1) * (g - self.mean[k])
            self.square[k] += np.float32(0.001) * (g * g - self.square[k])
            scale = np.sqrt(self.square[k] / (1 - 0.999**self.n)) + 1e-8
            self.net[k] -= (self.rate * self.mean[k] / (1 - 0.9**self.n) / scale).astype(np.float32)
