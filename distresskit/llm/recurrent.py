"""A small bidirectional LSTM that labels every item of a sequence, in NumPy.

Sequences stand side by side in arrays of (place, sequence, ...), padded at the
end; a mask says which places are filled.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(width: int, hidden: int, rng: np.random.Generator) -> Weights:
    """Random weights for inputs of ``width`` and ``hidden`` cells in each direction."""
    weights = {"out": np.zeros(2 * hidden), "out_bias": np.zeros(1)}
    for way in ("forward", "backward"):
        weights[f"{way}_in"] = rng.normal(0, width**-0.5, (width, 4 * hidden))
        weights[f"{way}_state"] = rng.normal(0, hidden**-0.5, (hidden, 4 * hidden))
        weights[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)  # gates forget little at first
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _read(w: Weights, way: str, x: np.ndarray, mask: np.ndarray, trace: list | None) -> np.ndarray:
    """States of one direction at every place."""
    places, n, _ = x.shape
    hidden = len(w[f"{way}_state"])
    driven = x @ w[f"{way}_in"] + w[f"{way}_bias"]
    state, cell = np.zeros((2, n, hidden), np.float32)
    states = np.zeros((places, n, hidden), np.float32)
    for t in range(places) if way == "forward" else reversed(range(places)):
        total = driven[t] + state @ w[f"{way}_state"]
        gates = _sigmoid(total[:, : 3 * hidden])
        write, keep, show = gates[:, :hidden], gates[:, hidden : 2 * hidden], gates[:, 2 * hidden :]
        new = np.tanh(total[:, 3 * hidden :])
        filled = mask[t][:, None]
        next_cell = (keep * cell + write * new) * filled
        squashed = np.tanh(next_cell)
        if trace is not None:
            trace.append((t, state, cell, write, keep, show, new, squashed, filled))
        state, cell = show * squashed * filled, next_cell
        states[t] = state
    return states


def predict(w: Weights, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Probability of the positive label at every place."""
    states = np.concatenate([_read(w, way, x, mask, None) for way in ("forward", "backward")], axis=2)
    return _sigmoid(states @ w["out"] + w["out_bias"])


def slopes(w: Weights, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean logistic loss over filled places, and its gradient."""
    traces: dict[str, list] = {"forward": [], "backward": []}
    states = np.concatenate([_read(w, way, x, mask, traces[way]) for way in traces], axis=2)
    p = _sigmoid(states @ w["out"] + w["out_bias"])
    count = max(1.0, float(mask.sum()))
    loss = -np.log(np.where(labels > 0, p, 1 - p) + 1e-7) * mask
    error = ((p - labels) * mask / count).astype(np.float32)
    gradient = {"out": np.einsum("tn,tnh->h", error, states), "out_bias": error.sum(keepdims=True)[0]}
    hidden = len(w["out"]) // 2
    for k, way in enumerate(traces):
        back = error[:, :, None] * w["out"][k * hidden : (k + 1) * hidden]
        from_state = from_cell = np.zeros((x.shape[1], hidden), np.float32)
        driven, recurrent = np.zeros((*x.shape[:2], 4 * hidden), np.float32), np.zeros_like(w[f"{way}_state"])
        for t, state, cell, write, keep, show, new, squashed, filled in reversed(traces[way]):
            d_state = (back[t] + from_state) * filled
            d_cell = (d_state * show * (1 - squashed**2) + from_cell) * filled
            driven[t] = np.concatenate(
                [d_cell * new * write * (1 - write), d_cell * cell * keep * (1 - keep), d_state * squashed * show * (1 - show), d_cell * write * (1 - new**2)], axis=1
            )
            recurrent += state.T @ driven[t]
            from_state, from_cell = driven[t] @ w[f"{way}_state"].T, d_cell * keep
        gradient |= {f"{way}_in": np.einsum("tni,tnj->ij", x, driven, optimize=True), f"{way}_state": recurrent, f"{way}_bias": driven.sum(axis=(0, 1))}
    return float(loss.sum() / count), gradient


class Adam:
    """Adam steps for a set of weights."""

    def __init__(self, weights: Weights, rate: float):
        self.rate, self.steps = rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, weights: Weights, gradient: Weights) -> None:
        self.steps += 1
        for k, g in gradient.items():
            self.mean[k] = 0.9 * self.mean[k] + 0.1 * g
            self.square[k] = 0.999 * self.square[k] + 0.001 * g * g
            mean, square = self.mean[k] / (1 - 0.9**self.steps), self.square[k] / (1 - 0.999**self.steps)
            weights[k] = (weights[k] - self.rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
