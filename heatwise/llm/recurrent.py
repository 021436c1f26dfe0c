"""A gated recurrent cell in numpy, shared by the byte and the word network.

The gates use ``x / (1 + |x|)`` in place of the hyperbolic tangent: the same shape at a
quarter of the cost.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _soft(x: np.ndarray) -> np.ndarray:
    return x / (1 + np.abs(x))


def _soft_slope(y: np.ndarray) -> np.ndarray:
    """Derivative of :func:`_soft` in terms of its value."""
    return np.square(1 - np.abs(y))


@dataclass
class Cell:
    """One direction: input table (symbol -> gates), recurrent matrix and candidate bias."""

    table: np.ndarray      # (symbols, 3H)
    recurrent: np.ndarray  # (H, 3H)
    inner: np.ndarray      # (H,)

    def run(self, codes: np.ndarray, h: np.ndarray | None = None, fresh: np.ndarray | None = None, keep: bool = False) -> tuple[np.ndarray, list]:
        """Hidden states (T, lanes, H) for codes (T, lanes), starting from ``h``.

        Where ``fresh`` is set, the state is cleared before the step.  ``keep`` records
        what :meth:`gradient` needs.
        """
        steps, lanes = codes.shape
        n = len(self.inner)
        states, trace = np.empty((steps, lanes, n), np.float32), []
        h = np.zeros((lanes, n), np.float32) if h is None else h
        for t in range(steps):
            if fresh is not None:
                h = h * ~fresh[t][:, None]
            x = np.take(self.table, codes[t], axis=0)
            g = h @ self.recurrent
            gates = x[:, :2 * n] + g[:, :2 * n]
            size = np.abs(gates)
            size += 1
            size *= 2
            gates /= size
            gates += 0.5
            z, r = gates[:, :n], gates[:, n:]
            inner = g[:, 2 * n:] + self.inner
            c = r * inner
            c += x[:, 2 * n:]
            size = np.abs(c)
            size += 1
            c /= size
            if keep:
                trace.append((h, z, r, inner, c))
            h = h - c
            h *= z
            h += c
            states[t] = h
        return states, trace

    def pool(self, codes: np.ndarray, own: np.ndarray, context: int) -> np.ndarray:
        """Sum of each lane's ``own`` states after the first ``context``; lanes are sorted by ``own``, longest first."""
        n, lanes = len(self.inner), codes.shape[1]
        gate_table, new_table = np.ascontiguousarray(self.table[:, :2 * n]), np.ascontiguousarray(self.table[:, 2 * n:])
        gate_rec, new_rec = np.ascontiguousarray(self.recurrent[:, :2 * n]), np.ascontiguousarray(self.recurrent[:, 2 * n:])
        h, total = np.zeros((lanes, n), np.float32), np.zeros((lanes, n), np.float32)
        active = np.searchsorted(-own, -np.arange(len(codes)) + context, side="left")  # lanes with own > t - context
        z, r = np.empty((lanes, n), np.float32), np.empty((lanes, n), np.float32)
        for t in range(len(codes)):
            k = active[t]
            if not k:
                break
            h, row = h[:k], codes[t, :k]
            gates = np.take(gate_table, row, axis=0)
            gates += h @ gate_rec
            size = np.abs(gates)
            size += 1
            gates /= size
            np.multiply(gates[:, :n], 0.5, out=z[:k])
            np.multiply(gates[:, n:], 0.5, out=r[:k])
            inner = h @ new_rec
            inner += self.inner
            c = np.take(new_table, row, axis=0)
            c += inner * (r[:k] + 0.5)
            c /= 1 + np.abs(c)
            h = c + (z[:k] + 0.5) * (h - c)
            if t > context - 1:
                total[:k] += h
        return total

    def gradient(self, codes: np.ndarray, trace: list, d_states: np.ndarray, fresh: np.ndarray | None = None) -> list[np.ndarray]:
        """Backpropagation through time; the order is that of :meth:`parameters`."""
        n = len(self.inner)
        d_rec, d_inner = np.zeros_like(self.recurrent), np.zeros_like(self.inner)
        d_input = np.empty((*codes.shape, 3 * n), np.float32)
        dh = np.zeros_like(d_states[0])
        for t in range(len(codes) - 1, -1, -1):
            h, z, r, inner, c = trace[t]
            dh = dh + d_states[t]
            dc = dh * (1 - z) * _soft_slope(c)
            dz = dh * (h - c) * 0.5 * _soft_slope(2 * z - 1)
            dr = dc * inner * 0.5 * _soft_slope(2 * r - 1)
            d_new = dc * r
            d_gates = np.concatenate([dz, dr, d_new], 1)
            d_rec += h.T @ d_gates
            d_inner += d_new.sum(0)
            d_input[t] = np.concatenate([dz, dr, dc], 1)
            dh = dh * z + d_gates @ self.recurrent.T
            if fresh is not None:
                dh = dh * ~fresh[t][:, None]
        flat, columns = codes.reshape(-1), np.ascontiguousarray(d_input.reshape(-1, 3 * n).T)
        d_table = np.stack([np.bincount(flat, column, len(self.table)) for column in columns], 1).astype(np.float32)
        return [d_table, d_rec, d_inner]

    def parameters(self) -> list[np.ndarray]:
        return [self.table, self.recurrent, self.inner]


def new_cell(rng: np.random.Generator, symbols: int, hidden: int) -> Cell:
    return Cell(rng.normal(0, 0.5, (symbols, 3 * hidden)).astype(np.float32),
                rng.normal(0, hidden**-0.5, (hidden, 3 * hidden)).astype(np.float32), np.zeros(hidden, np.float32))


class Adam:
    """Adam with clipped gradients, updating parameters in place."""

    def __init__(self, params: list[np.ndarray]):
        self.params, self.step = params, 0
        self.first, self.second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]

    def update(self, grads: list[np.ndarray], rate: float) -> None:
        self.step += 1
        scale = min(1.0, 1.0 / (np.sqrt(sum(float((g * g).sum()) for g in grads)) + 1e-9))
        for p, g, m, v in zip(self.params, grads, self.first, self.second):
            g = g * scale
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**self.step)) / (np.sqrt(v / (1 - 0.99**self.step)) + 1e-8)
