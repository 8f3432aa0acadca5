"""Plain NumPy versions of the model maths, written from the definitions, for tests."""

from __future__ import annotations

import numpy as np


def loss_sum(beta: np.ndarray, x: np.ndarray, y: np.ndarray) -> float:
    yz = y * (x @ beta)
    return float(np.sum(np.logaddexp(0.0, -yz)))


def gradient(beta: np.ndarray, x: np.ndarray, y: np.ndarray, lam: float) -> np.ndarray:
    z = x @ beta
    r = -y / (1.0 + np.exp(y * z))
    return r @ x + 2.0 * lam * beta


def descent(x, y, lam, gain, power=0.2, eps=0.01, max_iter=100, beta0=None):
    """Decaying-step gradient descent; returns (beta, trace of (k, loss, norm, step))."""
    beta = np.zeros(x.shape[1]) if beta0 is None else np.array(beta0, dtype=float)
    trace = []
    for k in range(1, max_iter + 1):
        g = gradient(beta, x, y, lam)
        norm = float(np.sqrt(g @ g))
        loss = loss_sum(beta, x, y) + lam * float(beta @ beta)
        step = gain / k**power
        trace.append((k, loss, norm, step))
        beta = beta - step * g
        if norm <= eps:
            break
    return beta, trace


def roc_auc(score: np.ndarray, y: np.ndarray) -> float | None:
    """Share of (positive, negative) pairs ranked correctly, ties one half, by all pairs."""
    pos, neg = score[y == 1], score[y != 1]
    if len(pos) == 0 or len(neg) == 0:
        return None
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return float(wins) / (len(pos) * len(neg))


def pr_auc(score: np.ndarray, y: np.ndarray) -> float | None:
    """Trapezoids under (recall, precision) at each distinct score, highest first, starting
    from (0, first precision)."""
    n_pos, n_neg = int((y == 1).sum()), int((y != 1).sum())
    if n_pos == 0 or n_neg == 0:
        return None
    area, prev_r, prev_p = 0.0, 0.0, None
    for t in sorted(set(score.tolist()), reverse=True):
        sel = score >= t
        tp = float(((y == 1) & sel).sum())
        fp = float(((y != 1) & sel).sum())
        r, p = tp / n_pos, tp / (tp + fp)
        if prev_p is None:
            prev_p = p
        area += (r - prev_r) * (p + prev_p) / 2.0
        prev_r, prev_p = r, p
    return area
