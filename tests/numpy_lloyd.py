"""A plain NumPy Lloyd's k-means, written for checking, not speed.

It follows the same rules as the library: squared Euclidean distance,
ties to the lowest centre id, empty centres stay, stop after the first
iteration whose summed squared shift is <= tol, at most ``max_iter``.
"""

from __future__ import annotations

import numpy as np


def nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d = np.zeros((len(points), len(centers)))
    for i in range(points.shape[1]):
        d = d + (points[:, i : i + 1] - centers[None, :, i]) ** 2
    lab = d.argmin(axis=1)
    return lab, d[np.arange(len(points)), lab]


def fit(points, centers, tol=1e-3, max_iter=300, weights=None):
    x = np.asarray(points, dtype=float)
    c = np.asarray(centers, dtype=float).copy()
    w = np.ones(len(x)) if weights is None else np.asarray(weights, dtype=float)
    trace = []
    previous = c
    for it in range(max_iter):
        lab, dist = nearest(x, c)
        sse = float((dist * w).sum())
        new = c.copy()
        delta = 0.0
        for j in range(len(c)):
            m = lab == j
            n = w[m].sum()
            if n > 0:
                new[j] = (x[m] * w[m, None]).sum(axis=0) / n
                delta += float(((new[j] - c[j]) ** 2).sum())
        trace.append((it, delta, sse))
        previous, c = c, new
        if delta <= tol:
            break
    lab, dist = nearest(x, c)
    counts = np.bincount(lab, weights=w, minlength=len(c))
    last_lab, _ = nearest(x, previous)
    last_counts = np.bincount(last_lab, weights=w, minlength=len(c))
    return {
        "centers": c,
        "counts": counts.astype(int),
        "last_counts": last_counts.astype(int),
        "iterations": len(trace),
        "converged": trace[-1][1] <= tol,
        "trace": trace,
        "sse": float((dist * w).sum()),
    }
