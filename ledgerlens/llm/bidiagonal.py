"""Principal directions of a triangular factor, through its singular values.

Householder reflections turn R into an upper bidiagonal matrix B.  The
differential qd algorithm with shifts finds B's singular values to high
relative accuracy, small ones included, because it never forms B'B.  Twisted
factorisations of B'B - s^2 then give the right singular vectors.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """Unit v and alpha such that (I - 2vv')x = alpha * e1; v is zero if x already has that form."""
    rest = np.linalg.norm(x[1:])
    if rest == 0:
        return np.zeros_like(x), float(x[0])
    alpha = -np.copysign(np.hypot(x[0], rest), x[0])
    v = x.copy()
    v[0] -= alpha
    return v / np.linalg.norm(v), float(alpha)


def bidiagonalised(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and superdiagonal of B = U'RV, and the reflectors that make up V."""
    a, size = r.astype(float).copy(), len(r)
    diagonal, above, right = np.zeros(size), np.zeros(max(size - 1, 0)), []
    for k in range(size):
        v, diagonal[k] = _reflector(a[k:, k])
        a[k:, k + 1 :] -= 2 * np.outer(v, v @ a[k:, k + 1 :])
        if k < size - 1:
            w, above[k] = _reflector(a[k, k + 1 :])
            a[k + 1 :, k + 1 :] -= 2 * np.outer(a[k + 1 :, k + 1 :] @ w, w)
            right.append(w)
    return diagonal, above, right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One differential qd transform, and the least d; below 0, the shift was too large."""
    d, least, new_q, new_e = q[0] - shift, q[0] - shift, [], []
    for below, nxt in zip(e, q[1:]):
        top = d + below
        ratio = nxt / top if top > TINY else 0.0
        new_q.append(top)
        new_e.append(below * ratio)
        d = d * ratio - shift if top > TINY else nxt - shift
        least = min(least, d)
        if least < 0:
            return q, e, least
    return [*new_q, d], new_e, least


def singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Singular values of an upper bidiagonal matrix, largest first (dqds)."""
    scale = max(np.max(np.abs(diagonal), initial=0.0), np.max(np.abs(above), initial=0.0))
    if scale == 0:
        return np.zeros(len(diagonal))
    parts = [([*((diagonal / scale) ** 2)], [*((above / scale) ** 2)], 0.0)]
    found = []
    while parts:
        q, e, taken = parts.pop()
        least = None
        while len(q) > 1:
            small = [i for i, x in enumerate(e) if x <= EPS * EPS * (taken + q[i]) or x <= TINY]
            if small:  # the matrix falls into two
                i = small[-1]
                parts.append((q[: i + 1], e[:i], taken))
                q, e, least = q[i + 1 :], e[i + 1 :], None
                continue
            # the smaller eigenvalue of the last two rows is near the smallest of all
            half, apart = (q[-2] + e[-1] + q[-1]) / 2, (q[-2] + e[-1] - q[-1]) / 2
            guess = q[-2] * q[-1] / (half + np.sqrt(apart * apart + q[-1] * e[-1]) or 1.0)
            shift = 0.0 if least is None else min(guess, least) * (1 - 8 * EPS)
            new_q, new_e, least = _qd_step(q, e, shift)
            while least < 0:  # too large: the smallest value lies below
                shift = shift / 4 if shift > TINY else 0.0
                new_q, new_e, least = _qd_step(q, e, shift)
            q, e, taken = new_q, new_e, taken + shift
        found += [taken + x for x in q]
    return scale * np.sqrt(np.sort(np.maximum(found, 0.0))[::-1])


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """A unit vector z with (B'B - value^2)z near 0, from the best twisted factorisation."""
    size = len(diagonal)
    q, e, lam = diagonal**2, above**2, value**2
    off = diagonal[:-1] * above  # off-diagonal of B'B
    floor = EPS * max(lam, TINY)
    down, up = np.empty(size), np.empty(size)
    s = -lam
    for i in range(size):  # L D L', from the top
        down[i] = q[i] + s
        down[i] = down[i] if abs(down[i]) > floor else -floor
        if i < size - 1:
            s = e[i] * s / down[i] - lam
    p = q[-1] - lam
    stationary = down - q  # s of every row
    progressive = np.empty(size)
    for i in range(size - 1, -1, -1):  # U D U', from the bottom
        progressive[i] = p
        if i:
            up[i] = e[i - 1] + p
            up[i] = up[i] if abs(up[i]) > floor else -floor
            p = p * q[i - 1] / up[i] - lam
    k = int(np.argmin(np.abs(stationary + progressive + lam)))
    z = np.zeros(size)
    z[k] = 1.0
    for i in range(k - 1, -1, -1):
        z[i] = -off[i] * z[i + 1] / down[i]
    for i in range(k + 1, size):
        z[i] = -off[i - 1] * z[i - 1] / up[i]
    return z / np.linalg.norm(z)


def principal_directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of ``r`` and their right singular vectors, as columns.

    Values that rounding cannot tell from zero are left out, so there may be
    fewer than ``most``.  Directions of values that (nearly) coincide are made
    orthogonal, and span the same space.
    """
    diagonal, above, right = bidiagonalised(r)
    values = singular_values(diagonal, above)
    values = values[: most][values[:most] > len(r) * EPS * np.max(values, initial=0.0)]
    gram = np.diag(diagonal**2) + np.diag(diagonal[:-1] * above, 1) + np.diag(diagonal[:-1] * above, -1)
    gram[range(1, len(r)), range(1, len(r))] += above**2
    vectors = np.zeros((len(r), 0))
    for k, value in enumerate(values):
        z = _twisted(diagonal, above, value)
        start = np.random.default_rng(k)
        for _ in range(3 if k and values[k - 1] - value < 1e-3 * value else 0):
            left = z - vectors @ (vectors.T @ z)
            if np.linalg.norm(left) < 0.1:  # found again; look beside it
                left = start.standard_normal(len(r))
                left -= vectors @ (vectors.T @ left)
            near = value**2 * (1 + 4 * EPS) * np.eye(len(r))
            z = np.linalg.solve(gram - near, left / np.linalg.norm(left))
            z -= vectors @ (vectors.T @ z)
            z /= np.linalg.norm(z)
        z -= vectors @ (vectors.T @ z)
        vectors = np.column_stack([vectors, z / np.linalg.norm(z)])
    for k, w in reversed([*enumerate(right, 1)]):
        vectors[k:] -= 2 * np.outer(w, w @ vectors[k:])
    return values, vectors
