"""Singular values and right singular vectors of a small triangular factor.

The matrix is brought to bidiagonal form by Householder reflections.  The squares of
its singular values come from the differential quotient-difference algorithm with
shifts (dqds), which never subtracts nearly equal numbers and so keeps small values as
accurate as large ones.  Vectors come from twisted factorisations of the shifted
bidiagonal product, joined where the remainder is least.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_TINY = 1e-290


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal, above, v`` of the upper bidiagonal U'av; the square ``a`` is left as it is."""
    a, n = a.copy(), len(a)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(w)
        return w / length if length else w

    for k in range(n):
        w = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k + 2 < n:
            w = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One dqds transform, with a lower bound of the least eigenvalue if ``shift`` is 0; None if ``shift`` is too large."""
    d, new_q, new_e, inverse = q[0] - shift, [], [], 0.0
    for i, off in enumerate(e):
        if d < 0:
            return None
        inverse += 1 / max(d, _TINY)
        total = max(d + off, _TINY)
        ratio = q[i + 1] / total
        new_q.append(total)
        new_e.append(off * ratio)
        d = d * ratio - shift
    if d < 0:
        return None
    return [*new_q, d], new_e, 1 / (inverse + 1 / max(d, _TINY))


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first."""
    found: list[float] = []
    blocks = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while len(q) > 1:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= _EPS**2 * (shifted + min(q[i], q[i + 1])) + _TINY), None)
            if cut is not None:
                blocks.append((q[: cut + 1], e[:cut], shifted))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            q, e, bound = _step(q, e, 0.0)
            while bound > _EPS * shifted:
                moved = _step(q, e, bound)
                if moved:
                    q, e, shifted = moved[0], moved[1], shifted + bound
                    break
                bound /= 2
        found.append(shifted + q[0])
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of B'B - value from the top and from the bottom, and the remainder at every place where they can meet."""
    n = len(diagonal)
    d = np.maximum(diagonal**2, (_EPS * np.abs(diagonal).max()) ** 2 + _TINY)
    ratio = above / np.sqrt(d[:-1]) * np.where(diagonal[:-1] < 0, -1.0, 1.0)
    down, up, s, p = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)

    def safe(x: float) -> float:
        return x if abs(x) > _TINY else _TINY

    s[0] = -value
    for i in range(n - 1):
        down[i] = d[i] * ratio[i] / safe(s[i] + d[i])
        s[i + 1] = down[i] * ratio[i] * s[i] - value
    p[-1] = d[-1] - value
    for i in range(n - 2, -1, -1):
        below = safe(p[i + 1])
        t = d[i] / safe(d[i] * ratio[i] ** 2 + below)
        up[i] = ratio[i] * t
        p[i] = below * t - value
    return down, up, s + p + value


def right_vectors(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Unit right singular vectors, as columns, for some squared singular values, largest first.

    Equal values get vectors from different meeting places, made orthogonal.
    """
    n = len(diagonal)
    found = np.zeros((n, 0))
    for value in squares:
        down, up, rest = _twisted(diagonal, above, value)
        for place in np.argsort(np.abs(rest), kind="stable"):
            z = np.zeros(n)
            z[place] = 1.0
            for i in range(place - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(place, n - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= found @ (found.T @ z)
            length = np.linalg.norm(z)
            if length > 0.5:
                break
        found = np.column_stack([found, z / length])
    return found
