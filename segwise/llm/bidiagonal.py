"""Singular values and right singular vectors of a small matrix by qd transforms.

The matrix is brought to bidiagonal form, whose squared entries a sequence of
shifted quotient-difference sweeps (dqds) drives to the squared singular
values. Each vector then comes from a factorisation twisted where the
remainder is smallest.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, v): the upper bidiagonal with diagonal ``a`` and ``b`` above it equals U' matrix v."""
    r = np.array(matrix, float)
    n = r.shape[1]
    v = np.eye(n)
    for k in range(n):
        h = _reflector(r[k:, k])
        r[k:, k:] -= np.outer(h, h @ r[k:, k:])
        if k < n - 2:
            h = _reflector(r[k, k + 1 :])
            r[k:, k + 1 :] -= np.outer(r[k:, k + 1 :] @ h, h)
            v[:, k + 1 :] -= np.outer(v[:, k + 1 :] @ h, h)
    return np.diag(r).copy(), np.diag(r, 1).copy(), v


def _reflector(x: np.ndarray) -> np.ndarray:
    """h, with h'h = 2 or 0: x - h (h'x) keeps its first entry only."""
    h = x.copy()
    size = np.linalg.norm(x)
    if size:
        h[0] += np.copysign(size, x[0])
        h *= np.sqrt(2) / np.linalg.norm(h)
    return h


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first, by dqds.

    The reciprocals of a sweep's remainders add up to those of all values less
    the shift, so one over their sum is a shift that never passes the smallest.
    """
    top = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) ** 2
    if not top:
        return np.zeros(len(a))
    found = []
    blocks = [((a**2 / top).tolist(), (b**2 / top).tolist(), 0.0, 0.0)]  # values, links, shifts so far, next shift
    while blocks:
        q, e, done, shift = blocks.pop()
        if len(q) == 1:
            found.append(done + q[0])
            continue
        cut = next((k for k, x in enumerate(e, 1) if x <= EPS * EPS * (done + q[k - 1] + q[k]) + TINY), 0)
        if cut:
            blocks += [(q[:cut], e[: cut - 1], done, 0.0), (q[cut:], e[cut:], done, 0.0)]
            continue
        swept = _sweep(q, e, shift)
        if swept is None:  # by rounding the shift had passed the smallest value
            shift, swept = 0.0, _sweep(q, e, 0.0)
        blocks.append((*swept[:2], done + shift, swept[2]))
    return top * np.sort(found)[::-1]


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One dqds transform and the next shift; None when ``shift`` is too large."""
    new_q, new_e, left, reciprocals = [], [], q[0] - shift, 0.0
    for link, value in zip(e, q[1:]):
        if left < 0:
            return None
        reciprocals += 1 / max(left, TINY)
        pivot = left + link
        ratio = value / pivot
        new_q.append(pivot)
        new_e.append(link * ratio)
        left = left * ratio - shift
    if left < 0:
        return None
    new_q.append(left)
    return new_q, new_e, 1 / (reciprocals + 1 / max(left, TINY))


def singular_vector(a: np.ndarray, b: np.ndarray, value: float, earlier: np.ndarray) -> np.ndarray:
    """Unit right singular vector of the bidiagonal matrix for a squared singular value.

    It is orthogonal to the ``earlier`` vectors (columns). Where these leave
    nothing of it, as among equal values, it is found by inverse iteration.
    """
    n = len(a)
    a = np.where(np.abs(a) > TINY**0.25, a, EPS * max(np.abs(a).max(), np.abs(b).max(initial=0)))
    d, link = a * a, np.append(b / a[: n - 1], 0.0)
    down, up = np.empty(n), np.empty(n)  # remainders from the top and from the bottom
    below, above = np.zeros(n), np.zeros(n)  # ratios of neighbouring entries of the vector
    down[0], up[-1] = -value, d[-1] - value
    for i in range(n - 1):
        pivot = _off_zero(down[i] + d[i], value)
        below[i] = d[i] * link[i] / pivot
        down[i + 1] = below[i] * link[i] * down[i] - value
    for i in range(n - 2, -1, -1):
        pivot = _off_zero(d[i] * link[i] ** 2 + up[i + 1], value)
        above[i] = d[i] * link[i] / pivot
        up[i] = up[i + 1] * d[i] / pivot - value
    twist = int(np.argmin(np.abs(down + up + value)))
    z = np.zeros(n)
    z[twist] = 1
    for i in range(twist - 1, -1, -1):
        z[i] = -below[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -above[i] * z[i]
    z /= np.linalg.norm(z)
    rest = z - earlier @ (earlier.T @ z)
    if np.linalg.norm(rest) < 0.9:
        rest = _inverse_iteration(a, b, value, earlier)
    rest -= earlier @ (earlier.T @ rest)
    return rest / np.linalg.norm(rest)


def _off_zero(pivot: float, value: float) -> float:
    return pivot if abs(pivot) > EPS * EPS * value else EPS * EPS * value + TINY


def _inverse_iteration(a: np.ndarray, b: np.ndarray, value: float, earlier: np.ndarray) -> np.ndarray:
    full = np.diag(a) + np.diag(b, 1)
    shifted = full.T @ full - value * (1 + 4 * EPS) * np.eye(len(a)) - TINY * np.eye(len(a))
    z = np.random.default_rng(earlier.shape[1]).standard_normal(len(a))
    for _ in range(4):
        z -= earlier @ (earlier.T @ z)
        z = np.linalg.lstsq(shifted, z / np.linalg.norm(z), rcond=0)[0]
        z /= np.linalg.norm(z)
    return z


def principal_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(all squared singular values, up to ``count`` right singular vectors as columns).

    The vectors belong to the largest values. Values that rounding can't tell
    from zero have none.
    """
    a, b, v = bidiagonalise(matrix)
    values = squared_singular_values(a, b)
    found = np.zeros((len(a), 0))
    for value in values[:count]:
        if value > (len(a) * EPS) ** 2 * values[0]:
            found = np.column_stack([found, singular_vector(a, b, value, found)])
    return values, v @ found
