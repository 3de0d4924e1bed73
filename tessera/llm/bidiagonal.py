"""Singular values and right singular vectors of a small square matrix, each to high relative accuracy.

The matrix is made bidiagonal by reflections. Differential quotient-difference steps with shifts (dqds)
find the squared singular values without subtracting large numbers from one another, and a twisted
factorisation gives each direction from its value alone.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
CLOSE = 1e-3  # relative distance below which values count as a cluster


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit normal of the mirror that turns ``x`` onto its first axis; zero if it lies there."""
    normal = x.copy()
    normal[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(normal)
    return normal / size if size and x[1:].any() else np.zeros_like(x)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and V, where the matrix is U B V' for some orthogonal U."""
    a, n = matrix.astype(float), len(matrix)
    v = np.eye(n)
    for k in range(n - 1):
        w = _reflector(a[k:, k])
        a[k:] -= 2 * np.outer(w, w @ a[k:])
        w = _reflector(a[k, k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ w, w)
        v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One dqds step; a negative third value means that the shift was above the smallest value."""
    d, new_q, new_e, least = q[0] - shift, [], [], q[0] - shift
    for coupling, following in zip(e, q[1:]):
        top = d + coupling
        ratio = following / top if top else 0.0
        new_q.append(top)
        new_e.append(coupling * ratio)
        d = d * ratio - shift
        least = min(least, d)
        if least < 0:
            return q, e, least
    return [*new_q, d], new_e, least


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first."""
    found, open_parts = [], [((diagonal ** 2).tolist(), (upper ** 2).tolist(), 0.0)]
    while open_parts:
        q, e, total = open_parts.pop()
        while len(q) > 1:
            room = [q[0]]  # each is at least the smallest value, and their inverses sum to at least its inverse
            for coupling, following in zip(e, q[1:]):
                room.append(following * (room[-1] / (room[-1] + coupling)) if room[-1] else 0.0)
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS * EPS * (total + room[i])), None)
            if cut is not None:
                open_parts.append((q[cut + 1:], e[cut + 1:], total))
                q, e = q[:cut + 1], e[:cut]
                continue
            high = min(room)
            low = (1 - 4 * len(q) * EPS) / sum(1 / r for r in room) if high else 0.0
            for shift in ((low + high) / 2 if high > 1.1 * low else low, low, 0.0):
                new_q, new_e, least = _step(q, e, shift)
                if least >= 0:
                    break
            q, e, total = new_q, new_e, total + shift
        found.append(total + q[0])
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers from the top down and from the bottom up, and the remainder for each place to meet."""
    n, tiny = len(diagonal), np.finfo(float).tiny ** 0.5
    d, low = diagonal ** 2, upper / diagonal[:-1]
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    top, bottom = np.zeros(n), np.zeros(n)
    top[0] = -value
    for i in range(n - 1):
        pivot = top[i] + d[i] or tiny
        down[i] = d[i] * low[i] / pivot
        top[i + 1] = down[i] * low[i] * top[i] - value
    bottom[-1] = d[-1] - value
    for i in range(n - 2, -1, -1):
        pivot = d[i] * low[i] ** 2 + bottom[i + 1] or tiny
        up[i] = d[i] * low[i] / pivot
        bottom[i] = bottom[i + 1] * d[i] / pivot - value
    return down, up, top + bottom + value


def _direction(down: np.ndarray, up: np.ndarray, meet: int) -> np.ndarray:
    z = np.zeros(len(down) + 1)
    z[meet] = 1.0
    for i in range(meet - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(meet, len(up)):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def leading_directions(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values, largest first, and the first ``k`` right singular vectors as columns.

    Directions of equal or very close values are made orthogonal to one another.
    """
    diagonal, upper, v = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, upper)
    least = max(EPS * EPS * np.sqrt(values[0]), np.finfo(float).tiny ** 0.25)
    diagonal = np.where(np.abs(diagonal) < least, least, diagonal)
    found, cluster = [], 0
    for i, value in enumerate(values[:k]):
        if i and values[i - 1] - value > CLOSE * values[i - 1]:
            cluster = i
        down, up, remainder = _twisted(diagonal, upper, value)
        others = np.array(found[cluster:i]).reshape(-1, len(diagonal))
        for meet in np.argsort(np.abs(remainder), kind="stable"):
            z = _direction(down, up, meet)
            for _ in range(2):
                z = z - others.T @ (others @ z)
            if np.linalg.norm(z) > 0.1:
                break
        found.append(z / np.linalg.norm(z))
    return values, v @ np.array(found).T
