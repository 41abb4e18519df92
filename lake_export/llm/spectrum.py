"""Leading eigenpairs of a symmetric matrix by spectrum slicing and Rayleigh quotient iteration."""

from __future__ import annotations

import numpy as np

#: Eigenvalues under this share of the trace count as zero.
NOTHING = 1e-10


def count_positive(a: np.ndarray) -> int:
    """How many eigenvalues of the symmetric matrix ``a`` are positive.

    By Sylvester's law of inertia these are the positive pivots of an LDL' factorisation.
    Each step takes the largest diagonal entry as pivot, or a block of two around the largest
    other entry where that dominates; such a block has one eigenvalue of either sign.
    """
    positive = 0
    while len(a):
        diagonal = np.abs(a.diagonal())
        others = np.abs(a)
        np.fill_diagonal(others, 0)
        p, q = np.unravel_index(others.argmax(), a.shape)
        r = diagonal.argmax()
        if not max(diagonal[r], others[p, q]):
            break
        if diagonal[r] >= 0.64 * others[p, q]:
            pivot = [r]
            positive += int(a[r, r] > 0)
        else:
            pivot = [p, q]
            positive += 1
        rest = np.delete(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
    return positive


def _refine(v: np.ndarray, shift: float, found: np.ndarray, fixed_steps: int = 3) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift``, orthogonal to the columns of ``found``.

    A few steps of inverse iteration with the shift held choose the pair; then the Rayleigh
    quotient becomes the shift and the error is cubed by each step.
    """
    size = np.trace(v)
    x = np.random.default_rng(found.shape[1]).standard_normal(len(v))
    best, value = np.inf, shift
    for step in range(60):
        try:
            x = np.linalg.solve(v - shift * np.eye(len(v)), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += 4e-16 * size
            continue
        for _ in range(2):
            x = x / np.linalg.norm(x)
            x = x - found @ (found.T @ x)
        x = x / np.linalg.norm(x)
        value = float(x @ v @ x)
        error = np.linalg.norm(v @ x - value * x)
        if step > fixed_steps and error >= best / 2:
            break
        best = min(best, error)
        if step >= fixed_steps:
            shift = value
    return value, x


def leading_eigenpairs(v: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Inertia counts at shifts narrow an interval until it holds the wanted eigenvalue alone
    (or values too close to tell apart). The pair found inside it is accepted only if the counts
    just below and above its value confirm its number; else the interval is halved and the search
    repeats. Fewer pairs come back where the covariance has fewer eigenvalues above zero.
    The work grows with the cube of the dimension, not with the number of vectors.
    """
    size = float(np.trace(v)) if len(v) else 0.0
    vectors = np.zeros((len(v), 0))
    if size <= 0:
        return np.zeros(0), vectors
    counts = {size * (1 + 1e-9): 0}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_positive(v - shift * np.eye(len(v)))
        return counts[shift]

    values: list[float] = []
    close = 1e-12 * size
    for number in range(1, min(count, above(NOTHING * size)) + 1):
        low = max(s for s, n in counts.items() if n >= number)
        high = min(s for s, n in counts.items() if n < number)
        while True:
            while high - low > close and above(low) - above(high) > 1:
                middle = (low + high) / 2
                low, high = (middle, high) if above(middle) >= number else (low, middle)
            value, x = _refine(v, (low + high) / 2, vectors)
            if high - low <= close or above(value - close) >= number > above(value + close):
                break
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        values.append(value)
        vectors = np.column_stack([vectors, x])
    order = np.argsort(-np.array(values), kind="stable")  # values too close to tell apart may have come in any order
    return np.array(values)[order], vectors[:, order]
