"""Leading eigenpairs of a symmetric matrix by spectrum slicing (Parlett, "The Symmetric Eigenvalue Problem").

By Sylvester's law of inertia, the number of eigenvalues above a shift equals the number of positive
pivots in the LDLᵀ factorisation of the shifted matrix. Bisection on that count isolates the k-th
eigenvalue, Rayleigh quotient iteration converges to it cubically, and two more counts verify that
the result is the k-th eigenvalue.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_STEPS = 200


class Eigenpair(NamedTuple):
    """An eigenvalue, its unit eigenvector, and the counts that certify its position in the spectrum.

    Attributes:
        margin: Bound on the absolute error of ``value``.
        greater: The number of eigenvalues above ``value + margin``.
        at_least: The number above ``value - margin``. Equals ``greater + 1`` unless the eigenvalue is repeated.
        residuals: The residual norm after each iteration.
    """

    value: float
    vector: np.ndarray
    margin: float
    greater: int
    at_least: int
    residuals: tuple[float, ...]


def _tridiagonalize(matrix: np.ndarray) -> tuple[list[float], list[float]]:
    """Tridiagonalize with Householder reflections, and return the diagonal and the squared subdiagonal."""
    submatrix = matrix.copy()
    diagonal = []
    subdiagonal_sq = [0.0]
    while len(submatrix):
        diagonal.append(float(submatrix[0, 0]))
        reflector = submatrix[1:, 0].copy()
        submatrix = submatrix[1:, 1:]
        subdiagonal_sq.append(float(reflector @ reflector))
        if subdiagonal_sq[-1] > _EPSILON**4:
            reflector[0] += np.copysign(np.sqrt(subdiagonal_sq[-1]), reflector[0])
            reflector /= np.linalg.norm(reflector)
            product = submatrix @ reflector
            product -= (reflector @ product) * reflector
            submatrix -= (
                2
                * np.stack([reflector, product], axis=1)
                @ np.stack([product, reflector])
            )
    return diagonal, subdiagonal_sq[:-1]


class Spectrum:
    """Counts the eigenvalues of a symmetric matrix and computes its eigenpairs one at a time.

    Counting uses the matrix's tridiagonal form, which has the same inertia at every shift. Its
    LDLᵀ factorisation takes linear time and gives reliable signs without pivoting.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        # Scale the matrix so that all eigenvalues lie in [-1, 1].
        self._scale = float(np.abs(matrix).sum(axis=1).max(initial=0)) or 1.0
        self._matrix = matrix / self._scale
        self._diagonal, self._squares = _tridiagonalize(self._matrix)
        self._rounding = 8 * max(len(matrix), 4) * _EPSILON

    def count_above(self, shift: float) -> int:
        """Return the number of eigenvalues greater than ``shift``."""
        return self._positive_pivots(shift / self._scale)

    def leading(self, count: int) -> list[Eigenpair]:
        """Return up to ``count`` largest eigenpairs in descending order, if positive beyond rounding error.

        Repeated eigenvalues get orthogonal eigenvectors. Each vector's largest-magnitude entry is positive.
        """
        pairs: list[Eigenpair] = []
        for k in range(1, min(count, self._positive_pivots(4 * self._rounding)) + 1):
            prev_vectors = np.reshape(
                [pair.vector for pair in pairs], (len(pairs), len(self._matrix))
            )
            pairs.append(self._converge(k, *self._isolate(k), prev_vectors))
        return pairs

    def _positive_pivots(self, shift: float) -> int:
        pivot, n_positive = 1.0, 0
        for diagonal, subdiagonal_sq in zip(self._diagonal, self._squares, strict=True):
            pivot = diagonal - shift - subdiagonal_sq / pivot
            if abs(pivot) < _EPSILON**4:
                pivot = -(_EPSILON**4)
            n_positive += pivot > 0
        return int(n_positive)

    def _halve(self, k: int, low: float, high: float) -> tuple[float, float]:
        midpoint = (low + high) / 2
        return (
            (midpoint, high)
            if self._positive_pivots(midpoint) >= k
            else (low, midpoint)
        )

    def _isolate(self, k: int) -> tuple[float, float]:
        """Bisect to an interval that contains only the k-th eigenvalue and any that are equal to it."""
        low, high = 0.0, 1.0 + self._rounding
        while (
            high - low > self._rounding
            and self._positive_pivots(low) - self._positive_pivots(high) > 1
        ):
            low, high = self._halve(k, low, high)
        return low, high

    def _converge(
        self, k: int, low: float, high: float, prev_vectors: np.ndarray
    ) -> Eigenpair:
        """Run Rayleigh quotient iteration, shifting by the bisection interval's midpoint if the quotient leaves it."""
        vector = np.random.default_rng(k).standard_normal(len(self._matrix))
        shift, residuals = (low + high) / 2, []
        for _ in range(_MAX_STEPS):
            vector = self._inverse_step(shift, vector, prev_vectors)
            product = self._matrix @ vector
            value = float(vector @ product)
            residuals.append(float(np.linalg.norm(product - value * vector)))
            # One more iteration after the first small residual brings the vector to full precision.
            if len(residuals) > 1 and max(residuals[-2:]) <= self._rounding:
                margin = residuals[-1] + self._rounding
                greater = self._positive_pivots(value + margin)
                at_least = self._positive_pivots(value - margin)
                if greater < k <= at_least:
                    eigenvector, scale = (
                        vector * np.sign(vector[np.abs(vector).argmax()]),
                        self._scale,
                    )
                    history = tuple(residual * scale for residual in residuals)
                    return Eigenpair(
                        value * scale,
                        eigenvector,
                        margin * scale,
                        greater,
                        at_least,
                        history,
                    )
            low, high = self._halve(k, low, high)
            shift = value if low <= value <= high else (low + high) / 2
        raise ArithmeticError(f"eigenvalue {k} could not be certified")

    def _inverse_step(
        self, shift: float, vector: np.ndarray, prev_vectors: np.ndarray
    ) -> np.ndarray:
        try:
            solution = np.linalg.solve(
                self._matrix - shift * np.eye(len(vector)), vector
            )
        except np.linalg.LinAlgError:
            # The shift is exactly an eigenvalue, so the system is singular. A slightly perturbed shift works as well.
            return self._inverse_step(shift + self._rounding / 4, vector, prev_vectors)
        # Orthogonalize twice: one pass is not enough if the solution is almost in the span of the previous vectors.
        for _ in range(2):
            solution -= prev_vectors.T @ (prev_vectors @ solution)
            solution /= np.linalg.norm(solution)
        return solution
