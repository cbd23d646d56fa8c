"""Leading eigenpairs of a symmetric operator that is known only by its products.

Jacobi-Davidson for several pairs at once: Rayleigh-Ritz on a small subspace,
which grows by approximate solutions of the projected correction equations.
The equations are solved by MINRES in step with each other, so that one product
with a few vectors serves all of them.  Everything else works on matrices of
``dims`` rows and a few dozen columns.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Residuals, relative to the largest eigenvalue, that count as double precision.
PRECISION = 64 * np.finfo(float).eps
INNER_STEPS = 2
# Rounding in long sums may hold residuals up to this size above double precision:
# they count once they have not shrunk by half for a few steps.
ROUNDING, PATIENCE = 1e-11, 3
# Steps after which the search gives up; usual matrices need a few dozen.
MOST_STEPS = 1000


def _norms(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(axis=0))


def _orthonormal(x: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Orthonormal columns that span what ``x`` adds to the others."""
    x = x / np.maximum(_norms(x), np.finfo(float).tiny)
    for _ in range(2):
        for other in others:
            x = x - other @ (other.T @ x)
        left, size, _ = np.linalg.svd(x, full_matrices=False)
        x = left[:, size > 1e-10]
    return x


def corrections(
    product: Callable[[np.ndarray], np.ndarray], ritz: np.ndarray, values: np.ndarray, residuals: np.ndarray, locked: np.ndarray
) -> np.ndarray:
    """Approximate solution of each Ritz vector's correction equation, a column each.

    The equation is ``(A - value) t = -residual`` within the space orthogonal
    to the Ritz vector and to all locked eigenvectors.
    """

    def project(x: np.ndarray) -> np.ndarray:
        x = x - locked @ (locked.T @ x)
        return x - ritz * (ritz * x).sum(axis=0)

    right = project(-residuals)
    rest = _norms(right)
    vector = right / np.where(rest > 0, rest, 1)
    before = step = step_before = solution = np.zeros_like(vector)
    coupling, sine, sine_before = np.zeros((3, vector.shape[1]))
    cosine = cosine_before = np.ones(vector.shape[1])
    for _ in range(INNER_STEPS):
        image = project(product(vector) - vector * values)
        diagonal = (vector * image).sum(axis=0)
        image = image - diagonal * vector - coupling * before
        following = _norms(image)
        # Two earlier rotations, then the new one, bring the tridiagonal matrix to triangular form.
        turned = cosine * diagonal - cosine_before * sine * coupling
        above = sine * diagonal + cosine_before * cosine * coupling
        pivot = np.hypot(turned, following)
        pivot = np.where(pivot > 0, pivot, 1)
        step, step_before = (vector - sine_before * coupling * step_before - above * step) / pivot, step
        cosine, cosine_before = turned / pivot, cosine
        sine, sine_before = following / pivot, sine
        solution = solution + cosine * rest * step
        rest = -sine * rest
        before, vector = vector, image / np.where(following > 0, following, 1)
        coupling = following
    return project(solution)


def leading_pairs(product: Callable[[np.ndarray], np.ndarray], dims: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the symmetric matrix with the columns of a matrix.
    A pair is locked once its residual reaches double precision; a matrix for
    which that does not happen raises an ``ArithmeticError``.
    """
    count = min(count, dims)
    width = min(dims, 2 * count)
    basis = _orthonormal(np.random.default_rng(0).standard_normal((dims, width)))
    image = product(basis)
    locked, found = np.zeros((dims, 0)), []
    smallest, waited = np.inf, 0
    for _ in range(MOST_STEPS):
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residuals = image - basis * values
        residuals -= locked @ (locked.T @ residuals)
        largest = max([*found, abs(values[0]), np.finfo(float).tiny])
        missing = count - len(found)
        size = _norms(residuals[:, :missing]) / largest
        waited = 0 if size[0] < smallest / 2 else waited + 1
        smallest = min(size[0], smallest)
        done = int(np.argmin(np.append(size <= PRECISION, False)))
        if not done and waited >= PATIENCE and size[0] <= ROUNDING:
            done = 1
        if done:
            locked = np.hstack([locked, basis[:, :done]])
            found += values[:done].tolist()
            smallest, waited = np.inf, 0
            basis, image = basis[:, done:], image[:, done:]
            values, residuals = values[done:], residuals[:, done:]
            if len(found) == count:
                order = np.argsort(-np.array(found), kind="stable")
                return np.array(found)[order], locked[:, order]
        if basis.shape[1] > 10 * width:
            basis, image = basis[:, : 2 * width], image[:, : 2 * width]
        wanted = slice(0, width)
        new = corrections(product, basis[:, wanted], values[wanted], residuals[:, wanted], locked)
        new = _orthonormal(new, locked, basis)
        if new.shape[1]:
            basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise ArithmeticError(f"no eigenvector within {MOST_STEPS} steps; the residual is {size[0]:.1e}")
