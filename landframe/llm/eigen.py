"""Leading eigenvectors of a symmetric operator that is known only by its products."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]
EPS = np.finfo(float).eps


def _directions(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """Orthonormal columns for what ``new`` adds to ``known``."""
    size = np.linalg.norm(new, axis=0)
    new = new[:, size > 0] / size[size > 0]
    for _ in range(3):
        for basis in known:
            new = new - basis @ (basis.T @ new)
        new, r = np.linalg.qr(new)
        new = new[:, np.abs(np.diag(r)) > 1e-10]
    return new


def minres(product: Product, right: np.ndarray, steps: int, accuracy: float) -> np.ndarray:
    """Solve for all columns of ``right`` side by side, each with the least residual in its Krylov space."""
    x = w = w_before = v_before = np.zeros_like(right)
    size = left = np.linalg.norm(right, axis=0)
    v = right / np.where(size == 0, 1, size)
    c = c_before = np.ones_like(size)
    s = s_before = beta = np.zeros_like(size)
    for _ in range(steps):
        p = product(v)
        alpha = (v * p).sum(0)
        p = p - alpha * v - beta * v_before
        next_beta = np.linalg.norm(p, axis=0)
        diagonal = c * alpha - c_before * s * beta
        above, far = s * alpha + c_before * c * beta, s_before * beta
        rho = np.hypot(diagonal, next_beta)
        rho = np.where(rho == 0, 1, rho)
        w_before, w = w, (v - far * w_before - above * w) / rho
        c_before, c, s_before, s = c, diagonal / rho, s, next_beta / rho
        x, left = x + c * left * w, -s * left
        v_before, v, beta = v, p / np.where(next_beta == 0, 1, next_beta), next_beta
        if (np.abs(left) <= accuracy * size).all():
            break
    return x


def leading_eigenpairs(
    product: Product, size: int, count: int, spare: int = 2, first: int = 6, inner: int = 10, rounds: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and their eigenvectors (columns), by the Jacobi-Davidson method.

    ``product`` multiplies the ``size`` x ``size`` operator with a block of columns; nothing else
    of it is needed. A search space of ``first`` products is extended in each round by corrections
    of its best ``count + spare`` vectors. The corrections solve the equation
    ``(I - UU')(A - value I)(I - UU') t = -residual`` by at most ``inner`` steps of MINRES, for all
    vectors in the same products. A pair is locked, largest first, once its residual is down to
    rounding: ``size`` times the machine precision of the largest eigenvalue.
    """
    count = min(count, size)
    wide = min(size, count + spare)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = _directions(np.random.default_rng(0).normal(size=(size, wide)))
    images = product(basis)
    for _ in range(first):
        new = _directions(images[:, -wide:], basis)
        if new.size:
            basis, images = np.c_[basis, new], np.c_[images, product(new)]
    for round_ in range(rounds):
        inside = basis.T @ images
        found, turn = np.linalg.eigh((inside + inside.T) / 2)
        found, turn = found[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        residual = images - basis * found
        residual -= locked @ (locked.T @ residual)
        error = np.linalg.norm(residual, axis=0)
        enough = max(size, 32) * EPS * max(values.max(initial=0.0), found.max(initial=0.0))
        done = 0
        while done < len(found) and len(values) < count and error[done] <= enough:
            locked, values = np.c_[locked, basis[:, done]], np.append(values, found[done])
            done += 1
        basis, images, found, residual, error = basis[:, done:], images[:, done:], found[done:], residual[:, done:], error[done:]
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        if basis.shape[1] > 10 * wide:
            basis, images = basis[:, : 3 * wide], images[:, : 3 * wide]
        best = wide - len(values)
        open_ = np.flatnonzero(error[:best] > enough)
        near = np.c_[locked, basis[:, :best]]

        def beside(block: np.ndarray) -> np.ndarray:
            return block - near @ (near.T @ block)

        shift = found[open_]
        step = minres(
            lambda block: beside(product(beside(block)) - shift * block), beside(-residual[:, open_]), inner, 10.0 ** -(round_ + 1)
        )
        new = _directions(step, locked, basis)
        if new.size:
            basis, images = np.c_[basis, new], np.c_[images, product(new)]
    raise ArithmeticError(f"residuals still above {enough} after {rounds} rounds")
