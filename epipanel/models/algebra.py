"""Linear algebra on predictor-sized matrices that distinguishes collinearity from rounding error."""

import numpy as np

# A centred sum of squares below this fraction of the raw sums is treated as rounding error.
SCATTER_NOISE = 1e-12
# Singular values below this relative tolerance do not count towards the rank.
RANK_TOLERANCE = 1e-10
# Below this fraction of the raw sums, a centred sum of squares has lost half its precision.
_ILL_CONDITIONED = 1e-7


def factorize_scatter(scatter: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Return a factor ``R`` with ``R'R = scatter``, zeroing components that are only noise.

    ``scatter`` is a difference of larger sums, whose column norms (``scale``) set the noise floor.
    The last column, usually the target, is excluded when choosing which components of the others
    to truncate: truncating one that involves the target would create a spurious exact fit.
    """
    has_variance = (scale > 0) & (np.diag(scatter) > SCATTER_NOISE * scale**2)
    divisors = np.where(has_variance, scale, np.inf)
    normalized = scatter / np.outer(divisors, divisors)
    eigvals, eigvecs = np.linalg.eigh(normalized[:-1, :-1])
    retained = np.flatnonzero(eigvals > SCATTER_NOISE)

    root = np.zeros_like(scatter)
    root[retained, :-1] = (eigvecs[:, retained] * np.sqrt(eigvals[retained])).T
    root[retained, -1] = (
        normalized[-1, :-1] @ eigvecs[:, retained] / np.sqrt(eigvals[retained])
    )
    rss = normalized[-1, -1] - root[:, -1] @ root[:, -1]
    root[-1, -1] = np.sqrt(rss) if rss > SCATTER_NOISE else 0
    return root * scale * has_variance


def truncate_rounding_noise(root: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Zero the components of ``root`` that are negligible relative to column norms ``scale``."""
    u, singular_values, vt = np.linalg.svd(
        root / np.where(scale > 0, scale, 1), full_matrices=False
    )
    truncated = u * np.where(singular_values > RANK_TOLERANCE, singular_values, 0) @ vt
    return truncated * scale * (np.linalg.norm(truncated, axis=0) > RANK_TOLERANCE)


def retains_precision(scatter: np.ndarray, scale: np.ndarray) -> bool:
    """Check whether ``scatter`` is well conditioned relative to the raw column norms ``scale``."""
    if not (scale > 0).all():
        return False
    return np.linalg.eigvalsh(scatter / np.outer(scale, scale))[0] > _ILL_CONDITIONED


def solve_least_squares(
    design: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the minimum-norm least-squares solution and the rank of ``design``.

    Columns are scaled to unit norm first, so the rank does not depend on their units.
    """
    norms = np.linalg.norm(design, axis=0)
    norms[norms == 0] = 1
    u, singular_values, vt = np.linalg.svd(design / norms)
    rank = int((singular_values > RANK_TOLERANCE).sum())
    solution = vt[:rank].T @ (u[:, :rank].T @ target / singular_values[:rank]) / norms
    null_basis, _ = np.linalg.qr((vt[rank:] / norms).T)
    return solution - null_basis @ (null_basis.T @ solution), rank


def residual_sum_of_squares(
    design: np.ndarray, target: np.ndarray, solution: np.ndarray
) -> float:
    """Return the sum of squared residuals, or exactly 0 if it is within rounding error of 0."""
    residual_norm = np.linalg.norm(target - design @ solution)
    return (
        float(residual_norm**2)
        if residual_norm > RANK_TOLERANCE * np.linalg.norm(target)
        else 0.0
    )
