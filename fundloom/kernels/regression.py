"""Batched least-squares regression for problems with few regressors."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Relative tolerance below which eigenvalues are treated as rounding noise.
_GRAM_TOLERANCE = 1e-12

# Noise thresholds for variance relative to the squared mean, and residual to total variance.
_VARIANCE_NOISE, _FIT_NOISE = 1e-20, 1e-14


class OlsResults(NamedTuple):
    """Ordinary least squares fits, one per row. Statistics that would divide by zero are NaN."""

    determined: np.ndarray
    coefficient: np.ndarray
    std_error: np.ndarray
    t_value: np.ndarray
    p_value: np.ndarray
    sigma: np.ndarray
    r_squared: np.ndarray
    adj_r_squared: np.ndarray
    f_statistic: np.ndarray


def solve_min_norm(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Compute minimum-norm least-squares coefficients from batches of X'X and X'y."""
    is_finite = np.isfinite(gram).all(axis=(1, 2))
    solutions = np.full(moments.shape, np.nan)
    inverses = np.linalg.pinv(gram[is_finite], rcond=_GRAM_TOLERANCE, hermitian=True)
    solutions[is_finite] = _batch_matvec(inverses, moments[is_finite])
    return solutions


def ordinary_least_squares(
    counts: np.ndarray, means: np.ndarray, covariances: np.ndarray
) -> OlsResults:
    """Regress the last variable on the others, using means and population covariances.

    The first coefficient is the intercept. Results are only meaningful for ``determined`` fits,
    which have linearly independent regressors and at least one residual degree of freedom.
    """
    dof = counts - means.shape[1]
    n_regressors = means.shape[1] - 1
    x_means = means[:, :-1]
    cov_xy = covariances[:, :-1, -1]
    with np.errstate(all="ignore"):
        variances = np.einsum("nii->ni", covariances)
        variances = np.where(variances > _VARIANCE_NOISE * means**2, variances, np.nan)
        inv_cov, full_rank = _invert_covariances(
            covariances[:, :-1, :-1], variances[:, :-1]
        )
        slopes = _batch_matvec(inv_cov, cov_xy)
        total_var = variances[:, -1]
        model_var = (slopes * cov_xy).sum(axis=1)
        resid_var = np.where(
            total_var - model_var > _FIT_NOISE * total_var, total_var - model_var, 0
        )
        coefficient = np.c_[means[:, -1] - (slopes * x_means).sum(axis=1), slopes]
        intercept_var_factor = 1 + (x_means * _batch_matvec(inv_cov, x_means)).sum(
            axis=1
        )
        var_factors = np.c_[intercept_var_factor, np.einsum("nii->ni", inv_cov)]
        std_error = np.sqrt(var_factors * (resid_var / dof)[:, None])
        determined = full_rank & (dof > 0) & np.isfinite(coefficient).all(axis=1)
        t_value = np.where(
            determined[:, None] & (std_error > 0), coefficient / std_error, np.nan
        )
        return OlsResults(
            determined,
            coefficient,
            std_error,
            t_value,
            np.vectorize(two_sided_p, [float])(t_value, dof[:, None]),
            np.sqrt(resid_var * counts / dof),
            1 - resid_var / total_var,
            1 - resid_var / total_var * (counts - 1) / dof,
            np.where(resid_var > 0, model_var / n_regressors * dof / resid_var, np.nan),
        )


def _invert_covariances(
    covariances: np.ndarray, variances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Invert each matrix via its correlation matrix; return the inverses and an invertible mask."""
    scales = np.sqrt(variances[:, :, None] * variances[:, None])
    correlations = np.nan_to_num(covariances / scales, posinf=0, neginf=0)
    invertible = np.linalg.eigvalsh(correlations)[:, 0] > _GRAM_TOLERANCE
    invertible &= variances.min(axis=1) > _VARIANCE_NOISE
    correlations[~invertible] = np.eye(variances.shape[1])
    return np.linalg.inv(correlations) / scales, invertible


def _batch_matvec(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.einsum("nij,nj->ni", matrices, vectors)


def two_sided_p(t_value: float, freedom: int) -> float:
    """Return the two-sided p-value of Student's t with ``freedom`` degrees of freedom."""
    if math.isnan(t_value):
        return math.nan
    t_squared, half_dof = t_value**2, freedom / 2
    if t_squared > 3:
        return _incomplete_beta(freedom / (freedom + t_squared), half_dof, 0.5)
    return 1 - _incomplete_beta(t_squared / (freedom + t_squared), 0.5, half_dof)


def _incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularized incomplete beta function by hypergeometric series (DLMF 8.17.8)."""
    if x == 0:
        return 0.0
    n = np.arange(64 + int(-40 / math.log(x)))
    series = 1 + np.cumprod(x * (a + b + n) / (a + 1 + n)).sum()
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) * series / a
