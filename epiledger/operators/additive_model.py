"""Additive model used for all forecasts: a piecewise-linear trend plus a yearly Fourier series.

This is the decomposable model of Taylor and Letham, "Forecasting at Scale" (2018), fitted by
penalised least squares to the few hundred weekly counts of one series.
"""

from statistics import NormalDist

import numpy as np

COVERAGE = 0.95
YEAR_DAYS = 365.25
HARMONICS = 10

# Number of potential trend changepoints, and the leading fraction of the history they span.
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-5

_Z = NormalDist().inv_cdf((1 + COVERAGE) / 2)
# Cap the share of noise proportional to the level, so low-count weeks keep a noise floor.
_MAX_PROPORTIONAL_NOISE_SHARE = 0.8


def _fourier_terms(days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return yearly Fourier terms and prior variances that favour low-order harmonics."""
    orders = np.arange(1, HARMONICS + 1)
    angles = np.outer(days, orders) * (2 * np.pi / YEAR_DAYS)
    return np.hstack([np.sin(angles), np.cos(angles)]), np.tile(1.0 / orders**2, 2)


def _changepoint_terms(time: np.ndarray, train_time: np.ndarray) -> np.ndarray:
    """Build one hinge feature per potential trend changepoint."""
    last_index = max(int(len(train_time) * CHANGEPOINT_RANGE) - 1, 0)
    indices = np.rint(
        np.linspace(0, last_index, min(N_CHANGEPOINTS, last_index) + 1)[1:]
    ).astype(int)
    return np.maximum(time[:, None] - train_time[indices], 0.0)


def _fit_linear_trend(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the intercept and slope of the least-squares line."""
    centred = x - x.mean()
    slope = centred @ (y - y.mean()) / (centred @ centred or 1.0)
    return np.array([y.mean() - slope * x.mean(), slope])


def fit_map_weights(
    design: np.ndarray,
    target: np.ndarray,
    season_variance: np.ndarray,
    flexibility: float,
    min_noise_variance: float,
) -> np.ndarray:
    """Fit MAP weights for the columns [intercept, slope, changepoints..., seasonal terms...].

    Intercept and slope are unpenalised, so the fit is never worse than the least-squares line.
    Changepoint weights have a Laplace prior of scale ``flexibility``, solved by iteratively
    reweighted ridge regression while the noise variance is re-estimated.
    """
    gram = design.T @ design
    moments = design.T @ target
    changepoints = slice(2, design.shape[1] - len(season_variance))
    prior = np.full(design.shape[1], np.inf)
    prior[changepoints], prior[changepoints.stop :] = (
        2 * flexibility**2,
        season_variance,
    )
    if len(target) == 1:
        prior[1] = (
            1.0  # One observation can't identify the slope, so shrink it to zero.
        )
    residuals = target - target.mean()
    for _ in range(_MAX_ITERATIONS):
        noise_variance = max(residuals @ residuals / len(target), min_noise_variance)
        weights = np.linalg.solve(gram + np.diag(noise_variance / prior), moments)
        previous_residuals = residuals
        residuals = target - design @ weights
        if np.abs(residuals - previous_residuals).max() < _TOLERANCE:
            break
        prior[changepoints] = flexibility * np.maximum(
            np.abs(weights[changepoints]), 1e-12
        )
    return weights


def _estimate_noise_std(residuals: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Estimate the noise standard deviation at each ``level``.

    The leading entries of ``level`` align with ``residuals``. Noise has a constant component and
    one proportional to the level, since outbreaks vary more than low-count weeks. Residuals are
    heavy-tailed, so the scale is the larger of the RMS and quantile-based estimates from the
    standardised residuals.
    """
    abs_residuals = np.abs(residuals)
    train_level = level[: len(residuals)]
    if not abs_residuals.any():
        return np.zeros(len(level))
    max_slope = (
        _MAX_PROPORTIONAL_NOISE_SHARE * abs_residuals.mean() / train_level.mean()
    )
    slope = np.clip(_fit_linear_trend(train_level, abs_residuals)[1], 0, max_slope)
    base_scale = abs_residuals.mean() + slope * (level - train_level.mean())
    standardised = abs_residuals / base_scale[: len(abs_residuals)]
    quantile_scale = np.quantile(standardised, COVERAGE, method="higher") / _Z
    return base_scale * max(np.sqrt(np.mean(standardised**2)), quantile_scale)


def _autocorrelation_time(errors: np.ndarray) -> float:
    """Estimate integrated autocorrelation time, stopping at the first non-positive correlation."""
    autocov = np.correlate(errors, errors, "full")[len(errors) :]
    return 1 + 2 * autocov[np.minimum.accumulate(autocov) > 0].sum() / (
        errors @ errors or 1.0
    )


def _annual_level_variance(days: np.ndarray, counts: np.ndarray) -> float:
    """Return the mean squared year-over-year change in the trailing twelve-month mean."""
    years_back = ((days[-1] - days) // YEAR_DAYS).astype(int)
    weeks = np.bincount(years_back)[:-1]
    means = np.bincount(years_back, counts)[:-1][weeks > 0] / weeks[weeks > 0]
    return float(np.mean(np.diff(means) ** 2)) if len(means) > 1 else 0.0


def _estimation_variance(
    terms: np.ndarray, prior: np.ndarray, residuals: np.ndarray, noise_std: np.ndarray
) -> np.ndarray:
    """Return the prediction variance due to parameter uncertainty at each row of ``terms``.

    ``prior`` holds the prior variances of the weights. Weekly residuals are autocorrelated, which
    reduces the effective sample size.
    """
    design = terms[: len(residuals)]
    noise_std = noise_std[: len(residuals)]
    variance = noise_std**2 * _autocorrelation_time(residuals / noise_std)
    gram_inv = np.linalg.pinv(
        design.T @ design + np.diag(variance.mean() / prior), hermitian=True
    )
    score_cov = (design.T * variance) @ design + np.diag(variance.mean() ** 2 / prior)
    return np.maximum(
        ((terms @ (gram_inv @ score_cov @ gram_inv)) * terms).sum(axis=1), 0
    )


def fit_and_predict(days: np.ndarray, counts: np.ndarray, flexibility: float) -> dict:
    """Fit on the first ``len(counts)`` of the ascending ``days`` and predict all of them.

    The prediction interval covers level-dependent noise and parameter uncertainty. Beyond the
    training period it also covers future changepoints, with the frequency and magnitude of the
    fitted ones, and a random walk in the annual level, scaled by past year-over-year changes.
    """
    n_train = len(counts)
    scale = max(np.abs(counts).max(), 1.0)
    time = (days - days[0]) / max(days[n_train - 1] - days[0], 1.0)
    changepoints = _changepoint_terms(time, time[:n_train])
    trend_terms = np.column_stack([np.ones_like(time), time, changepoints])
    season_terms, season_variance = _fourier_terms(days)

    terms = np.hstack([trend_terms, season_terms])
    design = terms[:n_train]
    # Use the Poisson variance as a floor, so a short history isn't treated as noise-free.
    min_noise_variance = max(counts.mean(), 1 / n_train) / scale**2
    # Detrend first, so a constant or linear series is fitted exactly.
    linear_weights = _fit_linear_trend(time[:n_train], counts)
    detrended = (counts - design[:, :2] @ linear_weights) / scale
    weights = scale * fit_map_weights(
        design, detrended, season_variance, flexibility, min_noise_variance
    )
    weights[:2] += linear_weights
    trend_weights, season_weights = np.split(weights, [trend_terms.shape[1]])
    trend = trend_terms @ trend_weights
    yearly = season_terms @ season_weights

    residuals = counts - (trend + yearly)[:n_train]
    # A falling trend doesn't make outbreaks more predictable, so floor the level at the
    # historical mean plus the seasonal component.
    level = np.maximum(np.maximum(trend, counts.mean()) + yearly, 1e-9)
    noise_std = _estimate_noise_std(residuals, level) + 1e-12 * scale
    prior = np.r_[
        np.inf,
        np.inf,
        np.full(changepoints.shape[1], 2 * flexibility**2),
        season_variance,
    ]
    estimation_variance = _estimation_variance(
        terms, prior * scale**2, residuals, noise_std
    )
    mean_abs_delta = np.abs(trend_weights[2:]).sum() / max(changepoints.shape[1], 1)
    drift_variance = (
        changepoints.shape[1]
        * 2
        * mean_abs_delta**2
        * np.maximum(time - 1, 0.0) ** 3
        / 3
    )
    years_ahead = np.maximum(days - days[n_train - 1], 0) / YEAR_DAYS
    drift_variance += years_ahead * _annual_level_variance(days[:n_train], counts)
    return {
        "trend": trend,
        "yearly": yearly,
        "margin": _Z * np.sqrt(noise_std**2 + estimation_variance + drift_variance),
        "train_rmse": np.full(len(days), np.sqrt(np.mean(residuals**2))),
    }
