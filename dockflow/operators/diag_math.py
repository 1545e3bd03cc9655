"""Convergence diagnostics of one parameter's draws, a (chains, draws) array.

Rank-normalised split R-hat and effective sample sizes after Vehtari et al.
(2021); autocorrelations are summed in Geyer's (1992) initial monotone
sequence of pairs.  Each is None where it is undefined (constant or
non-finite draws).
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np

_normal_quantile = np.vectorize(NormalDist().inv_cdf, otypes=[float])


def _halves(x: np.ndarray) -> np.ndarray:
    """Every chain as two; the middle draw of an odd number is left out."""
    n = x.shape[1] // 2
    return np.concatenate([x[:, :n], x[:, -n:]]) if n else x[:, :0]


def _normal_scores(x: np.ndarray) -> np.ndarray:
    """Normal quantiles of the pooled ranks; equal values share their mean rank."""
    _, place, copies = np.unique(x, return_inverse=True, return_counts=True)
    mean_rank = np.cumsum(copies) - (copies - 1) / 2
    return _normal_quantile((mean_rank - 3 / 8) / (x.size + 1 / 4))[place].reshape(x.shape)


def _defined(x: np.ndarray) -> bool:
    return x.shape[1] >= 4 and bool(np.isfinite(x).all()) and x.min() < x.max()


def _variances(x: np.ndarray) -> tuple[float, float]:
    """Mean variance within chains, and the pooled estimate that adds the spread of their means."""
    n = x.shape[1]
    within = x.var(axis=1, ddof=1).mean()
    between = x.mean(axis=1).var(ddof=1) if len(x) > 1 else 0.0
    return within, within * (n - 1) / n + between


def r_hat(x: np.ndarray) -> float | None:
    """The larger of the R-hats of location and of spread."""
    if not _defined(x):
        return None
    halves = _halves(x)
    ratios = []
    for view in (halves, np.abs(halves - np.median(halves))):
        within, pooled = _variances(_normal_scores(view))
        if within > 0:
            ratios.append(pooled / within)
    return float(np.sqrt(max(ratios))) if ratios else None


def _autocorrelations(x: np.ndarray) -> np.ndarray:
    """Autocorrelation at each lag, combined over chains."""
    n = x.shape[1]
    spectrum = np.fft.rfft(x - x.mean(axis=1, keepdims=True), 2 * n, axis=1)
    products = np.fft.irfft(np.abs(spectrum) ** 2, 2 * n, axis=1)[:, :n].mean(axis=0)
    within, pooled = _variances(x)
    return 1 - (within - products / (n - 1)) / pooled


def effective_size(x: np.ndarray) -> float | None:
    """Independent draws that would estimate the mean of ``x`` as well.

    Sums of neighbouring autocorrelations are positive and fall with the lag
    in theory, so the sum ends at the first pair that is not positive, and no
    pair counts for more than the one before.
    """
    if not _defined(x):
        return None
    lags = _autocorrelations(x)
    pairs = lags[: len(lags) // 2 * 2].reshape(-1, 2).sum(axis=1)
    ended = np.flatnonzero(pairs <= 0)
    pairs = np.minimum.accumulate(pairs[: ended[0]] if len(ended) else pairs)
    # Antithetic draws can count for more than their number, up to this factor.
    return float(x.size / max(2 * pairs.sum() - 1, 1 / np.log10(x.size)))


def ess_mean(x: np.ndarray) -> float | None:
    return effective_size(_halves(x)) if _defined(x) else None


def ess_bulk(x: np.ndarray) -> float | None:
    return effective_size(_normal_scores(_halves(x))) if _defined(x) else None


def ess_tail(x: np.ndarray) -> float | None:
    """The smaller effective size of the two tail probabilities, at the 5th and 95th percentile."""
    if not _defined(x):
        return None
    halves = _halves(x)
    sizes = [effective_size((halves <= q).astype(float)) for q in np.quantile(halves, [0.05, 0.95])]
    return None if None in sizes else min(sizes)
