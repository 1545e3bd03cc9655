"""Diagnostics against values known from theory; the chains are made up for the test."""

import numpy as np
import pytest

from dockflow.operators import diag_math as dm


def autoregressive(phi, chains=4, draws=20_000, seed=1):
    rng = np.random.default_rng(seed)
    x = np.zeros((chains, draws))
    x[:, 0] = rng.normal(size=chains) / np.sqrt(1 - phi**2)
    for t in range(1, draws):
        x[:, t] = phi * x[:, t - 1] + rng.normal(size=chains)
    return x


@pytest.mark.parametrize("phi", [0.0, 0.5, 0.9, -0.4])
def test_effective_size_of_autoregressive_chains(phi):
    x = autoregressive(phi)
    assert dm.ess_mean(x) == pytest.approx(x.size * (1 - phi) / (1 + phi), rel=0.15)
    assert dm.ess_bulk(x) == pytest.approx(x.size * (1 - phi) / (1 + phi), rel=0.15)
    assert dm.r_hat(x) < 1.005


def test_effective_size_by_direct_sums():
    x = autoregressive(0.7, chains=3, draws=60)
    m, n = x.shape
    within = np.mean([np.sum((c - c.mean()) ** 2) / (n - 1) for c in x])
    pooled = within * (n - 1) / n + np.sum((x.mean(axis=1) - x.mean()) ** 2) / (m - 1)
    rho = [1 - (within - np.mean([np.sum((c[: n - t] - c.mean()) * (c[t:] - c.mean())) / (n - 1) for c in x])) / pooled for t in range(n)]
    total, last = 0.0, np.inf
    for k in range(n // 2):
        pair = rho[2 * k] + rho[2 * k + 1]
        if pair <= 0:
            break
        last = min(last, pair)
        total += last
    assert dm.effective_size(x) == pytest.approx(m * n / (2 * total - 1))


def test_r_hat_of_shifted_and_of_wider_chains():
    x = np.random.default_rng(2).normal(size=(4, 4000))
    shifted, wider = x.copy(), x.copy()
    shifted[0] += 3
    wider[0] *= 4
    assert dm.r_hat(shifted) > 1.2 and dm.r_hat(wider) > 1.05


def test_undefined_draws():
    for x in (np.ones((4, 100)), np.full((2, 50), np.nan), np.zeros((4, 2))):
        assert dm.r_hat(x) is dm.ess_bulk(x) is dm.ess_tail(x) is dm.ess_mean(x) is None
