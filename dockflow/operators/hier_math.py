"""NumPy kernels of the hierarchical Poisson model, run inside Spark tasks.

Per station s and side, with weekday rows n0, weekend rows n1, total count y
and weekend count y1, the Poisson log-likelihood of intercept a given the
weekend coefficient b is (up to the log-factorial constant)

    a*y + b*y1 - exp(a) * (n0 + n1*exp(b)).

With a ~ Normal(mu, sigma) the station's marginal likelihood is a
one-dimensional integral, evaluated by adaptive Gauss-Hermite quadrature
(Liu and Pierce 1994): Newton finds the mode of the integrand, its curvature
sets the scale, and K nodes integrate the rest.  Every function is vectorised
over stations (rows) and parameter values (columns).
"""

from __future__ import annotations

import math

import numpy as np

_LOG_2PI = math.log(2.0 * math.pi)
NODES = 9


def _integrand_mode(y, y1, E, mu, sigma, iters: int = 40):
    """Mode and curvature of a -> a*y - exp(a)*E - (a-mu)^2 / (2 sigma^2)."""
    s2 = sigma * sigma
    a = np.log((y + 0.5) / E) + 0.0 * mu
    for _ in range(iters):
        ea = np.exp(a)
        g = y - ea * E - (a - mu) / s2
        h = -ea * E - 1.0 / s2
        step = np.clip(-g / h, -2.0, 2.0)
        a = a + step
        if np.max(np.abs(step)) < 1e-12:
            break
    h = -np.exp(a) * E - 1.0 / s2
    return a, np.sqrt(-1.0 / h)


def log_integral(y, linear, E, mu, sigma, nodes: int = NODES):
    """log of the integral over a of exp(a*y + linear - exp(a)*E) times Normal(a; mu, sigma).

    ``E`` is the sum over a station's days of the rate without its intercept.
    Station arrays have shape (S, 1), parameter arrays (1, T); the result is (S, T).
    """
    x, w = np.polynomial.hermite.hermgauss(nodes)
    a_hat, scale = _integrand_mode(y, None, E, mu, sigma)
    total = None
    for xk, wk in zip(x, w):
        a = a_hat + math.sqrt(2.0) * scale * xk
        f = (a * y + linear - np.exp(a) * E
             - 0.5 * ((a - mu) / sigma) ** 2 - np.log(sigma) - 0.5 * _LOG_2PI)
        term = f + xk * xk + math.log(wk)
        total = term if total is None else np.logaddexp(total, term)
    return total + np.log(math.sqrt(2.0) * scale)


def log_marginal(y, y1, n0, n1, mu, sigma, beta, nodes: int = NODES):
    """log of the integral over a of Poisson likelihood times Normal(a; mu, sigma).

    Station arrays have shape (S, 1), parameter arrays (1, T); the result is
    (S, T).  The log-factorial constant of the counts is not included.
    """
    return log_integral(y, beta * y1, n0 + n1 * np.exp(beta), mu, sigma, nodes)


def rate_moments(y, E, mu, sigma, nodes: int = 25):
    """Mean of exp(a) and of its square, given a station's counts and the parameters."""
    x, w = np.polynomial.hermite.hermgauss(nodes)
    a_hat, scale = _integrand_mode(y, None, E, mu, sigma)
    a = a_hat + math.sqrt(2.0) * scale * x.reshape(-1, 1, 1)
    log_f = a * y - np.exp(a) * E - 0.5 * ((a - mu) / sigma) ** 2 + (x * x + np.log(w)).reshape(-1, 1, 1)
    f = np.exp(log_f - log_f.max(axis=0))
    f /= f.sum(axis=0)
    rate = np.exp(a)
    return (f * rate).sum(axis=0), (f * rate * rate).sum(axis=0)


def log_prior(mu, log_sigma, beta):
    """Priors mu ~ N(0, 2), sigma ~ HalfNormal(1), beta ~ N(0, 1), on (mu, log sigma, beta).

    Includes the Jacobian of sigma = exp(log_sigma).
    """
    sigma = np.exp(log_sigma)
    lp_mu = -0.5 * (mu / 2.0) ** 2 - math.log(2.0) - 0.5 * _LOG_2PI
    lp_sigma = math.log(2.0) - 0.5 * sigma ** 2 - 0.5 * _LOG_2PI
    lp_beta = -0.5 * beta ** 2 - 0.5 * _LOG_2PI
    return lp_mu + lp_sigma + lp_beta + log_sigma


def draw_intercepts(y, y1, n0, n1, mu, sigma, beta, u, grid: int = 96, width: float = 9.0):
    """Draws of one station's intercept given each parameter value, by grid inverse CDF.

    ``y, y1, n0, n1`` are scalars; ``mu, sigma, beta, u`` have shape (T,),
    ``u`` uniform on (0, 1).  The conditional density is log-concave, so a grid
    spanning +-width curvature scales around its mode holds all of its mass;
    the CDF is integrated by trapezoids and inverted by linear interpolation.
    """
    E = n0 + n1 * np.exp(beta)
    a_hat, scale = _integrand_mode(np.asarray(y, float), y1, E, mu, sigma)
    z = np.linspace(-width, width, grid)
    a = a_hat[:, None] + scale[:, None] * z[None, :]
    logf = a * y - np.exp(a) * E[:, None] - 0.5 * ((a - mu[:, None]) / sigma[:, None]) ** 2
    logf -= logf.max(axis=1, keepdims=True)
    f = np.exp(logf)
    cdf = np.concatenate([np.zeros((len(u), 1)), np.cumsum(0.5 * (f[:, 1:] + f[:, :-1]), axis=1)], axis=1)
    cdf /= cdf[:, -1:]
    target = u[:, None]
    idx = np.clip((cdf < target).sum(axis=1), 1, grid - 1)
    rows = np.arange(len(u))
    c0, c1 = cdf[rows, idx - 1], cdf[rows, idx]
    frac = np.where(c1 > c0, (u - c0) / np.where(c1 > c0, c1 - c0, 1.0), 0.5)
    return a[rows, idx - 1] + frac * (a[rows, idx] - a[rows, idx - 1])


def student_t_logpdf(x, center, chol, dof):
    """Log density of a multivariate t with location ``center`` and scale ``chol @ chol.T``."""
    d = x.shape[1]
    sol = np.linalg.solve(chol, (x - center).T)
    delta = np.sum(sol * sol, axis=0)
    const = (math.lgamma((dof + d) / 2.0) - math.lgamma(dof / 2.0) - 0.5 * d * math.log(dof * math.pi)
             - float(np.sum(np.log(np.diag(chol)))))
    return const - 0.5 * (dof + d) * np.log1p(delta / dof)


# Defensive mixture proposal: (weight, scale inflation, degrees of freedom).
# The narrow part matches the posterior; the wide, heavy-tailed part keeps
# the importance ratio bounded in the tails (few stations give a funnel
# between mu and sigma that one t would under-cover).
MIXTURE = ((0.7, 1.2, 7.0), (0.3, 3.0, 3.0))


def mixture_draws(rng, center, cov, n, mixture=MIXTURE):
    """n draws from the t mixture around (center, cov) and their log densities."""
    d = len(center)
    comp = rng.choice(len(mixture), size=n, p=[m[0] for m in mixture])
    z = rng.standard_normal((n, d))
    x = np.empty((n, d))
    chols = [np.linalg.cholesky(cov * infl ** 2) for _, infl, _ in mixture]
    for k, (_, _, dof) in enumerate(mixture):
        sel = comp == k
        scale = np.sqrt(rng.chisquare(dof, int(sel.sum())) / dof)
        x[sel] = center[None, :] + (z[sel] / scale[:, None]) @ chols[k].T
    logq = np.logaddexp.reduce(np.vstack([
        math.log(w) + student_t_logpdf(x, center[None, :], chols[k], dof)
        for k, (w, _, dof) in enumerate(mixture)]), axis=0)
    return x, logq


def independence_chain(log_w, u):
    """Independence Metropolis-Hastings over a fixed proposal sequence.

    ``log_w`` = log target - log proposal of each proposal, in step order;
    the first proposal starts the chain.  Returns the index of the state held
    at each step and whether the step accepted.
    """
    n = len(log_w)
    held = np.empty(n, dtype=np.int64)
    accepted = np.zeros(n, dtype=bool)
    cur = 0
    accepted[0] = True
    held[0] = 0
    for i in range(1, n):
        if np.log(u[i]) < log_w[i] - log_w[cur]:
            cur = i
            accepted[i] = True
        held[i] = cur
    return held, accepted
