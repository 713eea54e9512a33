"""Batched negative-binomial kernels: many genes at once as NumPy matrices.

Shapes: ``y`` and ``mu`` are genes x samples, ``x`` is samples x
coefficients (shared by all genes), ``alpha`` is per gene.  Coefficients are
on the natural-log scale here; callers convert to log2.  These functions run
inside Arrow-batched Spark tasks.
"""

from __future__ import annotations

import math

import numpy as np

from ..functions.special import lgamma, normal_two_sided

MIN_MU = 0.5
MIN_DISP = 1e-8
RIDGE = 1e-6  # log2-scale penalty that steadies coefficients without data
SPECK = 1e-12  # keeps equations of exact fits solvable
LN2 = math.log(2.0)


def nb_constants(y: np.ndarray, alpha: np.ndarray, log_factorials: np.ndarray | None = None) -> np.ndarray:
    """The terms of :func:`nb_loglik` that do not depend on the means, for each count."""
    r = 1.0 / np.asarray(alpha, dtype=float).reshape(-1, 1)
    return lgamma(y + r) - lgamma(r) - (lgamma(y + 1.0) if log_factorials is None else log_factorials)


def nb_loglik(y: np.ndarray, mu: np.ndarray, alpha: np.ndarray, constants: np.ndarray | None = None) -> np.ndarray:
    """Per-gene NB log-likelihood with ``Var = mu + alpha mu^2``; callers that vary only ``mu`` pass :func:`nb_constants`."""
    a = np.asarray(alpha, dtype=float).reshape(-1, 1)
    amu = a * mu
    odds = amu / (1.0 + amu)
    total = y * np.log(odds, out=odds)
    total += nb_constants(y, a) if constants is None else constants
    spread = np.log1p(amu, out=amu)
    spread *= 1.0 / a
    total -= spread
    return total.sum(axis=1)


def xtwx(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    m, p = x.shape
    return (w @ (x[:, :, None] * x[:, None, :]).reshape(m, p * p)).reshape(-1, p, p)


class NormalEquations:
    """``X'WX`` of many genes, solved without building it.

    A factor with many levels, such as the individuals of a paired design, gives
    0/1 columns of which a sample has at most one.  Their block of ``X'WX`` is
    diagonal, so eliminating it leaves equations in the few other columns only.
    """

    def __init__(self, x: np.ndarray):
        m, p = x.shape
        free, levels = np.ones(m, dtype=bool), []
        for j in sorted(range(p), key=lambda j: np.count_nonzero(x[:, j])):
            held = x[:, j] != 0
            if (x[held, j] == 1).all() and free[held].all():
                levels.append(j)
                free &= ~held
        levels.reverse()
        self.levels, self.others = np.array(levels, dtype=int), np.setdiff1d(np.arange(p), levels)
        z, v = x[:, self.levels], x[:, self.others]
        self.rows, self.level_of = v, np.where(free, len(levels), z.argmax(axis=1) if levels else 0)
        self.products = np.hstack([z, (z[:, :, None] * v[:, None, :]).reshape(m, -1)])
        self.squares = (v[:, :, None] * v[:, None, :]).reshape(m, -1)
        # The first sample of every level, the second of those with two, and so on: levels are in order of size.
        members = [np.flatnonzero(column) for column in z.T]
        self.turns = [np.array([own[i] for own in members if len(own) > i]) for i in range(max(map(len, members), default=0))]

    def _level_sums(self, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums over the samples of each level: of the weights, and of the weights times the other columns."""
        k, q = len(self.levels), len(self.others)
        if len(self.turns) > k:
            sums = w @ self.products
            return sums[:, :k], sums[:, k:].reshape(len(w), k, q)
        own, mixed = np.zeros((len(w), k)), np.zeros((q, len(w), k))
        for samples in self.turns:
            part, n = w[:, samples], len(samples)
            own[:, :n] += part
            for j in range(q):
                mixed[j, :, :n] += part * self.rows[samples, j]
        return own, mixed.transpose(1, 2, 0)

    def _blocks(self, w: np.ndarray, ridge: np.ndarray | float):
        """Diagonal of the levels, that of the others divided by it, and the equations left for the others."""
        k, q = len(self.levels), len(self.others)
        ridge = np.broadcast_to(ridge, (len(w), k + q))
        own, mixed = self._level_sums(w)
        diagonal = own + ridge[:, self.levels]
        scaled = mixed / diagonal[:, :, None]
        rest = (w @ self.squares).reshape(len(w), q, q) + ridge[:, self.others, None] * np.eye(q)
        return diagonal, scaled, rest - mixed.transpose(0, 2, 1) @ scaled

    def log_determinant(self, w: np.ndarray) -> np.ndarray:
        diagonal, _, rest = self._blocks(w, 0.0)
        return np.log(diagonal).sum(axis=1) + np.linalg.slogdet(rest)[1]

    def leverages(self, w: np.ndarray, ridge: float) -> np.ndarray:
        """``x_i' (X'WX + ridge)^-1 x_i`` of every sample."""
        diagonal, scaled, rest = self._blocks(w, ridge)
        g, _, q = scaled.shape
        own = np.hstack([1.0 / diagonal, np.zeros((g, 1))])[:, self.level_of]
        apart = self.rows - np.concatenate([scaled, np.zeros((g, 1, q))], axis=1)[:, self.level_of]
        return own + ((apart @ np.linalg.inv(rest)) * apart).sum(axis=2)

    def variances(self, w: np.ndarray, ridge: float) -> np.ndarray:
        """Diagonal of ``A^-1 X'WX A^-1`` with ``A = X'WX + ridge``, that is of ``A^-1 - ridge A^-2``."""
        diagonal, scaled, rest = self._blocks(w, ridge)
        inverse = np.linalg.inv(rest)
        mixed = scaled @ inverse
        squares = scaled.transpose(0, 2, 1) @ scaled
        shared = (mixed * scaled).sum(axis=2)
        out = np.empty((len(w), len(self.levels) + len(self.others)))
        norms = 1.0 / diagonal**2 + 2.0 * shared / diagonal + ((mixed @ squares) * mixed).sum(axis=2) + (mixed**2).sum(axis=2)
        out[:, self.levels] = 1.0 / diagonal + shared - ridge * norms
        norms = ((inverse @ squares) * inverse).sum(axis=2) + (inverse**2).sum(axis=2)
        out[:, self.others] = np.diagonal(inverse, axis1=1, axis2=2) - ridge * norms
        return out

    def solve(self, w: np.ndarray, rhs: np.ndarray, ridge: np.ndarray | float = 0.0) -> np.ndarray:
        """``(X'WX + diag(ridge))^-1 rhs`` per gene; ``ridge`` is one number, or one for each coefficient."""
        diagonal, scaled, rest = self._blocks(w, ridge)
        own = rhs[:, self.levels, None]
        out = np.empty(rhs.shape)
        others = np.linalg.solve(rest, rhs[:, self.others, None] - scaled.transpose(0, 2, 1) @ own)
        out[:, self.others] = others[..., 0]
        out[:, self.levels] = (own / diagonal[:, :, None] - scaled @ others)[..., 0]
        return out


def cox_reid(y: np.ndarray, mu: np.ndarray, x: np.ndarray | NormalEquations, log_alpha: np.ndarray, log_factorials: np.ndarray | None = None) -> np.ndarray:
    """Cox-Reid adjusted profile log-likelihood of ``log alpha`` with ``mu`` held fixed."""
    equations = x if isinstance(x, NormalEquations) else NormalEquations(x)
    a = np.exp(log_alpha)
    return nb_loglik(y, mu, a, nb_constants(y, a, log_factorials)) - 0.5 * equations.log_determinant(mu / (1.0 + a.reshape(-1, 1) * mu))


def maximize_log_alpha(objective, lo: float, hi: float, n_genes: int, grid: int = 25, steps: int = 40) -> np.ndarray:
    """Per-gene maximizer of a 1-D objective on ``[lo, hi]``: grid search, then golden section."""
    pts = np.linspace(lo, hi, grid)
    vals = np.stack([objective(np.full(n_genes, p)) for p in pts], axis=1)
    vals = np.where(np.isfinite(vals), vals, -np.inf)
    k = np.argmax(vals, axis=1)
    step = pts[1] - pts[0]
    a = np.clip(pts[k] - step, lo, hi)
    b = np.clip(pts[k] + step, lo, hi)
    g = (math.sqrt(5) - 1) / 2
    c, d = b - g * (b - a), a + g * (b - a)
    fc, fd = objective(c), objective(d)
    for _ in range(steps):
        left = fc >= fd
        b = np.where(left, d, b)
        a = np.where(left, a, c)
        keep_c, keep_d = c, d
        c = np.where(left, b - g * (b - a), keep_d)
        d = np.where(left, keep_c, a + g * (b - a))
        probe = np.where(left, c, d)
        fp = objective(probe)
        fd_new = np.where(left, fc, fp)
        fc_new = np.where(left, fp, fd)
        fc, fd = fc_new, fd_new
    return 0.5 * (a + b)


def initial_beta(y: np.ndarray, sf: np.ndarray, x: np.ndarray) -> np.ndarray:
    q = np.log(y / sf + 0.1)
    return q @ np.linalg.pinv(x).T


def fitted_means(y: np.ndarray, sf: np.ndarray, x: np.ndarray, alpha: np.ndarray, ridge: float = RIDGE, maxit: int = 100, tol: float = 1e-8, beta: np.ndarray | None = None):
    """``beta, mu, done`` of :func:`irls`; genes leave the iteration as soon as they are done."""
    equations, lam = NormalEquations(x), ridge / LN2**2
    a = np.asarray(alpha, dtype=float).reshape(-1, 1)
    beta = initial_beta(y, sf, x) if beta is None else beta.copy()
    logsf, constants = np.log(sf), nb_constants(y, a)
    dev = np.full(len(y), np.inf)
    open_ = np.arange(len(y))

    def means(beta):
        return np.maximum(np.exp(np.clip(beta @ x.T + logsf, -30, 30)), MIN_MU)

    for _ in range(maxit):
        if not len(open_):
            break
        counts, disp = y[open_], a[open_]
        mu = means(beta[open_])
        w = mu / (1.0 + disp * mu)
        z = np.log(mu) - logsf + (counts - mu) / mu
        beta[open_] = np.clip(equations.solve(w, (w * z) @ x, lam), -40.0, 40.0)
        new_dev = -2.0 * nb_loglik(counts, means(beta[open_]), disp, constants[open_])
        conv = np.abs(new_dev - dev[open_]) / (np.abs(new_dev) + 0.1) < tol
        dev[open_] = new_dev
        open_ = open_[~conv]
    done = np.ones(len(y), dtype=bool)
    done[open_] = False
    return beta, means(beta), done


def irls(y: np.ndarray, sf: np.ndarray, x: np.ndarray, alpha: np.ndarray, ridge: float = RIDGE, maxit: int = 100, tol: float = 1e-8, beta: np.ndarray | None = None):
    """Per-gene IRLS fit of ``log mu = log s + X beta``.

    ``ridge`` is the log2-scale ridge penalty (converted to natural log).
    Returns ``beta, cov, mu, converged, w`` with ``cov = A^-1 X'WX A^-1``,
    ``A = X'WX + ridge``.
    """
    beta, _, mu, converged, w = ridge_fit(y, sf, x, alpha, ridge, maxit, tol, beta)
    info = xtwx(w, x)
    ainv = np.linalg.inv(info + np.eye(x.shape[1]) * (ridge / LN2**2))
    return beta, ainv @ info @ ainv, mu, converged, w


def ridge_fit(y: np.ndarray, sf: np.ndarray, x: np.ndarray, alpha: np.ndarray, ridge: float = RIDGE, maxit: int = 100, tol: float = 1e-8, beta: np.ndarray | None = None):
    """:func:`irls` with the variance of each coefficient instead of ``cov``, so without a matrix per gene."""
    beta, mu, done = fitted_means(y, sf, x, alpha, ridge, maxit, tol, beta)
    w = mu / (1.0 + np.asarray(alpha, dtype=float).reshape(-1, 1) * mu)
    converged = done & (np.abs(beta) < 30 * LN2).all(axis=1)
    return beta, NormalEquations(x).variances(w, ridge / LN2**2), mu, converged, w


def max_likelihood(y: np.ndarray, sf: np.ndarray, x: np.ndarray, alpha: np.ndarray, maxit: int = 100, tol: float = 1e-10):
    """Per-gene maximum-likelihood coefficients of ``log mu = log s + X beta``, with the results of ``irls``.

    The log-likelihood is concave in ``beta``, so Newton steps on it, halved
    where they overshoot, reach its top.  A coefficient without a finite best
    value drifts off; callers have to know such cases.
    """
    a = np.asarray(alpha, dtype=float).reshape(-1, 1)
    logsf, speck = np.log(sf), np.eye(x.shape[1]) * SPECK

    def gain(beta):
        eta = np.clip(beta @ x.T + logsf, -60, 60)
        return (y * eta - (y + 1 / a) * np.log1p(a * np.exp(eta))).sum(axis=1)

    beta = irls(y, sf, x, alpha)[0]
    best, done = gain(beta), np.zeros(len(y), dtype=bool)
    for _ in range(maxit):
        mu = np.exp(np.clip(beta @ x.T + logsf, -60, 60))
        slope = ((y - mu) / (1 + a * mu)) @ x
        bend = xtwx(mu * (1 + a * y) / (1 + a * mu) ** 2, x) + speck
        step = np.clip(np.linalg.solve(bend, slope[..., None])[..., 0], -5, 5)
        for _ in range(30):
            now = gain(beta + step)
            worse = now < best - 1e-9 * np.abs(best)
            if not worse.any():
                break
            step[worse] /= 2
        beta = np.clip(beta + step, -40, 40)
        best = gain(beta)
        done = np.abs(step).max(axis=1) < tol
        if done.all():
            break
    mu = np.exp(np.clip(beta @ x.T + logsf, -60, 60))
    w = mu / (1 + a * mu)
    return beta, np.linalg.inv(xtwx(w, x) + speck), mu, done, w


def moments_dispersion(y: np.ndarray, sf: np.ndarray) -> np.ndarray:
    q = y / sf
    mean = q.mean(axis=1)
    var = q.var(axis=1, ddof=1)
    xim = np.mean(1.0 / sf)
    with np.errstate(divide="ignore", invalid="ignore"):
        d = (var - xim * mean) / mean**2
    return np.where(np.isfinite(d), d, MIN_DISP)


def gene_dispersion(y: np.ndarray, sf: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gene-wise dispersion by Cox-Reid adjusted likelihood, from a moments start.

    Returns ``(disp, base_mean, base_var)``.
    """
    m, p = x.shape
    hi = math.log(max(10.0, float(m)))
    lo = math.log(MIN_DISP)
    start = np.clip(moments_dispersion(y, sf), MIN_DISP, math.exp(hi))
    _, mu, _ = fitted_means(y, sf, x, start, maxit=30)
    equations, log_factorials = NormalEquations(x), lgamma(y + 1.0)
    best = maximize_log_alpha(lambda la: cox_reid(y, mu, equations, la, log_factorials), lo, hi, y.shape[0])
    q = y / sf
    return np.exp(best), q.mean(axis=1), q.var(axis=1, ddof=1)


def map_dispersion(y: np.ndarray, sf: np.ndarray, x: np.ndarray, trend: np.ndarray, prior_var: float) -> np.ndarray:
    """Maximum a posteriori dispersion under a log-normal prior centred on the trend."""
    m, _ = x.shape
    hi = math.log(max(10.0, float(m)))
    lo = math.log(MIN_DISP)
    _, mu, _ = fitted_means(y, sf, x, trend, maxit=30)
    equations, log_factorials, lt = NormalEquations(x), lgamma(y + 1.0), np.log(trend)

    def post(la):
        return cox_reid(y, mu, equations, la, log_factorials) - (la - lt) ** 2 / (2.0 * prior_var)

    return np.exp(maximize_log_alpha(post, lo, hi, y.shape[0]))


def hat_diagonal(w: np.ndarray, x: np.ndarray, ridge: float = RIDGE) -> np.ndarray:
    return w * NormalEquations(x).leverages(w, ridge / LN2**2)


#: Share of values trimmed at each end and the factor that makes the trimmed variance match the
#: plain one for normal values, by the largest number of values that they apply to.
TRIMMED_VARIANCE = ((3, 1 / 3, 2.04), (23, 1 / 4, 1.86), (math.inf, 1 / 8, 1.51))


def trimmed_variance(q: np.ndarray, trim: float, scale: float) -> np.ndarray:
    """Row variances that a few extreme values cannot move: trimmed mean of squared distances from the trimmed mean."""
    return scale * trimmed_mean((q - trimmed_mean(q, trim)[:, None]) ** 2, trim)


def robust_dispersion(y: np.ndarray, sf: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Moments dispersion for Cook's distances, at least 0.04, from the largest trimmed variance of the
    design cells with three samples or more (of all samples, if no cell has them).

    An outlier must not raise the dispersion that it is measured by.
    """
    q = y / sf
    mean = q.mean(axis=1)
    groups = [q[:, cells == c] for c in np.unique(cells)]
    groups = [g for g in groups if g.shape[1] >= 3]
    if groups:
        rules = [next(rule[1:] for rule in TRIMMED_VARIANCE if g.shape[1] <= rule[0]) for g in groups]
        var = np.max([trimmed_variance(g, *rule) for g, rule in zip(groups, rules)], axis=0)
    else:
        var = trimmed_variance(q, *TRIMMED_VARIANCE[-1][1:])
    with np.errstate(divide="ignore", invalid="ignore"):
        d = (var - mean) / mean**2
    return np.maximum(np.where(np.isfinite(d), d, 0.04), 0.04)


def cooks_distance(y: np.ndarray, mu: np.ndarray, w: np.ndarray, x: np.ndarray, robust_alpha: np.ndarray) -> np.ndarray:
    p = x.shape[1]
    h = hat_diagonal(w, x)
    r2 = (y - mu) ** 2 / (mu + robust_alpha.reshape(-1, 1) * mu**2)
    return r2 / p * h / (1.0 - h) ** 2


def trimmed_mean(q: np.ndarray, trim: float = 0.2) -> np.ndarray:
    m = q.shape[1]
    k = int(math.floor(m * trim))
    s = np.sort(q, axis=1)
    return s[:, k : m - k].mean(axis=1) if m - 2 * k > 0 else s.mean(axis=1)


def _tested(lfc: np.ndarray, variance: np.ndarray):
    se = np.sqrt(np.maximum(variance, 0.0))
    with np.errstate(divide="ignore", invalid="ignore"):
        stat = lfc / se
    return lfc, se, stat, normal_two_sided(stat)


def wald(beta2: np.ndarray, cov2: np.ndarray, contrast: np.ndarray):
    """Log2 fold change, standard error and two-sided normal p-value of ``contrast' beta``."""
    return _tested(beta2 @ contrast, np.einsum("j,gjk,k->g", contrast, cov2, contrast))


def wald_of_weights(beta2: np.ndarray, w: np.ndarray, x: np.ndarray, contrast: np.ndarray, ridge: float = RIDGE):
    """:func:`wald` from the weights of a fit with ``ridge`` (0: an exact one), without any covariance matrix."""
    rhs = np.tile(contrast, (len(w), 1))
    solved = NormalEquations(x).solve(w, rhs, ridge / LN2**2 if ridge else SPECK)
    variance = (w * (solved @ x.T) ** 2).sum(axis=1) if ridge else solved @ contrast
    return _tested(beta2 @ contrast, variance / LN2**2)
