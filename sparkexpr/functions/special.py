"""Vectorized special functions and smoothers for the model kernels (NumPy only).

Used inside Arrow-batched tasks and for a few scalar constants on the
driver: log-gamma, digamma and trigamma, the complementary error function
(for normal tail p-values with good relative accuracy), the F quantile and
Cleveland's lowess.
"""

from __future__ import annotations

import math

import numpy as np

# Lanczos approximation (g = 7, 9 terms) coefficients for log-gamma
_LANCZOS = (
    0.99999999999980993, 676.5203681218851, -1259.1392167224028, 771.32342877765313,
    -176.61502916214059, 12.507343278686905, -0.13857109526572012, 9.9843695780195716e-6,
    1.5056327351493116e-7,
)


def lgamma(x: np.ndarray) -> np.ndarray:
    """log Gamma(x) for x > 0; works in one spare array, as new large arrays would cost more time than the sums."""
    x = np.asarray(x, dtype=float)
    small = x < 0.5
    z = np.where(small, 1.0 - x, x) - 1.0
    a, t = np.full_like(z, _LANCZOS[0]), np.empty_like(z)
    for i in range(1, 9):
        np.add(z, i, out=t)
        np.divide(_LANCZOS[i], t, out=t)
        a += t
    np.add(z, 7.5, out=t)
    out = np.asarray(np.log(t))
    z += 0.5
    out *= z
    out += 0.5 * math.log(2 * math.pi)
    out -= t
    out += np.log(a, out=a)
    if small.any():
        with np.errstate(divide="ignore", invalid="ignore"):
            out[small] = math.log(math.pi) - np.log(np.abs(np.sin(math.pi * x[small]))) - out[small]
    return out


def digamma(x: np.ndarray) -> np.ndarray:
    """psi(x) for x > 0 by recurrence to x >= 6 and the asymptotic series."""
    x = np.asarray(x, dtype=float).copy()
    acc = np.zeros_like(x)
    for _ in range(6):
        lo = x < 6
        acc = acc - np.where(lo, 1.0 / x, 0.0)
        x = np.where(lo, x + 1, x)
    f = 1.0 / (x * x)
    return acc + np.log(x) - 0.5 / x - f * (1 / 12 - f * (1 / 120 - f * (1 / 252 - f * (1 / 240 - f / 132))))


def trigamma(x: np.ndarray | float) -> np.ndarray:
    """psi'(x) for x > 0 by recurrence to x >= 6 and the asymptotic series."""
    x = np.asarray(x, dtype=float).copy()
    acc = np.zeros_like(x)
    for _ in range(6):
        lo = x < 6
        acc = acc + np.where(lo, 1.0 / (x * x), 0.0)
        x = np.where(lo, x + 1, x)
    f = 1.0 / (x * x)
    return acc + 1 / x + f / 2 + (f / x) * (1 / 6 - f * (1 / 30 - f * (1 / 42 - f / 30)))


def erfc(x: np.ndarray) -> np.ndarray:
    """Complementary error function with fractional error below 1.2e-7 everywhere (Chebyshev fit)."""
    x = np.asarray(x, dtype=float)
    z = np.abs(x)
    t = 1.0 / (1.0 + 0.5 * z)
    poly = -z * z - 1.26551223 + t * (1.00002368 + t * (0.37409196 + t * (0.09678418 + t * (-0.18628806 + t * (
        0.27886807 + t * (-1.13520398 + t * (1.48851587 + t * (-0.82215223 + t * 0.17087277))))))))
    ans = t * np.exp(poly)
    return np.where(x >= 0, ans, 2.0 - ans)


def normal_two_sided(z: np.ndarray) -> np.ndarray:
    """Two-sided normal tail probability ``2 * P(Z > |z|)``."""
    return erfc(np.abs(np.asarray(z, dtype=float)) / math.sqrt(2.0))


def _betacf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 300):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        de = d * c
        h *= de
        if abs(de - 1.0) < 3e-14:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)
    if x < (a + 1) / (a + b + 2):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1 - x) / b


def f_cdf(x: float, d1: float, d2: float) -> float:
    if x <= 0:
        return 0.0
    return betainc(d1 / 2, d2 / 2, d1 * x / (d1 * x + d2))


def f_quantile(q: float, d1: float, d2: float) -> float:
    """Quantile of the F(d1, d2) distribution by bisection on its CDF."""
    lo, hi = 0.0, 1.0
    while f_cdf(hi, d1, d2) < q:
        hi *= 2
        if hi > 1e12:
            return float("inf")
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if f_cdf(mid, d1, d2) < q:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def normal_quantile(p: float) -> float:
    """Inverse standard normal CDF by bisection on ``erfc``."""
    lo, hi = -40.0, 40.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        cdf = 0.5 * float(erfc(np.array([-mid / math.sqrt(2)]))[0])
        if cdf < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def lowess(x: np.ndarray, y: np.ndarray, f: float = 2 / 3, iters: int = 3) -> np.ndarray:
    """Cleveland's robust locally weighted linear regression; fitted values at ``x`` (sorted or not)."""
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    n = len(x)
    if n == 0:
        return y
    order = np.argsort(x, kind="stable")
    xs, ys = x[order], y[order]
    r = max(min(int(math.ceil(f * n)), n), 2) if n > 1 else 1
    fit = ys.copy()
    robust = np.ones(n)
    for it in range(iters + 1):
        for i in range(n):
            d = np.abs(xs - xs[i])
            h = np.sort(d)[r - 1] if n > 1 else 0.0
            if h <= 0:
                w = (d <= 0).astype(float)
            else:
                w = np.clip(1 - (d / h) ** 3, 0, None) ** 3
            w = w * robust
            sw = w.sum()
            if sw <= 0:
                fit[i] = ys[i]
                continue
            mx = (w * xs).sum() / sw
            my = (w * ys).sum() / sw
            vx = (w * (xs - mx) ** 2).sum()
            b = (w * (xs - mx) * (ys - my)).sum() / vx if vx > 1e-12 * max(1.0, h * h) else 0.0
            fit[i] = my + b * (xs[i] - mx)
        if it == iters:
            break
        res = ys - fit
        s = np.median(np.abs(res))
        if s <= 0:
            break
        u = res / (6 * s)
        robust = np.where(np.abs(u) < 1, (1 - u * u) ** 2, 0.0)
    out = np.empty(n)
    out[order] = fit
    return out
