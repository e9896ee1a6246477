"""Scalar distribution functions evaluated on aggregated rows (one row per model or group).

Spark has no normal or Student-t quantile, so these small helpers run inside Arrow-batched
pandas UDFs over tables whose size is the number of models, never the number of rows.
The normal quantile and CDF come from the standard library (``statistics.NormalDist``).
"""

from __future__ import annotations

import math
from statistics import NormalDist

_NORMAL = NormalDist()

# Royston (1995, AS R94) polynomial coefficients for the Shapiro-Wilk test, lowest order first.
SW_C1 = (0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056)  # extreme coefficient a_n
SW_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)  # next coefficient a_(n-1)
SW_G = (-2.273, 0.459)                                  # gamma for 4 <= n <= 11
SW_C3 = (0.544, -0.39978, 0.025054, -6.714e-4)          # mean for 4 <= n <= 11
SW_C4 = (1.3822, -0.77857, 0.062767, -0.0020322)        # log sd for 4 <= n <= 11
SW_C5 = (-1.5861, -0.31082, -0.083751, 0.0038915)       # mean for n >= 12, in log(n)
SW_C6 = (-0.4803, -0.082676, 0.0030302)                 # log sd for n >= 12, in log(n)


def poly(coefs, x: float) -> float:
    result = 0.0
    for c in reversed(coefs):
        result = result * x + c
    return result


def normal_quantile(p: float) -> float:
    return _NORMAL.inv_cdf(p)


def normal_upper_tail(z: float, mean: float = 0.0, sd: float = 1.0) -> float:
    return 0.5 * math.erfc((z - mean) / (sd * math.sqrt(2.0)))


def shapiro_score(i: int, n: int) -> float:
    """Normal score m_i of rank i (1-based) among n, Blom-type plotting position."""
    return normal_quantile((i - 0.375) / (n + 0.25))


#: Degrees of freedom up to which the finite sum for Student's t is used.
EXACT_DOF = 1000


def student_t_central(angle: float, dof: int) -> float:
    """P(|T| < t) for whole degrees of freedom, with t = sqrt(dof) * tan(angle).

    The density is a power of the cosine in ``angle``; integrating it by parts leaves a finite
    sum in which each term follows from the one before.
    """
    odd = dof % 2
    term, total = (math.cos(angle) if odd else 1.0), 0.0
    for power in range(2 + odd, dof + 1, 2):
        total += term
        term *= math.cos(angle) ** 2 * (power - 1) / power
    total *= math.sin(angle)
    return 2.0 / math.pi * (angle + total) if odd else total


def student_t_quantile(p: float, dof: int) -> float:
    """Quantile of Student's t with ``dof`` degrees of freedom, for 0.5 < p < 1.

    Bisection on the exact distribution; beyond ``EXACT_DOF`` the expansion around the normal
    quantile in powers of 1 / dof, whose next term is below 1e-12.
    """
    if not 0.5 < p < 1.0:
        raise ValueError("p must lie in (0.5, 1)")
    if dof > EXACT_DOF:
        z = normal_quantile(p)
        return (z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)
                + (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / (384 * dof**3))
    lo, hi = 0.0, math.pi / 2
    for _ in range(60):
        mid = 0.5 * (lo + hi)
        if student_t_central(mid, dof) < 2.0 * p - 1.0:
            lo = mid
        else:
            hi = mid
    return math.sqrt(dof) * math.tan(0.5 * (lo + hi))


def shapiro_coefficients(n: int, summ2: float, m1: float, m2: float) -> tuple[float, float, float]:
    """(a_n, a_(n-1), fac) of Royston's approximation for n >= 4.

    ``summ2`` is the sum of all squared normal scores; ``m1`` and ``m2`` are the two smallest
    scores (negative). Middle coefficients are m_i / fac. For n <= 5 only a_n is special
    and the returned a_(n-1) is NaN.
    """
    rsn = 1.0 / math.sqrt(n)
    ssumm2 = math.sqrt(summ2)
    a1 = poly(SW_C1, rsn) - m1 / ssumm2
    if n > 5:
        a2 = -m2 / ssumm2 + poly(SW_C2, rsn)
        fac = math.sqrt((summ2 - 2.0 * m1 * m1 - 2.0 * m2 * m2) / (1.0 - 2.0 * a1 * a1 - 2.0 * a2 * a2))
        return a1, a2, fac
    fac = math.sqrt((summ2 - 2.0 * m1 * m1) / (1.0 - 2.0 * a1 * a1))
    return a1, float("nan"), fac


def shapiro_p_value(w: float, n: int) -> float:
    """Royston's p-value of the Shapiro-Wilk statistic ``w`` for sample size ``n``."""
    if n < 3 or w is None or math.isnan(w):
        return float("nan")
    if n == 3:
        p = 6.0 / math.pi * (math.asin(math.sqrt(min(max(w, 0.0), 1.0))) - math.pi / 3.0)
        return max(p, 0.0)
    if w >= 1.0:
        return 1.0
    y = math.log(1.0 - w)
    if n <= 11:
        gamma = poly(SW_G, float(n))
        if y >= gamma:
            return 1e-99
        y = -math.log(gamma - y)
        mean = poly(SW_C3, float(n))
        sd = math.exp(poly(SW_C4, float(n)))
    else:
        xx = math.log(n)
        mean = poly(SW_C5, xx)
        sd = math.exp(poly(SW_C6, xx))
    return normal_upper_tail(y, mean, sd)
