"""Independent scalar implementations used to check the Spark operators in tests.

Plain Python (math only): the regularised incomplete beta by continued fractions, and the
textbook formulas of the two-sample tests applied to in-memory lists.
"""

from __future__ import annotations

import math


def _betacf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = 1.0 + aa / c
        c = c if abs(c) > 1e-300 else 1e-300
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = 1.0 + aa / c
        c = c if abs(c) > 1e-300 else 1e-300
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(x: float, a: float, b: float) -> float:
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log(1.0 - x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided(t: float, df: float) -> float:
    return betainc(df / (df + t * t), df / 2.0, 0.5)


def mean_var(xs):
    n = len(xs)
    m = sum(xs) / n
    v = sum((x - m) ** 2 for x in xs) / (n - 1) if n > 1 else float("nan")
    return n, m, v


def welch(a, b):
    na, ma, va = mean_var(a)
    nb, mb, vb = mean_var(b)
    sa, sb = va / na, vb / nb
    t = (ma - mb) / math.sqrt(sa + sb)
    df = (sa + sb) ** 2 / (sa * sa / (na - 1) + sb * sb / (nb - 1))
    return t, df, t_two_sided(t, df)


def student(a, b):
    na, ma, va = mean_var(a)
    nb, mb, vb = mean_var(b)
    df = na + nb - 2
    vp = ((na - 1) * va + (nb - 1) * vb) / df
    t = (ma - mb) / math.sqrt(vp * (1 / na + 1 / nb))
    return t, df, t_two_sided(t, df)


def mann_whitney(a, b):
    allv = sorted(a + b)
    ranks = {}
    i = 0
    while i < len(allv):
        j = i
        while j < len(allv) and allv[j] == allv[i]:
            j += 1
        ranks[allv[i]] = (i + 1 + j) / 2.0
        i = j
    na, nb = len(a), len(b)
    n = na + nb
    u = sum(ranks[x] for x in a) - na * (na + 1) / 2
    counts = {}
    for x in allv:
        counts[x] = counts.get(x, 0) + 1
    ties = sum(c**3 - c for c in counts.values())
    sigma = math.sqrt(na * nb / 12.0 * (n + 1 - ties / (n * (n - 1))))
    z = (abs(u - na * nb / 2) - 0.5) / sigma
    return u, z, min(1.0, math.erfc(z / math.sqrt(2)))


def median(xs):
    s = sorted(xs)
    n = len(s)
    return s[n // 2] if n % 2 else (s[n // 2 - 1] + s[n // 2]) / 2


def levene(a, b):
    da = [abs(x - median(a)) for x in a]
    db = [abs(x - median(b)) for x in b]
    t, df, p = student(da, db)
    return t * t, p


def quantile_linear(xs, p):
    s = sorted(xs)
    h = (len(s) - 1) * p
    lo = math.floor(h)
    hi = min(lo + 1, len(s) - 1)
    return s[lo] + (h - lo) * (s[hi] - s[lo])
