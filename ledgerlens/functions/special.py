"""Special functions as Column expressions and as NumPy functions.

Spark SQL has no log-gamma or hypergeometric function.  Log-gamma is written
once for Columns (evaluated JVM-side inside the projection) and once for
NumPy arrays (used inside Arrow-batched tasks of the model fits); the
hypergeometric series is NumPy only, evaluated in Arrow batches.

Log-gamma uses the recurrence lnG(x) = lnG(x + 10) - sum(ln(x + k), k < 10)
and Stirling's series at x + 10 >= 10, accurate to about 1e-13.

The Gauss hypergeometric series 2F1(a, b; c; z) is summed term by term over
whole NumPy batches until every term falls below 1e-17 of its running sum.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_SHIFT = 10
_HALF_LN_2PI = 0.5 * math.log(2 * math.pi)
# Stirling series coefficients 1/12, -1/360, 1/1260, -1/1680 of 1/y, 1/y^3, 1/y^5, 1/y^7.
_STIRLING = (1.0 / 12.0, -1.0 / 360.0, 1.0 / 1260.0, -1.0 / 1680.0)


def lgamma(x: Column) -> Column:
    """ln Gamma(x) for x > 0."""
    y = x + F.lit(float(_SHIFT))
    inv = F.lit(1.0) / y
    inv2 = inv * inv
    series = inv * (
        F.lit(_STIRLING[0]) + inv2 * (F.lit(_STIRLING[1]) + inv2 * (F.lit(_STIRLING[2]) + inv2 * F.lit(_STIRLING[3])))
    )
    stirling = (y - F.lit(0.5)) * F.log(y) - y + F.lit(_HALF_LN_2PI) + series
    shift = F.log(x)
    for k in range(1, _SHIFT):
        shift = shift + F.log(x + F.lit(float(k)))
    return stirling - shift


def lgamma_np(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype=float)
    y = x + _SHIFT
    inv = 1.0 / y
    inv2 = inv * inv
    series = inv * (_STIRLING[0] + inv2 * (_STIRLING[1] + inv2 * (_STIRLING[2] + inv2 * _STIRLING[3])))
    stirling = (y - 0.5) * np.log(y) - y + _HALF_LN_2PI + series
    shift = np.zeros_like(x)
    for k in range(_SHIFT):
        shift = shift + np.log(x + k)
    return stirling - shift


def digamma_np(x: np.ndarray) -> np.ndarray:
    """Derivative of ln Gamma(x) for x > 0, by the same shift and the series' derivative."""
    x = np.asarray(x, dtype=float)
    y = x + _SHIFT
    inv2 = 1.0 / (y * y)
    value = np.log(y) - 0.5 / y - inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (1 / 240 - inv2 / 132))))
    for k in range(_SHIFT):
        value = value - 1.0 / (x + k)
    return value


def trigamma_np(x: np.ndarray) -> np.ndarray:
    """Second derivative of ln Gamma(x) for x > 0."""
    x = np.asarray(x, dtype=float)
    y = x + _SHIFT
    inv2 = 1.0 / (y * y)
    series = 1 / 6 - inv2 * (1 / 30 - inv2 * (1 / 42 - inv2 * (1 / 30 - inv2 * 5 / 66)))
    value = 1.0 / y + 0.5 * inv2 + series * inv2 / y
    for k in range(_SHIFT):
        value = value + 1.0 / (x + k) ** 2
    return value


def hyp2f1_np(a, b, c, z, tolerance: float = 1e-17, block: int = 16) -> np.ndarray:
    """2F1(a, b; c; z) elementwise for 0 <= z < 1.

    Terms are added in blocks; after each block the rows whose last term is
    below ``tolerance`` of their sum are finished and dropped, so a batch
    costs what its slowest rows need and no more.
    """
    a, b, c, z = np.broadcast_arrays(*(np.asarray(v, dtype=float) for v in (a, b, c, z)))
    shape = z.shape
    a, b, c, z = (v.ravel() for v in (a, b, c, z))
    result = np.ones(z.size)
    idx = np.arange(z.size)
    term = np.ones(z.size)
    total = np.ones(z.size)
    k = 0
    while idx.size:
        for _ in range(block):
            term = term * (a + k) * (b + k) / ((c + k) * (k + 1)) * z
            total = total + term
            k += 1
        done = (np.abs(term) <= tolerance * np.abs(total)) | ~np.isfinite(total)
        result[idx[done]] = total[done]
        keep = ~done
        idx, a, b, c, z, term, total = (v[keep] for v in (idx, a, b, c, z, term, total))
    return result.reshape(shape)
