"""Statistical helpers: the chi-square tail and guarded ratios.

Spark SQL has no incomplete gamma function, so the chi-square upper tail is a
vectorised pandas UDF. It only ever runs on aggregated rows (one per key and
lag), never on raw lines.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _upper_gamma_regularized(a: float, x: float) -> float:
    """Q(a, x) = Γ(a, x) / Γ(a), by series below a + 1 and continued fraction above."""
    if x < 0 or a <= 0:
        return float("nan")
    if x == 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(10_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        else:
            raise ArithmeticError(f"the incomplete gamma series for a = {a}, x = {x} does not converge")
        lower = total * math.exp(-x + a * math.log(x) - gln)
        return max(0.0, 1.0 - lower)
    # Modified Lentz evaluation of the continued fraction.
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < tiny:
            d = tiny
        c = b + an / c
        if abs(c) < tiny:
            c = tiny
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    else:
        raise ArithmeticError(f"the incomplete gamma fraction for a = {a}, x = {x} does not converge")
    return math.exp(-x + a * math.log(x) - gln) * h


def chi2_sf(statistic: float, df: float) -> float:
    """Upper tail P(X >= statistic) of a chi-square variable with ``df`` degrees of freedom."""
    if statistic is None or df is None or np.isnan(statistic) or np.isnan(df) or df <= 0:
        return float("nan")
    return _upper_gamma_regularized(df / 2.0, max(statistic, 0.0) / 2.0)


def _chi2_sf_batch(statistic: pd.Series, df: pd.Series) -> pd.Series:
    out = [
        None if (pd.isna(s) or pd.isna(d) or d <= 0) else chi2_sf(float(s), float(d))
        for s, d in zip(statistic, df)
    ]
    return pd.Series(out, dtype="float64")


def chi2_upper_tail(statistic: Column | str, df: Column | str) -> Column:
    """Column of chi-square upper-tail probabilities; null where undefined."""
    s = F.col(statistic) if isinstance(statistic, str) else statistic
    d = F.col(df) if isinstance(df, str) else df
    udf = F.pandas_udf(_chi2_sf_batch, T.DoubleType())
    return udf(s.cast("double"), d.cast("double"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is 0 or null."""
    return F.try_divide(numerator, F.when(denominator != 0, denominator))
