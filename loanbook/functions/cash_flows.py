"""The rate of return of dated cash flows.

Discounted at a monthly rate r, flows add up to a polynomial in x = 1 / (1 + r).
Its positive roots are the rates sought. A polynomial whose coefficients change
sign once has one positive root; others have at most one between two
neighbouring roots of their derivative, which are found the same way.
"""

from __future__ import annotations

import sys
from itertools import pairwise

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _sign(coefficients: list[float], x: float) -> int:
    """The polynomial's sign at ``x`` > 0; beyond 1 it is read backwards in 1 / x, so that no power overflows."""
    if x > 1:
        coefficients, x = coefficients[::-1], 1 / x
    value = 0.0
    for coefficient in reversed(coefficients):
        value = value * x + coefficient
    return (value > 0) - (value < 0)


def _crossing(coefficients: list[float], low: float, high: float) -> float:
    """Where the sign changes between ``low`` and ``high``, by halving."""
    below = _sign(coefficients, low)
    while low < (middle := (low + high) / 2 if high < 4 * low else (low * high) ** 0.5) < high:
        if _sign(coefficients, middle) == below:
            low = middle
        else:
            high = middle
    return high


def positive_roots(coefficients: list[float]) -> list[float]:
    """The positive roots, ascending, of a polynomial given by its coefficients from power 0 on.

    A root where the polynomial touches zero without crossing counts if rounding lets it be seen.
    """
    used = [i for i, c in enumerate(coefficients) if c]
    if not used:
        return []
    kept = coefficients[used[0]:used[-1] + 1]
    size = max(map(abs, kept))
    kept = [c / size for c in kept]
    changes = sum((a > 0) != (b > 0) for a, b in pairwise(c for c in kept if c))
    if not changes:
        return []
    # No root is further from 1, by ratio, than these bounds.
    low, high = 1 / (1 + max(abs(c / kept[0]) for c in kept)), 1 + max(abs(c / kept[-1]) for c in kept)
    turns = positive_roots([i * c for i, c in enumerate(kept)][1:]) if changes > 1 else []
    bounds = [low, *(t for t in turns if low < t < high), high]
    signs = [_sign(kept, x) for x in bounds]
    touching = [x for x, sign in zip(bounds, signs) if not sign]
    return sorted(touching + [_crossing(kept, *ends) for ends, (a, b) in zip(pairwise(bounds), pairwise(signs))
                              if a * b < 0])


def monthly_rate(months: list[int], amounts: list[float]) -> float | None:
    """The rate above -1, nearest to 0, at which the flows' present values add up to 0.

    Null without such a rate. 0 when there are no flows but zeros, as any rate fits then.
    """
    first = min(months, default=0)
    coefficients = [0.0] * (max(months, default=0) - first + 1)
    for month, amount in zip(months, amounts):
        coefficients[month - first] += float(amount)
    if not any(coefficients):
        return 0.0
    return min((1 / x - 1 for x in positive_roots(coefficients)), key=abs, default=None)


# Ship this module's functions to Python workers by value, so they run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.DoubleType())
def _monthly_rates(months: pd.Series, amounts: pd.Series) -> pd.Series:
    return pd.Series([monthly_rate(list(m), list(a)) for m, a in zip(months, amounts)], dtype="float64")


def rate_of_return(months: str | Column, amounts: str | Column) -> Column:
    """:func:`monthly_rate` of two array columns: each flow's month and its amount, money received being positive.

    Meant for rows that are already sums, such as one per month of lending.
    """
    return _monthly_rates(months, amounts)
