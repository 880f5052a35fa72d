"""Yearly return of a portfolio when its money was paid in over time.

The factor ``g`` of a portfolio solves ``sum(cost * g ** age) = value`` with ages
in years.  Trying factors would read all purchases again for every trial.  Instead
purchases are first summed by portfolio and three hours of age.  Within them, with ``d``
the distance to their middle,

    sum(cost * g ** (middle + d)) = g ** middle * sum over k of M[k] * ln(g) ** k / k!

where ``M[k] = sum(cost * d ** k)``.  These sums aggregate partially on every
executor, and a portfolio shrinks to eight rows a day however many purchases it has.
The series ends once its terms are below the precision of a double.
"""

from __future__ import annotations

from datetime import datetime
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import exact_product
from ledgerlake.functions.timecols import DEFAULT_AS_OF, micros_between, ntz_literal

DAYS_A_YEAR = 365
LARGEST_FACTOR = 1_000_000
_SMALLEST_LOG = -746.0  # a double holds no smaller positive number than exp(-745.1)
_SPANS_A_YEAR = 8 * DAYS_A_YEAR
_SPAN_US = 86_400_000_000 // 8
# At the smallest logarithm the exponent changes by 0.13 in half a span, and
# 0.13 ** 11 / 11! is below 1e-17.
_TERMS = 11


def _series(moments: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Sum of ``moments[:, k] * x ** k / k!`` for each row."""
    total = moments[:, -1]
    for k in range(moments.shape[1] - 1, 0, -1):
        total = moments[:, k - 1] + total * x / k
    return total


def yearly_factors(worth: np.ndarray, sizes: np.ndarray, middles: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """For each portfolio the ``g`` at which its payments grow to its ``worth``; NaN above
    ``LARGEST_FACTOR``.

    Portfolio after portfolio, ``sizes`` tells how many rows of ``middles`` (ages in
    years) and ``moments`` are its own.  Every portfolio needs a row, and every row a
    payment above zero.  The logarithm of the sum is convex and rising in ``ln(g)``, so
    Newton steps close in from the right; where one leaves the bracket, it is halved.
    """
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)

    def gap_and_slope(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        each = x[owner]
        top = np.maximum.reduceat(each * middles, starts)
        weights = np.exp(each * middles - top[owner])
        inner = _series(moments[:, :-1], each)
        total = np.add.reduceat(weights * inner, starts)
        rising = np.add.reduceat(weights * (middles * inner + _series(moments[:, 1:], each)), starts)
        return top + np.log(total) - np.log(worth), rising / total

    low, high = np.full(len(worth), _SMALLEST_LOG), np.full(len(worth), log(LARGEST_FACTOR))
    beyond = gap_and_slope(high)[0] < -1e-12
    x = np.zeros(len(worth))
    for _ in range(200):
        gap, slope = gap_and_slope(x)
        low, high = np.where(gap <= 0, x, low), np.where(gap >= 0, x, high)
        step = x - gap / slope
        after = np.where((step > low) & (step < high), step, np.where(gap == 0, x, (low + high) / 2))
        moved = np.abs(after - x) > 1e-15 * np.maximum(1, np.abs(x))
        x = after
        if not moved.any():
            break
    return np.where(beyond, np.nan, np.exp(x))


def money_weighted_returns(
    ledger: DataFrame, quotes: DataFrame, as_of: datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """One row per portfolio: purchases counted and left out, and ``yearly_factor``.

    1.2 means a gain of 20 % a year.  A purchase counts when both amounts are known
    and not negative, it was made before ``as_of`` and its asset has a price.  The factor is
    NULL when nothing was paid for the counted purchases, when they are worth less than
    nothing, and above one million; otherwise it is 0 when they are worth nothing.
    """
    qty, cost, price = F.col("qty"), F.col("total_cost"), F.col("price")
    age = micros_between(F.col("purchased_at"), ntz_literal(as_of))
    counts = F.coalesce((qty >= 0) & (cost >= 0) & price.isNotNull() & (age > 0), F.lit(False))
    worth = exact_product(qty, price)
    rows = ledger.join(quotes.select("asset_id", "price"), "asset_id", "left").select(
        "portfolio_id",
        counts.alias("counts"),
        F.when(counts, F.floor(age / F.lit(_SPAN_US))).alias("span"),
        F.when(counts, cost.cast("double")).alias("cost"),
        # Years between the purchase and the middle of its span.
        F.when(counts, (F.pmod(age, F.lit(_SPAN_US)) / F.lit(_SPAN_US) - 0.5) / _SPANS_A_YEAR).alias("off"),
        F.when(counts, worth).alias("worth"),
        F.when(counts, qty.cast("double") * price.cast("double")).alias("rough"),
    )
    power, moments = F.col("cost"), []
    for k in range(_TERMS + 1):
        moments.append(F.sum(power).alias(f"m{k}"))
        power = power * F.col("off")
    # Sums beyond the range of exact decimals fall back to doubles.
    exact = F.when(F.count("worth") == F.count("rough"), F.try_sum("worth").cast("double"))
    by_span = rows.groupBy("portfolio_id", "span").agg(
        F.count_if("counts").alias("n_counted"),
        F.count_if(~F.col("counts")).alias("n_left_out"),
        F.coalesce(exact, F.sum("rough")).alias("worth"),
        *moments,
    )
    span = F.struct("span", F.array(*[f"m{k}" for k in range(_TERMS + 1)]).alias("moments"))
    portfolios = by_span.groupBy("portfolio_id").agg(
        F.sum("n_counted").alias("n_counted"),
        F.sum("n_left_out").alias("n_left_out"),
        F.sum("worth").alias("worth"),
        # Without a payment above zero there is nothing to solve.
        F.collect_list(F.when(F.col("m0") > 0, span)).alias("spans"),
    )

    @F.pandas_udf("double")
    def solve(worth: pd.Series, sizes: pd.Series, spans: pd.Series, moments: pd.Series) -> pd.Series:
        found = pd.Series(np.nan, index=worth.index)
        to_solve = (worth > 0) & (sizes > 0)
        if to_solve.any():
            middles = (np.concatenate(spans[to_solve].to_list()) + 0.5) / _SPANS_A_YEAR
            rows = np.concatenate(moments[to_solve].to_list()).reshape(-1, _TERMS + 1)
            found[to_solve] = yearly_factors(
                worth[to_solve].to_numpy(), sizes[to_solve].to_numpy(), middles, rows
            )
        found[(worth == 0) & (sizes > 0)] = 0.0
        return found

    factor = solve("worth", F.size("spans"), "spans.span", F.flatten("spans.moments"))
    return portfolios.select("portfolio_id", "n_counted", "n_left_out", F.nanvl(factor, F.lit(None)).alias("yearly_factor"))
