"""The exact product equals Python's Decimal arithmetic."""

import decimal
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions.money import exact_product, round_to_long, truncate_to_long

quantities = st.decimals(min_value=Decimal("-1e10"), max_value=Decimal("1e10"), places=15, allow_nan=False)
prices = st.decimals(min_value=Decimal("-1e8"), max_value=Decimal("1e8"), places=2, allow_nan=False)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(quantities, prices, prices), min_size=1, max_size=60))
def test_exact_product_matches_decimal(spark, rows):
    df = spark.createDataFrame(rows, "q decimal(30,15), p decimal(20,2), c decimal(20,2)")
    out = df.select(
        "q", "p", "c",
        truncate_to_long(exact_product(F.col("q"), F.col("p"))).alias("v"),
        truncate_to_long(exact_product(F.col("q"), F.col("p"), F.col("c"))).alias("t"),
        round_to_long(exact_product(F.col("q"), F.col("p"), F.col("c"))).alias("r"),
    ).collect()
    ctx = decimal.Context(prec=80)
    for r in out:
        exact = ctx.multiply(r.q, r.p)
        assert r.v == int(exact.to_integral_value(rounding=ROUND_DOWN))
        profit = ctx.subtract(exact, r.c)
        assert r.t == int(profit.to_integral_value(rounding=ROUND_DOWN))
        assert r.r == int(profit.to_integral_value(rounding=ROUND_HALF_UP))
