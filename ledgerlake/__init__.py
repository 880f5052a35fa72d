"""Portfolio accounting on Spark.

A ledger of asset purchases, a table of the latest market quotes and a daily
valuation history, with the jobs that keep them current: parsing landed
market-data responses and purchase forms, applying ledger changes, refreshing
stale quotes, valuing holdings with exact decimal arithmetic and recording the
daily history, in batch or as Structured Streaming queries.

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark SQL expressions, so Catalyst plans the joins, aggregations and
shuffles and the work runs on the executors.
"""

__version__ = "0.1.0"
