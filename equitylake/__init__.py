"""equitylake: a Spark-native daily equity-bar warehouse, feature store and signal engine.

Landed provider files (daily bars, macro observations, income-statement payloads,
valuation snapshots, a company seed and a prediction log) are cleaned and loaded
incrementally into Parquet tables; technical, macro and fundamental features and
forward-return labels are computed for every ticker at once with window functions;
research queries relate rates, inflation and earnings to returns; and
BUY/HOLD/SELL classifiers are trained, evaluated and batch-scored.

Every operator is a ``DataFrame -> DataFrame`` function. Nothing loops over
tickers on the driver and no fact rows are collected.
"""

__version__ = "0.1.0"
