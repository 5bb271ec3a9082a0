"""Declared schemas of the landed inputs and of the warehouse tables.

Landed files are always read against these schemas, never inferred, so a drifted
provider file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, F8, I4, I8, TS, B = StringType(), DateType(), DoubleType(), IntegerType(), LongType(), TimestampType(), BooleanType()

# Landed inputs.
BAR_FEED = _schema(
    ("ticker", S), ("date", D), ("open", F8), ("high", F8), ("low", F8), ("close", F8),
    ("volume", I8), ("batch_id", I8), ("received_at", TS),
)
MACRO_OBS = _schema(("series_id", S), ("observed_at", TS), ("value", F8), ("received_at", TS))
STATEMENT_PAYLOADS = _schema(
    ("fetch_id", I8), ("symbol", S), ("fetched_at", TS), ("status", I4), ("payload", S),
)
VALUATION_SNAPSHOTS = _schema(
    ("ticker", S), ("date", D), ("pe_ratio", F8), ("eps", F8), ("market_cap", I8),
    ("dividend_yield", F8), ("beta", F8), ("week52_high", F8), ("week52_low", F8),
)
COMPANIES = _schema(("ticker", S), ("name", S), ("sector", S), ("industry", S), ("market_cap", I8))
PREDICTION_LOG = _schema(
    ("ticker", S), ("prediction_date", D), ("prediction_horizon_days", I4), ("predicted_label", S),
    ("predicted_probs_buy", F8), ("predicted_probs_hold", F8), ("predicted_probs_sell", F8),
    ("confidence", F8), ("actual_label", S), ("actual_return", F8), ("is_correct", B),
    ("model_version", S), ("created_at", TS),
)
BAR_FILES = _schema(("file_id", I8), ("symbol", S), ("format", S), ("received_at", TS), ("content", S))
MODEL_RUNS = _schema(
    ("model_version", S), ("model_type", S), ("trained_at", TS), ("test_cut", D),
    ("feature_names", ArrayType(S)), ("cv_mean", F8), ("test_accuracy", F8),
)

LANDED = {
    "bar_feed": BAR_FEED,
    "macro_obs": MACRO_OBS,
    "statement_payloads": STATEMENT_PAYLOADS,
    "valuation_snapshots": VALUATION_SNAPSHOTS,
    "companies": COMPANIES,
    "prediction_log": PREDICTION_LOG,
    "bar_files": BAR_FILES,
    "model_runs": MODEL_RUNS,
}

# One element of a statement payload array. Values are read as text and
# converted afterwards, so one unparsable field drops its element, not the fetch.
STATEMENT_ELEMENT = _schema(("date", S), ("revenue", S), ("netIncome", S), ("eps", S))

# Warehouse tables.
BARS = _schema(
    ("ticker", S), ("date", D), ("open", F8), ("high", F8), ("low", F8), ("close", F8), ("volume", I8),
)
MACRO = _schema(("date", D), ("indicator", S), ("value", F8))
STATEMENTS = _schema(("ticker", S), ("date", D), ("revenue", F8), ("net_income", F8), ("eps", F8))
DIM_DATE = _schema(
    ("date", D), ("year", I4), ("quarter", I4), ("month", I4), ("day", I4),
    ("day_of_week", I4), ("is_weekend", B),
)
DIM_COMPANY = COMPANIES
FACT_PREDICTIONS = _schema(
    ("ticker", S), ("prediction_date", D), ("prediction_horizon_days", I4), ("predicted_label", S),
    ("predicted_probs_buy", F8), ("predicted_probs_hold", F8), ("predicted_probs_sell", F8),
    ("confidence", F8), ("actual_label", S), ("actual_return", F8), ("is_correct", B),
    ("model_version", S),
)
