"""Company fundamentals and valuation features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylake.functions.columns import pct_change, series_window

def W():
    """Per-ticker rows in date order (built on use: window specs need a live session)."""
    return series_window("ticker", "date")

FUNDAMENTALS = [
    "revenue_growth_yoy", "eps_growth_yoy", "net_income_growth_yoy", "revenue_momentum_ttm", "earnings_momentum_ttm",
]

VALUATION = ["pe_ratio", "eps", "market_cap", "dividend_yield", "beta", "week52_high", "week52_low"]


def fundamental_features(statements: DataFrame) -> DataFrame:
    """Per ticker in statement order: one-statement growth of revenue, EPS and net
    income and four-statement growth of revenue and EPS. A zero or missing base
    gives NULL; a negative base is used as it is."""
    return statements.select(
        "ticker",
        "date",
        pct_change("revenue", W(), 1).alias("revenue_growth_yoy"),
        pct_change("eps", W(), 1).alias("eps_growth_yoy"),
        pct_change("net_income", W(), 1).alias("net_income_growth_yoy"),
        pct_change("revenue", W(), 4).alias("revenue_momentum_ttm"),
        pct_change("eps", W(), 4).alias("earnings_momentum_ttm"),
    )


def valuation_features(bars: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each bar with the valuation rows of the same ticker and exact date (repeated
    snapshot rows once); a bar without one keeps NULL metrics. Nothing is carried."""
    snaps = snapshots.dropDuplicates()
    return bars.select("ticker", "date").join(snaps, ["ticker", "date"], "left").select("ticker", "date", *VALUATION)
