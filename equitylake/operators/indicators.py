"""Technical indicators over daily bars, for every ticker at once.

Each function adds columns to a frame of bars (ticker, date, open, high, low,
close, volume) and returns it. Windows all use ``partitionBy(ticker).orderBy(date)``
with row frames, so a stack of indicators costs one shuffle by ticker and one sort;
periods count rows, not calendar days. The first feature generation waits for full
windows (NULL during warm-up); the second accepts partial windows from row 1.

Per-ticker partitions are bounded by the number of trading dates (one row per
(ticker, date) after cleaning), not by how often a bar was re-sent, so a heavily
re-delivered symbol does not make a larger window partition than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylake.functions.columns import (
    full_window,
    partial_window,
    pct_change,
    running,
    safe_div,
    series_window,
    trailing,
    with_long_means,
)
from equitylake.functions.ema import RN, drop_blocks, with_blocks, with_ema

def W():
    """Per-ticker rows in date order (built on use: window specs need a live session)."""
    return series_window("ticker", "date")


def _delta(c: str = "close"):
    return F.col(c) - F.lag(F.col(c), 1).over(W())


# ---------------------------------------------------------------- moving means


def with_sma(df: DataFrame, periods=(20, 50, 200), source="close", prefix="sma", partial=False) -> DataFrame:
    """Moving means of ``source``; full windows (NULL for rows 1..n-1) unless ``partial``."""
    agg = partial_window if partial else full_window
    long = {f"{prefix}_{n}": n for n in periods if n > 20 and n % 10 == 0}
    out = df.withColumns({f"{prefix}_{n}": agg(F.avg, source, W(), n) for n in periods if f"{prefix}_{n}" not in long})
    return with_long_means(out, source, W(), long, full=not partial) if long else out


# ---------------------------------------------------------------- EMA and MACD


def with_ema_columns(df: DataFrame, spans=(12, 26), adjust=False, source="close") -> DataFrame:
    return with_ema(df, source, {f"ema_{s}": float(s) for s in spans}, adjust=adjust)


def with_macd(df: DataFrame, fast=12, slow=26, signal=9, adjust=False, third="macd_hist", keep_emas=False) -> DataFrame:
    """MACD line (fast minus slow EMA of close), its signal (EMA of the line) and the
    difference. ``adjust`` picks the bias-adjusted EMA (first generation) or the
    recursion seeded with the first value (second generation). Both EMA passes
    share one set of block columns and one sort."""
    own = RN not in df.columns
    out = with_blocks(df, (fast, slow, signal)) if own else df
    f, s = f"__ema_{fast}", f"__ema_{slow}"
    out = with_ema(out, "close", {f: float(fast), s: float(slow)}, adjust=adjust)
    out = out.withColumn("macd", F.col(f) - F.col(s))
    out = with_ema(out, "macd", {"macd_signal": float(signal)}, adjust=adjust)
    out = out.withColumn(third, F.col("macd") - F.col("macd_signal"))
    if own:
        out = drop_blocks(out)
    if keep_emas:
        return out.withColumnsRenamed({f: f"ema_{fast}", s: f"ema_{slow}"})
    return out.drop(f, s)


# ---------------------------------------------------------------- RSI


def with_rsi(df: DataFrame, periods=(14,), partial=False) -> DataFrame:
    """Relative strength from simple means of gains and losses over n rows.

    The first row's change counts as 0. Full windows: a window with no losses gives
    100, a flat window NULL. Partial windows: no losses gives 50, never NULL.
    """
    delta = F.coalesce(_delta(), F.lit(0.0))
    out = df.withColumns({"__gain": F.greatest(delta, F.lit(0.0)), "__loss": F.greatest(-delta, F.lit(0.0))})
    cols = {}
    for n in periods:
        agg = partial_window if partial else full_window
        g, l = agg(F.avg, "__gain", W(), n), agg(F.avg, "__loss", W(), n)
        rsi = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + safe_div(g, l))
        if partial:
            cols[f"rsi_{n}"] = F.coalesce(rsi, F.lit(50.0))
        else:
            cols[f"rsi_{n}"] = F.when(l == 0, F.when(g > 0, F.lit(100.0))).otherwise(rsi)
    return out.withColumns(cols).drop("__gain", "__loss")


# ---------------------------------------------------------------- ATR


def with_atr(df: DataFrame, period=14, partial=False, with_pct=False) -> DataFrame:
    """Mean true range; row 1's true range is high - low (greatest skips NULLs)."""
    prev = F.lag("close", 1).over(W())
    tr = F.greatest(
        F.col("high") - F.col("low"), F.abs(F.col("high") - prev), F.abs(F.col("low") - prev)
    )
    out = df.withColumn("__tr", tr)
    agg = partial_window if partial else full_window
    out = out.withColumn(f"atr_{period}", agg(F.avg, "__tr", W(), period)).drop("__tr")
    if with_pct:
        out = out.withColumn("atr_pct", safe_div(f"atr_{period}", "close") * F.lit(100.0))
    return out


# ---------------------------------------------------------------- momentum, returns, volatility


def with_momentum(df: DataFrame, periods=(10, 20), fill_zero=False, prefix="momentum") -> DataFrame:
    cols = {}
    for n in periods:
        m = pct_change("close", W(), n)
        cols[f"{prefix}_{n}"] = F.coalesce(m, F.lit(0.0)) if fill_zero else m
    return df.withColumns(cols)


def with_returns(df: DataFrame, periods=(1, 5, 20)) -> DataFrame:
    return df.withColumns({f"return_{n}d": pct_change("close", W(), n) for n in periods})


def with_volatility(df: DataFrame, periods=(20,), partial=False) -> DataFrame:
    """Sample deviation of one-row returns. Full: NULL unless all n returns exist.
    Partial: over the non-null returns in reach, 0 when fewer than two."""
    out = df.withColumn("__r", pct_change("close", W(), 1))
    cols = {}
    for n in periods:
        if partial:
            cols[f"volatility_{n}"] = F.coalesce(partial_window(F.stddev_samp, "__r", W(), n), F.lit(0.0))
        else:
            cols[f"volatility_{n}"] = full_window(F.stddev_samp, "__r", W(), n)
    return out.withColumns(cols).drop("__r")


# ---------------------------------------------------------------- bands, oscillators, volume


def with_bollinger(df: DataFrame, period=20, num_std=2.0) -> DataFrame:
    """Partial-window middle band; the deviation needs a full window."""
    mid = partial_window(F.avg, "close", W(), period)
    sd = full_window(F.stddev_samp, "close", W(), period)
    out = df.withColumns({"bb_middle": mid, "__sd": sd})
    out = out.withColumns(
        {
            "bb_upper": F.col("bb_middle") + F.lit(num_std) * F.col("__sd"),
            "bb_lower": F.col("bb_middle") - F.lit(num_std) * F.col("__sd"),
        }
    )
    return out.withColumns(
        {
            "bb_width": safe_div(F.col("bb_upper") - F.col("bb_lower"), "bb_middle"),
            "bb_position": safe_div(F.col("close") - F.col("bb_lower"), F.col("bb_upper") - F.col("bb_lower")),
        }
    ).drop("__sd")


def with_stochastic(df: DataFrame, period=14, smooth=3, fill=50.0) -> DataFrame:
    ll = full_window(F.min, "low", W(), period)
    hh = full_window(F.max, "high", W(), period)
    out = df.withColumn("__k", F.lit(100.0) * safe_div(F.col("close") - ll, hh - ll))
    out = out.withColumn("__d", full_window(F.avg, "__k", W(), smooth))
    return out.withColumns(
        {"stoch_k": F.coalesce("__k", F.lit(fill)), "stoch_d": F.coalesce("__d", F.lit(fill))}
    ).drop("__k", "__d")


def with_volume_indicators(df: DataFrame, sma_period=20, obv_period=10) -> DataFrame:
    """Partial volume mean and ratio, on-balance volume from 0 and its partial mean."""
    signed = F.coalesce(F.signum(_delta()) * F.col("volume"), F.lit(0.0))
    vs = f"volume_sma_{sma_period}"
    out = df.withColumns(
        {vs: partial_window(F.avg, "volume", W(), sma_period), "obv": F.sum(signed).over(running(W())).cast("double")}
    )
    return out.withColumns(
        {"volume_ratio": safe_div("volume", vs), "obv_ma": partial_window(F.avg, "obv", W(), obv_period)}
    )


def with_vwap(df: DataFrame) -> DataFrame:
    tp = (F.col("high") + F.col("low") + F.col("close")) / F.lit(3.0)
    return df.withColumn(
        "vwap",
        safe_div(F.sum(tp * F.col("volume")).over(running(W())), F.sum("volume").over(running(W()))),
    )


def with_price_position(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "price_position", safe_div(F.col("close") - F.col("low"), F.col("high") - F.col("low") + F.lit(1e-10))
    )


# ---------------------------------------------------------------- feature sets

TECHNICAL_V1 = [
    "close", "sma_20", "sma_50", "sma_200", "rsi_14", "macd", "macd_signal", "macd_diff",
    "atr_14", "momentum_10", "momentum_20", "volume_sma_20", "volatility_20",
]

TECHNICAL_V2 = [
    "sma_5", "sma_20", "sma_50", "sma_200", "ema_12", "ema_26", "rsi_14", "rsi_7", "macd",
    "macd_signal", "macd_hist", "bb_upper", "bb_middle", "bb_lower", "bb_width", "bb_position",
    "stoch_k", "stoch_d", "atr_14", "atr_pct", "momentum_5", "momentum_10", "momentum_20",
    "volatility_10", "volatility_20", "volatility_60", "volume_sma_20", "volume_ratio", "obv",
    "obv_ma", "vwap", "price_position", "return_1d", "return_5d", "return_20d",
]


def technical_v1_columns(df: DataFrame) -> DataFrame:
    """Adds the first-generation columns after one shuffle. The EMA passes need an order of their own
    and come first, so that rows are sorted while they hold few columns."""
    out = drop_blocks(with_macd(with_blocks(df, (12, 26, 9)), adjust=True, third="macd_diff"))
    out = with_sma(out, (20, 50, 200))
    out = with_sma(out, (20,), source="volume", prefix="volume_sma")
    out = with_rsi(out, (14,))
    out = with_atr(out, 14)
    out = with_momentum(out, (10, 20))
    return with_volatility(out, (20,))


def technical_v2_columns(df: DataFrame) -> DataFrame:
    """Adds the second-generation columns (EMA passes first, as above)."""
    out = drop_blocks(with_macd(with_blocks(df, (12, 26, 9)), adjust=False, third="macd_hist", keep_emas=True))
    out = with_sma(out, (5, 20, 50, 200), partial=True)
    out = with_rsi(out, (14, 7), partial=True)
    out = with_bollinger(out)
    out = with_stochastic(out)
    out = with_atr(out, 14, partial=True, with_pct=True)
    out = with_momentum(out, (5, 10, 20), fill_zero=True)
    out = with_volatility(out, (10, 20, 60), partial=True)
    out = with_volume_indicators(out)
    out = with_vwap(out)
    out = with_price_position(out)
    return with_returns(out, (1, 5, 20))


def technical_features(bars: DataFrame) -> DataFrame:
    """The 13 first-generation features per bar (full windows, bias-adjusted MACD)."""
    return technical_v1_columns(bars).select("ticker", "date", *TECHNICAL_V1)


def technical_features_extended(bars: DataFrame) -> DataFrame:
    """The bar columns plus 35 second-generation features (mostly partial windows)."""
    return technical_v2_columns(bars).select("ticker", "date", "open", "high", "low", "close", "volume", *TECHNICAL_V2)


__all__ = [
    "with_sma", "with_ema_columns", "with_macd", "with_rsi", "with_atr", "with_momentum",
    "with_returns", "with_volatility", "with_bollinger", "with_stochastic",
    "with_volume_indicators", "with_vwap", "with_price_position", "technical_features",
    "technical_features_extended", "TECHNICAL_V1", "TECHNICAL_V2", "trailing",
]
