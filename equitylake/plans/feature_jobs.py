"""Feature jobs: each reads the landed inputs under ``base`` and returns one result frame.

Every job takes ``(spark, base)`` where ``base`` is the folder of landed files;
parameters of the underlying operators keep the reference defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylake.operators import indicators as ind
from equitylake.operators.features import all_features as _all_features
from equitylake.operators.features import feature_matrix as _feature_matrix
from equitylake.operators.fundamentals import fundamental_features as _fundamentals
from equitylake.operators.fundamentals import valuation_features as _valuation
from equitylake.operators.macro import MACRO_V1, MACRO_V2, upsample_daily as _upsample
from equitylake.operators.macro import with_macro_v1, with_macro_v2
from equitylake.operators.features import FEATURES_V1
from equitylake.operators.research import year_end_close as _year_end_close
from equitylake.plans import inputs


def _bars(spark, base):
    return inputs.series(spark, base)


def technical_features(spark: SparkSession, base: str) -> DataFrame:
    return ind.technical_features(_bars(spark, base))


def technical_features_extended(spark: SparkSession, base: str) -> DataFrame:
    return ind.technical_features_extended(_bars(spark, base))


def sma(spark: SparkSession, base: str) -> DataFrame:
    out = ind.with_sma(_bars(spark, base), (20, 50, 200))
    out = ind.with_sma(out, (20,), source="volume", prefix="volume_sma")
    return out.select("ticker", "date", "sma_20", "sma_50", "sma_200", "volume_sma_20")


def sma_partial(spark: SparkSession, base: str) -> DataFrame:
    out = ind.with_sma(_bars(spark, base), (5, 20, 50, 200), partial=True)
    return out.select("ticker", "date", "sma_5", "sma_20", "sma_50", "sma_200")


def ema_adjusted(spark: SparkSession, base: str) -> DataFrame:
    return ind.with_ema_columns(_bars(spark, base), (12, 26), adjust=True).select("ticker", "date", "ema_12", "ema_26")


def ema(spark: SparkSession, base: str) -> DataFrame:
    return ind.with_ema_columns(_bars(spark, base), (12, 26), adjust=False).select("ticker", "date", "ema_12", "ema_26")


def macd_adjusted(spark: SparkSession, base: str) -> DataFrame:
    out = ind.with_macd(_bars(spark, base), adjust=True, third="macd_diff")
    return out.select("ticker", "date", "macd", "macd_signal", "macd_diff")


def macd(spark: SparkSession, base: str) -> DataFrame:
    out = ind.with_macd(_bars(spark, base), adjust=False, third="macd_hist")
    return out.select("ticker", "date", "macd", "macd_signal", "macd_hist")


def rsi(spark: SparkSession, base: str) -> DataFrame:
    return ind.with_rsi(_bars(spark, base), (14,)).select("ticker", "date", "rsi_14")


def rsi_partial(spark: SparkSession, base: str) -> DataFrame:
    return ind.with_rsi(_bars(spark, base), (14, 7), partial=True).select("ticker", "date", "rsi_14", "rsi_7")


def atr(spark: SparkSession, base: str) -> DataFrame:
    return ind.with_atr(_bars(spark, base), 14).select("ticker", "date", "atr_14")


def atr_partial(spark: SparkSession, base: str) -> DataFrame:
    return ind.with_atr(_bars(spark, base), 14, partial=True, with_pct=True).select("ticker", "date", "atr_14", "atr_pct")


def momentum(spark: SparkSession, base: str) -> DataFrame:
    return ind.with_momentum(_bars(spark, base), (10, 20)).select("ticker", "date", "momentum_10", "momentum_20")


def momentum_returns(spark: SparkSession, base: str) -> DataFrame:
    out = ind.with_momentum(_bars(spark, base), (5, 10, 20), fill_zero=True)
    out = ind.with_returns(out, (1, 5, 20))
    return out.select(
        "ticker", "date", "momentum_5", "momentum_10", "momentum_20", "return_1d", "return_5d", "return_20d"
    )


def volatility(spark: SparkSession, base: str) -> DataFrame:
    return ind.with_volatility(_bars(spark, base), (20,)).select("ticker", "date", "volatility_20")


def volatility_partial(spark: SparkSession, base: str) -> DataFrame:
    out = ind.with_volatility(_bars(spark, base), (10, 20, 60), partial=True)
    return out.select("ticker", "date", "volatility_10", "volatility_20", "volatility_60")


def bollinger_bands(spark: SparkSession, base: str) -> DataFrame:
    out = ind.with_bollinger(_bars(spark, base))
    return out.select("ticker", "date", "bb_upper", "bb_middle", "bb_lower", "bb_width", "bb_position")


def stochastic(spark: SparkSession, base: str) -> DataFrame:
    return ind.with_stochastic(_bars(spark, base)).select("ticker", "date", "stoch_k", "stoch_d")


def volume_indicators(spark: SparkSession, base: str) -> DataFrame:
    out = ind.with_volume_indicators(_bars(spark, base))
    return out.select("ticker", "date", "volume_sma_20", "volume_ratio", "obv", "obv_ma")


def vwap_price_position(spark: SparkSession, base: str) -> DataFrame:
    out = ind.with_price_position(ind.with_vwap(_bars(spark, base)))
    return out.select("ticker", "date", "vwap", "price_position")


def macro_features(spark: SparkSession, base: str) -> DataFrame:
    out = with_macro_v1(_bars(spark, base), inputs.macro(spark, base))
    return out.select("ticker", "date", *MACRO_V1)


def macro_features_extended(spark: SparkSession, base: str) -> DataFrame:
    out = with_macro_v2(_bars(spark, base), inputs.macro(spark, base))
    return out.select("ticker", "date", *MACRO_V2)


def fundamental_features(spark: SparkSession, base: str) -> DataFrame:
    return _fundamentals(inputs.statements(spark, base))


def valuation_features(spark: SparkSession, base: str) -> DataFrame:
    return _valuation(_bars(spark, base), inputs.valuation(spark, base))


def all_features(spark: SparkSession, base: str, tickers: list[str] | None = None) -> DataFrame:
    return _all_features(_bars(spark, base), inputs.macro(spark, base), inputs.valuation(spark, base), tickers)


def feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    fm = _feature_matrix(_bars(spark, base), inputs.macro(spark, base), inputs.statements(spark, base))
    return fm.select("ticker", "date", *FEATURES_V1)


def year_end_close(spark: SparkSession, base: str) -> DataFrame:
    return _year_end_close(_bars(spark, base))


def upsample_daily(spark: SparkSession, base: str) -> DataFrame:
    return _upsample(inputs.macro(spark, base)).select("indicator", "date", "value")


def bars_for_window(spark: SparkSession, base: str, tickers: list[str] | None = None,
                    start: str = "2020-01-01", end: str = "2024-01-01") -> DataFrame:
    """Bars of the listed tickers (all by default) with start <= date < end."""
    from equitylake.sources.cleaning import normalize_ticker

    out = _bars(spark, base).where(
        (F.col("date") >= F.lit(start).cast("date")) & (F.col("date") < F.lit(end).cast("date"))
    )
    if tickers is not None:
        wanted = spark.createDataFrame([(t,) for t in tickers], "t string").select(normalize_ticker("t").alias("ticker"))
        out = out.join(F.broadcast(wanted.distinct()), "ticker", "left_semi")
    return out
