"""Aligning macroeconomic series with daily bars.

Macro data is a small long table ``(date, indicator, value)``. Every frame that
meets the bars here is bounded by the calendar (one row per indicator and day at
most), not by the number of bars or tickers, which is what makes broadcasting it
safe; ``bounded_broadcast`` still checks the bound before hinting.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitylake.functions.columns import full_window, pct_change, running, series_window

def W():
    """Per-ticker rows in date order (built on use: window specs need a live session)."""
    return series_window("ticker", "date")

# Rows a broadcast macro frame may hold; one row per indicator and calendar day
# over a century is ~37k per indicator, far below this.
BROADCAST_ROW_LIMIT = 2_000_000

# Indicator names of the second feature generation and the stored series they read.
MACRO_V2_NAMES = {
    "interest_rate": "INTEREST_RATE",
    "inflation": "CPI",
    "gdp_growth": "GDP",
    "unemployment": "UNRATE",
}


def bounded_broadcast(df: DataFrame, indicators: int, date_col: str = "date", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only if ``indicators x calendar days`` (an upper bound of the
    frame's rows) is below ``limit``; otherwise leave the join to the planner and AQE."""
    span = df.agg(F.datediff(F.max(date_col), F.min(date_col)).alias("d")).first()
    days = (span["d"] or 0) + 1
    return F.broadcast(df) if indicators * days <= limit else df


def upsample_daily(macro: DataFrame, indicators: list[str] | None = None, until: date | None = None) -> DataFrame:
    """Each indicator carried to every calendar day from its first observation to its last, or to
    ``until``, with the value of the latest observation on or before that day."""
    if indicators is not None:
        macro = macro.where(F.col("indicator").isin(indicators))
    w = Window.partitionBy("indicator").orderBy("date")
    spans = macro.withColumn("__next", F.lead("date").over(w))
    return spans.select(
        "indicator",
        F.explode(F.sequence("date", F.coalesce(F.date_sub("__next", 1), F.col("date") if until is None else F.lit(until)))).alias("date"),
        "value",
    )


def carried_values(bars: DataFrame, macro: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Bars with one column per ``{column: indicator}``: the latest observation on or before the
    bar's date, carried on without end. NULL before the first observation.

    The observations alone set the days that are laid out: later bars look up the last of them.
    """
    wanted = macro.where(F.col("indicator").isin(list(columns.values())))
    first, last = wanted.agg(F.min("date"), F.max("date")).first()
    if last is None:
        kind = macro.schema["value"].dataType
        return bars.withColumns({name: F.lit(None).cast(kind) for name in columns})
    daily = upsample_daily(wanted, until=last)
    wide = daily.groupBy("date").pivot("indicator", list(columns.values())).agg(F.first("value"))
    wide = wide.select(F.col("date").alias("__day"), *[F.col(ind).alias(name) for name, ind in columns.items()])
    wide = F.broadcast(wide) if len(columns) * ((last - first).days + 1) <= BROADCAST_ROW_LIMIT else wide
    return bars.withColumn("__day", F.least("date", F.lit(last))).join(wide, "__day", "left").drop("__day")


def asof_values(bars: DataFrame, macro: DataFrame, columns: dict[str, str], carry_on: bool = False) -> DataFrame:
    """Bars with one column per ``{column: indicator}``: the latest observation on or
    before the bar's date, NULL before the first and, unless ``carry_on``, after the last observation."""
    if carry_on:
        return carried_values(bars, macro, columns)
    daily = upsample_daily(macro, list(columns.values()))
    wide = daily.groupBy("date").pivot("indicator", list(columns.values())).agg(F.first("value"))
    wide = wide.select("date", *[F.col(ind).alias(name) for name, ind in columns.items()])
    return bars.join(bounded_broadcast(wide, len(columns)), "date", "left")


def exact_values(bars: DataFrame, macro: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Bars with one column per ``{column: indicator}``: the value observed exactly on
    the bar's date, else NULL. An indicator with no observations gives a NULL column."""
    wanted = macro.where(F.col("indicator").isin(list(columns.values())))
    wide = wanted.groupBy("date").pivot("indicator", list(columns.values())).agg(F.first("value"))
    wide = wide.select("date", *[F.col(ind).alias(name) for name, ind in columns.items()])
    return bars.join(bounded_broadcast(wide, len(columns)), "date", "left")


MACRO_V1 = [
    "interest_rate", "interest_rate_momentum_1m", "interest_rate_momentum_3m", "inflation",
    "inflation_momentum_1m", "inflation_momentum_3m", "interest_rate_volatility_20d", "inflation_volatility_20d",
]

MACRO_V2 = [
    "interest_rate", "interest_rate_ma_3", "interest_rate_momentum_1m", "interest_rate_momentum_3m",
    "inflation", "inflation_ma_3", "inflation_momentum_1m", "inflation_momentum_3m", "gdp_growth", "unemployment",
]


def with_macro_v1(bars: DataFrame, macro: DataFrame, carry_on: bool = False) -> DataFrame:
    """First generation: interest rate and CPI level as of each bar date, with 21- and
    63-row changes and the 20-row deviation of the level, per ticker over its rows.
    ``carry_on`` keeps the last level for bars after the last observation."""
    out = asof_values(bars, macro, {"interest_rate": "INTEREST_RATE", "inflation": "CPI"}, carry_on)
    cols = {}
    for x in ("interest_rate", "inflation"):
        cols[f"{x}_momentum_1m"] = pct_change(x, W(), 21)
        cols[f"{x}_momentum_3m"] = pct_change(x, W(), 63)
        cols[f"{x}_volatility_20d"] = full_window(F.stddev_samp, x, W(), 20)
    return out.withColumns(cols)


def with_observed_changes(bars: DataFrame, macro: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """The second generation's columns with means and changes taken along the observations, not along the
    bars, and the latest of them on or before each bar carried on. An observation of a later date never
    changes a bar's values."""
    names = dict(names or MACRO_V2_NAMES)
    w = series_window("indicator", "date")
    changes = F.struct(
        "value", full_window(F.avg, "value", w, 3).alias("ma_3"),
        pct_change("value", w, 1).alias("momentum_1m"), pct_change("value", w, 3).alias("momentum_3m"),
    )
    out = carried_values(bars, macro.select("date", "indicator", changes.alias("value")), {f"__{x}": ind for x, ind in names.items()})
    cols = {x: F.col(f"__{x}.value") for x in names}
    for x in ("interest_rate", "inflation"):
        cols |= {f"{x}_{part}": F.col(f"__{x}.{part}") for part in ("ma_3", "momentum_1m", "momentum_3m")}
    return out.withColumns(cols).drop(*[f"__{x}" for x in names])


def with_macro_v2(bars: DataFrame, macro: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Second generation: values on exact bar dates; 3-row means and 1- and 3-row
    changes of interest rate and inflation on those (mostly NULL) values; then all
    ten columns forward-filled per ticker."""
    names = dict(names or MACRO_V2_NAMES)
    out = exact_values(bars, macro, names)
    cols = {}
    for x in ("interest_rate", "inflation"):
        cols[f"{x}_ma_3"] = full_window(F.avg, x, W(), 3)
        cols[f"{x}_momentum_1m"] = pct_change(x, W(), 1)
        cols[f"{x}_momentum_3m"] = pct_change(x, W(), 3)
    out = out.withColumns(cols)
    return out.withColumns({c: F.last(c, ignorenulls=True).over(running(W())) for c in MACRO_V2})
