"""Forward-return labels for supervised training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitylake.functions.columns import safe_div, series_window

def W():
    """Per-ticker rows in date order (built on use: window specs need a live session)."""
    return series_window("ticker", "date")

CLASSES = ["BUY", "HOLD", "SELL"]


def forward_labels(
    bars: DataFrame, horizon: int = 30, buy_above: float = 0.05, sell_below: float = -0.02
) -> DataFrame:
    """BUY/HOLD/SELL from the return ``horizon`` rows ahead.

    ``forward_return = (close[t+h] - close[t]) / close[t]``, NULL on the last h rows
    and on a zero close; thresholds are strict; a NULL return is HOLD with
    ``is_valid`` false. A ticker with h rows or fewer gives no rows.
    """
    counted = bars.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy("ticker")))
    out = with_forward_labels(counted, horizon, buy_above, sell_below).where(F.col("__n") > horizon)
    return out.select("ticker", "date", f"forward_return_{horizon}d", "label", "is_valid")


def with_forward_labels(bars: DataFrame, horizon: int = 30, buy_above: float = 0.05, sell_below: float = -0.02) -> DataFrame:
    """Bars with the label columns beside their own. The window is that of the indicators, so
    features and labels of the same bars need no join and share one shuffle."""
    fr = f"forward_return_{horizon}d"
    ahead = F.lead("close", horizon).over(W())
    label = (
        F.when(F.col(fr) > buy_above, F.lit("BUY")).when(F.col(fr) < sell_below, F.lit("SELL")).otherwise(F.lit("HOLD"))
    )
    out = bars.withColumn(fr, safe_div(ahead - F.col("close"), "close"))
    return out.withColumns({"label": label, "is_valid": F.col(fr).isNotNull()})


def label_distribution(labels: DataFrame) -> DataFrame:
    """Rows per label, all three classes present: every row (invalid tail as HOLD) and valid rows only."""
    counts = labels.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows_all"), F.count_if(F.col("is_valid")).alias("rows_valid")
    )
    grid = labels.sparkSession.createDataFrame([(c,) for c in CLASSES], "label string")
    return grid.join(counts, "label", "left").select(
        "label",
        F.coalesce("rows_all", F.lit(0)).cast("bigint").alias("rows_all"),
        F.coalesce("rows_valid", F.lit(0)).cast("bigint").alias("rows_valid"),
    )
