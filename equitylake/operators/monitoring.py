"""Monitoring of stored values and logged signals: restatements, valuation history, sector
strength, and what predictions earned against what their models promised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitylake.functions.columns import finite, ratio_change, safe_div

VALUATION_METRICS = {"Pe Ratio": "pe_ratio", "Eps": "eps", "Market Cap": "market_cap", "Dividend Yield": "dividend_yield", "Beta": "beta"}
#: Accuracy lost since training, as a fraction, beyond which a model should be retrained.
RETRAIN_DROP = 0.05


def restated(rows: DataFrame, source: str, series: str, delivered: list[str], fields: list[str]) -> DataFrame:
    """Values whose first and last delivery differ, one row per (series, date, field).

    ``delivered`` orders the deliveries of a key, its first column being the time; ties go to
    the smaller values, as when the table was loaded. Both ends come from one pre-aggregated
    pass, so a key that is sent again in every delivery costs no more than another.
    """
    order = F.struct(*delivered, *fields)
    ends = rows.groupBy(F.col(series).alias("series"), "date").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    values = [
        F.struct(F.lit(c).alias("field"), F.col(f"first.{c}").cast("double").alias("stored_value"), F.col(f"last.{c}").cast("double").alias("latest_value"))
        for c in fields
    ]
    long = ends.select("series", "date", F.col(f"last.{delivered[0]}").alias("restated_at"), F.explode(F.array(*values)).alias("v"))
    changed = long.select(F.lit(source).alias("source"), "series", "date", "v.*", "restated_at")
    return changed.where("stored_value != latest_value")


def valuation_history(snapshots: DataFrame) -> DataFrame:
    """Five metrics of each ticker's last snapshot of every month, with the change from the
    calendar month before (null without a snapshot there, a value on both sides or a base)."""
    metrics = list(VALUATION_METRICS.values())
    clean = snapshots.select("ticker", "date", F.trunc("date", "month").alias("month"), *[finite(F.col(c).cast("double")).alias(c) for c in metrics])
    ranked = F.max(F.struct("date", "market_cap", "pe_ratio", "eps", "dividend_yield", "beta")).alias("s")
    monthly = clean.groupBy("ticker", "month").agg(ranked)
    by_month = Window.partitionBy("ticker").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    monthly = monthly.select(
        "ticker", "month", "s", F.when(follows, F.lag("s").over(by_month)).alias("before"),
        F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("month"))).alias("recency"),
    )
    rows = [
        F.struct(F.lit(name).alias("metric"), F.col(f"s.{c}").alias("value"), ratio_change(F.col(f"s.{c}"), F.col(f"before.{c}")).alias("change"))
        for name, c in VALUATION_METRICS.items()
    ]
    return monthly.select("ticker", "month", "s.date", "recency", F.explode(F.array(*rows)).alias("m")).select("ticker", "month", "date", "recency", "m.*")


def sector_strength(features: DataFrame, companies: DataFrame) -> DataFrame:
    """Each bar's 20-row momentum against the others of its sector on the same date."""
    sectors = companies.where("sector IS NOT NULL").select("ticker", "sector")
    peers = Window.partitionBy("sector", "date")
    rank = F.rank().over(peers.orderBy(F.desc_nulls_last("momentum_20")))
    rows = features.select("ticker", "date", "momentum_20").join(sectors, "ticker")
    mean = F.avg("momentum_20").over(peers)
    return rows.select(
        "ticker", "date", "sector", F.count("*").over(peers).alias("members"), "momentum_20", mean.alias("sector_momentum_20"),
        (F.col("momentum_20") - mean).alias("relative_momentum_20"), F.when(F.col("momentum_20").isNotNull(), rank).alias("sector_rank"),
    )


def signal_returns(outcomes: DataFrame) -> DataFrame:
    """Mean forward return of each day's BUY, SELL and all predictions, per model version."""
    known = outcomes.where(F.col("actual_return").isNotNull() & ~F.isnan("actual_return"))
    buy, sell = (F.col("predicted_label") == label for label in ("BUY", "SELL"))
    daily = known.groupBy("model_version", "prediction_date").agg(
        F.count("*").alias("predictions"), F.count_if(buy).alias("buys"), F.count_if(sell).alias("sells"), F.avg("actual_return").alias("all_return"),
        F.avg(F.when(buy, F.col("actual_return"))).alias("buy_return"), F.avg(F.when(sell, F.col("actual_return"))).alias("sell_return"),
    )
    return daily.withColumn("spread", F.col("buy_return") - F.col("sell_return"))


def weekly_accuracy(outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """Hit rate of each model version and week against its accuracy at training."""
    week = F.trunc("prediction_date", "week").alias("week")
    weekly = outcomes.where("is_correct IS NOT NULL").groupBy("model_version", week).agg(F.count("*").alias("evaluated"), F.count_if("is_correct").alias("correct"))
    trained = runs.select("model_version", finite(F.col("test_accuracy")).alias("test_accuracy"))
    rated = weekly.withColumn("accuracy", safe_div("correct", "evaluated")).join(trained, "model_version", "left")
    return rated.withColumn("drop", F.col("test_accuracy") - F.col("accuracy")).withColumn("retrain", F.col("drop") > RETRAIN_DROP)

