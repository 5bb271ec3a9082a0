"""Report and research jobs over the landed inputs under ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equitylake.operators import predictions as pr
from equitylake.operators import research as rs
from equitylake.operators.fundamentals import VALUATION
from equitylake.operators.labels import forward_labels, label_distribution as _label_distribution
from equitylake.operators.quality import check_constraints as _check_constraints
from equitylake.sources.landed import read_landed
from equitylake.operators.macro import with_macro_v2
from equitylake.plans import inputs

# ---------------------------------------------------------------- predictions


def latest_prediction(spark: SparkSession, base: str) -> DataFrame:
    return pr.latest_prediction(inputs.predictions(spark, base))


def prediction_history(spark: SparkSession, base: str, n: int = 30) -> DataFrame:
    return pr.prediction_history(inputs.predictions(spark, base), n)


def prediction_leaderboard(spark: SparkSession, base: str, ticker: str | None = None) -> DataFrame:
    return pr.prediction_leaderboard(inputs.predictions(spark, base), ticker)


def actionable_predictions(spark: SparkSession, base: str, day=None, min_confidence: float | None = 0.6) -> DataFrame:
    return pr.actionable_predictions(inputs.predictions(spark, base), day, min_confidence)


def confidence_timeline(spark: SparkSession, base: str, as_of=None, days: int = 60) -> DataFrame:
    return pr.confidence_timeline(inputs.predictions(spark, base), as_of, days)


def probability_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return pr.probability_breakdown(inputs.predictions(spark, base))


def format_probabilities(spark: SparkSession, base: str) -> DataFrame:
    return pr.format_probabilities(inputs.predictions(spark, base))


def prediction_records_json(spark: SparkSession, base: str) -> DataFrame:
    return pr.prediction_records_json(inputs.predictions(spark, base))


def accuracy_overall(spark: SparkSession, base: str) -> DataFrame:
    return pr.accuracy_overall(inputs.predictions(spark, base))


def accuracy_by_label(spark: SparkSession, base: str) -> DataFrame:
    return pr.accuracy_by_label(inputs.predictions(spark, base))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return pr.confusion_matrix(inputs.predictions(spark, base))


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    return pr.classification_report(inputs.predictions(spark, base))


def find_rows(spark: SparkSession, base: str, condition=None, columns=None, limit: int = 0) -> DataFrame:
    """Predictions matching ``condition`` (a Column; default BUY with confidence >= 0.7),
    projected to ``columns``; ``limit`` 0 means all matches."""
    if condition is None:
        condition = (F.col("predicted_label") == "BUY") & (F.col("confidence") >= 0.7)
    columns = columns or ["ticker", "prediction_date", "model_version", "confidence"]
    out = inputs.predictions(spark, base).where(F.coalesce(condition, F.lit(False))).select(*columns)
    return out.limit(limit) if limit else out


def aggregate_rows(spark: SparkSession, base: str, where=None, group_by=None, aggs=None, order_by=None, limit: int = 0) -> DataFrame:
    """Caller-defined filter, grouping, aggregation, order and limit over the stored
    predictions. Defaults: per model version and label, the count, mean confidence
    and hit rate of predictions with a known outcome, most frequent first."""
    rows = inputs.predictions(spark, base)
    if where is not None:
        rows = rows.where(F.coalesce(where, F.lit(False)))
    group_by = group_by or ["model_version", "predicted_label"]
    aggs = aggs or [
        F.count(F.lit(1)).alias("predictions"),
        F.avg("confidence").alias("avg_confidence"),
        F.avg(F.col("is_correct").cast("double")).alias("hit_rate"),
    ]
    out = rows.groupBy(*group_by).agg(*aggs)
    order_by = order_by or [F.desc("predictions"), *group_by]
    out = out.orderBy(*order_by)
    return out.limit(limit) if limit else out


# ---------------------------------------------------------------- bars and dashboard figures


def recent_bars(spark: SparkSession, base: str, n: int = 100, ticker: str | None = None) -> DataFrame:
    bars = inputs.bars(spark, base)
    if ticker is not None:
        bars = bars.where(F.col("ticker") == ticker)
    w = Window.partitionBy("ticker").orderBy(F.desc("date"))
    return (
        bars.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("ticker", "date", "rank", "open", "high", "low", "close", "volume")
    )


def price_summary(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    recent = recent_bars(spark, base, n)
    first = F.col("rank") == 1
    c30 = F.max(F.when(F.col("rank") == 30, F.col("close")))
    c1 = F.max(F.when(first, F.col("close")))
    return recent.groupBy("ticker").agg(
        c1.alias("last_close"),
        (F.max(F.when(first, F.col("volume"))) / F.lit(1_000_000.0)).alias("volume_millions"),
        F.count(F.lit(1)).alias("bars"),
        (F.try_divide(c1 - c30, c30) * F.lit(100.0)).alias("change_30d_pct"),
    )


def macro_summary(spark: SparkSession, base: str) -> DataFrame:
    feats = with_macro_v2(inputs.bars(spark, base), inputs.macro(spark, base))
    newest = feats.agg(F.max(F.struct("date", "ticker", "interest_rate", "inflation", "gdp_growth", "unemployment")).alias("r"))
    return newest.select("r.date", "r.ticker", "r.interest_rate", "r.inflation", "r.gdp_growth", "r.unemployment")


def valuation_summary(spark: SparkSession, base: str) -> DataFrame:
    snaps = inputs.valuation(spark, base).dropDuplicates()
    w = Window.partitionBy("ticker").orderBy(F.desc("date"), F.desc_nulls_last("market_cap"), *[F.asc(c) for c in VALUATION])
    newest = snaps.withColumn("__rn", F.row_number().over(w)).where("__rn = 1")
    metrics = [("Pe Ratio", "pe_ratio"), ("Eps", "eps"), ("Market Cap", "market_cap"), ("Dividend Yield", "dividend_yield"), ("Beta", "beta")]
    return newest.select(
        "ticker",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value")) for m, c in metrics])).alias("m"),
    ).select("ticker", "m.metric", "m.value")


def store_health(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker: technical feature rows (its bar count) and logged predictions as stored."""
    tech = inputs.bars(spark, base).groupBy("ticker").agg(F.count(F.lit(1)).alias("technical_rows"))
    preds = inputs.read_log(spark, base).groupBy("ticker").agg(F.count(F.lit(1)).alias("predictions"))
    return tech.join(preds, "ticker", "full").select(
        "ticker",
        F.coalesce("technical_rows", F.lit(0)).cast("bigint").alias("technical_rows"),
        F.coalesce("predictions", F.lit(0)).cast("bigint").alias("predictions"),
    )


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the unique, not-null and known-ticker rules on the landed tables,
    keys compared as stored."""
    tables = {
        "bar_feed": (read_landed(spark, base, "bar_feed"), ["ticker", "date"], ["open", "high", "low", "close"]),
        "valuation_snapshots": (read_landed(spark, base, "valuation_snapshots"), ["ticker", "date"], []),
        "prediction_log": (read_landed(spark, base, "prediction_log"), ["ticker", "prediction_date", "model_version"], []),
    }
    return _check_constraints(tables, inputs.companies(spark, base))


# ---------------------------------------------------------------- labels


def label_distribution(spark: SparkSession, base: str) -> DataFrame:
    return _label_distribution(forward_labels(inputs.bars(spark, base)))


# ---------------------------------------------------------------- research


def interest_rate_impact(spark: SparkSession, base: str) -> DataFrame:
    return rs.interest_rate_impact(inputs.fact_bars(spark, base), inputs.macro(spark, base))


def inflation_vs_volatility(spark: SparkSession, base: str) -> DataFrame:
    return rs.inflation_vs_volatility(inputs.fact_bars(spark, base), inputs.macro(spark, base))


def earnings_vs_returns(spark: SparkSession, base: str) -> DataFrame:
    return rs.earnings_vs_returns(inputs.fact_bars(spark, base), inputs.statements(spark, base))


def macro_prediction_signal(spark: SparkSession, base: str) -> DataFrame:
    return rs.macro_prediction_signal(inputs.fact_bars(spark, base), inputs.macro(spark, base))

