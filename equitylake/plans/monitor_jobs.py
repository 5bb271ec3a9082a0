"""Monitoring jobs over the landed inputs under ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equitylake.models.datasets import training_set_v1
from equitylake.models.drift import feature_drift as drift_of
from equitylake.operators import monitoring as mo
from equitylake.operators.features import feature_matrix
from equitylake.operators.labels import forward_labels
from equitylake.operators.predictions import backfill_outcomes
from equitylake.plans import inputs
from equitylake.plans.feature_jobs import technical_features
from equitylake.sources.cleaning import PRICE_COLUMNS, known_companies, macro_vintages, parse_statements, split_bad_bars
from equitylake.sources.landed import landed_path, read_landed


def restated_values(spark: SparkSession, base: str) -> DataFrame:
    """Stored bar, macro and statement values that a later delivery corrected."""
    bars, _ = split_bad_bars(read_landed(spark, base, "bar_feed"))
    statements, _ = parse_statements(read_landed(spark, base, "statement_payloads"))
    statements = known_companies(statements, inputs.companies(spark, base))
    found = mo.restated(bars, "bars", "ticker", ["received_at", "batch_id"], PRICE_COLUMNS)
    found = found.unionByName(mo.restated(macro_vintages(read_landed(spark, base, "macro_obs")), "macro", "indicator", ["received_at"], ["value"]))
    return found.unionByName(mo.restated(statements, "statements", "ticker", ["fetched_at", "fetch_id", "pos"], ["revenue", "net_income", "eps"]))


def valuation_summary_history(spark: SparkSession, base: str) -> DataFrame:
    """Monthly valuation snapshots per ticker with month-over-month changes."""
    return mo.valuation_history(inputs.valuation(spark, base))


def sector_relative_strength(spark: SparkSession, base: str) -> DataFrame:
    """Each company's price momentum within its sector on each date."""
    return mo.sector_strength(technical_features(spark, base), inputs.companies(spark, base))


def _outcomes(spark: SparkSession, base: str) -> DataFrame:
    return backfill_outcomes(inputs.predictions(spark, base), forward_labels(inputs.bars(spark, base)))


def signal_backtest(spark: SparkSession, base: str) -> DataFrame:
    """What each day's logged signals earned, per model version."""
    return mo.signal_returns(_outcomes(spark, base))


def retraining_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Weekly accuracy of each model version, with a flag where it fell enough to retrain."""
    return mo.weekly_accuracy(_outcomes(spark, base), spark.read.parquet(landed_path(base, "model_runs")))


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """Training median of each model version's features against their median over the rows it scored."""
    frames = inputs.bars(spark, base), inputs.macro(spark, base), inputs.statements(spark, base)
    return drift_of(read_landed(spark, base, "model_runs"), inputs.predictions(spark, base), feature_matrix(*frames), training_set_v1(*frames))
