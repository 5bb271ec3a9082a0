"""Spark jobs against the reference SQL in DuckDB over the same landed tables."""

import pytest

from equitylake.plans import feature_jobs as fj
from equitylake.plans import report_jobs as rj
from equitylake.plans import warehouse_jobs as wj
from equitylake.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, duck

JOBS = {
    "sma": (fj.sma, ["ticker", "date"]),
    "sma_partial": (fj.sma_partial, ["ticker", "date"]),
    "rsi": (fj.rsi, ["ticker", "date"]),
    "rsi_partial": (fj.rsi_partial, ["ticker", "date"]),
    "atr": (fj.atr, ["ticker", "date"]),
    "atr_partial": (fj.atr_partial, ["ticker", "date"]),
    "momentum": (fj.momentum, ["ticker", "date"]),
    "momentum_returns": (fj.momentum_returns, ["ticker", "date"]),
    "volatility": (fj.volatility, ["ticker", "date"]),
    "volatility_partial": (fj.volatility_partial, ["ticker", "date"]),
    "bollinger_bands": (fj.bollinger_bands, ["ticker", "date"]),
    "stochastic": (fj.stochastic, ["ticker", "date"]),
    "volume_indicators": (fj.volume_indicators, ["ticker", "date"]),
    "vwap_price_position": (fj.vwap_price_position, ["ticker", "date"]),
    "year_end_close": (fj.year_end_close, ["ticker", "year"]),
    "ingest_raw_bars": (wj.ingest_raw_bars, ["ticker", "date"]),
    "ingest_fact_bars": (wj.ingest_fact_bars, ["ticker", "date"]),
    "ingest_macro": (wj.ingest_macro, ["date", "indicator"]),
    "load_date_dimension": (wj.load_date_dimension, ["date"]),
    "load_company_dimension": (wj.load_company_dimension, ["ticker"]),
    "upsample_daily": (fj.upsample_daily, ["indicator", "date"]),
    "refresh_labels": (wj.refresh_labels, ["ticker", "date"]),
    "label_distribution": (rj.label_distribution, ["label"]),
    "latest_prediction": (rj.latest_prediction, ["ticker"]),
    "prediction_history": (rj.prediction_history, ["ticker", "prediction_date", "model_version"]),
    "prediction_leaderboard": (rj.prediction_leaderboard, ["ticker", "model_version"]),
    "actionable_predictions": (rj.actionable_predictions, ["ticker", "model_version"]),
    "confidence_timeline": (rj.confidence_timeline, ["ticker", "prediction_date", "model_version"]),
    "probability_breakdown": (rj.probability_breakdown, ["ticker", "class"]),
    "accuracy_overall": (rj.accuracy_overall, ["total"]),
    "accuracy_by_label": (rj.accuracy_by_label, ["predicted_label"]),
    "confusion_matrix": (rj.confusion_matrix, ["model_version", "actual_label", "predicted_label"]),
    "interest_rate_impact": (rj.interest_rate_impact, ["ticker"]),
    "inflation_vs_volatility": (rj.inflation_vs_volatility, ["ticker", "date"]),
    "macro_prediction_signal": (rj.macro_prediction_signal, ["ticker"]),
    "store_health": (rj.store_health, ["ticker"]),
    "recent_bars": (rj.recent_bars, ["ticker", "date"]),
    "price_summary": (rj.price_summary, ["ticker"]),
    "bars_for_window": (fj.bars_for_window, ["ticker", "date"]),
    "valuation_features": (fj.valuation_features, ["ticker", "date", "pe_ratio", "eps", "market_cap"]),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf01, name):
    job, keys = JOBS[name]
    got = job(spark, sf01)
    want = duck(sf01, reference_sql(name))
    assert_same_rows(got, want, keys, rel=1e-7, abs_tol=1e-7)
