"""Hand-computed cases of the monitoring operators and of repeated loads."""

import datetime as dt

import pytest
from equitylake.operators import monitoring as mo
from equitylake.sources.schemas import BARS
from equitylake.warehouse.loaders import Warehouse

DAY = dt.date(2024, 6, 3)


def test_restated_values(spark):
    at = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = [("A", DAY, 1.0, 5, at[0]), ("A", DAY, 2.0, 5, at[1]), ("A", DAY, 1.5, 5, at[2]), ("B", DAY, 1.0, 5, at[0]), ("B", DAY, 9.0, 5, at[1]), ("B", DAY, 1.0, 5, at[2]), ("C", DAY, 0.0, 1, at[0]), ("C", DAY, -0.0, 1, at[1])]
    df = spark.createDataFrame(rows + rows, "ticker string, date date, close double, volume long, received_at timestamp")
    got = mo.restated(df, "bars", "ticker", ["received_at"], ["close", "volume"]).collect()
    assert [(r.series, r.field, r.stored_value, r.latest_value, r.restated_at) for r in got] == [("A", "close", 1.0, 1.5, at[2])]


def test_valuation_history(spark):
    rows = [("A", dt.date(2024, 5, 1), 20.0), ("A", dt.date(2024, 6, 1), 1.0), ("A", dt.date(2024, 6, 3), 25.0), ("A", dt.date(2024, 8, 1), 30.0)]
    df = spark.createDataFrame([(t, d, v, None, 5, None, float("nan")) for t, d, v in rows], "ticker string, date date, pe_ratio double, eps double, market_cap long, dividend_yield double, beta double")
    got = mo.valuation_history(df).where("metric = 'Pe Ratio'").orderBy("month").collect()
    assert [(r.recency, r.value, r.change) for r in got] == [(3, 20.0, None), (2, 25.0, 0.25), (1, 30.0, None)]
    assert mo.valuation_history(df).where("metric = 'Beta' AND value IS NOT NULL").count() == 0


def test_sector_strength(spark):
    feats = spark.createDataFrame([(t, DAY, m) for t, m in (("A", 0.3), ("B", 0.1), ("C", 0.1), ("D", None), ("E", 9.0))], "ticker string, date date, momentum_20 double")
    companies = spark.createDataFrame([(t, "x") for t in "ABCD"] + [("E", None)], "ticker string, sector string")
    got = {r.ticker: r for r in mo.sector_strength(feats, companies).collect()}
    assert {t: r.sector_rank for t, r in got.items()} == {"A": 1, "B": 2, "C": 2, "D": None}
    assert got["A"].members == 4 and got["A"].relative_momentum_20 == pytest.approx(0.3 - 0.5 / 3)


def test_signals_and_retraining(spark):
    rows = [("m", DAY, "BUY", 0.10, True), ("m", DAY, "BUY", 0.02, False), ("m", DAY, "SELL", -0.04, False), ("m", DAY, "HOLD", None, False)]
    outcomes = spark.createDataFrame(rows, "model_version string, prediction_date date, predicted_label string, actual_return double, is_correct boolean")
    day = mo.signal_returns(outcomes).first()
    assert (day.predictions, day.buys, day.sells) == (3, 2, 1) and day.spread == pytest.approx(0.10)
    week = mo.weekly_accuracy(outcomes, spark.createDataFrame([("m", 0.5)], "model_version string, test_accuracy double")).first()
    assert (week.week, week.evaluated, week.correct, week["drop"], week.retrain) == (DAY, 4, 1, 0.25, True)


def test_rejected_rows_are_kept_once(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    bad = spark.createDataFrame([("A", DAY, None, 1.0, 1.0, 1.0, 5)], BARS)
    assert [wh.quarantine("prices", bad) for _ in range(2)] == [1, 0]
    assert spark.read.parquet(wh.path("prices__rejected")).count() == 1
