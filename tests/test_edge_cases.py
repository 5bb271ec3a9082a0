"""Hand-computed cases on small frames built here (made-up prices for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from equitylake.operators import indicators as ind
from equitylake.operators import predictions as pr
from equitylake.operators.features import feature_matrix
from equitylake.operators.fundamentals import fundamental_features
from equitylake.operators.labels import forward_labels

SCHEMA = "ticker string, date date, open double, high double, low double, close double, volume bigint"
MACRO_SCHEMA = "date date, indicator string, value double"


def bars(spark, closes, ticker="T", highs=None, lows=None, volumes=None):
    start = dt.date(2020, 1, 1)
    rows = []
    for i, c in enumerate(closes):
        h = highs[i] if highs else c
        lo = lows[i] if lows else c
        v = volumes[i] if volumes else 100
        rows.append((ticker, start + dt.timedelta(days=i), c, h, lo, c, v))
    return spark.createDataFrame(rows, SCHEMA)


def col(df, name):
    return [r[name] for r in df.orderBy("ticker", "date").collect()]


def test_sma_full_and_partial(spark):
    df = bars(spark, [1.0, 2.0, 3.0])
    assert col(ind.with_sma(df, (3,)), "sma_3") == [None, None, 2.0]
    assert col(ind.with_sma(df, (3,), partial=True), "sma_3") == [1.0, 1.5, 2.0]


def test_ema_adjusted_and_recursive(spark):
    df = bars(spark, [1.0, 2.0, 3.0])
    adj = col(ind.with_ema_columns(df, (3,), adjust=True), "ema_3")
    rec = col(ind.with_ema_columns(df, (3,), adjust=False), "ema_3")
    assert adj == pytest.approx([1.0, 5 / 3, 17 / 7], rel=1e-12)
    assert rec == pytest.approx([1.0, 1.5, 2.25], rel=1e-12)


def test_ema_long_history_matches_recursion(spark):
    closes = [100.0 + ((i * 37) % 23) - 11 for i in range(1500)]
    df = bars(spark, closes)
    got = col(ind.with_ema_columns(df, (26,), adjust=False), "ema_26")
    a = 2 / 27
    y = closes[0]
    want = [y]
    for x in closes[1:]:
        y = (1 - a) * y + a * x
        want.append(y)
    assert got == pytest.approx(want, rel=1e-10)


def test_rsi_rising_and_flat(spark):
    rising = bars(spark, [float(i) for i in range(1, 21)])
    v1 = col(ind.with_rsi(rising, (14,)), "rsi_14")
    assert v1[:13] == [None] * 13 and v1[13:] == [100.0] * 7
    assert col(ind.with_rsi(rising, (14,), partial=True), "rsi_14") == [50.0] * 20
    flat = bars(spark, [5.0] * 30)
    assert col(ind.with_rsi(flat, (14,)), "rsi_14") == [None] * 30
    assert col(ind.with_stochastic(flat), "stoch_k") == [50.0] * 30
    assert col(ind.with_bollinger(flat), "bb_position") == [None] * 30
    assert col(ind.with_price_position(flat), "price_position") == [0.0] * 30


def test_true_range_and_obv(spark):
    df = bars(spark, [10.0, 14.0], highs=[11.0, 15.0], lows=[9.0, 14.0])
    assert col(ind.with_atr(df, 14, partial=True), "atr_14") == [2.0, 3.5]
    obv = bars(spark, [10.0, 11.0, 11.0, 9.0], volumes=[5, 6, 7, 8])
    assert col(ind.with_volume_indicators(obv), "obv") == [0.0, 6.0, 6.0, -2.0]


def test_label_thresholds(spark):
    for future, want in ((105.0, "HOLD"), (105.01, "BUY"), (98.0, "HOLD"), (97.99, "SELL")):
        df = bars(spark, [100.0] + [100.0] * 29 + [future])
        labels = forward_labels(df).orderBy("date").collect()
        assert labels[0]["label"] == want
        assert sum(r["is_valid"] for r in labels) == 1
    short = bars(spark, [1.0] * 30)
    assert forward_labels(short).count() == 0


def test_eps_growth_zero_and_negative_base(spark):
    rows = [("T", dt.date(2020 + i, 12, 31), 1.0, 1.0, e) for i, e in enumerate([0.0, 2.0, -1.0, 1.0])]
    st = spark.createDataFrame(rows, "ticker string, date date, revenue double, net_income double, eps double")
    assert col(fundamental_features(st), "eps_growth_yoy") == [None, None, -1.5, -2.0]


def test_tickers_do_not_affect_each_other(spark):
    a = bars(spark, [float(x) for x in range(1, 40)], ticker="A")
    b = bars(spark, [float(40 - x) for x in range(1, 40)], ticker="B")
    both = ind.technical_features(a.unionByName(b)).where("ticker = 'A'")
    alone = ind.technical_features(a)
    assert both.exceptAll(alone).count() == 0


def test_statements_as_of_their_date(spark):
    df = bars(spark, [1.0, 2.0, 3.0, 4.0]).unionByName(bars(spark, [5.0], ticker="U"))
    macro = spark.createDataFrame([], MACRO_SCHEMA)
    statements = spark.createDataFrame(
        [("T", dt.date(2018, 12, 31), 100.0, 1.0, 1.0), ("T", dt.date(2020, 1, 2), 150.0, 1.0, 1.0), ("T", dt.date(2020, 1, 4), 300.0, 1.0, 1.0)],
        "ticker string, date date, revenue double, eps double, net_income double",
    )
    got = feature_matrix(df, macro, statements, point_in_time=True)
    assert got.columns == feature_matrix(df, macro, statements).columns
    assert col(got, "revenue_growth_yoy") == [None, 0.5, 0.5, 1.0, None]
    assert col(got, "statement_date") == [dt.date(2018, 12, 31), dt.date(2020, 1, 2), dt.date(2020, 1, 2), dt.date(2020, 1, 4), None]


def test_leaderboard_ranks_across_confidence_steps(spark):
    day, before = dt.date(2024, 5, 2), dt.date(2024, 5, 1)
    rows = [("A", day, 0.9), ("B", day, 0.9001), ("C", day, 0.5), ("D", day, None), ("E", day, 0.9), ("F", before, 1.0), ("G", day, 0.95)]
    preds = spark.createDataFrame(rows, "ticker string, prediction_date date, confidence double").withColumns(
        {"model_version": F.lit("m"), "predicted_label": F.lit("BUY")} | {c: F.lit(0.3) for c in pr.PROB_COLUMNS}
    )
    ranks = {r.ticker: r["rank"] for r in pr.prediction_leaderboard(preds).collect()}
    assert ranks == {"G": 1, "B": 2, "A": 3, "E": 4, "C": 5, "D": 6}
