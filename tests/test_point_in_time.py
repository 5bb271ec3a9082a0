"""Training rows without later knowledge, and grouped medians. All prices and figures are made up for the test."""

import datetime as dt
import random
import statistics
from equitylake.models.drift import feature_drift
from equitylake.operators.features import FEATURES_V1
from tests.test_edge_cases import bars

DAY = dt.date(2020, 1, 1)
STATEMENTS = "ticker string, date date, revenue double, net_income double, eps double"


def observations(*rows):
    return [(DAY + dt.timedelta(days=d), name, value) for d, name, value in rows]


def test_drift(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    columns = ", ".join(f"{c} double" for c in FEATURES_V1)
    row = lambda n, close, *more: ("T", day(n), close, *[None] * (len(FEATURES_V1) - 1), *more)
    training = spark.createDataFrame([row(n, float(n)) for n in range(10)], f"ticker string, date date, {columns}")
    matrix = spark.createDataFrame([row(20, 30.0, None), row(21, 40.0, day(1)), row(21, 50.0, day(2)), row(22, None, None)], f"ticker string, date date, {columns}, statement_date date")
    runs = [("m1", day(5), ["close", "id", None, "rsi_14", "close"]), ("m2", day(0), ["close"]), ("m3", day(5), ["close"])]
    logged = [("m1", "T", day(n)) for n in (20, 21, 22, 23)] + [("m2", "T", day(99)), ("m4", "T", day(20))]
    got = feature_drift(
        spark.createDataFrame(runs, "model_version string, test_cut date, feature_names array<string>"),
        spark.createDataFrame(logged, "model_version string, ticker string, prediction_date date"), matrix, training,
    )
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("m1", "close", 2.0, 40.0, 38.0, 3, 1), ("m1", "rsi_14", None, None, None, 3, 3), ("m2", "close", None, None, None, 0, 0),
    ]
