"""Work that must not grow faster than the tables (made-up prices for the test)."""

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from equitylake.operators import indicators as ind
from equitylake.operators.features import all_features, feature_matrix
from equitylake.plans import inputs, warehouse_jobs
from equitylake.sources.landed import landed_path
from equitylake.sources.schemas import BARS, LANDED, STATEMENTS

MACRO = "date date, indicator string, value double"


def bars(spark, n=230):
    rows = [(t, dt.date(2020, 1, 1) + dt.timedelta(i), 1.0, 3.0, 1.0, 1.0 + (i * 7 + k) % 11, i) for k, t in enumerate("AB") for i in range(n)]
    return spark.createDataFrame(rows, BARS)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_long_means_equal_plain_frames(spark):
    rows = bars(spark).withColumn("close", F.when(F.col("volume") != 120, F.col("close")))
    w = Window.partitionBy("ticker").orderBy("date")
    for partial in (False, True):
        for r in (
            ind.with_sma(rows, (20, 50, 200), partial=partial)
            .withColumns({f"{what}_{n}": f("close").over(w.rowsBetween(1 - n, 0)) for n in (50, 200) for what, f in (("n", F.count), ("mean", F.avg))})
            .collect()
        ):
            for n in (50, 200):
                want = r[f"mean_{n}"] if partial or r[f"n_{n}"] == n else None
                got = r[f"sma_{n}"]
                assert (got is None) == (want is None) and (want is None or abs(got - want) < 1e-12)


def test_no_frame_of_hundreds_of_rows(spark):
    assert not [line for line in plan(ind.technical_features(bars(spark))) if "-199" in line or "-49," in line]


def test_large_landed_files_are_not_sorted_whole(spark):
    base, at = tempfile.mkdtemp(prefix="landed-"), dt.datetime(2024, 1, 2)
    rows = [(" a", dt.date(2024, 1, 1), close, at + dt.timedelta(hours=i)) for i, close in enumerate((5.0, 6.0))]
    feed = spark.createDataFrame(rows, "ticker string, date date, close double, received_at timestamp")
    feed = feed.withColumns({f.name: F.lit(1).cast(f.dataType) for f in LANDED["bar_feed"].fields if f.name not in feed.columns})
    feed.select(LANDED["bar_feed"].names).write.parquet(landed_path(base, "bar_feed"))
    series = inputs.series(spark, base)
    lines = plan(series)
    deepest = max(i for i, line in enumerate(lines) if "Exchange" in line)
    assert not [line for line in lines[deepest:] if "Aggregate" in line]
    assert [(r.ticker, r.close) for r in series.collect()] == [("A", 5.0)]


def test_a_delivery_is_read_without_the_others(spark):
    at = dt.datetime(2024, 1, 2)
    rows = [("A", 5.0, at, 2), ("B", 6.0, at, 1), ("C", 7.0, at - dt.timedelta(1), 3), ("D", 8.0, None, 1)]
    feed = spark.createDataFrame(rows, "ticker string, close double, received_at timestamp, batch_id long")
    deliveries = warehouse_jobs._by_delivery(feed, os.path.join(tempfile.mkdtemp(prefix="landed-"), "deliveries"))
    assert [(batch, [r.ticker for r in landed.collect()]) for _, batch, landed in deliveries] == [(3, ["C"]), (1, ["B"]), (2, ["A"])]
    assert len({file for *_, landed in deliveries for file in landed.inputFiles()}) == 3
