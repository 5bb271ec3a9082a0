"""Loads are idempotent, refreshes spare other tickers, stores round-trip."""

import datetime as dt
import tempfile
from pathlib import Path

import pandas as pd
import pytest

from equitylake.operators.indicators import technical_features
from equitylake.sources.landed import read_landed
from equitylake.sources.schemas import BARS
from equitylake.warehouse import loaders as ld


def test_reload_adds_nothing(spark, sf01):
    wh = ld.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    feed = read_landed(spark, sf01, "bar_feed")
    first = ld.load_raw_bars(wh, feed)
    second = ld.load_raw_bars(wh, feed)
    assert first.appended > 0 and second.appended == 0
    assert wh.raw_prices().read().count() == first.appended
    m1 = ld.load_macro(wh, read_landed(spark, sf01, "macro_obs"))
    m2 = ld.load_macro(wh, read_landed(spark, sf01, "macro_obs"))
    assert m1.appended > 0 and m2.appended == 0


def test_cut_off_first_load_is_completed(spark, sf01):
    """A stop inside the commit leaves some data files and no marker."""
    wh = ld.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    feed = read_landed(spark, sf01, "bar_feed")
    want = ld.load_raw_bars(wh, feed).appended
    folder = Path(wh.path("raw_stock_prices"))
    for file in [folder / "_SUCCESS", *sorted(folder.rglob("part-*"))[:2]]:
        file.rename(Path(tempfile.mkdtemp(), file.name))
    ld.load_raw_bars(wh, feed)
    stored = wh.raw_prices().read()
    assert stored.count() == stored.select("ticker", "date").distinct().count() == want


def test_appends_read_only_the_dates_of_the_batch(spark):
    bars = lambda *days: spark.createDataFrame([("T", day(n), 1.0, 1.0, 1.0, float(n), 1) for n in days], BARS)
    table = ld.Warehouse(spark, tempfile.mkdtemp(prefix="wh-")).raw_prices()
    assert table.append_new(bars(0, 1, 31, 70)) == 4
    keys = table.stored_keys(bars(1, 40))
    assert sorted(r.date for r in keys.collect()) == [day(1), day(31)]
    plan = keys._jdf.queryExecution().executedPlan().toString()
    assert all(column in plan.split(f"{kind}Filters: [")[1].split("\n")[0] for kind, column in (("Partition", "stored_year"), ("Pushed", "date")))
    assert [table.append_new(bars(1, 2, 70, 400)), table.append_new(bars(1, 2, 70, 400)), table.append_new(bars())] == [2, 0, 0]
    assert sorted(r.date for r in table.read().collect()) == [day(n) for n in (0, 1, 2, 31, 70, 400)]
    assert table.read().columns == BARS.names


FEATURES = "ticker string, date date, x long"


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def held(table):
    return sorted((r.ticker, r.date.day, r.x) for r in table.read().collect())
