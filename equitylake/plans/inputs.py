"""The cleaned inputs every job starts from, read straight from a folder of landed files.

``base`` is the folder holding ``bar_feed.parquet``, ``macro_obs.parquet`` and the
other landed inputs. Each function returns a lazy frame; the cleaning steps are
those of the warehouse loaders, so a job reading here sees exactly the rows the
loaders would store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equitylake.sources.cleaning import (
    clean_bars,
    clean_macro,
    dedupe_predictions,
    first_fetched_statements,
    first_landed_bars,
    known_companies,
    parse_statements,
    split_bad_bars,
)
from equitylake.sources.landed import read_landed


def bars(spark: SparkSession, base: str) -> DataFrame:
    """Raw price table rows: one cleaned bar per (ticker, date), first landed value."""
    return clean_bars(read_landed(spark, base, "bar_feed"))


#: Landed bars a partition of price series; windows make rows several times as wide, and a task sorts them.
SERIES_ROWS = 100_000


def series(spark: SparkSession, base: str) -> DataFrame:
    """The bars with each ticker's rows in one partition, ready for windows by ticker. The number of
    partitions grows with the feed, so a task's memory does not, whatever the size of the landed files:
    landed rows are dealt by ticker and date before the first of each is chosen, which sorts them."""
    feed = read_landed(spark, base, "bar_feed")
    partitions = max(feed.count() // SERIES_ROWS + 1, spark.sparkContext.defaultParallelism)
    good, _ = split_bad_bars(feed)
    return first_landed_bars(good.repartition(partitions, "ticker", "date")).repartition(partitions, "ticker")


def companies(spark: SparkSession, base: str) -> DataFrame:
    return read_landed(spark, base, "companies")


def fact_bars(spark: SparkSession, base: str) -> DataFrame:
    """Bars of tickers that have a company row."""
    return known_companies(bars(spark, base), companies(spark, base))


def macro(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    return clean_macro(read_landed(spark, base, "macro_obs"), start, end)


def statements(spark: SparkSession, base: str) -> DataFrame:
    """Financials table rows: parsed statements of known companies, first fetch wins."""
    elements, _ = parse_statements(read_landed(spark, base, "statement_payloads"))
    return first_fetched_statements(known_companies(elements, companies(spark, base)))


def read_log(spark: SparkSession, base: str) -> DataFrame:
    """The prediction log as stored, repeated rows included."""
    return read_landed(spark, base, "prediction_log")


def predictions(spark: SparkSession, base: str) -> DataFrame:
    """The prediction log with repeats and superseded rows removed."""
    return dedupe_predictions(read_log(spark, base))


def valuation(spark: SparkSession, base: str) -> DataFrame:
    return read_landed(spark, base, "valuation_snapshots")
