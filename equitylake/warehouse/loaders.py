"""Incremental loaders of the warehouse tables.

Each loader cleans a landed frame, appends only keys the table does not hold yet
(first write wins; restated values are ignored) and returns a small report.
Rejected rows are written to a quarantine table beside the target so they can be
inspected, and counted. Loads are idempotent: running one again, or again after a
stop at any point, leaves the same rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylake.sources import schemas
from equitylake.sources.bar_files import first_delivered_bars, parse_bar_files
from equitylake.sources.cleaning import (
    BAR_COLUMNS,
    clean_macro,
    first_fetched_statements,
    first_landed_bars,
    known_companies,
    parse_statements,
    split_bad_bars,
    unknown_companies,
)
from equitylake.warehouse.tables import ParquetTable, counted


@dataclass
class LoadReport:
    table: str
    appended: int
    rejected: int = 0


class Warehouse:
    """The warehouse's tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def table(self, name: str, schema, keys, by_year: str | None = None) -> ParquetTable:
        return ParquetTable(self.spark, self.path(name), schema, keys, by_year)

    # standard tables
    def raw_prices(self):
        return self.table("raw_stock_prices", schemas.BARS, ["ticker", "date"], by_year="date")

    def fact_prices(self):
        return self.table("fact_stock_prices", schemas.BARS, ["ticker", "date"], by_year="date")

    def macro(self):
        return self.table("fact_macro_indicators", schemas.MACRO, ["date", "indicator"])

    def financials(self):
        return self.table("fact_financials", schemas.STATEMENTS, ["ticker", "date"])

    def dim_date(self):
        return self.table("dim_date", schemas.DIM_DATE, ["date"])

    def dim_company(self):
        return self.table("dim_company", schemas.DIM_COMPANY, ["ticker"])

    def predictions(self):
        return self.table("fact_predictions", schemas.FACT_PREDICTIONS, ["ticker", "prediction_date", "model_version"])

    def quarantine(self, name: str, df: DataFrame) -> int:
        """Add rejected rows that ``<name>__rejected`` doesn't hold yet and return how many.
        A row is known by a hash of all its columns, so a repeated load adds nothing."""
        rows = df.withColumn("row_hash", F.xxhash64(*df.columns)).dropDuplicates(["row_hash"])
        return self.table(f"{name}__rejected", rows.schema, ["row_hash"]).append_new(rows)


def load_raw_bars(wh: Warehouse, feed: DataFrame) -> LoadReport:
    good, bad = split_bad_bars(feed)
    rejected = wh.quarantine("raw_stock_prices", bad)
    appended = wh.raw_prices().append_new(first_landed_bars(good).select(*BAR_COLUMNS))
    return LoadReport("raw_stock_prices", appended, rejected)


def load_bar_files(wh: Warehouse, files: DataFrame) -> LoadReport:
    """Add the bars of delivered CSV and JSON files to the raw price table; what can't be read is kept with its ``file_id``."""
    bars, bad_bars, bad_files = parse_bar_files(files)
    rejected = wh.quarantine("bar_file_rows", bad_bars) + wh.quarantine("bar_files", bad_files)
    return LoadReport("raw_stock_prices", wh.raw_prices().append_new(first_delivered_bars(bars)), rejected)


def load_fact_bars(wh: Warehouse, feed: DataFrame, companies: DataFrame) -> LoadReport:
    good, _ = split_bad_bars(feed)
    bars = first_landed_bars(good)
    unknown = wh.quarantine("fact_stock_prices", unknown_companies(bars, companies))
    appended = wh.fact_prices().append_new(known_companies(bars, companies).select(*BAR_COLUMNS))
    return LoadReport("fact_stock_prices", appended, unknown)


def load_macro(wh: Warehouse, obs: DataFrame, start=None, end=None) -> LoadReport:
    appended = wh.macro().append_new(clean_macro(obs, start, end))
    return LoadReport("fact_macro_indicators", appended)


def load_statements(wh: Warehouse, payloads: DataFrame, companies: DataFrame) -> LoadReport:
    elements, rejected = parse_statements(payloads)
    n_rejected = wh.quarantine("fact_financials", rejected)
    rows = first_fetched_statements(known_companies(elements, companies))
    appended = wh.financials().append_new(rows)
    return LoadReport("fact_financials", appended, n_rejected)


def date_attributes(dates: DataFrame) -> DataFrame:
    """Calendar attributes of each date; day_of_week counts from Monday = 0."""
    d = F.col("date")
    dow = F.weekday(d)
    return dates.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week"),
        (dow >= 5).alias("is_weekend"),
    )


def load_dim_date(wh: Warehouse, bars: DataFrame) -> LoadReport:
    appended = wh.dim_date().append_new(date_attributes(bars.select("date").distinct()))
    return LoadReport("dim_date", appended)


def load_dim_company(wh: Warehouse, companies: DataFrame, bars: DataFrame | None = None) -> LoadReport:
    """The seed rows first, then every traded ticker that has no company row, with
    NULL attributes. Present tickers are never added twice or overwritten."""
    dim = wh.dim_company()
    seed = companies.dropDuplicates(["ticker"])
    appended = dim.append_new(seed)
    if bars is not None:
        traded = bars.select("ticker").distinct()
        extra = traded.select(
            "ticker",
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.DIM_COMPANY.fields if f.name != "ticker"],
        )
        appended += dim.append_new(extra)
    return LoadReport("dim_company", appended)
