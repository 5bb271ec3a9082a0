"""Cleaning of landed rows into warehouse rows.

Every function returns a pair where that is useful: the rows that pass and a
quarantine frame of the rows that do not, so a loader can count or store rejects.
Deduplication uses a hash aggregate on the natural key with the winner chosen as
the minimum of an ordered struct; Spark combines partial minima map-side, so a
key re-sent many times (the market index arrives in every run) collapses before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from equitylake.functions.columns import finite, utc_date
from equitylake.sources.schemas import STATEMENT_ELEMENT

PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]
BAR_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume"]

# Provider series ids and the indicator names the warehouse stores them under.
MACRO_SERIES = {
    "GDP": "GDP",
    "UNRATE": "UNRATE",
    "CPIAUCSL": "CPI",
    "FEDFUNDS": "INTEREST_RATE",
    "DCOILWTICO": "OIL_PRICE",
}


def normalize_ticker(c: Column | str) -> Column:
    """Symbols as stored: surrounding white space removed, upper case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def _bad_price(c: str) -> Column:
    x = F.col(c)
    return x.isNull() | (F.isnan(x) if c != "volume" else F.lit(False))


def split_bad_bars(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable bar rows with normalised tickers, rows with a null or NaN price or volume)."""
    bad = F.lit(False)
    for c in PRICE_COLUMNS:
        bad = bad | _bad_price(c)
    feed = feed.withColumn("ticker", normalize_ticker("ticker"))
    return feed.where(~bad), feed.where(bad)


def first_landed_bars(feed: DataFrame) -> DataFrame:
    """One row per (ticker, date): earliest received_at, then lowest batch_id, then the
    smallest prices in column order. Later restatements are ignored."""
    win = F.min(F.struct("received_at", "batch_id", *PRICE_COLUMNS)).alias("w")
    return feed.groupBy("ticker", "date").agg(win).select(
        "ticker", "date", *[F.col(f"w.{c}").alias(c) for c in PRICE_COLUMNS]
    )


def clean_bars(feed: DataFrame) -> DataFrame:
    """The warehouse's bar rows from a landed bar feed."""
    good, _ = split_bad_bars(feed)
    return first_landed_bars(good)


def macro_vintages(obs: DataFrame) -> DataFrame:
    """Every published value of a mapped series: UTC date, indicator, value (not null or NaN)
    and received_at."""
    mapping = F.create_map(*[F.lit(x) for kv in MACRO_SERIES.items() for x in kv])
    return (
        obs.where(F.col("series_id").isin(list(MACRO_SERIES)))
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
        .select(
            utc_date("observed_at").alias("date"),
            mapping[F.col("series_id")].alias("indicator"),
            "value",
            "received_at",
        )
    )


def clean_macro(obs: DataFrame, start=None, end=None) -> DataFrame:
    """Long (date, indicator, value) rows: the earliest published vintage per (date,
    indicator), then the smaller value."""
    rows = macro_vintages(obs)
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(end).cast("date"))
    return (
        rows.groupBy("date", "indicator")
        .agg(F.min(F.struct("received_at", "value")).alias("w"))
        .select("date", "indicator", F.col("w.value").alias("value"))
    )


def _number(c: Column) -> Column:
    return finite(c.try_cast("double"))


def parse_statements(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(statement elements, rejected fetches).

    A fetch counts only with status 200 and a payload that is a JSON array. Each
    element gives ticker (the fetch's symbol, normalised), date, revenue,
    net_income and eps; elements with any of them missing or unparsable are dropped.
    Elements keep fetched_at, fetch_id and their array position for ranking.
    """
    ok = (F.col("status") == 200) & F.json_array_length("payload").isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    accepted = payloads.where(ok)
    rejected = payloads.where(~ok)
    elems = accepted.select(
        normalize_ticker("symbol").alias("ticker"),
        "fetched_at",
        "fetch_id",
        F.posexplode(F.from_json("payload", ArrayType(STATEMENT_ELEMENT))).alias("pos", "e"),
    )
    rows = elems.select(
        "ticker",
        F.try_to_timestamp(F.col("e.date"), F.lit("yyyy-MM-dd")).cast("date").alias("date"),
        _number(F.col("e.revenue")).alias("revenue"),
        _number(F.col("e.netIncome")).alias("net_income"),
        _number(F.col("e.eps")).alias("eps"),
        "fetched_at",
        "fetch_id",
        "pos",
    ).dropna(subset=["ticker", "date", "revenue", "net_income", "eps"])
    return rows, rejected


def first_fetched_statements(elements: DataFrame) -> DataFrame:
    """One statement per (ticker, date): earliest fetched_at, then lowest fetch_id, then
    the first element in array order."""
    win = F.min(F.struct("fetched_at", "fetch_id", "pos", "revenue", "net_income", "eps")).alias("w")
    return elements.groupBy("ticker", "date").agg(win).select(
        "ticker", "date", F.col("w.revenue").alias("revenue"),
        F.col("w.net_income").alias("net_income"), F.col("w.eps").alias("eps"),
    )


def known_companies(df: DataFrame, companies: DataFrame, key: str = "ticker") -> DataFrame:
    """Rows whose ticker is a company ticker (semi join; the company dimension is small
    and deduplicated before the join, so Spark may broadcast it when the
    auto-broadcast threshold allows)."""
    dim = companies.select(F.col("ticker").alias(key)).where(F.col(key).isNotNull()).distinct()
    return df.join(dim, key, "left_semi")


def unknown_companies(df: DataFrame, companies: DataFrame, key: str = "ticker") -> DataFrame:
    dim = companies.select(F.col("ticker").alias(key)).where(F.col(key).isNotNull()).distinct()
    return df.join(dim, key, "left_anti")


def dedupe_predictions(log: DataFrame) -> DataFrame:
    """The prediction log as the reports see it: exact repeats once, and per
    (ticker, prediction_date, model_version) the row with the latest created_at,
    then the highest confidence."""
    rest = [
        "created_at", "confidence", "predicted_label", "predicted_probs_buy", "predicted_probs_hold",
        "predicted_probs_sell", "prediction_horizon_days", "actual_label", "actual_return", "is_correct",
    ]
    return (
        log.groupBy("ticker", "prediction_date", "model_version")
        .agg(F.max(F.struct(*rest)).alias("w"))
        .select("ticker", "prediction_date", "model_version", *[F.col(f"w.{c}").alias(c) for c in rest])
    )
