"""Feature sets assembled from the indicator, macro and fundamental operators.

Technical and macro columns are computed on one frame of bars, so all their
windows share a single shuffle by ticker; the broadcast joins of macro values
happen before that shuffle, on the scan side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitylake.operators import indicators as ind
from equitylake.operators.fundamentals import FUNDAMENTALS, VALUATION, fundamental_features, valuation_features
from equitylake.operators.macro import MACRO_V1, MACRO_V2, with_macro_v1, with_macro_v2

FEATURES_V1 = ind.TECHNICAL_V1 + MACRO_V1 + FUNDAMENTALS


def technical_with_macro_v1(bars: DataFrame, macro: DataFrame, carry_on: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """technical_features and macro_features side by side, one row per bar, and the bars' columns ``keep``."""
    out = ind.technical_v1_columns(with_macro_v1(bars, macro, carry_on))
    return out.select("ticker", "date", *ind.TECHNICAL_V1, *MACRO_V1, *keep)


def with_history(rows: DataFrame, table: DataFrame, columns: list[str], matches: Callable[[Column], Column]) -> DataFrame:
    """Rows left joined to those rows of their ticker in ``table`` for which ``matches`` holds, one row per match.

    ``table`` has few rows a ticker, which are gathered into one; so the join is by ticker alone and wide
    rows stay in the partitions and order that their windows gave them."""
    history = table.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.collect_list(F.struct(*columns)).alias("__history"))
    found = rows.join(history, "ticker", "left").withColumn("__history", F.filter("__history", matches))
    return found.select(*rows.columns, F.explode_outer("__history").alias("__match")).select(*rows.columns, "__match.*")


def as_of_statement(rows: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Each row with the newest fundamentals of its ticker dated on or before it. Both sides go
    through one window by ticker, so no pairs of rows and statements are formed."""
    known = fundamentals.select("ticker", "date", F.struct(*FUNDAMENTALS, F.col("date").alias("statement_date")).alias("__known"))
    both = rows.withColumn("__row", F.lit(True)).unionByName(known, allowMissingColumns=True)
    newest = F.last("__known", ignorenulls=True).over(Window.partitionBy("ticker").orderBy("date").rangeBetween(Window.unboundedPreceding, 0))
    return both.withColumn("__known", newest).where("__row").select(*rows.columns, "__known.*")


def feature_matrix(
    bars: DataFrame, macro: DataFrame, statements: DataFrame, point_in_time: bool = False, carry_on: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The 26 first-generation features per bar: technical and macro columns, left
    joined to every fundamentals row of the same ticker and calendar month (a month
    with two statements repeats the bar). Keeps the statement date for tie-breaks
    as ``statement_date``.

    The month join shows a statement to bars up to a month before its date. With
    ``point_in_time`` each bar has the newest statement dated on or before it instead, once.
    ``carry_on`` keeps macro levels after their last observation; ``keep`` names further columns of the bars."""
    if point_in_time:
        return as_of_statement(technical_with_macro_v1(bars, macro, carry_on, keep), fundamental_features(statements))
    rows = technical_with_macro_v1(bars, macro, carry_on, keep)
    fund = fundamental_features(statements).withColumnRenamed("date", "statement_date")
    same_month = lambda known: F.trunc(known["statement_date"], "month") == F.trunc("date", "month")
    return with_history(rows, fund, [*FUNDAMENTALS, "statement_date"], same_month).select(
        "ticker", "date", *ind.TECHNICAL_V1, *MACRO_V1, *FUNDAMENTALS, "statement_date", *keep
    )


def technical_with_macro_v2(bars: DataFrame, macro: DataFrame, names: dict[str, str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Second-generation technical and macro columns on one frame, one row per bar, and the bars' columns ``keep``."""
    out = ind.technical_v2_columns(with_macro_v2(bars, macro, names))
    return out.select("ticker", "date", "open", "high", "low", "close", "volume", *ind.TECHNICAL_V2, *MACRO_V2, *keep)


def all_features(bars: DataFrame, macro: DataFrame, snapshots: DataFrame, tickers: list[str] | None = None) -> DataFrame:
    """Second-generation technical, macro and valuation features for the given
    tickers (all by default). Ticker filters go before the windows: a ticker's
    features depend only on its own rows."""
    if tickers is not None:
        bars = bars.where(F.col("ticker").isin(list(tickers)))
    feats = technical_with_macro_v2(bars, macro)
    vals = snapshots.dropDuplicates()
    if tickers is not None:
        vals = vals.where(F.col("ticker").isin(list(tickers)))
    vals = vals.withColumnRenamed("date", "__valued")
    found = with_history(feats, vals, ["__valued", *VALUATION], lambda known: known["__valued"] == F.col("date"))
    return found.select(*feats.columns, *VALUATION)


__all__ = [
    "FEATURES_V1", "feature_matrix", "technical_with_macro_v1", "technical_with_macro_v2", "all_features",
    "valuation_features",
]
