"""Constraint checks the storage layer does not enforce: unique keys, required
columns and known tickers, reported as violation counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_key_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number of rows whose key occurs on more than one row (one-row frame)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("violations"))


def null_rows(df: DataFrame, required: list[str]) -> DataFrame:
    cond = F.lit(False)
    for c in required:
        cond = cond | F.col(c).isNull()
    return df.agg(F.count_if(cond).cast("bigint").alias("violations"))


def unknown_ticker_rows(df: DataFrame, companies: DataFrame) -> DataFrame:
    known = companies.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    return df.join(known, "ticker", "left_anti").agg(F.count(F.lit(1)).cast("bigint").alias("violations"))


def check_constraints(tables: dict[str, tuple[DataFrame, list[str], list[str]]], companies: DataFrame) -> DataFrame:
    """``tables`` maps a table name to (frame, key columns, other required columns).
    One row per (table_name, rule) for unique_key, not_null and unknown_ticker."""
    parts = []
    for name, (df, keys, required) in tables.items():
        for rule, frame in (
            ("unique_key", duplicate_key_rows(df, keys)),
            ("not_null", null_rows(df, keys + required)),
            ("unknown_ticker", unknown_ticker_rows(df, companies)),
        ):
            parts.append(frame.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
