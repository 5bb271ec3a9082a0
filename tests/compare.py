"""Row-set comparison of a Spark result with a DuckDB result, with float tolerance."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["bar_feed", "macro_obs", "statement_payloads", "valuation_snapshots", "companies", "prediction_log"]


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(pd.Timestamp(v).date()) if not hasattr(v, "hour") or (v.hour == 0 and v.minute == 0) else str(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x).__name__) if not isinstance(x, (int, float)) else "n", x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, duck_df: pd.DataFrame, keys: list[str], rel: float = 1e-9, abs_tol: float = 1e-9):
    columns = spark_df.columns
    assert list(duck_df.columns) == columns, (list(duck_df.columns), columns)
    left = spark_df.toPandas()
    a = sorted(_rows(left, columns), key=lambda r: tuple(str(r[columns.index(k)]) for k in keys))
    b = sorted(_rows(duck_df, columns), key=lambda r: tuple(str(r[columns.index(k)]) for k in keys))
    assert len(a) == len(b), (len(a), len(b))
    bad = 0
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if x is None or y is None:
                ok = x is None and y is None
            elif isinstance(x, float) or isinstance(y, float):
                ok = math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
            else:
                ok = x == y
            if not ok:
                bad += 1
                if bad < 5:
                    print("mismatch", c, ra, rb)
    assert bad == 0, f"{bad} mismatching values"
