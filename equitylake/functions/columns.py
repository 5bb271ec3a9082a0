"""Column expressions shared by the operators.

All of them stay inside the JVM (built-in functions only), so they take part in
whole-stage code generation and never cross into Python.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: ColumnOrName) -> Column:
    """The value, or NULL for NaN and +/-infinity; -0.0 becomes 0.0."""
    c = col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c + F.lit(0.0))


def safe_div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a / b as a double, NULL when b is 0 or either side is NULL (never +/-inf or an error)."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def ratio_change(x: ColumnOrName, base: ColumnOrName) -> Column:
    """x / base - 1, NULL where base is 0 or either is NULL."""
    return safe_div(x, base) - F.lit(1.0)


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def series_window(entity: str = "ticker", order: str | list[str] = "date") -> WindowSpec:
    """One entity's rows in time order; all per-ticker windows derive from this spec so
    they share one exchange and one sort."""
    order_cols = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(entity).orderBy(*order_cols)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and up to n - 1 earlier rows."""
    return w.rowsBetween(-(n - 1), 0)


def running(w: WindowSpec) -> WindowSpec:
    """All rows from the first one up to the current one."""
    return w.rowsBetween(Window.unboundedPreceding, 0)


def full_window(agg, x: ColumnOrName, w: WindowSpec, n: int) -> Column:
    """agg(x) over the trailing n rows, NULL unless all n rows hold a non-null x."""
    frame = trailing(w, n)
    return F.when(F.count(col(x)).over(frame) == F.lit(n), agg(col(x)).over(frame))


def partial_window(agg, x: ColumnOrName, w: WindowSpec, n: int) -> Column:
    """agg(x) over the current row and up to n - 1 earlier rows, from the first row."""
    return agg(col(x)).over(trailing(w, n))


def with_long_means(df: DataFrame, x: str, w: WindowSpec, periods: dict[str, int], full: bool, shortest: int = 10) -> DataFrame:
    """Add moving means of ``x`` over many rows, one per ``{name: rows}``; each number is a multiple of ``shortest``.

    A moving frame adds up all its rows again for each row. Here only the shortest frame does, and a longer
    one adds the sums of a shorter one taken that many rows apart. ``full`` gives NULL unless every row of
    the frame holds a value; otherwise the values in reach count."""
    first = (full_window if full else partial_window)(F.sum, F.col(x).cast("double"), w, shortest)
    sums = {"sum": first} if full else {"sum": F.coalesce(first, F.lit(0.0)), "known": partial_window(F.count, x, w, shortest)}
    df, lengths = df.withColumns({f"__{part}_{shortest}": c for part, c in sums.items()}), [shortest]
    for n in sorted(set(periods.values()) - {shortest}):
        step = max(m for m in lengths if n % m == 0)
        longer = {}
        for part in sums:
            c = f"__{part}_{step}"
            earlier = [F.lag(c, i).over(w) if full else F.lag(c, i, 0).over(w) for i in range(step, n, step)]
            longer[f"__{part}_{n}"] = reduce(add, earlier, F.col(c))
        df, lengths = df.withColumns(longer), [*lengths, n]
    means = {name: F.col(f"__sum_{n}") / F.lit(n) if full else safe_div(f"__sum_{n}", f"__known_{n}") for name, n in periods.items()}
    return df.withColumns(means).drop(*[f"__{part}_{n}" for part in sums for n in lengths])


def pct_change(x: ColumnOrName, w: WindowSpec, n: int = 1) -> Column:
    """x / (x n rows earlier) - 1, NULL on the first n rows and on a zero or NULL base."""
    return ratio_change(x, F.lag(col(x), n).over(w))


def off_tie_round(c: ColumnOrName, digits: int = 6) -> Column:
    """Round away from binary ties, so engines that add in different orders agree."""
    scale = float(10**digits)
    return F.floor(col(c) * F.lit(scale) + F.lit(0.501)) / F.lit(scale)
