"""Exponential moving averages as plain window sums.

Spark has no recursive window function. Both EMA forms are linear in the inputs:

* recursive (``y1 = x1``, ``yt = d*y(t-1) + a*xt``):  ``yt = a*Nt + d**t * x1``
* bias-adjusted (weights ``d**i`` normalised):       ``yt = a*Nt / (1 - d**t)``

with ``a = 2/(span+1)``, ``d = 1 - a`` and ``Nt = sum_i d**(t-i) * xi``. ``Nt`` is a
running sum, but ``d**-i`` overflows a double on long histories, so rows are cut
into blocks of ``K`` rows with ``d**K`` below double precision. Within block ``b``
row ``t`` has offset ``j`` and ``u = x * d**-j``; then

    Nt = d**j * (running sum of u in block b  +  d**K * total of u in block b-1)

Older blocks weigh less than one unit in the last place and drop out. Everything
is a window aggregate on the ticker partitioning, so it stays in the JVM and
needs no extra shuffle. All EMA windows order rows by (block, date), which is the
same physical order as by date, so any number of EMAs (and EMAs of EMAs, such as
a MACD signal line) share one sort; ``with_blocks`` adds the row number and block
columns once, in the plain date-ordered pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Weights below this share of the newest weight no longer change a double sum.
_NEGLIGIBLE = 1e-17
# Keep d**-K far from the double overflow near 1e308.
_MAX_LOG_SCALE = 600.0

RN, BLK, OFF = "__ema_rn", "__ema_blk", "__ema_off"


def _decay(span: float) -> float:
    if span <= 1:
        raise ValueError("EMA span must be greater than 1")
    return 1.0 - 2.0 / (span + 1.0)


def block_length(spans) -> int:
    """Rows per rescaling block valid for every span in ``spans``."""
    d_max = max(_decay(s) for s in spans)
    d_min = min(_decay(s) for s in spans)
    k = math.ceil(math.log(_NEGLIGIBLE) / math.log(d_max))
    if k * -math.log(d_min) > _MAX_LOG_SCALE:
        raise ValueError("spans too far apart for one block length; compute them in separate calls")
    return k


def with_blocks(df: DataFrame, spans, entity: str = "ticker", order: str = "date") -> DataFrame:
    """Add the row number, block and in-block offset columns used by ``with_ema``."""
    k = block_length(spans)
    w = Window.partitionBy(entity).orderBy(order)
    out = df.withColumn(RN, F.row_number().over(w))
    return out.withColumns({BLK: F.floor((F.col(RN) - 1) / F.lit(k)), OFF: (F.col(RN) - 1) % F.lit(k)}).withColumn(
        "__ema_k", F.lit(k)
    )


def drop_blocks(df: DataFrame) -> DataFrame:
    return df.drop(RN, BLK, OFF, "__ema_k")


def with_ema(
    df: DataFrame,
    source: str,
    outputs: dict[str, float],
    adjust: bool,
    entity: str = "ticker",
    order: str = "date",
) -> DataFrame:
    """Add one EMA column per ``{name: span}`` over ``source``, per entity in ``order``.

    ``adjust=True`` gives the bias-adjusted weighted mean, ``False`` the recursion
    seeded with the first value. The source column must be non-null. Block columns
    from ``with_blocks`` are used when present (their block length must suit these
    spans), otherwise they are added and dropped again.
    """
    own_blocks = RN not in df.columns
    if own_blocks:
        df = with_blocks(df, list(outputs.values()), entity, order)
    in_block = Window.partitionBy(entity, BLK).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    prev_block = Window.partitionBy(entity).orderBy(BLK).rangeBetween(-1, -1)
    seed_w = Window.partitionBy(entity).orderBy(BLK, order).rowsBetween(Window.unboundedPreceding, 0)
    scaled, helpers = {}, []
    for name, span in outputs.items():
        d = _decay(span)
        scaled[f"__u_{name}"] = F.col(source) * F.pow(F.lit(d), -F.col(OFF))
    out = df.withColumns(scaled)
    helpers += list(scaled)
    sums = {}
    for name in outputs:
        u = F.col(f"__u_{name}")
        sums[f"__s_{name}"] = F.sum(u).over(in_block)
        sums[f"__t_{name}"] = F.coalesce(F.sum(u).over(prev_block), F.lit(0.0))
    if not adjust:
        sums[f"__first_{source}"] = F.first(F.col(source)).over(seed_w)
    out = out.withColumns(sums)
    helpers += list(sums)
    results = {}
    for name, span in outputs.items():
        d = _decay(span)
        a = 1.0 - d
        blk_k = F.col("__ema_k")
        n_t = F.pow(F.lit(d), F.col(OFF)) * (F.col(f"__s_{name}") + F.pow(F.lit(d), blk_k) * F.col(f"__t_{name}"))
        d_t = F.pow(F.lit(d), F.col(RN))
        if adjust:
            results[name] = n_t / ((F.lit(1.0) - d_t) / F.lit(a))
        else:
            results[name] = F.lit(a) * n_t + d_t * F.col(f"__first_{source}")
    out = out.withColumns(results).drop(*helpers)
    if own_blocks:
        out = drop_blocks(out)
    return out
