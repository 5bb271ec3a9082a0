"""Reports over the prediction log: newest scores, rankings, hit rates and outcomes.

Input is the deduplicated log (``sources.cleaning.dedupe_predictions``). Per-ticker
top-k uses ``row_number`` over a ticker window, which Spark plans as a
``WindowGroupLimit`` below the shuffle; table-wide "newest date" uses a one-row
aggregate joined back, never a driver-side value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitylake.functions.columns import safe_div
from equitylake.operators.labels import CLASSES

PROB_COLUMNS = ["predicted_probs_buy", "predicted_probs_hold", "predicted_probs_sell"]


def _newest_first() -> Window:
    return Window.partitionBy("ticker").orderBy(F.desc("prediction_date"), F.desc("model_version"))


def latest_prediction(preds: DataFrame) -> DataFrame:
    """Each ticker's own newest prediction (ties to the greater model_version)."""
    return (
        preds.withColumn("__rn", F.row_number().over(_newest_first()))
        .where(F.col("__rn") == 1)
        .select("ticker", "prediction_date", "predicted_label", "confidence", *PROB_COLUMNS, "model_version")
    )


def prediction_history(preds: DataFrame, n: int = 30) -> DataFrame:
    """Each ticker's newest n predictions, rank 1 the newest."""
    return (
        preds.withColumn("rank", F.row_number().over(_newest_first()))
        .where(F.col("rank") <= n)
        .select(
            "ticker", "prediction_date", "model_version", "rank", "predicted_label", "confidence", *PROB_COLUMNS
        )
    )


def at_newest_date(preds: DataFrame, date_col: str = "prediction_date") -> DataFrame:
    """Rows at the table-wide greatest date (a one-row aggregate, broadcast back)."""
    newest = preds.agg(F.max(date_col).alias(date_col))
    return preds.join(F.broadcast(newest), date_col, "left_semi")


def _with_confidence_rank(day: DataFrame) -> DataFrame:
    """Add ``rank`` by falling confidence to the predictions of one date. Rows are ranked within
    steps of a thousandth, in parallel; a step's rank starts after all rows of higher steps."""
    day = day.withColumn("__step", F.round("confidence", 3))
    sizes = day.groupBy(F.col("__step").alias("__at")).agg(F.count(F.lit(1)).alias("__n"))
    above = sizes.select("__at", (F.sum("__n").over(Window.orderBy(F.desc("__at"))) - F.col("__n")).alias("__above"))
    within = F.row_number().over(Window.partitionBy("__step").orderBy(F.desc("confidence"), "ticker", "model_version"))
    ranked = day.join(above, F.col("__step").eqNullSafe(F.col("__at"))).withColumn("rank", (within + F.col("__above")).cast("int"))
    return ranked.drop("__step", "__at", "__above")


def prediction_leaderboard(preds: DataFrame, ticker: str | None = None) -> DataFrame:
    """Predictions on the table-wide newest date ranked by confidence. The optional
    ticker filter is applied after the date is fixed and after ranking."""
    day = _with_confidence_rank(at_newest_date(preds))
    if ticker is not None:
        day = day.where(F.col("ticker") == ticker)
    return day.select(
        "ticker", "model_version", "prediction_date", "rank", "predicted_label", "confidence", *PROB_COLUMNS
    )


def actionable_predictions(preds: DataFrame, day=None, min_confidence: float | None = 0.6) -> DataFrame:
    """Predictions of one date (default the newest) above a confidence, ranked."""
    rows = at_newest_date(preds) if day is None else preds.where(F.col("prediction_date") == F.lit(day).cast("date"))
    if min_confidence is not None:
        rows = rows.where(F.col("confidence") > min_confidence)
    return _with_confidence_rank(rows).select(
        "ticker", "model_version", "predicted_label", "confidence", "rank"
    )


def confidence_timeline(preds: DataFrame, as_of=None, days: int = 60) -> DataFrame:
    """Predictions dated on or after ``as_of - days`` (no upper bound), oldest first per ticker.
    ``as_of`` defaults to the table's newest prediction date."""
    if as_of is None:
        bound = preds.agg(F.date_sub(F.max("prediction_date"), days).alias("__from"))
        rows = preds.join(F.broadcast(bound), F.col("prediction_date") >= F.col("__from")).drop("__from")
    else:
        rows = preds.where(F.col("prediction_date") >= F.date_sub(F.lit(as_of).cast("date"), days))
    w = Window.partitionBy("ticker").orderBy("prediction_date", "model_version")
    return rows.select(
        "ticker", "prediction_date", "model_version", "predicted_label", "confidence",
        F.row_number().over(w).alias("seq"),
    )


def probability_breakdown(preds: DataFrame) -> DataFrame:
    """Each ticker's newest prediction as one row per class."""
    latest = latest_prediction(preds)
    return latest.select(
        "ticker",
        "prediction_date",
        "model_version",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("class"), F.col(p).alias("probability"))
                    for c, p in zip(CLASSES, PROB_COLUMNS)
                ]
            )
        ).alias("p"),
    ).select("ticker", F.col("p.class").alias("class"), F.col("p.probability").alias("probability"), "prediction_date", "model_version")


def format_percent(p: Column | str) -> Column:
    """A probability as percent text with one decimal: 4-place decimal, times 100,
    half-to-even to one decimal, then '%' (0.1234 -> '12.3%', 1 -> '100.0%')."""
    p = F.col(p) if isinstance(p, str) else p
    exact = F.round(p.cast("decimal(20,10)"), 4) * F.lit(100)
    return F.concat(F.bround(exact, 1).cast("decimal(10,1)").cast("string"), F.lit("%"))


def format_probabilities(preds: DataFrame) -> DataFrame:
    return preds.select(
        "ticker", "prediction_date", "model_version",
        format_percent("predicted_probs_buy").alias("buy_pct"),
        format_percent("predicted_probs_hold").alias("hold_pct"),
        format_percent("predicted_probs_sell").alias("sell_pct"),
        format_percent("confidence").alias("confidence_pct"),
    )


def prediction_records_json(preds: DataFrame) -> DataFrame:
    """Each prediction as a JSON record with the serving API's eight fields."""
    record = F.to_json(
        F.struct(
            "ticker",
            F.date_format("prediction_date", "yyyy-MM-dd").alias("prediction_date"),
            "predicted_label", "confidence", *PROB_COLUMNS, "model_version",
        )
    )
    return preds.select("ticker", "prediction_date", "model_version", record.alias("record"))


# ---------------------------------------------------------------- hit rates


def with_outcome(preds: DataFrame) -> DataFrame:
    return preds.where(F.col("actual_label").isNotNull())


def accuracy_overall(preds: DataFrame) -> DataFrame:
    rows = with_outcome(preds)
    return rows.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_correct")).alias("correct")
    ).select("total", "correct", safe_div("correct", "total").alias("accuracy"))


def accuracy_by_label(preds: DataFrame) -> DataFrame:
    rows = with_outcome(preds)
    agg = rows.groupBy("predicted_label").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(F.col("is_correct")).alias("correct"),
        F.count("is_correct").alias("evaluated"),
    )
    pct = F.round((F.col("correct") * F.lit(100)).cast("decimal(30,10)") / F.col("predictions"), 1).cast("double")
    return agg.select(
        "predicted_label", "predictions", "correct", "evaluated",
        safe_div("correct", "evaluated").alias("accuracy"), pct.alias("accuracy_pct"),
    )


def confusion_counts(scored: DataFrame, group: str | None, actual: str, predicted: str) -> DataFrame:
    """Counts of actual by predicted class, the 3x3 grid complete (zeros included),
    per value of ``group`` when given."""
    g = group or "__all"
    if group is None:
        scored = scored.withColumn(g, F.lit(1))
    counts = scored.groupBy(g, actual, predicted).agg(F.count(F.lit(1)).alias("count"))
    cells = F.array(*[F.struct(F.lit(a).alias(actual), F.lit(p).alias(predicted)) for a in CLASSES for p in CLASSES])
    grid = scored.select(g).distinct().select(g, F.explode(cells).alias("c")).select(g, f"c.{actual}", f"c.{predicted}")
    out = grid.join(counts, [g, actual, predicted], "left").select(
        g, actual, predicted, F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )
    return out if group else out.drop(g)


def confusion_matrix(preds: DataFrame) -> DataFrame:
    return confusion_counts(with_outcome(preds), "model_version", "actual_label", "predicted_label")


def classification_report_from_counts(cm: DataFrame, group: str | None, actual: str, predicted: str) -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted means and
    accuracy, from a complete confusion grid; a zero denominator gives 0."""
    if group is None:
        cm = cm.withColumn("__all", F.lit(1))
    keys = [group or "__all"]
    tp = F.sum(F.when(F.col(actual) == F.col(predicted), F.col("count")).otherwise(0))
    per_pred = cm.groupBy(*keys, F.col(predicted).alias("class")).agg(F.sum("count").alias("pred_n"))
    per_act = cm.groupBy(*keys, F.col(actual).alias("class")).agg(
        F.sum("count").alias("support"), tp.alias("tp")
    )
    per = per_act.join(per_pred, [*keys, "class"])
    zero = F.lit(0.0)
    per = per.select(
        *keys, "class", "support",
        F.coalesce(safe_div("tp", "pred_n"), zero).alias("precision"),
        F.coalesce(safe_div("tp", "support"), zero).alias("recall"),
    ).withColumn(
        "f1",
        F.coalesce(
            safe_div(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), zero
        ),
    )
    total = F.sum("support")
    summary = per.groupBy(*keys).agg(
        F.avg("precision").alias("m_p"), F.avg("recall").alias("m_r"), F.avg("f1").alias("m_f"),
        F.coalesce(safe_div(F.sum(F.col("precision") * F.col("support")), total), zero).alias("w_p"),
        F.coalesce(safe_div(F.sum(F.col("recall") * F.col("support")), total), zero).alias("w_r"),
        F.coalesce(safe_div(F.sum(F.col("f1") * F.col("support")), total), zero).alias("w_f"),
        total.alias("n"),
    )
    correct = cm.groupBy(*keys).agg(tp.alias("correct"))
    summary = summary.join(correct, keys)
    null = F.lit(None).cast("double")
    extra = summary.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.lit("macro avg").alias("class"), F.col("m_p").alias("precision"), F.col("m_r").alias("recall"), F.col("m_f").alias("f1"), F.col("n").alias("support")),
                F.struct(F.lit("weighted avg").alias("class"), F.col("w_p").alias("precision"), F.col("w_r").alias("recall"), F.col("w_f").alias("f1"), F.col("n").alias("support")),
                F.struct(F.lit("accuracy").alias("class"), null.alias("precision"), null.alias("recall"), F.coalesce(safe_div("correct", "n"), zero).alias("f1"), F.col("n").alias("support")),
            )
        ).alias("r"),
    ).select(*keys, "r.class", "r.precision", "r.recall", "r.f1", "r.support")
    out = per.select(*keys, "class", "precision", "recall", "f1", "support").unionByName(extra).withColumn(
        "support", F.col("support").cast("bigint")
    )
    return out if group else out.drop("__all")


def classification_report(preds: DataFrame) -> DataFrame:
    cm = confusion_matrix(preds)
    return classification_report_from_counts(cm, "model_version", "actual_label", "predicted_label")


def backfill_outcomes(preds: DataFrame, labels: DataFrame) -> DataFrame:
    """Fill actual_label, actual_return and is_correct from valid labels of the same
    ticker and date; unmatched predictions keep their stored outcome."""
    fr = [c for c in labels.columns if c.startswith("forward_return_")][0]
    valid = labels.where("is_valid").select(
        "ticker", F.col("date").alias("prediction_date"), F.col("label").alias("__label"), F.col(fr).alias("__ret")
    )
    joined = preds.join(valid, ["ticker", "prediction_date"], "left")
    matched = F.col("__label").isNotNull()
    return joined.withColumns(
        {
            "actual_label": F.when(matched, F.col("__label")).otherwise(F.col("actual_label")),
            "actual_return": F.when(matched, F.col("__ret")).otherwise(F.col("actual_return")),
            "is_correct": F.when(matched, F.col("predicted_label") == F.col("__label")).otherwise(F.col("is_correct")),
        }
    ).drop("__label", "__ret")
