"""Warehouse jobs: load, refresh, rewrite and export tables.

Each job works in a fresh folder of its own under the session's shared folder
(``equitylake.session.new_run_dir``), loads into empty tables there and returns
what it stored, read back from storage.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from equitylake.operators.predictions import backfill_outcomes
from equitylake.plans import inputs
from equitylake.session import new_run_dir
from equitylake.sources.cleaning import dedupe_predictions
from equitylake.sources.landed import read_landed
from equitylake.sources.schemas import BARS, FACT_PREDICTIONS
from equitylake.operators.labels import forward_labels
from equitylake.warehouse import feature_store as fs
from equitylake.warehouse import loaders as ld
from equitylake.warehouse.tables import ParquetTable, counted

PREDICTION_KEY = ["ticker", "prediction_date", "model_version"]


def _warehouse(spark: SparkSession, name: str) -> ld.Warehouse:
    return ld.Warehouse(spark, new_run_dir(spark, name))


def ingest_raw_bars(spark: SparkSession, base: str) -> DataFrame:
    wh = _warehouse(spark, "ingest_raw_bars")
    ld.load_raw_bars(wh, read_landed(spark, base, "bar_feed"))
    return wh.raw_prices().read()


def ingest_bar_files(spark: SparkSession, base: str) -> DataFrame:
    wh = _warehouse(spark, "ingest_bar_files")
    ld.load_bar_files(wh, read_landed(spark, base, "bar_files"))
    return wh.raw_prices().read()


def ingest_fact_bars(spark: SparkSession, base: str) -> DataFrame:
    wh = _warehouse(spark, "ingest_fact_bars")
    ld.load_fact_bars(wh, read_landed(spark, base, "bar_feed"), inputs.companies(spark, base))
    return wh.fact_prices().read()


def ingest_macro(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    wh = _warehouse(spark, "ingest_macro")
    ld.load_macro(wh, read_landed(spark, base, "macro_obs"), start, end)
    return wh.macro().read()


def ingest_statements(spark: SparkSession, base: str) -> DataFrame:
    wh = _warehouse(spark, "ingest_statements")
    ld.load_statements(wh, read_landed(spark, base, "statement_payloads"), inputs.companies(spark, base))
    return wh.financials().read()


def load_date_dimension(spark: SparkSession, base: str) -> DataFrame:
    wh = _warehouse(spark, "load_date_dimension")
    ld.load_dim_date(wh, inputs.bars(spark, base))
    return wh.dim_date().read()


def load_company_dimension(spark: SparkSession, base: str) -> DataFrame:
    wh = _warehouse(spark, "load_company_dimension")
    ld.load_dim_company(wh, inputs.companies(spark, base), inputs.bars(spark, base))
    return wh.dim_company().read()


def refresh_feature_store(spark: SparkSession, base: str, tickers: list[str] | None = None) -> DataFrame:
    wh = _warehouse(spark, "refresh_feature_store")
    fs.refresh_features(wh, inputs.bars(spark, base), inputs.macro(spark, base), inputs.statements(spark, base), tickers)
    return fs.stored_counts(wh)


def _by_delivery(feed: DataFrame, path: str) -> list[tuple[datetime, int, DataFrame]]:
    """(received_at, batch_id, landed rows) of every delivery in order of arrival. One pass stores each delivery in a
    folder of its own under ``path``, so that taking one reads no other."""
    key = ["received_at", "batch_id"]
    numbers = feed.select(*key).distinct().dropna().withColumn("delivery", F.row_number().over(Window.orderBy(*key))).persist()
    numbered = feed.join(numbers, key).select(*feed.columns, "delivery")
    numbered.hint("rebalance", F.col("delivery")).write.partitionBy("delivery").parquet(path)
    deliveries = numbers.orderBy("delivery").collect()
    numbers.unpersist()
    stored = feed.sparkSession.read.schema(feed.schema)
    return [(r["received_at"], r["batch_id"], stored.parquet(os.path.join(path, f"delivery={r['delivery']}"))) for r in deliveries]


def incremental_feature_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Take the landed deliveries of bars one by one and keep the feature table up to date after each; report
    what every delivery changed."""
    wh = _warehouse(spark, "incremental_feature_refresh")
    reports = wh.path("reports")
    for arrived, batch, landed in _by_delivery(read_landed(spark, base, "bar_feed"), wh.path("landed")):
        report = fs.refresh_after_delivery(wh, landed)
        report.select(F.lit(arrived).alias("received_at"), F.lit(batch).cast("long").alias("batch_id"), "*").write.mode("append").parquet(reports)
    return spark.read.parquet(reports)


def refresh_labels(spark: SparkSession, base: str) -> DataFrame:
    wh = _warehouse(spark, "refresh_labels")
    fs.refresh_labels(wh, inputs.bars(spark, base))
    return fs.label_table(wh).read()


def write_table_modes(spark: SparkSession, base: str) -> DataFrame:
    """Write the bars to a new table in fail, append, overwrite and fail mode; report
    rows written and rows held after each step (the last step raises, writes nothing)."""
    path = os.path.join(new_run_dir(spark, "write_table_modes"), "bars")
    bars = inputs.bars(spark, base)
    report = []
    for step, mode in enumerate(["errorifexists", "append", "overwrite", "errorifexists"], start=1):
        rows, obs = counted(bars)
        try:
            rows.write.mode(mode).parquet(path)
            written = int(obs.get.get("n", 0))
        except AnalysisException:
            written = None
        held = spark.read.schema(BARS).parquet(path).count()
        report.append((step, "fail" if mode == "errorifexists" else mode, written, held))
    return spark.createDataFrame(report, "step int, mode string, rows_written bigint, rows_after bigint")


# ---------------------------------------------------------------- stored predictions


def _stored_predictions(spark: SparkSession, base: str, name: str) -> ParquetTable:
    table = ParquetTable(spark, os.path.join(new_run_dir(spark, name), "fact_predictions"), _PRED_SCHEMA, PREDICTION_KEY)
    table.write_version(dedupe_predictions(read_landed(spark, base, "prediction_log")).select(*_PRED_SCHEMA.fieldNames()))
    return table


_PRED_SCHEMA = StructType(FACT_PREDICTIONS.fields + [StructField("created_at", TimestampType())])


def _first_match(rows: DataFrame, cond: Column) -> DataFrame:
    """Key of the matching row with the smallest (ticker, prediction_date, model_version)."""
    return rows.where(F.coalesce(cond, F.lit(False))).agg(F.min(F.struct(*PREDICTION_KEY)).alias("k")).select(
        *[F.col(f"k.{c}").alias(c) for c in PREDICTION_KEY]
    ).where(F.col("ticker").isNotNull())


def update_where(spark: SparkSession, base: str, condition: Column | None = None, column: str = "model_version",
                 value=None, many: bool = True) -> DataFrame:
    """Set ``column`` to ``value`` on matching stored predictions (all, or the first by
    key) and rewrite the table; returns how many rows actually changed."""
    table = _stored_predictions(spark, base, "update_where")
    stored = table.read()
    if condition is None:
        newest = stored.agg(F.max("model_version")).first()[0]
        condition, value = F.col("model_version") == F.lit(newest), f"{newest}_relabelled"
    hit = F.coalesce(condition, F.lit(False))
    if not many:
        first = _first_match(stored, condition).withColumn("__hit", F.lit(True))
        marked = stored.join(F.broadcast(first), PREDICTION_KEY, "left").withColumn("__hit", F.coalesce("__hit", F.lit(False)))
    else:
        marked = stored.withColumn("__hit", hit)
    new_val = F.lit(value).cast(dict(stored.dtypes)[column])
    changed_flag = F.col("__hit") & ~F.col(column).eqNullSafe(new_val)
    updated = marked.withColumn("__changed", changed_flag).withColumn(
        column, F.when(F.col("__hit"), new_val).otherwise(F.col(column))
    )
    obs = Observation("changed")
    updated = updated.observe(obs, F.count_if(F.col("__changed")).alias("changed"))
    table.write_version(updated.drop("__hit", "__changed"))
    return spark.createDataFrame([(int(obs.get["changed"]),)], "changed bigint")


def delete_where(spark: SparkSession, base: str, condition: Column | None = None, many: bool = True) -> DataFrame:
    """Delete matching stored predictions (all, or the first by key) by rewriting the
    table without them; a row whose condition is NULL is kept."""
    table = _stored_predictions(spark, base, "delete_where")
    stored = table.read()
    if condition is None:
        cut = stored.agg(F.date_sub(F.max("prediction_date"), 30)).first()[0]
        condition = F.col("prediction_date") < F.lit(cut)
    before = stored.count()
    if many:
        kept = stored.where(~F.coalesce(condition, F.lit(False)))
    else:
        kept = stored.join(F.broadcast(_first_match(stored, condition)), PREDICTION_KEY, "left_anti")
    remaining = table.write_version(kept)
    return spark.createDataFrame([(before - remaining, remaining)], "deleted bigint, remaining bigint")


def backfill_prediction_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite the stored prediction table with outcomes from the current labels."""
    table = _stored_predictions(spark, base, "backfill_prediction_outcomes")
    filled = backfill_outcomes(table.read(), forward_labels(inputs.bars(spark, base)))
    table.write_version(filled)
    return table.read().select(
        "ticker", "prediction_date", "model_version", "predicted_label", "actual_label", "actual_return", "is_correct"
    )


# ---------------------------------------------------------------- documents and SQL


def export_documents(spark: SparkSession, base: str) -> DataFrame:
    """Write five flat JSON collections (one document per row) and count each."""
    from equitylake.operators.indicators import technical_features

    root = new_run_dir(spark, "export_documents")
    wh = ld.Warehouse(spark, os.path.join(root, "warehouse"))
    ld.load_dim_company(wh, inputs.companies(spark, base), inputs.bars(spark, base))
    bars = inputs.bars(spark, base)
    collections = {
        "companies": wh.dim_company().read(),
        "stock_prices": bars,
        "predictions": read_landed(spark, base, "prediction_log").dropDuplicates(),
        "technical_indicators": technical_features(bars),
        "macro_data": inputs.macro(spark, base),
    }
    counts = []
    for name, frame in collections.items():
        rows, obs = counted(frame)
        rows.write.mode("append").option("ignoreNullFields", "false").json(os.path.join(root, "documents", name))
        counts.append((name, int(obs.get.get("n", 0))))
    return spark.createDataFrame(counts, "collection string, documents bigint")


DEFAULT_SQL = (
    "SELECT ticker, count(*) AS bars, min(date) AS first_date, max(date) AS last_date, avg(close) AS avg_close "
    "FROM {bars} WHERE date >= :start AND date < :end GROUP BY ticker"
)


def parameterised_query(spark: SparkSession, base: str, sql: str = DEFAULT_SQL, args: dict | None = None) -> DataFrame:
    """Caller-supplied SQL with bound parameters over the warehouse inputs, referenced
    as ``{bars}``, ``{macro}``, ``{statements}``, ``{predictions}``, ``{companies}``
    and ``{valuation}``; values go in ``args``, never into the text."""
    args = args or {"start": "1900-01-01", "end": "2100-01-01"}
    frames = {
        "bars": inputs.bars(spark, base),
        "macro": inputs.macro(spark, base),
        "statements": inputs.statements(spark, base),
        "predictions": inputs.predictions(spark, base),
        "companies": inputs.companies(spark, base),
        "valuation": inputs.valuation(spark, base),
    }
    used = {k: v for k, v in frames.items() if "{" + k + "}" in sql}
    return spark.sql(sql, args=args, **used)
