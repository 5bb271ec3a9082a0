"""Training-set, model and scoring jobs over the landed inputs under ``base``.

Fitted models are kept in a model store under the session's shared folder. Within
one application a model fitted for the same inputs and settings is reused, so a
sequence of scoring jobs does not refit it.
"""

from __future__ import annotations

import hashlib
import itertools
import logging
import os
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equitylake.models import boosting as bt
from equitylake.models import bundle as bd
from equitylake.models import classifiers as cl
from equitylake.models import datasets as ds
from equitylake.operators.features import FEATURES_V1, feature_matrix as _feature_matrix, technical_with_macro_v2
from equitylake.operators.predictions import classification_report_from_counts, confusion_counts
from equitylake.plans import inputs
from equitylake.session import new_run_dir, shared_dir
from equitylake.sources.schemas import FACT_PREDICTIONS
from equitylake.warehouse.tables import ParquetTable

log = logging.getLogger(__name__)

CUT = "2024-01-01"
_fitted: dict = {}


def _v1(spark, base, cut=CUT, point_in_time=False) -> DataFrame:
    return ds.training_set_v1(inputs.series(spark, base), inputs.macro(spark, base), inputs.statements(spark, base), cut, point_in_time)


def _v2(spark, base, cut=CUT, valid_only=True) -> DataFrame:
    return ds.training_set_v2(inputs.series(spark, base), inputs.macro(spark, base), cut, valid_only)


def _accuracy(scored: DataFrame) -> float:
    r = scored.agg(F.avg((F.col("label") == F.col("predicted_label")).cast("double")).alias("a")).first()
    return float(r["a"]) if r["a"] is not None else 0.0


def model_store(spark: SparkSession, base: str, generation: str = "v1") -> str:
    """Folder of the bundles trained on one input folder with one generation of features."""
    return os.path.join(shared_dir(spark), "model_store", generation, hashlib.sha256(base.encode()).hexdigest()[:12])


# ---------------------------------------------------------------- data sets and preparation


def impute_median(spark: SparkSession, base: str) -> DataFrame:
    fm = _feature_matrix(inputs.series(spark, base), inputs.macro(spark, base), inputs.statements(spark, base))
    return ds.median_values(fm, FEATURES_V1, exact=True)


def impute_median_approx(spark: SparkSession, base: str) -> DataFrame:
    fm = _feature_matrix(inputs.series(spark, base), inputs.macro(spark, base), inputs.statements(spark, base))
    return ds.median_values(fm, FEATURES_V1, exact=False)


def assemble_training_set(spark: SparkSession, base: str, cut: str = CUT, point_in_time: bool = False) -> DataFrame:
    return _v1(spark, base, cut, point_in_time).drop("statement_date")


def point_in_time_training_set(spark: SparkSession, base: str, cut: str = CUT) -> DataFrame:
    return ds.point_in_time_set(inputs.series(spark, base), inputs.macro(spark, base), inputs.statements(spark, base), cut)


def assemble_training_set_v2(spark: SparkSession, base: str, cut: str = CUT, valid_only: bool = False) -> DataFrame:
    return _v2(spark, base, cut, valid_only)


def encode_labels(spark: SparkSession, base: str) -> DataFrame:
    return ds.encode_labels(_v1(spark, base))


def time_series_folds(spark: SparkSession, base: str, k: int = 5, gap_days: int = 0) -> DataFrame:
    train = _v2(spark, base).where("split = 'train'").select("ticker", "date")
    return ds.time_series_folds(train, k, gap_days).select("fold", "ticker", "date", "role")


def stratified_folds(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> DataFrame:
    train = _v1(spark, base).where("split = 'train'").select("ticker", "date", "label")
    return ds.stratified_folds(train, k, seed).select("ticker", "date", "label", "fold")


def select_top_features(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    train = _v2(spark, base).where("split = 'train'")
    return ds.select_top_features(train, ds.feature_columns(train), k)


# ---------------------------------------------------------------- fitting


def _train_test(spark: SparkSession, base: str, generation: str, cut: str = CUT) -> tuple[DataFrame, DataFrame, list[str]]:
    """Train rows, test rows and feature names."""
    data = _v1(spark, base, cut) if generation == "v1" else _v2(spark, base, cut)
    return data.where("split = 'train'"), data.where("split = 'test'"), FEATURES_V1 if generation == "v1" else ds.feature_columns(data)


def _fitted_model(spark: SparkSession, base: str, generation: str, kind: str, cut: str = CUT) -> tuple[cl.FittedModel, DataFrame]:
    """(model, test rows); the model is fitted once per application."""
    train, test, features = _train_test(spark, base, generation, cut)
    key = (spark.sparkContext.applicationId, base, generation, kind, cut)
    if key not in _fitted:
        train = train.persist()
        medians = ds.collect_medians(ds.median_values(train, features))
        _fitted[key] = cl.fit_each(kind, train.withColumn("fold", F.lit(0)), 1, features, medians)[0]
        train.unpersist()
    return _fitted[key], test


def _fit_with_folds(kind: str, train: DataFrame, features: list[str], folds: DataFrame, k: int, settings=None) -> tuple[cl.FittedModel, dict]:
    """The model of all train rows, and its metrics: accuracy on them and on each of the ``k`` folds.

    ``folds`` holds a row for each fold it belongs to, with its role there. The folds' models and the
    final one are independent and fitted side by side; medians of all train rows fill the features."""
    medians = ds.collect_medians(ds.median_values(train, features))
    columns = ["fold", "ticker", "date", "label", *features]
    sets = folds.where("role = 'train'").select(*columns).unionByName(train.withColumn("fold", F.lit(k)).select(*columns))
    models = cl.fit_each(kind, sets, k + 1, features, medians, settings)
    parts = [folds.where((F.col("fold") == i) & (F.col("role") == "test")) for i in range(k)] + [train]
    with ThreadPoolExecutor(k + 1) as pool:
        *accuracies, on_train = pool.map(lambda model, rows: _accuracy(cl.scored(model, rows)) if model else 0.0, models, parts)
    mean = sum(accuracies) / k
    deviation = (sum((a - mean) ** 2 for a in accuracies) / k) ** 0.5
    return models[k], {"cv_folds": accuracies, "cv_mean": mean, "cv_std": deviation, "train_accuracy": on_train}


def _test_metrics(scored: DataFrame) -> dict:
    """Accuracy, confusion matrix and classification report of scored test rows."""
    confusion = confusion_counts(scored, None, "label", "predicted_label")
    report = classification_report_from_counts(confusion, None, "label", "predicted_label")
    return {
        "test_accuracy": _accuracy(scored),
        "confusion_matrix": [r.asDict() for r in confusion.collect()],
        "classification_report": [r.asDict() for r in report.collect()],
    }


def _train_first_generation(
    spark: SparkSession, train: DataFrame, test: DataFrame, store: str, notes: dict | None = None
) -> tuple[cl.FittedModel, str, DataFrame]:
    """Boosted trees on the 26 features with five stratified folds: (model, name of its saved bundle, scored test rows)."""
    train = train.persist()
    model, metrics = _fit_with_folds("boosted", train, FEATURES_V1, ds.stratified_roles(train, 5, 42), 5)
    train.unpersist()
    scored = cl.scored(model, test).checkpoint()
    return model, bd.save_bundle(spark, model, store, metrics=metrics | _test_metrics(scored) | (notes or {})), scored


def train_boosted_classifier(spark: SparkSession, base: str, cut: str = CUT) -> DataFrame:
    """First-generation boosted trees on the 26 features; also saves the bundle with its
    cross-validated (stratified), train and test accuracy to the model store."""
    train, test, _ = _train_test(spark, base, "v1", cut)
    return _train_first_generation(spark, train, test, model_store(spark, base))[2]


def train_random_forest(spark: SparkSession, base: str, cut: str = CUT) -> DataFrame:
    return cl.scored(*_fitted_model(spark, base, "v2", "random_forest", cut))


def train_gradient_boosting(spark: SparkSession, base: str, cut: str = CUT) -> DataFrame:
    return cl.scored(*_fitted_model(spark, base, "v2", "gradient_boosting", cut))


def voting_ensemble(spark: SparkSession, base: str, cut: str = CUT) -> DataFrame:
    model, test = _fitted_model(spark, base, "v2", "ensemble", cut)
    return model.probabilities(test).select(
        "ticker", "date", "label", "predicted_label", *cl.PROBS, "hard_label", *[f"{name}_label" for name in cl.MEMBERS]
    )


def feature_importance(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    model, _ = _fitted_model(spark, base, "v1", "boosted")
    return spark.createDataFrame(cl.feature_importance(model, k), "feature string, importance double, rank int")


def model_save_load(spark: SparkSession, base: str, cut: str = CUT) -> DataFrame:
    """Scores of the test rows by the fitted model and by its bundle loaded back."""
    model, test = _fitted_model(spark, base, "v1", "boosted", cut)
    store = model_store(spark, base)
    name = bd.save_bundle(spark, model, store, metrics=_test_metrics(cl.scored(model, test).checkpoint()))
    loaded, _ = bd.load_bundle(spark, store, name)
    once = model.probabilities(test).select(
        "ticker", "date", *model.features, F.col("predicted_label").alias("first_label"), F.greatest(*cl.PROBS).alias("confidence")
    )
    return loaded.probabilities(once).select(
        F.lit(name).alias("model_version"), "ticker", "date", F.col("first_label").alias("predicted_label"), "confidence",
        F.col("predicted_label").alias("reloaded_label"), F.greatest(*cl.PROBS).alias("reloaded_confidence"),
    )


def saved_ensemble_scoring(spark: SparkSession, base: str, cut: str = CUT) -> DataFrame:
    """Each ticker's newest bar scored by the voting ensemble, before saving it and as loaded back."""
    model, test = _fitted_model(spark, base, "v2", "ensemble", cut)
    store = model_store(spark, base, "v2")
    name = bd.save_bundle(spark, model, store, metrics=_test_metrics(cl.scored(model, test).checkpoint()))
    loaded, _ = bd.load_bundle(spark, store, name)
    features = technical_with_macro_v2(inputs.series(spark, base), inputs.macro(spark, base))
    newest = features.groupBy("ticker").agg(F.max_by(F.struct("date", *model.features), "date").alias("r")).select("ticker", "r.*")
    fitted = model.probabilities(newest).select(
        "ticker", "date", *model.features, F.col("predicted_label").alias("fitted_label"), F.greatest(*cl.PROBS).alias("fitted_confidence")
    )
    return loaded.probabilities(fitted).select(
        F.lit(name).alias("model_version"), "ticker", "date", "predicted_label", F.greatest(*cl.PROBS).alias("confidence"), *cl.PROBS,
        "fitted_label", "fitted_confidence",
    )


def cross_validate(spark: SparkSession, base: str, kind: str = "boosted", k: int = 5) -> DataFrame:
    """Per expanding time fold: rows and accuracy of a fresh model. A model of all train rows is
    saved with the folds' mean accuracy and deviation and its own train accuracy."""
    train, _, features = _train_test(spark, base, "v2")
    train = ds.positions(train).persist()
    folds = ds.time_series_folds(train, k)
    model, metrics = _fit_with_folds(kind, train, features, folds, k)
    bd.save_bundle(spark, model, model_store(spark, base, "v2"), metrics=metrics)
    sizes = {(r["fold"], r["role"]): r["count"] for r in folds.groupBy("fold", "role").count().collect()}
    train.unpersist()
    rows = [(i, sizes.get((i, "train"), 0), sizes.get((i, "test"), 0), a) for i, a in enumerate(metrics["cv_folds"])]
    return spark.createDataFrame(rows, "fold int, train_rows bigint, test_rows bigint, accuracy double")


def _search(train: DataFrame, features: list[str], draws: int, k: int, seed: int) -> list[tuple[bt.BoostedSettings, float]]:
    """Settings drawn from the 1,296-point grid with their mean accuracy over ``k`` time folds, best
    first. Every (point, fold) is one task, the longest first; models stay in the checkpoint until scored."""
    grid = list(itertools.product([100, 200, 300], [4, 6, 8, 10], [0.01, 0.05, 0.1, 0.2], [0.6, 0.8, 1.0], [0.6, 0.8, 1.0], [1, 3, 5]))
    points = [bt.BoostedSettings(*point) for point in random.Random(seed).sample(grid, draws)]
    medians = ds.collect_medians(ds.median_values(train, features))
    folds = ds.time_series_folds(train, k)
    runs = sorted(itertools.product(range(k), range(draws)), key=lambda r: -(r[0] + 1) * points[r[1]].rounds * points[r[1]].max_depth)
    models = bt.fit_boosted_sets(folds.where("role = 'train'"), features, medians, [(fold, points[p]) for fold, p in runs])

    def accuracy(n: int) -> float:
        fitted = models.where(F.col("fit") == n).first()
        if fitted is None:
            return 0.0
        model = cl.FittedModel("boosted", features, medians, [bt.Trees.from_bytes(fitted["trees"])])
        return _accuracy(cl.scored(model, folds.where((F.col("fold") == runs[n][0]) & (F.col("role") == "test"))))

    with ThreadPoolExecutor(8) as pool:
        accuracies = dict(zip(runs, pool.map(accuracy, range(len(runs)))))
    means = [sum(accuracies[fold, p] for fold in range(k)) / k for p in range(draws)]
    return [(points[p], means[p]) for p in sorted(range(draws), key=lambda p: (-means[p], p))]


def tune_hyperparameters(spark: SparkSession, base: str, draws: int = 20, k: int = 3, seed: int = 42) -> DataFrame:
    """Random search over boosted-tree settings; the best is refitted on all train rows and saved."""
    train, _, features = _train_test(spark, base, "v2")
    train = ds.positions(train).persist()
    ranked = _search(train, features, draws, k, seed)
    medians = ds.collect_medians(ds.median_values(train, features))
    best = cl.fit_each("boosted_tuned", train.withColumn("fold", F.lit(0)), 1, features, medians, ranked[0][0])[0]
    bd.save_bundle(spark, best, model_store(spark, base, "v2"), prefix="boosted_tuned_", metrics={"cv_mean": ranked[0][1]})
    train.unpersist()
    return spark.createDataFrame(
        [
            (s.rounds, s.max_depth, s.learning_rate, s.row_sampling, s.column_sampling, s.min_child_weight, mean, i + 1)
            for i, (s, mean) in enumerate(ranked)
        ],
        "rounds int, max_depth int, learning_rate double, row_sampling double, column_sampling double, min_child_weight int, mean_accuracy double, rank int",
    )


def train_model_v2(spark: SparkSession, base: str, model_type: str = "ensemble", tune: bool = False) -> DataFrame:
    """Second-generation entry point: fit the chosen type (unknown types fall back to boosted; ``tune``
    searches boosted settings first) with five time folds, evaluate it on the test split and save it
    with its metrics, confusion matrix and classification report."""
    kind = model_type if model_type in ("ensemble", "random_forest", "gradient_boosting") else "boosted"
    train, test, features = _train_test(spark, base, "v2")
    train, settings = ds.positions(train).persist(), None
    if tune:
        kind, settings = "boosted_tuned", _search(train, features, 20, 3, 42)[0][0]
    folds = ds.time_series_folds(train, 5)
    model, metrics = _fit_with_folds(kind, train, features, folds, 5, settings)
    scored = cl.scored(model, test).checkpoint()
    metrics |= _test_metrics(scored)
    version = bd.save_bundle(spark, model, model_store(spark, base, "v2"), metrics=metrics)
    row = (version, kind, train.count(), scored.count(), *[metrics[m] for m in ("cv_mean", "cv_std", "train_accuracy", "test_accuracy")])
    train.unpersist()
    return spark.createDataFrame(
        [row],
        "model_version string, model_type string, train_rows bigint, test_rows bigint, cv_mean double, cv_std double, train_accuracy double, test_accuracy double",
    )


# ---------------------------------------------------------------- scoring


def _bundle(spark: SparkSession, base: str) -> tuple[cl.FittedModel, str]:
    """The newest saved bundle, fitting and saving one first if the store is empty."""
    store = model_store(spark, base)
    name = bd.newest_bundle(spark, store)
    if name is None:
        model, _ = _fitted_model(spark, base, "v1", "boosted")
        name = bd.save_bundle(spark, model, store)
    model, _ = bd.load_bundle(spark, store, name)
    return model, name


def _feature_rows(spark: SparkSession, base: str) -> DataFrame:
    """One feature row per (ticker, date): where the month join repeats a bar, the row
    joined to the later statement."""
    fm = _feature_matrix(inputs.series(spark, base), inputs.macro(spark, base), inputs.statements(spark, base))
    w = Window.partitionBy("ticker", "date").orderBy(F.desc_nulls_last("statement_date"))
    return fm.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def _score(model: cl.FittedModel, rows: DataFrame) -> DataFrame:
    out = model.probabilities(rows)
    return out.withColumns(
        {
            "predicted_probs_buy": F.col("prob_buy"), "predicted_probs_hold": F.col("prob_hold"),
            "predicted_probs_sell": F.col("prob_sell"), "confidence": F.greatest(*cl.PROBS),
        }
    )


def score_for_date(spark: SparkSession, base: str, tickers: list[str] | None = None, day=None) -> DataFrame:
    """Score tickers (default all) on ``day`` (default the newest feature date); a ticker
    without a row that day gets an error record."""
    rows = _feature_rows(spark, base)
    if day is None:
        day = rows.agg(F.max("date")).first()[0]
    model, _ = _bundle(spark, base)
    wanted = rows.select("ticker").distinct() if tickers is None else spark.createDataFrame([(t,) for t in tickers], "ticker string")
    at = _score(model, rows.where(F.col("date") == F.lit(day).cast("date")))
    out = wanted.join(at, "ticker", "left")
    ok = F.col("predicted_label").isNotNull()
    return out.select(
        "ticker", F.lit(day).cast("date").alias("prediction_date"), "predicted_label", "confidence",
        "predicted_probs_buy", "predicted_probs_hold", "predicted_probs_sell",
        F.when(ok, F.lit(None).cast("string")).otherwise(F.lit("no data")).alias("error"),
    )


def _log_rows(scored: DataFrame, version: str, horizon: int = 30) -> DataFrame:
    return scored.select(
        "ticker", F.col("date").alias("prediction_date"), F.lit(horizon).alias("prediction_horizon_days"), "predicted_label",
        "predicted_probs_buy", "predicted_probs_hold", "predicted_probs_sell", "confidence",
        F.lit(None).cast("string").alias("actual_label"), F.lit(None).cast("double").alias("actual_return"),
        F.lit(None).cast("boolean").alias("is_correct"), F.lit(version).alias("model_version"),
    )


def _append_scores(table: ParquetTable, scores: DataFrame) -> DataFrame:
    """Append the scores that the prediction log lacks and return them."""
    fresh = scores.join(table.read().select(*table.keys), table.keys, "left_anti").select(*scores.columns).checkpoint()
    table.append_new(fresh)
    return fresh


def score_and_log_latest(spark: SparkSession, base: str, log_path: str | None = None) -> DataFrame:
    """Score every ticker with a feature row on the table-wide newest date and append
    the scores to the prediction log (unique on ticker, date and version)."""
    rows = _feature_rows(spark, base)
    newest = rows.agg(F.max("date").alias("date"))
    at = rows.join(F.broadcast(newest), "date", "left_semi")
    model, version = _bundle(spark, base)
    table = ParquetTable(spark, log_path or os.path.join(new_run_dir(spark, "score_and_log_latest"), "fact_predictions"),
                         FACT_PREDICTIONS, ["ticker", "prediction_date", "model_version"])
    return _append_scores(table, _log_rows(_score(model, at), version))


def score_latest_per_ticker(spark: SparkSession, base: str) -> DataFrame:
    rows = _feature_rows(spark, base)
    w = Window.partitionBy("ticker").orderBy(F.desc("date"))
    newest = rows.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")
    model, _ = _bundle(spark, base)
    return _score(model, newest).select("ticker", "date", "predicted_label", "confidence")


def _fingerprint(rows: DataFrame) -> str:
    """Number of rows and sum of their hashes: equal for equal tables, whatever the order."""
    r = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{r['n']}:{r['h']}"


def daily_batch_run(spark: SparkSession, base: str, root: str | None = None, cut: str = CUT) -> DataFrame:
    """The whole daily run into one warehouse folder; each step is idempotent, so a restarted run
    skips what is already stored. A model trained on the same tables is used again."""
    from equitylake.sources.landed import read_landed
    from equitylake.warehouse import feature_store as fs
    from equitylake.warehouse import loaders as ld

    wh = ld.Warehouse(spark, root or new_run_dir(spark, "daily_batch_run"))
    companies = inputs.companies(spark, base)
    ld.load_macro(wh, read_landed(spark, base, "macro_obs"))
    ld.load_raw_bars(wh, read_landed(spark, base, "bar_feed"))
    ld.load_fact_bars(wh, read_landed(spark, base, "bar_feed"), companies)
    bars = wh.raw_prices().read()
    ld.load_dim_date(wh, bars)
    ld.load_dim_company(wh, companies, bars)
    ld.load_statements(wh, read_landed(spark, base, "statement_payloads"), companies)
    macro, statements = wh.macro().read(), wh.financials().read()
    fs.refresh_features(wh, bars, macro, statements)
    fs.refresh_labels(wh, bars)
    data = ds.training_set_v1(bars, macro, statements, cut)
    train = data.where("split = 'train'")
    store = os.path.join(wh.root, "model_store")
    name, source = bd.newest_bundle(spark, store), {"trained_on": [cut, *map(_fingerprint, (bars, macro, statements))]}
    if name is None or bd.load_bundle(spark, store, name)[1]["metrics"].get("trained_on") != source["trained_on"]:
        if train.isEmpty():
            log.warning("no training rows before %s; scoring with the newest saved model: %s", cut, name)
        else:
            name = _train_first_generation(spark, train, data.where("split = 'test'"), store, source)[1]
    if name is None:
        return spark.createDataFrame([], FACT_PREDICTIONS)
    model, _ = bd.load_bundle(spark, store, name)
    fm = _feature_matrix(bars, macro, statements)
    w = Window.partitionBy("ticker", "date").orderBy(F.desc_nulls_last("statement_date"))
    rows = fm.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")
    at = rows.join(F.broadcast(rows.agg(F.max("date").alias("date"))), "date", "left_semi")
    return _append_scores(wh.predictions(), _log_rows(_score(model, at), name))

