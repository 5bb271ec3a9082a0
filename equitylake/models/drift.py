"""Drift of model inputs: what each feature was at training against what it is where the model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylake.models.datasets import grouped_medians
from equitylake.operators.features import FEATURES_V1

TRAINED, SCORED = "trained", "scored"


def feature_drift(runs: DataFrame, predictions: DataFrame, matrix: DataFrame, training: DataFrame) -> DataFrame:
    """Per model version and feature it reads: exact medians over its training and its scored rows.

    ``training`` rows count for every run whose ``test_cut`` they precede; a scored row is the
    ``matrix`` row of a prediction's ticker and date, with the latest statement where there are several.
    Versions without a run or without predictions are left out, as are names that are no feature.
    One row per logged version reaches the driver.
    """
    logged = runs.join(predictions.select("model_version").distinct(), "model_version", "left_semi")
    cuts = {r.model_version: r.test_cut for r in logged.select("model_version", "test_cut").collect()}
    if not cuts:
        cuts = {None: None}
    used = [F.when(F.col("date") < F.lit(cut).cast("date"), F.lit(version).cast("string")) for version, cut in cuts.items()]
    trained = training.withColumn("model_version", F.explode(F.array_compact(F.array(*used))))

    keys = ["ticker", "date", "model_version"]
    made = predictions.join(logged.select("model_version"), "model_version", "left_semi").select("ticker", F.col("prediction_date").alias("date"), "model_version")
    scored = made.join(matrix, ["ticker", "date"]).groupBy(*keys).agg(F.max(F.struct("statement_date", *FEATURES_V1)).alias("row")).select("model_version", "row.*")

    parts = [rows.select("model_version", F.lit(part).alias("part"), *FEATURES_V1) for rows, part in ((trained, TRAINED), (scored, SCORED))]
    medians = grouped_medians(parts[0].unionByName(parts[1]), ["model_version", "part"], FEATURES_V1)

    def of(part: str, column: str):
        return F.max(F.when(F.col("part") == part, F.col(column)))

    both = medians.groupBy("model_version", "feature").agg(
        of(TRAINED, "median").alias("train_median"), of(SCORED, "median").alias("scored_median"),
        of(SCORED, "rows").alias("scored_rows"), of(SCORED, "nulls").alias("scored_nulls"),
    )
    read = logged.select("model_version", F.explode(F.array_distinct("feature_names")).alias("feature")).where(F.col("feature").isin(FEATURES_V1))
    return read.join(both, ["model_version", "feature"], "left").select(
        "model_version", "feature", "train_median", "scored_median", (F.col("scored_median") - F.col("train_median")).alias("shift"),
        F.coalesce("scored_rows", F.lit(0)).alias("scored_rows"), F.coalesce("scored_nulls", F.lit(0)).alias("scored_nulls"),
    )
