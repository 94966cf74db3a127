"""Model operators on MLlib: repeatable splits, least squares, random forests and
held-out metrics.

Both estimators train distributed: least squares accumulates the k×k normal
equations in one aggregation and solves them on the driver; the forest grows
all trees level by level from per-node histograms aggregated on the
executors.  Metrics are one aggregation over the scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import uuid

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    LinearRegression, LinearRegressionModel, RandomForestRegressionModel, RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.store import committed_path

FEATURES_COL = "features"


def holdout_flag(key: str | Column, seed: int = 42, share: float = 0.2) -> Column:
    """True for a fixed ``share`` of keys: an md5 of seed and key against a threshold.

    The flag depends only on the key and the seed, never on partitioning or
    on which other keys exist, so a player keeps its side as data grows.
    """
    k = F.col(key) if isinstance(key, str) else key
    bucket = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string"))), 1, 8), 16, 10).cast("long")
    return (bucket % F.lit(10000)) < F.lit(int(round(share * 10000)))


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL, handleInvalid="error").transform(df)


def fit_linear(train: DataFrame, features: Sequence[str], label: str) -> LinearRegressionModel:
    """Ordinary least squares with an intercept and no penalty."""
    lr = LinearRegression(featuresCol=FEATURES_COL, labelCol=label, fitIntercept=True, regParam=0.0,
                          elasticNetParam=0.0, standardization=False, solver="auto")
    return lr.fit(assemble(train, features))


def fit_forest(train: DataFrame, features: Sequence[str], label: str, trees: int = 300, depth: int = 8,
               seed: int = 42) -> RandomForestRegressionModel:
    """Regression forest considering every feature at each split.

    Every partition of the training rows sends its own histograms of all nodes
    at each level, however few rows it has, so there are no more partitions
    than tasks that run at once.
    """
    rf = RandomForestRegressor(featuresCol=FEATURES_COL, labelCol=label, numTrees=trees, maxDepth=depth,
                               featureSubsetStrategy="all", seed=seed)
    return rf.fit(assemble(train, features).coalesce(train.sparkSession.sparkContext.defaultParallelism))


def predict(model, df: DataFrame, features: Sequence[str], out: str = "prediction") -> DataFrame:
    """Score every row; the prediction lands in ``out``."""
    scored = model.transform(assemble(df, features)).drop(FEATURES_COL)
    return scored if out == "prediction" else scored.withColumnRenamed("prediction", out)


MODEL_MARKER = "_commit/_SUCCESS"


def saved_or_fit(spark: SparkSession, root: str, name: str, version: str, loader, fit):
    """Load the model committed for ``version``, or fit it, save it and commit it.

    A model is fitted once per input version; later jobs score with the saved
    model.  The commit marker is written only after the model is complete, so
    an interrupted save is never loaded.
    """
    path = committed_path(spark, root, name, version, marker=MODEL_MARKER)
    if path:
        return loader.load(path)
    model = fit()
    target = f"{root}/{name}/v={version}/attempt={uuid.uuid4().hex[:12]}"
    model.write().save(target)
    spark.createDataFrame([(name, version)], "model string, version string").coalesce(1).write.mode(
        "errorifexists").json(f"{target}/_commit")
    return loader.load(target)


def regression_metrics(scored: DataFrame, split_col: str, log_label: str, log_pred: str,
                       value_col: str | None = None) -> DataFrame:
    """Per split: rows, MAE and RMSE (in value units when ``value_col`` is given,
    comparing e^prediction − 1 with it), and R² = 1 − SSE/SST on the log scale."""
    if value_col is None:
        err = F.col(log_pred) - F.col(log_label)
    else:
        err = F.expm1(F.col(log_pred)) - F.col(value_col).cast("double")
    res = F.col(log_label) - F.col(log_pred)
    by = scored.groupBy(split_col).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(res * res).alias("_sse"), F.var_pop(log_label).alias("_var"))
    r2 = F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * F.col("n_rows"))
    return by.withColumn("r2", r2).drop("_sse", "_var")


def coefficients_frame(spark: SparkSession, model: LinearRegressionModel, features: Sequence[str]) -> DataFrame:
    rows = [("intercept", float(model.intercept))] + [
        (f, float(c)) for f, c in zip(features, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")

