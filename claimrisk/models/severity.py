"""Severity model fitting and the champion/challenger bake-off.

The Gamma GLM with log link is the actuarial standard for right-skewed,
positive costs; gradient-boosted regression trees are the challenger. Both
are MLlib estimators, so fitting is distributed (IRLS aggregates per
iteration, tree histograms per level). Claims with equal features are merged
before a fit, so its many passes read each feature vector once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.operators.scoring import rank_candidates, regression_metrics

LABEL = "total_claim_cost"

GLM_PARAMS = {"max_iter": 10, "reg_param": 0.3}
GBT_PARAMS = {"max_iter": 20, "max_depth": 5, "seed": 42}


def positive_labels(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows usable as Gamma labels: label not null and strictly positive."""
    return df.where(F.col(label).isNotNull() & (F.col(label) > 0))


def guard_positive(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Fail with a clear error if a label is null or not positive (no extra pass)."""
    bad = F.col(label).isNull() | (F.col(label) <= 0)
    msg = f"Gamma severity models need positive {label}; filter or quarantine such rows first"
    return df.withColumn(
        label, F.when(bad, F.raise_error(F.lit(msg)).cast("double")).otherwise(F.col(label))
    )


class NothingToLearnError(ValueError):
    """There is no claim whose outcome a model could learn from."""


def require_rows(train: DataFrame) -> DataFrame:
    """``train`` itself, or :class:`NothingToLearnError` if it has no rows."""
    if train.isEmpty():
        raise NothingToLearnError("no training claim has a known cost; merge settled claims first")
    return train


#: How many claims a merged training row stands for.
WEIGHT = "claims"
#: Merged rows in one task of a fit; a fit has hundreds of stages, and each task costs a message to the driver.
ROWS_PER_TASK = 100_000


def merge_alike(train: DataFrame, features: str = "features", label: str = LABEL, by: Sequence[str] = ()) -> DataFrame:
    """One row for all claims of equal ``features`` (and ``by``): their mean label and their number, :data:`WEIGHT`.

    Squared errors and the Gamma likelihood depend on the labels of such claims
    through mean and number alone, so models learn the same from these rows.
    """
    groups = guard_positive(train, label).groupBy(features, *by)
    return groups.agg(F.avg(label).alias(label), F.count(F.lit(1)).cast("double").alias(WEIGHT))


@contextmanager
def learning_rows(train: DataFrame, features: str = "features", label: str = LABEL, by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """:func:`merge_alike`, kept for the passes of the fits made in the context."""
    merged = merge_alike(train, features, label, by).persist(StorageLevel.MEMORY_AND_DISK)
    rows = merged.repartition(1 + merged.count() // ROWS_PER_TASK).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()
        merged.unpersist()


def _fit(estimator, train: DataFrame, features: str, label: str, weight: str | None):
    """Model of ``estimator``, from rows that stand for ``weight`` claims each, or else for one."""
    if weight is None:
        with learning_rows(train, features, label) as rows:
            return _fit(estimator, rows, features, label, WEIGHT)
    return estimator.setFeaturesCol(features).setLabelCol(label).setWeightCol(weight).fit(require_rows(train))


def fit_glm(
    train: DataFrame,
    features: str = "features",
    label: str = LABEL,
    max_iter: int = GLM_PARAMS["max_iter"],
    reg_param: float = GLM_PARAMS["reg_param"],
    weight: str | None = None,
) -> GeneralizedLinearRegressionModel:
    """Gamma GLM with log link and intercept: prediction = exp(x.b + b0).

    ``weight`` names the column that says how many claims a row stands for, if
    ``train`` is merged already (see :func:`learning_rows`).
    """
    glm = GeneralizedLinearRegression(family="gamma", link="log", maxIter=max_iter, regParam=reg_param)
    return _fit(glm, train, features, label, weight)


def fit_gbt(
    train: DataFrame,
    features: str = "features",
    label: str = LABEL,
    max_iter: int = GBT_PARAMS["max_iter"],
    max_depth: int = GBT_PARAMS["max_depth"],
    seed: int = GBT_PARAMS["seed"],
    weight: str | None = None,
) -> GBTRegressionModel:
    """Boosted regression trees: squared loss, step 0.1, 32 bins, no subsampling; ``weight`` as in :func:`fit_glm`."""
    return _fit(GBTRegressor(maxIter=max_iter, maxDepth=max_depth, seed=seed), train, features, label, weight)


@dataclass
class BakeOff:
    """Outcome of a bake-off: fitted candidates, leaderboard and champion."""

    glm: GeneralizedLinearRegressionModel
    gbt: GBTRegressionModel
    leaderboard: DataFrame  # model_name, candidate_order, rows, rmse, mae, rank, is_champion
    champion: str  # "GLM" or "GBT"
    scored: DataFrame  # test rows with glm_prediction and gbt_prediction
    train_rows: int

    @property
    def champion_model(self):
        return self.gbt if self.champion == "GBT" else self.glm

    def champion_predictions(self) -> DataFrame:
        col = "gbt_prediction" if self.champion == "GBT" else "glm_prediction"
        return self.scored.withColumn("prediction", F.col(col))

    def release(self) -> None:
        """Drop the cached predictions and leaderboard; both are computed again if used."""
        self.scored.unpersist()
        self.leaderboard.unpersist()


def bake_off(train: DataFrame, test: DataFrame, features: str = "features", label: str = LABEL) -> BakeOff:
    """Fit GLM and GBT on ``train``, score ``test`` once with both, pick the champion.

    The training rows are merged once and both models are fitted
    concurrently. Both candidates' RMSE and MAE come from one aggregation
    over the test rows. The GBT wins only with a strictly lower RMSE.
    """
    with learning_rows(train, features, label) as rows:
        train_rows = int(rows.agg(F.sum(WEIGHT)).first()[0] or 0)
        # The two fits are independent Spark jobs; submitting them from two
        # threads lets the scheduler interleave their stages on the cluster.
        with ThreadPoolExecutor(max_workers=2) as pool:
            glm_f = pool.submit(fit_glm, rows, features, label, weight=WEIGHT)
            gbt_f = pool.submit(fit_gbt, rows, features, label, weight=WEIGHT)
            glm, gbt = glm_f.result(), gbt_f.result()
    glm_scorer = glm.copy().setPredictionCol("glm_prediction")
    gbt_scorer = gbt.copy().setPredictionCol("gbt_prediction")
    # read for the metrics, then for the champion's lift table
    scored = gbt_scorer.transform(glm_scorer.transform(test)).drop(features).persist(StorageLevel.MEMORY_AND_DISK)
    long = scored.select(
        label,
        F.explode(
            F.array(
                F.struct(F.lit("GLM").alias("model_name"), F.col("glm_prediction").alias("prediction")),
                F.struct(F.lit("GBT").alias("model_name"), F.col("gbt_prediction").alias("prediction")),
            )
        ).alias("p"),
    ).select(label, "p.model_name", "p.prediction")
    metrics = regression_metrics(long, ["model_name"], label)
    board = rank_candidates(metrics, ("GLM", "GBT")).cache()
    champion = board.where("is_champion").first()["model_name"]
    return BakeOff(glm, gbt, board, champion, scored, train_rows)
