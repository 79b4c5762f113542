"""One-factor Gamma severity model in closed form.

For a Gamma GLM with log link on a single categorical factor (each level its
own parameter, no penalty), the maximum-likelihood fit predicts, for every
level, the mean label of the training rows at that level: the score
equations reduce to sum(y - mu) = 0 within each level. So the fit is one
grouped aggregation - exact, distributed, and independent of an iterative
solver's tolerance - instead of an IRLS loop. A level absent from training
falls back to the intercept-only fit, the overall training mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_one_factor(train: DataFrame, factor: str, label: str = "total_claim_cost") -> DataFrame:
    """Level table (factor, prediction, train_rows); null is a level of its own."""
    return train.groupBy(factor).agg(
        F.avg(label).alias("prediction"), F.count(F.lit(1)).alias("train_rows")
    )


def predict_one_factor(
    df: DataFrame, levels: DataFrame, factor: str, label: str = "total_claim_cost"
) -> DataFrame:
    """Append ``prediction``: the level's fitted mean, or the overall mean for unseen levels."""
    stats = levels.agg(
        F.sum(F.col("prediction") * F.col("train_rows")).alias("s"),
        F.sum("train_rows").alias("n"),
    ).first()
    overall = (stats["s"] / stats["n"]) if stats["n"] else None
    lv = levels.select(F.col(factor).alias("_level"), F.col("prediction").alias("_level_pred"))
    j = df.join(lv, df[factor].eqNullSafe(lv["_level"]), "left")
    return j.select(
        *[df[c] for c in df.columns],
        F.coalesce(F.col("_level_pred"), F.lit(overall).cast("double")).alias("prediction"),
    )
