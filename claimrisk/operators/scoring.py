"""Evaluation of stored model predictions: evaluable rows, error metrics, champion, lift.

All metrics are single aggregations (sum of squared and absolute errors and a
count per group), so every candidate and segment is evaluated in one pass with
map-side partial aggregation instead of one evaluator pass per metric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.functions.draws import digest, steps_reached
from claimrisk.operators.buckets import equal_count_buckets
from claimrisk.sources.tables import distinct_by_key, distinct_claims

# Candidate models of the severity bake-off, in order of precedence on ties.
CANDIDATE_ORDER = ("glm_gamma", "gbt", "reserve_rule")


def usable(col: str) -> F.Column:
    """True when ``col`` is neither null nor NaN."""
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def evaluable_rows(
    scores: DataFrame,
    claims: DataFrame,
    claim_cols: Sequence[str] = (),
    model_names: Sequence[str] | None = None,
    label: str = "total_claim_cost",
) -> DataFrame:
    """Distinct (claim_id, model_name) predictions joined to the claim's actual cost.

    Keeps predictions that are neither null nor NaN and claims whose cost is
    known (0 included). Filters run before de-duplication (copies are
    identical), and copies are combined map-side before any exchange, so a
    pair re-delivered very many times cannot overload one task.
    """
    s = scores.select("claim_id", "model_name", "prediction")
    if model_names is not None:
        s = s.where(F.col("model_name").isin(*model_names))
    s = distinct_by_key(s.where(usable("prediction")), ["claim_id", "model_name"])
    c = distinct_claims(claims.where(F.col(label).isNotNull()), [label, *claim_cols])
    return s.join(c, "claim_id", "inner")


def regression_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "total_claim_cost",
    prediction: str = "prediction",
) -> DataFrame:
    """Rows, RMSE and MAE per group in one aggregation."""
    err = F.col(label) - F.col(prediction)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def rank_candidates(
    metrics: DataFrame,
    candidates: Sequence[str] = CANDIDATE_ORDER,
    name_col: str = "model_name",
) -> DataFrame:
    """Leaderboard of ``candidates``: order, rows, RMSE, MAE, rank and champion flag.

    Rank is by RMSE ascending, ties to the earlier candidate, missing RMSE
    last; a challenger needs a strictly lower RMSE to displace an earlier
    candidate. MAE is reported but never decides.
    """
    spark = metrics.sparkSession
    cands = spark.createDataFrame(
        [(name, i + 1) for i, name in enumerate(candidates)],
        f"{name_col} string, candidate_order int",
    )
    board = F.broadcast(cands).join(metrics, name_col, "left")
    w = Window.orderBy(F.col("rmse").asc_nulls_last(), F.col("candidate_order"))
    return board.select(
        name_col,
        "candidate_order",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "rmse",
        "mae",
        F.row_number().over(w).cast("int").alias("rank"),
    ).withColumn("is_champion", F.col("rank") == 1)


def lift_table(
    scored: DataFrame,
    n: int = 10,
    key: str = "claim_id",
    label: str = "total_claim_cost",
    prediction: str = "prediction",
    partition_by: Sequence[str] = (),
    with_counts: bool = True,
) -> DataFrame:
    """Mean predicted and actual cost per equal-count bucket of the prediction.

    Buckets are ordered by (prediction, key), so ties are split by the key and
    the table does not depend on partitioning.
    """
    bucketed = equal_count_buckets(
        scored.select(*partition_by, key, prediction, label),
        n,
        [prediction, key],
        "decile",
        partition_by,
    )
    aggs = [
        F.avg(prediction).alias("avg_predicted_cost"),
        F.avg(label).alias("avg_actual_cost"),
    ]
    if with_counts:
        aggs.insert(0, F.count(F.lit(1)).alias("claims"))
    return bucketed.groupBy(*partition_by, "decile").agg(*aggs).orderBy(*partition_by, "decile")


def lift_ratio(lift: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Top bucket's mean actual cost over the bottom bucket's, per group."""
    top = F.max_by("avg_actual_cost", "decile")
    bottom = F.min_by("avg_actual_cost", "decile")
    return lift.groupBy(*by).agg(
        top.alias("top_avg_actual"), bottom.alias("bottom_avg_actual")
    ).withColumn(
        "lift",
        F.when(F.col("bottom_avg_actual") == 0, F.lit(None).cast("double")).otherwise(
            F.col("top_avg_actual") / F.col("bottom_avg_actual")
        ),
    )


def distinct_scores(scores: DataFrame, cols: Sequence[str] = ("prediction",)) -> DataFrame:
    """One row per (claim_id, model_name) of the stored scores."""
    return distinct_by_key(scores, ["claim_id", "model_name"], cols)


# A Poisson(1) count is the number of these cumulative probabilities that a uniform draw reaches.
POISSON_STEPS = (0.367879, 0.735759, 0.919699, 0.981012, 0.996340, 0.999406)


def bootstrap_differences(pairs: DataFrame, by: str, error: str, base_error: str, key: str = "claim_id", resamples: int = 200) -> DataFrame:
    """RMSE of ``error`` less that of ``base_error`` per group ``by``, with a 95 % interval from a Poisson bootstrap.

    A row's weight in a resample depends on its key alone, so it is drawn once
    for all groups, and rows need no ordering: every task adds up all resamples of
    the rows that it reads, and one small row per task, group and resample is
    exchanged. Resample 0 is the sample itself. ``difference_low`` and
    ``difference_high`` cut off a fortieth of the resamples at either end;
    ``share_won`` is the share in which the base's error is lower.
    """
    # few bytes, much work: a fixed number of parts keeps all tasks busy
    parts = max(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    squares = F.struct(by, *((F.col(e) * F.col(e)).alias(a) for e, a in ((error, "own"), (base_error, "base"))))
    rows = pairs.groupBy(key).agg(F.collect_list(squares).alias("squares")).repartition(parts)
    drawn = rows.withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples))))
    drawn = drawn.withColumn("digits", digest(key, F.concat(F.lit("boot"), F.col("resample").cast("string"))))
    drawn = drawn.withColumn("w", F.when(F.col("resample") == 0, 1).otherwise(steps_reached(F.col("digits"), POISSON_STEPS)))
    weighted = drawn.select("resample", "w", F.inline("squares"))
    sums = weighted.groupBy(by, "resample").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("w").alias("w"), *(F.sum(F.col("w") * F.col(a)).alias(a) for a in ("own", "base"))
    )
    difference = F.when(F.col("w") > 0, F.sqrt(F.col("own") / F.col("w")) - F.sqrt(F.col("base") / F.col("w"))).otherwise(0.0)
    cut = resamples // 40
    in_resample = F.when(F.col("resample") > 0, F.col("d"))
    return (
        sums.withColumn("d", difference)
        .groupBy(by)
        .agg(
            F.max("rows").alias("rows"),
            F.max(F.when(F.col("resample") == 0, F.col("d"))).alias("rmse_difference"),
            F.sort_array(F.collect_list(in_resample)).alias("ordered"),
            F.avg((in_resample > 0).cast("double")).alias("share_won"),
        )
        .select(
            by,
            "rows",
            "rmse_difference",
            F.get("ordered", F.lit(cut - 1)).alias("difference_low"),
            F.get("ordered", F.lit(resamples - cut)).alias("difference_high"),
            "share_won",
        )
    )
