"""Evaluation of stored candidate predictions against actual claim costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.operators import scoring
from claimrisk.operators.buckets import equal_count_buckets
from claimrisk.sources.tables import distinct_by_key, distinct_claims, load

DEFAULT_MODEL = "gbt"


def _evaluable(spark: SparkSession, tables_dir: str, claim_cols=(), model_names=None) -> DataFrame:
    return scoring.evaluable_rows(
        load(spark, tables_dir, "claim_scores"),
        load(spark, tables_dir, "claims"),
        claim_cols,
        model_names,
    )


# Evaluable rows in SQL: distinct usable predictions joined to costed distinct claims.
EVALUABLE_SQL = """
SELECT s.claim_id, s.model_name, s.prediction, c.total_claim_cost, c.claim_type, c.region, c.brand
FROM (SELECT DISTINCT claim_id, model_name, prediction FROM claim_scores
      WHERE prediction IS NOT NULL AND NOT isnan(prediction)) s
JOIN (SELECT DISTINCT claim_id, total_claim_cost, claim_type, region, brand FROM claims
      WHERE total_claim_cost IS NOT NULL) c USING (claim_id)
"""


def rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and RMSE of each model's stored predictions."""
    return scoring.regression_metrics(_evaluable(spark, tables_dir), ["model_name"]).select(
        "model_name", "rows", "rmse"
    )


RMSE_SQL = f"""
SELECT model_name, count(*) AS rows,
       sqrt(avg((total_claim_cost - prediction) * (total_claim_cost - prediction))) AS rmse
FROM ({EVALUABLE_SQL}) GROUP BY model_name
"""


def mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and MAE of each model's stored predictions."""
    return scoring.regression_metrics(_evaluable(spark, tables_dir), ["model_name"]).select(
        "model_name", "rows", "mae"
    )


MAE_SQL = f"""
SELECT model_name, count(*) AS rows, avg(abs(total_claim_cost - prediction)) AS mae
FROM ({EVALUABLE_SQL}) GROUP BY model_name
"""


def champion_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard of the candidates by RMSE; the earlier candidate wins ties."""
    ev = _evaluable(spark, tables_dir, model_names=scoring.CANDIDATE_ORDER)
    return scoring.rank_candidates(scoring.regression_metrics(ev, ["model_name"]))


CHAMPION_SELECT_SQL = f"""
WITH m AS (
  SELECT model_name, count(*) AS rows,
         sqrt(avg((total_claim_cost - prediction) * (total_claim_cost - prediction))) AS rmse,
         avg(abs(total_claim_cost - prediction)) AS mae
  FROM ({EVALUABLE_SQL}) GROUP BY model_name),
c AS (SELECT * FROM (VALUES ('glm_gamma', 1), ('gbt', 2), ('reserve_rule', 3)) t(model_name, candidate_order))
SELECT c.model_name, CAST(c.candidate_order AS INTEGER) AS candidate_order,
       coalesce(m.rows, 0) AS rows, m.rmse, m.mae,
       CAST(row_number() OVER (ORDER BY m.rmse ASC NULLS LAST, c.candidate_order) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY m.rmse ASC NULLS LAST, c.candidate_order) = 1 AS is_champion
FROM c LEFT JOIN m USING (model_name)
"""



def champion_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each challenger's error differs from the champion's by more than chance.

    Champion and challenger are compared on the claims that both can be judged
    on, by a bootstrap with 200 resamples (see
    :func:`claimrisk.operators.scoring.bootstrap_differences`). The models are
    close if the interval of the difference holds 0.
    """
    ev = _evaluable(spark, tables_dir, model_names=scoring.CANDIDATE_ORDER)
    board = scoring.rank_candidates(scoring.regression_metrics(ev, ["model_name"]))
    champion = board.where("is_champion").first()["model_name"]
    challengers = [m for m in scoring.CANDIDATE_ORDER if m != champion]
    # one row per claim, with an error for each candidate that scored it
    error = F.col("prediction") - F.col("total_claim_cost")
    wide = ev.groupBy("claim_id").agg(*(F.max(F.when(F.col("model_name") == m, error)).alias(m) for m in scoring.CANDIDATE_ORDER))
    errors = F.array(*(F.struct(F.lit(m).alias("challenger"), F.col(m).alias("error")) for m in challengers))
    pairs = wide.select("claim_id", F.col(champion).alias("champion_error"), F.inline(errors)).where("error IS NOT NULL AND champion_error IS NOT NULL")
    result = scoring.bootstrap_differences(pairs, "challenger", "error", "champion_error")
    return result.select("challenger", F.lit(champion).alias("champion"), "rows", "rmse_difference", "difference_low", "difference_high", "share_won")


CHAMPION_SIGNIFICANCE_SQL = f"""
WITH e AS (SELECT claim_id, model_name, power(total_claim_cost - prediction, 2) AS e2 FROM ({EVALUABLE_SQL})
           WHERE model_name IN ('glm_gamma', 'gbt', 'reserve_rule')),
m AS (SELECT model_name FROM e GROUP BY model_name
      ORDER BY avg(e2), list_position(['glm_gamma', 'gbt', 'reserve_rule'], model_name) LIMIT 1),
p AS (SELECT x.claim_id, x.model_name AS challenger, x.e2 AS own, c.e2 AS base
      FROM e x JOIN e c USING (claim_id) WHERE c.model_name = (FROM m) AND x.model_name <> (FROM m)),
u AS (SELECT p.*, b, ('0x' || substr(md5('42:boot' || b || ':' || claim_id), 1, 13))::BIGINT / 4503599627370496.0 AS u
      FROM p, range(0, 201) r(b)),
w AS (SELECT *, CASE WHEN b = 0 THEN 1 ELSE (u >= 0.367879)::INT + (u >= 0.735759)::INT + (u >= 0.919699)::INT
                + (u >= 0.981012)::INT + (u >= 0.996340)::INT + (u >= 0.999406)::INT END AS w FROM u),
d AS (SELECT challenger, b, count(*) AS n,
             CASE WHEN sum(w) = 0 THEN 0 ELSE sqrt(sum(w * own) / sum(w)) - sqrt(sum(w * base) / sum(w)) END AS d
      FROM w GROUP BY challenger, b)
SELECT challenger, (FROM m) AS champion, max(n) AS rows, max(d) FILTER (WHERE b = 0) AS rmse_difference,
       list_sort(list(d) FILTER (WHERE b > 0))[5] AS difference_low,
       list_sort(list(d) FILTER (WHERE b > 0))[196] AS difference_high,
       avg((d > 0)::INT) FILTER (WHERE b > 0) AS share_won
FROM d GROUP BY challenger
"""

# ntile over (prediction, claim_id) in SQL, per model.
_BUCKETED_SQL = f"""
SELECT *, CAST(ntile(10) OVER (PARTITION BY model_name ORDER BY prediction, claim_id) AS INTEGER) AS decile
FROM ({EVALUABLE_SQL})
"""


def lift_table(spark: SparkSession, tables_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Claims, mean predicted and mean actual cost per risk decile of one model."""
    ev = _evaluable(spark, tables_dir, model_names=[model_name])
    return scoring.lift_table(ev)


LIFT_TABLE_SQL = f"""
SELECT decile, count(*) AS claims, avg(prediction) AS avg_predicted_cost,
       avg(total_claim_cost) AS avg_actual_cost
FROM ({_BUCKETED_SQL}) WHERE model_name = 'gbt'
GROUP BY decile ORDER BY decile
"""


def risk_deciles(spark: SparkSession, tables_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Risk decile of every evaluable claim of one model, 1 safest to 10 riskiest."""
    ev = _evaluable(spark, tables_dir, model_names=[model_name]).select("claim_id", "prediction")
    return equal_count_buckets(ev, 10, ["prediction", "claim_id"], "decile")


RISK_DECILES_SQL = f"""
SELECT claim_id, prediction, decile FROM ({_BUCKETED_SQL}) WHERE model_name = 'gbt'
"""


def lift_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top over bottom decile mean actual cost, per model."""
    ev = _evaluable(spark, tables_dir)
    lift = scoring.lift_table(ev, partition_by=["model_name"], with_counts=False)
    return scoring.lift_ratio(lift, ["model_name"])


LIFT_RATIO_SQL = f"""
WITH l AS (SELECT model_name, decile, avg(total_claim_cost) AS a FROM ({_BUCKETED_SQL})
           GROUP BY model_name, decile)
SELECT model_name, max_by(a, decile) AS top_avg_actual, min_by(a, decile) AS bottom_avg_actual,
       CASE WHEN min_by(a, decile) = 0 THEN NULL ELSE max_by(a, decile) / min_by(a, decile) END AS lift
FROM l GROUP BY model_name
"""


def high_exposure_flag(spark: SparkSession, tables_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Flag the claims in a model's top predicted-cost decile, open claims included."""
    s = load(spark, tables_dir, "claim_scores").where(F.col("model_name") == model_name)
    s = distinct_by_key(s.where(scoring.usable("prediction")), ["claim_id", "model_name"], ["prediction"])
    b = equal_count_buckets(
        s.select("claim_id", "prediction"), 10, ["prediction", "claim_id"], "decile", total_out="_n"
    )
    top = F.least(F.lit(10), F.col("_n"))
    return b.select(
        "claim_id", "prediction", (F.col("decile") == top).cast("int").alias("high_exposure")
    )


HIGH_EXPOSURE_FLAG_SQL = """
WITH s AS (SELECT DISTINCT claim_id, prediction FROM claim_scores
           WHERE model_name = 'gbt' AND prediction IS NOT NULL AND NOT isnan(prediction)),
b AS (SELECT *, ntile(10) OVER (ORDER BY prediction, claim_id) AS decile FROM s)
SELECT claim_id, prediction,
       CAST(CASE WHEN decile = (SELECT max(decile) FROM b) THEN 1 ELSE 0 END AS INTEGER) AS high_exposure
FROM b
"""


def regression_metrics_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and MAE of each model within each claim type."""
    ev = _evaluable(spark, tables_dir, ["claim_type"])
    return scoring.regression_metrics(ev, ["model_name", "claim_type"])


REGRESSION_METRICS_BY_SEGMENT_SQL = f"""
SELECT model_name, claim_type, count(*) AS rows,
       sqrt(avg((total_claim_cost - prediction) * (total_claim_cost - prediction))) AS rmse,
       avg(abs(total_claim_cost - prediction)) AS mae
FROM ({EVALUABLE_SQL}) GROUP BY model_name, claim_type
"""


def calibration_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean predicted against mean actual cost per model and region."""
    ev = _evaluable(spark, tables_dir, ["region"])
    agg = ev.groupBy("model_name", "region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("prediction").alias("avg_prediction"),
        F.avg("total_claim_cost").alias("avg_actual"),
    )
    return agg.withColumn(
        "ratio",
        F.when(F.col("avg_actual") == 0, F.lit(None).cast("double")).otherwise(
            F.col("avg_prediction") / F.col("avg_actual")
        ),
    )


CALIBRATION_BY_SEGMENT_SQL = f"""
SELECT model_name, region, count(*) AS rows, avg(prediction) AS avg_prediction,
       avg(total_claim_cost) AS avg_actual,
       CASE WHEN avg(total_claim_cost) = 0 THEN NULL
            ELSE avg(prediction) / avg(total_claim_cost) END AS ratio
FROM ({EVALUABLE_SQL}) GROUP BY model_name, region
"""


def lift_by_segment(spark: SparkSession, tables_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Decile lift within each brand for one model."""
    ev = _evaluable(spark, tables_dir, ["brand"], [model_name])
    return scoring.lift_table(ev, partition_by=["brand"])


LIFT_BY_SEGMENT_SQL = f"""
SELECT brand, decile, count(*) AS claims, avg(prediction) AS avg_predicted_cost,
       avg(total_claim_cost) AS avg_actual_cost
FROM (SELECT *, CAST(ntile(10) OVER (PARTITION BY brand ORDER BY prediction, claim_id) AS INTEGER) AS decile
      FROM ({EVALUABLE_SQL}) WHERE model_name = 'gbt')
GROUP BY brand, decile
"""


def score_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: scored claims, missing predictions, evaluable rows, unknown claims, share."""
    claims = distinct_claims(load(spark, tables_dir, "claims"), ["total_claim_cost"])
    pairs = distinct_by_key(load(spark, tables_dir, "claim_scores"), ["claim_id", "model_name"],
                            ["prediction"])
    known = claims.select("claim_id", F.lit(True).alias("_known"), "total_claim_cost")
    j = pairs.join(known, "claim_id", "left")
    ok = scoring.usable("prediction")
    per_model = j.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("scored_claims"),
        F.sum((~ok).cast("long")).alias("null_predictions"),
        F.sum((ok & F.col("total_claim_cost").isNotNull()).cast("long")).alias("evaluable"),
        F.sum(F.col("_known").isNull().cast("long")).alias("unknown_claims"),
    )
    n_claims = claims.count()  # one scalar reaches the driver
    return per_model.withColumn("_n", F.lit(n_claims)).select(
        "model_name",
        "scored_claims",
        F.coalesce("null_predictions", F.lit(0)).cast("bigint").alias("null_predictions"),
        F.coalesce("evaluable", F.lit(0)).cast("bigint").alias("evaluable"),
        F.coalesce("unknown_claims", F.lit(0)).cast("bigint").alias("unknown_claims"),
        (F.col("scored_claims") / F.col("_n")).alias("share"),
    )


SCORE_COVERAGE_SQL = """
WITH p AS (SELECT DISTINCT claim_id, model_name, prediction FROM claim_scores),
c AS (SELECT DISTINCT claim_id, total_claim_cost FROM claims)
SELECT p.model_name, count(*) AS scored_claims,
       CAST(sum(CASE WHEN p.prediction IS NULL OR isnan(p.prediction) THEN 1 ELSE 0 END) AS BIGINT)
         AS null_predictions,
       CAST(sum(CASE WHEN p.prediction IS NOT NULL AND NOT isnan(p.prediction)
                      AND c.total_claim_cost IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS evaluable,
       CAST(sum(CASE WHEN c.claim_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unknown_claims,
       count(*) / (SELECT count(*) FROM c) AS share
FROM p LEFT JOIN c USING (claim_id)
GROUP BY p.model_name
"""


def exposure_threshold_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 90th percentile of each model's predictions (top-decile threshold)."""
    s = distinct_by_key(
        load(spark, tables_dir, "claim_scores").where(scoring.usable("prediction")),
        ["claim_id", "model_name"],
        ["prediction"],
    )
    return s.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("prediction", 0.9, 10_000).alias("threshold"),
    )


EXPOSURE_THRESHOLD_APPROX_SQL = """
SELECT model_name, count(*) AS rows, quantile_disc(prediction, 0.9) AS threshold
FROM (SELECT DISTINCT claim_id, model_name, prediction FROM claim_scores
      WHERE prediction IS NOT NULL AND NOT isnan(prediction))
GROUP BY model_name
"""


def approx_lift_table(spark: SparkSession, tables_dir: str, model_name: str = DEFAULT_MODEL,
                      n: int = 10, accuracy: int = 10_000) -> DataFrame:
    """Decile lift with bucket bounds from approximate quantiles of the predictions.

    One pass computes the n-1 cut points with ``percentile_approx``; they are
    small literals, so bucketing is a projection and the lift table one more
    aggregation - no sort, no exchange of rows beyond the partial aggregates.
    """
    ev = _evaluable(spark, tables_dir, model_names=[model_name])
    qs = [i / n for i in range(1, n)]
    cuts = ev.agg(F.percentile_approx("prediction", qs, accuracy).alias("c")).first()["c"] or []
    bucket = F.lit(1)
    for c in cuts:
        bucket = bucket + (F.col("prediction") > F.lit(float(c))).cast("int")
    return (
        ev.withColumn("decile", bucket.cast("int"))
        .groupBy("decile")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.min("prediction").alias("min_prediction"),
            F.max("prediction").alias("max_prediction"),
            F.avg("prediction").alias("avg_predicted_cost"),
            F.avg("total_claim_cost").alias("avg_actual_cost"),
        )
        .orderBy("decile")
    )
