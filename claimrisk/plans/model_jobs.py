"""Severity model jobs: the flagship one-factor lift, GLM and GBT fits, the bake-off,
publishing and scoring with saved models."""

from __future__ import annotations

import logging
import uuid

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.functions.flags import above_flag
from claimrisk.models import severity
from claimrisk.models.one_factor import fit_one_factor, predict_one_factor
from claimrisk.models.registry import Registry, signature_of, signature_rows
from claimrisk.operators.buckets import equal_count_buckets
from claimrisk.operators.features import RAW_INPUTS
from claimrisk.operators.scoring import lift_table, regression_metrics
from claimrisk.operators.split import split_label
from claimrisk.plans.claims_jobs import build_claims
from claimrisk.plans.modelling import Modelling, build_modelling, modelling_from_tables, training_sets
from claimrisk.session import new_work_dir, registry_dir
from claimrisk.sources.tables import distinct_claims, load, write_table

log = logging.getLogger(__name__)

SEVERITY_MODEL_NAME = "claims_severity"
GBT_CLASS = "pyspark.ml.regression.GBTRegressionModel"
PUBLISH_RUN_NAME = "GBT_Production_Candidate"

# ------------------------------------------------------------------ flagship


def one_factor_lift(spark: SparkSession, tables_dir: str, factor: str = "claim_type") -> DataFrame:
    """Decile lift of hold-out claims ranked by a one-factor severity model.

    Distinct claims with positive cost are split by key; the model is the
    closed-form one-factor Gamma fit on the training split; test claims are
    cut into ten equal-count buckets by (prediction, claim_id).
    """
    claims = load(spark, tables_dir, "claims").where(F.col("total_claim_cost") > 0)
    c = (
        distinct_claims(claims, [factor, "total_claim_cost"])
        .withColumn("split", split_label("claim_id"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        train = c.where(F.col("split") == "train")
        test = c.where(F.col("split") == "test")
        scored = predict_one_factor(test, fit_one_factor(train, factor), factor)
        # the buckets checkpoint their input, so the result no longer needs ``c``
        return lift_table(scored)
    finally:
        c.unpersist()


ONE_FACTOR_LIFT_SQL = """
WITH c AS (SELECT DISTINCT claim_id, claim_type, total_claim_cost FROM claims WHERE total_claim_cost > 0),
s AS (SELECT *, CASE WHEN ((('0x' || substr(md5('42:split:' || CAST(claim_id AS VARCHAR)), 1, 13))::BIGINT)
                           / 4503599627370496.0) < 0.8 THEN 'train' ELSE 'test' END AS split FROM c),
lv AS (SELECT claim_type, avg(total_claim_cost) AS m FROM s WHERE split = 'train' GROUP BY claim_type),
t AS (SELECT s.claim_id, s.total_claim_cost,
             coalesce(lv.m, (SELECT avg(total_claim_cost) FROM s WHERE split = 'train')) AS prediction
      FROM s LEFT JOIN lv ON s.claim_type IS NOT DISTINCT FROM lv.claim_type
      WHERE s.split = 'test'),
b AS (SELECT *, CAST(ntile(10) OVER (ORDER BY prediction, claim_id) AS INTEGER) AS decile FROM t)
SELECT decile, count(*) AS claims, avg(prediction) AS avg_predicted_cost,
       avg(total_claim_cost) AS avg_actual_cost
FROM b GROUP BY decile ORDER BY decile
"""

# ------------------------------------------------------------------ single fits


def _fit_and_predict(spark: SparkSession, tables_dir: str, fit) -> DataFrame:
    """Fit ``fit`` on the training rows and predict the test rows with a positive cost."""
    m = modelling_from_tables(spark, tables_dir)
    model = fit(training_sets(m)[0])
    m.release()
    return model.transform(training_sets(m)[1]).select("claim_id", "total_claim_cost", "prediction")


def glm_gamma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gamma/log GLM (10 iterations, L2 0.3) fitted on train, predicting the test claims."""
    return _fit_and_predict(spark, tables_dir, severity.fit_glm)


def gbt_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees (20 trees, depth 5, seed 42) fitted on train, predicting the test claims."""
    return _fit_and_predict(spark, tables_dir, severity.fit_gbt)


def glm_relativities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted GLM coefficients per feature slot as multiplicative relativities."""
    m = modelling_from_tables(spark, tables_dir)
    model = severity.fit_glm(training_sets(m)[0])
    m.release()
    coefs = model.coefficients.toArray().tolist()
    rows = [("intercept", None, float(model.intercept))]
    rows += [(term, slot, float(coefs[slot])) for slot, term in m.terms()]
    df = spark.createDataFrame(rows, "term string, slot int, coefficient double")
    return df.withColumn("relativity", F.exp("coefficient"))


def gbt_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised split-gain importance of each feature slot in the boosted trees."""
    m = modelling_from_tables(spark, tables_dir)
    model = severity.fit_gbt(training_sets(m)[0])
    m.release()
    imp = model.featureImportances.toArray().tolist()
    rows = [(term, slot, float(imp[slot]) if slot < len(imp) else 0.0) for slot, term in m.terms()]
    return spark.createDataFrame(rows, "term string, slot int, importance double")

# ------------------------------------------------------------------ bake-off


def run_bake_off(m: Modelling) -> severity.BakeOff:
    """Fit both candidates on the training rows of ``m`` and log the leaderboard."""
    train, test = training_sets(m)
    result = severity.bake_off(train, test)
    for r in result.leaderboard.collect():
        log.info("candidate %s: rmse=%s mae=%s rows=%s", r["model_name"], r["rmse"], r["mae"], r["rows"])
    log.info("champion: %s", result.champion)
    return result


def champion_lift(result: severity.BakeOff) -> DataFrame:
    """Decile table of the champion's test predictions."""
    return lift_table(result.champion_predictions(), with_counts=False)


def severity_bakeoff(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """GLM against GBT on the training split; write the champion's lift table and leaderboard."""
    root = target or new_work_dir(spark, "severity_bakeoff")
    m = modelling_from_tables(spark, tables_dir)
    result = run_bake_off(m)
    write_table(result.leaderboard, f"{root}/leaderboard")
    write_table(champion_lift(result), f"{root}/lift")
    result.release()
    m.release()
    return spark.read.parquet(f"{root}/lift").orderBy("decile")


UNKNOWN_AGE = 99  # store age recorded when the true age is not known
AGE_BAND_YEARS = 5


def residuals_by_store_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean residual and RMSE of both bake-off candidates per store-age band.

    A model that captured how store age changes severity leaves no trend in
    its residuals (actual minus predicted) across age bands. Bands are five
    years wide (``age_band`` is the first year); the unknown-age marker 99 is
    its own band. Test rows of the bake-off, one aggregation over both models.
    """
    m = modelling_from_tables(spark, tables_dir)
    train, test = training_sets(m, extra_cols=["store_age_years"])
    result = severity.bake_off(train, test)
    result.release()
    m.release()
    age = F.col("store_age_years")
    band = F.when(age == UNKNOWN_AGE, F.lit(UNKNOWN_AGE)).otherwise(
        (F.floor(age / AGE_BAND_YEARS) * AGE_BAND_YEARS).cast("int")
    )
    long = result.scored.select(
        band.alias("age_band"),
        "total_claim_cost",
        F.explode(
            F.array(
                F.struct(F.lit("GLM").alias("model_name"), F.col("glm_prediction").alias("p")),
                F.struct(F.lit("GBT").alias("model_name"), F.col("gbt_prediction").alias("p")),
            )
        ).alias("m"),
    )
    e = F.col("total_claim_cost") - F.col("m.p")
    return long.groupBy(F.col("m.model_name").alias("model_name"), "age_band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(e).alias("mean_residual"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def batch_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion's predicted cost appended to every row of the modelling table."""
    m = modelling_from_tables(spark, tables_dir)
    result = run_bake_off(m)
    result.release()
    m.release()
    return result.champion_model.transform(m.table).select(
        "claim_id", "total_claim_cost", "is_litigated", "prediction"
    )


def record_bake_off(spark: SparkSession, reg: Registry, result: severity.BakeOff) -> DataFrame:
    """Append a run for each candidate of a bake-off to the runs table, and return these runs."""
    board = {r["model_name"]: r for r in result.leaderboard.collect()}
    rows = [
        ("GLM", severity.GLM_PARAMS["max_iter"], None, severity.GLM_PARAMS["reg_param"]),
        ("GBT", severity.GBT_PARAMS["max_iter"], severity.GBT_PARAMS["max_depth"], None),
    ]
    recs = spark.createDataFrame(
        [
            (uuid.uuid4().hex, "severity_bakeoff", f"{t}_bakeoff", t, it, d, rp, result.train_rows,
             board[t]["rmse"], board[t]["mae"], "FINISHED")
            for t, it, d, rp in rows
        ],
        "run_id string, experiment string, run_name string, model_type string, max_iter int, "
        "max_depth int, reg_param double, train_rows bigint, rmse double, mae double, status string",
    ).withColumn("started_at", F.localtimestamp()).withColumn("ended_at", F.localtimestamp())
    reg.append_runs(recs)
    return recs


def run_record(spark: SparkSession, tables_dir: str, registry_root: str | None = None) -> DataFrame:
    """Append both bake-off candidates' params, train size and test metrics to the runs table."""
    m = modelling_from_tables(spark, tables_dir)
    result = run_bake_off(m)
    recs = record_bake_off(spark, Registry(spark, registry_root or registry_dir(spark)), result)
    result.release()
    m.release()
    return recs.select("model_type", "max_iter", "max_depth", "reg_param", "train_rows", "rmse", "mae")


# ------------------------------------------------------------------ publishing


def modelling_signature(m: Modelling) -> list[tuple[str, str]]:
    """Input signature of a model trained on the modelling table, as inferred from it."""
    return signature_of(m.table.schema)


def model_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published severity model's input and output columns with types."""
    # only types are needed, so no claim is read
    table = load(spark, tables_dir, "claims").select(
        "claim_id", "total_claim_cost", above_flag("total_claim_cost").alias("is_litigated"), F.lit(None).cast(VectorUDT()).alias("features")
    )
    return signature_rows(spark, signature_of(table.schema), [("prediction", "double")])


def publish_gbt(spark: SparkSession, m: Modelling, reg: Registry) -> tuple[int, DataFrame]:
    """Fit the GBT on the training split, record the run and publish a new version.

    The version stores the regressor and, beside it, the fitted feature
    pipeline, so it can score raw claims as well as modelling-table rows.
    """
    train, test = training_sets(m)
    train_rows = train.count()
    model = severity.fit_gbt(train)
    metrics = regression_metrics(model.transform(test)).first()
    run_id = uuid.uuid4().hex
    record = spark.createDataFrame(
        [(run_id, "severity_registry", PUBLISH_RUN_NAME, "GBTRegressor",
          severity.GBT_PARAMS["max_iter"], severity.GBT_PARAMS["max_depth"], None, train_rows,
          metrics["rmse"], metrics["mae"], "FINISHED")],
        "run_id string, experiment string, run_name string, model_type string, max_iter int, "
        "max_depth int, reg_param double, train_rows bigint, rmse double, mae double, status string",
    ).withColumn("started_at", F.localtimestamp()).withColumn("ended_at", F.localtimestamp())
    reg.append_runs(record)
    version = reg.publish(
        model, SEVERITY_MODEL_NAME, modelling_signature(m), run_id=run_id, features=m.pipeline
    )
    return version, record


def model_registry_publish(spark: SparkSession, tables_dir: str, registry_root: str | None = None) -> DataFrame:
    """Refit the GBT, record its run and register it as a new version with a signature."""
    reg = Registry(spark, registry_root or registry_dir(spark))
    m = modelling_from_tables(spark, tables_dir)
    _, record = publish_gbt(spark, m, reg)
    m.release()
    return record.select("run_name", "model_type", "max_iter", "max_depth", "train_rows", "rmse", "mae")


def ensure_published_gbt(spark: SparkSession, tables_dir: str, reg: Registry) -> None:
    """Make sure ``reg`` holds a published GBT version, publishing one if it has none."""
    if reg.latest(SEVERITY_MODEL_NAME, GBT_CLASS) is None:
        m = modelling_from_tables(spark, tables_dir)
        publish_gbt(spark, m, reg)
        m.release()


def score_raw(reg: Registry, df: DataFrame) -> DataFrame:
    """Score raw claim rows with the latest published GBT version (signature checked)."""
    return reg.score(
        df, SEVERITY_MODEL_NAME, model_class=GBT_CLASS, raw_inputs=RAW_INPUTS
    )


def publish_and_score(spark: SparkSession, tables_dir: str, registry_root: str | None = None) -> DataFrame:
    """Publish the champion with its encoders as one model, reload it and score raw claims."""
    reg = Registry(spark, registry_root or registry_dir(spark))
    m = modelling_from_tables(spark, tables_dir)
    result = run_bake_off(m)
    whole = PipelineModel(stages=[*m.pipeline.stages, result.champion_model])
    name = f"{SEVERITY_MODEL_NAME}_raw"
    runs = {r["model_type"]: r["run_id"] for r in record_bake_off(spark, reg, result).collect()}
    version = reg.publish(whole, name, list(RAW_INPUTS), run_id=runs[result.champion])
    result.release()
    scorable = load(spark, tables_dir, "claims").where(F.col("store_age_years").isNotNull())
    raw = distinct_claims(scorable, [c for c, _ in RAW_INPUTS])
    m.release()
    return reg.score(raw, name, version).select("claim_id", "prediction")


def open_claims_to_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct open claims with what the severity models read and their reserve."""
    open_rows = load(spark, tables_dir, "claims").where(F.col("total_claim_cost").isNull())
    return distinct_claims(open_rows, [*(c for c, _ in RAW_INPUTS), "initial_reserve"])


def fnol_batch_scoring(spark: SparkSession, tables_dir: str, registry_root: str | None = None,
                       target: str | None = None) -> DataFrame:
    """Score open claims with the latest published GBT and flag the riskiest tenth.

    Open claims without a store age cannot be scored; they are written to a
    rejects table beside the scored claims.
    """
    root = target or new_work_dir(spark, "fnol_batch")
    reg = Registry(spark, registry_root or registry_dir(spark))
    ensure_published_gbt(spark, tables_dir, reg)
    open_claims = open_claims_to_score(spark, tables_dir)
    write_table(
        open_claims.where(F.col("store_age_years").isNull()).select(
            "claim_id", F.lit("age_null").alias("reason")
        ),
        f"{root}/rejects",
    )
    scored = score_raw(reg, open_claims.where(F.col("store_age_years").isNotNull()))
    b = equal_count_buckets(
        scored.select("claim_id", "prediction"), 10, ["prediction", "claim_id"], "decile"
    )
    out = b.select(
        "claim_id",
        "prediction",
        "decile",
        (F.col("decile") == 10).cast("int").alias("high_exposure"),
    )
    write_table(out, f"{root}/scored")
    return spark.read.parquet(f"{root}/scored")


def open_claims_reserve_gap(spark: SparkSession, tables_dir: str, registry_root: str | None = None) -> DataFrame:
    """Predicted ultimate cost against initial reserves of open claims, per brand."""
    reg = Registry(spark, registry_root or registry_dir(spark))
    ensure_published_gbt(spark, tables_dir, reg)
    o = open_claims_to_score(spark, tables_dir).where(
        F.col("initial_reserve").isNotNull() & F.col("store_age_years").isNotNull()
    )
    scored = score_raw(reg, o)
    return (
        scored.groupBy("brand")
        .agg(
            F.count(F.lit(1)).alias("open_claims"),
            F.sum("initial_reserve").alias("reserve_total"),
            F.sum("prediction").alias("predicted_total"),
        )
        .withColumn("gap", F.col("predicted_total") - F.col("reserve_total"))
    )

# ------------------------------------------------------------------ end to end


def severity_end_to_end(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Raw claims to the champion's lift table, writing every intermediate table.

    claims table -> modelling table (+ quarantine) -> bake-off leaderboard ->
    lift table. Each stage reads the table the previous stage wrote, so the
    lineage is cut at every table and a lost executor recomputes one stage.
    """
    root = target or new_work_dir(spark, "severity_end_to_end")
    write_table(build_claims(load(spark, tables_dir, "claims")), f"{root}/claims")
    m = build_modelling(spark.read.parquet(f"{root}/claims"))
    write_table(m.table, f"{root}/modelling")
    write_table(m.quarantine, f"{root}/quarantine")
    m.release()
    modelling = spark.read.parquet(f"{root}/modelling").withColumn("split", split_label("claim_id"))
    labelled = modelling.where(F.col("total_claim_cost") > 0)
    result = severity.bake_off(
        labelled.where(F.col("split") == "train"), labelled.where(F.col("split") == "test")
    )
    write_table(result.leaderboard, f"{root}/leaderboard")
    write_table(champion_lift(result), f"{root}/lift")
    result.release()
    return spark.read.parquet(f"{root}/lift").orderBy("decile")
