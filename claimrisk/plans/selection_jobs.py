"""Model jobs around the severity fit: tuning, retraining with promotion, and the litigation classifier."""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.functions.draws import uniform
from claimrisk.functions.flags import above_flag
from claimrisk.models import severity
from claimrisk.models.registry import Registry
from claimrisk.operators.scoring import regression_metrics
from claimrisk.plans.claims_jobs import MERGE_STATE, merge_updates
from claimrisk.plans.modelling import FEATURE_INPUTS, build_modelling, modelling_from_tables, training_sets
from claimrisk.plans.model_jobs import modelling_signature
from claimrisk.session import new_work_dir, registry_dir
from claimrisk.sources.tables import load, write_table

log = logging.getLogger(__name__)

RUN_COLUMNS = (
    "run_id string, experiment string, run_name string, model_type string, max_iter int, max_depth int, "
    "reg_param double, train_rows bigint, rmse double, mae double, status string"
)


def _record(reg: Registry, rows: list[tuple]) -> None:
    """Append finished runs, given as tuples of :data:`RUN_COLUMNS`, to the runs table."""
    now = F.localtimestamp()
    reg.append_runs(reg.spark.createDataFrame(rows, RUN_COLUMNS).withColumns({"started_at": now, "ended_at": now}))


# ---------------------------------------------------------------- litigation


def litigation_propensity(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Probability that a claim ends above the litigation threshold, for open claims and labelled test claims.

    A logistic regression on the features of the severity models, fitted on
    the training claims whose outcome is known. Its mean probability equals the
    litigated share there. How well it ranks the test claims (the share of
    pairs in which the litigated claim comes first) is logged and written to
    ``<target>/ranking``; it is null where the test claims have one outcome only.
    """
    root = target or new_work_dir(spark, "litigation_propensity")
    m = modelling_from_tables(spark, tables_dir)
    rows = m.featurized.select("claim_id", "split", "features", above_flag("total_claim_cost").alias("is_litigated"))
    known = F.col("is_litigated").isNotNull()
    train = rows.where(known & (F.col("split") == "train"))
    model = LogisticRegression(labelCol="is_litigated", maxIter=50).fit(severity.require_rows(train))
    scored = model.transform(rows.where(~known | (F.col("split") == "test")))
    scored = scored.select("claim_id", "is_litigated", vector_to_array("probability")[1].alias("probability"))
    write_table(scored, f"{root}/scored")
    m.release()

    scored = spark.read.parquet(f"{root}/scored")
    tested = scored.where(known)
    outcomes = tested.select("is_litigated").distinct().count()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="is_litigated", numBins=0)
    ranked = evaluator.evaluate(tested) if outcomes == 2 else None
    log.info("share of correctly ranked test pairs: %s", ranked)
    write_table(spark.createDataFrame([(ranked,)], "ranked_pairs double"), f"{root}/ranking")
    return scored


# ---------------------------------------------------------------- tuning

#: (model_type, reg_param, max_depth) of each candidate; the first wins a tie.
CANDIDATES = (
    ("GLM", 0.01, None), ("GLM", 0.1, None), ("GLM", 0.3, None),
    ("GBT", None, 3), ("GBT", None, 5), ("GBT", None, 7),
)
FOLDS = 3


def _fit(candidate: tuple, rows: DataFrame):
    """Fit a candidate on merged training rows."""
    kind, reg_param, max_depth = candidate
    if kind == "GLM":
        return severity.fit_glm(rows, reg_param=reg_param, weight=severity.WEIGHT)
    return severity.fit_gbt(rows, max_depth=max_depth, weight=severity.WEIGHT)


def _fold_errors(claims: DataFrame, models: list) -> list[tuple[int, float, float]]:
    """Each model's (rows, sum of squared errors, sum of absolute errors) over ``claims``, which are read once."""
    for c, model in enumerate(models):
        claims = model.copy().setPredictionCol(f"prediction_{c}").transform(claims)
    errors = [F.col(severity.LABEL) - F.col(f"prediction_{c}") for c in range(len(models))]
    rows, *sums = claims.agg(F.count(F.lit(1)), *(F.sum(s) for e in errors for s in (e * e, F.abs(e)))).first()
    return [(rows, sums[2 * c] or 0.0, sums[2 * c + 1] or 0.0) for c in range(len(models))]


def severity_tuning(spark: SparkSession, tables_dir: str, registry_root: str | None = None) -> DataFrame:
    """Compare settings of the severity models by cross-validation on the training claims.

    Every candidate predicts each training claim once, from a fit on the other
    folds. Only the one with the lowest error is fitted on all training claims
    and measured on the test claims. Each candidate's settings and error are
    appended to the runs table. Folds are drawn from the claim number. Without
    training claims in every fold it stops with an error.

    All fits read the same rows, in which claims of equal features and fold are
    merged. The claims themselves are read once per fold, for the errors of all
    candidates.
    """
    m = modelling_from_tables(spark, tables_dir)
    train, test = training_sets(m)
    fold = F.floor(uniform("claim_id", "fold") * FOLDS).cast("int")
    train = train.select("claim_id", "features", severity.LABEL, fold.alias("fold"))
    candidates = range(len(CANDIDATES))

    with severity.learning_rows(train, by=["fold"]) as rows:
        train_rows = int(rows.agg(F.sum(severity.WEIGHT)).first()[0] or 0)
        # independent fits, each distributed; started together, their stages fill the cluster
        with ThreadPoolExecutor(max_workers=6) as pool:
            tasks = [(c, held) for c in candidates for held in range(FOLDS)]
            models = dict(zip(tasks, pool.map(lambda t: _fit(CANDIDATES[t[0]], rows.where(F.col("fold") != t[1])), tasks), strict=True))
        parts = [_fold_errors(train.where(F.col("fold") == held), [models[c, held] for c in candidates]) for held in range(FOLDS)]
        results = []
        for c, settings in enumerate(CANDIDATES):
            claims, squares, absolutes = (sum(p[c][k] for p in parts) for k in range(3))
            results.append((*settings, claims, (squares / claims) ** 0.5 if claims else None, absolutes / claims if claims else None))
        best = min((c for c, r in enumerate(results) if r[4] is not None), key=lambda c: results[c][4], default=None)
        chosen = None if best is None else _fit(CANDIDATES[best], rows)
    test_rmse = None if chosen is None else regression_metrics(chosen.transform(test)).first()["rmse"]
    m.release()

    runs = []
    for c, (kind, reg_param, depth, _, rmse, mae) in enumerate(results, 1):
        rounds = severity.GLM_PARAMS["max_iter"] if kind == "GLM" else severity.GBT_PARAMS["max_iter"]
        runs.append((uuid.uuid4().hex, "severity_tuning", f"candidate_{c}", kind, rounds, depth, reg_param, train_rows, rmse, mae, "FINISHED"))
    _record(Registry(spark, registry_root or registry_dir(spark)), runs)
    return spark.createDataFrame(
        [(c + 1, *r[:5], int(c == best), test_rmse if c == best else None) for c, r in enumerate(results)],
        "candidate int, model_type string, reg_param double, max_depth int, cv_rows bigint, cv_rmse double, chosen int, test_rmse double",
    )


# ---------------------------------------------------------------- retraining

#: Registered apart from the published severity model, which scoring jobs take the newest version of.
RETRAINED_MODEL_NAME = "claims_severity_retrained"


def model_retrain_promote(spark: SparkSession, tables_dir: str, registry_root: str | None = None) -> DataFrame:
    """Retrain the severity model on claims with their changes merged, and promote it if it is better.

    The current model learns from the costs in the extract, the retrained one
    from those that the change feed leaves. Both predict the test claims that
    have a merged cost. The retrained model becomes a new version with its run;
    it goes into production only if its RMSE is strictly lower. Otherwise the
    production version stays, and where there is none yet, the current model
    is registered as such.
    """
    reg = Registry(spark, registry_root or registry_dir(spark))
    claims = load(spark, tables_dir, "claims").withColumn("extract_cost", F.col("total_claim_cost"))
    merged = merge_updates(claims, load(spark, tables_dir, "claim_updates"), [*FEATURE_INPUTS, "extract_cost", *MERGE_STATE])
    m = build_modelling(merged, extra_cols=["extract_cost"])
    rows = m.featurized.select("claim_id", "split", "features", "extract_cost", "total_claim_cost").persist(StorageLevel.MEMORY_AND_DISK)
    learn = rows.where(F.col("split") == "train")
    test = severity.positive_labels(rows.where(F.col("split") == "test"))
    labels = {"current": "extract_cost", "retrained": "total_claim_cost"}

    def fit(label: str) -> tuple:
        train = severity.positive_labels(learn, label)
        model = severity.fit_gbt(train, label=label)
        return model, train.count(), regression_metrics(model.transform(test)).first()

    with ThreadPoolExecutor(max_workers=2) as pool:
        fitted = dict(zip(labels, pool.map(fit, labels.values()), strict=True))
    rmse = {name: metrics["rmse"] for name, (_, _, metrics) in fitted.items()}
    better = rmse["retrained"] is not None and rmse["retrained"] < rmse["current"]

    def publish(name: str, stage: str) -> int:
        model, train_rows, metrics = fitted[name]
        run = uuid.uuid4().hex
        params = severity.GBT_PARAMS
        _record(reg, [(run, "severity_retraining", name, "GBT", params["max_iter"], params["max_depth"], None,
                       train_rows, metrics["rmse"], metrics["mae"], "FINISHED")])
        return reg.publish(model, RETRAINED_MODEL_NAME, modelling_signature(m), run_id=run, stage=stage, features=m.pipeline)

    if not better and reg.production(RETRAINED_MODEL_NAME) is None:
        publish("current", "Production")
    publish("retrained", "Production" if better else "Staging")
    rows.unpersist()
    m.release()
    return spark.createDataFrame(
        [(n, t, r["rows"], r["rmse"], r["mae"], int((n == "retrained") == better)) for n, (_, t, r) in fitted.items()],
        "model string, train_rows bigint, test_rows bigint, rmse double, mae double, in_production int",
    )
