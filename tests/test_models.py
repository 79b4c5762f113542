"""Model fits, the bake-off and the registry on frames built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.regression import GBTRegressor, GeneralizedLinearRegression
from pyspark.sql import functions as F

from claimrisk.functions import uniform
from claimrisk.models import severity
from claimrisk.models.one_factor import fit_one_factor, predict_one_factor
from claimrisk.models.registry import Registry, signature_of
from claimrisk.operators import derive
from claimrisk.operators.features import RAW_INPUTS
from claimrisk.operators.scoring import lift_table
from claimrisk.plans.modelling import build_modelling, training_sets
from claimrisk.session import new_work_dir
from claimrisk.sources.tables import SchemaMismatchError

LEVEL_MEANS = {"cheap": 1000.0, "mid": 5000.0, "dear": 40000.0}


@pytest.fixture(scope="module")
def one_factor_rows(spark):
    # claims with three made-up claim types whose costs differ only by type
    keys = spark.range(3000).withColumnRenamed("id", "claim_id")
    kind = derive.weighted_category("claim_id", [("cheap", 0.5), ("mid", 0.3), ("dear", 0.2)], "kind")
    mean = F.when(kind == "cheap", 1000.0).when(kind == "mid", 5000.0).otherwise(40000.0)
    return keys.select(
        "claim_id",
        kind.alias("claim_type"),
        (mean * (F.lit(0.5) + uniform("claim_id", "noise"))).alias("total_claim_cost"),
    ).cache()


def test_one_factor_closed_form_equals_mllib_glm(spark, one_factor_rows):
    df = one_factor_rows
    idx = StringIndexer(inputCol="claim_type", outputCol="i").fit(df)
    enc = OneHotEncoder(inputCol="i", outputCol="features", dropLast=True).fit(idx.transform(df))
    x = enc.transform(idx.transform(df))
    glm = GeneralizedLinearRegression(family="gamma", link="log", labelCol="total_claim_cost",
                                      regParam=0.0, tol=1e-12, maxIter=100).fit(x)
    mllib = {r["claim_type"]: r["prediction"] for r in
             glm.transform(x).groupBy("claim_type").agg(F.first("prediction").alias("prediction")).collect()}
    ours = {r["claim_type"]: r["prediction"] for r in fit_one_factor(df, "claim_type").collect()}
    for k, v in ours.items():
        assert math.isclose(v, mllib[k], rel_tol=1e-9)


def test_one_hot_gbt_single_tree_predicts_group_means(spark, one_factor_rows):
    df = one_factor_rows
    idx = StringIndexer(inputCol="claim_type", outputCol="i").fit(df)
    enc = OneHotEncoder(inputCol="i", outputCol="features", dropLast=False).fit(idx.transform(df))
    x = enc.transform(idx.transform(df))
    gbt = GBTRegressor(labelCol="total_claim_cost", maxIter=1, maxDepth=3, seed=1).fit(x)
    got = {r["claim_type"]: r["p"] for r in
           gbt.transform(x).groupBy("claim_type").agg(F.first("prediction").alias("p")).collect()}
    means = {r["claim_type"]: r["prediction"] for r in fit_one_factor(df, "claim_type").collect()}
    for k in means:
        assert math.isclose(got[k], means[k], rel_tol=1e-9)


def test_unseen_level_gets_overall_mean(spark):
    train = spark.createDataFrame([("a", 10.0), ("a", 20.0), (None, 40.0)], "t string, total_claim_cost double")
    test = spark.createDataFrame([("a",), ("zz",), (None,)], "t string")
    got = {r["t"]: r["prediction"] for r in predict_one_factor(test, fit_one_factor(train, "t"), "t").collect()}
    assert got == {"a": 15.0, "zz": 70.0 / 3, None: 40.0}


def test_gamma_label_zero_is_an_error(spark):
    from pyspark.ml.linalg import Vectors, VectorUDT
    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("claim_id", T.LongType()),
        T.StructField("features", VectorUDT()),
        T.StructField("total_claim_cost", T.DoubleType()),
    ])
    df = spark.createDataFrame([(1, Vectors.dense([1.0]), 0.0), (2, Vectors.dense([2.0]), 5.0)], schema)
    with pytest.raises(Exception, match="positive"):
        severity.fit_glm(df)


def _claims_like(df):
    """Fill the remaining raw claim columns with made-up constants."""
    return df.withColumns(
        {
            "brand": F.lit("b"),
            "region": F.lit("r"),
            "incident_date": F.lit(dt.date(2024, 6, 5)),
        }
    )


def test_gbt_wins_on_an_interaction(spark):
    """Cost is high only when exactly one of 'old store' and 'fryer claim' holds."""
    keys = spark.range(4000).withColumnRenamed("id", "claim_id")
    age = F.floor(F.lit(20) * uniform("claim_id", "age")).cast("int")
    fryer = uniform("claim_id", "type") < 0.5
    old = age >= 10
    high = (old & ~fryer) | (~old & fryer)
    cost = F.when(high, 30000.0).otherwise(2000.0) * (F.lit(0.9) + F.lit(0.2) * uniform("claim_id", "n"))
    df = _claims_like(keys.select(
        "claim_id",
        age.alias("store_age_years"),
        F.when(fryer, "fryer").otherwise("other").alias("claim_type"),
        cost.alias("total_claim_cost"),
    ))
    m = build_modelling(df)
    train, test = training_sets(m)
    result = severity.bake_off(train, test)
    board = {r["model_name"]: r["rmse"] for r in result.leaderboard.collect()}
    assert result.champion == "GBT" and board["GBT"] < 0.5 * board["GLM"]
    m.release()


def test_planted_signal_meets_targets(spark):
    """50,000 planted claims: decile lift and champion error near their closed-form values."""
    keys = spark.range(50000).withColumnRenamed("id", "claim_id")
    planted = derive.planted_claims(keys)
    m = build_modelling(planted)
    train, test = training_sets(m)
    result = severity.bake_off(train, test)
    lift = {r["decile"]: r for r in lift_table(result.champion_predictions(), with_counts=False).collect()}
    d1, d10 = lift[1]["avg_actual_cost"], lift[10]["avg_actual_cost"]
    assert 3600 <= d1 <= 4200
    assert 33000 <= d10 <= 38500
    assert 8.2 <= d10 / d1 <= 10.2
    champion_rmse = result.leaderboard.where("is_champion").first()["rmse"]
    assert 9200 <= champion_rmse <= 10500
    m.release()


def test_publish_reload_and_score_raw_rows(spark, one_factor_rows):
    df = _claims_like(one_factor_rows.withColumn("store_age_years", (F.col("claim_id") % 20).cast("int")))
    m = build_modelling(df)
    train, _ = training_sets(m)
    model = severity.fit_gbt(train, max_iter=3)
    reg = Registry(spark, new_work_dir(spark, "test_registry"))
    v1 = reg.publish(model, "sev", signature_of(m.table.schema), features=m.pipeline)
    v2 = reg.publish(model, "sev", signature_of(m.table.schema), features=m.pipeline)
    assert (v1, v2) == (1, 2)
    direct = {r["claim_id"]: r["prediction"] for r in model.transform(m.featurized).collect()}
    reloaded = {r["claim_id"]: r["prediction"] for r in reg.score(df, "sev", raw_inputs=RAW_INPUTS).collect()}
    assert reloaded == direct
    with pytest.raises(SchemaMismatchError, match="missing column claim_type"):
        reg.score(df.drop("claim_type"), "sev", raw_inputs=RAW_INPUTS)
    versions = reg.versions().collect()
    assert sorted(r["version"] for r in versions) == [1, 2]
    assert [c["name"] for c in versions[0]["input_columns"]] == [
        "claim_id", "total_claim_cost", "is_litigated", "features"]
    m.release()


def test_null_store_age_is_quarantined(spark):
    df = _claims_like(spark.createDataFrame(
        [(1, None, "t", 10.0), (2, 3, "t", 20.0)],
        "claim_id long, store_age_years int, claim_type string, total_claim_cost double"))
    m = build_modelling(df)
    assert [tuple(r) for r in m.quarantine.collect()] == [(1, "age_null")]
    assert [r["claim_id"] for r in m.table.collect()] == [2]
    m.release()


def test_label_guard_does_not_fire_on_valid_rows(spark):
    df = spark.createDataFrame([(1.0,)], "total_claim_cost double")
    assert severity.guard_positive(df).first()[0] == 1.0
    with pytest.raises(PySparkException):
        severity.guard_positive(spark.createDataFrame([(None,)], "total_claim_cost double")).collect()


def test_unpenalised_glm_with_base_level_dropped(spark, one_factor_rows):
    """With no penalty and the base level dropped, the GLM recovers the level means."""
    from claimrisk.operators.features import feature_pipeline, fit_vocabularies

    df = _claims_like(one_factor_rows.withColumn("store_age_years", F.lit(1)))
    vocab = fit_vocabularies(df)
    pipe = feature_pipeline(vocab, ["claim_type"], [], sample=df, drop_base_level=True)
    x = pipe.transform(df)
    assert x.first()["features"].size == len(vocab["claim_type"]) - 1
    glm = severity.fit_glm(x, reg_param=0.0, max_iter=50)
    got = {r["claim_type"]: r["p"] for r in
           glm.transform(x).groupBy("claim_type").agg(F.first("prediction").alias("p")).collect()}
    means = {r["claim_type"]: r["prediction"] for r in fit_one_factor(df, "claim_type").collect()}
    for k in means:
        assert math.isclose(got[k], means[k], rel_tol=1e-6)


def _alike_claims(spark):
    """Training claims of 12 kinds, each with its own mean cost."""
    df = _claims_like(spark.range(0, 3000, 1, 16).select(
        F.col("id").alias("claim_id"),
        (F.col("id") % 4 * 5).cast("int").alias("store_age_years"),
        F.concat(F.lit("type "), F.col("id") % 3).alias("claim_type"),
        ((1 + F.col("id") % 3) * (1000 + 700 * (F.col("id") % 4)) * (0.5 + uniform("id", "cost"))).alias("total_claim_cost"),
    ))
    return build_modelling(df)


def test_models_learn_from_merged_claims_what_they_learn_from_single_ones(spark):
    from pyspark.ml.regression import GBTRegressor, GeneralizedLinearRegression

    m = _alike_claims(spark)
    train, test = training_sets(m)
    with severity.learning_rows(train) as rows:
        # the passes of a fit read 12 rows in one task, however many claims and partitions there are
        assert rows.count() == 12 and rows.rdd.getNumPartitions() == 1
        assert rows.agg(F.sum(severity.WEIGHT)).first()[0] == train.count()
    settings = {"labelCol": "total_claim_cost"}
    single = (
        GBTRegressor(maxIter=20, maxDepth=5, seed=42, **settings).fit(train),
        GeneralizedLinearRegression(family="gamma", link="log", maxIter=10, regParam=0.3, **settings).fit(train),
    )
    for model, expected in zip((severity.fit_gbt(train), severity.fit_glm(train)), single, strict=True):
        got, want = ([r["prediction"] for r in f.transform(test).orderBy("claim_id").collect()] for f in (model, expected))
        assert got == pytest.approx(want, rel=1e-6)
    m.release()


def test_bake_off_fits_on_merged_claims(spark, monkeypatch):
    m = _alike_claims(spark)
    train, test = training_sets(m)
    read = {}
    for name in ("fit_glm", "fit_gbt"):
        def fit(rows, *args, name=name, original=getattr(severity, name), **kw):
            read[name] = rows.count()
            return original(rows, *args, **kw)

        monkeypatch.setattr(severity, name, fit)
    result = severity.bake_off(train, test)
    assert read == {"fit_glm": 12, "fit_gbt": 12}
    assert result.train_rows == train.count()
    result.release()
    m.release()
