"""Model jobs on the real tables: quality against a naive forecast, terms, metadata."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from claimrisk.models.registry import Registry
from claimrisk.operators.split import split_label
from claimrisk.plans import feature_jobs, model_jobs
from claimrisk.session import new_work_dir
from claimrisk.sources.tables import distinct_claims, load
from claimrisk.streaming import scoring_stream


@pytest.fixture(scope="module")
def mid(data_root):
    return f"{data_root}/sf0.01"


def _mean_forecast_rmse(spark, tables_dir):
    c = distinct_claims(load(spark, tables_dir, "claims").where(
        (F.col("total_claim_cost") > 0) & F.col("store_age_years").isNotNull()),
        ["total_claim_cost"]).withColumn("split", split_label("claim_id"))
    mean = c.where("split = 'train'").agg(F.avg("total_claim_cost")).first()[0]
    return c.where("split = 'test'").agg(
        F.sqrt(F.avg((F.col("total_claim_cost") - F.lit(mean)) ** 2))).first()[0]


def _rmse(df):
    return df.agg(F.sqrt(F.avg((F.col("total_claim_cost") - F.col("prediction")) ** 2))).first()[0]


@pytest.mark.parametrize("job", [model_jobs.glm_gamma, model_jobs.gbt_regression], ids=lambda j: j.__name__)
def test_model_beats_the_mean_forecast(spark, mid, job):
    out = job(spark, mid)
    assert out.columns == ["claim_id", "total_claim_cost", "prediction"]
    assert out.where("total_claim_cost <= 0 OR prediction IS NULL").count() == 0
    # L2 0.3 shrinks the GLM toward the mean; on sf0.01 it lands near 0.8 of the naive error
    assert _rmse(out) < 0.9 * _mean_forecast_rmse(spark, mid)


def test_relativities_terms_follow_the_slots(spark, small_dir):
    rel = model_jobs.glm_relativities(spark, small_dir).collect()
    assert rel[0]["term"] == "intercept" and rel[0]["slot"] is None
    slots = [r["slot"] for r in rel[1:]]
    assert slots == list(range(len(slots)))
    assert [r["term"] for r in rel[-3:]] == ["store_age_years", "is_weekend", "is_winter"]
    assert all(math.isclose(r["relativity"], math.exp(r["coefficient"])) for r in rel)
    vocab = feature_jobs.category_index(spark, small_dir).where("column_name = 'brand'")
    top_brand = vocab.where("category_index = 0").first()["value"]
    assert rel[1]["term"] == f"brand={top_brand}"


def test_importances_sum_to_one(spark, small_dir):
    imp = model_jobs.gbt_feature_importance(spark, small_dir).collect()
    assert math.isclose(sum(r["importance"] for r in imp), 1.0, rel_tol=1e-9)
    assert all(r["slot"] is not None for r in imp)


def test_modelling_table_keeps_slot_metadata(spark, small_dir):
    root = new_work_dir(spark, "test_feature_engineering")
    feature_jobs.feature_engineering(spark, small_dir, target=root)
    stored = spark.read.parquet(f"{root}/modelling")
    meta = stored.schema["features"].metadata["ml_attr"]
    names = [a["name"] for group in meta["attrs"].values() for a in group]
    assert meta["num_attrs"] == len(names)
    assert any(n.startswith("brand_vec_") for n in names) and "store_age_years" in names


def test_bakeoff_lift_rises(spark, small_dir):
    lift = model_jobs.severity_bakeoff(spark, small_dir).collect()
    assert [r["decile"] for r in lift] == list(range(1, 11))
    assert lift[-1]["avg_actual_cost"] > 3 * lift[0]["avg_actual_cost"]


def test_run_record_appends(spark, small_dir):
    root = new_work_dir(spark, "test_runs")
    first = model_jobs.run_record(spark, small_dir, registry_root=root).collect()
    second = model_jobs.run_record(spark, small_dir, registry_root=root).collect()
    assert sorted(r["model_type"] for r in first) == ["GBT", "GLM"]
    assert sorted(r["model_type"] for r in second) == ["GBT", "GLM"]
    assert Registry(spark, root).runs().count() == 4


def test_scoring_jobs_use_the_published_version(spark, small_dir):
    root = new_work_dir(spark, "test_published")
    model_jobs.model_registry_publish(spark, small_dir, registry_root=root)
    reg = Registry(spark, root)
    published = reg.latest(model_jobs.SEVERITY_MODEL_NAME, model_jobs.GBT_CLASS)
    scored = {r["claim_id"]: r["prediction"] for r in model_jobs.fnol_batch_scoring(spark, small_dir, registry_root=root).collect()}
    model_jobs.open_claims_reserve_gap(spark, small_dir, registry_root=root).collect()
    streamed = scoring_stream.fnol_stream_scoring(spark, small_dir, registry_root=root).collect()
    assert reg.latest(model_jobs.SEVERITY_MODEL_NAME, model_jobs.GBT_CLASS) == published
    both = [(r["prediction"], scored[r["claim_id"]]) for r in streamed if r["claim_id"] in scored]
    assert both and all(math.isclose(a, b) for a, b in both)


def _pandas_deciles(pdf, n=10):
    """Brute-force ntile over (prediction, claim_id)."""
    pdf = pdf.sort_values(["prediction", "claim_id"]).reset_index(drop=True)
    size = len(pdf)
    q, r = divmod(size, n)
    out = []
    for i in range(size):
        out.append(i // (q + 1) + 1 if i < r * (q + 1) else r + (i - r * (q + 1)) // q + 1)
    pdf["expected"] = out
    return pdf


def test_batch_score_keeps_every_row_and_is_repeatable(spark, small_dir):
    a = model_jobs.batch_score(spark, small_dir)
    rows = a.collect()
    table = feature_jobs.feature_engineering(spark, small_dir)
    assert len(rows) == table.count() == len({r["claim_id"] for r in rows})
    assert a.columns == ["claim_id", "total_claim_cost", "is_litigated", "prediction"]
    again = {r["claim_id"]: r["prediction"] for r in a.collect()}
    assert again == {r["claim_id"]: r["prediction"] for r in rows}


def test_model_signature_rows(spark, small_dir):
    rows = [tuple(r) for r in model_jobs.model_signature(spark, small_dir).collect()]
    assert rows == [
        ("input", 1, "claim_id", "bigint"),
        ("input", 2, "total_claim_cost", "double"),
        ("input", 3, "is_litigated", "int"),
        ("input", 4, "features", "vector"),
        ("output", 1, "prediction", "double"),
    ]


def test_registry_publish_records_run_and_versions(spark, small_dir):
    from claimrisk.models.registry import Registry

    root = new_work_dir(spark, "test_registry_publish")
    rec = model_jobs.model_registry_publish(spark, small_dir, registry_root=root).collect()
    model_jobs.model_registry_publish(spark, small_dir, registry_root=root).collect()
    assert len(rec) == 1
    r = rec[0]
    assert (r["run_name"], r["model_type"], r["max_iter"], r["max_depth"]) == (
        "GBT_Production_Candidate", "GBTRegressor", 20, 5)
    reg = Registry(spark, root)
    versions = sorted(v["version"] for v in reg.versions().collect())
    assert versions == [1, 2]
    assert reg.runs().count() == 2


def test_fnol_batch_deciles_follow_predictions(spark, small_dir):
    out = model_jobs.fnol_batch_scoring(spark, small_dir)
    pdf = _pandas_deciles(out.toPandas())
    assert (pdf["decile"] == pdf["expected"]).all()
    assert ((pdf["decile"] == 10) == (pdf["high_exposure"] == 1)).all()
    open_claims = distinct_claims(load(spark, small_dir, "claims").where(
        F.col("total_claim_cost").isNull() & F.col("store_age_years").isNotNull()), [])
    assert len(pdf) == open_claims.count()


def test_reserve_gap_sums(spark, small_dir):
    gap = model_jobs.open_claims_reserve_gap(spark, small_dir).collect()
    for r in gap:
        assert math.isclose(r["gap"], r["predicted_total"] - r["reserve_total"], rel_tol=1e-9)
    open_claims = distinct_claims(load(spark, small_dir, "claims").where(
        F.col("total_claim_cost").isNull() & F.col("store_age_years").isNotNull()
        & F.col("initial_reserve").isNotNull()), ["initial_reserve"])
    assert sum(r["open_claims"] for r in gap) == open_claims.count()
    assert math.isclose(sum(r["reserve_total"] for r in gap),
                        open_claims.agg(F.sum("initial_reserve")).first()[0], rel_tol=1e-9)


def test_publish_and_score_matches_in_memory_champion(spark, small_dir):
    scored = {r["claim_id"]: r["prediction"] for r in model_jobs.publish_and_score(spark, small_dir).collect()}
    m = model_jobs.modelling_from_tables(spark, small_dir)
    result = model_jobs.run_bake_off(m)
    direct = {r["claim_id"]: r["prediction"] for r in result.champion_model.transform(m.featurized).collect()}
    assert set(scored) == set(direct)
    # same rows, same partitioning and seed: the refit champion is the same model
    assert all(math.isclose(scored[k], direct[k], rel_tol=1e-9) for k in direct)
    m.release()


def test_end_to_end_writes_every_table(spark, small_dir):
    root = new_work_dir(spark, "test_e2e")
    lift = model_jobs.severity_end_to_end(spark, small_dir, target=root).collect()
    assert [r["decile"] for r in lift] == list(range(1, 11))
    for name in ("claims", "modelling", "quarantine", "leaderboard", "lift"):
        assert spark.read.parquet(f"{root}/{name}").count() > 0
    board = spark.read.parquet(f"{root}/leaderboard").collect()
    assert sorted(r["model_name"] for r in board) == ["GBT", "GLM"]
    assert sum(r["is_champion"] for r in board) == 1


def test_residuals_by_store_age(spark, small_dir):
    out = model_jobs.residuals_by_store_age(spark, small_dir).collect()
    assert {r["model_name"] for r in out} == {"GLM", "GBT"}
    bands = {r["age_band"] for r in out}
    assert all(b == 99 or b % 5 == 0 for b in bands)
    per_model = {}
    for r in out:
        per_model[r["model_name"]] = per_model.get(r["model_name"], 0) + r["rows"]
    assert per_model["GLM"] == per_model["GBT"]
    assert all(r["rmse"] >= abs(r["mean_residual"]) - 1e-6 for r in out)
