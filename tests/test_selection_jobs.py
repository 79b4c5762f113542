"""Model selection, catalog tables and reruns: what is stored after each run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimrisk.models.registry import Registry
from claimrisk.plans import claims_jobs, feature_jobs, model_jobs, pattern_jobs, selection_jobs
from claimrisk.session import new_work_dir
from claimrisk.sources.schemas import CLAIMS_SCHEMA
from claimrisk.sources.tables import distinct_claims, load


@pytest.fixture(scope="module")
def part_dir(spark, small_dir):
    """A folder of tables with about half of the claims."""
    path = new_work_dir(spark, "half")
    load(spark, small_dir, "claims").where("claim_id % 2 = 0").write.parquet(f"{path}/claims.parquet")
    return path


def test_propensity_ranks_litigated_claims_first(spark, data_root):
    target = new_work_dir(spark, "propensity")
    out = selection_jobs.litigation_propensity(spark, f"{data_root}/sf0.01", target)
    assert out.where("NOT probability BETWEEN 0 AND 1 OR probability IS NULL").count() == 0
    tested = out.where("is_litigated IS NOT NULL").toPandas()
    high, low = (tested.probability[tested.is_litigated == k].to_numpy() for k in (1, 0))
    pairs = ((high[:, None] > low).mean() + (high[:, None] == low).mean() / 2).item()
    assert pairs > 0.85
    assert spark.read.parquet(f"{target}/ranking").first()[0] == pytest.approx(pairs, abs=1e-9)
    assert tested.probability.mean() == pytest.approx(tested.is_litigated.mean(), abs=0.05)


def test_tuning_fits_read_merged_claims(spark, small_dir, monkeypatch):
    """Claims of one kind differ only in weekend and winter, so 3 folds have 12 merged rows at most."""
    path = new_work_dir(spark, "one_kind")
    one = {"brand": F.lit("b"), "region": F.lit("r"), "claim_type": F.lit("t"), "store_age_years": F.lit(3)}
    load(spark, small_dir, "claims").withColumns(one).write.parquet(f"{path}/claims.parquet")
    read = []
    fit = selection_jobs._fit
    monkeypatch.setattr(selection_jobs, "_fit", lambda candidate, rows: read.append(rows.count()) or fit(candidate, rows))
    rows = selection_jobs.severity_tuning(spark, path, new_work_dir(spark, "registry")).collect()
    assert len(read) == 19 and max(read) <= 12 < rows[0]["cv_rows"]


def test_tuning_chooses_the_lowest_error_and_records_all(spark, small_dir):
    root = new_work_dir(spark, "registry")
    rows = selection_jobs.severity_tuning(spark, small_dir, root).collect()
    best = min(rows, key=lambda r: (r["cv_rmse"], r["candidate"]))
    assert [r["chosen"] for r in rows] == [int(r is best) for r in rows]
    assert [r["test_rmse"] is not None for r in rows] == [r is best for r in rows]
    assert len({r["cv_rows"] for r in rows}) == 1
    assert Registry(spark, root).runs().count() == len(selection_jobs.CANDIDATES)


def test_retraining_keeps_one_production_version(spark, small_dir):
    reg = Registry(spark, new_work_dir(spark, "registry"))
    for _ in range(2):
        rows = {r["model"]: r for r in selection_jobs.model_retrain_promote(spark, small_dir, reg.root).collect()}
        better = rows["retrained"]["rmse"] < rows["current"]["rmse"]
        assert (rows["retrained"]["in_production"], rows["current"]["in_production"]) == (int(better), int(not better))
        versions = reg.versions().orderBy("version").collect()
        assert [v["stage"] for v in versions].count("Production") == 1
        assert (versions[-1]["stage"] == "Production") == better
    assert {v["run_id"] for v in versions} == {r["run_id"] for r in reg.runs().collect()}


def test_catalog_tables_are_replaced(spark, small_dir, part_dir):
    feature_jobs.catalog_tables_refresh(spark, small_dir)
    rows = feature_jobs.catalog_tables_refresh(spark, part_dir).where("position = 1").collect()
    claims = distinct_claims(load(spark, part_dir, "claims"), ["store_age_years"])
    expected = {"claims": claims.count(), "engineered_claims": claims.where("store_age_years IS NOT NULL").count()}
    assert {r["table_name"]: r["row_count"] for r in rows} == expected
    assert {name: spark.table(f"default.{name}").count() for name in expected} == expected
    assert "ml_attr" in spark.table("default.engineered_claims").schema["features"].metadata


@pytest.mark.parametrize(
    "job, tables",
    [
        (claims_jobs.claims_table_build, [""]),
        (feature_jobs.feature_engineering, ["modelling", "quarantine"]),
        (model_jobs.severity_bakeoff, ["leaderboard", "lift"]),
        (model_jobs.severity_end_to_end, ["claims", "modelling", "quarantine", "leaderboard", "lift"]),
    ],
    ids=lambda v: getattr(v, "__name__", ""),
)
def test_second_run_replaces_the_first(spark, small_dir, part_dir, job, tables):
    target, fresh = new_work_dir(spark, "rerun"), new_work_dir(spark, "single")
    job(spark, small_dir, target=target)
    job(spark, part_dir, target=target)
    job(spark, part_dir, target=fresh)
    for name in tables:
        again, once = (spark.read.parquet(f"{root}/{name}") for root in (target, fresh))
        assert again.count() == once.count()
        if "claim_id" in once.columns:
            assert again.select("claim_id").exceptAll(once.select("claim_id")).count() == 0


def test_repair_is_idempotent_and_keeps_other_columns(spark, data_root):
    target = new_work_dir(spark, "spelling")
    pattern_jobs.category_spelling_repair(spark, f"{data_root}/odd", target)
    repaired = spark.read.parquet(f"{target}/claims")
    again = pattern_jobs.repair_spellings(repaired, pattern_jobs.standard_spellings(repaired))
    assert again.exceptAll(repaired).count() == 0
    others = [f.name for f in CLAIMS_SCHEMA.fields if f.name not in pattern_jobs.CATEGORICAL]
    stored = load(spark, f"{data_root}/odd", "claims").select(others).distinct()
    assert repaired.select(others).exceptAll(stored).count() == stored.count() - repaired.count() == 0


def test_spelling_ties_and_case(spark):
    rows = [(1, " Ontario"), (2, "ontario"), (3, "Québec"), (4, "Quebec"), (5, None), (6, "FLORIDA"), (7, "florida "), (8, "florida")]
    claims = spark.createDataFrame(rows, "claim_id long, region string").withColumns({"brand": F.lit("A"), "claim_type": F.lit("")})
    fixed = pattern_jobs.repair_spellings(claims, pattern_jobs.standard_spellings(claims))
    assert {r["claim_id"]: r["region"] for r in fixed.collect()} == {
        1: "Ontario", 2: "Ontario", 3: "Québec", 4: "Quebec", 5: None, 6: "florida", 7: "florida", 8: "florida",
    }
    assert {(r["brand"], r["claim_type"]) for r in fixed.collect()} == {("A", "")}
