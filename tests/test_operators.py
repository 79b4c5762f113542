"""Edge cases of the column functions and operators on small frames built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from claimrisk.functions import above_flag, day_of_week, uniform, weekend_flag, winter_flag
from claimrisk.operators import derive
from claimrisk.operators.buckets import equal_count_buckets
from claimrisk.operators.features import (
    feature_pipeline,
    fit_vocabularies,
    nonzero_slots,
    vocabulary_counts,
)
from claimrisk.operators.scoring import rank_candidates, regression_metrics
from claimrisk.operators.split import train_test_split, with_split
from claimrisk.sources.tables import SchemaMismatchError, check_schema, require_non_null


def test_vocabulary_order_unseen_and_null(spark):
    train = spark.createDataFrame([("b",), ("b",), ("z",), ("a",)], "c string")
    vocab = fit_vocabularies(train, ["c"])
    assert vocab["c"] == ["b", "a", "z"]  # by count, then code point order
    rows = spark.createDataFrame(
        [(i, v, 1, dt.date(2024, 1, 1)) for i, v in enumerate(["b", "a", "z", "new", None])],
        "claim_id long, c string, store_age_years int, incident_date date",
    )
    pipe = feature_pipeline(vocab, ["c"], ["store_age_years"], sample=rows)
    out = pipe.transform(rows).orderBy("claim_id").collect()
    assert [r["c_idx"] for r in out] == [0, 1, 2, 3, 3]
    assert [r["features"].size for r in out] == [4] * 5  # width 3 + one numeric slot
    assert list(out[3]["features"].toArray()[:3]) == [0.0, 0.0, 0.0]
    assert list(out[4]["features"].toArray()[:3]) == [0.0, 0.0, 0.0]


def test_vocabulary_case_and_blanks_are_distinct(spark):
    df = spark.createDataFrame([("Ontario",), ("Ontario ",), ("ontario",), ("Ontario",)], "c string")
    counts = {r["value"]: (r["category_index"], r["claims"]) for r in vocabulary_counts(df, ["c"]).collect()}
    assert counts == {"Ontario": (0, 2), "Ontario ": (1, 1), "ontario": (2, 1)}


def test_calendar_flags(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 7),), (dt.date(2024, 3, 31),), (dt.date(2024, 4, 1),), (None,)], "d date"
    )
    rows = df.select(
        day_of_week("d").alias("w"), weekend_flag("d").alias("we"), winter_flag("d").alias("wi")
    ).collect()
    assert [r["w"] for r in rows] == [1, 1, 2, None]
    assert [r["we"] for r in rows] == [1, 1, 0, 0]
    assert [r["wi"] for r in rows] == [1, 1, 0, 0]


def test_threshold_flag(spark):
    df = spark.createDataFrame([(20000.0,), (20000.01,), (None,), (0.0,)], "x double")
    assert [r[0] for r in df.select(above_flag("x")).collect()] == [0, 1, None, 0]


def test_rule_order_first_match_wins(spark):
    df = spark.createDataFrame([(1, "a")], "claim_id long, kind string")
    rules = [
        derive.Rule(F.col("kind") == "a", "first"),
        derive.Rule(F.col("kind") == "a", "second"),
    ]
    out = derive.classify(df, "claim_id", rules, "other", "label").first()["label"]
    assert out == "first"


def test_rule_fall_through_when_draw_fails(spark):
    keys = spark.range(2000).withColumnRenamed("id", "claim_id")
    rules = [derive.Rule(F.lit(True), "maybe", 0.3, "r1"), derive.Rule(F.lit(True), "then", 0.5, "r2")]
    out = derive.classify(keys, "claim_id", rules, "rest", "label")
    shares = {r["label"]: r["count"] / 2000 for r in out.groupBy("label").count().collect()}
    assert abs(shares["maybe"] - 0.3) < 0.04
    assert abs(shares["then"] - 0.35) < 0.04  # 0.7 * 0.5 of the rows fall through to it
    assert abs(shares["rest"] - 0.35) < 0.04


def test_pattern_is_case_sensitive(spark):
    df = spark.createDataFrame([(1, "Slip (Ice)"), (2, "Service"), (3, "ICE SLIP/FALL"), (4, None)],
                               "claim_id long, t string")
    out = derive.reserve_by_pattern(df, "claim_id", "t", "r", low_out="low").orderBy("claim_id")
    assert [r["low"] for r in out.collect()] == [2000.0, 500.0, 500.0, 500.0]


def test_uniform_is_a_function_of_the_key(spark):
    df = spark.createDataFrame([(7,)], "claim_id long")
    u = df.select(uniform("claim_id", "split", 42)).first()[0]
    assert u == 4140033937978777 / 2**52
    wide = spark.range(5000).withColumnRenamed("id", "claim_id")
    a = {r[0]: r[1] for r in wide.repartition(7).select("claim_id", uniform("claim_id", "s")).collect()}
    b = {r[0]: r[1] for r in wide.coalesce(1).select("claim_id", uniform("claim_id", "s")).collect()}
    assert a == b
    assert all(0.0 <= v < 1.0 for v in a.values())


def test_split_is_disjoint_exhaustive_and_stable(spark):
    df = spark.range(10000).withColumnRenamed("id", "claim_id")
    train, test = train_test_split(df.repartition(5))
    t1, t2 = {r[0] for r in train.collect()}, {r[0] for r in test.collect()}
    assert not (t1 & t2) and len(t1 | t2) == 10000
    train_again, _ = train_test_split(df.coalesce(1))
    assert {r[0] for r in train_again.collect()} == t1
    assert abs(len(t1) / 10000 - 0.8) < 0.02
    labels = {r[0]: r[1] for r in with_split(df).collect()}
    assert {k for k, v in labels.items() if v == "train"} == t1


def test_weighted_category_shares(spark):
    df = spark.range(20000).withColumnRenamed("id", "claim_id")
    out = derive.assign_category(df, "claim_id", derive.BRAND_WEIGHTS, "brand")
    shares = {r["brand"]: r["count"] / 20000 for r in out.groupBy("brand").count().collect()}
    for name, w in derive.BRAND_WEIGHTS:
        assert abs(shares[name] - w) < 0.015


def test_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 6.0)], "total_claim_cost double, prediction double")
    r = regression_metrics(df).first()
    assert math.isclose(r["rmse"], math.sqrt(3)) and math.isclose(r["mae"], 1.0) and r["rows"] == 3


def test_champion_tie_keeps_first_candidate(spark):
    m = spark.createDataFrame([("a", 5, 10.0, 1.0), ("b", 5, 10.0, 0.5)],
                              "model_name string, rows long, rmse double, mae double")
    board = {r["model_name"]: r for r in rank_candidates(m, ("a", "b", "c")).collect()}
    assert board["a"]["is_champion"] and board["a"]["rank"] == 1
    assert not board["b"]["is_champion"]
    assert board["c"]["rows"] == 0 and board["c"]["rmse"] is None and board["c"]["rank"] == 3


def _buckets(spark, n_rows, n=10, preds=None):
    rows = [(i, float(preds[i] if preds else i)) for i in range(n_rows)]
    df = spark.createDataFrame(rows, "claim_id long, prediction double")
    return {r["claim_id"]: r["decile"] for r in
            equal_count_buckets(df, n, ["prediction", "claim_id"]).collect()}


def test_bucket_remainder_goes_to_first_buckets(spark):
    b = _buckets(spark, 23)
    sizes = [sum(1 for v in b.values() if v == k) for k in range(1, 11)]
    assert sizes == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]


def test_fewer_rows_than_buckets(spark):
    assert sorted(_buckets(spark, 7).values()) == [1, 2, 3, 4, 5, 6, 7]


def test_all_tied_predictions_follow_the_key(spark):
    b = _buckets(spark, 40, preds=[5.0] * 40)
    assert [b[i] for i in range(40)] == [i // 4 + 1 for i in range(40)]


def test_buckets_by_group_with_null_group(spark):
    rows = [(i, "g1" if i % 3 else None, float(i % 7)) for i in range(57)]
    df = spark.createDataFrame(rows, "claim_id long, g string, prediction double")
    out = equal_count_buckets(df, 4, ["prediction", "claim_id"], partition_by=["g"], total_out="n")
    got = {r["claim_id"]: (r["decile"], r["n"]) for r in out.collect()}
    for g in ("g1", None):
        members = sorted([r for r in rows if r[1] == g], key=lambda r: (r[2], r[0]))
        n = len(members)
        q, rem = divmod(n, 4)
        for rank, r in enumerate(members):
            exp = rank // (q + 1) + 1 if rank < rem * (q + 1) else rem + (rank - rem * (q + 1)) // q + 1
            assert got[r[0]] == (exp, n)


def test_null_key_is_rejected(spark):
    df = spark.createDataFrame([(1,), (None,)], "claim_id long")
    with pytest.raises(PySparkException):
        require_non_null(df, ["claim_id"], "claims").collect()


def test_schema_check_names_the_problem(spark):
    df = spark.createDataFrame([(1, "x")], "claim_id int, brand string")
    from claimrisk.sources.schemas import CLAIMS_SCHEMA

    with pytest.raises(SchemaMismatchError, match="claim_id is int, declared bigint"):
        check_schema(df.schema, CLAIMS_SCHEMA, "claims")


def test_null_numeric_feature_is_an_error(spark):
    rows = spark.createDataFrame([(1, "a", None, dt.date(2024, 1, 1))],
                                 "claim_id long, c string, store_age_years int, incident_date date")
    pipe = feature_pipeline({"c": ["a"]}, ["c"], ["store_age_years"], sample=rows)
    with pytest.raises((PySparkException, AnalysisException, Exception)):
        pipe.transform(rows).collect()


def test_nonzero_slots(spark):
    rows = spark.createDataFrame([(1, "a", 0, dt.date(2024, 1, 6)), (2, "b", 4, dt.date(2024, 6, 5))],
                                 "claim_id long, c string, store_age_years int, incident_date date")
    pipe = feature_pipeline({"c": ["a", "b"]}, ["c"], ["store_age_years", "is_weekend", "is_winter"],
                            sample=rows)
    got = sorted(tuple(r) for r in nonzero_slots(pipe.transform(rows)).collect())
    assert got == [(1, 0, 1.0), (1, 3, 1.0), (1, 4, 1.0), (2, 1, 1.0), (2, 2, 4.0)]


def test_changes_settlement_and_reserves_on_made_up_claims(spark, tmp_path):
    from claimrisk.plans import claims_jobs as cj
    from claimrisk.sources.schemas import CLAIM_UPDATES_SCHEMA, CLAIMS_SCHEMA

    # three open claims and their changes, made up for the test; claim 2 has no reserve
    t0, t1, early = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1), dt.datetime(2024, 12, 1)
    rows = [
        (i, 9, "b", "r", 3, dt.date(2024, 1, 1), t0, "t", reserve, None, "open", 2, t0, "x")
        for i, reserve in ((1, 100.0), (2, None), (3, 50.0))
    ]
    updates = [
        (1, 1, 3, t1, "closed", 150.0, "batch"),
        (2, 2, 3, t1, "closed", 900.0, "batch"),
        (3, 3, 1, t1, "closed", 70.0, "batch"),  # later, but of a lower revision: never applied
        (4, 3, 2, early, "closed", 80.0, "batch"),
    ]
    spark.createDataFrame(rows, CLAIMS_SCHEMA).write.parquet(f"{tmp_path}/claims.parquet")
    spark.createDataFrame(updates, CLAIM_UPDATES_SCHEMA).write.parquet(f"{tmp_path}/claim_updates.parquet")
    settled = cj.settlement_development(spark, str(tmp_path)).first()
    assert (settled.claims, settled.reserve_total, settled.settled_total, settled.settled_to_reserve) == (2, 100.0, 1050.0, 1.5)
    assert cj.change_feed_health(spark, str(tmp_path)).first().stale == 2
    quarter = cj.reserve_development_by_quarter(spark, str(tmp_path)).first()
    assert tuple(quarter) == (dt.date(2025, 1, 1), "t", 3, 2, 100.0, 150.0, 1.5)


def test_catalog_table_is_replaced_whole_with_slot_metadata(spark, tmp_path):
    from claimrisk.sources.tables import read_table, write_table

    name = f"modelling_{tmp_path.name}".replace("-", "_").lower()
    rows = spark.createDataFrame([("a", 3), ("b", 4)], "c string, store_age_years int").withColumn("incident_date", F.to_date(F.lit("2024-01-06")))
    pipe = feature_pipeline(fit_vocabularies(rows, ["c"]), ["c"], ["store_age_years"], sample=rows)
    for n in (2, 1):
        write_table(pipe.transform(rows.limit(n)).select("c", "features"), name)
        stored = read_table(spark, name)
        assert stored.count() == n
        assert stored.schema["features"].metadata["ml_attr"]["num_attrs"] == 3
    spark.sql(f"DROP TABLE {name}")


def test_slots_of_a_very_large_vocabulary_stay_on_the_cluster(spark):
    from claimrisk.operators.features import assembled_slots

    rows = spark.range(110_000).selectExpr(
        "id AS claim_id", "concat('b', id) AS brand", "'r' AS region", "'t' AS claim_type",
        "3 AS store_age_years", "DATE'2024-01-06' AS incident_date",
    )
    got = assembled_slots(rows).agg(F.count("*").alias("n"), F.max("slot").alias("last")).first()
    assert (got.n, got.last) == (6 * 110_000, 110_000 + 2 + 2)  # a winter Saturday sets both flags


def test_unknown_updates_are_counted_and_ignored(spark):
    from claimrisk.plans.claims_jobs import merge_updates, unknown_updates
    from claimrisk.sources.schemas import CLAIMS_SCHEMA, CLAIM_UPDATES_SCHEMA

    # one claim and its changes, made up for the test (claim 7 does not exist)
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    claims = spark.createDataFrame(
        [(1, 9, "b", "r", 3, dt.date(2024, 1, 1), t0, "t", 100.0, None, "open", 1, t0, "x")] * 2,
        CLAIMS_SCHEMA,
    )
    ups = spark.createDataFrame(
        [(10, 1, 2, t1, "closed", 250.0, "adjuster"), (10, 1, 2, t1, "closed", 250.0, "adjuster"),
         (11, 1, 1, t1, "closed", 999.0, "batch"), (12, 7, 5, t1, "closed", 1.0, "legal")],
        CLAIM_UPDATES_SCHEMA,
    )
    rows = merge_updates(claims, ups).collect()
    assert len(rows) == 1 and rows[0]["status"] == "closed" and rows[0]["total_claim_cost"] == 250.0
    assert rows[0]["revision"] == 2
    assert unknown_updates(claims, ups).first()[0] == 1


def test_three_way_split(spark):
    df = spark.range(20000).withColumnRenamed("id", "claim_id")
    out = with_split(df, weights=(0.7, 0.15, 0.15), names=("train", "validation", "test"))
    shares = {r["split"]: r["count"] / 20000 for r in out.groupBy("split").count().collect()}
    assert abs(shares["train"] - 0.7) < 0.015
    assert abs(shares["validation"] - 0.15) < 0.015 and abs(shares["test"] - 0.15) < 0.015
    two_way = {r[0]: r[1] for r in with_split(df).collect()}
    three_way = {r[0]: r[1] for r in out.collect()}
    # the same draw decides both: a training claim of the 70 % split is training in the 80 % one
    assert all(two_way[k] == "train" for k, v in three_way.items() if v == "train")
