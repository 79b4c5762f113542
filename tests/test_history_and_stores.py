"""Claim histories, restaurants and model insights on rows made up for the tests, against worked or plain results."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimrisk.functions.draws import digest, steps_reached, uniform
from claimrisk.models.severity import NothingToLearnError
from claimrisk.operators.scoring import POISSON_STEPS, bootstrap_differences
from claimrisk.operators.timeline import as_of, claim_versions
from claimrisk.plans import feature_jobs, history_jobs, model_jobs, reserve_jobs, selection_jobs, store_jobs
from claimrisk.session import new_work_dir, registry_dir
from claimrisk.sources.schemas import CLAIM_UPDATES_SCHEMA, CLAIMS_SCHEMA
from claimrisk.sources.tables import distinct_claims, load

DAY = dt.datetime(2024, 1, 1)


def claim(claim_id: int, **values) -> tuple:
    row = dict(
        claim_id=claim_id, store_id=1, brand="Brand", region="Ontario", store_age_years=3, incident_date=DAY.date(), reported_at=DAY,
        claim_type="Ice Slip/Fall", initial_reserve=100.0, total_claim_cost=None, status="open", revision=1, updated_at=DAY, loss_description=None,
    )
    return tuple((row | values)[f.name] for f in CLAIMS_SCHEMA.fields)


def update(update_id: int, claim_id: int, revision: int, at: dt.datetime, status: str, cost: float | None = None) -> tuple:
    row = dict(update_id=update_id, claim_id=claim_id, revision=revision, updated_at=at, status=status, total_claim_cost=cost, source="batch")
    return tuple(row[f.name] for f in CLAIM_UPDATES_SCHEMA.fields)


@pytest.fixture()
def tables(spark):
    """Write claims, and changes if given, to a new folder of tables."""

    def write(claims: list[tuple], updates: list[tuple] = ()) -> str:
        path = new_work_dir(spark, "made-up")
        spark.createDataFrame(claims, CLAIMS_SCHEMA).write.parquet(f"{path}/claims.parquet")
        spark.createDataFrame(list(updates), CLAIM_UPDATES_SCHEMA).write.parquet(f"{path}/claim_updates.parquet")
        return path

    return write


# ------------------------------------------------------------- as-of lookups


def test_as_of_equals_a_plain_search_with_ties_and_one_busy_claim(spark):
    draw = random.Random(1)
    busy = [0] * 300 + list(range(1, 60))
    claims = [claim(i, updated_at=DAY + dt.timedelta(days=draw.randrange(9))) for i in range(50)]
    updates = [update(n, draw.choice(busy), draw.randrange(1, 4), DAY + dt.timedelta(days=draw.randrange(9)), "closed", float(n)) for n in range(900)]
    moments = [(n, draw.choice(busy), DAY + dt.timedelta(days=draw.randrange(-1, 10))) for n in range(400)]
    versions = claim_versions(spark.createDataFrame(claims, CLAIMS_SCHEMA), spark.createDataFrame(updates + updates[:50], CLAIM_UPDATES_SCHEMA))
    got = as_of(spark.createDataFrame(moments, "n int, claim_id long, at timestamp_ntz"), versions, "at", "then").collect()
    every = [(r.claim_id, r.updated_at, tuple(-1 if v is None else v for v in r.version[:3])) for r in versions.collect()]
    for r in got:
        known = [v for c, at, v in every if c == r.claim_id and at <= r.at]
        assert (r.then and tuple(-1 if v is None else v for v in r.then[:3])) == max(known, default=None)
    assert sorted(r.n for r in got) == list(range(400))


# ------------------------------------------------------------- bootstrap


def test_bootstrap_equals_numpy_on_any_partitioning(spark):
    draw = np.random.default_rng(2)
    errors = draw.normal(0, 100, (500, 2))
    pairs = spark.createDataFrame([("m", float(a), float(b), i) for i, (a, b) in enumerate(errors)], "model string, own double, base double, claim_id long")
    salts = spark.range(500).crossJoin(spark.range(1, 201).withColumnRenamed("id", "b"))
    u = salts.select("id", "b", uniform("id", F.concat(F.lit("boot"), F.col("b"))).alias("u")).toPandas().pivot(index="b", columns="id", values="u").to_numpy()
    weights = np.searchsorted(POISSON_STEPS, u, "right")
    assert abs(weights.mean() - 1) < 0.01
    d = np.sort(np.diff(np.sqrt(weights @ errors**2 / weights.sum(axis=1, keepdims=True)), axis=1).ravel() * -1)
    plain = np.sqrt((errors**2).mean(axis=0))
    for parts in (1, 7):
        r = bootstrap_differences(pairs.repartition(parts), "model", "own", "base").first()
        assert r.rows == 500
        assert [r.rmse_difference, r.difference_low, r.difference_high, r.share_won] == pytest.approx([plain[0] - plain[1], d[4], d[-5], (d > 0).mean()])


def test_steps_are_counted_on_the_digits_of_a_draw(spark):
    draws = spark.range(2000).select(uniform("id", "boot1").alias("u"), steps_reached(digest("id", "boot1"), POISSON_STEPS).alias("w")).toPandas()
    assert draws.w.tolist() == np.searchsorted(POISSON_STEPS, draws.u, "right").tolist()


# ------------------------------------------------------------- months and days


def test_open_claims_at_month_ends(spark, tables):
    jan, feb, mar, apr = (dt.datetime(2020, m, 10) for m in (1, 2, 3, 4))
    path = tables(
        # reopened later; with its first version after its report; closed in the month of its report
        [claim(1, reported_at=jan, updated_at=jan), claim(2, reported_at=jan, updated_at=mar, status="closed", initial_reserve=None), claim(3, reported_at=feb, updated_at=jan, status="closed")],
        [update(1, 1, 2, feb, "closed"), update(2, 1, 3, apr, "reopened"), update(3, 1, 2, mar, "open"), update(4, 1, 1, apr, "closed"), update(5, 9, 9, jan, "open")],
    )
    rows = history_jobs.month_end_reserves(spark, path, months=4).orderBy("month_end").collect()
    got = [(r.month_end.isoformat(), r.open_claims, r.reserve_total) for r in rows]
    assert got == [("2020-01-31", 2, 100.0), ("2020-02-29", 1, 0.0), ("2020-03-31", 1, 100.0), ("2020-04-30", 1, 100.0)]


def test_settlement_curve_of_a_hand_worked_case(spark):
    # settled after 1, 2 and 4 days; watched, but not settled, for 2 and 3 days
    rows = spark.createDataFrame([("a", 1, True), ("a", 2, True), ("a", 2, False), ("a", 3, False), ("a", 4, True), (None, 5, False)], "kind string, days int, settled boolean")
    got = [tuple(r) for r in history_jobs.survival_curve(rows, "kind").orderBy("days").collect()]
    assert got == [("a", 1, 5, 1, pytest.approx(4 / 5)), ("a", 2, 4, 1, pytest.approx(3 / 5)), ("a", 4, 1, 1, 0.0)]


# ------------------------------------------------------------- restaurants


def test_credible_means_of_a_hand_worked_case(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 11.0), ("b", 13.0), ("c", None)], "store string, cost double")
    got = {r.store: r for r in store_jobs.credible_means(rows, "store", "cost").collect()}
    # within 4 / 2 = 2, between (100 - 2) / (4 - 2) = 49, so the weight is 2 / (2 + 2 / 49)
    assert [got["a"].weight, got["a"].blended_mean] == pytest.approx([0.98, 0.98 * 2 + 0.02 * 7])
    assert (got["c"].n, got["c"].own_mean, got["c"].weight, got["c"].blended_mean) == (0, None, 0.0, 7.0)
    alike = store_jobs.credible_means(rows.withColumn("cost", F.lit(5.0)), "store", "cost").collect()
    assert {(r.weight, r.blended_mean) for r in alike} == {(0.0, 5.0)}
    assert store_jobs.credible_means(rows.where("cost IS NULL"), "store", "cost").first().blended_mean is None


def test_sketches_count_restaurants_within_five_percent(spark, data_root):
    claims = load(spark, f"{data_root}/sf0.1", "claims")
    got = {(r.month, r.brand, r.region): (r.claims, r.stores) for r in store_jobs.daily_segment_sketches(spark, f"{data_root}/sf0.1").collect()}
    c = distinct_claims(claims, ["store_id", "brand", "region", "reported_at"]).withColumn("month", F.trunc("reported_at", "month"))
    for month in (dt.date(2020, 1, 1), dt.date(2022, 6, 1), dt.date(2025, 1, 1)):
        year = c.where(F.col("month").between(F.add_months(F.lit(month), -11), F.lit(month)))
        exact = year.groupBy("brand", "region").agg(F.count("*").alias("n"), F.countDistinct("store_id").alias("stores")).collect()
        assert len(exact) == sum(k[0] == month for k in got)
        for r in exact:
            n, stores = got[month, r.brand, r.region]
            assert n == r.n and stores == pytest.approx(r.stores, rel=0.05)


def test_a_further_day_changes_only_its_own_summaries(spark):
    rows = [claim(i, store_id=i % 7, reported_at=DAY + dt.timedelta(days=i % 5)) for i in range(40)]
    new = [claim(100 + i, store_id=i, reported_at=DAY + dt.timedelta(days=9)) for i in range(5)]
    before, after = ({r.day: bytes(r.stores) for r in store_jobs.daily_summaries(spark.createDataFrame(c, CLAIMS_SCHEMA)).collect()} for c in (rows, rows + new))
    assert after.items() - before.items() == {((DAY + dt.timedelta(days=9)).date(), after[(DAY + dt.timedelta(days=9)).date()])}


# ------------------------------------------------------------- features and models


def test_one_hot_of_very_many_values(spark, tables):
    path = new_work_dir(spark, "many-values")
    one = spark.createDataFrame([claim(0)], CLAIMS_SCHEMA).drop("claim_id", "claim_type")
    many = spark.range(120_000).select(F.col("id").alias("claim_id"), F.format_string("type %06d", "id").alias("claim_type")).join(F.broadcast(one))
    many.select(*CLAIMS_SCHEMA.names).write.parquet(f"{path}/claims.parquet")
    out = feature_jobs.one_hot(spark, path)
    assert out.where("claim_type_index <> claim_id").count() == 0
    row = out.where("claim_id = 7").first()
    assert len(row.claim_type_vec) == 120_000 and row.claim_type_vec.index(1.0) == 7


def _planted(n: int, cost) -> list[tuple]:
    """Claims whose cost is set by ``cost(type, age, marked)``; a tenth are marked by a word of their narrative."""
    draw = random.Random(3)
    rows = []
    for i in range(n):
        kind, age, marked = draw.choice(["Ice Slip/Fall", "Office Injury", "Fryer Oil Burn"]), draw.randrange(51), draw.random() < 0.1
        story = [f"word{draw.randrange(400)}" for _ in range(30)] + ["Spinal"] * marked
        draw.shuffle(story)
        y = cost(kind, age, marked) * draw.uniform(0.8, 1.2)
        rows.append(claim(i, claim_type=kind, store_age_years=age, total_claim_cost=y, loss_description=" ".join(story), status="closed"))
    return rows


def test_history_knows_nothing_later_and_leaves_the_claim_itself_out(spark, tables):
    day = dt.timedelta(days=1)
    path = tables(
        [
            claim(1, reported_at=DAY, updated_at=DAY + 5 * day, total_claim_cost=10.0),
            claim(2, reported_at=DAY + 5 * day, updated_at=DAY, total_claim_cost=40.0),  # settled before its report
            claim(3, reported_at=DAY + 365 * day, updated_at=DAY + 400 * day),
            claim(4, reported_at=DAY + 366 * day, updated_at=DAY + 366 * day, total_claim_cost=0.0),
            claim(5, store_id=2, reported_at=DAY + 366 * day, updated_at=DAY, total_claim_cost=1.0),
        ]
    )
    got = {r.claim_id: tuple(r)[2:] for r in store_jobs.store_history_features(spark, path).collect()}
    assert got == {1: (0, 0, None), 2: (1, 0, None), 3: (2, 2, 25.0), 4: (2, 1, 10.0), 5: (0, 0, None)}


def test_reserve_risk_of_types_without_settled_claims(spark, tables):
    settled = [claim(i, claim_type="Slip", total_claim_cost=200.0) for i in range(3)]
    waiting = [claim(10, claim_type="Burn"), claim(11, claim_type=None), claim(12, claim_type="Slip"), claim(13, initial_reserve=0.0)]
    got = reserve_jobs.open_reserve_risk(spark, tables(settled + waiting)).collect()
    assert [tuple(r) for r in got] == [(c, 300.0, 600.0, 300.0) for c in (50, 75, 90, 95, 99)]
    assert {tuple(r)[1:] for r in reserve_jobs.open_reserve_risk(spark, tables(settled)).collect()} == {(0.0, 0.0, 0.0)}
    assert {tuple(r)[1:] for r in reserve_jobs.open_reserve_risk(spark, tables(waiting)).collect()} == {(300.0, None, None)}


def test_models_without_any_cost_stop_with_one_clear_error(spark, tables):
    path = tables([claim(i) for i in range(20)])
    for job in (model_jobs.severity_bakeoff, selection_jobs.litigation_propensity, selection_jobs.severity_tuning):
        with pytest.raises(NothingToLearnError, match="no training claim has a known cost"):
            job(spark, path)


def test_sessions_share_the_registry_by_default(spark):
    sc = spark.sparkContext
    own, shared = sc.getCheckpointDir(), registry_dir(spark)
    sc.setCheckpointDir(own.rsplit("/", 1)[0])  # as a new session would
    assert sc.getCheckpointDir() != own and registry_dir(spark) == shared
