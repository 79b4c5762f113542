"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from claimrisk.operators import scoring
from claimrisk.operators.buckets import equal_count_buckets
from claimrisk.plans import claims_jobs, model_jobs
from claimrisk.plans.claims_jobs import merge_updates
from claimrisk.sources.tables import load
from claimrisk.streaming import updates

PYTHON_EXEC = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_copies_are_combined_before_the_shuffle(spark, small_dir):
    ev = scoring.evaluable_rows(load(spark, small_dir, "claim_scores"), load(spark, small_dir, "claims"))
    plan = plan_of(ev)
    # every exchange of raw rows is fed by a partial (map-side) aggregate
    assert "REPARTITION_BY_COL" not in plan
    assert "partial_" in plan or "HashAggregate(keys=[claim_id" in plan


def test_merge_reads_claims_once(spark, small_dir):
    plan = plan_of(merge_updates(load(spark, small_dir, "claims"), load(spark, small_dir, "claim_updates")))
    assert plan.count("claims.parquet") == 1


def test_stored_claims_are_exchanged_once(spark, small_dir):
    """Whole claims rows are dealt out once to make the table that a stream updates, and once in a merge."""
    first = updates.first_version(load(spark, small_dir, "claims"))
    assert plan_of(first).count("Exchange") == 1
    stored = spark.createDataFrame([], first.schema)
    merged = updates.merged_rows(stored, load(spark, small_dir, "claim_updates"))
    assert plan_of(merged).count("Exchange") == 1


def test_deciles_avoid_single_partition_row_exchange(spark, small_dir):
    ev = scoring.evaluable_rows(load(spark, small_dir, "claim_scores"), load(spark, small_dir, "claims"))
    out = equal_count_buckets(ev.select("claim_id", "model_name", "prediction"), 10,
                              ["prediction", "claim_id"], partition_by=["model_name"])
    plan = plan_of(out)
    assert "SinglePartition" not in plan
    assert "Window" not in plan


def test_flagship_plan_has_no_global_window(spark, small_dir):
    plan = plan_of(model_jobs.one_factor_lift(spark, small_dir))
    assert "SinglePartition" not in plan and "Window" not in plan


def test_hot_copy_group_is_combined_map_side(spark):
    from pyspark.sql import functions as F

    from claimrisk.sources.tables import distinct_claims

    # one made-up claim re-delivered 30,000 times among 2,000 ordinary claims
    hot = spark.range(30000).select(F.lit(7).cast("long").alias("claim_id"), F.lit("b").alias("brand"))
    rest = spark.range(2000).select((F.col("id") + 100).alias("claim_id"), F.lit("c").alias("brand"))
    df = hot.unionByName(rest).repartition(8)
    out = distinct_claims(df, ["brand"])
    assert out.count() == 2001
    plan = plan_of(out)
    exchange = plan.index("Exchange hashpartitioning")
    # a partial aggregate sits below (after, in the printed tree) the first exchange
    assert "HashAggregate" in plan[exchange:]


def test_quality_report_holds_one_column_at_a_time(spark, small_dir):
    """Counting all columns' distinct values at once repeats every claim for each column, all in one task's memory."""
    plan = claims_jobs.claims_quality_report(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
