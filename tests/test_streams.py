"""Streaming jobs: several micro-batches, a stop, a restart from the checkpoint.

Each test splits a table into files, streams the first part, stops, adds the
rest (plus re-delivered copies of earlier rows, out of order) and resumes
from the same checkpoint; the end result must equal the batch answer.
"""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimrisk.models.registry import Registry
from claimrisk.operators.features import RAW_INPUTS
from claimrisk.plans import claims_jobs
from claimrisk.plans.model_jobs import SEVERITY_MODEL_NAME, ensure_published_gbt
from claimrisk.sources.tables import load
from claimrisk.streaming import intake, monitor, scoring_stream, updates
from claimrisk.streaming.sources import run_to_end
from tests.conftest import assert_same_rows, duck_for

PARTS = 6


def _write_parts(table: pa.Table, folder: str, stem: str, with_copies: bool = True) -> list[str]:
    """Split ``table`` into PARTS files; the last file re-delivers rows of the first."""
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    files = []
    for i in range(PARTS):
        part = table.slice(i * n // PARTS, (i + 1) * n // PARTS - i * n // PARTS)
        if with_copies and i == PARTS - 1:
            part = pa.concat_tables([part, table.slice(0, 25)])
        path = f"{folder}/{stem}-{i:02d}.parquet"
        pq.write_table(part, path)
        files.append(path)
    return files


def _stage(files: list[str], source: str, start: int, stop: int) -> None:
    os.makedirs(source, exist_ok=True)
    for i in range(start, stop):
        dst = f"{source}/{os.path.basename(files[i])}"
        shutil.copyfile(files[i], dst)
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return f"{data_root}/sf0.01"


def _run_in_two_phases(tmp_path, files, start):
    source = str(tmp_path / "source")
    _stage(files, source, 0, PARTS // 2)
    start(source).awaitTermination()
    _stage(files, source, PARTS // 2, PARTS)
    q = start(source)
    q.awaitTermination()
    assert q.exception() is None
    return source


def test_intake_restart(spark, tmp_path, mid_dir):
    table = pq.read_table(f"{mid_dir}/claims.parquet")
    # reported_at order inside the files is scrambled so late claims arrive after later ones
    table = table.take(sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows))
    files = _write_parts(table, str(tmp_path / "parts"), "claims")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _run_in_two_phases(
        tmp_path, files, lambda src: intake.start_intake(spark, src, sink, ckpt, max_files_per_trigger=1)
    )
    got = [list(r) for r in spark.read.parquet(sink).select("report_date", "brand", "claims").collect()]
    exp = duck_for(mid_dir).execute(intake.CLAIMS_INTAKE_STREAM_SQL).fetchall()
    assert_same_rows(got, [list(r) for r in exp])


def test_update_stream_restart(spark, tmp_path, mid_dir):
    table = pq.read_table(f"{mid_dir}/claim_updates.parquet")
    # move a block of early changes to the end: they arrive late
    late = table.slice(0, 200)
    table = pa.concat_tables([table.slice(200), late])
    files = _write_parts(table, str(tmp_path / "parts"), "updates")
    claims = load(spark, mid_dir, "claims")
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    for first, last in ((0, PARTS // 2), (PARTS // 2, PARTS)):
        _stage(files, source, first, last)
        run_to_end(updates.start_updates(spark, source, claims, work, max_files_per_trigger=1, claims_per_folder=1000))
        # the table is right after the first half of the feed too
        con = duck_for(mid_dir)
        con.execute(f"CREATE OR REPLACE VIEW claim_updates AS SELECT * FROM '{source}/*.parquet'")
        got = [list(r) for r in updates.merged_claims(spark, work).collect()]
        assert_same_rows(got, [list(r) for r in con.execute(claims_jobs.CLAIMS_UPSERT_SQL).fetchall()])


def test_mass_copies_of_a_claim_make_one_row(spark, small_dir):
    """A claim delivered very often has its copies combined before they meet in one task."""
    claims = load(spark, small_dir, "claims")
    one = claims.select(F.min("claim_id")).first()[0]
    # made-up re-deliveries of one claim
    often = claims.where(F.col("claim_id") == one).crossJoin(spark.range(300)).drop("id")
    reduced = updates._without_mass_copies(claims.unionByName(often).repartition(4), most=100)
    assert reduced.where(F.col("claim_id") == one).count() == 1
    got = [list(r) for r in updates.first_version(claims.unionByName(often), copies_per_task=100).select(claims.columns).collect()]
    assert_same_rows(got, [list(r) for r in claims.distinct().collect()])


def test_interrupted_merge_is_repeated(spark, tmp_path, small_dir):
    """A batch that stopped after its rows were logged puts the same rows in place, whatever the table holds."""
    work = str(tmp_path / "work")
    updates.create_claims_table(spark, load(spark, small_dir, "claims"), work, claims_per_folder=100)
    feed = load(spark, small_dir, "claim_updates")
    updates.merge_batch(spark, feed, 0, work, claims_per_folder=100)
    before = sorted(map(repr, updates.merged_claims(spark, work).collect()))
    touched = sorted(os.listdir(f"{work}/merged"))
    lost = next(d for d in touched if d.startswith(updates.FOLDER))
    shutil.rmtree(f"{work}/claims/{lost}")  # as if the run had ended between removal and replacement
    updates.merge_batch(spark, feed, 0, work, claims_per_folder=100)
    assert sorted(map(repr, updates.merged_claims(spark, work).collect())) == before


def test_score_monitor_restart(spark, tmp_path, mid_dir):
    table = pq.read_table(f"{mid_dir}/claim_scores.parquet")
    files = _write_parts(table, str(tmp_path / "parts"), "scores")
    claims = load(spark, mid_dir, "claims")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _run_in_two_phases(
        tmp_path, files,
        lambda src: monitor.start_monitor(spark, src, claims, sink, ckpt, max_files_per_trigger=1),
    )
    got = [list(r) for r in spark.read.parquet(sink).collect()]
    exp = duck_for(mid_dir).execute(monitor.SCORE_MONITOR_STREAM_SQL).fetchall()
    assert_same_rows(got, [list(r) for r in exp])


def test_fnol_stream_scores_each_claim_once(spark, tmp_path, small_dir):
    reg = Registry(spark, str(tmp_path / "registry"))
    ensure_published_gbt(spark, small_dir, reg)
    files = _write_parts(pq.read_table(f"{small_dir}/claims.parquet"), str(tmp_path / "parts"), "claims")
    sink = str(tmp_path / "sink")
    _run_in_two_phases(
        tmp_path, files,
        lambda src: scoring_stream.start_scoring(spark, src, reg, sink, max_files_per_trigger=2),
    )
    scored = scoring_stream.read_scored(spark, sink)
    assert scored.count() == scored.select("claim_id").distinct().count()
    claims = load(spark, small_dir, "claims").dropDuplicates(["claim_id"])
    expected = reg.score(claims.where(F.col("store_age_years").isNotNull()), SEVERITY_MODEL_NAME,
                         raw_inputs=RAW_INPUTS)
    exp = {r["claim_id"]: r["prediction"] for r in expected.collect()}
    got = {r["claim_id"]: r["prediction"] for r in scored.collect()}
    assert got == exp
    rejects = spark.read.parquet(f"{sink}/rejects").select("claim_id").collect()
    assert {r[0] for r in rejects} == {r[0] for r in claims.where("store_age_years IS NULL").collect()}


def test_update_stream_counts_unknown_claims(spark, tmp_path, small_dir):
    work = str(tmp_path / "work")
    updates.claims_update_stream(spark, small_dir, work=work)
    got = spark.read.parquet(f"{work}/unknown_updates").first()["unknown_updates"]
    exp = duck_for(small_dir).execute(
        "SELECT count(DISTINCT update_id) FROM claim_updates "
        "WHERE claim_id NOT IN (SELECT claim_id FROM claims)"
    ).fetchall()[0][0]
    assert got == exp
