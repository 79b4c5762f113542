"""Approximate aggregates stay within their allowed error of the exact answer."""

from __future__ import annotations

import pytest

from claimrisk.plans import score_jobs
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def mid(data_root):
    return f"{data_root}/sf0.01"


def test_exposure_threshold_within_one_percent(spark, mid):
    got = {r["model_name"]: r for r in score_jobs.exposure_threshold_approx(spark, mid).collect()}
    exp = duck_for(mid).execute(score_jobs.EXPOSURE_THRESHOLD_APPROX_SQL).fetchall()
    for m, n, thr in exp:
        assert got[m]["rows"] == n
        assert abs(got[m]["threshold"] - thr) <= 0.01 * abs(thr)


def test_approx_lift_close_to_exact(spark, mid):
    approx = score_jobs.approx_lift_table(spark, mid).collect()
    exact = score_jobs.lift_table(spark, mid).collect()
    assert [r["decile"] for r in approx] == list(range(1, 11))
    assert sum(r["claims"] for r in approx) == sum(r["claims"] for r in exact)
    for a, e in zip(approx, exact, strict=True):
        assert abs(a["claims"] - e["claims"]) <= 0.02 * e["claims"] + 2
