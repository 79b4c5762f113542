"""Property tests: exact deciles equal a brute-force ntile under any partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimrisk.operators.buckets import equal_count_buckets


def brute_force(rows, n):
    """ntile(n) over (prediction, key) within each group, computed directly."""
    out = {}
    groups = {}
    for key, group, pred in rows:
        groups.setdefault(group, []).append((pred, key))
    for members in groups.values():
        members.sort()
        size = len(members)
        q, r = divmod(size, n)
        for i, (_, key) in enumerate(members):
            out[key] = i // (q + 1) + 1 if i < r * (q + 1) else r + (i - r * (q + 1)) // q + 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    preds=st.lists(st.integers(min_value=0, max_value=6), min_size=0, max_size=70),
    n_groups=st.integers(min_value=1, max_value=3),
    n=st.sampled_from([1, 3, 10]),
    parts=st.integers(min_value=1, max_value=7),
    shuffle_seed=st.integers(min_value=0, max_value=1000),
)
def test_buckets_match_brute_force(spark, preds, n_groups, n, parts, shuffle_seed):
    rows = [(k, f"g{(k * 7 + shuffle_seed) % n_groups}", float(p)) for k, p in enumerate(preds)]
    df = spark.createDataFrame(rows, "claim_id long, g string, prediction double").repartition(parts)
    got = equal_count_buckets(df, n, ["prediction", "claim_id"], partition_by=["g"], num_partitions=parts)
    assert {r["claim_id"]: r["decile"] for r in got.collect()} == brute_force(rows, n)


def test_lift_and_split_do_not_depend_on_partitioning(spark, data_root):
    from claimrisk.plans import claims_jobs, score_jobs

    mid = f"{data_root}/sf0.01"
    results = []
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            lift = [tuple(r) for r in score_jobs.lift_by_segment(spark, mid).collect()]
            split = sorted(tuple(r) for r in claims_jobs.train_test_split_job(spark, mid).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        results.append((sorted(lift, key=repr), split))
    (lift_a, split_a), (lift_b, split_b) = results
    assert split_a == split_b
    assert [r[:3] for r in lift_a] == [r[:3] for r in lift_b]  # brand, decile, claims exact
    for a, b in zip(lift_a, lift_b, strict=True):
        assert abs(a[3] - b[3]) <= 1e-9 * abs(b[3]) and abs(a[4] - b[4]) <= 1e-9 * abs(b[4])
