"""Jobs per restaurant: credible mean costs, runs of incidents, recent history, and summaries that count restaurants in any period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrisk.operators.timeline import totals_so_far
from claimrisk.session import new_work_dir
from claimrisk.sources.tables import distinct_claims, load, write_table

# ------------------------------------------------------------- credibility


def credible_means(rows: DataFrame, by: str, value: str) -> DataFrame:
    """Each group's own mean of ``value``, blended with the mean of all by the group's credibility.

    Bühlmann-Straub weights n / (n + k): k is the variance within groups over
    that between them, both estimated from all rows. Groups without a value get
    weight 0, and so do all if groups don't differ more than chance explains.
    """
    groups = rows.groupBy(by).agg(F.count(value).alias("n"), F.avg(value).alias("own_mean"), (F.var_pop(value) * F.count(value)).alias("spread")).checkpoint()
    n, mean, held, own_squares, within = groups.agg(
        F.sum("n"), F.sum(F.col("n") * F.col("own_mean")) / F.nullif(F.sum("n"), F.lit(0)), F.count("own_mean"), F.sum(F.col("n") * F.col("n")), F.sum("spread")
    ).first()
    weight = F.lit(0.0)
    if n and n > held and n > own_squares / n:
        within /= n - held
        apart = groups.agg(F.sum(F.col("n") * F.pow(F.col("own_mean") - mean, 2))).first()[0]
        between = (apart - (held - 1) * within) / (n - own_squares / n)
        if between > 0:
            weight = F.col("n") / (F.col("n") + within / between)
    blended = F.coalesce(weight * F.col("own_mean"), F.lit(0.0)) + (1 - weight) * F.lit(mean)
    return groups.select(by, "n", "own_mean", weight.alias("weight"), blended.alias("blended_mean"))


def store_credibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each restaurant's mean claim cost, trusted as far as its number of claims allows."""
    claims = distinct_claims(load(spark, tables_dir, "claims"), ["store_id", "total_claim_cost"])
    return credible_means(claims, "store_id", "total_claim_cost").withColumnRenamed("n", "costed_claims")


STORE_CREDIBILITY_SQL = """
WITH c AS (SELECT DISTINCT claim_id, store_id, total_claim_cost AS y FROM claims),
s AS (SELECT store_id, count(y) AS n, avg(y) AS x, count(y) * var_pop(y) AS ss FROM c GROUP BY store_id),
t AS (SELECT sum(n) AS n, (SELECT avg(y) FROM c) AS m, count(x) AS i, sum(n * n) AS n2, sum(ss) AS ss FROM s),
w AS (SELECT t.*, ss / nullif(n - i, 0) AS within FROM t),
b AS (SELECT any_value(m) AS m, any_value(within) AS within,
             (sum(s.n * (x - m) ** 2) - (any_value(i) - 1) * any_value(within)) / nullif(any_value(w.n) - any_value(n2) / any_value(w.n), 0) AS between_
      FROM s, w),
r AS (SELECT s.*, b.m, CASE WHEN between_ > 0 AND within IS NOT NULL THEN s.n / (s.n + within / between_) ELSE 0 END AS weight FROM s, b)
SELECT store_id, n AS costed_claims, x AS own_mean, weight, coalesce(weight * x, 0) + (1 - weight) * m AS blended_mean FROM r
"""

# ------------------------------------------------------------- runs of incidents


def incident_clusters(spark: SparkSession, tables_dir: str, gap_days: int = 30) -> DataFrame:
    """Runs of incidents at one restaurant that follow each other within less than ``gap_days`` days.

    Claims are added up by restaurant and day first, so the ordered part of the
    work has at most one row per restaurant and day, however busy the restaurant.
    """
    claims = load(spark, tables_dir, "claims").where(F.col("incident_date").isNotNull())
    daily = (
        distinct_claims(claims, ["store_id", "incident_date", "total_claim_cost"])
        .groupBy("store_id", "incident_date")
        .agg(F.count(F.lit(1)).alias("claims"), F.sum("total_claim_cost").alias("cost"))
    )
    in_order = Window.partitionBy("store_id").orderBy("incident_date")
    apart = F.datediff("incident_date", F.lag("incident_date").over(in_order))
    runs = daily.withColumn("begins", F.coalesce(apart >= gap_days, F.lit(True)).cast("int")).withColumn("run", F.sum("begins").over(in_order))
    return (
        runs.groupBy("store_id", "run")
        .agg(
            F.min("incident_date").alias("first_incident"),
            F.max("incident_date").alias("last_incident"),
            F.sum("claims").alias("claims"),
            F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost_total"),
        )
        .drop("run")
    )


INCIDENT_CLUSTERS_SQL = """
WITH c AS (SELECT DISTINCT claim_id, store_id, incident_date AS d, total_claim_cost AS y FROM claims WHERE incident_date IS NOT NULL),
f AS (SELECT *, coalesce(d - lag(d) OVER w >= 30, true)::INT AS begins FROM c WINDOW w AS (PARTITION BY store_id ORDER BY d, claim_id)),
r AS (SELECT *, sum(begins) OVER (PARTITION BY store_id ORDER BY d, claim_id) AS run FROM f)
SELECT store_id, min(d) AS first_incident, max(d) AS last_incident, count(*) AS claims, coalesce(sum(y), 0) AS cost_total
FROM r GROUP BY store_id, run
"""

# ------------------------------------------------------------- recent history


def store_history_features(spark: SparkSession, tables_dir: str, days: int = 365) -> DataFrame:
    """Each claim's restaurant as it was known when the claim was reported: claims and settled costs of the ``days`` before.

    A model that learns from these columns sees nothing that was unknown at first
    notice. Each claim asks for its restaurant's running totals at the end and at
    the start of its period; their difference is what happened in between. So the
    work is linear in the claims, also for a restaurant with very many.
    Costs are added as decimals, so that the difference is exact.
    """
    claims = distinct_claims(load(spark, tables_dir, "claims"), ["store_id", "reported_at", "updated_at", "total_claim_cost"])
    cost, settled = F.coalesce(F.col("total_claim_cost").cast("decimal(20,6)"), F.lit(0)), F.col("total_claim_cost").isNotNull().cast("long")
    end = F.col("reported_at")
    start = end - F.make_dt_interval(F.lit(days))
    own = F.col("updated_at").between(start, end) & (F.col("updated_at") < end)  # settled before it was reported

    def event(at: Column, asks: int, n: Column | None = None, n_settled: Column | None = None, total: Column | None = None) -> Column:
        amounts = {"claims": (n, "long"), "settled": (n_settled, "long"), "cost": (total, "decimal(20,6)")}
        return F.struct(at.alias("at"), F.lit(asks).alias("asks"), *((F.lit(0) if v is None else v).cast(t).alias(c) for c, (v, t) in amounts.items()))

    events = claims.select(
        "claim_id",
        "store_id",
        F.when(own, settled).otherwise(0).alias("own_settled"),
        F.when(own, cost).otherwise(0).alias("own_cost"),
        F.inline(F.array(event(end, 0, n=F.lit(1)), event(F.col("updated_at"), 0, n_settled=settled, total=cost), event(start, -1), event(end, 1))),
    )
    # what happens at the very moment comes after the question, so it doesn't count at the end, but does at the start
    in_order = events.withColumn("happens", (F.col("asks") == 0).cast("int"))
    known = totals_so_far(in_order, "store_id", ["at", "happens", "claim_id"], ["claims", "settled", "cost"]).where("asks <> 0")
    sums = known.groupBy("claim_id", "store_id").agg(
        F.sum(F.col("asks") * F.col("claims")).alias("prior_claims"),
        (F.sum(F.col("asks") * F.col("settled")) - F.max("own_settled")).alias("prior_settled"),
        (F.sum(F.col("asks") * F.col("cost")) - F.max("own_cost")).cast("double").alias("cost"),
    )
    return sums.select("claim_id", "store_id", "prior_claims", "prior_settled", F.when(F.col("prior_settled") > 0, F.col("cost") / F.col("prior_settled")).alias("prior_mean_cost"))


STORE_HISTORY_FEATURES_SQL = """
WITH c AS (SELECT DISTINCT claim_id, store_id, reported_at AS t, updated_at AS u, total_claim_cost AS y FROM claims)
SELECT a.claim_id, a.store_id, count(*) FILTER (WHERE b.t >= a.t - INTERVAL 365 DAY AND b.t < a.t) AS prior_claims,
       count(b.y) FILTER (WHERE b.u >= a.t - INTERVAL 365 DAY AND b.u < a.t) AS prior_settled,
       avg(b.y) FILTER (WHERE b.u >= a.t - INTERVAL 365 DAY AND b.u < a.t) AS prior_mean_cost
FROM c a LEFT JOIN c b ON a.store_id = b.store_id AND a.claim_id <> b.claim_id GROUP BY ALL
"""

# ------------------------------------------------------------- mergeable summaries

# 2^14 registers: a standard error of 0.8 %, also after merging.
SKETCH_BITS = 14


def daily_summaries(claims: DataFrame) -> DataFrame:
    """(day, brand, region, claims, stores): number of claims reported, and a sketch of their restaurants."""
    rows = distinct_claims(claims, ["store_id", "brand", "region", "reported_at"])
    return rows.groupBy(F.to_date("reported_at").alias("day"), "brand", "region").agg(
        F.count(F.lit(1)).alias("claims"), F.hll_sketch_agg("store_id", SKETCH_BITS).alias("stores")
    )


def stores_in_trailing_year(summaries: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """(month, brand, region, claims, stores) over the twelve months up to each month, from daily summaries alone.

    Days are merged to months first, and each month then counts in up to twelve periods.
    """

    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("month", "brand", "region").agg(F.sum("claims").alias("claims"), F.hll_union_agg("stores").alias("stores"))

    months = merged(summaries.withColumn("month", F.trunc("day", "month")))
    counted_in = F.explode(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda k: F.add_months("month", k)))
    periods = months.select(counted_in.alias("month"), "brand", "region", "claims", "stores")
    inside = periods.where(F.col("month").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date")))
    return merged(inside).withColumn("stores", F.hll_sketch_estimate("stores").cast("double"))


def daily_segment_sketches(
    spark: SparkSession, tables_dir: str, first_month: str = "2020-01-01", last_month: str = "2025-01-01", target: str | None = None
) -> DataFrame:
    """Store daily summaries per brand and region, and count each trailing year's claims and restaurants from them."""
    path = f"{target or new_work_dir(spark, 'segment_sketches')}/daily"
    write_table(daily_summaries(load(spark, tables_dir, "claims")), path)
    return stores_in_trailing_year(spark.read.parquet(path), first_month, last_month)
