"""Jobs on how claims develop: their state when they were scored, open reserves by month, and time to settlement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrisk.operators.scoring import distinct_scores
from claimrisk.operators.timeline import as_of, claim_versions
from claimrisk.plans.claims_jobs import merge_updates
from claimrisk.sources.tables import distinct_claims, load

# A claim's versions in SQL: its row in claims and its changes, with what decides between them.
VERSIONS_SQL = """
SELECT claim_id, revision, updated_at, 0 AS is_update, -1 AS update_id, status, total_claim_cost FROM claims
UNION SELECT claim_id, revision, updated_at, 1, update_id, status, total_claim_cost FROM claim_updates
      WHERE claim_id IN (SELECT claim_id FROM claims)
"""
_NEWEST_SQL = "revision DESC, updated_at DESC, is_update DESC, update_id DESC"


def score_time_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored score with the claim's revision, status and cost at the time of scoring, and its final cost.

    A score judged by what was known later flatters the model; these columns
    tell a forecast of an open claim from one whose cost was already settled.
    """
    claims, updates = load(spark, tables_dir, "claims"), load(spark, tables_dir, "claim_updates")
    final = merge_updates(claims, updates, ["claim_id", "status", "total_claim_cost", "revision", "updated_at"])
    final = final.select("claim_id", F.col("total_claim_cost").alias("final_cost"), F.lit(True).alias("known"))
    scores = distinct_scores(load(spark, tables_dir, "claim_scores"), ["scored_at", "prediction"]).join(final, "claim_id", "left")
    found = as_of(scores, claim_versions(claims, updates), "scored_at", "then")
    state = [F.when(F.col("known"), F.col(f"then.{c}")).alias(c) for c in ("revision", "status", "total_claim_cost")]
    return found.select("claim_id", "model_name", "scored_at", "prediction", *state, "final_cost")


SCORE_TIME_STATE_SQL = f"""
WITH v AS ({VERSIONS_SQL}),
s AS (SELECT DISTINCT claim_id, model_name, scored_at, prediction FROM claim_scores),
f AS (SELECT claim_id, total_claim_cost AS final_cost FROM v
      QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY {_NEWEST_SQL}) = 1)
SELECT s.*, v.revision, v.status, v.total_claim_cost, f.final_cost
FROM s LEFT JOIN v ON v.claim_id = s.claim_id AND v.updated_at <= s.scored_at LEFT JOIN f ON f.claim_id = s.claim_id
QUALIFY row_number() OVER (PARTITION BY s.claim_id, s.model_name ORDER BY {_NEWEST_SQL.replace("DESC", "DESC NULLS LAST")}) = 1
"""

# ------------------------------------------------------------- month ends


def _months_since(date: Column, first_month: str) -> Column:
    first = F.lit(first_month).cast("date")
    return (F.year(date) - F.year(first)) * 12 + F.month(date) - F.month(first)


def open_periods(claims: DataFrame, updates: DataFrame, first_month: str, months: int) -> DataFrame:
    """(claim_type, initial_reserve, opened, closed): the month ends at which a claim was open.

    Month ends are numbered from ``first_month``; a claim is open from ``opened``
    up to, but not at, ``closed``, and may open again later. Its versions are
    combined by month before they are put in order, so a claim has at most
    ``months`` of them, however many changes it had.
    """
    base = distinct_claims(claims, ["claim_type", "initial_reserve", "reported_at"])
    versions = claim_versions(claims, updates)
    # a reported claim is open before its first version
    reported = base.select("claim_id", "reported_at", F.lit(None).cast(versions.schema["version"].dataType))
    monthly = versions.union(reported).groupBy("claim_id", _months_since(F.col("updated_at"), first_month).alias("month")).agg(F.max("version").alias("version"))
    known_from = F.greatest("month", _months_since(F.col("reported_at"), first_month), F.lit(0))
    by_month = (
        base.join(monthly, "claim_id")
        .withColumn("month", known_from)
        .where(F.col("month") < months)
        .groupBy("claim_id", "claim_type", "initial_reserve", "month")
        .agg(F.max("version").alias("version"))
    )
    in_order = Window.partitionBy("claim_id").orderBy("month")
    latest = F.max("version").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    states = by_month.withColumns({"status": F.coalesce(latest["status"], F.lit("open")), "closed": F.lead("month", 1, months).over(in_order)})
    return states.where("status <> 'closed'").select("claim_type", "initial_reserve", F.col("month").alias("opened"), "closed")


def month_end_reserves(spark: SparkSession, tables_dir: str, first_month: str = "2020-01-01", months: int = 69) -> DataFrame:
    """Open claims and what was reserved for them, per month end and claim type, as it was known then."""
    periods = open_periods(load(spark, tables_dir, "claims"), load(spark, tables_dir, "claim_updates"), first_month, months)
    at_ends = periods.select("claim_type", "initial_reserve", F.explode(F.sequence(F.col("opened"), F.col("closed") - 1)).alias("month"))
    totals = at_ends.groupBy("month", "claim_type").agg(F.count(F.lit(1)).alias("open_claims"), F.coalesce(F.sum("initial_reserve"), F.lit(0.0)).alias("reserve_total"))
    month_end = F.last_day(F.add_months(F.lit(first_month).cast("date"), F.col("month")))
    return totals.select(month_end.alias("month_end"), "claim_type", "open_claims", "reserve_total")


MONTH_END_RESERVES_SQL = f"""
WITH v AS ({VERSIONS_SQL}),
e AS (SELECT last_day(m)::DATE AS month_end, last_day(m) + INTERVAL 1 DAY AS until
      FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2025-10-01', INTERVAL 1 MONTH) r(m)),
c AS (SELECT DISTINCT claim_id, claim_type, initial_reserve, reported_at FROM claims),
s AS (SELECT e.month_end, c.claim_type, c.initial_reserve, v.status
      FROM c JOIN e ON c.reported_at < e.until LEFT JOIN v ON v.claim_id = c.claim_id AND v.updated_at < e.until
      QUALIFY row_number() OVER (PARTITION BY c.claim_id, e.month_end ORDER BY {_NEWEST_SQL.replace("DESC", "DESC NULLS LAST")}) = 1)
SELECT month_end, claim_type, count(*) AS open_claims, coalesce(sum(initial_reserve), 0) AS reserve_total
FROM s WHERE status IS DISTINCT FROM 'closed' GROUP BY month_end, claim_type
"""

# ------------------------------------------------------------- time to settlement


def survival_curve(durations: DataFrame, by: str, days: str = "days", settled: str = "settled") -> DataFrame:
    """Kaplan-Meier curve per group: the share still open after each number of days at which one settled.

    ``durations`` has a row per claim with the days it was watched and whether it
    settled then. Claims are counted by day first; the curve is computed on
    those counts, which are as many as there are different days.
    """
    counts = durations.groupBy(by, days).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(settled).cast("long")).alias("settled"))
    from_here = Window.partitionBy(by).orderBy(days).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    up_to_here = Window.partitionBy(by).orderBy(days).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = counts.withColumn("at_risk", F.sum("n").over(from_here)).where("settled > 0")
    return at_risk.select(by, days, "at_risk", "settled", F.product(1 - F.col("settled") / F.col("at_risk")).over(up_to_here).alias("open_share"))


def settlement_time_curve(spark: SparkSession, tables_dir: str, watched_until: str = "2025-09-30") -> DataFrame:
    """Share of claims still open after each number of days since first notice, per claim type.

    Claims that aren't settled count as open for as long as they were watched,
    and not beyond, so that many recent claims don't make settlement look slow.
    """
    claims = merge_updates(
        load(spark, tables_dir, "claims"), load(spark, tables_dir, "claim_updates"),
        ["claim_id", "claim_type", "reported_at", "status", "total_claim_cost", "revision", "updated_at"],
    )
    settled = F.col("status") == "closed"
    end = F.when(settled, F.to_date("updated_at")).otherwise(F.lit(watched_until).cast("date"))
    days = F.greatest(F.datediff(end, F.to_date("reported_at")), F.lit(0))
    return survival_curve(claims.select("claim_type", days.alias("days"), settled.alias("settled")), "claim_type")


SETTLEMENT_TIME_CURVE_SQL = f"""
WITH v AS (SELECT * FROM ({VERSIONS_SQL}) QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY {_NEWEST_SQL}) = 1),
c AS (SELECT DISTINCT claim_id, claim_type, reported_at::DATE AS reported FROM claims),
d AS (SELECT claim_type, status = 'closed' AS done,
             greatest(CASE WHEN status = 'closed' THEN v.updated_at::DATE ELSE DATE '2025-09-30' END - reported, 0) AS days
      FROM c JOIN v USING (claim_id)),
n AS (SELECT claim_type, days, count(*) AS n, count(*) FILTER (WHERE done) AS settled FROM d GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY claim_type ORDER BY days DESC) AS at_risk FROM n)
SELECT claim_type, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, settled,
       product(1 - settled / at_risk) OVER (PARTITION BY claim_type ORDER BY days) AS open_share
FROM r WHERE settled > 0
"""
