"""What all open claims may cost together, by simulation from the settled ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.functions.draws import uniform
from claimrisk.operators.buckets import with_ranks
from claimrisk.sources.tables import distinct_claims, load

CONFIDENCES = (50, 75, 90, 95, 99)
#: Each claim type's ratios are looked up under at least this many keys, so that no key draws a large part of the claims.
LOOKUP_KEYS = 4096


def _ranked_ratios(settled: DataFrame, by_type: bool) -> DataFrame:
    """(by_type, kind, place, n, ratio): the ratios in ascending order, within each claim type or among all."""
    ranked = with_ranks(settled, ["ratio", "claim_id"], "place", "n", ["claim_type"] if by_type else [])
    kind = F.col("claim_type") if by_type else F.lit(None).cast("string")
    return ranked.select(F.lit(by_type).alias("by_type"), kind.alias("kind"), "place", "n", "ratio")


def scenario_totals(claims: DataFrame, scenarios: int) -> DataFrame:
    """(scenario, total): what the open claims cost together in each scenario.

    ``claims`` has distinct claims with a positive reserve. In each scenario an
    open claim costs its reserve times the cost-to-reserve ratio of a settled claim
    of its type, drawn by its key; types without settled claims draw from all.
    Totals are null if no claim is settled. Draws are looked up by their place
    among the ranked ratios, and added up by each task before they are exchanged.
    """
    settled = claims.where("total_claim_cost IS NOT NULL").select("claim_id", "claim_type", (F.col("total_claim_cost") / F.col("initial_reserve")).alias("ratio"))
    waiting = claims.where("total_claim_cost IS NULL").select("claim_id", "claim_type", "initial_reserve")
    ratios = _ranked_ratios(settled, by_type=True)
    known = ratios.where("place = 0").select("kind", F.col("n").alias("own_n"))
    sized = waiting.join(known, F.col("claim_type").eqNullSafe(F.col("kind")), "left").drop("kind")
    if not sized.where("own_n IS NULL").isEmpty():
        ratios = ratios.union(_ranked_ratios(settled, by_type=False))
    n = F.coalesce("own_n", F.lit(settled.count()))
    drawn = sized.select(
        "initial_reserve",
        F.col("own_n").isNotNull().alias("of_type"),
        F.when(F.col("own_n").isNotNull(), F.col("claim_type")).alias("asked"),
        n.alias("size"),
        "claim_id",
        F.explode(F.sequence(F.lit(1), F.lit(scenarios))).alias("scenario"),
    ).withColumns(
        {
            "at": F.floor(uniform("claim_id", F.concat(F.lit("cost"), F.col("scenario").cast("string"))) * F.col("size")),
            "copy": F.pmod(F.xxhash64("claim_id"), F.ceil(F.lit(LOOKUP_KEYS) / F.greatest("size", F.lit(1)))),
        }
    )
    copies = F.ceil(F.lit(LOOKUP_KEYS) / F.col("n"))
    spread = ratios.select("*", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)).alias("own_copy"))
    same = (F.col("of_type") == F.col("by_type")) & F.col("asked").eqNullSafe(F.col("kind")) & (F.col("at") == F.col("place")) & (F.col("copy") == F.col("own_copy"))
    return drawn.join(spread, same, "left").groupBy("scenario").agg(F.sum(F.col("initial_reserve") * F.col("ratio")).alias("total"))


def open_reserve_risk(spark: SparkSession, tables_dir: str, scenarios: int = 200) -> DataFrame:
    """What all open claims cost together at each confidence, and how far their reserves fall short of it.

    Single claims vary widely, but rarely all in one direction. The spread of their
    total says how much capital covers them without setting aside too much.
    """
    claims = distinct_claims(load(spark, tables_dir, "claims").where("initial_reserve > 0"), ["claim_type", "initial_reserve", "total_claim_cost"])
    reserved = claims.where("total_claim_cost IS NULL").agg(F.coalesce(F.sum("initial_reserve"), F.lit(0.0))).first()[0]
    totals = scenario_totals(claims, scenarios).agg(F.sort_array(F.collect_list("total")).alias("totals"))
    rows = totals.select("totals", F.explode(F.array(*map(F.lit, CONFIDENCES))).alias("confidence"), F.lit(reserved).alias("reserve_total"))
    place = (F.col("confidence") * scenarios / 100).cast("int") - 1
    needed = F.when(F.col("reserve_total") > 0, F.get("totals", place)).otherwise(0.0)
    return rows.select("confidence", "reserve_total", needed.alias("needed_total")).withColumn("shortfall", F.col("needed_total") - F.col("reserve_total"))


OPEN_RESERVE_RISK_SQL = """
WITH c AS (SELECT DISTINCT claim_id, claim_type, initial_reserve AS r, total_claim_cost AS y FROM claims WHERE initial_reserve > 0),
s AS (SELECT claim_type, list(y / r ORDER BY y / r) AS ratios FROM c WHERE y IS NOT NULL GROUP BY claim_type),
a AS (SELECT list(y / r ORDER BY y / r) AS ratios FROM c WHERE y IS NOT NULL),
o AS (SELECT claim_id, r, coalesce(s.ratios, a.ratios) AS ratios
      FROM c CROSS JOIN a LEFT JOIN s ON s.claim_type IS NOT DISTINCT FROM c.claim_type WHERE y IS NULL),
u AS (SELECT k, r, ratios, ('0x' || substr(md5('42:cost' || k || ':' || claim_id), 1, 13))::BIGINT / 4503599627370496.0 AS u FROM o, range(1, 201) x(k)),
t AS (SELECT list(total ORDER BY total) AS totals
      FROM (SELECT k, sum(r * ratios[1 + CAST(floor(u * len(ratios)) AS BIGINT)]) AS total FROM u GROUP BY k)),
n AS (SELECT CAST(confidence AS INTEGER) AS confidence, (SELECT coalesce(sum(r), 0) FROM o) AS reserve_total, totals[2 * confidence] AS needed_total
      FROM t, (VALUES (50), (75), (90), (95), (99)) v(confidence))
SELECT *, needed_total - reserve_total AS shortfall FROM n
"""
