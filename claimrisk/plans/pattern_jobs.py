"""Jobs that look beyond single reports: one spelling per category, claims still to come, and costly combinations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrisk.operators.features import CATEGORICAL
from claimrisk.session import new_work_dir
from claimrisk.sources.schemas import CLAIMS_SCHEMA
from claimrisk.sources.tables import distinct_claims, load, read_table, write_table

# ------------------------------------------------------------- category spelling


def standard_spellings(claims: DataFrame) -> DataFrame:
    """(column_name, spelling, standard) for every stored spelling of the category columns.

    Values that differ only by case and outer blanks are one category. Its
    standard is the trimmed spelling that most of the distinct ``claims``
    have, on a tie the first in code point order.
    """
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in CATEGORICAL))
    stored = (
        claims.select(F.inline(pairs))
        .where(F.col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(F.count(F.lit(1)).alias("claims"))
        .withColumn("trimmed", F.trim("spelling"))
    )
    # from here on there is one row for each stored spelling
    variants = Window.partitionBy("column_name", "trimmed")
    category = Window.partitionBy("column_name", F.lower("trimmed")).orderBy(F.desc("votes"), "trimmed")
    return stored.withColumn("votes", F.sum("claims").over(variants)).select(
        "column_name", "spelling", F.first("trimmed").over(category).alias("standard")
    )


def repair_spellings(claims: DataFrame, spellings: DataFrame) -> DataFrame:
    """``claims`` with the standard spelling in each category column; all else, nulls included, stays."""
    order = claims.columns
    for c in CATEGORICAL:
        own = spellings.where(F.col("column_name") == c).select(F.col("spelling").alias(c), "standard")
        claims = claims.join(own, c, "left").drop(c).withColumnRenamed("standard", c)
    return claims.select(*order)


def category_spelling_repair(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the claims with one spelling per brand, region and claim type, and the list of spellings.

    The list is written first, so that the joins see its size: a short one is
    sent to all executors, a long one is joined by shuffle.
    """
    root = target or new_work_dir(spark, "category_spelling")
    claims = load(spark, tables_dir, "claims")
    write_table(standard_spellings(distinct_claims(claims, CATEGORICAL)), f"{root}/spellings")
    write_table(repair_spellings(distinct_claims(claims), spark.read.parquet(f"{root}/spellings")), f"{root}/claims")
    return read_table(spark, f"{root}/claims", CLAIMS_SCHEMA).select("claim_id", *CATEGORICAL)


CATEGORY_SPELLING_REPAIR_SQL = """
WITH d AS (SELECT DISTINCT claim_id, trim(brand, ' ') AS b, trim(region, ' ') AS r, trim(claim_type, ' ') AS t FROM claims),
p AS (SELECT 'b' AS col, b AS v FROM d UNION ALL SELECT 'r', r FROM d UNION ALL SELECT 't', t FROM d),
s AS (SELECT col, lower(v) AS k, v FROM p WHERE v IS NOT NULL GROUP BY col, v
      QUALIFY row_number() OVER (PARTITION BY col, lower(v) ORDER BY count(*) DESC, v) = 1)
SELECT claim_id, sb.v AS brand, sr.v AS region, st.v AS claim_type
FROM d LEFT JOIN s sb ON sb.col = 'b' AND sb.k = lower(b)
       LEFT JOIN s sr ON sr.col = 'r' AND sr.k = lower(r)
       LEFT JOIN s st ON st.col = 't' AND st.k = lower(t)
"""

# ------------------------------------------------------------- unreported claims


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def unreported_claims_projection(spark: SparkSession, tables_dir: str, valuation_month: str = "2025-01-01") -> DataFrame:
    """Claims that have happened but aren't reported yet, by incident month, with their expected cost.

    A chain ladder over calendar months: of the incident months old enough to
    show it, how much did the claims reported within ``d`` months grow in the
    next month? The growth factors from a month's present age on project its
    final number of claims. Claims that happened or were reported after the
    valuation month are left out; the mean cost is that of all claims with one.

    No claim is reported later than its incident month's age, so two counts
    for each number of months are enough: claims with that delay, and claims of
    that age. Those reported within ``d`` months in months older than ``d``
    are all with a delay up to ``d``, less all of an age up to ``d``.
    """
    claims = distinct_claims(load(spark, tables_dir, "claims"), ["incident_date", "reported_at", "total_claim_cost"])
    now = _month_number(F.lit(valuation_month).cast("date"))
    happened, reported = _month_number(F.col("incident_date")), _month_number(F.col("reported_at"))
    known = (happened <= now) & (reported <= now)
    cells = claims.groupBy(
        F.when(known, now - happened).alias("age"), F.when(known, F.greatest(reported - happened, F.lit(0))).alias("delay")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("total_claim_cost").alias("cost"), F.count("total_claim_cost").alias("costed"))

    # one row for each number of months; what is left out has null months, and counts for the mean cost alone
    def count_under(months: str, **counts: str) -> Column:
        """A row of the months table with the named counts of a cell; the others are null."""
        kinds = {"delayed": "long", "aged": "long", "cost": "double", "costed": "long"}
        values = [(F.col(counts[k]) if k in counts else F.lit(None)).cast(t).alias(k) for k, t in kinds.items()]
        return F.struct(F.col(months).alias("months"), *values)

    sides = F.array(count_under("delay", delayed="n"), count_under("age", aged="n", cost="cost", costed="costed"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("delayed", "aged", "cost", "costed")]
    months = cells.select(F.inline(sides)).groupBy("months").agg(*sums)
    everything = Window.partitionBy(F.lit(1))
    months = months.withColumn("mean_cost", F.sum("cost").over(everything) / F.nullif(F.sum("costed").over(everything), F.lit(0)))
    by_months = Window.partitionBy(F.lit(1)).orderBy("months")
    earlier = by_months.rowsBetween(Window.unboundedPreceding, -1)
    before = F.sum("delayed").over(earlier) - F.sum("aged").over(earlier)
    growth = F.when(before > 0, 1 + F.col("delayed") / before).otherwise(1.0)
    to_come = F.coalesce(F.product("growth").over(by_months.rowsBetween(1, Window.unboundedFollowing)), F.lit(1.0))
    return (
        months.where("months IS NOT NULL")
        .withColumn("growth", growth)
        .withColumn("to_come", to_come)
        .where("aged > 0")
        .select(
            F.add_months(F.lit(valuation_month).cast("date"), -F.col("months")).alias("incident_month"),
            F.col("aged").alias("reported_claims"),
            (F.col("aged") * F.col("to_come")).alias("projected_claims"),
            (F.col("aged") * (F.col("to_come") - 1)).alias("unreported_claims"),
            (F.col("aged") * (F.col("to_come") - 1) * F.col("mean_cost")).alias("expected_cost"),
        )
    )


UNREPORTED_CLAIMS_PROJECTION_SQL = """
WITH c AS (SELECT DISTINCT claim_id, incident_date, reported_at, total_claim_cost FROM claims),
m AS (SELECT date_trunc('month', incident_date)::DATE AS i, datediff('month', incident_date, DATE '2025-01-01') AS age,
             greatest(datediff('month', incident_date, reported_at::DATE), 0) AS delay, count(*) AS n
      FROM c WHERE incident_date < DATE '2025-02-01' AND reported_at < TIMESTAMP '2025-02-01' GROUP BY ALL),
f AS (SELECT d, coalesce(sum(n) FILTER (WHERE delay <= d + 1) / nullif(sum(n) FILTER (WHERE delay <= d), 0), 1) AS f
      FROM (SELECT unnest(range(0, (SELECT max(age) FROM m))) AS d) JOIN m ON age >= d + 1 GROUP BY d),
r AS (SELECT i, age, sum(n) AS n FROM m GROUP BY i, age),
p AS (SELECT r.i, r.n, r.n * coalesce(product(f.f), 1) AS p FROM r LEFT JOIN f ON f.d >= r.age GROUP BY r.i, r.n)
SELECT i AS incident_month, CAST(n AS BIGINT) AS reported_claims, p AS projected_claims, p - n AS unreported_claims,
       (p - n) * (SELECT avg(total_claim_cost) FROM c) AS expected_cost
FROM p
"""

# ------------------------------------------------------------- costly combinations

UNKNOWN_AGE = 99  # store age recorded when the true age is not known
ATTRIBUTES = ("brand", "region", "claim_type", "store_age_band")


def risk_pattern_search(spark: SparkSession, tables_dir: str, min_claims: int = 30) -> DataFrame:
    """Combinations of brand, region, claim type and store-age band, and what they cost beyond their parts.

    ``uplift`` divides a combination's mean cost by the highest mean among those
    with one setting fewer. Above 1, the combination is worse than each of its
    parts. Categories are compared without case and outer blanks, ages in bands
    of five years. A claim without a value is only in combinations that leave it open.
    """
    claims = load(spark, tables_dir, "claims").where(F.col("total_claim_cost").isNotNull())
    age = F.col("store_age_years")
    band = F.when(age != UNKNOWN_AGE, F.floor(age / 5) * 5).cast("int")
    settings = [F.lower(F.trim(c)).alias(c) for c in CATEGORICAL] + [band.alias("store_age_band")]
    cells = (
        distinct_claims(claims, [*CATEGORICAL, "store_age_years", "total_claim_cost"])
        .groupBy(*settings)
        .agg(F.count(F.lit(1)).alias("claims"), F.sum("total_claim_cost").alias("cost"))
    )
    cube = cells.cube(*ATTRIBUTES).agg(
        F.sum("claims").alias("claims"), (F.sum("cost") / F.sum("claims")).alias("mean_cost"), *(F.grouping(c).alias(f"{c}_open") for c in ATTRIBUTES)
    )
    valued = [(F.col(f"{c}_open") == 1) | F.col(c).isNotNull() for c in ATTRIBUTES]
    for has_value in valued:
        cube = cube.where(has_value)
    patterns = cube.where(F.col("claims") >= min_claims).select(F.struct(*ATTRIBUTES).alias("pattern"), "claims", "mean_cost")

    # each pattern looks up those with one of its settings dropped, which hold all its claims and more
    dropped = F.array(*(F.when(F.col(f"pattern.{c}").isNotNull(), F.col("pattern").withField(c, F.lit(None))) for c in ATTRIBUTES))
    parts = patterns.select("pattern", "claims", "mean_cost", F.explode(dropped).alias("part")).where("part IS NOT NULL")
    means = patterns.select(F.col("pattern").alias("part"), F.col("mean_cost").alias("part_cost"))
    return (
        parts.join(means, "part")
        .groupBy("pattern", "claims", "mean_cost")
        .agg(F.max("part_cost").alias("part_cost"))
        .select("pattern.*", "claims", "mean_cost", (F.col("mean_cost") / F.nullif("part_cost", F.lit(0.0))).alias("uplift"))
    )


RISK_PATTERN_SEARCH_SQL = """
WITH c AS (SELECT DISTINCT claim_id, lower(trim(brand, ' ')) AS brand, lower(trim(region, ' ')) AS region,
                  lower(trim(claim_type, ' ')) AS claim_type,
                  CASE WHEN store_age_years <> 99 THEN CAST(floor(store_age_years / 5) * 5 AS INTEGER) END AS store_age_band,
                  total_claim_cost AS cost
           FROM claims WHERE total_claim_cost IS NOT NULL),
g AS (SELECT brand, region, claim_type, store_age_band, count(*) AS claims, avg(cost) AS mean_cost,
             4 - grouping(brand) - grouping(region) - grouping(claim_type) - grouping(store_age_band) AS settings
      FROM c GROUP BY CUBE (brand, region, claim_type, store_age_band)
      HAVING (grouping(brand) = 1 OR brand IS NOT NULL) AND (grouping(region) = 1 OR region IS NOT NULL)
         AND (grouping(claim_type) = 1 OR claim_type IS NOT NULL)
         AND (grouping(store_age_band) = 1 OR store_age_band IS NOT NULL) AND count(*) >= 30)
SELECT p.brand, p.region, p.claim_type, p.store_age_band, p.claims, p.mean_cost,
       p.mean_cost / nullif(max(q.mean_cost), 0) AS uplift
FROM g p JOIN g q ON q.settings = p.settings - 1
  AND (q.brand IS NULL OR q.brand = p.brand) AND (q.region IS NULL OR q.region = p.region)
  AND (q.claim_type IS NULL OR q.claim_type = p.claim_type)
  AND (q.store_age_band IS NULL OR q.store_age_band = p.store_age_band)
GROUP BY p.brand, p.region, p.claim_type, p.store_age_band, p.claims, p.mean_cost
"""
