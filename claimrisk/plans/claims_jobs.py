"""Jobs on the claims table itself: scans, writes, derivations, splits and merges."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.functions.calendar import day_of_week, incident_month, weekend_flag, winter_flag
from claimrisk.functions.flags import above_flag
from claimrisk.operators import derive
from claimrisk.operators.split import split_label
from claimrisk.session import new_work_dir
from claimrisk.sources.schemas import CLAIMS_SCHEMA
from claimrisk.sources.tables import (
    distinct_claims,
    load,
    read_table,
    require_non_null,
    write_table,
)


# The seeded draw u(s) written in SQL: 52 bits of md5('42:<s>:<claim_id>') over 2^52.
def _u_sql(salt: str) -> str:
    return (
        f"((('0x' || substr(md5('42:{salt}:' || CAST(claim_id AS VARCHAR)), 1, 13))::BIGINT)"
        " / 4503599627370496.0)"
    )


# ---------------------------------------------------------------- scans, writes


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored claims row, schema checked on read (copies included)."""
    return load(spark, tables_dir, "claims")


TABLE_SCAN_SQL = "SELECT * FROM claims"


def table_overwrite(spark: SparkSession, tables_dir: str, format: str = "parquet") -> DataFrame:
    """Write the distinct claims twice to one target (replace), read the target back."""
    target = new_work_dir(spark, "claims_overwrite")
    rows = distinct_claims(load(spark, tables_dir, "claims"))
    write_table(rows, target, format)
    write_table(rows, target, format)
    return read_table(spark, target, CLAIMS_SCHEMA, format)


TABLE_OVERWRITE_SQL = "SELECT DISTINCT * FROM claims"


def modeling_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and the two labels of each claims row (a projection: no row dropped)."""
    claims = load(spark, tables_dir, "claims")
    return claims.select(
        "claim_id", "total_claim_cost", above_flag("total_claim_cost").alias("is_litigated")
    )


MODELING_PROJECTION_SQL = """
SELECT claim_id, total_claim_cost,
       CAST(CASE WHEN total_claim_cost IS NULL THEN NULL
                 WHEN total_claim_cost > 20000 THEN 1 ELSE 0 END AS INTEGER) AS is_litigated
FROM claims
"""


def threshold_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Litigation flag per distinct claim: cost strictly above 20,000."""
    c = distinct_claims(load(spark, tables_dir, "claims"), ["total_claim_cost"])
    return c.select(
        "claim_id", "total_claim_cost", above_flag("total_claim_cost").alias("is_litigated")
    )


THRESHOLD_FLAG_SQL = """
SELECT DISTINCT claim_id, total_claim_cost,
       CAST(CASE WHEN total_claim_cost IS NULL THEN NULL
                 WHEN total_claim_cost > 20000 THEN 1 ELSE 0 END AS INTEGER) AS is_litigated
FROM claims
"""

# ------------------------------------------------------------ keyed derivations


def _keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "claims").select("claim_id").distinct()


def weighted_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in brand per claim key: 40 / 42 / 18 % from one seeded draw."""
    return derive.assign_category(
        _keys(spark, tables_dir), "claim_id", derive.BRAND_WEIGHTS, "brand", "brand"
    )


WEIGHTED_ASSIGN_SQL = f"""
SELECT claim_id,
       CASE WHEN {_u_sql('brand')} < 0.40 THEN 'coffee'
            WHEN {_u_sql('brand')} < 0.82 THEN 'burger' ELSE 'chicken' END AS brand
FROM (SELECT DISTINCT claim_id FROM claims)
"""


def uniform_int_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in store age per claim key: integer uniform on 0..19."""
    return derive.assign_int(
        _keys(spark, tables_dir), "claim_id", derive.STORE_AGE_YEARS, "store_age_years", "age"
    )


UNIFORM_INT_ASSIGN_SQL = f"""
SELECT claim_id, CAST(floor(20 * {_u_sql('age')}) AS INTEGER) AS store_age_years
FROM (SELECT DISTINCT claim_id FROM claims)
"""


def date_lookback_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in incident date per claim key over the 1,800 days ending 2025-01-01."""
    return derive.assign_date(_keys(spark, tables_dir), "claim_id", "incident_date", salt="date")


DATE_LOOKBACK_ASSIGN_SQL = f"""
SELECT claim_id,
       CAST(DATE '2025-01-01' - CAST(floor(1800 * {_u_sql('date')}) AS INTEGER) AS DATE) AS incident_date
FROM (SELECT DISTINCT claim_id FROM claims)
"""


def rule_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in claim type by ordered hazard rules with fall-through draws."""
    df = derive.stand_in_attributes(_keys(spark, tables_dir))
    df = derive.classify(
        df, "claim_id", derive.stand_in_claim_type_rules(), derive.STAND_IN_DEFAULT_TYPE, "claim_type"
    )
    return df.select("claim_id", "brand", "region", "incident_date", "claim_type")


_STAND_IN_ATTRS_SQL = f"""
SELECT claim_id,
       CASE WHEN {_u_sql('brand')} < 0.40 THEN 'coffee'
            WHEN {_u_sql('brand')} < 0.82 THEN 'burger' ELSE 'chicken' END AS brand,
       CASE WHEN {_u_sql('region')} < 0.5 THEN 'Ontario'
            WHEN {_u_sql('region')} < 0.9 THEN 'Florida' ELSE 'Alberta' END AS region,
       CAST(floor(20 * {_u_sql('age')}) AS INTEGER) AS store_age_years,
       CAST(DATE '2025-01-01' - CAST(floor(1800 * {_u_sql('date')}) AS INTEGER) AS DATE) AS incident_date,
       {_u_sql('rule1')} AS u1, {_u_sql('rule2')} AS u2, {_u_sql('rule3')} AS u3,
       {_u_sql('reserve')} AS ur, {_u_sql('cost')} AS uc
FROM (SELECT DISTINCT claim_id FROM claims)
"""

_STAND_IN_TYPE_SQL = """
CASE WHEN brand = 'coffee' AND u1 < 0.3 THEN 'Hot Liquid Burn'
     WHEN brand IN ('burger', 'chicken') AND u2 < 0.4 THEN 'Fryer/Grease Burn'
     WHEN region IN ('Ontario', 'Alberta') AND month(incident_date) IN (12, 1, 2, 3) AND u3 < 0.5
          THEN 'Slip and Fall (Ice)'
     ELSE 'General Liability/Other' END
"""

RULE_CLASSIFY_SQL = f"""
SELECT claim_id, brand, region, incident_date, {_STAND_IN_TYPE_SQL} AS claim_type
FROM ({_STAND_IN_ATTRS_SQL})
"""


def pattern_reserve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in reserve from the band of the first pattern the stored claim type contains."""
    c = distinct_claims(load(spark, tables_dir, "claims"), ["claim_type"])
    df = derive.reserve_by_pattern(c, "claim_id", "claim_type", "simulated_reserve", low_out="band_low")
    return df.select("claim_id", "claim_type", "band_low", "simulated_reserve")


PATTERN_RESERVE_SQL = f"""
SELECT claim_id, claim_type,
       CAST(CASE WHEN claim_type LIKE '%Fryer%' THEN 5000.0 WHEN claim_type LIKE '%Ice%' THEN 2000.0
                 ELSE 500.0 END AS DOUBLE) AS band_low,
       CASE WHEN claim_type LIKE '%Fryer%' THEN 5000.0 + 45000.0 * {_u_sql('reserve')}
            WHEN claim_type LIKE '%Ice%' THEN 2000.0 + 20000.0 * {_u_sql('reserve')}
            ELSE 500.0 + 5000.0 * {_u_sql('reserve')} END AS simulated_reserve
FROM (SELECT DISTINCT claim_id, claim_type FROM claims)
"""


def amount_perturb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stressed cost = reserve times a seeded factor uniform on [0.8, 1.8)."""
    c = distinct_claims(load(spark, tables_dir, "claims"), ["initial_reserve"])
    return derive.perturb(c, "claim_id", "initial_reserve", "stressed_cost").select(
        "claim_id", "initial_reserve", "stressed_cost"
    )


AMOUNT_PERTURB_SQL = f"""
SELECT claim_id, initial_reserve, initial_reserve * (0.8 + {_u_sql('cost')}) AS stressed_cost
FROM (SELECT DISTINCT claim_id, initial_reserve FROM claims)
"""


def planted_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planted-signal claims for every claim key, by the stand-in generating rules."""
    return derive.planted_claims(_keys(spark, tables_dir)).select(
        "claim_id",
        "brand",
        "region",
        "store_age_years",
        "incident_date",
        "claim_type",
        "initial_reserve",
        "total_claim_cost",
        "is_litigated",
    )


def planted_claims_build(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the planted-signal claims table (replacing it whole) and read it back."""
    target = target or new_work_dir(spark, "planted_claims")
    write_table(planted_claims(spark, tables_dir), target)
    return spark.read.parquet(target)


PLANTED_CLAIMS_BUILD_SQL = f"""
WITH a AS ({_STAND_IN_ATTRS_SQL}),
t AS (SELECT *, {_STAND_IN_TYPE_SQL} AS claim_type FROM a),
r AS (SELECT *, CASE WHEN claim_type LIKE '%Fryer%' THEN 5000.0 + 45000.0 * ur
                     WHEN claim_type LIKE '%Ice%' THEN 2000.0 + 20000.0 * ur
                     ELSE 500.0 + 5000.0 * ur END AS initial_reserve FROM t)
SELECT claim_id, brand, region, store_age_years, incident_date, claim_type, initial_reserve,
       initial_reserve * (0.8 + uc) AS total_claim_cost,
       CAST(CASE WHEN initial_reserve * (0.8 + uc) > 20000 THEN 1 ELSE 0 END AS INTEGER) AS is_litigated
FROM r
"""

# --------------------------------------------------------------------- calendar


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month and weekday (1 = Sunday) of each claim's incident date."""
    c = distinct_claims(load(spark, tables_dir, "claims"), ["incident_date"])
    return c.select(
        "claim_id",
        "incident_date",
        incident_month("incident_date").alias("incident_month"),
        day_of_week("incident_date").alias("day_of_week"),
    )


CALENDAR_PARTS_SQL = """
SELECT DISTINCT claim_id, incident_date,
       CAST(month(incident_date) AS INTEGER) AS incident_month,
       CAST(dayofweek(incident_date) + 1 AS INTEGER) AS day_of_week
FROM claims
"""


def weekend_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when the incident fell on a Saturday or Sunday, else 0 (also for no date)."""
    c = distinct_claims(load(spark, tables_dir, "claims"), ["incident_date"])
    return c.select("claim_id", "incident_date", weekend_flag("incident_date").alias("is_weekend"))


WEEKEND_FLAG_SQL = """
SELECT DISTINCT claim_id, incident_date,
       CAST(CASE WHEN dayofweek(incident_date) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM claims
"""


def season_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when the incident fell in December to March, else 0 (also for no date)."""
    c = distinct_claims(load(spark, tables_dir, "claims"), ["incident_date"])
    return c.select("claim_id", "incident_date", winter_flag("incident_date").alias("is_winter"))


SEASON_FLAG_SQL = """
SELECT DISTINCT claim_id, incident_date,
       CAST(CASE WHEN month(incident_date) IN (12, 1, 2, 3) THEN 1 ELSE 0 END AS INTEGER) AS is_winter
FROM claims
"""

# ------------------------------------------------------------ splits, quarantine


def train_test_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split name of each distinct claim: train when u('split') < 0.8."""
    keys = _keys(spark, tables_dir)
    return keys.select("claim_id", split_label("claim_id").alias("split"))


TRAIN_TEST_SPLIT_SQL = f"""
SELECT claim_id, CASE WHEN {_u_sql('split')} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT claim_id FROM claims)
"""


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-eligible distinct claims (positive cost, known age) per split."""
    claims = load(spark, tables_dir, "claims").where(
        (F.col("total_claim_cost") > 0) & F.col("store_age_years").isNotNull()
    )
    c = distinct_claims(claims, ["total_claim_cost", "store_age_years"])
    return (
        c.select(split_label("claim_id").alias("split"))
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("claims"))
    )


SPLIT_COUNTS_SQL = f"""
SELECT CASE WHEN {_u_sql('split')} < 0.8 THEN 'train' ELSE 'test' END AS split,
       count(*) AS claims
FROM (SELECT DISTINCT claim_id, total_claim_cost, store_age_years FROM claims)
WHERE total_claim_cost > 0 AND store_age_years IS NOT NULL
GROUP BY 1
"""


def quarantine_reasons(claims: DataFrame) -> DataFrame:
    """(claim_id, reason) for claims that cannot train a Gamma severity model."""
    reason = (
        F.when(F.col("total_claim_cost").isNull(), "cost_null")
        .when(F.col("total_claim_cost") <= 0, "cost_not_positive")
        .when(F.col("store_age_years").isNull(), "age_null")
    )
    return claims.select("claim_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def training_row_quarantine(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write and return the quarantine table: claims unusable for Gamma training, with why."""
    c = distinct_claims(load(spark, tables_dir, "claims"), ["total_claim_cost", "store_age_years"])
    target = target or new_work_dir(spark, "training_quarantine")
    write_table(quarantine_reasons(c), target)
    return spark.read.parquet(target)


TRAINING_ROW_QUARANTINE_SQL = """
SELECT claim_id,
       CASE WHEN total_claim_cost IS NULL THEN 'cost_null'
            WHEN total_claim_cost <= 0 THEN 'cost_not_positive'
            ELSE 'age_null' END AS reason
FROM (SELECT DISTINCT claim_id, total_claim_cost, store_age_years FROM claims)
WHERE total_claim_cost IS NULL OR total_claim_cost <= 0 OR store_age_years IS NULL
"""

# ------------------------------------------------------------------- table build


def build_claims(claims: DataFrame) -> DataFrame:
    """Distinct claims with the litigation flag, rejecting null keys."""
    checked = require_non_null(claims, ["claim_id"], "claims extract")
    return distinct_claims(checked).withColumn("is_litigated", above_flag("total_claim_cost"))


def claims_table_build(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load raw claims (schema checked), drop copies, flag litigation, replace the table."""
    target = target or new_work_dir(spark, "claims_table")
    write_table(build_claims(load(spark, tables_dir, "claims")), target)
    return spark.read.parquet(target)


CLAIMS_TABLE_BUILD_SQL = """
SELECT *, CAST(CASE WHEN total_claim_cost IS NULL THEN NULL
                    WHEN total_claim_cost > 20000 THEN 1 ELSE 0 END AS INTEGER) AS is_litigated
FROM (SELECT DISTINCT * FROM claims)
"""

# ------------------------------------------------------------------- reports


# Long free-text columns are compared through a SHA-256 digest when counting
# distinct values, so the exchange carries 64 characters instead of the text.
LONG_TEXT_COLUMNS = ("loss_description",)


def _comparable(column: str, kind: str) -> Column:
    """The column's values as strings that are equal where the values are."""
    if column in LONG_TEXT_COLUMNS:
        return F.sha2(column, 256)
    # adding 0 turns -0.0 into 0.0
    return (F.col(column) + F.lit(0.0) if kind == "double" else F.col(column)).cast("string")


def claims_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: file rows, distinct claims, null claims and distinct values.

    Rows, claims and nulls come from one small row per claim. Copies don't change
    the distinct values, so these are counted from the file, each column read by
    tasks of its own: a task holds the values of one column, not of all at once.
    """
    claims = load(spark, tables_dir, "claims")
    cols = claims.dtypes
    # bit i is set where column i is null
    missing = reduce(Column.bitwiseOR, (F.when(F.col(c).isNull(), 1 << i).otherwise(0) for i, (c, _) in enumerate(cols)))
    per_claim = claims.groupBy("claim_id").agg(F.count(F.lit(1)).alias("copies"), F.bit_or(missing).alias("missing"))
    totals = per_claim.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"),
        F.count("claim_id").alias("claims"),
        F.array(*(F.count_if(F.col("missing").bitwiseAND(1 << i) != 0) for i in range(len(cols)))).alias("nulls"),
    )
    values = reduce(DataFrame.union, (claims.select(F.lit(i).alias("pos"), _comparable(c, kind).alias("value")).distinct() for i, (c, kind) in enumerate(cols)))
    distinct_values = values.groupBy("pos").agg(F.count("value").alias("distinct_values"))
    names = F.posexplode(F.array(*(F.lit(c) for c, _ in cols))).alias("pos", "column_name")
    return (
        totals.select("*", names)
        .join(distinct_values, "pos", "left")
        .orderBy("pos")
        .select("column_name", "rows", "claims", F.get("nulls", F.col("pos")).alias("nulls"), F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"))
    )


# One block per claims column, in table order.
CLAIMS_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM claims)
SELECT column_name, rows, claims, nulls, distinct_values FROM (
SELECT 0 AS pos, 'claim_id' AS column_name, (SELECT count(*) FROM claims) AS rows, (SELECT count(DISTINCT claim_id) FROM claims) AS claims, (SELECT count(*) FROM d WHERE claim_id IS NULL) AS nulls, (SELECT count(DISTINCT claim_id) FROM claims) AS distinct_values
UNION ALL SELECT 1 AS pos, 'store_id' AS column_name, (SELECT count(*) FROM claims) AS rows, (SELECT count(DISTINCT claim_id) FROM claims) AS claims, (SELECT count(*) FROM d WHERE store_id IS NULL) AS nulls, (SELECT count(DISTINCT store_id) FROM claims) AS distinct_values
UNION ALL SELECT 2 AS pos, 'brand' AS column_name, (SELECT count(*) FROM claims) AS rows, (SELECT count(DISTINCT claim_id) FROM claims) AS claims, (SELECT count(*) FROM d WHERE brand IS NULL) AS nulls, (SELECT count(DISTINCT brand) FROM claims) AS distinct_values
UNION ALL SELECT 3 AS pos, 'region' AS column_name, (SELECT count(*) FROM claims) AS rows, (SELECT count(DISTINCT claim_id) FROM claims) AS claims, (SELECT count(*) FROM d WHERE region IS NULL) AS nulls, (SELECT count(DISTINCT region) FROM claims) AS distinct_values
UNION ALL SELECT 4 AS pos, 'store_age_years' AS column_name, (SELECT count(*) FROM claims) AS rows, (SELECT count(DISTINCT claim_id) FROM claims) AS claims, (SELECT count(*) FROM d WHERE store_age_years IS NULL) AS nulls, (SELECT count(DISTINCT store_age_years) FROM claims) AS distinct_values
UNION ALL SELECT 5 AS pos, 'incident_date' AS column_name, (SELECT count(*) FROM claims) AS rows, (SELECT count(DISTINCT claim_id) FROM claims) AS claims, (SELECT count(*) FROM d WHERE incident_date IS NULL) AS nulls, (SELECT count(DISTINCT incident_date) FROM claims) AS distinct_values
UNION ALL SELECT 6 AS pos, 'reported_at' AS column_name, (SELECT count(*) FROM claims) AS rows, (SELECT count(DISTINCT claim_id) FROM claims) AS claims, (SELECT count(*) FROM d WHERE reported_at IS NULL) AS nulls, (SELECT count(DISTINCT reported_at) FROM claims) AS distinct_values
UNION ALL SELECT 7 AS pos, 'claim_type' AS column_name, (SELECT count(*) FROM claims) AS rows, (SELECT count(DISTINCT claim_id) FROM claims) AS claims, (SELECT count(*) FROM d WHERE claim_type IS NULL) AS nulls, (SELECT count(DISTINCT claim_type) FROM claims) AS distinct_values
UNION ALL SELECT 8 AS pos, 'initial_reserve' AS column_name, (SELECT count(*) FROM claims) AS rows, (SELECT count(DISTINCT claim_id) FROM claims) AS claims, (SELECT count(*) FROM d WHERE initial_reserve IS NULL) AS nulls, (SELECT count(DISTINCT initial_reserve) FROM claims) AS distinct_values
UNION ALL SELECT 9 AS pos, 'total_claim_cost' AS column_name, (SELECT count(*) FROM claims) AS rows, (SELECT count(DISTINCT claim_id) FROM claims) AS claims, (SELECT count(*) FROM d WHERE total_claim_cost IS NULL) AS nulls, (SELECT count(DISTINCT total_claim_cost) FROM claims) AS distinct_values
UNION ALL SELECT 10 AS pos, 'status' AS column_name, (SELECT count(*) FROM claims) AS rows, (SELECT count(DISTINCT claim_id) FROM claims) AS claims, (SELECT count(*) FROM d WHERE status IS NULL) AS nulls, (SELECT count(DISTINCT status) FROM claims) AS distinct_values
UNION ALL SELECT 11 AS pos, 'revision' AS column_name, (SELECT count(*) FROM claims) AS rows, (SELECT count(DISTINCT claim_id) FROM claims) AS claims, (SELECT count(*) FROM d WHERE revision IS NULL) AS nulls, (SELECT count(DISTINCT revision) FROM claims) AS distinct_values
UNION ALL SELECT 12 AS pos, 'updated_at' AS column_name, (SELECT count(*) FROM claims) AS rows, (SELECT count(DISTINCT claim_id) FROM claims) AS claims, (SELECT count(*) FROM d WHERE updated_at IS NULL) AS nulls, (SELECT count(DISTINCT updated_at) FROM claims) AS distinct_values
UNION ALL SELECT 13 AS pos, 'loss_description' AS column_name, (SELECT count(*) FROM claims) AS rows, (SELECT count(DISTINCT claim_id) FROM claims) AS claims, (SELECT count(*) FROM d WHERE loss_description IS NULL) AS nulls, (SELECT count(DISTINCT loss_description) FROM claims) AS distinct_values
) ORDER BY pos
"""


def ordered_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """First ``n`` distinct claims by claim_id (a top-k, not a full sort)."""
    c = distinct_claims(
        load(spark, tables_dir, "claims"), ["brand", "region", "claim_type", "total_claim_cost"]
    )
    return c.orderBy("claim_id").limit(n)


ORDERED_PREVIEW_SQL = """
SELECT DISTINCT claim_id, brand, region, claim_type, total_claim_cost
FROM claims ORDER BY claim_id LIMIT 10
"""

# ------------------------------------------------------------------- upsert


MERGED_COLUMNS = [f.name for f in CLAIMS_SCHEMA.fields]
# What a merge compares and replaces.
MERGE_STATE = ["status", "total_claim_cost", "revision", "updated_at"]


def latest_changes(updates: DataFrame) -> DataFrame:
    """Best change per claim among ``updates``: greatest (revision, updated_at, update_id).

    ``max_by`` over a struct is an ordinary hash aggregate with map-side
    partial aggregation, so a claim with very many changes is combined on
    the map side before the shuffle (no per-claim sort or window).
    """
    order = F.struct("revision", "updated_at", "update_id")
    payload = F.struct("revision", "updated_at", "update_id", "status", "total_claim_cost")
    return updates.groupBy("claim_id").agg(F.max_by(payload, order).alias("u")).select(
        "claim_id", "u.*"
    )


def change_wins(revision: str, updated_at: str, base_revision: str, base_updated_at: str) -> Column:
    """Whether a change is applied to a claims row: (revision, time) is greater or equal."""
    return (F.col(revision) > F.col(base_revision)) | (
        (F.col(revision) == F.col(base_revision)) & (F.col(updated_at) >= F.col(base_updated_at))
    )


def changed_columns(columns: Sequence[str]) -> list[Column]:
    """``columns`` of a claims row ``b`` after the change ``c``, which has null fields where a claim has no change."""
    order = [n for n in ("revision", "updated_at", "update_id") if n in columns]
    # a null update_id, that of a row without a change, is the lowest
    newer = F.struct(*(F.col(f"c.{n}") for n in order)) >= F.struct(*(F.col(f"b.{n}") for n in order))
    wins = F.col("c.claim_id").isNotNull() & newer
    taken = {*MERGE_STATE, "update_id"}
    return [
        F.when(wins, F.col(f"c.{n}")).otherwise(F.col(f"b.{n}")).alias(n)
        if n in taken
        else F.col(f"b.{n}")
        for n in columns
    ]


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge per-claim best changes into distinct claims rows.

    The change wins over the claims row when its (revision, updated_at) is
    greater or equal (an update beats the claims row on a full tie). Only
    status, total_claim_cost, revision and updated_at are taken from it. Where
    ``base`` has a column ``update_id``, that of the change a row carries is
    kept there and decides between changes of equal revision and time.
    """
    b = base.alias("b")
    c = changes.alias("c")
    j = b.join(c, F.col("b.claim_id") == F.col("c.claim_id"), "left")
    return j.select(*changed_columns(base.columns))


def merge_updates(claims: DataFrame, updates: DataFrame, columns: Sequence[str] = MERGED_COLUMNS) -> DataFrame:
    """Claims carrying their winning change; one row per distinct claim, with ``columns`` of the claims.

    ``columns`` must hold status, total_claim_cost, revision and updated_at.

    Re-delivered copies need no de-duplication here: the best change per
    claim is a maximum, which exact copies cannot change, and changes for
    claims missing from ``claims`` fall away in the left join. So the plan
    has one exchange per side, both on claim_id.
    """
    base = distinct_claims(claims, columns)
    changes = updates.select("claim_id", "revision", "updated_at", "update_id", "status", "total_claim_cost")
    return apply_changes(base, latest_changes(changes))


def unknown_updates(claims: DataFrame, updates: DataFrame) -> DataFrame:
    """One row: the number of distinct changes whose claim is missing from ``claims``."""
    keys = claims.select("claim_id").distinct()
    return (
        updates.select("update_id", "claim_id")
        .join(keys, "claim_id", "left_anti")
        .agg(F.countDistinct("update_id").alias("unknown_updates"))
    )


def claims_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the change feed into claims, write the merged table and read it back.

    The number of changes for unknown claims is written beside the table
    (``<target>/unknown_updates``).
    """
    claims = load(spark, tables_dir, "claims")
    updates = load(spark, tables_dir, "claim_updates")
    target = target or new_work_dir(spark, "claims_merged")
    write_table(merge_updates(claims, updates), f"{target}/claims")
    write_table(unknown_updates(claims, updates), f"{target}/unknown_updates")
    return read_table(spark, f"{target}/claims", CLAIMS_SCHEMA)


CLAIMS_UPSERT_SQL = """
WITH b AS (SELECT DISTINCT * FROM claims),
u AS (SELECT DISTINCT * FROM claim_updates WHERE claim_id IN (SELECT claim_id FROM b)),
cand AS (
  SELECT claim_id, revision, updated_at, status, total_claim_cost, 0 AS is_update, -1 AS update_id FROM b
  UNION ALL
  SELECT claim_id, revision, updated_at, status, total_claim_cost, 1 AS is_update, update_id FROM u
),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id
        ORDER BY revision DESC, updated_at DESC, is_update DESC, update_id DESC) AS rn
    FROM cand) WHERE rn = 1
)
SELECT b.claim_id, b.store_id, b.brand, b.region, b.store_age_years, b.incident_date, b.reported_at,
       b.claim_type, b.initial_reserve, w.total_claim_cost, w.status, w.revision, w.updated_at,
       b.loss_description
FROM b JOIN w USING (claim_id)
"""

def settlement_development(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How open claims of the extract settled against their reserves, per claim type.

    Claims without a final cost in the extract are merged with the change
    feed as ``claims_upsert`` does; those whose winning change carries a
    final cost are settled. One row per claim type (as stored): claims
    settled, reserve_total (known reserves), settled_total, settled_to_reserve
    (over claims with a known reserve; null when there is none) and the mean days from first notice to the
    settling change.
    """
    claims = load(spark, tables_dir, "claims").where(F.col("total_claim_cost").isNull())
    updates = load(spark, tables_dir, "claim_updates")
    columns = ["claim_type", "initial_reserve", "reported_at", *MERGE_STATE]
    merged = merge_updates(claims, updates, columns).where(F.col("total_claim_cost").isNotNull())
    reserved_cost = F.sum(F.when(F.col("initial_reserve").isNotNull(), F.col("total_claim_cost")))
    days = F.datediff(F.to_date("updated_at"), F.to_date("reported_at"))
    agg = merged.groupBy("claim_type").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("initial_reserve").alias("reserve_total"),
        F.sum("total_claim_cost").alias("settled_total"),
        F.avg(days).alias("mean_days_to_settle"),
        reserved_cost.alias("reserved_cost"),
    )
    ratio = F.when(F.col("reserve_total") > 0, F.col("reserved_cost") / F.col("reserve_total"))
    return agg.select(
        "claim_type", "claims", "reserve_total", "settled_total",
        ratio.alias("settled_to_reserve"), "mean_days_to_settle",
    )


SETTLEMENT_DEVELOPMENT_SQL = """
WITH b AS (SELECT DISTINCT * FROM claims WHERE total_claim_cost IS NULL),
u AS (SELECT DISTINCT * FROM claim_updates WHERE claim_id IN (SELECT claim_id FROM b)),
cand AS (
  SELECT claim_id, revision, updated_at, status, total_claim_cost, 0 AS is_update, -1 AS update_id FROM b
  UNION ALL
  SELECT claim_id, revision, updated_at, status, total_claim_cost, 1 AS is_update, update_id FROM u
),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id
        ORDER BY revision DESC, updated_at DESC, is_update DESC, update_id DESC) AS rn
    FROM cand) WHERE rn = 1
),
s AS (SELECT b.claim_type, b.initial_reserve, b.reported_at, w.total_claim_cost, w.updated_at
      FROM b JOIN w USING (claim_id) WHERE w.total_claim_cost IS NOT NULL)
SELECT claim_type, count(*) AS claims, sum(initial_reserve) AS reserve_total,
       sum(total_claim_cost) AS settled_total,
       CASE WHEN sum(initial_reserve) > 0
         THEN sum(total_claim_cost) FILTER (WHERE initial_reserve IS NOT NULL) / sum(initial_reserve) END
         AS settled_to_reserve,
       avg(CAST(updated_at AS DATE) - CAST(reported_at AS DATE)) AS mean_days_to_settle
FROM s GROUP BY claim_type
"""


def reserve_development_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled cost against initial reserve by quarter of first notice and claim type.

    Costs are those of ``claims_upsert``; a claim with one, 0 included, is
    settled. ``reserve_total``, ``cost_total`` and their ratio are over settled
    claims that have a reserve. Groups without settled claims keep their row,
    with totals of 0 and no ratio. A null claim type is a group of its own.
    """
    columns = ["claim_type", "initial_reserve", "reported_at", *MERGE_STATE]
    merged = merge_updates(load(spark, tables_dir, "claims"), load(spark, tables_dir, "claim_updates"), columns)
    counted = F.col("total_claim_cost").isNotNull() & F.col("initial_reserve").isNotNull()

    def total(c: str) -> Column:
        return F.coalesce(F.sum(F.when(counted, F.col(c))), F.lit(0.0))

    return (
        merged.groupBy(F.trunc(F.to_date("reported_at"), "quarter").alias("report_quarter"), "claim_type")
        .agg(
            F.count(F.lit(1)).alias("reported_claims"),
            F.count("total_claim_cost").alias("settled_claims"),
            total("initial_reserve").alias("reserve_total"),
            total("total_claim_cost").alias("cost_total"),
        )
        .withColumn("cost_to_reserve", F.when(F.col("reserve_total") != 0, F.col("cost_total") / F.col("reserve_total")))
    )


RESERVE_DEVELOPMENT_BY_QUARTER_SQL = """
WITH cand AS (
  SELECT claim_id, revision, updated_at, total_claim_cost, 0 AS is_update, -1 AS update_id FROM claims
  UNION ALL
  SELECT claim_id, revision, updated_at, total_claim_cost, 1 AS is_update, update_id FROM claim_updates
),
w AS (
  SELECT claim_id, total_claim_cost AS cost FROM cand
  QUALIFY row_number() OVER (PARTITION BY claim_id
      ORDER BY revision DESC, updated_at DESC, is_update DESC, update_id DESC) = 1
),
s AS (SELECT date_trunc('quarter', reported_at)::DATE AS report_quarter, claim_type, initial_reserve, cost
      FROM (SELECT DISTINCT claim_id, claim_type, initial_reserve, reported_at FROM claims) JOIN w USING (claim_id))
SELECT report_quarter, claim_type, count(*) AS reported_claims, count(cost) AS settled_claims,
       coalesce(sum(initial_reserve) FILTER (WHERE cost IS NOT NULL), 0) AS reserve_total,
       coalesce(sum(cost) FILTER (WHERE initial_reserve IS NOT NULL), 0) AS cost_total,
       CASE WHEN sum(initial_reserve) FILTER (WHERE cost IS NOT NULL) <> 0
         THEN sum(cost) FILTER (WHERE initial_reserve IS NOT NULL)
            / sum(initial_reserve) FILTER (WHERE cost IS NOT NULL) END AS cost_to_reserve
FROM s GROUP BY report_quarter, claim_type
"""


def change_feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per change source: volume, re-delivered copies, stale corrections, unknown claims.

    ``changes`` counts distinct update ids and ``copies`` the extra rows;
    ``stale`` counts changes the merge can never apply (a lower revision than
    the extract's, or the same one and an earlier time);
    ``unknown_claims`` counts changes for claims missing from the extract.
    Copies are combined map-side before any exchange; the claims side carries
    two columns.
    """
    updates = load(spark, tables_dir, "claim_updates").select(
        "update_id", "claim_id", "source", "revision", "updated_at"
    )
    # Copies of an update are identical, so grouping by all its columns gives
    # one group per update id, combining copies map-side before the exchange.
    per_id = updates.groupBy(*updates.columns).agg(F.count(F.lit(1)).alias("_rows"))
    base = distinct_claims(load(spark, tables_dir, "claims"), ["revision", "updated_at"]).select(
        "claim_id", F.col("revision").alias("_base_rev"), F.col("updated_at").alias("_base_at")
    )
    j = per_id.join(base, "claim_id", "left")
    stale = ~change_wins("revision", "updated_at", "_base_rev", "_base_at")
    return j.groupBy("source").agg(
        F.count(F.lit(1)).alias("changes"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("copies"),
        F.sum(F.coalesce(stale, F.lit(False)).cast("long")).alias("stale"),
        F.sum(F.col("_base_rev").isNull().cast("long")).alias("unknown_claims"),
    )


CHANGE_FEED_HEALTH_SQL = """
WITH u AS (SELECT update_id, count(*) AS n, any_value(claim_id) AS claim_id, any_value(source) AS source,
                  any_value(revision) AS revision, any_value(updated_at) AS updated_at
           FROM claim_updates GROUP BY update_id),
b AS (SELECT DISTINCT claim_id, revision AS base_rev, updated_at AS base_at FROM claims)
SELECT source, count(*) AS changes, CAST(sum(n) - count(*) AS BIGINT) AS copies,
       CAST(sum(CASE WHEN u.revision < b.base_rev OR u.revision = b.base_rev AND u.updated_at < b.base_at THEN 1 ELSE 0 END) AS BIGINT)
         AS stale,
       CAST(sum(CASE WHEN b.claim_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unknown_claims
FROM u LEFT JOIN b USING (claim_id)
GROUP BY source
"""

