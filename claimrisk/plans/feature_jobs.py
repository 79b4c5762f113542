"""Feature jobs: vocabularies, indicator vectors and the modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.models.registry import signature_of
from claimrisk.operators.features import (
    CATEGORICAL,
    assembled_slots,
    features_as_array,
    vocabulary_counts,
)
from claimrisk.plans.claims_jobs import build_claims
from claimrisk.plans.modelling import FEATURE_INPUTS, build_modelling, modelling_from_tables
from claimrisk.session import new_work_dir, tables_dir_of_catalog
from claimrisk.sources.tables import distinct_claims, load, read_table, write_table


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabularies of brand, region and claim type over distinct claims, by count."""
    c = distinct_claims(load(spark, tables_dir, "claims"), list(CATEGORICAL))
    return vocabulary_counts(c, CATEGORICAL)


CATEGORY_INDEX_SQL = """
WITH c AS (SELECT DISTINCT claim_id, brand, region, claim_type FROM claims),
p AS (SELECT 'brand' AS column_name, brand AS value FROM c
      UNION ALL SELECT 'region', region FROM c
      UNION ALL SELECT 'claim_type', claim_type FROM c),
g AS (SELECT column_name, value, count(*) AS claims FROM p WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY claims DESC, value) - 1 AS INTEGER)
         AS category_index,
       claims
FROM g
"""


# Vocabulary CTEs in SQL over a set of fitting rows ``f``: value positions by
# descending count then code point, and each column's vocabulary size.
_VOCAB_SQL = """
p AS (SELECT 'brand' AS col, brand AS value FROM f
      UNION ALL SELECT 'region', region FROM f
      UNION ALL SELECT 'claim_type', claim_type FROM f),
v AS (SELECT col, value, row_number() OVER (PARTITION BY col ORDER BY count(*) DESC, value) - 1 AS idx
      FROM p WHERE value IS NOT NULL GROUP BY col, value),
k AS (SELECT (SELECT count(*) FROM v WHERE col = 'brand') AS kb,
             (SELECT count(*) FROM v WHERE col = 'region') AS kr,
             (SELECT count(*) FROM v WHERE col = 'claim_type') AS kc),
s AS (SELECT a.*, vb.idx AS b_slot, k.kb + vr.idx AS r_slot, k.kb + k.kr + vc.idx AS c_slot,
             k.kb + k.kr + k.kc AS n_slot, k.kb + k.kr + k.kc + 3 AS width,
             CASE WHEN dayofweek(a.incident_date) IN (0, 6) THEN 1.0 ELSE 0.0 END AS we,
             CASE WHEN month(a.incident_date) IN (12, 1, 2, 3) THEN 1.0 ELSE 0.0 END AS wi
      FROM a CROSS JOIN k
      LEFT JOIN v vb ON vb.col = 'brand' AND vb.value = a.brand
      LEFT JOIN v vr ON vr.col = 'region' AND vr.value = a.region
      LEFT JOIN v vc ON vc.col = 'claim_type' AND vc.value = a.claim_type)
"""

_DENSE_FEATURES_SQL = """
list_transform(range(width), lambda i: CASE WHEN i = b_slot OR i = r_slot OR i = c_slot THEN 1.0
                                       WHEN i = n_slot THEN CAST(store_age_years AS DOUBLE)
                                       WHEN i = n_slot + 1 THEN we
                                       WHEN i = n_slot + 2 THEN wi ELSE 0.0 END)
"""

_ASSEMBLABLE_SQL = """
a AS (SELECT DISTINCT claim_id, brand, region, claim_type, store_age_years, incident_date, total_claim_cost
      FROM claims WHERE store_age_years IS NOT NULL)
"""

FEATURE_ENGINEERING_SQL = f"""
WITH {_ASSEMBLABLE_SQL}, f AS (SELECT * FROM a), {_VOCAB_SQL}
SELECT claim_id, total_claim_cost,
       CAST(CASE WHEN total_claim_cost IS NULL THEN NULL
                 WHEN total_claim_cost > 20000 THEN 1 ELSE 0 END AS INTEGER) AS is_litigated,
       {_DENSE_FEATURES_SQL} AS features
FROM s
"""

TRAIN_FITTED_FEATURES_SQL = f"""
WITH {_ASSEMBLABLE_SQL},
f AS (SELECT * FROM a WHERE ((('0x' || substr(md5('42:split:' || CAST(claim_id AS VARCHAR)), 1, 13))::BIGINT)
                             / 4503599627370496.0) < 0.8),
{_VOCAB_SQL}
SELECT claim_id,
       CASE WHEN ((('0x' || substr(md5('42:split:' || CAST(claim_id AS VARCHAR)), 1, 13))::BIGINT)
                  / 4503599627370496.0) < 0.8 THEN 'train' ELSE 'test' END AS split,
       {_DENSE_FEATURES_SQL} AS features
FROM s
"""

ASSEMBLE_FEATURES_SQL = f"""
WITH {_ASSEMBLABLE_SQL}, f AS (SELECT * FROM a), {_VOCAB_SQL},
d AS (SELECT claim_id, {_DENSE_FEATURES_SQL} AS features FROM s),
e AS (SELECT claim_id, unnest(features) AS value, unnest(range(len(features))) AS slot FROM d)
SELECT claim_id, CAST(slot AS INTEGER) AS slot, value FROM e WHERE value <> 0.0
"""


def one_hot(spark: SparkSession, tables_dir: str, col: str = "claim_type") -> DataFrame:
    """Index and indicator list of one category column (null: all zeros).

    The vocabulary is written first and then joined, so that Spark sees its
    size: a short one is sent to all executors, a long one is joined by shuffle.
    """
    c = distinct_claims(load(spark, tables_dir, "claims"), [col])
    path = f"{new_work_dir(spark, 'one_hot')}/vocabulary"
    write_table(vocabulary_counts(c, [col]).select(F.col("value").alias(col), "category_index"), path)
    vocabulary = spark.read.parquet(path)
    size = vocabulary.count()
    place = F.coalesce("category_index", F.lit(size))
    mark = F.when(place < size, F.array(F.lit(1.0))).otherwise(F.array().cast("array<double>"))
    indicators = F.concat(F.array_repeat(F.lit(0.0), place), mark, F.array_repeat(F.lit(0.0), F.greatest(size - place - 1, F.lit(0))))
    return c.join(vocabulary, col, "left").select("claim_id", col, place.alias(f"{col}_index"), indicators.alias(f"{col}_vec"))


ONE_HOT_SQL = """
WITH c AS (SELECT DISTINCT claim_id, claim_type FROM claims),
v AS (SELECT claim_type AS value, row_number() OVER (ORDER BY count(*) DESC, claim_type) - 1 AS idx
      FROM c WHERE claim_type IS NOT NULL GROUP BY claim_type),
k AS (SELECT count(*) AS k FROM v)
SELECT c.claim_id, c.claim_type, CAST(coalesce(v.idx, k.k) AS INTEGER) AS claim_type_index,
       list_transform(range(k.k), lambda i: CASE WHEN i = v.idx THEN 1.0 ELSE 0.0 END::DOUBLE)
         AS claim_type_vec
FROM c CROSS JOIN k LEFT JOIN v ON v.value = c.claim_type
"""


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero feature slots (claim_id, slot, value) of every assemblable claim."""
    claims = load(spark, tables_dir, "claims").where(F.col("store_age_years").isNotNull())
    return assembled_slots(distinct_claims(claims, FEATURE_INPUTS))


def train_fitted_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of every claim with encoders fitted on the training split only."""
    m = modelling_from_tables(spark, tables_dir, fit_on_split="train")
    m.release()
    return features_as_array(m.featurized.select("claim_id", "split", "features"))


def feature_engineering(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Build and replace the modelling table, quarantining claims that cannot be assembled.

    The table is written with its ML vector column, whose slot metadata
    (attribute names per slot) travels in the Parquet schema; the returned
    frame reads it back and lists the vector as an array of doubles.
    """
    root = target or new_work_dir(spark, "feature_engineering")
    m = modelling_from_tables(spark, tables_dir)
    try:
        write_table(m.table, f"{root}/modelling")
        write_table(m.quarantine, f"{root}/quarantine")
    finally:
        m.release()
    return features_as_array(spark.read.parquet(f"{root}/modelling"))


def catalog_tables_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the catalog tables ``claims`` and ``engineered_claims``, and describe their columns.

    The modelling table is built from the claims table as read by its name, and
    keeps the vector's slot metadata. Both lie in the database ``default``. One
    row per column: table, position, name, type and the table's number of rows.
    """
    root = tables_dir_of_catalog(spark)

    def replace(name: str, rows: DataFrame) -> DataFrame:
        return read_table(spark, write_table(rows, f"default.{name}", location=f"{root}/{name}"))

    claims = replace("claims", build_claims(load(spark, tables_dir, "claims")))
    m = build_modelling(claims)
    engineered = replace("engineered_claims", m.table)
    m.release()
    columns = [
        (name, position, column, kind, rows)
        for name, table in (("claims", claims), ("engineered_claims", engineered))
        for rows in [table.count()]
        for position, (column, kind) in enumerate(signature_of(table.schema), 1)
    ]
    return spark.createDataFrame(columns, "table_name string, position int, column_name string, column_type string, row_count bigint")
