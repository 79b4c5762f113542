"""Reports over tracked training runs and registered model versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrisk.functions.calendar import weekend_flag, winter_flag
from claimrisk.sources.tables import distinct_by_key, distinct_claims, load


def _runs(spark: SparkSession, tables_dir: str, cols=None) -> DataFrame:
    return distinct_by_key(load(spark, tables_dir, "model_runs"), ["run_id"], cols)


def run_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best finished run per model type by RMSE (ties: earliest start, then run id).

    ``min_by`` over a struct keeps one hash aggregate with partial
    aggregation, so a model type with millions of runs is reduced map-side.
    """
    r = _runs(spark, tables_dir).where((F.col("status") == "FINISHED") & F.col("rmse").isNotNull())
    order = F.struct("rmse", "started_at", "run_id")
    best = F.struct("run_id", "run_name", "experiment", "rmse", "mae", "started_at")
    return (
        r.groupBy("model_type")
        .agg(F.min_by(best, order).alias("b"), F.count(F.lit(1)).alias("finished_runs"))
        .select("model_type", "b.run_id", "b.run_name", "b.experiment", "b.rmse", "b.mae",
                "b.started_at", "finished_runs")
    )


RUN_LEADERBOARD_SQL = """
WITH r AS (SELECT DISTINCT * FROM model_runs WHERE status = 'FINISHED' AND rmse IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY model_type ORDER BY rmse, started_at, run_id) AS rn,
             count(*) OVER (PARTITION BY model_type) AS finished_runs FROM r)
SELECT model_type, run_id, run_name, experiment, rmse, mae, started_at, finished_runs
FROM b WHERE rn = 1
"""


def experiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment and model type: run counts by status, best finished RMSE, rows trained."""
    r = _runs(spark, tables_dir, ["experiment", "model_type", "status", "rmse", "train_rows"])

    def n(status: str):
        return F.sum((F.col("status") == status).cast("long"))

    return r.groupBy("experiment", "model_type").agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(n("FINISHED"), F.lit(0)).alias("finished"),
        F.coalesce(n("FAILED"), F.lit(0)).alias("failed"),
        F.coalesce(n("RUNNING"), F.lit(0)).alias("running"),
        F.min(F.when(F.col("status") == "FINISHED", F.col("rmse"))).alias("best_rmse"),
        F.sum("train_rows").alias("train_rows_total"),
    )


EXPERIMENT_SUMMARY_SQL = """
SELECT experiment, model_type, count(*) AS runs,
       CAST(sum(CASE WHEN status = 'FINISHED' THEN 1 ELSE 0 END) AS BIGINT) AS finished,
       CAST(sum(CASE WHEN status = 'FAILED' THEN 1 ELSE 0 END) AS BIGINT) AS failed,
       CAST(sum(CASE WHEN status = 'RUNNING' THEN 1 ELSE 0 END) AS BIGINT) AS running,
       min(CASE WHEN status = 'FINISHED' THEN rmse END) AS best_rmse,
       CAST(sum(train_rows) AS BIGINT) AS train_rows_total
FROM (SELECT DISTINCT * FROM model_runs) GROUP BY experiment, model_type
"""


def latest_model_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered name: version count, latest version and when, production version."""
    v = distinct_by_key(load(spark, tables_dir, "model_versions"), ["model_name", "version"],
                        ["registered_at", "stage"])
    return v.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("version").alias("latest_version"),
        F.max_by("registered_at", "version").alias("latest_registered_at"),
        F.max(F.when(F.col("stage") == "Production", F.col("version"))).alias("production_version"),
    )


LATEST_MODEL_VERSION_SQL = """
SELECT model_name, count(DISTINCT version) AS versions, max(version) AS latest_version,
       max_by(registered_at, version) AS latest_registered_at,
       max(CASE WHEN stage = 'Production' THEN version END) AS production_version
FROM model_versions GROUP BY model_name
"""


def version_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered version with its training run's type, size and hold-out metrics."""
    v = load(spark, tables_dir, "model_versions").select("model_name", "version", "stage", "run_id")
    r = _runs(spark, tables_dir, ["model_type", "train_rows", "rmse", "mae"])
    return v.join(r, "run_id", "left").select(
        "model_name", "version", "stage", "model_type", "train_rows", "rmse", "mae"
    )


VERSION_RUN_METRICS_SQL = """
SELECT v.model_name, v.version, v.stage, r.model_type, r.train_rows, r.rmse, r.mae
FROM model_versions v
LEFT JOIN (SELECT DISTINCT run_id, model_type, train_rows, rmse, mae FROM model_runs) r USING (run_id)
"""


def signature_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version's input signature against the claims schema: ok, missing or type_mismatch.

    The claims schema is metadata (one row per column); it is joined to the
    exploded signatures as a broadcast side whose size is the column count.
    """
    claims = load(spark, tables_dir, "claims")
    schema_rows = spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in claims.schema.fields],
        "column_name string, actual_type string",
    )
    v = load(spark, tables_dir, "model_versions").select(
        "model_name", "version", F.explode("input_columns").alias("c")
    ).select("model_name", "version", F.col("c.name").alias("column_name"),
             F.col("c.type").alias("expected_type"))
    j = v.join(F.broadcast(schema_rows), "column_name", "left")
    status = (
        F.when(F.col("actual_type").isNull(), "missing")
        .when(F.col("actual_type") == F.col("expected_type"), "ok")
        .otherwise("type_mismatch")
    )
    return j.select("model_name", "version", "column_name", "expected_type", "actual_type",
                    status.alias("status"))


SIGNATURE_CHECK_SQL = """
WITH a AS (SELECT column_name,
                  CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                                 WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                                 WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                                 ELSE lower(data_type) END AS actual_type
           FROM information_schema.columns WHERE table_name = 'claims'),
e AS (SELECT model_name, version, unnest(input_columns) AS c FROM model_versions)
SELECT e.model_name, e.version, e.c.name AS column_name, e.c.type AS expected_type, a.actual_type,
       CASE WHEN a.actual_type IS NULL THEN 'missing'
            WHEN a.actual_type = e.c.type THEN 'ok' ELSE 'type_mismatch' END AS status
FROM e LEFT JOIN a ON a.column_name = e.c.name
"""


# ------------------------------------------------------------- drift

AGE_BAND_YEARS = 5


def training_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the claims since each production model's registration differ from those before, per model feature and value.

    ``drift`` is the population stability index of the feature: 0 if both groups
    have equal shares, and by a common rule worth a retraining above 0.25. Claims are
    counted once for all models, by the registrations that lie before them.
    """
    versions = load(spark, tables_dir, "model_versions").where("stage = 'Production'")
    current = versions.groupBy("model_name").agg(F.max_by("registered_at", "version").alias("since")).collect()  # a row for each model
    if not current:
        return spark.createDataFrame([], "model_name string, feature string, value string, claims_before bigint, claims_since bigint, drift double")
    moments = sorted({r["since"] for r in current})
    age_band = (F.floor(F.col("store_age_years") / AGE_BAND_YEARS) * AGE_BAND_YEARS).cast("string")
    features = {
        "brand": F.col("brand"),
        "region": F.col("region"),
        "claim_type": F.col("claim_type"),
        "store_age_years": age_band,
        "is_weekend": weekend_flag("incident_date").cast("string"),
        "is_winter": winter_flag("incident_date").cast("string"),
    }
    registered = sum(((F.col("reported_at") >= F.lit(m).cast("timestamp_ntz")).cast("int") for m in moments), F.lit(0))
    claims = distinct_claims(load(spark, tables_dir, "claims"), ["brand", "region", "claim_type", "store_age_years", "incident_date", "reported_at"])
    alike = claims.select(registered.alias("registered"), *(v.alias(c) for c, v in features.items())).groupBy("registered", *features).count()
    values = alike.select("registered", "count", F.inline(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in features))))
    by_value = values.groupBy("feature", "value", "registered").agg(F.sum("count").alias("n"))
    models = F.array(*(F.struct(F.lit(r["model_name"]).alias("model_name"), F.lit(moments.index(r["since"])).alias("own")) for r in current))
    is_since = F.col("registered") > F.col("own")
    counts = by_value.select("*", F.inline(models)).groupBy("model_name", "feature", "value").agg(
        F.sum(F.when(is_since, 0).otherwise(F.col("n"))).alias("claims_before"), F.sum(F.when(is_since, F.col("n")).otherwise(0)).alias("claims_since")
    )
    whole = Window.partitionBy("model_name", "feature")

    def share(n: str) -> Column:
        return (F.col(n) + 0.5) / (F.sum(n).over(whole) + 0.5 * F.count(F.lit(1)).over(whole))

    shares = counts.withColumns({"p": share("claims_before"), "q": share("claims_since")})
    drift = F.sum((F.col("q") - F.col("p")) * F.ln(F.col("q") / F.col("p"))).over(whole)
    return shares.select("model_name", "feature", "value", "claims_before", "claims_since", drift.alias("drift"))


TRAINING_DRIFT_SQL = """
WITH m AS (SELECT model_name, max_by(registered_at, version) AS since FROM model_versions WHERE stage = 'Production' GROUP BY model_name),
c AS (SELECT DISTINCT claim_id, brand, region, claim_type, store_age_years AS age, incident_date AS d, reported_at FROM claims),
v AS (SELECT reported_at, 'brand' AS feature, brand AS value FROM c
      UNION ALL SELECT reported_at, 'region', region FROM c
      UNION ALL SELECT reported_at, 'claim_type', claim_type FROM c
      UNION ALL SELECT reported_at, 'store_age_years', CAST(CAST(floor(age / 5) * 5 AS INTEGER) AS VARCHAR) FROM c
      UNION ALL SELECT reported_at, 'is_weekend', CASE WHEN dayofweek(d) IN (0, 6) THEN '1' ELSE '0' END FROM c
      UNION ALL SELECT reported_at, 'is_winter', CASE WHEN month(d) IN (12, 1, 2, 3) THEN '1' ELSE '0' END FROM c),
n AS (SELECT model_name, feature, value, count(*) FILTER (WHERE reported_at < since) AS b, count(*) FILTER (WHERE reported_at >= since) AS s
      FROM v, m GROUP BY ALL),
p AS (SELECT *, (b + 0.5) / (sum(b) OVER w + 0.5 * count(*) OVER w) AS p, (s + 0.5) / (sum(s) OVER w + 0.5 * count(*) OVER w) AS q
      FROM n WINDOW w AS (PARTITION BY model_name, feature))
SELECT model_name, feature, value, b AS claims_before, s AS claims_since,
       sum((q - p) * ln(q / p)) OVER (PARTITION BY model_name, feature) AS drift FROM p
"""
