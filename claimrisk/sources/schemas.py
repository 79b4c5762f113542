"""Declared schemas of the claims-severity tables.

Reads are checked against these so that a renamed or retyped column fails
loudly at load time instead of silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

SIGNATURE_TYPE = T.ArrayType(
    T.StructType(
        [T.StructField("name", T.StringType()), T.StructField("type", T.StringType())]
    )
)

# One row per claim (re-delivered copies repeat a row exactly).
CLAIMS_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("store_age_years", T.IntegerType()),
        T.StructField("incident_date", T.DateType()),
        T.StructField("reported_at", T.TimestampNTZType()),
        T.StructField("claim_type", T.StringType()),
        T.StructField("initial_reserve", T.DoubleType()),
        T.StructField("total_claim_cost", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("loss_description", T.StringType()),
    ]
)

# Stored predictions of candidate models, one per (claim_id, model_name).
CLAIM_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

# Change feed of claims recorded after the extract.
CLAIM_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("claim_id", T.LongType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_claim_cost", T.DoubleType()),
        T.StructField("source", T.StringType()),
    ]
)

# Tracked training runs.
MODEL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
    ]
)

# Registered model versions with their input and output signatures.
MODEL_VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("registered_at", T.TimestampNTZType()),
        T.StructField("stage", T.StringType()),
        T.StructField("input_columns", SIGNATURE_TYPE),
        T.StructField("output_columns", SIGNATURE_TYPE),
    ]
)

SCHEMAS = {
    "claims": CLAIMS_SCHEMA,
    "claim_scores": CLAIM_SCORES_SCHEMA,
    "claim_updates": CLAIM_UPDATES_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "model_versions": MODEL_VERSIONS_SCHEMA,
}

# Key of each table: rows that share it are re-delivered copies.
KEYS = {
    "claims": ["claim_id"],
    "claim_scores": ["claim_id", "model_name"],
    "claim_updates": ["update_id"],
    "model_runs": ["run_id"],
    "model_versions": ["model_name", "version"],
}
