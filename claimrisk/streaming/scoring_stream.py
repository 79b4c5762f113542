"""First-notice-of-loss scoring as a stream: score each new claim once.

Claims stream in; streaming de-duplication on claim_id (no watermark, so a
copy arriving at any later point is still recognised) lets each claim
through once. Claims that cannot be assembled (no store age) go to a reject
sink; the rest are scored with the latest published GBT version and its
fitted feature pipeline - a row-wise transform, so it runs inside the
micro-batch without any model state. Each micro-batch writes its own
``batch_id=<n>`` partition of the sinks, replacing it when replayed, so a
restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.models.registry import Registry, check_signature
from claimrisk.operators.features import RAW_INPUTS
from claimrisk.plans.model_jobs import GBT_CLASS, SEVERITY_MODEL_NAME, ensure_published_gbt
from claimrisk.session import new_work_dir, registry_dir
from claimrisk.sources.schemas import CLAIMS_SCHEMA
from claimrisk.sources.tables import table_path
from claimrisk.streaming.sources import check_stream_schema, read_stream, run_to_end


def start_scoring(
    spark: SparkSession,
    source: str,
    registry: Registry,
    sink: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start scoring claims arriving at ``source`` into ``sink``/scored and ``sink``/rejects."""
    check_stream_schema(spark, source, CLAIMS_SCHEMA)
    model, feats, _row = registry.load(SEVERITY_MODEL_NAME, model_class=GBT_CLASS)
    stream = read_stream(spark, source, CLAIMS_SCHEMA, max_files_per_trigger)
    check_signature(stream, RAW_INPUTS, "claims stream")
    needed = stream.select("claim_id", "reported_at", *(name for name, _ in RAW_INPUTS))
    once = needed.dropDuplicates(["claim_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rejects = batch.where(F.col("store_age_years").isNull()).select(
                "claim_id", "reported_at", F.lit("age_null").alias("reason")
            )
            rejects.write.mode("overwrite").parquet(f"{sink}/rejects/batch_id={batch_id}")
            ok = batch.where(F.col("store_age_years").isNotNull())
            scored = model.transform(feats.transform(ok)).select("claim_id", "reported_at", "prediction")
            scored.write.mode("overwrite").parquet(f"{sink}/scored/batch_id={batch_id}")
        finally:
            batch.unpersist()

    w = once.writeStream.foreachBatch(write).option("checkpointLocation", f"{sink}/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_scored(spark: SparkSession, sink: str) -> DataFrame:
    """The scored claims written so far."""
    return spark.read.parquet(f"{sink}/scored").select("claim_id", "reported_at", "prediction")


def fnol_stream_scoring(
    spark: SparkSession, tables_dir: str, work: str | None = None, registry_root: str | None = None
) -> DataFrame:
    """Publish a GBT if none is published, stream the claims through it, return the scored sink."""
    root = work or new_work_dir(spark, "fnol_stream")
    reg = Registry(spark, registry_root or registry_dir(spark))
    ensure_published_gbt(spark, tables_dir, reg)
    run_to_end(start_scoring(spark, table_path(tables_dir, "claims"), reg, f"{root}/sink"))
    return read_scored(spark, f"{root}/sink")
