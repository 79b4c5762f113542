"""Continuous intake counts: newly reported claims per day and brand.

Copies of a claim are dropped with streaming de-duplication on claim_id
(state keeps every claim id seen, so a copy arriving much later still adds
nothing), and no watermark is used, so a late claim still counts in its own
report day. The aggregate is small (days x brands), so every micro-batch
rewrites it whole in the sink; a replayed batch rewrites the same counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.session import new_work_dir
from claimrisk.sources.schemas import CLAIMS_SCHEMA
from claimrisk.sources.tables import table_path
from claimrisk.streaming.sources import check_stream_schema, read_stream, run_to_end


def intake_counts(claims: DataFrame) -> DataFrame:
    """Distinct claims per (report_date, brand) of a claims stream."""
    return (
        claims.select("claim_id", F.to_date("reported_at").alias("report_date"), "brand")
        .dropDuplicates(["claim_id"])
        .groupBy("report_date", "brand")
        .agg(F.count(F.lit(1)).alias("claims"))
    )


def start_intake(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the intake stream from ``source`` into the Parquet table ``sink``."""
    check_stream_schema(spark, source, CLAIMS_SCHEMA)
    counts = intake_counts(read_stream(spark, source, CLAIMS_SCHEMA, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    w = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def claims_intake_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Run the intake stream over the claims table to the end; return the sink."""
    root = work or new_work_dir(spark, "claims_intake")
    run_to_end(start_intake(spark, table_path(tables_dir, "claims"), f"{root}/counts", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/counts")


CLAIMS_INTAKE_STREAM_SQL = """
SELECT CAST(reported_at AS DATE) AS report_date, brand, count(DISTINCT claim_id) AS claims
FROM claims GROUP BY 1, 2
"""
