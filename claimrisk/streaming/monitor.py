"""Continuous error monitoring of stored model scores per model and scoring month.

Scores stream in; copies of a (claim_id, model_name) pair are dropped with
streaming de-duplication; usable predictions are joined to the static,
de-duplicated claims (a stream-static join, stateless per micro-batch) and
folded into per-(model, month) sums of squared and absolute errors. No
watermark: late scores count in their own month. The sink holds the
finished metrics, rewritten whole per batch (it is one row per model and
month), so replays are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.operators.scoring import usable
from claimrisk.session import new_work_dir
from claimrisk.sources.schemas import CLAIM_SCORES_SCHEMA
from claimrisk.sources.tables import distinct_claims, load, table_path, write_table
from claimrisk.streaming.sources import check_stream_schema, read_stream, run_to_end


def known_costs(claims: DataFrame) -> DataFrame:
    """The cost of each claim that has one."""
    return distinct_claims(claims.where(F.col("total_claim_cost").isNotNull()), ["total_claim_cost"])


def error_sums(scores: DataFrame, costs: DataFrame) -> DataFrame:
    """Per (model_name, score_month): rows and sums of squared and absolute errors."""
    s = (
        scores.select("claim_id", "model_name", "prediction", "scored_at")
        .dropDuplicates(["claim_id", "model_name"])
        .where(usable("prediction"))
    )
    e = F.col("total_claim_cost") - F.col("prediction")
    return (
        s.join(costs, "claim_id", "inner")
        .select(
            "model_name",
            F.trunc(F.to_date("scored_at"), "month").alias("score_month"),
            (e * e).alias("se"),
            F.abs(e).alias("ae"),
        )
        .groupBy("model_name", "score_month")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("se").alias("sse"), F.sum("ae").alias("sae"))
    )


def finish(sums: DataFrame) -> DataFrame:
    """RMSE and MAE from the error sums."""
    return sums.select(
        "model_name",
        "score_month",
        "rows",
        F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"),
        (F.col("sae") / F.col("rows")).alias("mae"),
    )


def start_monitor(
    spark: SparkSession,
    scores_source: str,
    claims: DataFrame,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the score monitor from ``scores_source`` into the Parquet table ``sink``."""
    check_stream_schema(spark, scores_source, CLAIM_SCORES_SCHEMA)
    stream = read_stream(spark, scores_source, CLAIM_SCORES_SCHEMA, max_files_per_trigger)
    # written once, so that no micro-batch reads the claims again
    costs = write_table(known_costs(claims), new_work_dir(spark, "claim_costs"))
    sums = error_sums(stream, spark.read.parquet(costs))

    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(sink)

    w = (
        sums.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def score_monitor_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Run the monitor over the stored scores to the end; return the metrics sink."""
    root = work or new_work_dir(spark, "score_monitor")
    claims = load(spark, tables_dir, "claims")
    run_to_end(
        start_monitor(spark, table_path(tables_dir, "claim_scores"), claims, f"{root}/metrics",
                      f"{root}/checkpoint")
    )
    return spark.read.parquet(f"{root}/metrics")


SCORE_MONITOR_STREAM_SQL = """
SELECT s.model_name, CAST(date_trunc('month', s.scored_at) AS DATE) AS score_month, count(*) AS rows,
       sqrt(avg((c.total_claim_cost - s.prediction) * (c.total_claim_cost - s.prediction))) AS rmse,
       avg(abs(c.total_claim_cost - s.prediction)) AS mae
FROM (SELECT DISTINCT claim_id, model_name, prediction, scored_at FROM claim_scores
      WHERE prediction IS NOT NULL AND NOT isnan(prediction)) s
JOIN (SELECT DISTINCT claim_id, total_claim_cost FROM claims WHERE total_claim_cost IS NOT NULL) c
  USING (claim_id)
GROUP BY 1, 2
"""
