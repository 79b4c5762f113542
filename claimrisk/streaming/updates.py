"""Streaming merge of the claim change feed into the claims table.

The claims table is kept in folders of consecutive claim numbers. Each
micro-batch of changes is reduced to the best change per claim, merged into
the folders that hold these claims, and only those folders are replaced. A
row keeps the ``update_id`` of the change it carries, so the table itself
says which change is newest by (revision, updated_at, update_id): late
changes, repeated copies and replayed batches cannot move a claim backwards.

Whole claims rows are much larger than changes, so they are exchanged only
once when the table is made and once in a merge: they are dealt out by parts
of folders, which serves both the comparison by claim and the files written.

Replaced rows are first written aside, then logged, then put in place. A run
that stops while folders are being replaced finds the logged rows when the
batch is replayed, and puts them in place again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrisk.plans.claims_jobs import changed_columns, latest_changes, unknown_updates
from claimrisk.session import new_work_dir
from claimrisk.sources.schemas import CLAIM_UPDATES_SCHEMA, CLAIMS_SCHEMA
from claimrisk.sources.tables import distinct_claims, load, path_exists, read_table, table_path, write_table
from claimrisk.streaming.sources import check_stream_schema, read_stream, run_to_end

#: Claim numbers in one folder of the claims table.
CLAIMS_PER_FOLDER = 250_000
FOLDER = "claim_range"
#: Parts in which a folder's claims are dealt out to tasks; a folder has at most as many files.
PARTS_PER_FOLDER = 8
PART = "claim_part"
#: Copies of one claim that a task may meet when the table is made.
COPIES_PER_TASK = 100_000


def _logged_batch(spark: SparkSession, work: str) -> int | None:
    """The last batch whose merged rows are complete; -1 for the table's first version, None before it."""
    if not path_exists(spark, f"{work}/log"):
        return None
    return spark.read.parquet(f"{work}/log").agg(F.max("batch_id")).first()[0]


def _log_batch(spark: SparkSession, work: str, batch_id: int) -> None:
    spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1).write.mode("append").parquet(f"{work}/log")


def _write_folders(rows: DataFrame, path: str) -> None:
    """Write ``rows`` by folder, closely packed; folders of ``path`` without new rows stay."""
    writer = rows.write.mode("overwrite").partitionBy(FOLDER).option("compression", "zstd")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def _dealt_by_folder(rows: DataFrame, claims_per_folder: int) -> DataFrame:
    """``rows`` with their folder and part of it, each part in one task."""
    folder = F.floor(F.col("claim_id") / claims_per_folder)
    part = F.col("claim_id") % PARTS_PER_FOLDER
    return rows.withColumns({FOLDER: folder, PART: part}).repartition(FOLDER, PART)


def _without_mass_copies(claims: DataFrame, most: int) -> DataFrame:
    """``claims`` in which a claim delivered more than ``most`` times has its copies combined already."""
    counts = claims.groupBy("claim_id").count()
    ids = [r["claim_id"] for r in counts.where(F.col("count") > most).collect()]
    if not ids:
        return claims
    often = F.coalesce(F.col("claim_id").isin(ids), F.lit(False))
    return claims.where(~often).unionByName(distinct_claims(claims.where(often)))


def first_version(claims: DataFrame, claims_per_folder: int = CLAIMS_PER_FOLDER, copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """The distinct claims with their folder, as rows of the table before any change."""
    rows = _dealt_by_folder(_without_mass_copies(claims, copies_per_task), claims_per_folder)
    return distinct_claims(rows).drop(PART).withColumn("update_id", F.lit(None).cast("long"))


def merged_rows(rows: DataFrame, changes: DataFrame, claims_per_folder: int = CLAIMS_PER_FOLDER) -> DataFrame:
    """``rows`` of the table after ``changes``, at most one for each claim, with their folder.

    A join would exchange the rows by claim, and writing them by folder once
    more. So rows and changes are dealt out by folder together, and each row
    finds its claim's change in a window.
    """
    changes = changes.select("claim_id", F.struct(*changes.columns).alias("c"))
    both = rows.withColumn("stored", F.lit(True)).unionByName(changes, allowMissingColumns=True)
    claim = Window.partitionBy(FOLDER, PART, "claim_id")
    met = _dealt_by_folder(both, claims_per_folder).withColumn("c", F.max("c").over(claim))
    return met.where("stored").alias("b").select(*changed_columns(rows.columns))


def create_claims_table(spark: SparkSession, claims: DataFrame, work: str, claims_per_folder: int = CLAIMS_PER_FOLDER) -> None:
    """Write the distinct claims as the table that changes are merged into, unless ``work`` has one already."""
    if _logged_batch(spark, work) is None:
        _write_folders(first_version(claims, claims_per_folder), f"{work}/claims")
        _log_batch(spark, work, -1)


def merge_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, work: str, claims_per_folder: int = CLAIMS_PER_FOLDER
) -> None:
    """Merge one micro-batch of changes into the claims table; changes for unknown claims are ignored."""
    if _logged_batch(spark, work) != batch_id:
        changes = latest_changes(batch).persist()
        try:
            # one number for each touched folder, so that the scan skips the others
            touched = changes.select(F.floor(F.col("claim_id") / claims_per_folder).alias("n")).distinct()
            folders = [r["n"] for r in touched.collect()]
            rows = spark.read.parquet(f"{work}/claims").where(F.col(FOLDER).isin(folders))
            merged = merged_rows(rows, changes, claims_per_folder)
            merged.write.mode("overwrite").partitionBy(FOLDER).option("compression", "zstd").parquet(f"{work}/merged")
        finally:
            changes.unpersist()
        _log_batch(spark, work, batch_id)
    # the merged rows already lie in files by folder, so they are copied without a shuffle
    if path_exists(spark, f"{work}/merged"):  # a batch without known claims leaves no rows
        _write_folders(spark.read.parquet(f"{work}/merged"), f"{work}/claims")


def start_updates(
    spark: SparkSession,
    updates_source: str,
    claims: DataFrame,
    work: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    claims_per_folder: int = CLAIMS_PER_FOLDER,
):
    """Start merging the change feed at ``updates_source`` into ``<work>/claims``, made of ``claims`` at first."""
    check_stream_schema(spark, updates_source, CLAIM_UPDATES_SCHEMA)
    create_claims_table(spark, claims, work, claims_per_folder)
    stream = read_stream(spark, updates_source, CLAIM_UPDATES_SCHEMA, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, batch_id, work, claims_per_folder)

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def merged_claims(spark: SparkSession, work: str) -> DataFrame:
    """The claims table with all changes merged so far."""
    return read_table(spark, f"{work}/claims", CLAIMS_SCHEMA)


def claims_update_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Stream the change feed into the claims table to the end; return the table.

    The number of changes for claims missing from the extract is written
    beside the table (``<work>/unknown_updates``), as the batch merge does.
    """
    root = work or new_work_dir(spark, "claims_update_stream")
    claims = load(spark, tables_dir, "claims")
    run_to_end(start_updates(spark, table_path(tables_dir, "claim_updates"), claims, root))
    write_table(unknown_updates(claims, load(spark, tables_dir, "claim_updates")), f"{root}/unknown_updates")
    return merged_claims(spark, root)
