"""Streaming sources and sinks shared by the streaming jobs.

A source is a folder of Parquet files (new files are new data) or a single
Parquet file, which is streamed as its folder filtered to that file name.
Sinks are written from ``foreachBatch`` in an idempotent way (a replayed
micro-batch rewrites exactly what it wrote before), which together with the
checkpointed offsets gives exactly-once results across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from claimrisk.sources.tables import check_schema, is_single_file

#: Files in one micro-batch unless a job says otherwise, so that a backlog is taken in parts.
FILES_PER_TRIGGER = 1000


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, or one file) with a declared schema.

    Files are taken oldest first, so the stream follows file order.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_TRIGGER))
    if is_single_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def check_stream_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Check the stored files against the declared schema before starting a stream."""
    reader = spark.read if is_single_file(spark, path) else spark.read.option("pathGlobFilter", "*.parquet")
    check_schema(reader.parquet(path).schema, schema, f"stream source {path}")


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query
