"""Tables and intermediate results of the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from claimrisk.llm.characters import small_batches
from claimrisk.session import new_work_dir


def load(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of the folder, by any path that Spark reads."""
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: what follows survives the loss of any executor, and
    values that depend on task order (row keys, task numbers) stay as written.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have yet."""
    return f"{stem}_{uuid.uuid4().hex[:8]}"


def with_row_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` plus a column ``key`` that differs for each row, so that repeated rows stay apart.

    Rows read from files are known by their place in them. Others are written
    out with a number, which would otherwise change when a task runs again.
    """
    try:
        return df.withColumn(key, F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return materialise(df.withColumn(key, F.monotonically_increasing_id()), "numbered-rows")


def with_text_results(
    df: DataFrame, text: str, into: str, fields: str, compute: Callable[[pa.Array], dict[str, Any]]
) -> DataFrame:
    """``df`` plus a struct column ``into`` that ``compute`` derives from the column ``text``.

    ``fields`` is the struct's DDL. ``compute`` gets a bounded number of texts
    at a time and returns one array for each field; all other columns pass
    through as Arrow data.
    """
    struct = T.StructType.fromDDL(fields)
    names = struct.fieldNames()
    types = to_arrow_schema(struct)

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = compute(batch.column(text))
            column = pa.StructArray.from_arrays([pa.array(found[n], types.field(n).type) for n in names], names)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, into])

    return df.mapInArrow(results, T.StructType([*df.schema.fields, T.StructField(into, struct)]))
