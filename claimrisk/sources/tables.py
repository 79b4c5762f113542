"""Checked table reads and idempotent table writes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from claimrisk.sources.schemas import KEYS, SCHEMAS


class SchemaMismatchError(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatchError` when ``actual`` misses or retypes a column."""
    fields = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in fields:
            problems.append(f"missing column {f.name} ({f.dataType.simpleString()})")
        elif fields[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {fields[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{what}: " + "; ".join(problems))


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Load a stored table and check it against its declared schema.

    ``path`` is a folder or file, or the name of a catalog table (no slash).
    ``schema`` is a :class:`StructType` or the name of a known table
    (``"claims"``, ``"claim_scores"``, ...). The stored schema is compared
    column by column, so a missing or retyped column fails here with a clear
    message; the declared columns are then selected in declared order.
    """
    df = spark.read.format(format).load(path) if "/" in path else spark.read.table(path)
    if schema is None:
        return df
    declared = SCHEMAS[schema] if isinstance(schema, str) else schema
    check_schema(df.schema, declared, f"table at {path}")
    return df.select(*[f.name for f in declared.fields])


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the known table ``name`` from a folder of tables, schema checked."""
    return read_table(spark, table_path(tables_dir, name), name)


def require_non_null(df: DataFrame, cols: Sequence[str], what: str) -> DataFrame:
    """Fail the job with a clear error when any of ``cols`` is null.

    The check is a lazy column expression (``raise_error``) evaluated inside
    the same scan, so it costs no extra pass over the data.
    """
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    if cond is None:
        return df
    msg = f"{what}: null value in key column(s) {', '.join(cols)}"
    guard = F.when(cond, F.raise_error(F.lit(msg)))
    first = cols[0]
    return df.withColumn(first, F.coalesce(guard.cast(df.schema[first].dataType), F.col(first)))


def distinct_by_key(df: DataFrame, key: Sequence[str], cols: Iterable[str] | None = None) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are exact copies.

    Only ``cols`` (plus the key) are carried through the shuffle, so pruning
    happens before the de-duplication exchange, not after. Copies are whole
    identical rows, so a hash ``distinct`` removes them: it combines copies
    map-side before the exchange, so even one claim re-delivered a huge
    number of times reaches its reducer as one row per map task (``first()``
    over strings would instead force a sort-based aggregate). Filters on the
    rows can be applied before this call, since copies are identical.
    """
    key = list(key)
    if cols is not None:
        keep = key + [c for c in cols if c not in key]
        df = df.select(*keep)
    return df.distinct()


def distinct_claims(claims: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Distinct claims (one row per ``claim_id``), optionally only some columns."""
    return distinct_by_key(claims, KEYS["claims"], cols)


def write_table(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    location: str | None = None,
) -> str:
    """Write ``df`` to ``path``, replacing what is there by default.

    A ``path`` without a slash is the name of a catalog table, whose files lie
    in the folder ``location`` if given, else in the catalog's warehouse.
    Overwrite makes reruns idempotent: the target holds exactly the rows of
    the last write. Column metadata (such as vector slot attributes) travels
    in the Parquet schema and survives the round trip.
    """
    w = df.write.format(format).mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if location:
        w = w.option("path", location)
    if "/" in path:
        w.save(path)
    else:
        w.saveAsTable(path)
    return path


def path_exists(spark: SparkSession, path: str, format: str = "parquet") -> bool:
    """Whether a readable table of ``format`` exists at ``path`` (any filesystem)."""
    try:
        spark.read.format(format).load(path).schema
    except AnalysisException:
        return False
    return True


def is_single_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names one file rather than a folder of files."""
    rows = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return len(rows) == 1 and rows[0]["path"].rstrip("/").endswith("/" + name)
