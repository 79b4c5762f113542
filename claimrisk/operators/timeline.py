"""What was known about a claim at a moment: its versions in time, and as-of lookups into them.

A claim's versions are its row in the claims table and its changes in the
feed, each in force from its ``updated_at``. At any moment the version with the
greatest revision counts among those that exist by then; among equal
revisions the latest, then a change before the claims row, then the greatest
change number.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.session import ensure_checkpoint_dir


def claim_versions(claims: DataFrame, updates: DataFrame) -> DataFrame:
    """(claim_id, updated_at, version) of the rows of both tables.

    ``version`` is a struct (revision, updated_at, update_id, status,
    total_claim_cost) whose greatest value is the one that counts: a claims row
    has no change number and so loses ties. Copies are harmless, as they are
    equal, and are not removed here.
    """

    def versions(rows: DataFrame, update_id: Column) -> DataFrame:
        version = F.struct("revision", "updated_at", update_id.alias("update_id"), "status", "total_claim_cost")
        return rows.select("claim_id", "updated_at", version.alias("version"))

    return versions(claims, F.lit(None).cast("long")).union(versions(updates, F.col("update_id")))


def _so_far(
    rows: DataFrame, key: str, order_by: Sequence[str], values: Sequence[str], gather: Callable[[str], Column], merge: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace each of ``values`` by what ``gather`` makes of it over the rows of the same key up to this one in order.

    Linear in the rows, and even when one key holds most of them: rows are
    dealt to tasks by ranges of (key, order), so a large key is spread over many.
    Only keys that reach over the border of two ranges carry something from one
    to the next, at most one row for each range, and that table is broadcast.
    ``merge`` joins what was carried to what the range itself holds.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    dealt = rows.repartitionByRange(key, *order_by).withColumn("_range", F.spark_partition_id()).checkpoint()
    in_range = dealt.groupBy(key, "_range").agg(*(gather(v).alias(v) for v in values))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = in_range.select(key, "_range", F.count(F.lit(1)).over(earlier).alias("_ranges"), *(gather(v).over(earlier).alias(f"_carried_{v}") for v in values))
    here = Window.partitionBy(key, "_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = dealt.withColumns({f"_here_{v}": gather(v).over(here) for v in values})
    joined = found.join(F.broadcast(carried.where("_ranges > 0")), [key, "_range"], "left")
    return joined.select(*(merge(F.col(f"_here_{c}"), F.col(f"_carried_{c}")).alias(c) if c in values else c for c in rows.columns))


def greatest_so_far(rows: DataFrame, key: str, order_by: Sequence[str], value: str) -> DataFrame:
    """Replace ``value`` by the greatest among the rows of the same key up to this one in order."""
    return _so_far(rows, key, order_by, [value], F.max, F.greatest)


def totals_so_far(rows: DataFrame, key: str, order_by: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Replace each of ``values`` by its sum over the rows of the same key up to this one in order; nulls count as 0."""
    return _so_far(rows, key, order_by, values, F.sum, lambda here, carried: F.coalesce(here, F.lit(0)) + F.coalesce(carried, F.lit(0)))


def as_of(moments: DataFrame, versions: DataFrame, at: str, out: str, key: str = "claim_id") -> DataFrame:
    """``moments`` plus ``out``: the version of their key that counted at the time ``at``, null if there was none yet.

    ``versions`` has the columns of :func:`claim_versions`. A version made at
    the very moment counts.
    """
    asked = F.struct(*moments.columns)
    events = versions.select(F.col(key).alias("_key"), F.col("updated_at").alias("_at"), F.lit(0).alias("_asks"), "version", F.lit(None).cast(moments.select(asked).schema[0].dataType).alias("_asked"))
    events = events.union(moments.select(key, at, F.lit(1), F.lit(None).cast(versions.schema["version"].dataType), asked))
    found = greatest_so_far(events, "_key", ["_at", "_asks"], "version")
    return found.where("_asks = 1").select("_asked.*", F.col("version").alias(out))
