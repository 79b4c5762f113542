"""Exact equal-count buckets (``ntile``) without a single-partition window.

``ntile(n) OVER (ORDER BY prediction)`` with no partition clause makes Spark
move every row into one task. Here the rank is computed in a distributed way:

1. range-partition on (groups, order columns) and sort within partitions, so
   partition p holds a contiguous run of the global order. Because the range
   bounds are sampled on the full composite order (key included), a prediction
   value shared by a third of all rows is still spread over many partitions;
2. tag each row with ``monotonically_increasing_id`` (partition index in the
   upper bits, position within the partition in the lower 33 bits) and cut the
   lineage with a reliable checkpoint, so recomputation cannot move rows;
3. count rows per (partition, group) and note where the group's run starts in
   the partition - a table of at most partitions x groups rows - and turn it
   into running offsets: on the driver when it is small (these counts are the
   only values that leave the cluster), with windows over it otherwise;
4. rank = offset + position - run start; the bucket follows from the rank and the group
   size N: with q, r = divmod(N, n) the first r buckets hold q + 1 rows.

The order must be total (include a key) for the result to be unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def bucket_of_rank(rank0: Column, total: Column, n: int) -> Column:
    """1-based bucket of zero-based ``rank0`` among ``total`` rows cut into ``n`` buckets.

    The first ``total mod n`` buckets hold one row more; with fewer rows than
    buckets, row i lands in bucket i + 1.
    """
    q = F.floor(total / F.lit(n))
    r = total - q * F.lit(n)
    big = r * (q + F.lit(1))
    first = F.floor(rank0 / (q + F.lit(1))) + F.lit(1)
    rest = r + F.floor((rank0 - big) / F.greatest(q, F.lit(1))) + F.lit(1)
    return F.when(rank0 < big, first).otherwise(rest).cast("int")


def _offsets(counts: DataFrame, groups, renamed) -> DataFrame:
    """Running offsets with windows over the count table, which has a row per partition and group."""
    by_group = Window.partitionBy(*groups) if groups else Window.partitionBy()
    return counts.select(
        *[F.col(c).alias(a) for c, a in renamed.items()],
        F.coalesce(
            F.sum("_bucket_n").over(
                by_group.orderBy("_bucket_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_bucket_offset"),
        F.sum("_bucket_n").over(by_group).alias("_bucket_total"),
        "_bucket_first",
    )


def with_ranks(
    df: DataFrame,
    order_by: Sequence[str],
    rank: str,
    total: str,
    partition_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Append ``rank``, each row's place from 0 in its group's order, and ``total``, the group's number of rows.

    ``order_by`` lists ascending sort columns and must make the order total
    (end it with a unique key). ``partition_by`` gives independent groups; a null
    is a group of its own. Null order values sort first.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    groups = list(partition_by)
    order = groups + list(order_by)
    if num_partitions is None:
        num_partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    # The input is read twice (range bounds are sampled, then rows are
    # shuffled); keep it for those two passes only.
    src = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ordered = (
            src.repartitionByRange(num_partitions, *order)
            .sortWithinPartitions(*order)
            .withColumn("_bucket_row_id", F.monotonically_increasing_id())
            .checkpoint(eager=True)
        )
    finally:
        src.unpersist()
    tagged = ordered.withColumns(
        {
            "_bucket_part": F.shiftright("_bucket_row_id", 33),
            "_bucket_pos": F.col("_bucket_row_id").bitwiseAND(F.lit(_LOW_BITS)),
        }
    )
    # A partition may hold the tail of one group and the head of the next, so a
    # row's place in its group run is its position minus the run's first position.
    counts = tagged.groupBy("_bucket_part", *groups).agg(
        F.count(F.lit(1)).alias("_bucket_n"), F.min("_bucket_pos").alias("_bucket_first")
    )
    renamed = {c: f"_bucket_key{i}" for i, c in enumerate(["_bucket_part", *groups])}
    offsets = _offsets(counts, groups, renamed).checkpoint(eager=True)
    # The offsets table has its own column names, so the join back to the rows
    # never depends on resolving two references to the same attribute.
    cond = None
    for c, a in renamed.items():
        e = F.col(c).eqNullSafe(F.col(a))
        cond = e if cond is None else cond & e
    return tagged.join(offsets, cond, "inner").select(
        *[F.col(c) for c in df.columns],
        (F.col("_bucket_offset") + F.col("_bucket_pos") - F.col("_bucket_first")).alias(rank),
        F.col("_bucket_total").cast("bigint").alias(total),
    )


def equal_count_buckets(
    df: DataFrame,
    n: int,
    order_by: Sequence[str],
    out: str = "decile",
    partition_by: Sequence[str] = (),
    num_partitions: int | None = None,
    total_out: str | None = None,
) -> DataFrame:
    """Append ``out``: the ``ntile(n)`` bucket of each row within its group.

    The order is that of :func:`with_ranks`; the result equals ``ntile(n) OVER
    (PARTITION BY ... ORDER BY ...)``. Callers reject null order values
    beforehand when they are not meaningful. ``total_out``, when given, also
    appends the row count of the row's group.
    """
    if n < 1:
        raise ValueError("number of buckets must be at least 1")
    ranked = with_ranks(df, order_by, "_bucket_rank", "_bucket_rows", partition_by, num_partitions)
    extra = [F.col("_bucket_rows").alias(total_out)] if total_out else []
    return ranked.select(*[F.col(c) for c in df.columns], bucket_of_rank(F.col("_bucket_rank"), F.col("_bucket_rows"), n).alias(out), *extra)
