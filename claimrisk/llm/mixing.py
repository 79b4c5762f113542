"""Mixing sources to target weights by Pfair scheduling."""

from __future__ import annotations

import heapq
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimrisk.llm.storage import fresh_name, load, materialise

#: The corpus weighs each source by this power of its size, so that a large one gets less than its share of the text and small ones more.
TARGET_POWER = 0.7


def whole_shares(weights: dict[str, float], total: int) -> dict[str, int]:
    """Integers of at least 1 that add up to ``total``, as near to the weights as largest remainders bring them."""
    spare = total - len(weights)
    exact = {k: spare * w / sum(weights.values()) for k, w in weights.items()}
    shares = {k: 1 + int(x) for k, x in exact.items()}
    for k in sorted(exact, key=lambda k: (int(exact[k]) - exact[k], k))[: total - sum(shares.values())]:
        shares[k] += 1
    return shares


def pfair_cycle(shares: dict[str, int]) -> dict[str, list[int]]:
    """Each source's slots among ``n``, the sum of all ``shares``, of which it gets as many as it has shares.

    Block k (from 0) of a source with c shares is released at floor(k n / c) and
    due by ceil((k + 1) n / c). Each slot goes to the released block that is due
    first. So at every moment each source has had less than one block more or less
    than its share. At the end none is ahead or behind, and the cycle can repeat.
    """
    n = sum(shares.values())
    waiting = [(0, -(-n // c), source) for source, c in shares.items()]  # release, deadline, source
    heapq.heapify(waiting)
    ready: list[tuple[int, str]] = []
    slots: dict[str, list[int]] = {source: [] for source in shares}
    for slot in range(n):
        while waiting and waiting[0][0] <= slot:
            _, deadline, source = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, source))
        _, source = heapq.heappop(ready)
        slots[source].append(slot)
        c, k = shares[source], len(slots[source])
        if k < c:
            heapq.heappush(waiting, (k * n // c, -(-(k + 1) * n // c), source))
    return slots


def mix_sources(
    docs: DataFrame,
    into: str,
    row_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: dict[str, float] | None = None,
    power: float = 1.0,
    block_chars: int = 100_000,
    cycle: int = 1 << 14,
    shard_rows: int = 4000,
) -> DataFrame:
    """``docs`` plus a struct ``into`` that gives each row its place in the mixture.

    Rows of a source follow in the order of their id's hash and are cut into
    blocks; a row belongs to the block that it begins in. ``slot`` orders the
    blocks of all sources, ``place`` the rows within a source. ``release`` and
    ``deadline`` bound the slot, ``weight`` is the source's target share. Without
    ``weights``, sources are weighed by their size to the ``power``: with 1 all of
    them last to the end, with less the small ones get more than their share of the
    text. A source that runs out leaves its slots empty. No row is dropped or
    repeated. The metadata of ``into`` has the ``weights``.

    One schedule of ``cycle`` slots (twice the number of sources, if that is more)
    repeats to the end, however large the corpus is. As a source has a whole
    number of its slots, its blocks are ``block_chars`` characters long but for what
    makes up for the rounding, so that its weight is met exactly in characters.

    Null sources count as the empty one, null texts as empty; sources missing
    from ``weights`` get the least weight. Rows that tie in id follow in any order.
    """
    size, name, order, shard = (fresh_name(docs, x) for x in ("size", "name", "order", "shard"))
    rows = docs.withColumns(
        {
            name: F.coalesce(F.col(source).cast("string"), F.lit("")),
            size: F.coalesce(F.length(text), F.lit(0)).cast("long"),
            order: F.xxhash64(row_id, F.lit("mix")),
        }
    )
    totals = rows.groupBy(name).agg(F.sum(size), F.count("*")).collect()  # a row for each source
    if not totals:
        return docs.withColumn(into, F.lit(None).cast("struct<slot: long, place: long, block: long, release: long, deadline: long, weight: double>"))
    given = {s: max(1.0, float(n)) ** power for s, n, _ in totals}
    if weights:
        least = min(weights.values())
        given = {s: weights.get(s, least) for s in given}
    targets = {s: w / sum(given.values()) for s, w in given.items()}
    cycle = max(cycle, 2 * len(targets))
    shares = whole_shares(targets, cycle)
    slots = pfair_cycle(shares)
    timed = [{"source": s, "weight": w, "share": shares[s], "chars": block_chars * cycle * w / shares[s], "slots": slots[s]} for s, w in targets.items()]
    fields = "array<struct<source: string, weight: double, share: long, chars: double, slots: array<int>>>"
    schedule = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(timed)), fields)))

    # a large source is summed up in shards, each of which one task can order
    shards = max(1, -(-sum(n for *_, n in totals) // shard_rows))
    rows = rows.withColumn(shard, F.pmod(F.shiftright(order, 20), F.lit(shards)).cast("int"))
    sums = rows.groupBy(name, shard).agg(F.sum(size).alias("sum"))
    before, place, own = (fresh_name(docs, x) for x in ("before", "place", "schedule"))
    ahead = F.sum("sum").over(Window.partitionBy(name).orderBy(shard)) - F.col("sum")
    starts = materialise(sums.select(name, shard, ahead.alias(before)), "mixture-shards")
    within = Window.partitionBy(name, shard).orderBy(order, row_id, size)
    placed = (
        rows.withColumn(place, F.sum(size).over(within) - F.col(size))
        .join(starts, [name, shard])
        .withColumn(place, F.col(place) + F.col(before))
        # as many slots as a cycle has, and a row for each source
        .join(F.broadcast(schedule.select(F.col("source").alias(name), F.struct("weight", "share", "chars", "slots").alias(own))), name)
    )
    block, share = F.floor(F.col(place) / F.col(f"{own}.chars")), F.col(f"{own}.share")
    turn = F.floor(block / share)
    result = F.struct(
        (turn * cycle + F.get(f"{own}.slots", (block - turn * share).cast("int"))).alias("slot"),
        F.col(place).alias("place"),
        block.alias("block"),
        F.floor(block * cycle / share).alias("release"),
        F.ceil((block + 1) * cycle / share).alias("deadline"),
        F.col(f"{own}.weight").alias("weight"),
    )
    return placed.select(*(F.col(f"`{c}`") for c in docs.columns), result.alias(into, metadata={"weights": targets}))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a mixture in which large sources get less than their share of the text."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0))), "mix", power=TARGET_POWER)
    return mixed.select("doc_id", "source", "n_chars", "mix.*")
