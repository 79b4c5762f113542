"""Exact duplicates through an extendible-hash index on shared files."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimrisk.llm.characters import small_batches
from claimrisk.llm.storage import load, materialise

WHITE = b" \t\n\x0b\x0c\r"
#: The directory has at most 2 to this power slots.
DEPTH = 16


def bucket_directory(sizes: dict[int, int], capacity: int, depth: int = DEPTH) -> list[int]:
    """The bucket of each of the directory's 2 ** g slots, g being as small as the sizes allow.

    ``sizes`` counts the entries by the first ``depth`` bits of their key. The
    directory begins with one slot. While a bucket holds over ``capacity``
    entries, it is split by the next bit; when it has but one slot left, the
    directory doubles first. At ``depth`` bits a bucket may stay overfull.
    """
    slots, level, local = [0], 0, [0]

    def entries(bits: int, prefix: int) -> int:
        return sum(sizes.get(k, 0) for k in range(prefix << (depth - bits), (prefix + 1) << (depth - bits)))

    todo = [(0, 0)]  # bucket, its prefix
    while todo:
        bucket, prefix = todo.pop()
        if entries(local[bucket], prefix) <= capacity or local[bucket] == depth:
            continue
        if local[bucket] == level:
            slots, level = [b for b in slots for _ in (0, 1)], level + 1
        local[bucket] += 1
        local.append(local[bucket])
        right = 2 * prefix + 1
        shift = level - local[bucket]
        slots[right << shift : (right + 1) << shift] = [len(local) - 1] * (1 << shift)
        todo += [(bucket, 2 * prefix), (len(local) - 1, right)]
    return slots


def _entries(rows: DataFrame) -> DataFrame:
    """One index entry for each distinct text of a batch of ``rows`` (id, text).

    The first of equal texts brings the bytes to compare; the others only join
    its ``members``. So a text that many rows share travels once for a batch.
    """
    schema = StructType.fromDDL("key long, digest string, body binary, members array<struct<id: long, n_chars: long>>")
    schema["members"].dataType.elementType["id"].dataType = rows.schema["id"].dataType
    arrow = to_arrow_schema(schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4000):
            lengths = pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_pylist()
            members: dict[bytes, list[dict]] = {}
            for row, text, n in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), lengths, strict=True):
                body = (text.as_py() or b"").translate(None, WHITE)
                members.setdefault(body, []).append({"id": row, "n_chars": n})
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([xxhash.xxh64_intdigest(b) - (1 << 63) for b in members], pa.int64()),
                    pa.array([hashlib.sha256(b).hexdigest() for b in members]),
                    pa.array(list(members), pa.binary()),
                    pa.array(list(members.values()), arrow.field("members").type),
                ],
                schema=arrow,
            )

    return rows.mapInArrow(fold, schema)


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(entry, head) from entries sorted by key: the head is the first entry with the same bytes.

    Only the texts of one key are held, so memory doesn't grow with the bucket.
    """
    key, chain = None, []
    for batch in small_batches(batches):
        heads = []
        for own, entry, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own != key:
                key, chain = own, []
            head = next((e for b, e in chain if b == body), None)
            if head is None:
                chain.append((body, head := entry))
            heads.append(head)
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(heads, pa.int64())], ["entry", "head"])


def exact_duplicates(docs: DataFrame, row_id: str = "doc_id", text: str = "text", capacity: int = 2000) -> DataFrame:
    """Groups of rows whose texts are equal apart from ASCII white space.

    Returns a row for each row of ``docs``: ``row_id``, ``keep_id`` (of the row
    with the longest original text, then the smallest id), ``group_size``,
    ``kept`` and ``text_sha256`` of the text without white space. Null texts
    are empty. Rows that repeat an id stay apart: one row of each group is
    kept, and a null id is only kept where nothing else is as long.

    The index lies in the shared checkpoint folder. Its directory, of bounded
    size, deals ranges of hash keys to buckets of at most ``capacity`` entries,
    and each bucket's owner task compares the bytes of texts whose keys collide.
    """
    rows = docs.select(F.col(row_id).alias("id"), F.col(text).alias("text"))
    index = materialise(_entries(rows).withColumn("entry", F.monotonically_increasing_id()), "text-index")
    # the first bits of the key, counted from 0
    slot = (F.shiftright("key", 64 - DEPTH) + (1 << (DEPTH - 1))).cast("int")
    slots = bucket_directory({r[0]: r[1] for r in index.groupBy(slot).count().collect()}, capacity)
    width = (1 << DEPTH) // len(slots)
    directory = docs.sparkSession.createDataFrame(list(enumerate(slots)), "slot int, bucket int")
    owned = index.select("key", "entry", "body", F.floor(slot / width).cast("int").alias("slot")).join(F.broadcast(directory), "slot")
    owners = owned.repartition("bucket").sortWithinPartitions("key", "entry").select("key", "entry", "body")
    heads = materialise(owners.mapInArrow(_chained, "entry long, head long"), "text-heads")

    members = index.select("entry", "digest", F.posexplode("members").alias("place", "member")).select(
        "entry", "digest", "place", "member.*"
    )
    order = F.struct(-F.col("n_chars"), F.col("id").isNull(), "id", "entry", "place")
    groups = members.join(heads, "entry").groupBy("head").agg(F.count("*").alias("group_size"), F.min(order).alias("best"))
    # by entry, of which each holds few rows, not by group, which may hold most
    decided = heads.join(materialise(groups, "text-groups"), "head")
    return members.join(decided, "entry").select(
        F.col("id").alias(row_id),
        F.col("best.id").alias("keep_id"),
        "group_size",
        ((F.col("best.entry") == F.col("entry")) & (F.col("best.place") == F.col("place"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact-duplicate group of every document and whether the document stays."""
    return exact_duplicates(load(spark, tables_dir, "documents"))
