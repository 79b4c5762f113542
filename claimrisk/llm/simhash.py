"""Near-duplicate documents by SimHash fingerprints, searched exactly in vantage-point shards."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.llm.components import component_roots
from claimrisk.llm.storage import load, materialise, with_text_results
from claimrisk.llm.vantage import build_tree, linked, route

#: Shingles hashed at a time: bounds the arrays, whatever the length of a text.
SHINGLES = 1 << 15


def fingerprint(text: str | None, words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words part at ASCII white space. A text of fewer
    words is one shingle; one without words has fingerprint 0. A bit is set if
    more than half the shingles' XXH64 values (seed 42) have it.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    n = max(1, len(parts) - words + 1)
    hash64, join = xxhash.xxh64_intdigest, b" ".join
    bits = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES):
        size = min(SHINGLES, n - start)
        ahead = [parts[start + k : start + k + size] for k in range(words)] if len(parts) >= words else [[join(parts)]]
        hashes = np.array([hash64(join(s), 42) for s in zip(*ahead, strict=True)], "<u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > n, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, into: str, text: str = "text", words: int = 3) -> DataFrame:
    """``docs`` plus a struct ``into`` with the text's ``fingerprint`` as a signed 64-bit number."""

    def compute(column: pa.Array) -> dict:
        texts = column.to_pylist()
        return {"fingerprint": np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)}

    return with_text_results(docs, text, into, "fingerprint long", compute)


def near_fingerprints(fingerprints: DataFrame, bits: int, shard: int = 16_384, sample: int = 1 << 17) -> DataFrame:
    """Connect distinct ``fingerprint`` values at most ``bits`` bits apart: (fingerprint, root).

    Only values with a partner are returned. A vantage-point tree deals all
    values into shards of about ``shard``, however many there are; those near a
    shard's boundary are also searched in the one across it. The tree's upper
    levels are measured on at most ``sample`` values.
    """
    values = fingerprints.select("fingerprint")
    n = values.count()
    depth = max(0, math.ceil(math.log(max(1.0, n / shard), 5 / 3)))
    measured = min(depth, int(math.log2(sample)) - 3)
    picked = values.orderBy(F.xxhash64("fingerprint")).limit(min(sample, 64 << measured)) if depth else values.limit(0)
    tree = values.sparkSession.sparkContext.broadcast(
        build_tree(np.array([r[0] for r in picked.collect()], np.int64).view(np.uint64), depth, measured)
    )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            row, leaf = route(tree.value, own.view(np.uint64), bits)
            yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(own[row])], ["shard", "fingerprint"])

    def search(table: pa.Table) -> pa.Table:
        own = table.column("fingerprint").to_numpy().copy().view(np.uint64)
        a, b = linked(own, bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = values.mapInArrow(deal, "shard long, fingerprint long")
    edges = dealt.groupBy("shard").applyInArrow(search, "a long, b long")
    return component_roots(edges, "fingerprint-links").select(F.col("node").alias("fingerprint"), "root")


def near_duplicates(docs: DataFrame, row_id: str = "doc_id", text: str = "text", words: int = 3, bits: int = 2) -> DataFrame:
    """(row_id, fingerprint, component_id) for every row: components link fingerprints at most ``bits`` bits apart.

    ``component_id`` is the smallest ``row_id`` that can be reached, the row
    itself included. Null and empty texts share fingerprint 0. Rows with a null
    id keep it and take part; only where no id can be reached is the component null.
    """
    rows = with_fingerprint(docs.select(F.col(row_id).alias("id"), F.col(text).alias("text")), "found", "text", words)
    marked = materialise(rows.select("id", "found.fingerprint"), "fingerprints")
    firsts = materialise(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    rooted = firsts.join(near_fingerprints(firsts, bits), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # written, so that the join below reads both sides anew and can split a fingerprint that many rows share
    classes = materialise(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint-classes")
    return marked.join(classes, "fingerprint").select(F.col("id").alias(row_id), "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, on three-word shingles and at most two differing bits."""
    found = near_duplicates(load(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
