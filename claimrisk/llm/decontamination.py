"""Finding and removing passages of benchmarks in training texts, in SQL functions only."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.llm.storage import fresh_name, load, materialise, with_row_key

#: Characters between words: all of ASCII but digits and letters.
GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: Benchmark windows sent to the executors at a time, in bytes; more are looked for in several passes.
BROADCAST_BYTES = 64 << 20


def normal_words(text: Column) -> Column:
    """The text's words, with A to Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, f"[{GAP}]+"), "")


def benchmark_windows(benchmark: DataFrame, item_id: str, text: str, length: int) -> DataFrame:
    """(hash, window, size, items): each run of ``length`` words and the items that have it; a shorter item is one run."""
    words = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), normal_words(F.col(text)).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - length + 1))
    runs = words.select("item", "words", F.explode(starts).alias("at")).select("item", F.slice("words", F.col("at"), length).alias("run"))
    return (
        runs.groupBy("run")
        .agg(F.collect_set("item").alias("items"))
        .select(F.xxhash64("run").alias("hash"), F.array_join("run", " ").alias("window"), F.size("run").alias("size"), "items")
    )


def _merged(hits: Column) -> Column:
    """The runs (first, last) that the sorted ``hits`` cover together."""
    runs = "array<struct<first: int, last: int>>"

    def add(found: Column, hit: Column) -> Column:
        latest = F.get(found, F.size(found) - 1)
        longer = F.struct(latest["first"].alias("first"), F.greatest(latest["last"], hit["last"]).alias("last"))
        joined = F.concat(F.slice(found, 1, F.size(found) - 1), F.array(longer))
        return F.when(hit["first"] <= latest["last"] + 1, joined).otherwise(F.concat(found, F.array(hit))).cast(runs)

    return F.aggregate(hits, F.array().cast(runs), add)


def _scan(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """(key, n_words, passages, items) of ``texts`` (key, text), whose keys differ, by the written ``windows``."""
    weight = F.octet_length("window") + 16 * F.size("items") + 64
    sizes, weighs = windows.agg(F.collect_set("size"), F.coalesce(F.sum(weight), F.lit(0))).first()  # few sizes, up to the length
    passes = 1 + weighs // BROADCAST_BYTES
    words = texts.select("key", normal_words(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))
    # the last start lies behind the text and finds nothing, so that each text has a row
    starts = words.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") + 1)).alias("first"))
    runs = starts.select("*", F.explode(F.array(*map(F.lit, sizes or [1]))).alias("size")).withColumn("run", F.slice("words", F.col("first"), F.col("size")))
    found = []
    for k in range(passes):
        own = F.broadcast(windows.where(F.pmod("hash", F.lit(passes)) == k).select("hash", "window", "items"))
        looked_up = runs.join(own, (F.xxhash64("run") == F.col("hash")) & (F.array_join("run", " ") == F.col("window")), "left")
        hit = F.when(F.col("window").isNotNull(), F.struct("first", (F.col("first") + F.size("run") - 1).alias("last")))
        hits = looked_up.where("window IS NOT NULL OR first > n_words").select("key", "n_words", hit.alias("hit"), "items")
        found.append(materialise(hits, "benchmark-hits"))
    by_text = reduce(DataFrame.union, found).groupBy("key").agg(
        F.max("n_words").alias("n_words"), F.sort_array(F.collect_list("hit")).alias("hits"), F.collect_set("items").alias("items")
    )
    return by_text.select("key", "n_words", _merged(F.col("hits")).alias("passages"), F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"))


def find_passages(
    docs: DataFrame, benchmark: DataFrame, row_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", length: int = 10
) -> DataFrame:
    """(``row_id``, n_words, passages, items) for each document.

    ``passages`` are the runs of words (first, last, from 1) that also stand in
    the benchmark, ``items`` the ids of the items they come from, as sorted
    strings. A run counts if it holds ``length`` words in a row of an item, or the
    whole of a shorter one. Words are compared without case (A to Z) and marks.

    The benchmark's windows are sent to all executors as a hash table, at most
    64 MB at a time. Tasks look up each window of the documents by its hash, and
    compare the words of those found.

    Null texts have no words. Rows that repeat an id give a row each, items that
    share an id count as one, and a null item id as ''.
    """
    row = fresh_name(docs, "row")
    keyed = with_row_key(docs, row).select(F.struct(F.col(row_id).alias("id"), row).alias("key"), F.col(text).alias("text"))
    windows = materialise(benchmark_windows(benchmark, item_id, item_text, length), "benchmark-windows")
    return _scan(keyed, windows).select(F.col("key.id").alias(row_id), "n_words", "passages", "items")


def remove_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    whole: bool = False,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    length: int = 10,
) -> DataFrame:
    """``docs`` without the benchmark's passages, or with ``whole`` without the documents that have any.

    A removed run of words takes the marks and white space after it along; all
    else in the text stays as it is. See :func:`find_passages` for what counts.
    """
    row, found = fresh_name(docs, "row"), fresh_name(docs, "passages")
    keyed = with_row_key(docs, row)
    windows = materialise(benchmark_windows(benchmark, item_id, item_text, length), "benchmark-windows")
    hits = _scan(keyed.select(F.col(row).alias("key"), F.col(text).alias("text")), windows)
    hits = hits.where("size(passages) > 0").select(F.col("key").alias(row), F.col("passages").alias(found))
    if whole:
        return keyed.join(hits, row, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
    words = F.regexp_extract_all(text, F.lit(f"[^{GAP}]+[{GAP}]*"), F.lit(0))
    kept = F.filter(words, lambda _, i: ~F.exists(found, lambda p: (i + 1).between(p["first"], p["last"])))
    cut = F.concat(F.regexp_extract(text, f"^[{GAP}]*", 0), F.array_join(kept, ""))
    cleaned = F.when(F.col(found).isNull(), F.col(text)).otherwise(cut)
    return keyed.join(hits, row, "left").withColumn(text, cleaned).select(*(F.col(f"`{c}`") for c in docs.columns))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in the benchmark, and a checksum of the items they come from."""
    found = find_passages(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("passages", F.lit(0), lambda n, p: n + p["last"] - p["first"] + 1)
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
