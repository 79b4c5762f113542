"""From raw documents to packed training sequences: filter, de-duplicate, mix and pack.

Each stage takes the documents that the last one kept and returns them with
the same columns; the last returns pieces of token sequences. Results are
written between stages, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.llm.exact_dedup import exact_duplicates
from claimrisk.llm.mixing import TARGET_POWER, mix_sources
from claimrisk.llm.packing import pack
from claimrisk.llm.quality import judge_quality
from claimrisk.llm.simhash import near_duplicates
from claimrisk.llm.storage import fresh_name, load, materialise, with_row_key


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules or their language's perplexity band reject."""
    verdict = fresh_name(docs, "quality")
    return judge_quality(docs, verdict, docs.columns).filter(f"{verdict}.kept").drop(verdict)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the longest, and of these the one with the smallest id."""
    row = fresh_name(docs, "row")
    keyed = with_row_key(docs, row)
    groups = exact_duplicates(keyed.select(F.struct("doc_id", row).alias("id"), "text"), "id")
    return keyed.join(groups.filter("kept").select(f"id.{row}"), row, "left_semi").drop(row)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    row = fresh_name(docs, "row")
    keyed = with_row_key(docs, row)
    groups = near_duplicates(keyed.select(F.struct("doc_id", row).alias("id"), "text"), "id")
    return keyed.join(groups.filter("id = component_id").select(f"id.{row}"), row, "left_semi").drop(row)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in an order that mixes the sources to their targets, which the metadata of ``source`` keeps."""
    place = fresh_name(docs, "mix")
    order = [F.col(f"{place}.slot"), F.col(f"{place}.place")]
    placed = mix_sources(docs, place, power=TARGET_POWER)
    targets = placed.schema[place].metadata.get("weights", {})
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).drop(place).withMetadata("source", {"targets": targets})


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences of 4,096, by the targets and in the order that mixing gave them."""
    targets = docs.schema["source"].metadata.get("targets")
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), targets=targets)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("exact dedup", keep_distinct),
    ("near dedup", keep_dissimilar),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
