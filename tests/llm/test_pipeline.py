"""The corpus pipeline, stage by stage, on a small table and on odd rows."""

from __future__ import annotations

import corpus_pipeline
from claimrisk.llm.mixing import mix_sources
from claimrisk.llm.storage import materialise


def test_stages_keep_the_columns_and_every_clean_document(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    # rows that repeat, and nulls in every column but the key
    docs = docs.union(docs.limit(20)).union(docs.limit(1).selectExpr("-1L", "null", "null", "null", "null"))
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = materialise(stage(spark, docs, small_dir), "test-stage")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] == sizes[-2]
    assert docs.select("doc_id").distinct().count() == docs.select("text").distinct().count() == sizes[-1] > sizes[0] / 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == sizes[-1]


def test_packing_follows_the_mixture(spark, tmp_path):
    # texts made up for the test
    docs = spark.createDataFrame([(i, f"word {i} " * 40, "en", "big" if i % 4 else "small", 1) for i in range(2000)], "doc_id long, text string, lang string, source string, n_chars long")
    corpus_pipeline.mix(spark, docs, "").write.parquet(f"{tmp_path}/mixed")
    mixed = spark.read.parquet(f"{tmp_path}/mixed")
    targets = mixed.schema["source"].metadata["targets"]
    assert 0.26 < targets["small"] < 0.4
    rows = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    first = [r for r in rows if r.sequence_id == 0]
    assert abs(sum(r.length for r in first if source[r.doc_id] == "small") / 4096 - targets["small"]) < 0.01
    place = {r.doc_id: r.mix.place for r in mix_sources(docs, "mix").collect()}
    for name in targets:
        own = sorted((r.sequence_id, r.offset, place[r.doc_id]) for r in rows if source[r.doc_id] == name)
        assert [p for *_, p in own] == sorted(p for *_, p in own)
