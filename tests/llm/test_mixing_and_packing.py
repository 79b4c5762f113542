"""Mixing and packing: exact schedules and round trips, on rows made up for the tests."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimrisk.llm.mixing import document_mixture, mix_sources, pfair_cycle, whole_shares
from claimrisk.llm.packing import LEAST_PIECE, document_sequences, pack, pieces, place_tokens, plan_windows, take_turns


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 5, "b": 3, "c": 1, "d": 1}, {"a": 0.34, **{f"s{i}": 0.033 for i in range(20)}}])
def test_no_source_is_ever_a_block_off(weights):
    shares = whole_shares(weights, 500)
    slots = pfair_cycle(shares)
    assert sorted(t for own in slots.values() for t in own) == list(range(500))
    for source, own in slots.items():
        done = np.searchsorted(own, np.arange(501))
        assert len(own) == shares[source] and (abs(done - np.arange(501) * shares[source] / 500) < 1).all()


def test_weights_are_met_over_many_cycles(spark):
    weights = {"a": 0.3, "rare": 0.004, "b": 0.35, "c": 0.346}
    chars = {s: int(2_000_000 * w) for s, w in weights.items()}
    docs = spark.range(8000).selectExpr("id AS doc_id", "element_at(array('a', 'rare', 'b', 'c'), int(id % 4) + 1) AS source")
    docs = docs.withColumn("text", F.expr(f"repeat('x', int(element_at(map({', '.join(f'{s!r}, {n}' for s, n in chars.items())}), source) / 2000))"))
    got = mix_sources(docs, "mix", weights=weights, block_chars=500, cycle=100).select("source", F.length("text").alias("n"), "mix.*").toPandas().sort_values("slot")
    assert got.slot.max() > 3000  # over 30 cycles
    slots = np.arange(0, 3900, 7)
    for source, own in got.groupby("source"):
        given = np.concatenate(([0], own.n.cumsum()))[np.searchsorted(own.slot.to_numpy(), slots)]
        block = 500 * 100 * weights[source] / whole_shares(weights, 100)[source]
        assert (abs(given - slots * 500 * weights[source]) < block + 350).all()  # a row belongs to the block that it begins in


def test_the_largest_source_gets_less_than_its_share_of_the_text(spark, small_dir):
    rows = document_mixture(spark, small_dir).collect()
    weights, sizes = {r.source: r.weight for r in rows}, dict.fromkeys({r.source for r in rows}, 0)
    for r in rows:
        sizes[r.source] += r.n_chars
    largest = max(sizes, key=sizes.get)
    assert weights[largest] < 0.99 * sizes[largest] / sum(sizes.values()) and abs(sum(weights.values()) - 1) < 1e-6


def test_mixture_keeps_every_row_in_its_window(spark):
    rows = [(i, "big" if i % 3 else None, "x" * (i % 50), 7) for i in range(600)] + [(5, "big", None, 7)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, slot int")
    got = mix_sources(docs, "mix", block_chars=300, cycle=10, shard_rows=100).collect()
    assert sorted(map(repr, (tuple(r)[:4] for r in got))) == sorted(map(repr, rows))
    assert all(r.mix.release <= r.mix.slot < r.mix.deadline for r in got)
    assert mix_sources(docs.limit(0), "mix").count() == 0
    assert mix_sources(docs, "mix", weights={"big": 1.0, "": 3.0}).count() == len(rows)


@pytest.mark.parametrize("targets", [None, [1.0, 1.0, 2.0], [8.0, 1.0, 0.001]])
@pytest.mark.parametrize("tokens", [[5000, 300, 41], [1, 1, 1], [64, 64, 64], [100_000, 50_000, 1]])
def test_windows_are_full_and_take_each_token_once(tokens, targets):
    plan = plan_windows(tokens, 64, targets)
    assert plan.windows == -(-sum(tokens) // 64)
    seen = np.zeros((plan.windows, 64), int)
    for queue, n in enumerate(tokens):
        start = np.arange(0, n, 37)
        size = np.minimum(37, n - start)
        doc, window, begin, length, offset = pieces(plan, np.full(len(start), queue), start, size)
        assert length.sum() == n and (np.bincount(doc, length) == size).all()
        for w, o, k in zip(window, offset, length, strict=True):
            seen[w, o : o + k] += 1
    assert seen.sum() == sum(tokens) and (seen.ravel()[: sum(tokens)] == 1).all()


@pytest.mark.parametrize("sizes", [[30_000] * 100, [400_000, 200_000] + [1500] * 40 + [90] * 300, [5, 1, 100_000]])
def test_every_source_keeps_to_its_target_at_every_window(sizes):
    tokens = {f"s{i:03d}": n for i, n in enumerate(sizes)}
    queues = take_turns(tokens, dict(tokens), 4096)
    top = plan_windows([sum(tokens[s] for s in q.sources) for q in queues], 4096)
    given, filled = {s: np.zeros(top.windows, int) for s in tokens}, np.zeros((top.windows, 4096), int)
    for q, turns in enumerate(queues):
        for k, source in enumerate(turns.sources):
            start = np.arange(0, tokens[source], 700)
            size = np.minimum(700, tokens[source] - start)
            doc, before, n, window, offset = place_tokens(top, queues, np.full(len(start), q), np.full(len(start), k), start, size)
            assert (np.bincount(doc, n, len(start)) == size).all() and (before + n <= size[doc]).all()
            np.add.at(given[source], window, n)
            for w, o, m in zip(window, offset, n, strict=True):
                filled[w, o : o + m] += 1
    assert (filled.ravel()[: sum(sizes)] == 1).all() and filled.sum() == sum(sizes)
    for source, own in given.items():
        target = np.minimum(np.arange(1, top.windows + 1) * 4096, sum(sizes)) * tokens[source] / sum(sizes)
        assert abs(np.cumsum(own) - target).max() <= 2 * LEAST_PIECE


def test_tokens_survive_packing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "It's O'Neil's 12,5 ÉTÉ ét ΣΑΣ <|endoftext|> a b x y ''s. 're..", "ERTION!! the*** | 好 ½ ²", "word " * 9000, "word " * 9000]
    rows = [(i, f"s{i % 2}" if i else None, t, "clash") for i, t in enumerate(texts)]
    got = pack(spark.createDataFrame(rows, "doc_id long, source string, text string, ids string"), path).collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        own = sorted((r for r in got if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert {r.doc_tokens for r in own} == {len(ids)}
    assert pack(spark.createDataFrame([], "doc_id long, source string, text string"), path).count() == 0


def test_document_sequences_have_no_gaps_and_right_checksums(spark, small_dir):
    rows = document_sequences(spark, small_dir).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    ids = {d: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for d, t in texts.items()}
    for r in rows.itertuples():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(ids[r.doc_id])
    assert (rows.groupby("doc_id").length.sum() == rows.groupby("doc_id").doc_tokens.first()).all() and set(rows.doc_id) == set(texts)
    ordered = rows.sort_values(["sequence_id", "offset"])
    ends = ordered.offset + ordered.length
    assert (ordered.offset == ends.groupby(ordered.sequence_id).shift(fill_value=0)).all()
    assert (ends.groupby(ordered.sequence_id).max().iloc[:-1] == 4096).all()
