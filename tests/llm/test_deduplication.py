"""Exact and near-duplicate detection against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from claimrisk.llm.components import component_roots
from claimrisk.llm.exact_dedup import bucket_directory, exact_duplicates
from claimrisk.llm.simhash import fingerprint, near_duplicates
from claimrisk.llm.vantage import build_tree, linked, route

# null, empty and blank texts, copies that differ in white space, a repeated row, a null id
ODD = [(1, "a b"), (2, "ab\n"), (3, " a  b "), (4, None), (5, ""), (6, " \t"), (7, "é b"), (8, "c"), (8, "c"), (None, "c"), (9, "x y")]


def test_exact_groups_match_brute_force(spark):
    rows = ODD + [(100 + i, f"text {i % 7}") for i in range(50)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, kept string")
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    expected = sorted(
        (str(m[3]), str(min(own)[3]), len(own), hashlib.sha256(body.encode()).hexdigest()) for body, own in groups.items() for m in own
    )
    got = exact_duplicates(docs, capacity=3).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_directory_doubles_until_buckets_fit():
    slots = bucket_directory({0: 5, 1: 5, 12: 4}, capacity=6, depth=4)
    assert len(slots) == 16  # the keys 0 and 1 part at the last bit only
    assert slots[0] != slots[1] and len(set(slots[8:])) == 1
    assert bucket_directory({}, 6) == [0]
    assert len(bucket_directory({3: 100}, capacity=6, depth=3)) == 8  # one key stays overfull


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(docs).count() == near_duplicates(docs).count() == 0


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one two", "One two THREE É four", "a b c " * 50_000])
def test_fingerprint_counts_every_shingle(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(values: list[int], bits: int) -> set[frozenset[int]]:
    parts = {v: {v} for v in values}
    for a, b in itertools.combinations(values, 2):
        if (a ^ b).bit_count() <= bits and parts[a] is not parts[b]:
            parts[a] |= parts[b]
            for v in parts[b]:
                parts[v] = parts[a]
    return {frozenset(p) for p in parts.values()}


@pytest.mark.parametrize("measured", [4, 2])
def test_shards_lose_no_link(measured):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(150)]
    values = sorted({c ^ sum(1 << draw.randrange(64) for _ in range(draw.randrange(3))) for c in centres for _ in range(6)})
    own = np.array(values, np.uint64)
    row, shard = route(build_tree(own, 4, measured), own, 2)
    edges = [linked(own[row[shard == s]], 2, leaf=20) for s in range(16)]
    links = {v: {v} for v in values}
    for a, b in ((int(a), int(b)) for e in edges for a, b in zip(*e, strict=True)):
        if links[a] is not links[b]:
            links[a] |= links[b]
            for v in links[b]:
                links[v] = links[a]
    assert {frozenset(p) for p in links.values()} == _components(values, 2)


def test_shards_shrink_below_the_measured_levels():
    own = np.random.default_rng(4).integers(0, 1 << 63, 100_000, dtype=np.uint64)
    sizes = {(depth, measured): np.bincount(route(build_tree(own[:8192], depth, measured), own, 2)[1]) for depth, measured in ((3, 3), (9, 3), (9, 9))}
    assert sizes[9, 3].mean() < 1.1 * sizes[9, 9].mean()  # as few copies as with all levels measured
    assert sizes[9, 3].max() < 0.3 * sizes[3, 3].max()


def test_near_duplicates_of_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [*ODD, (20, base), (21, base + " more"), (22, "quite another text of several words")]
    got = {(r.doc_id, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), bits=3).collect()}
    prints = {i: fingerprint(t) for i, t in rows if i}
    parts = _components(sorted(set(prints.values())), 3)
    assert {p for p in got if p[0]} == {(i, min(j for j in prints if any({v, prints[j]} <= p for p in parts))) for i, v in prints.items()}


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in component_roots(edges, "test-chain").collect()}
    assert roots == {i: 0 for i in range(41)} | {100: 100, 101: 100}
