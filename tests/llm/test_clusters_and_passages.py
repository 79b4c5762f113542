"""Vector clusters, benchmark passages and fill-in-the-middle, against plain versions on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimrisk.llm.decontamination import document_contamination, find_passages, remove_passages
from claimrisk.llm.fill_in_middle import document_fill_in_middle, fill_in_middle, restored_text
from claimrisk.llm.vector_clusters import cluster_vectors, embedding_clusters, nearest_centroids, vantage_tree


@pytest.fixture()
def write(spark, tmp_path):
    """Write rows as a table of a new folder, and return the folder."""

    def table(name: str, rows: list[tuple], fields: str) -> str:
        spark.createDataFrame(rows, fields).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return table


# ------------------------------------------------------------- clusters


def test_tree_search_equals_measuring_every_centroid():
    draw = np.random.default_rng(1)
    for k, size, spread in ((1, 3, 9), (2, 2, 2), (40, 64, 200), (57, 2, 3), (40, 1, 1)):
        centroids = draw.integers(-spread, spread + 1, (k, size))  # small spreads give many ties and equal centroids
        points = np.concatenate([draw.integers(-spread, spread + 1, (500, size)), centroids])
        cluster, distance = nearest_centroids(points, centroids, vantage_tree(centroids))
        every = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def _plain_clusters(rows: list[tuple[int, list[float]]], k: int, rounds: int) -> dict[int, tuple]:
    kept = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v in rows if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centroids = [kept[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        own: dict[int, list] = {}
        for v in kept.values():
            own.setdefault(nearest(v)[1], []).append(v)
        for n, vs in own.items():
            centroids[n] = [sum(x) // len(vs) for x in zip(*vs, strict=True)]
    found = {i: nearest(v) for i, v in kept.items()}
    inertia = {n: sum(d for d, m in found.values() if m == n) for n in range(k)}
    sums = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (n, d, inertia[n], sum(inertia.values()), sums[n]) for i, (d, n) in found.items()}


def test_embedding_clusters_equal_a_plain_version(spark, write):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(i % 5, 0.3, 64).astype(np.float32).tolist(), "clash") for i in range(300)]
    rows += [(i + 400, rows[i][1], None) for i in range(30)]
    # left out: null, empty, short, with a null, not finite
    rows += [(500, None, ""), (501, [], ""), (502, [1.0] * 63, ""), (503, [None] + [1.0] * 63, ""), (504, [float("nan")] + [1.0] * 63, ""), (505, [float("inf")] * 64, "")]
    got = {r[0]: tuple(r)[1:] for r in embedding_clusters(spark, write("embeddings", rows, "vec_id long, embedding array<float>, cluster string")).collect()}
    assert got == _plain_clusters([r[:2] for r in rows], 40, 5)


def test_few_repeated_and_no_vectors(spark):
    fields = "vec_id long, embedding array<float>"
    rows, centroids = cluster_vectors(spark.createDataFrame([(1, [1.0] * 64), (1, [1.0] * 64), (None, [1e30] * 64)], fields))
    assert len(centroids) == 3 and sorted((r.vec_id or 0, r.distance) for r in rows.collect()) == [(0, 0), (1, 0), (1, 0)]
    rows, centroids = cluster_vectors(spark.createDataFrame([], fields))
    assert rows.count() == len(centroids) == 0


# ------------------------------------------------------------- benchmark passages


def _plain_passages(docs: list[tuple], items: list[tuple], length: int = 10) -> list[tuple]:
    def words(text: str | None) -> list[str]:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    rows = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            given = words(passage)
            for i in range(max(1, len(given) - length + 1)) if given else ():
                run = given[i : i + length]
                at = [k for k in range(len(own) - len(run) + 1) if own[k : k + len(run)] == run]
                hit.update(k + j for k in at for j in range(len(run)))
                found.update([str(item)] * bool(at))
        rows.append((doc, len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(rows, key=str)


def test_contamination_equals_a_plain_version(spark, write):
    draw = random.Random(3)

    def prose(n: int) -> str:
        return "".join(draw.choice(["an", "The", "É5", "re", "éa", "x-y"]) + draw.choice([" ", ", ", "\n", "\x00"]) for _ in range(n))

    items = [(i, prose(n)) for i, n in enumerate((30, 12, 10, 9, 3, 1, 0, 25, 25, 10))] + [(10, None), (11, "The one passage only"), (12, "?!")]
    items += [(13, items[7][1]), (2, items[8][1])]  # the same passage again, the same id again
    docs = [(i, prose(draw.randrange(60))) for i in range(40)]
    docs += [(100 + i, f"{prose(5)} {(t or '').upper()} {prose(5)}") for i, (_, t) in enumerate(items)]
    docs += [(200, None), (201, ""), (202, " ?"), (203, f"“{items[0][1]}” {items[0][1]}"), (203, items[0][1]), (204, "the ONE passage: only"), (205, "word " * 30_000 + items[0][1])]
    write("benchmark", items, "item_id long, text string")
    got = document_contamination(spark, write("documents", docs, "doc_id long, text string")).collect()
    assert sorted((tuple(r) for r in got), key=str) == _plain_passages(docs, items)


def test_passages_are_cut_out_of_texts(spark):
    items = spark.createDataFrame([("q", "one two three four"), ("r", "four five six seven")], "item string, text string")
    texts = ["(Zero) One, two three; FOUR! five.", "see one two three four five six seven  eight", "one two three", None, "one two three four", "one two three four"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, passages int")
    cut = remove_passages(docs, items, item_id="item", length=4).orderBy("doc_id").collect()
    assert [r.text for r in cut] == ["(Zero) five.", "see eight", "one two three", None, "", ""]
    assert cut[0].asDict().keys() == {"doc_id", "text", "passages"}
    assert [r.doc_id for r in remove_passages(docs, items, whole=True, item_id="item", length=4).orderBy("doc_id").collect()] == [2, 3]
    assert find_passages(docs.limit(0), items, item_id="item").count() == 0
    assert find_passages(docs, items.limit(0), item_id="item").where("size(passages) + size(items) = 0").count() == len(texts)


# ------------------------------------------------------------- fill in the middle


def _plain_cut(doc: int, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    h = [int(x, 16) for x in re.findall("." * 8, hashlib.sha256(f"1:{doc}".encode()).hexdigest())]
    checksum = hashlib.sha256(text.encode()).hexdigest()
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return (doc, n, "plain", None, None, checksum, checksum)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (doc, n, "spm" if spm else "psm", len(prefix), len(middle), hashlib.sha256(output.encode()).hexdigest(), checksum)


def test_cuts_equal_a_plain_version_and_restore_the_text(spark, write):
    draw = random.Random(4)
    texts = [None, "", "a", "é", "<P", "P>", "S><S", "a<M>b", "\n\r 😀 x", "word, " * 40_000, "a" * 300_000]
    texts += ["".join(draw.choices("ab <>PSM\n😀é", k=draw.randrange(40))) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1000, "again and again")] * 2
    got = document_fill_in_middle(spark, write("documents", rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str(_plain_cut(*r)) for r in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_cuts_keep_other_columns(spark):
    docs = spark.createDataFrame([(None, "some words here", "own")], "doc_id long, text string, form string")
    row = fill_in_middle(docs, "cut", plain_from=100).withColumn("back", restored_text(F.col("cut.output"), F.col("cut.form"))).first()
    assert (row.form, row.back, row.cut.n) == ("own", "some words here", 5)
    assert fill_in_middle(docs.limit(0), "cut").count() == 0
