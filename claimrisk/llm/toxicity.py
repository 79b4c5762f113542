"""Toxicity scores from averaged subword embeddings under a linear softmax."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.llm.characters import code_chunks, word_ngrams
from claimrisk.llm.storage import load, with_text_results

ORDERS, BITS, WIDTH = (3, 4, 5), 18, 8


class ToxicityModel(NamedTuple):
    """What scoring needs of the trained network.

    ``weight`` is each subword bucket's embedding times the difference of the two
    softmax rows, so a bag's mean weight is its log-odds up to ``slope`` and ``centre``.
    """

    weight: np.ndarray
    slope: float
    centre: float


def _bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's subword buckets and their shares."""
    counts = np.zeros(1 << BITS, np.int64)
    for _, _, codes in code_chunks([(text or "").lower()]):
        for _, bucket in word_ngrams(codes, ORDERS, BITS):
            counts += np.bincount(bucket, minlength=1 << BITS)
    used = np.flatnonzero(counts)
    return used.astype(np.uint32), (counts[used] / max(1, counts.sum())).astype(np.float32)


def _window_means(
    codes: np.ndarray, start: np.ndarray, weight: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The mean subword weight of the window from each position on, the windows' ends, and the subwords themselves."""
    total, n, grams = np.zeros(len(codes) + 1), np.zeros(len(codes) + 1), list(word_ngrams(codes, ORDERS, BITS))
    for at, bucket in grams:
        total[at + 1] += weight[bucket]
        n[at + 1] += 1
    total, n = np.cumsum(total), np.cumsum(n)
    bounds = np.append(start, len(codes))
    stop = np.minimum(np.arange(len(codes)) + window, np.repeat(bounds[1:], np.diff(bounds)))
    return (total[stop] - total[:-1]) / np.maximum(n[stop] - n[:-1], window / 4), stop, grams


def peak_weights(texts: list[str | None], weight: np.ndarray, window: int) -> np.ndarray:
    """For each text, the highest mean subword weight over all windows of ``window`` characters."""
    peak = np.full(len(texts), -np.inf)
    for owner, start, codes in code_chunks((t or "").lower() for t in texts):
        mean, _, _ = _window_means(codes, start, weight, window)
        np.maximum.at(peak, owner, np.maximum.reduceat(mean, start))
    return peak


def _peak_bag(text: str | None, weight: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The subword buckets of the text's heaviest window, and their shares."""
    best, found = -np.inf, np.empty(0, np.uint32)
    for _, start, codes in code_chunks([(text or "").lower()]):
        mean, stop, grams = _window_means(codes, start, weight, window)
        at = int(mean.argmax())
        if mean[at] > best:
            best = mean[at]
            found = np.concatenate([b[np.searchsorted(p, at) : np.searchsorted(p, stop[at])] for p, b in grams] or [found])
    used, n = np.unique(found, return_counts=True)
    return used, (n / max(1, len(found))).astype(np.float32)


def fit_toxicity(texts: list[str | None], toxic: list[int], window: int = 16, steps: int = 6000, turns: int = 4, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax jointly in turns of ``steps``, then calibrate the peak window's log-odds.

    One text in five is kept from training for the calibration. A sample
    without both labels gives a model that scores every text alike, as not toxic
    if it has no label at all.
    """
    y = np.asarray(toxic, np.int64)
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0, 4.0 if 1 in toxic else -4.0)
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (1 << BITS, WIDTH)).astype(np.float32)
    out = rng.normal(0, 0.1, (WIDTH, 2)).astype(np.float32)
    bias = np.zeros(2)
    seen_embed, seen_out, seen_bias = np.full(1 << BITS, 1e-8, np.float32), np.full(out.shape, 1e-8), np.full(2, 1e-8)
    held = np.zeros(len(y), bool)
    for label in (0, 1):
        held[np.flatnonzero(y == label)[::5][1:]] = True
    learnt = np.flatnonzero(~held)
    weight = None
    # whole texts first; then, again and again, the windows that would decide: in clean texts these are the mistakes
    for _ in range(1 + turns):
        bags = {i: _bag(texts[i]) if weight is None else _peak_bag(texts[i], weight, window) for i in learnt}
        for _ in range(max(1, steps // len(learnt))):
            for i in rng.permutation(learnt):
                used, share = bags[i]
                hidden = share @ embed[used]
                z = hidden @ out + bias
                slope = np.exp(z - z.max())
                slope /= slope.sum()
                slope[y[i]] -= 1
                back = out @ slope
                for value, seen, step in ((out, seen_out, np.outer(hidden, slope)), (bias, seen_bias, slope)):
                    seen += step**2
                    value -= 0.1 * step / np.sqrt(seen)
                seen_embed[used] += share**2 * (back @ back) / WIDTH
                embed[used] -= (0.1 * share / np.sqrt(seen_embed[used]))[:, None] * back.astype(np.float32)
        weight = (embed @ (out[:, 1] - out[:, 0])).astype(np.float32)
    check = held if len(set(y[held])) == 2 else np.ones(len(y), bool)
    peaks = peak_weights([texts[i] for i in np.flatnonzero(check)], weight, window)
    # the cut with the fewest errors; of a range of such cuts, the middle
    order = np.argsort(peaks)
    own = y[check][order]
    errors = np.concatenate(([0], np.cumsum(own == 1))) + np.concatenate((np.cumsum((own == 0)[::-1])[::-1], [0]))
    best = np.flatnonzero(errors == errors.min())
    edges = np.concatenate((peaks[order][:1], peaks[order], peaks[order][-1:]))
    centre = (edges[best[0]] + edges[best[-1] + 1]) / 2
    gap = np.median(peaks[y[check] == 1]) - centre
    return ToxicityModel(weight, float(4 / max(gap, 0.1 * np.std(peaks), 1e-6)), float(centre))


def score_toxicity(docs: DataFrame, model: ToxicityModel, into: str, text: str = "text", window: int = 16) -> DataFrame:
    """``docs`` plus a struct ``into`` with the text's toxicity ``score`` (0 to 1).

    A text is as toxic as its most toxic window of ``window`` characters, so a
    few words stand out in a text of any length. Null and empty texts have no
    subwords: their mean weight is zero.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> dict:
        texts = column.to_pylist()
        m = shared.value
        if not m.slope:
            return {"score": np.full(len(texts), 1 / (1 + np.exp(-m.centre)))}
        odds = m.slope * (peak_weights(texts, m.weight, window) - m.centre)
        return {"score": 1 / (1 + np.exp(-np.clip(odds, -40, 40)))}

    return with_text_results(docs, text, into, "score double", compute)


def labelled_sample(labelled: DataFrame, label: str, key: Column, bound: int) -> DataFrame:
    """About ``bound`` rows of each label at most, picked by the hash of ``key`` alike from the whole table."""
    sizes = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    share = F.lit(0.0)
    for value, n in sizes.items():
        share = F.when(F.col(label) == value, min(1.0, bound / n)).otherwise(share)
    return labelled.filter(draw < share)


def document_toxicity(spark: SparkSession, tables_dir: str, training_docs: int = 1200) -> DataFrame:
    """Toxicity of every document; documents whose id hashes to a fifth are never learnt from.

    ``training_docs`` bounds the labelled documents of each label that the model is fitted on.
    """
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = load(spark, tables_dir, "documents").select(
        "doc_id", "text", F.coalesce(remainder == 0, F.lit(False)).alias("held_out")
    )
    labels = load(spark, tables_dir, "labels").filter("toxic IN (0, 1)").select("doc_id", "toxic").filter(remainder != 0)
    chosen = labelled_sample(labels, "toxic", F.col("doc_id"), training_docs)
    rows = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    model = fit_toxicity([r.text for r in rows], [r.toxic for r in rows])
    scored = score_toxicity(docs, model, "result").select("doc_id", "held_out", "result.score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
