"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.llm.characters import code_chunks, small_batches, sum_by_text, word_ngrams
from claimrisk.llm.storage import load, with_text_results
from claimrisk.llm.toxicity import labelled_sample

ORDERS, BITS = (1, 2, 3), 16


class LanguageModel(NamedTuple):
    """Languages in order, and for each the log-probability of every n-gram bucket."""

    languages: list[str]
    log_prob: np.ndarray


def fit_languages(docs: DataFrame, lang: str = "lang", text: str = "text", tasks: int = 8) -> LanguageModel:
    """Count n-grams by language in ``tasks`` tasks and smooth the sums by one.

    Rows without a language are passed over. Only the count vectors come to
    the driver: at most ``tasks`` for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            names = np.array(batch.column(0).to_pylist(), object)
            texts = batch.column(1).to_pylist()
            for name in set(names):
                own = sums.setdefault(name, np.zeros(1 << BITS, np.int64))
                for _, _, codes in code_chunks((texts[i] or "").lower() for i in np.flatnonzero(names == name)):
                    for _, bucket in word_ngrams(codes, ORDERS, BITS):
                        own += np.bincount(bucket, minlength=1 << BITS)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([c.tobytes() for c in sums.values()], pa.binary())], ["lang", "counts"])

    rows = docs.filter(F.col(lang).isNotNull()).select(lang, text).repartition(tasks)
    total: dict[str, np.ndarray] = {}
    for name, counts in rows.mapInArrow(count, "lang string, counts binary").collect():
        total[name] = total.get(name, 0) + np.frombuffer(counts, np.int64)
    names = sorted(total)
    smoothed = np.array([total[n] for n in names], np.float64).reshape(len(names), 1 << BITS) + 1
    return LanguageModel(names, np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, into: str, text: str = "text") -> DataFrame:
    """``docs`` plus a struct ``into`` with ``lang_pred`` and ``score``, its posterior share (0 to 1).

    Null texts, and texts without a letter, are ``und`` with score 0. Equal
    likelihoods go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> dict:
        texts = column.to_pylist()
        names, log_prob = shared.value
        if not names:
            return {"lang_pred": ["und"] * len(texts), "score": np.zeros(len(texts))}
        odds = np.zeros((len(names), len(texts)))
        for owner, start, codes in code_chunks((t or "").lower() for t in texts):
            for at, bucket in word_ngrams(codes, ORDERS, BITS):
                for k in range(len(names)):
                    sum_by_text(odds[k], owner, start, at, log_prob[k][bucket])
        best = odds.argmax(axis=0)
        score = 1 / np.exp(odds - odds.max(axis=0)).sum(axis=0)
        letters = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
        return {"lang_pred": [names[b] if ok else "und" for b, ok in zip(best, letters, strict=True)], "score": np.where(letters, score, 0.0)}

    return with_text_results(docs, text, into, "lang_pred string, score double", compute)


def document_language(spark: SparkSession, tables_dir: str, training_docs: int = 5000) -> DataFrame:
    """The language of every document; documents whose id hashes to a certain third are never learnt from.

    ``training_docs`` bounds the documents of each language that the model is
    fitted on, so that rare languages are learnt too; they are picked by the hash of
    their id from the whole table.
    """
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs = load(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", F.coalesce(remainder == 1, F.lit(False)).alias("held_out")
    )
    open_docs = docs.filter("NOT held_out AND lang IS NOT NULL")
    model = fit_languages(labelled_sample(open_docs, "lang", F.col("doc_id"), training_docs))
    return identify_language(docs.drop("lang"), model, "result").select("doc_id", "held_out", "result.lang_pred", "result.score")
