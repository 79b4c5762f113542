"""Quality rules: repetition and length rules, and a perplexity band for each language."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from claimrisk.llm.characters import code_chunks, small_batches
from claimrisk.llm.storage import fresh_name, load, materialise
from claimrisk.session import new_work_dir

#: N-grams are of 5 characters of 10 bits each, so that one is a whole number and its parts are found by shifting.
ORDER, BITS = 5, 10
WHITE = b" \t\n\x0b\x0c\r"
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, bits double"
#: N-grams that a task gathers before it sends them on, and that a file of the model holds.
GATHERED = 4_000_000
#: Bytes of text that are scored together.
BLOCK = 32 << 20

# ------------------------------------------------------------- n-grams


def character_ngrams(codes: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram, segment) for each character of a chunk's segments, the n-gram ending in it.

    ``start`` is the place of the space before each segment; what lies before it
    counts as spaces. Characters beyond the first 1024 share the numbers of those.
    """
    own = np.where((codes >= 9) & (codes <= 13), 32, codes).astype(np.int64) & ((1 << BITS) - 1)
    grams = own.copy()
    for back in range(1, ORDER):
        earlier = np.full(len(own), 32, np.int64)
        earlier[back:] = own[:-back]
        for k in range(back):  # another segment's end
            earlier[start[start + k < len(own)] + k] = 32
        grams |= earlier << (BITS * back)
    inside = np.ones(len(own), bool)
    inside[start] = inside[-1] = False
    segment = np.repeat(np.arange(len(start)), np.diff(start, append=len(own)))
    return grams[inside], segment[inside]


def _by_language(batch: pa.RecordBatch, text: str, language: str) -> Iterator[tuple[int, np.ndarray, list[str | None]]]:
    """(language, row numbers, texts) for each language of a batch."""
    languages = batch.column(language).to_numpy()
    for own in np.unique(languages).tolist():
        rows = np.flatnonzero(languages == own)
        yield own, rows, batch.column(text).take(pa.array(rows)).to_pylist()


def count_ngrams(docs: DataFrame, text: str, language: str) -> DataFrame:
    """(language, gram, n) over all texts; each task adds up what it reads before sending it on."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: defaultdict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)

        def sums() -> Iterator[pa.RecordBatch]:
            for own, parts in gathered.items():
                grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                n = np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), own)), pa.array(grams), pa.array(n)], ["language", "gram", "n"])
            gathered.clear()

        held = 0
        for batch in small_batches(batches):
            for own, _, texts in _by_language(batch, text, language):
                for _, start, codes in code_chunks(texts):
                    gathered[own].append(np.unique(character_ngrams(codes, start)[0], return_counts=True))
                    held += len(gathered[own][-1][0])
            if held > GATHERED:
                yield from sums()
                held = 0
        yield from sums()

    return docs.select(text, language).mapInArrow(count, "language long, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))


# ------------------------------------------------------------- language models


def _ending(gram: str, characters: int) -> Column:
    return F.col(gram).bitwiseAND(F.lit((1 << (BITS * characters)) - 1))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """(language, gram, bits) from n-gram counts: how unlikely each n-gram's last character is after the others.

    Interpolated modified Kneser-Ney: lower orders count how many different
    characters come before an n-gram, and each order takes discounts for
    n-grams seen once, twice and more often, from the language's own counts of such.
    """
    levels = [counts.select("language", F.lit(ORDER).alias("size"), "gram", "n")]
    for size in range(ORDER - 1, 0, -1):
        levels.append(levels[-1].groupBy("language", _ending("gram", size).alias("gram")).agg(F.count("*").alias("n")).select("language", F.lit(size).alias("size"), "gram", "n"))
        levels[-1] = materialise(levels[-1], "ngram-level")
    whole = levels[0]
    for level in levels[1:]:
        whole = whole.union(level)

    seen = [F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]
    y = F.expr("n1 / nullif(n1 + 2 * n2, 0)")
    discounts = [F.coalesce(F.greatest(F.lit(0.0), k - (k + 1) * y * F.col(f"n{k + 1}") / F.nullif(F.col(f"n{k}"), F.lit(0))), F.lit(0.0)).alias(f"d{k}") for k in (1, 2, 3)]
    # a row for each language and order, written, so that Spark sees its size
    per_order = materialise(whole.groupBy("language", "size").agg(*seen).select("language", "size", *discounts), "ngram-discounts")
    discount = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    context = Window.partitionBy("language", "size", F.shiftright("gram", BITS))
    total = F.sum("n").over(context)
    shares = whole.join(per_order, ["language", "size"]).withColumn("d", discount)
    shares = materialise(
        shares.select("language", "size", "gram", ((F.col("n") - F.col("d")) / total).alias("own"), (F.sum("d").over(context) / total).alias("rest")), "ngram-shares"
    )
    model = shares.where("size = 1").select("language", "gram", (F.col("own") + F.col("rest") / (1 << BITS)).alias("p"))
    for size in range(2, ORDER + 1):
        shorter = model.select("language", F.col("gram").alias("ending"), F.col("p").alias("lower"))
        longer = shares.where(F.col("size") == size).withColumn("ending", _ending("gram", size - 1))
        model = longer.join(shorter, ["language", "ending"]).select("language", "gram", (F.col("own") + F.col("rest") * F.col("lower")).alias("p"))
    return model.select("language", "gram", (-F.log2("p")).cast("float").alias("bits"))


def store_model(model: DataFrame) -> dict[int, list[str]]:
    """Write the model as sorted arrays to the shared folder, and return each language's files."""
    path = new_work_dir(model.sparkSession, "language-models")
    ordered = model.repartitionByRange("language", "gram").sortWithinPartitions("language", "gram")
    ordered.write.partitionBy("language").option("maxRecordsPerFile", GATHERED).parquet(path)
    files: defaultdict[int, list[str]] = defaultdict(list)
    for file in model.sparkSession.read.schema("gram long, bits float, language long").parquet(path).inputFiles():
        files[int(re.search(r"/language=(-?\d+)/", file)[1])].append(file)
    return dict(files)


def _look_up(grams: np.ndarray, files: list[str]) -> np.ndarray:
    """The bits of sorted n-grams, from one file of the model after the other. All are in it, as it counts the texts that are scored."""
    bits = np.zeros(len(grams), np.float32)
    for file in files:
        system, path = fs.FileSystem.from_uri(file)
        table = pq.read_table(path, columns=["gram", "bits"], filesystem=system)
        known = table["gram"].to_numpy()
        here = slice(np.searchsorted(grams, known[0]), np.searchsorted(grams, known[-1], "right"))
        place = np.searchsorted(known, grams[here])
        bits[here] = np.where(known[place] == grams[here], table["bits"].to_numpy()[place], bits[here])
    return bits


# ------------------------------------------------------------- rules


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside windows of ``window`` words that occur twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    first = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    same = first[:n]
    for k in range(1, window):  # equal numbers for equal windows, longer by a word each time
        _, same = np.unique(same * len(numbers) + first[k : k + n], return_inverse=True)
    again = np.bincount(same)[same] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[window:] -= again
    return int((np.cumsum(edges) > 0).sum())


def rule_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, symbols, lines that repeat an earlier one, words in repeated windows, and words that are not only marks."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    named = len(text.translate(None, punctuation.encode()).split())
    return len(words), len(text) - len(text.translate(None, b"#*$%&|<>")), len(lines) - len(set(lines)), repeated_words(words), named


def _blocks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[list[pa.RecordBatch]]:
    """The batches in groups of about :data:`BLOCK` bytes of text."""
    block, size = [], 0
    for batch in small_batches(batches):
        block.append(batch)
        size += pc.sum(pc.binary_length(batch.column(text))).as_py() or 0
        if size > BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def score_quality(docs: DataFrame, files: dict[int, list[str]], into: str, text: str, language: str) -> DataFrame:
    """``docs`` plus a struct ``into`` with the counts that the rules use, and ``bits``, the model's mean for a word.

    Words of marks alone add to the bits, but not to the words that these are
    divided by. Each task gathers the different n-grams of a block of texts and
    looks them up in its languages' files, so its memory doesn't grow with the model.
    Null and empty texts have counts of 0 and 0 bits.
    """
    result = T.StructType.fromDDL(COUNTS)
    fields = list(to_arrow_schema(result))

    def known_bits(block: list[pa.RecordBatch]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        found: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        for batch in block:
            for own, _, texts in _by_language(batch, text, language):
                found[own] += [np.unique(character_ngrams(codes, start)[0]) for _, start, codes in code_chunks(texts)]
        grams = {own: np.unique(np.concatenate(parts)) for own, parts in found.items()}
        return {own: (g, _look_up(g, files.get(own, []))) for own, g in grams.items()}

    def total_bits(batch: pa.RecordBatch, known: dict[int, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        total = np.zeros(batch.num_rows)
        for own, rows, texts in _by_language(batch, text, language):
            grams, bits = known[own]
            for owner, start, codes in code_chunks(texts):
                # n-gram and segment fit one number, which sorts fast: a chunk has fewer than 2^13 segments
                found, segment = character_ngrams(codes, start)
                pairs, n = np.unique(found << 13 | segment, return_counts=True)
                each = n * bits[np.searchsorted(grams, pairs >> 13)]
                np.add.at(total, rows[owner], np.bincount(pairs & 8191, each, len(start)))
        return total

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, text):
            known = known_bits(block)
            for batch in block:
                own = [t.as_py() or b"" for t in batch.column(text).cast(pa.binary())]
                words, symbols, lines, repeated, named = np.array([rule_counts(t) for t in own], np.int64).reshape(-1, 5).T
                white = np.array([len(t) - len(t.translate(None, WHITE)) for t in own], np.int64)
                chars = pc.fill_null(pc.utf8_length(batch.column(text)), 0).to_numpy(zero_copy_only=False) - white
                values = (words, chars, symbols, lines, repeated, total_bits(batch, known) / np.maximum(named, 1))
                struct = pa.StructArray.from_arrays([pa.array(v, f.type) for v, f in zip(values, fields, strict=True)], fields=fields)
                yield pa.RecordBatch.from_arrays([*batch.columns, struct], [*batch.schema.names, into])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(into, result)]))


def judge_quality(
    docs: DataFrame, into: str, carry: list[str], lang: str = "lang", text: str = "text", spread: float = 2.0, doubt: float = 6.0
) -> DataFrame:
    """The columns ``carry`` of ``docs`` plus a struct ``into``: the counts, ``base_failed``, ``perplexity`` and ``kept``.

    The rules reject texts of fewer than 10 words, and those with over a fifth
    of their words in repeated five-word windows. The others are kept if their
    perplexity for a word, by a model of all texts in their language, lies in the
    language's band. In bits, it reaches from
    the median of the language's texts ``spread`` times the distance between its
    quartiles to either side. The fewer characters a text has, the more its mean
    varies, so ``doubt`` times the typical error at its length is allowed besides.

    A null language counts as one of its own; null and empty texts fail.
    """
    result, language = fresh_name(docs, "counts"), fresh_name(docs, "language")
    named = docs.withColumn(language, F.xxhash64(F.coalesce(F.col(lang).cast("string"), F.lit(""))))
    files = store_model(kneser_ney(materialise(count_ngrams(named, text, language), "ngram-counts")))
    scored = materialise(score_quality(named, files, result, text, language).select(*dict.fromkeys([*carry, language, result])), "quality-scores")

    failed = F.expr(f"{result}.n_words < 10 OR 100 * {result}.n_repeat_words > 20 * {result}.n_words")
    bits, root = F.col(f"{result}.bits"), F.sqrt(F.col(f"{result}.word_chars"))
    sound = scored.filter(~failed)
    middle = sound.groupBy(language).agg(F.percentile_approx(bits, [0.25, 0.5, 0.75], 10_000).alias("q"))
    middle = materialise(middle, "language-quartiles")
    error = F.percentile_approx(F.abs(bits - F.col("q")[1]) * root, 0.5, 10_000)
    bands = materialise(sound.join(middle, language).groupBy(language, "q").agg(error.alias("error")), "language-bands")
    # a row for each language, written, so that Spark sees its size
    bands = bands.select(
        F.col(language).alias("band"), F.struct(F.col("q")[1].alias("median"), (F.col("q")[2] - F.col("q")[0]).alias("width"), "error").alias("limits")
    ).withColumnRenamed("limits", limits := fresh_name(docs, "limits"))
    within = F.abs(bits - F.col(f"{limits}.median")) <= spread * F.col(f"{limits}.width") + doubt * F.col(f"{limits}.error") / root
    counts = [F.col(f"{result}.{f}") for f in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    verdict = F.struct(
        *counts, failed.alias("base_failed"), F.pow(F.lit(2.0), bits).alias("perplexity"), (~failed & F.coalesce(within, F.lit(True))).alias("kept")
    )
    judged = scored.join(bands, F.col(language) == F.col("band"), "left")
    return judged.select(*(F.col(f"`{c}`") for c in carry), verdict.alias(into))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counts of every document and whether it is kept."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    return judge_quality(docs, "quality", ["doc_id"]).select("doc_id", "quality.*")
