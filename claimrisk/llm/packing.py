"""Packing token sequences so that every window holds the sources in their target proportions."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from string import punctuation
from struct import pack as pack_numbers
from typing import NamedTuple
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from claimrisk.llm.characters import small_batches
from claimrisk.llm.mixing import whole_shares
from claimrisk.llm.storage import fresh_name, load, materialise

#: A steady stretch of windows gives out tokens in these many parts.
PARTS = 1 << 18
#: Least number of tokens that a source gives at a time. One whose share of a window is smaller gives them in turns.
LEAST_PIECE = 64
#: Sources that take turns with each other at most.
TURNS = 256
#: Words whose ids a worker remembers.
REMEMBERED = 1_000_000
#: Byte-level vocabularies write printable bytes as themselves, and others as characters from 256 on.
BYTE_CHARACTERS = {
    byte: 256 + n for n, byte in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b))
}


class WordIds(dict):
    """The ids of single words, as little-endian unsigned 32-bit numbers.

    For byte-level tokenizers that lower-case, drop white space and part letters
    from other characters: a word's ids are then the same in every text. The
    first million words that a worker meets are remembered, which are mostly
    the frequent ones; others are encoded each time.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        stem = text.rstrip(punctuation)
        if stem != text and stem.isalpha():
            ids = self[stem.encode()] + self[text[len(stem) :].encode()]
        else:
            if text.isalpha() and is_normalized("NFC", text) and "\u03a3" not in text:  # capital sigma has two small forms
                own = [t.id for t in self._model.tokenize(text.lower().encode().decode("latin-1").translate(BYTE_CHARACTERS))]
            else:
                own = self._tokenizer.encode(text, add_special_tokens=False).ids
            ids = pack_numbers(f"<{len(own)}I", *own)
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The worker's dictionary, kept from task to task."""
    return WordIds(path)


def with_part(docs: DataFrame, part: str) -> DataFrame:
    """``docs`` plus a column ``part``: sorted by it, the rows that tasks read follow each other as they are stored."""
    try:
        return docs.withColumn(part, F.format_string("%s %020d", "_metadata.file_path", "_metadata.file_block_start"))
    except AnalysisException:  # not from files
        return docs.withColumn(part, F.format_string("%010d", F.spark_partition_id()))


def tokenise(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """Tokens of ``docs`` (id, source, text, part), each document's closed by ``end_id``, written out.

    ``before`` tells how many tokens of the same source come earlier in the same part.
    """
    schema = StructType(
        [docs.schema["id"], *StructType.fromDDL("source string, part string, before long, doc_tokens long, ids binary").fields]
    )
    names = schema.fieldNames()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(path)
        made, close = {}, np.array([end_id], "<u4").tobytes()
        for batch in small_batches(batches):
            sources = batch.column(1).to_pylist()
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            ids = [b"".join(map(known.__getitem__, (t or b"").split())) + close for t in texts]
            before = []
            for key, own in zip(zip(batch.column(3).to_pylist(), sources, strict=True), ids, strict=True):
                before.append(made.get(key, 0))
                made[key] = before[-1] + len(own) // 4
            counts = pa.array([len(own) // 4 for own in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3), pa.array(before, pa.int64()), counts, pa.array(ids, pa.binary())], names
            )

    return materialise(docs.select("id", "source", "text", "part").mapInArrow(encode, schema), "tokens")


class WindowPlan(NamedTuple):
    """How many tokens each queue has given when a window begins.

    Phase p begins at window ``first[p]``, when the queues up to q have given
    ``given[p, q]`` tokens, and adds ``share[p, q] / parts[p]`` of a window's
    tokens from these queues for each window.
    """

    length: int
    windows: int
    first: np.ndarray
    parts: np.ndarray
    given: np.ndarray
    share: np.ndarray

    def until(self, queue: np.ndarray, window: np.ndarray) -> np.ndarray:
        """Tokens that the queues up to ``queue`` have given before ``window``; -1 stands for no queue."""
        p = np.searchsorted(self.first, window, "right") - 1
        steady = (window - self.first[p]) * self.length * self.share[p, queue] + self.parts[p] // 2
        return np.where(queue < 0, 0, self.given[p, queue] + steady // self.parts[p])

    def served(self, queue: np.ndarray, window: np.ndarray) -> np.ndarray:
        return self.until(queue, window) - self.until(queue - 1, window)


def plan_windows(tokens: list[int], length: int, targets: list[float] | None = None) -> WindowPlan:
    """Deficit round-robin over queues of ``tokens`` each, in closed form.

    Every window takes from each queue its target share of ``length`` tokens. The
    fraction of a token that a queue is owed is its deficit, which carries over
    to later windows. ``targets`` weigh the queues; by default these are what is
    left in them, so that all last to the end. When a queue runs dry, the others
    fill the windows in proportion. Only the last window may be short.
    """
    left, window, phases = list(tokens), 0, []
    while sum(left):
        given = np.cumsum([a - b for a, b in zip(tokens, left, strict=True)])
        weights = {q: float(targets[q] if targets else n) for q, n in enumerate(left) if n}
        # at least a token a window for each, so that no queue ever takes back
        token, whole = -(-PARTS // length), sum(weights.values())
        shares = {q: token for q, w in weights.items() if w * PARTS < whole * token}
        shares |= whole_shares({q: w for q, w in weights.items() if q not in shares}, PARTS - len(shares) * token)
        share = [shares.get(q, 0) for q in range(len(left))]
        steady = min((left[q] - 1) * PARTS // (share[q] * length) for q in shares)
        if steady > 0:
            phases.append((window, PARTS, given, np.cumsum(share)))
            count = steady
        else:  # some queue ends here: one window, filled token by token
            take = [min(n, share[q] * length // PARTS + 2 * (n <= share[q] * length // PARTS + 2)) for q, n in enumerate(left)]
            for q in sorted(range(len(left)), key=lambda q: take[q] - left[q]):
                take[q] = max(0, min(left[q], take[q] + length - sum(take)))
            phases.append((window, length, given, np.cumsum(take)))
            count = 1
        plan = WindowPlan(length, 0, *(np.array(x, np.int64) for x in zip(*phases, strict=True)))
        window += count
        queues = np.arange(len(left))
        left = [int(t - s) for t, s in zip(tokens, plan.served(queues, np.full(len(left), window)), strict=True)]
    first, parts, given, share = zip(*phases, strict=True) if phases else ([0], [1], [[0]], [[0]])
    return WindowPlan(length, window, *(np.array(x, np.int64) for x in (first, parts, given, share)))


def pieces(plan: WindowPlan, queue: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut documents at window boundaries: (document, window, first token in the queue, tokens, offset in the window)."""

    def window_of(token: np.ndarray) -> np.ndarray:
        low, high = np.zeros(len(token), np.int64), np.full(len(token), max(0, plan.windows - 1))
        while (low < high).any():
            middle = (low + high) // 2
            later = plan.served(queue, middle + 1) <= token
            low, high = np.where(later, middle + 1, low), np.where(later, high, middle)
        return low

    first, last = window_of(start), window_of(start + size - 1)
    doc = np.repeat(np.arange(len(queue)), last - first + 1)
    window = np.arange(len(doc)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1) + first[doc]
    own = queue[doc]
    opens = plan.served(own, window)
    begin, end = np.maximum(start[doc], opens), np.minimum((start + size)[doc], plan.served(own, window + 1))
    offset = plan.until(own - 1, window + 1) - plan.until(own - 1, window) + begin - opens
    real = end > begin
    return tuple(x[real] for x in (doc, window, begin, end - begin, offset))


class Turns(NamedTuple):
    """Sources that share a queue: each gives its piece once in every round of ``plan``, one after the other."""

    sources: list[str]
    plan: WindowPlan


def take_turns(tokens: dict[str, int], targets: dict[str, float], length: int) -> list[Turns]:
    """The queues of a window of ``length`` tokens.

    A source whose target is at least :data:`LEAST_PIECE` tokens a window has a
    queue of its own. Smaller ones share queues with others of like size, which
    have rounds of 2, 4, 8 ... windows: long enough that each is owed a piece of
    that size, and less than twice as much. So a source is never further from its
    target than by one such piece.
    """
    whole = sum(targets.values())
    alike: defaultdict[int, list[str]] = defaultdict(list)
    for source in sorted(tokens):
        owed = length * targets[source] / whole
        alike[max(0, math.ceil(math.log2(LEAST_PIECE / owed)))].append(source)
    queues = []
    for doublings, sources in sorted(alike.items()):
        for own in batched(sources, TURNS if doublings else 1):
            round_length = round(sum(length * targets[s] / whole for s in own) * 2**doublings)
            queues.append(Turns(list(own), plan_windows([tokens[s] for s in own], max(round_length, len(own)), [targets[s] for s in own])))
    return queues


def place_tokens(
    top: WindowPlan, queues: list[Turns], queue: np.ndarray, member: np.ndarray, begin: np.ndarray, size: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Cut documents into pieces of windows: (document, its tokens before the piece, tokens, window, offset there).

    A document's tokens begin at ``begin`` among those of its source, which is the ``member`` of a ``queue``.
    """
    parts = []
    for q in np.unique(queue).tolist():
        own = np.flatnonzero(queue == q)
        turns = queues[q].plan
        doc, turn, first, n, offset = pieces(turns, member[own], begin[own], size[own])
        parts.append((own[doc], first - begin[own][doc], turn * turns.length + offset, n, np.full(len(doc), q)))
    doc, before, place, n, own = (np.concatenate(c) for c in zip(*parts, strict=True))
    part, window, first, n, offset = pieces(top, own, place, n)
    return doc[part], before[part] + first - place[part], n, window, offset


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    row_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    length: int = 4096,
    end_id: int = 2,
    targets: dict[str, float] | None = None,
) -> DataFrame:
    """Cut the documents' tokens into pieces that fill windows of ``length`` tokens without gaps.

    Returns a row for each piece: ``row_id``, ``start`` (the document's tokens
    before it), ``length``, ``sequence_id``, ``offset`` in that sequence,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit). Every window takes
    its tokens from all sources in proportion to ``targets``, by default to their
    sizes. Sources that are owed less than :data:`LEAST_PIECE` tokens a window
    carry their deficit over several windows until it amounts to such a piece.
    Sources missing from ``targets`` get the least of the targets. Within a
    source, documents follow in the order in which they are stored.

    Null texts are empty documents, of one token; null sources are the source
    ''. Rows that repeat an id are packed each. The driver holds a row for each source.
    """
    part = fresh_name(docs, "part")
    named = with_part(docs, part).select(F.col(row_id).alias("id"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"), F.col(text).alias("text"), F.col(part).alias("part"))
    tokens = tokenise(named, tokenizer_path, end_id)
    made = tokens.groupBy("source", "part").agg(F.sum("doc_tokens").alias("n"))
    by_task = materialise(
        made.withColumn("earlier", F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n")), "part-tokens"
    )
    sizes = {r.source: r.n for r in by_task.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    weights = {s: targets.get(s, min(targets.values())) for s in sizes} if targets else dict(sizes)
    queues = take_turns(sizes, weights, length)
    top = plan_windows([sum(sizes[s] for s in q.sources) for q in queues], length, [sum(weights[s] for s in q.sources) for q in queues])
    plan = docs.sparkSession.sparkContext.broadcast((top, queues))
    members = [(s, q, k) for q, turns in enumerate(queues) for k, s in enumerate(turns.sources)]
    numbers = docs.sparkSession.createDataFrame(members, "source string, queue long, member long")
    starts = materialise(by_task.join(numbers, "source").select("source", "part", "queue", "member", "earlier"), "queue-starts")
    positioned = tokens.join(starts, ["source", "part"]).select(
        "id", "doc_tokens", "ids", "queue", "member", (F.col("earlier") + F.col("before")).alias("begin")
    )
    out = StructType(
        [
            StructField(row_id, docs.schema[row_id].dataType),
            *StructType.fromDDL("start long, length long, sequence_id long, offset long, doc_tokens long, ids binary").fields,
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            queue, member, begin, size = (batch.column(k).to_numpy() for k in ("queue", "member", "begin", "doc_tokens"))
            doc, start, n, window, offset = place_tokens(*plan.value, queue, member, begin, size)
            ids = batch.column("ids").to_pylist()
            own = [ids[d][4 * a : 4 * (a + k)] for d, a, k in zip(doc.tolist(), start.tolist(), n.tolist(), strict=True)]
            columns = [batch.column("id").take(pa.array(doc)), *map(pa.array, (start, n, window, offset, size[doc])), pa.array(own, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, out.fieldNames())

    return positioned.mapInArrow(cut, out)


def document_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, each piece with a checksum of its ids.

    ``tokenizer_dir`` holds the tokenizer's file; by default the environment's TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(load(spark, tables_dir, "documents"), path)
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
