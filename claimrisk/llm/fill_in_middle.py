"""Fill-in-the-middle training texts: a document cut in three, its middle moved to the end."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from claimrisk.llm.characters import small_batches
from claimrisk.llm.storage import fresh_name, load

#: Units that a cut never splits: runs of ASCII letters, and any other character. The group keeps every repetition.
UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")
FIELDS = "n long, form string, prefix_chars long, middle_chars long, output string"


class Marks(NamedTuple):
    """What stands before the prefix, the suffix and the middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def rearrange(text: str, draws: list[int], plain_from: int, spm_below: int, marks: Marks) -> tuple[int, str, int | None, int | None, str]:
    """(units, form, characters of the prefix, of the middle, output) of one text by four random numbers."""
    ends = [0, *UNITS.fullmatch(text).ends(1)]
    n = len(ends) - 1
    if not text or any(m in text for m in marks) or draws[2] % 100 >= plain_from:
        return n, "plain", None, None, text
    first, last = sorted((ends[draws[0] % (n + 1)], ends[draws[1] % (n + 1)]))
    prefix, middle, suffix = marks.prefix + text[:first], marks.middle + text[first:last], marks.suffix + text[last:]
    if draws[3] % 100 < spm_below:
        return n, "spm", first, last - first, suffix + prefix + middle
    return n, "psm", first, last - first, prefix + suffix + middle


def fill_in_middle(
    docs: DataFrame,
    into: str,
    row_id: str = "doc_id",
    text: str = "text",
    seed: int = 1,
    plain_from: int = 90,
    spm_below: int = 20,
    marks: Marks = Marks(),
) -> DataFrame:
    """``docs`` plus a struct ``into``: ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output``.

    A text is cut before and after a random run of its units. ``psm`` puts the
    parts as prefix, suffix, middle; ``spm`` as suffix, prefix, middle, each part
    after its mark. The random numbers come from ``seed`` and the row's id, so
    rows that repeat an id are cut alike and a rerun gives the same result. Of
    100 texts, those with a draw from ``plain_from`` on stay ``plain``, as do empty
    ones and those that contain a mark; ``spm_below`` in 100 of the others are ``spm``.

    Null texts count as empty, a null id as ''. Other columns pass through.
    """
    digest = fresh_name(docs, "digest")
    drawn = docs.withColumn(digest, F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(row_id).cast("string"), F.lit(""))), 256))
    result = T.StructType.fromDDL(FIELDS)
    fields = list(to_arrow_schema(result))

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for own, hashed in zip(batch.column(text).to_pylist(), batch.column(digest).to_pylist(), strict=True):
                draws = [int(hashed[k : k + 8], 16) for k in range(0, 32, 8)]
                rows.append(rearrange(own or "", draws, plain_from, spm_below, marks))
            columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
            struct = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], fields=fields)
            kept = batch.drop_columns([digest])
            yield pa.RecordBatch.from_arrays([*kept.columns, struct], [*kept.schema.names, into])

    return drawn.mapInArrow(results, T.StructType([*docs.schema.fields, T.StructField(into, result)]))


def restored_text(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that :func:`fill_in_middle` was given, from its output and form alone."""

    def before(part: Column, mark: str) -> Column:
        return F.substring_index(part, mark, 1)

    def after(part: Column, mark: str) -> Column:
        return F.substring_index(part, mark, -1)

    middle = after(output, marks.middle)
    outer = before(output, marks.middle)
    psm = F.concat(after(before(outer, marks.suffix), marks.prefix), middle, after(outer, marks.suffix))
    spm = F.concat(after(outer, marks.prefix), middle, after(before(outer, marks.prefix), marks.suffix))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def document_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut and put together again, with checksums of the output and of the text restored from it."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    cut = fill_in_middle(docs, "fim").select("doc_id", "fim.*")
    restored = restored_text(F.col("output"), F.col("form"))
    return cut.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
