"""WARC archives: writing records as gzip members, and a splittable reader."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimrisk.llm.characters import small_batches
from claimrisk.llm.storage import load, materialise
from claimrisk.session import new_work_dir

MAGIC = b"\x1f\x8b\x08"
READ = 1 << 20
RECORD = (
    "archive string, position long, record_id string, record_type string, target_uri string, refers_to string,"
    " payload_digest string, payload_length long, payload binary"
)


def _shared(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a file that executors share."""
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One record; a revisit has the response's HTTP header, which states the full payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": " ".join((uri or "").split()),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        head |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v) + "\r\n"
    return text.encode() + block + b"\r\n\r\n"


def write_warc(records: DataFrame, name: str) -> DataFrame:
    """Write ``records`` (record_id, target_uri, payload, refers_to) as one archive for each task.

    Returns the list of archives (``archive``, ``bytes``), itself written out.
    A task that runs twice writes two files, but only the one whose task was
    committed is listed, so lost executors neither lose nor repeat records.
    A null payload is empty; null addresses are left out.
    """
    folder = new_work_dir(records.sparkSession, name)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        store, path = _shared(uri)
        store.create_dir(path.rpartition("/")[0])
        with store.open_output_stream(path, compression=None) as out:
            for batch in small_batches(batches):
                for row in batch.to_pylist():
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    record = _record(row["record_id"], row["target_uri"], row["payload"] or b"", row["refers_to"])
                    out.write(packer.compress(record) + packer.flush())
        yield pa.RecordBatch.from_arrays([pa.array([uri]), pa.array([store.get_file_info(path).size], pa.int64())], ["archive", "bytes"])

    columns = records.select("record_id", "target_uri", "payload", "refers_to")
    return materialise(columns.mapInArrow(write, "archive string, bytes long"), f"{name}-list")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives of a folder, as ``read_warc`` takes them."""
    return spark.read.format("binaryFile").load(folder).select(F.col("path").alias("archive"), F.col("length").alias("bytes"))


def _member(file: BinaryIO, start: int) -> tuple[bytes, int] | None:
    """Content of the gzip member at ``start`` and the position after it; None if no whole WARC record begins there."""
    file.seek(start)
    unpacker, parts, read = zlib.decompressobj(31), [], 0
    try:
        while not unpacker.eof:
            data = file.read(READ if parts else 1 << 14)
            if not data:
                return None
            read += len(data)
            parts.append(unpacker.decompress(data))
            if parts[0][:7] != b"WARC/1.":
                return None
    except zlib.error:
        return None
    return b"".join(parts), start + read - len(unpacker.unused_data)


def scan_range(file: BinaryIO, start: int, stop: int) -> Iterator[tuple[int, int, bytes]]:
    """(position, position after it, record) of each record that begins from ``start`` to before ``stop``.

    The first is found by looking for gzip's magic bytes, which may also occur
    in compressed data: a candidate counts if a WARC header decodes from it.
    After that, each record begins where the last one ended.
    """
    at = start
    while at < stop:
        found = _member(file, at)
        if found:
            yield at, found[1], found[0]
            at = found[1]
            continue
        at += 1
        while at < stop:  # windows overlap, since the magic bytes may lie across their edge
            file.seek(at)
            window = file.read(min(READ, stop - at) + len(MAGIC) - 1)
            hit = window.find(MAGIC)
            if hit >= 0:
                at += hit
                break
            at += max(1, len(window) - len(MAGIC) + 1)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _parsed(archive: str, position: int, record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    block = rest[: int(fields.get("content-length") or 0)]
    kind = fields.get("warc-type")
    http, _, payload = block.partition(b"\r\n\r\n") if kind in ("response", "revisit") else (b"", b"", block)
    whole = kind != "revisit"
    return {
        "archive": archive,
        "position": position,
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": kind,
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": _sha1(payload) if whole else fields.get("warc-payload-digest", "").removeprefix("sha1:"),
        "payload_length": len(payload) if whole else int(_headers(http).get("content-length") or 0),
        "payload": payload if whole else None,
    }


def _past_records(ranges: DataFrame, name: str = "archive-ranges") -> DataFrame:
    """``ranges`` with each ``begin`` moved behind the records that begin in earlier ranges of the archive.

    Whatever looks like a record inside another one ends before that one does, so
    the greatest end seen so far is always the end of a real record.
    """

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = []
            for row in batch.to_pylist():
                store, path = _shared(row["archive"])
                with store.open_input_file(path) as file:
                    ends.append(max((end for _, end, _ in scan_range(file, row["begin"], row["stop"])), default=0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends, pa.int64())], [*batch.schema.names, "reach"])

    reached = materialise(ranges.mapInArrow(reach, "archive string, begin long, stop long, reach long"), name)
    earlier = Window.partitionBy("archive").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest("begin", F.max("reach").over(earlier))
    return reached.select("archive", begin.alias("begin"), "stop").where("begin < stop")


def read_warc(archives: DataFrame, split_bytes: int = 8 << 20, max_tasks: int = 20_000, nested: bool = True) -> DataFrame:
    """The records of ``archives`` (archive, bytes), one row each.

    Each archive is cut into ranges of ``split_bytes``, which up to ``max_tasks``
    tasks read apart from each other; a record belongs to the range that it begins in. Digest
    and length are those of the full payload: computed for stored payloads,
    taken from the headers for revisits, whose payload is null.

    A record may hold another archive as it is, whose records a range that begins
    there would take for its own. So a first pass finds where records end. Without
    ``nested`` it is left out, for archives known to hold no such record.
    """
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long")))
    ranges = archives.filter("bytes > 0").select("archive", "bytes", start.alias("begin"))
    ranges = ranges.select("archive", "begin", F.least(F.col("begin") + split_bytes, "bytes").alias("stop"))

    schema = to_arrow_schema(StructType.fromDDL(RECORD))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _shared(row["archive"])
                with store.open_input_file(path) as file:
                    rows, size = [], 0
                    for position, _, record in scan_range(file, row["begin"], row["stop"]):
                        rows.append(_parsed(row["archive"], position, record))
                        size += len(record)
                        if size > 8 * READ:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # a stated number of tasks: ranges are tiny rows, which Spark would otherwise put in one task
    tasks = min(max(1, ranges.count()), max_tasks)
    if nested:
        ranges = _past_records(ranges.repartition(tasks, "archive", "begin"))
    return ranges.repartition(tasks, "archive", "begin").mapInArrow(read, RECORD)


def _page_urn(page_id: str) -> Column:
    return F.concat(F.lit("urn:page:"), F.col(page_id).cast("string"))


def _urn_page(urn: str) -> Column:
    return F.nullif(F.regexp_replace(urn, "^urn:page:", ""), F.lit("")).cast("long")


def archive_pages(pages: DataFrame, name: str, min_revisit_bytes: int = 0, salts: int = 16) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC archives and return their list.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with
    the smallest page_id is stored as response and the others revisit it. Pages
    with a null page_id are responses. Rows that repeat the smallest page_id
    are responses as well.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"), F.xxhash64(payload).alias("hash")
    )
    shared = (
        rows.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest", "hash")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .filter("n > 1")
        # copies of a payload that many pages share are spread over several tasks
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        .drop("n")
    )
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(salts)).cast("int"))
    joined = salted.join(shared, ["digest", "hash", "salt"], "left")
    return write_warc(
        joined.select(
            F.coalesce(_page_urn("page_id"), F.lit("urn:page:")).alias("record_id"),
            F.col("url").alias("target_uri"),
            "payload",
            F.when(F.col("first_id") != F.col("page_id"), _page_urn("first_id")).alias("refers_to"),
        ),
        name,
    )


def page_archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and state each record's payload and kind."""
    # pages are UTF-8 text, in which the bytes that begin a gzip member can't occur
    records = read_warc(archive_pages(load(spark, tables_dir, "pages"), "page-archive"), nested=False)
    return records.select(
        _urn_page("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        _urn_page("refers_to").alias("refers_to"),
        "archive",
        "position",
    )
