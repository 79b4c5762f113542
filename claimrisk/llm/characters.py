"""Texts as arrays of character codes, in chunks of bounded size, and hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Characters handled at once: bounds the arrays, whatever the length of a text.
CHUNK = 1 << 19


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in slices, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _segments(texts: Iterable[str | None]) -> Iterator[tuple[int, str]]:
    """(text number, part): whole texts, and parts of longer ones, cut at white space where there is any."""
    for i, text in enumerate(texts):
        text = text or ""
        start = 0
        while len(text) - start > CHUNK:
            end = text.rfind(" ", start + 1, start + CHUNK)
            end = end if end > 0 else start + CHUNK
            yield i, text[start:end]
            start = end
        yield i, text[start:]


def code_chunks(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(owner, start, codes) for each chunk: segment k belongs to text ``owner[k]`` and begins at ``start[k]``.

    ``codes`` holds code points; each segment follows a space, and the chunk ends in one.
    """
    owner: list[int] = []
    parts: list[str] = []
    size = 0

    def chunk() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes = np.frombuffer(f" {' '.join(parts)} ".encode("utf-32-le", "surrogatepass"), "<u4")
        ends = np.cumsum([len(p) + 1 for p in parts])
        return np.array(owner), np.concatenate(([0], ends[:-1])), codes

    for i, part in _segments(texts):
        if parts and size + len(part) > CHUNK:
            yield chunk()
            owner, parts, size = [], [], 0
        owner.append(i)
        parts.append(part)
        size += len(part)
    if parts:
        yield chunk()


def word_ngrams(codes: np.ndarray, orders: tuple[int, ...], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(position, bucket) of the n-grams of each order that lie in one word, its bounding spaces included."""
    # ASCII white space other than the blank bounds words too
    codes = np.where((codes >= 9) & (codes <= 13), np.uint32(32), codes)
    spaces = np.cumsum(codes == 32, dtype=np.int32)
    mixed = np.zeros(len(codes), np.uint32)
    with np.errstate(over="ignore"):
        for n in range(1, max(orders) + 1):
            if len(codes) < n:
                return
            mixed = (mixed[: len(codes) - n + 1] ^ codes[n - 1 :]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
            if n not in orders:
                continue
            last = len(codes) - n + 1
            if n == 1:
                at = np.flatnonzero(codes != 32)
            elif n == 2:
                at = np.flatnonzero((codes[:last] != 32) | (codes[1:] != 32))
            else:  # no space strictly inside
                at = np.flatnonzero(spaces[n - 2 : n - 2 + last] == spaces[:last])
            # the order goes into the bucket, so that n-grams of different lengths part
            yield at, ((mixed[at] + np.uint32(n)) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - bits)


def sum_by_text(total: np.ndarray, owner: np.ndarray, start: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
    """Add ``values``, which lie at the sorted positions ``at``, to their texts' cells of ``total``."""
    running = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    cut = np.concatenate((np.searchsorted(at, start), [len(at)]))
    np.add.at(total, owner, running[cut[1:]] - running[cut[:-1]])
