"""Words, lines and shingles of Arrow text batches as numpy arrays.

Texts are handled as UTF-8 bytes.  A word is a maximal run of bytes other than
space and the control characters tab to carriage return.  Segments are compared
by 64-bit hashes: two different segments agree with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from heliotel.session import work_folder

# Bounds the working memory of a task, about thirty times as much; results do not depend on it.
PIECE_BYTES = 1 << 18
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_GOLDEN = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers one to one, so that any of their bits can serve as a hash."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_GOLDEN))
_BASE = np.uint64(0xD6E8FEB86659FD93)


def powers(n: int) -> np.ndarray:
    """The first n powers of an odd 64-bit base, modulo 2**64."""
    out = np.full(n, _BASE, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = powers(4096)


def text_pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cuts batches into row slices of about ``limit`` text bytes.

    Yields (rows, bytes of all their texts, offsets of the texts in them); a null
    text counts as empty.  One text longer than the limit is a slice of its own.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        sizes = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
        lo = 0
        while lo < len(texts):
            hi = max(lo + 1, int(np.searchsorted(sizes, sizes[lo] + limit, side="right")) - 1)
            hi = min(hi, len(texts))
            yield batch.slice(lo, hi - lo), data[sizes[lo]:sizes[hi]], sizes[lo:hi + 1] - sizes[lo]
            lo = hi


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of the text it stands in."""
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = inside[begins]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, side="right") - 1


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range [start, end); ranges are given in ascending order."""
    out = np.zeros(len(starts), dtype=np.uint64)
    sizes = ends - starts
    used = np.flatnonzero(sizes > 0)
    totals = np.concatenate([[0], np.cumsum(sizes[used])])
    lo = 0
    while lo < len(used):
        hi = max(lo + 1, int(np.searchsorted(totals, totals[lo] + PIECE_BYTES, side="right")) - 1)
        part, cuts = used[lo:hi], totals[lo:hi] - totals[lo]
        place = np.arange(totals[hi] - totals[lo]) - np.repeat(cuts, sizes[part])
        longest = int(sizes[part].max())
        scale = _POWERS if longest <= len(_POWERS) else powers(longest)
        values = _BYTE[data[place + np.repeat(starts[part], sizes[part])]] * scale[place]
        out[part] = np.add.reduceat(values, cuts)
        lo = hi
    return mix64(out + sizes.astype(np.uint64) * np.uint64(_GOLDEN))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes, in order."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * _BASE + words[k:k + n]
    return mix64(total + np.uint64(size))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its shingles of ``size`` words, A-Z lower-cased.

    A text with fewer words has its whole word sequence as one shingle; one
    without words has none.
    """
    lower = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends, _ = word_bounds(lower, offsets)
    words = segment_hashes(lower, starts, ends)
    windows = window_hashes(words, size)
    cuts = np.searchsorted(starts, offsets)
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a >= size:
            yield np.unique(windows[a:b - size + 1])
        elif b > a:
            yield window_hashes(words[a:b], int(b - a))
        else:
            yield words[:0]


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes a result to the shared checkpoint folder and reads it back.

    What follows then starts from files that survive the loss of any executor,
    instead of computing the result again.  Nothing needs the shuffle files of the
    write any more, so they go at once: a long job holds those of one step only.
    """
    spark: SparkSession = df.sparkSession
    path = work_folder(spark, purpose)
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
