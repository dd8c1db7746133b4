"""Removes long passages that occur more than once in a corpus, byte for byte.

A passage counts from ``length`` bytes on.  Comparing the text at every byte would take
a row per byte, so positions are sampled by content: the least hash among the half-length
strings of a window is its anchor, and equal windows have equal anchors.  Neighbouring
windows with the same anchor form a unit, about one for every 100 bytes.

1. Units whose anchor occurs once hold no repeated window and are dropped.
2. Units with equal text are repeated as a whole.
3. Where one anchor has units of different text, a passage may end inside them.  One of
   each text is compared window by window, after a first look at what groups of
   neighbouring windows have in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotel.llm.texts import mix64, powers, stored, text_pieces

LENGTH = 400
_CUT = 1 << 19
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTES = mix64(np.arange(257, 513, dtype=np.uint64))


@lru_cache(maxsize=1)
def _scales() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base, and of its inverse, modulo 2**64."""
    up = powers(2 * _CUT)
    inverse = np.full(len(up), pow(int(up[1]), -1, 1 << 64), dtype=np.uint64)
    inverse[0] = 1
    return up, np.cumprod(inverse, dtype=np.uint64)


def part_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out, (up, down) = np.empty(n, dtype=np.uint64), _scales()
    for lo in range(0, n, _CUT):
        part = data[lo:min(lo + _CUT, n) + size - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[part] * up[:len(part)], dtype=np.uint64)])
        out[lo:lo + _CUT] = (sums[size:] - sums[:-size]) * down[:len(sums) - size]
    return mix64(out)


def window_hash(parts: np.ndarray, at: np.ndarray, half: int) -> np.ndarray:
    """Hash of the window of two halves that starts at each given position."""
    return mix64(parts[at] * _FACTOR + parts[at + half])


def anchors(parts: np.ndarray, size: int) -> np.ndarray:
    """For each run of ``size`` positions, the first that has the least hash (by its upper 40 bits)."""
    n = len(parts) - size + 1
    low = np.uint64((1 << 24) - 1)
    keys = np.full(-(-len(parts) // size) * size, np.iinfo(np.uint64).max)
    keys[:len(parts)] = parts & ~low | np.arange(len(parts), dtype=np.uint64) & low
    blocks = keys.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return (np.minimum(behind[:n], ahead[size - 1:size - 1 + n]) & low).astype(np.int64)


def cut_texts(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(row, place in its text, bytes, offsets): many short texts at once, or one stretch of a long one.

    Stretches overlap, so that each window of a text starts in exactly one of them.
    """
    if len(offsets) > 2 or len(data) <= 4 * _CUT:
        yield 0, 0, data, offsets
    else:
        for lo in range(0, len(data) - length + 1, _CUT):
            part = data[lo:lo + _CUT + length - 1]
            yield 0, lo, part, np.array([0, len(part)])


def text_units(docs: DataFrame, length: int) -> DataFrame:
    """Units of all texts: doc_id, at (first window), lead (from there to the anchor), n (windows), anchor, content (hashes)."""
    half = length // 2

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole, all_offsets in text_pieces(batches):
            for row, place, data, offsets in cut_texts(whole, all_offsets, length):
                if len(data) < length:
                    continue
                parts = part_hashes(data, half)
                anchor = anchors(parts, half + 1)
                doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
                inside = np.arange(len(anchor)) + length <= offsets[doc + 1]
                changed = np.ones(len(anchor), dtype=bool)
                changed[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
                starts = np.flatnonzero(changed & inside)
                stops = np.flatnonzero(inside & np.append(changed[1:] | ~inside[1:], True)) + 1
                # Three halves cover the text of a unit, from its first window to its last.
                last = stops - 1 + half
                content = mix64((parts[starts] * _FACTOR + parts[np.minimum(starts + half, last)]) * _FACTOR
                                + parts[last] + (stops - starts).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(doc[starts] + row)), pa.array(starts - offsets[doc[starts]] + place),
                     pa.array(anchor[starts] - starts), pa.array(stops - starts, pa.int64()), pa.array(parts[anchor[starts]].view(np.int64)),
                     pa.array(content.view(np.int64))], ["doc_id", "at", "lead", "n", "anchor", "content"])

    return docs.select("doc_id", "text").mapInArrow(found, "doc_id bigint, at bigint, lead bigint, n bigint, anchor bigint, content bigint")


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """Runs of windows that occur elsewhere too: doc_id, at (start of the first window), n."""
    half = length // 2
    units = stored(text_units(docs, length), "text-units")
    # Kept apart from the join, which can then split an anchor that very many units have.
    common = stored(units.groupBy("anchor").count().where("count > 1").select("anchor"), "common-anchors")
    shared = stored(units.join(common, "anchor", "left_semi"), "shared-units")
    contents = stored(shared.groupBy("anchor", "content").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "at", "lead", "n")).alias("u")), "unit-contents")
    whole = shared.join(contents.where("times > 1").select("anchor", "content"), ["anchor", "content"], "left_semi") \
        .select("doc_id", "at", "n")
    open_ = contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.min("times").alias("least")) \
        .where("contents > 1 and least = 1").select("anchor")
    asked = (contents.join(open_, "anchor", "left_semi").select("u.*", (F.col("times") == 1).alias("single"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("at", "lead", "n", "single")).alias("units")))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_pieces(batches):
            lists = batch.column("units")
            rows = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            at, lead, n, single = (pc.struct_field(lists.flatten(), k).to_numpy(zero_copy_only=False)
                                   for k in ("at", "lead", "n", "single"))
            order = np.argsort(at + offsets[rows], kind="stable")
            begins = (at + offsets[rows])[order]
            for lo in range(0, len(data), 4 * _CUT):
                mine = order[slice(*np.searchsorted(begins, [lo, lo + 4 * _CUT]))]
                if not len(mine):
                    continue
                parts = part_hashes(data[lo:lo + 4 * _CUT + 2 * length], half)
                of = np.repeat(mine, n[mine])
                each = np.arange(len(of)) - np.repeat(np.cumsum(n[mine]) - n[mine], n[mine])
                place = each + (at + offsets[rows])[of] - lo
                # Windows whose anchor lies equally far in, to within a step, share the text around it.
                steps = -(-(lead[of] - each) // step)
                anchor = place + lead[of] - each
                middle = mix64(parts[anchor - step * np.maximum(steps - 1, 0)] * _FACTOR
                               + parts[anchor + half - step * steps] + steps.astype(np.uint64))
                opens = np.flatnonzero(np.append(True, (np.diff(of) != 0) | (np.diff(steps) != 0)))
                hashes = pa.array(window_hash(parts, place, half).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows[of[opens]])), pa.array(at[of[opens]] + each[opens]),
                     pa.array(single[of[opens]]), pa.array(middle[opens].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.append(opens, len(of)), pa.int32()), hashes)],
                    ["doc_id", "at", "single", "middle", "windows"])

    step = max(1, length // 16)
    groups = stored(docs.select("doc_id", "text").join(asked, "doc_id").mapInArrow(
        opened, "doc_id bigint, at bigint, single boolean, middle bigint, windows array<bigint>"), "window-groups")
    common = stored(groups.groupBy("middle").count().where("count > 1").select("middle"), "common-middles")
    windows = stored(groups.join(common, "middle", "left_semi").select("doc_id", "at", "single", F.posexplode("windows").alias("i", "window"))
                     .select("doc_id", (F.col("at") + F.col("i")).alias("at"), "single", "window"), "windows")
    again = stored(windows.groupBy("window").count().where("count > 1").select("window"), "common-windows")
    parts = windows.where("single").join(again, "window", "left_semi").select("doc_id", "at", F.lit(1).cast("bigint").alias("n"))
    return whole.unionByName(parts)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document without the bytes that lie in a repeated string of ``length`` bytes (an even number).

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept, the remaining bytes joined,
    for each input row.  Every occurrence is removed, the first one too; strings are judged on the
    input and never run across documents.  A null text counts as empty.  Rows that repeat a whole
    document repeat its text.
    """
    runs = repeated_windows(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("runs"))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_pieces(batches):
            rows = []
            for i, runs in enumerate(batch.column("runs")):
                text = data[offsets[i]:offsets[i + 1]]
                edges = np.zeros(len(text) + 1, dtype=np.int64)
                if runs.is_valid:
                    at, n = (pc.struct_field(runs.values, k).to_numpy() for k in ("at", "n"))
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + n - 1 + length, -1)
                gone = np.cumsum(edges)[:-1] > 0
                rows.append((len(text), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), text[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.select("doc_id", "text").join(runs, "doc_id", "left").mapInArrow(
        cleaned, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats text found elsewhere, with a digest of what remains."""
    return without_repeats(spark.read.parquet(f"{folder}/documents.parquet")).withColumn(
        "kept_sha256", F.sha2("kept", 256)).drop("kept")
