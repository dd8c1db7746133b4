"""Groups near copies by SimHash fingerprints that differ in few bits, compared exactly in tiles.

Every distinct fingerprint is filed under several sets of its bits, chosen so that two fingerprints
within the radius agree on at least one set.  The fingerprints of one file are cut into tiles in order
of their number of ones.  Tiles whose numbers differ by more than the radius are never paired; for
the others, all pairs are compared at once by exclusive-or and bit counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotel.llm.components import components
from heliotel.llm.texts import stored

SHINGLE_WORDS, SEED, RADIUS = 4, 42, 4
TILE = 2048
# Long texts are read in pieces of about so many bytes that end between words.
PIECE = re.compile(rb"(?s).{1,1048576}[^\x20\x09-\x0D]*")


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> bytes:
    """The eight bytes whose bits are set in over half of the text's shingle hashes."""
    ones, total, carried, n_words = np.zeros(64, dtype=np.int64), 0, [], 0
    for piece in PIECE.finditer(text):
        found = piece[0].lower().split()
        n_words += len(found)
        found = carried + found
        ends = np.cumsum([len(w) + 1 for w in found], dtype=np.int64).tolist()
        joined, hashed = b" ".join(found), xxhash.xxh64_digest
        hashes = [hashed(joined[a:b - 1], SEED) for a, b in zip([0, *ends], ends[words - 1:])]
        carried = found[-(words - 1):]
        total += len(hashes)
        ones += np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    if 0 < n_words < words:
        return xxhash.xxh64_digest(b" ".join(carried), SEED)
    return np.packbits(2 * ones > total).tobytes()


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed integer) of each text; a text without words has zero."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1).cast(pa.large_binary()), b"")
            prints = np.frombuffer(b"".join(fingerprint(t.as_py(), words) for t in texts), dtype=">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id bigint, print bigint")


def bit_sets(radius: int, n: int) -> list[int]:
    """Masks of bits on one of which any two fingerprints within the radius agree.

    The bits are cut into more blocks than can differ.  With more fingerprints, more blocks must
    agree at once, so that files stay small; no pair is lost either way.
    """
    for agreeing in range(1, 5):
        blocks = radius + agreeing
        if n >> (64 * agreeing // blocks) <= 2 * TILE:
            break
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    return [signed(sum(chosen)) for chosen in combinations(masks, agreeing)]


def tiles(prints: DataFrame, radius: int, tile: int) -> DataFrame:
    """The stored tiles: tile_id, the file (mask, bits), fewest and most ones, and the fingerprints."""
    n = prints.count()
    filed = prints.select("print", F.bit_count("print").alias("ones"), F.posexplode(F.array(*(
        F.col("print").bitwiseAND(F.lit(m)) for m in bit_sets(radius, n)))).alias("mask", "bits"))
    before = Window.partitionBy("mask", "bits").orderBy("ones").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (filed.groupBy("mask", "bits", "ones").agg(F.count("*").alias("n"))
             .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    part = F.expr(f"(before div {tile}) + pmod(xxhash64(print), ceil(n / {tile}))")
    return stored(filed.join(sizes, ["mask", "bits", "ones"]).groupBy("mask", "bits", part.alias("part")).agg(
        F.min("ones").alias("least"), F.max("ones").alias("most"), F.collect_list("print").alias("prints"))
        .withColumn("tile_id", F.struct("mask", "bits", "part")), "tiles")


def close_pairs(x: np.ndarray, y: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles which a chain of close pairs connects.

    At most one link per fingerprint is returned, however many pairs are close.
    """
    rows = max(1, (1 << 20) // len(y))
    found = [np.nonzero(np.bitwise_count(x[i:i + rows, None] ^ y[None]) <= radius) for i in range(0, len(x), rows)]
    a = np.concatenate([f[0] + i * rows for i, f in enumerate(found)])
    b = np.concatenate([f[1] for f in found]) + len(x)
    both = np.concatenate([x, y])
    least = np.arange(len(both))
    while True:
        lower = least.copy()
        np.minimum.at(lower, a, least[b])
        np.minimum.at(lower, b, lower[a])
        lower = lower[lower]
        if (lower == least).all():
            moved = np.flatnonzero(both != both[least])
            return both[moved], both[least[moved]]
        least = lower


def links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect all that close pairs connect."""
    filed = tiles(prints, radius, tile)
    outline = filed.select("tile_id", "least", "most")
    x, y = outline.alias("x"), outline.alias("y")
    # Pairs are planned from the outlines; the fingerprints join them afterwards, spread over all tasks.
    pairs = x.join(y, F.expr(
        "x.tile_id.mask = y.tile_id.mask and x.tile_id.bits = y.tile_id.bits and x.tile_id.part <= y.tile_id.part "
        f"and y.least - x.most <= {radius} and x.least - y.most <= {radius}")).select(
        F.col("x.tile_id").alias("a"), F.col("y.tile_id").alias("b"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column("x"), batch.column("y")):
                if len(x) * len(y) > 1:
                    a, b = close_pairs(*(np.asarray(v.values).view(np.uint64) for v in (x, y)), radius)
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    side = lambda place, name: filed.select(F.col("tile_id").alias(place), F.col("prints").alias(name))
    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").select("x", "y").mapInArrow(
        compared, "a bigint, b bigint").distinct()


def simhash_groups(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Groups documents whose fingerprints are linked by differences of at most ``radius`` bits.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id
    reachable by links, for each input row, repeated rows included.  Case of A-Z is ignored.  A text with
    fewer words than a shingle has its word sequence as its only one.  Null, empty and blank texts have the
    fingerprint zero, which links like any other.  Rows without doc_id join a group but don't name one.
    """
    signed = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(signed.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    joined = components(links(distinct.select("print"), radius))
    named = distinct.join(joined, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("component", "print").alias("component"))
    groups = named.join(named.groupBy("component").agg(F.min("least").alias("component_id")), "component")
    return signed.join(groups.select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same fingerprint, a coarse and cheap view of near copies."""
    return simhash_groups(spark.read.parquet(f"{folder}/documents.parquet"))
