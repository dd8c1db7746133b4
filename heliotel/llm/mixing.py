"""Mixing sources to target weights, in fixed-length blocks of words.

Each source is one long stream of words, cut into blocks of equal length.  A
target says how many words of it the mix takes; a source may be repeated, but
at most ``cap`` times.  Every output shard draws a multinomial number of slots
per source, from the shares that the sources still have open, so the totals are
met exactly.  Slot k of a source is mapped to a block by a pseudorandom
permutation of its block numbers, a new one each time the source starts over;
slots and blocks then meet in a join on the block number.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotel.llm.texts import stored, text_pieces, word_bounds

BLOCK_WORDS = 256
SHARDS = 64
# Documents of one source are numbered in groups of about this many.
GROUP_DOCUMENTS = 500
RUN_SLOTS = 50_000


@dataclass(frozen=True)
class Source:
    name: str | None
    size: int
    target: float


def share_out(sizes: dict[str | None, int], weights: tuple[float, ...] = (3, 1, 2), factor: float = 1.5,
              cap: float = 2.0) -> list[Source]:
    """Targets for each source, in code point order with null last; the weights repeat in that order.

    The sources share ``factor`` times all words by weight.  None gets more than ``cap``
    times its own size: what exceeds that is shared among the others again.
    """
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    targets, left, open_ = {}, factor * sum(sizes.values()), list(names)
    while open_:
        unit = left / sum(weight[n] for n in open_)
        full = [n for n in open_ if unit * weight[n] > cap * sizes[n]]
        if not full:
            targets |= {n: unit * weight[n] for n in open_}
            break
        targets |= {n: cap * sizes[n] for n in full}
        left -= sum(targets[n] for n in full)
        open_ = [n for n in open_ if n not in full]
    return [Source(n, sizes[n], float(targets[n])) for n in names]


def draw_shards(slots: list[int], shards: int, seed: int) -> Iterator[tuple[int, int, int, int]]:
    """(shard, source, first slot of the source, slots): a multinomial draw for each shard.

    The chances follow what each source has left, and the last shard takes the rest.
    """
    rng = np.random.default_rng(seed)
    left, done = np.array(slots, dtype=np.int64), np.zeros(len(slots), dtype=np.int64)
    for shard in range(shards):
        room = math.ceil(left.sum() / (shards - shard))
        drawn = np.zeros_like(left)
        while room > drawn.sum():
            open_ = left - drawn
            drawn += np.minimum(open_, rng.multinomial(room - drawn.sum(), open_ / open_.sum()))
        for source in np.flatnonzero(drawn):
            yield shard, int(source), int(done[source]), int(drawn[source])
        left, done = left - drawn, done + drawn


def slot_table(spark: SparkSession, sources: list[Source], block_words: int, shards: int, seed: int) -> DataFrame:
    """Every slot of the mix: shard, source_no, slot, block, and the words it takes from the block's start."""
    rng = random.Random(seed)
    passes, slots = [], []
    for number, source in enumerate(sources):
        blocks, wanted, first = -(-source.size // block_words), round(source.target), 0
        while wanted > 0 and blocks:
            step = 1
            while blocks > 2 and (step == 1 or math.gcd(step, blocks) > 1):
                step = rng.randrange(2, min(blocks + 1, 1 << 29)) if blocks > 6 else blocks - 1
            shift, short = rng.randrange(blocks), block_words * blocks - source.size
            words = min(wanted, source.size)
            # The last block of the stream is short; slots from its place on are reached earlier.
            place = pow(step, -1, blocks) * (blocks - 1 - shift) % blocks if blocks > 1 else 0
            used = -(-words // block_words)
            if used > place:
                used = -(-(words + short) // block_words)
            rest = words - (used - 1) * block_words + (short if used - 1 > place else 0)
            passes.append((number, first, used, step, shift, blocks, rest))
            first, wanted = first + used, wanted - words
        slots.append(first)
    drawn = spark.createDataFrame(list(draw_shards(slots, shards, seed)),
                                  "shard int, source_no int, first bigint, n bigint")
    runs = drawn.select("shard", "source_no", "first", "n", F.explode(F.expr(f"sequence(0L, n - 1, {RUN_SLOTS}L)")).alias("at"))
    each = runs.select("shard", "source_no", F.explode(F.expr(
        f"sequence(first + at, first + least(at + {RUN_SLOTS}L, n) - 1)")).alias("slot"))
    table = spark.createDataFrame(passes, "source_no int, start bigint, used bigint, step bigint, shift bigint, "
                                          "blocks bigint, rest bigint")
    return each.join(F.broadcast(table), "source_no").where("slot >= start and slot < start + used").select(
        "shard", "source_no", "slot", F.expr("(step * (slot - start) + shift) % blocks").alias("block"),
        F.expr(f"if(slot = start + used - 1, rest, {block_words}L)").alias("words"))


def with_size(docs: DataFrame, text: bool = False) -> DataFrame:
    """doc_id, source and number of words of each document, with its text if asked for."""
    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_pieces(batches):
            counts = np.bincount(word_bounds(data, offsets)[2], minlength=len(offsets) - 1)
            columns = [batch.column("doc_id"), batch.column("source"), pa.array(counts.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns + [batch.column("text")] * text,
                                             ["doc_id", "source", "size"] + ["text"] * text)

    return docs.select("doc_id", "source", "text").mapInArrow(
        sized, "doc_id bigint, source string, size bigint" + ", text string" * text)


@dataclass(frozen=True)
class Mix:
    """The decisions of one mix: its sources with their targets, and its slots."""

    sources: list[Source]
    groups: int
    offsets: DataFrame
    slots: DataFrame
    block_words: int

    def placed(self, sized: DataFrame) -> DataFrame:
        """Adds source_no and ``first``, the place of each document's first word in its source's stream."""
        spark = sized.sparkSession
        numbers = spark.createDataFrame([(i, s.name, s.size, s.target) for i, s in enumerate(self.sources)],
                                        "source_no int, name string, source_size bigint, target double")
        before = (Window.partitionBy("source_no", "part").orderBy("doc_id", "size")
                  .rowsBetween(Window.unboundedPreceding, -1))
        return (sized.withColumn("part", part_of(self.groups))
                .join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("name"))).drop("name")
                .withColumn("inner", F.coalesce(F.sum("size").over(before), F.lit(0)))
                .join(self.offsets, ["source_no", "part"])
                .withColumn("first", F.col("base") + F.col("inner")).drop("part", "base", "inner"))


def part_of(groups: int):
    return F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int")


def plan_mix(sizes: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 7, **shares) -> Mix:
    """Decides a mix from the stored sizes of all documents (doc_id, source, size).

    The driver sees one row per source.  The same rows give the same mix.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sources = share_out({r.source: r["size"] for r in totals}, **shares)
    groups = max(1, sum(r.n for r in totals) // GROUP_DOCUMENTS)
    spark = sizes.sparkSession
    numbers = spark.createDataFrame([(i, s.name) for i, s in enumerate(sources)], "source_no int, name string")
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes.groupBy("source", part_of(groups).alias("part")).agg(F.sum("size").alias("size"))
               .join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("name")))
               .select("source_no", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base")))
    return Mix(sources, groups, offsets, slot_table(spark, sources, block_words, shards, seed), block_words)


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns doc_id, source, size, source_size, target and taken for each input row.  A null
    source is a source of its own; a null or empty text has size 0 and nothing taken.
    """
    sizes = stored(with_size(docs), "document-sizes")
    mix = plan_mix(sizes, **options)
    b = mix.block_words
    placed = mix.placed(sizes)
    pieces = (placed.where("size > 0")
              .withColumn("block", F.explode(F.expr(f"sequence(first div {b}, (first + size - 1) div {b})")))
              .join(mix.slots, ["source_no", "block"])
              .withColumn("got", F.expr(f"least(first + size, block * {b} + words) - greatest(first, block * {b})"))
              .groupBy("source_no", "first", "doc_id").agg(F.sum(F.greatest("got", F.lit(0))).alias("got")))
    taken = F.when(F.col("size") > 0, F.coalesce("got", F.lit(0))).otherwise(0).cast("bigint")
    return (placed.join(pieces, ["source_no", "first", "doc_id"], "left")
            .select("doc_id", "source", "size", "source_size", "target", taken.alias("taken")))


def mixed_blocks(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row for each slot, with the text of its block.

    Returns shard, slot, source, n_words, doc_ids and text; a shard is read in any order.
    Texts of neighbouring documents in a block are parted by a line break.
    """
    mix = plan_mix(stored(with_size(docs), "document-sizes"), **options)
    b = mix.block_words

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_pieces(batches):
            starts, ends, doc = word_bounds(data, offsets)
            own = np.searchsorted(offsets, starts, side="right") - 1
            first = batch.column("first").to_numpy()
            rank = np.arange(len(starts)) - np.searchsorted(starts, offsets[:-1])[own] + first[own]
            opens = np.flatnonzero((np.diff(own, prepend=-1) != 0) | (rank % b == 0))
            closes = np.append(opens[1:], len(starts))
            whole = memoryview(data)
            texts = [bytes(whole[starts[i]:ends[j - 1]]) for i, j in zip(opens, closes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("source_no").take(pa.array(own[opens])), pa.array(rank[opens] // b),
                 pa.array(rank[opens]), pa.array(closes - opens), batch.column("doc_id").take(pa.array(own[opens])),
                 pc.cast(pa.array(texts, pa.binary()), pa.string())],
                ["source_no", "block", "at", "n", "doc_id", "text"])

    pieces = mix.placed(with_size(docs, text=True)).where("size > 0").select("doc_id", "source_no", "first", "text") \
        .mapInArrow(cut, "source_no int, block bigint, at bigint, n bigint, doc_id bigint, text string")
    blocks = pieces.groupBy("source_no", "block").agg(F.sort_array(F.collect_list(F.struct("at", "n", "doc_id", "text"))).alias("p"))
    names = docs.sparkSession.createDataFrame([(i, s.name) for i, s in enumerate(mix.sources)], "source_no int, source string")
    # Only the last slot of a pass ends within its block.
    trimmed = F.expr(r"regexp_extract(text, concat('^(?:[\\x20\\x09-\\x0D]*[^\\x20\\x09-\\x0D]+){', words, '}'), 0)")
    return (blocks.select("source_no", "block", "p", F.array_join("p.text", "\n").alias("text"),
                          F.expr("aggregate(p.n, 0L, (a, n) -> a + n)").alias("n"))
            .join(mix.slots, ["source_no", "block"]).join(F.broadcast(names), "source_no")
            .select("shard", "slot", "source", F.least("words", "n").alias("n_words"),
                    F.expr(f"filter(p, x -> x.at < block * {b} + words).doc_id").alias("doc_ids"),
                    F.when(F.col("words") < F.col("n"), trimmed).otherwise(F.col("text")).alias("text")))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the training mix uses each document, to bring its sources to their target weights."""
    return taken_words(spark.read.parquet(f"{folder}/documents.parquet"))
