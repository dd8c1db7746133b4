"""The tree of shared conversation beginnings, with what it saves to process each beginning once.

Every beginning of a conversation is known by a digest that chains those of its turns.  Distinct digests
get slots of flat arrays by a minimal perfect hash, and sums run up the tree through an array of
parent slots, deepest nodes first.  Large trees are cut below the nodes that hold too many turns:
each part below is summed in a task of its own, and the few nodes above take over the parts' results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliotel.llm.texts import mix64, stored

ROOT = bytes(16)
PART_TURNS = 1 << 18
# So many neighbouring conversation numbers are written as one piece of text.
NEIGHBOURS = 4096
_WORD = r"[^\x20\x09-\x0D]++"
_PATH = "conv_id bigint, depth bigint, node binary, parent binary, words bigint, below bigint"
_SUMS = ("conv_id bigint, depth bigint, node binary, parent binary, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint")


class SlotTable:
    """Gives n distinct 16-byte digests (rows of two integers) the slots 0 to n - 1.

    Digests that hash to a place of their own take it; the others move on to a smaller table.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[np.ndarray] = []
        used, left = 0, digests
        while len(left):
            size = 2 * len(left)
            places = self._places(left, len(self.levels), size)
            alone = np.bincount(places, minlength=size) == 1
            self.levels.append(np.where(alone, used + np.cumsum(alone) - 1, -1))
            used += int(alone.sum())
            left = left[~alone[places]]
        self.digests = np.zeros_like(digests)
        self.digests[self._candidates(digests)] = digests

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix64(digests[:, 0] + np.uint64(level) * (digests[:, 1] | np.uint64(1))) % np.uint64(size)).astype(np.int64)

    def _candidates(self, digests: np.ndarray) -> np.ndarray:
        slots, left = np.zeros(len(digests), dtype=np.int64), np.arange(len(digests))
        for level, table in enumerate(self.levels):
            slots[left] = table[self._places(digests[left], level, len(table))]
            left = left[slots[left] < 0]
        return slots

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that the table doesn't hold."""
        slots = self._candidates(digests)
        return np.where((self.digests[slots] == digests).all(axis=1), slots, -1)


def _digests(values: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(values), dtype=np.uint64).reshape(-1, 2)


def summed(nodes: pd.DataFrame) -> pd.DataFrame:
    """Sums over the subtree of each node, given what hangs below it elsewhere (columns hanging, leaves, saved)."""
    own = _digests(nodes["node"])
    table = SlotTable(own)
    # Row of the frame that each slot stands for: all arrays below are in slot order.
    nodes = nodes.iloc[np.argsort(table.find(own))].reset_index(drop=True)
    parent = table.find(_digests(nodes["parent"]))
    conv_id, depth, n_convs, words = (nodes[c].to_numpy(np.int64) for c in ("conv_id", "depth", "n_convs", "words"))
    children = nodes["hanging"].to_numpy(np.int64) + np.bincount(parent[parent >= 0], minlength=len(nodes))
    leaves = nodes["leaves"].to_numpy(np.int64) + (children == 0)
    saved = nodes["saved"].to_numpy(np.int64) + (n_convs - 1) * words
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    return pd.DataFrame({
        "conv_id": conv_id, "depth": depth, "node": nodes["node"], "parent": nodes["parent"],
        "parent_conv_id": pd.Series(conv_id[parent]).astype("Int64").mask(parent < 0),
        "n_convs": n_convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def beginnings(turns: DataFrame) -> DataFrame:
    """A row for each beginning of each conversation: its node, that of the beginning one turn shorter, and turns below."""
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    turn_digest = F.substring(F.unhex(F.sha2(F.concat_ws(":", F.length(text("role")), text("role"), text("text")), 256)), 1, 16)
    order = Window.partitionBy("conv_id").orderBy("turn", "digest")
    placed = (turns.select("conv_id", "turn", turn_digest.alias("digest"), F.regexp_count(text("text"), F.lit(_WORD)).cast("bigint").alias("words"))
              .select("conv_id", "digest", "words", F.row_number().over(order).cast("bigint").alias("depth"),
                      F.count("*").over(Window.partitionBy("conv_id")).alias("turns"))
              .sortWithinPartitions("conv_id", "depth"))

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = ROOT
        for batch in batches:
            nodes, parents = [], []
            for depth, digest in zip(batch.column("depth").to_pylist(), batch.column("digest").to_pylist()):
                parents.append(ROOT if depth == 1 else node)
                node = hashlib.blake2b(parents[-1] + digest, digest_size=16).digest()
                nodes.append(node)
            depth, count = (batch.column(c).to_numpy() for c in ("depth", "turns"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("depth"), pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()),
                 batch.column("words"), pa.array(count - depth + 1)], ["conv_id", "depth", "node", "parent", "words", "below"])

    return placed.mapInArrow(chained, _PATH)


def ends(last: DataFrame) -> DataFrame:
    """SHA-256 of the numbers of all conversations that end at a node: node, ends_sha256.

    Neighbouring numbers are joined first, then hashed piece by piece, so a node may hold any number of them.
    """
    pieces = last.groupBy("node", F.expr(f"floor(conv_id / {NEIGHBOURS})").alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("numbers"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        rows = lambda done: pa.RecordBatch.from_arrays(
            [pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])
        for batch in batches:
            done = []
            for key, numbers in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key == node:
                    state.update(b"," + numbers.encode())
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(numbers.encode())
            yield rows(done)
        if node is not None:
            yield rows([(node, state.hexdigest())])

    return (pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "numbers")
            .mapInArrow(hashed, "node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, part_turns: int = PART_TURNS) -> DataFrame:
    """A row for each distinct beginning of the conversations given by their turns (conv_id, turn, role, text).

    ``members`` lists all conversations (conv_id), for those that have no turns.  Turns are taken in order of
    ``turn``, null first; a null role or text is empty, and repeated rows are turns of their own.

    Returns conv_id (the smallest conversation that begins so), depth (turns), parent_conv_id (null for the root,
    which has no turns), n_convs, n_children, n_leaves (nodes without children below it or itself), saved_tokens
    (words that needn't be processed again, below it and itself) and ends_sha256 (the digest of the numbers of
    all conversations that end there, rising, joined by commas).  Without conversations there are no rows.
    """
    paths = stored(beginnings(turns), "beginnings")
    every = paths.select("conv_id").distinct() if members is None else members.select("conv_id").where("conv_id is not null").distinct()
    nodes = stored(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("below").alias("turns"),
        *(F.first(c).alias(c) for c in ("depth", "parent", "words"))), "nodes")
    large = nodes.where(F.col("turns") > part_turns)
    none = {c: F.lit(0).cast("bigint") for c in ("hanging", "leaves", "saved")}

    # The first node on a conversation's path that isn't large tops the part where its further nodes are summed.
    part = (paths.join(large.select("node"), "node", "left_anti").groupBy("conv_id")
            .agg(F.min(F.struct("depth", "node")).alias("top")).select("conv_id", F.xxhash64("top.node").alias("part")))
    tasks = nodes.count() // part_turns + 1
    below = stored(nodes.where(F.col("turns") <= part_turns).withColumns(none).join(part, "conv_id")
                   .groupBy(F.pmod("part", F.lit(tasks)).alias("task")).applyInPandas(summed, _SUMS), "subtrees")

    root = every.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        "conv_id", "n_convs", F.lit(0).cast("bigint").alias("depth"), F.lit(ROOT).alias("node"),
        F.lit(b"\xff" * 16).alias("parent"), F.lit(0).cast("bigint").alias("words"))
    hanging = below.where("parent_conv_id is null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("hanging"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    above = stored(large.drop("turns").unionByName(root).join(hanging, "node", "left").na.fill(0, [*none])
                   .groupBy().applyInPandas(summed, _SUMS), "upper-nodes")

    last = paths.where("below = 1").select("node", "conv_id").unionByName(
        every.join(paths.select("conv_id"), "conv_id", "left_anti").select(F.lit(ROOT).alias("node"), "conv_id"))
    named = above.select(F.col("node").alias("parent"), F.col("conv_id").alias("above_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    joined = below.join(named, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id"))
    return (joined.select("node", *columns).unionByName(above.select("node", *columns)).join(ends(last), "node", "left")
            .select(*columns, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
