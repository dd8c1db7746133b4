"""Quality rules: boosted decision trees over statistics of each document.

The trees are fitted on labelled documents and kept as flat node arrays, so a
whole batch of documents walks down every tree with a few array operations.
Features listed as monotonic can only lower the score as they rise: a page is
never judged better for having more symbols or repeated lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotel.llm.texts import SPACE, mix64, segment_hashes, text_pieces, window_hashes, word_bounds

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each feature with the direction in which it may move the score: -1 only down, 0 free.
FEATURES = {"log_words": 0, "word_length": 0, "symbols_per_char": -1, "repeated_lines": -1, "repeated_words": -1,
            "upper_share": -1, "mark_share": -1, "digit_share": 0, "distinct_words": 0}
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
FIT_ROWS = 20_000
KEEP_FROM = 0.3

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_MARK = np.isin(np.arange(256), np.frombuffer(b"!?;:=+~^@_/\\[]{}()\"", np.uint8))


def document_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The five counts of each text, and its features for the trees."""
    n = len(offsets) - 1
    starts, ends, doc = word_bounds(data, offsets)
    n_words = np.bincount(doc, minlength=n)
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    chars = (data & 0xC0) != 0x80
    word_chars, symbols = per_text(chars & ~SPACE[data]), per_text(_SYMBOL[data])

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.concatenate([line_starts[1:], [len(data)]])[:len(line_starts)]
    line_doc = np.searchsorted(offsets, line_starts, side="right") - 1
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_doc = line_starts[filled], line_ends[filled], line_doc[filled]
    line_ends = line_ends - (data[line_ends - 1] == 10)
    distinct = lambda docs, keys: np.bincount(docs[np.unique(keys ^ mix64(docs), return_index=True)[1]], minlength=n)
    lines = segment_hashes(data, line_starts, line_ends)
    dup_lines = np.bincount(line_doc, minlength=n) - distinct(line_doc, lines)

    words = segment_hashes(data, starts, ends)
    windows = window_hashes(words, 3)
    whole = np.flatnonzero(doc[2:] == doc[:-2])
    _, group, times = np.unique(windows[whole] ^ mix64(doc[whole]), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words), dtype=bool)
    for k in range(3):
        repeated[whole[times[group] > 1] + k] = True
    repeat_words = np.bincount(doc[repeated], minlength=n)

    some_words, some_chars = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    features = np.column_stack([
        np.log1p(n_words), word_chars / some_words, symbols / some_chars,
        dup_lines / np.maximum(np.bincount(line_doc, minlength=n), 1), repeat_words / some_words,
        per_text(_UPPER[data]) / some_chars, per_text(_MARK[data]) / some_chars,
        per_text(_DIGIT[data]) / some_chars, distinct(doc, words) / some_words])
    return np.column_stack([n_words, word_chars, symbols, dup_lines, repeat_words]), features


@dataclass(frozen=True)
class Trees:
    """Complete binary trees as arrays of (tree, node): the children of node i are 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while len(x) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, good: np.ndarray, directions: list[int], n_trees: int = 40, depth: int = 3,
              rate: float = 0.3, bins: int = 32, least: float = 1.0) -> Trees:
    """Boosts trees on the logistic loss with histogram splits.

    A split on a monotonic feature is only taken if its two sides stand in the
    allowed order, and their midpoint bounds everything below either side.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)])
    inner = 2 ** depth - 1
    share = np.clip(good.mean(), 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    total = np.full(len(x), base)
    features, thresholds, leaves = [], [], []
    for _ in range(n_trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = good - chance, chance * (1 - chance)
        node = np.zeros(len(x), dtype=np.int64)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for i in range(inner):
            mine = node == i
            best = 0.0
            g, h = slope[mine].sum(), curve[mine].sum()
            for f, direction in enumerate(directions):
                if not len(edges[f]):
                    continue
                gl = np.cumsum(np.bincount(binned[mine, f], slope[mine], len(edges[f]) + 1))[:-1]
                hl = np.cumsum(np.bincount(binned[mine, f], curve[mine], len(edges[f]) + 1))[:-1]
                left = np.clip(gl / (hl + least), low[i], high[i])
                right = np.clip((g - gl) / (h - hl + least), low[i], high[i])
                gain = gl ** 2 / (hl + least) + (g - gl) ** 2 / (h - hl + least) - g ** 2 / (h + least)
                gain[(direction * (right - left) < 0) | (hl < least) | (h - hl < least)] = 0
                if gain.max() > best + 1e-9:
                    k = int(gain.argmax())
                    best, feature[i], threshold[i] = float(gain[k]), f, edges[f][k]
                    middle = (left[k] + right[k]) / 2
                    falls = direction < 0
                    bounds = (low[i], high[i], middle if direction else None, falls)
            low[[2 * i + 1, 2 * i + 2]], high[[2 * i + 1, 2 * i + 2]] = low[i], high[i]
            if best > 0 and bounds[2] is not None:
                upper, lower = (2 * i + 1, 2 * i + 2) if bounds[3] else (2 * i + 2, 2 * i + 1)
                low[upper] = high[lower] = bounds[2]
            node[mine] = 2 * i + 1 + (x[mine, feature[i]] > threshold[i])
        end = node - inner
        g, h = np.bincount(end, slope, inner + 1), np.bincount(end, curve, inner + 1)
        leaf = rate * np.clip(g / (h + least), low[inner:], high[inner:])
        total += leaf[end]
        features.append(feature), thresholds.append(threshold), leaves.append(leaf)
    return Trees(np.array(features), np.array(thresholds), np.array(leaves), base)


def labelled_features(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Features and quality of at most ``rows`` labelled documents, chosen by a hash of their id."""
    chosen = (labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_pieces(batches):
            features = document_counts(data, offsets)[1]
            yield pa.RecordBatch.from_arrays([pa.array(list(features), pa.list_(pa.float64())),
                                              batch.column("quality").cast(pa.float64())], ["x", "y"])

    found = texts.mapInArrow(measured, "x array<double>, y double").toPandas()
    return np.array(found.x.tolist()).reshape(-1, len(FEATURES)), found.y.to_numpy()


def quality_rule(docs: DataFrame, labels: DataFrame, keep_from: float, fit_rows: int):
    """A function from the counts and features of texts to (base rule failed, kept, score)."""
    x, good = labelled_features(docs, labels, fit_rows)
    trees = fit_trees(x, good, list(FEATURES.values())) if len(np.unique(good)) > 1 else None

    def rule(counts: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
        score = trees.score(features) if trees else np.ones(len(features))
        return failed, ~failed & (score >= keep_from), score

    return rule


def judge_quality(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM,
                  fit_rows: int = FIT_ROWS) -> DataFrame:
    """Counts, score and verdict of every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and score, a row for each input row.  A document fails the base
    rule with under 50 words or with over half its words in repeated three-word runs;
    a null or empty text has no words and fails.  The others are kept if the trees give
    them at least ``keep_from``.  The trees are fitted on at most ``fit_rows`` labelled
    documents; without labels of both kinds, the base rule decides alone.
    """
    rule = quality_rule(docs, labels, keep_from, fit_rows)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_pieces(batches):
            counts, features = document_counts(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in counts.T),
                 *map(pa.array, rule(counts, features))], ["doc_id", *COUNTS, "base_failed", "kept", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        judged, "doc_id bigint, " + "".join(f"{c} bigint, " for c in COUNTS)
        + "base_failed boolean, kept boolean, score double")


def good_documents(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM, fit_rows: int = FIT_ROWS) -> DataFrame:
    """The documents that ``judge_quality`` keeps, unchanged."""
    rule = quality_rule(docs, labels, keep_from, fit_rows)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_pieces(batches):
            yield batch.filter(pa.array(rule(*document_counts(data, offsets))[1]))

    return docs.mapInArrow(chosen, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to train on, by rules learned from the labelled ones."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/labels.parquet"))
