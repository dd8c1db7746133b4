"""Token counts under a byte-level BPE vocabulary, without producing token ids.

A piece of text starts as one symbol per byte.  Its adjacent pairs wait in a
heap by merge rank and position; the lowest is popped, its symbols are joined in
a linked list, and the new neighbour pairs are pushed.  Every merge removes one
symbol, so the count is the number of bytes less the number of merges.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

# Unicode white space, as the vocabulary's own split pattern understands it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# White space with the word after it: the split pattern never joins text across such runs.
RUN = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
# The published split pattern of byte-level BPE vocabularies.
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
# What a task remembers: the counts of so many runs and pieces, none longer than this.
CACHED, CACHED_LENGTH = 400_000, 40
_counters: dict[str, MergeCounter] = {}


def byte_letters() -> list[str]:
    """The printable character by which such vocabularies write each byte value."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class MergeCounter:
    """Counts the tokens of texts for one vocabulary."""

    def __init__(self, merges: list[tuple[str, str]], special: list[str]):
        symbols = {letter: b for b, letter in enumerate(byte_letters())}
        self.pairs: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            joined = symbols.setdefault(a + b, len(symbols))
            self.pairs.setdefault((symbols[a], symbols[b]), (rank, joined))
        names = sorted(filter(None, special), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, names))) if names else None
        self.runs: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def merged(self, piece: bytes) -> int:
        """Number of tokens of one piece that the split pattern cut out."""
        pairs, symbols, n = self.pairs, list(piece), len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # An entry names its two symbols; it is stale once either has changed.
        heap = [(pairs[p][0], i, pairs[p][1], *p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in pairs]
        heapq.heapify(heap)
        left = n
        while heap:
            _, i, joined, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue
            left -= 1
            symbols[i], symbols[j] = joined, -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if found := pairs.get((joined, symbols[k])):
                    heapq.heappush(heap, (found[0], i, found[1], joined, symbols[k]))
            h = before[i]
            if h >= 0 and (found := pairs.get((symbols[h], joined))):
                heapq.heappush(heap, (found[0], h, found[1], symbols[h], joined))
        return left

    def run(self, text: str) -> int:
        """Number of tokens of white space and the word after it."""
        total = 0
        for piece in SPLIT.findall(text):
            count = self.pieces.get(piece)
            if count is None:
                count = self.merged(piece.encode())
                if len(piece) <= CACHED_LENGTH:
                    self.pieces[piece] = count
            total += count
        return total

    def count(self, text: str) -> int:
        if self.special and (parts := self.special.split(text))[1:]:
            return len(parts) - 1 + sum(map(self.count, parts))
        runs = RUN.findall(text)
        known = self.runs
        if max(len(known), len(self.pieces)) > CACHED:
            known.clear()
            self.pieces.clear()
        fresh = set(runs).difference(known)
        for run in fresh:
            known[run] = self.run(run)
        total = sum(map(known.__getitem__, runs))
        for run in fresh:
            if len(run) > CACHED_LENGTH:
                del known[run]
        return total


def read_vocabulary(path: str) -> tuple[str, list[tuple[str, str]], list[str]]:
    """Name, merges in rank order and special strings of a byte-level BPE file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, split = content["model"], content.get("pre_tokenizer") or {}
    if (model["type"], split.get("type"), split.get("add_prefix_space")) != ("BPE", "ByteLevel", False) \
            or content.get("normalizer"):
        raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    return path, merges, [t["content"] for t in content["added_tokens"]]


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Size of every text in bytes and tokens, and whether it exceeds ``limit`` tokens.

    Returns a row of doc_id, n_bytes, n_tokens, over_limit for each input row, repeated
    rows included.  A null or empty text has 0 bytes and 0 tokens.  Strings that the
    vocabulary lists as special count as one token wherever they stand.  The vocabulary
    is read once on the driver; its size doesn't depend on the corpus.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, merges, special = shared.value
        if name not in _counters:
            _counters[name] = MergeCounter(merges, special)
        counter = _counters[name]
        for batch in batches:
            texts = pc.fill_null(batch.column(1).cast(pa.large_string()), "")
            tokens = pa.array([counter.count(t.as_py()) for t in texts], pa.int64())
            sizes = pc.cast(pc.binary_length(texts), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, tokens, pc.greater(tokens, limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        counted, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, to find those that exceed a context of 512 tokens.

    The vocabulary defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path)
