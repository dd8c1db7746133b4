"""Finds benchmark items in documents, up to a share of changed characters.

An item with an error budget of k edits is split into k + 1 pieces: wherever it
occurs with at most k edits, one piece occurs unchanged.  One pass over the
texts finds all unchanged pieces of all items; around each, the edit distance is
computed bit-parallel, a whole column of the distance table in a few operations
on one large integer.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHARS_PER_EDIT = 20
BLOCK_CHARS = 4_000_000
# A-Z become lower case and control white space becomes a space; no other byte changes.
FOLD = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_finders: dict[str, PieceFinder] = {}


def folded(text: str) -> str:
    return text.encode().translate(FOLD).decode()


def distances(item: str, text: str, anchored: bool = False) -> Iterator[int]:
    """After each character of the text, the least edits that turn the item into a text ending there.

    The matched text may start anywhere, or only at the start if ``anchored``.
    """
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    up, down, score = full, 0, len(item)
    for c in text:
        equal = places.get(c, 0)
        level = (((equal & up) + up) ^ up) | equal
        equal |= down
        right_up, right_down = down | (full & ~(level | up)), up & level
        score += 1 if right_up & top else -1 if right_down & top else 0
        right_up, right_down = (right_up << 1 | anchored) & full, right_down << 1 & full
        up, down = right_down | (full & ~(equal | right_up)), right_up & equal
        yield score


class PieceFinder:
    """The pieces of a block of items in one automaton."""

    def __init__(self, items: list[tuple[int, str]], chars_per_edit: int):
        self.items, self.budgets = items, [len(t) // chars_per_edit for _, t in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, ((_, text), budget) in enumerate(zip(items, self.budgets)):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((number, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item_id, start, end, edits) of every passage of the text that holds an item."""
        begins: dict[int, set[int]] = {}
        for end, (size, places) in self.automaton.iter(text):
            for number, offset in places:
                begins.setdefault(number, set()).add(end + 1 - size - offset)
        for number, found in begins.items():
            (item_id, item), budget = self.items[number], self.budgets[number]
            window = None
            for begin in [*sorted(found), None]:
                if window and (begin is None or begin - budget > window[1]):
                    yield from self._verified(item_id, item, budget, text, *window)
                    window = None
                if begin is not None:
                    window = (window[0] if window else max(0, begin - budget), begin + len(item) + budget)

    def _verified(self, item_id: int, item: str, budget: int, text: str, lo: int, hi: int):
        best = None
        for at, edits in enumerate(distances(item, text[lo:hi]), lo + 1):
            if best and at > best[1] + len(item) // 2:
                yield self._passage(item_id, item, text, *best)
                best = None
            if edits <= budget and (best is None or edits < best[0]):
                best = (edits, at)
        if best:
            yield self._passage(item_id, item, text, *best)

    @staticmethod
    def _passage(item_id: int, item: str, text: str, edits: int, end: int) -> tuple[int, int, int, int]:
        before = text[max(0, end - len(item) - edits):end][::-1]
        size = next((n for n, d in enumerate(distances(item[::-1], before, anchored=True), 1) if d == edits), 0)
        return item_id, end - size, end, edits


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, chars_per_edit: int = CHARS_PER_EDIT,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every passage of a document that equals a benchmark item up to its error budget.

    Returns doc_id, item_id, start, end (code points, end exclusive) and edits.  An item of n
    characters may differ by n // ``chars_per_edit`` edits; case of A-Z and the kind of white
    space don't count.  Null, empty and blank items and texts match nothing; items that occur
    twice are reported under each id.  The items go out in blocks of about ``block_chars``
    characters, each searched for in all documents.
    """
    schema = "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint"

    def search(finder_of) -> DataFrame:
        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = finder_of()
            for batch in batches:
                texts = pc.fill_null(batch.column(1), "")
                rows = [(i, *m) for i, t in enumerate(texts) for m in finder.find(folded(t.as_py()))]
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5
                yield pa.RecordBatch.from_arrays([batch.column(0).take(columns[0]), *columns[1:]],
                                                 ["doc_id", "item_id", "start", "end", "edits"])

        return docs.select("doc_id", "text").mapInArrow(searched, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for finder_of in item_blocks(benchmark, chars_per_edit, block_chars):
        found = found.unionByName(search(finder_of))
    return found


def item_blocks(benchmark: DataFrame, chars_per_edit: int, block_chars: int) -> Iterator[Callable[[], PieceFinder]]:
    """For each block of benchmark items, a function that gives a task the finder of its pieces."""
    items = benchmark.where(F.col("text").rlike(r"(?U)\S")).select("item_id", "text")
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        shared = benchmark.sparkSession.sparkContext.broadcast([(r.item_id, folded(r.text)) for r in rows])
        name = uuid.uuid4().hex

        def finder_of(shared=shared, name=name) -> PieceFinder:
            if name not in _finders:
                _finders.clear()
                _finders[name] = PieceFinder(shared.value, chars_per_edit)
            return _finders[name]

        yield finder_of


def without_benchmark(docs: DataFrame, benchmark: DataFrame, chars_per_edit: int = CHARS_PER_EDIT,
                      block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents in which ``benchmark_passages`` finds nothing, unchanged."""
    def search(finder_of, docs: DataFrame) -> DataFrame:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = finder_of()
            for batch in batches:
                texts = pc.fill_null(batch.column("text"), "")
                yield batch.filter(pa.array([next(finder.find(folded(t.as_py())), None) is None for t in texts], pa.bool_()))

        return docs.mapInArrow(clean, docs.schema)

    for finder_of in item_blocks(benchmark, chars_per_edit, block_chars):
        docs = search(finder_of, docs)
    return docs


def document_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents repeat benchmark items, which would spoil an evaluation on that benchmark."""
    return benchmark_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                              spark.read.parquet(f"{folder}/benchmark.parquet"))
