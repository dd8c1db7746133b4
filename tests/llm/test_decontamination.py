import random

from hypothesis import given, settings
from hypothesis import strategies as st

from heliotel.llm.decontamination import benchmark_passages, distances, folded, without_benchmark


def plain_distances(item, text, anchored):
    """The whole distance table, cell by cell."""
    column = list(range(len(item) + 1))
    for j, c in enumerate(text, 1):
        before, column = column, [j if anchored else 0]
        for i, d in enumerate(item, 1):
            column.append(min(before[i] + 1, column[i - 1] + 1, before[i - 1] + (c != d)))
        yield column[-1]


@settings(max_examples=300, deadline=None)
@given(st.text("abé", min_size=1, max_size=12), st.text("abéc", max_size=20), st.booleans())
def test_distances_equal_the_table(item, text, anchored):
    assert list(distances(item, text, anchored)) == list(plain_distances(item, text, anchored))


def test_finds_exactly_the_texts_within_budget(spark):
    rng = random.Random(3)
    make = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    items = [(i, "X" + make(rng.choice([30, 85, 230])) + "é") for i in range(12)] + [(50, None), (51, " "), (52, "")]
    rows, texts = [(0, None), (1, "")], {}
    for i in range(2, 90):
        item_id, item = rng.choice(items[:12])
        text = list(item.upper())
        for _ in range(rng.choice([0, 0, 2, 5, 9, 16])):
            at = rng.randrange(len(text))
            text[at:at + 1] = rng.choice([[], ["z"], [text[at], "q"]])
        rows.append((i, make(60) + "".join(text) + make(90)))
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id bigint, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = benchmark_passages(docs, benchmark, block_chars=900).collect()
    expected = {(i, n) for i, text in rows if text for n, item in items[:12]
                if min(plain_distances(folded(item), folded(text), False)) <= len(item) // 20}
    assert expected and {(r.doc_id, r.item_id) for r in found} == expected
    texts, wanted = dict(rows), dict(items)
    for r in found:
        passage = folded(texts[r.doc_id])[r.start:r.end]
        assert list(plain_distances(folded(wanted[r.item_id]), passage, True))[-1] == r.edits
    kept = {r.doc_id for r in without_benchmark(docs, benchmark).collect()}
    assert kept == {i for i, _ in rows} - {i for i, _ in expected}
    assert benchmark_passages(docs.limit(0), benchmark).count() == benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_items_of_white_space_match_nothing(spark):
    docs = spark.createDataFrame([(1, "a text with\u00a0spaces"), (2, "one\ttab\n")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(["\n", "\t", " \r\n ", "\x0b\x0c", "\u00a0"])), "item_id bigint, text string")
    assert without_benchmark(docs, benchmark).count() == 2 and benchmark_passages(docs, benchmark).count() == 0
