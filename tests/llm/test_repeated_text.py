import random
from collections import Counter

import numpy as np

from heliotel.llm.repeated_text import without_repeats


def plain_removal(rows, length):
    """Counts every string of the length, one by one."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, dtype=bool)
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = True
        spans = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(t)))
        out.append((i, len(t), int(gone.sum()), spans, bytes(c for c, g in zip(t, gone) if not g)))
    return sorted(out)


def test_removal_equals_a_plain_count(spark):
    rng = random.Random(4)
    make = lambda n: "".join(rng.choice("abc é") for _ in range(n))
    passages = [make(n) for n in (20, 39, 40, 41, 60, 100, 300)]
    rows = [None, "", "short", "a" * 300, "ab" * 100, "ab" * 21]
    for _ in range(60):
        text = make(rng.choice([5, 60])) + rng.choice(passages) + make(rng.choice([0, 1, 50])) + rng.choice(passages)
        rows += [text] * rng.choice([1, 1, 2])
        at = rng.randrange(len(text))
        rows.append(text[:at] + "X" + text[at + 1:])
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(i, t, 3) for i, t in rows], "doc_id bigint, text string, n int").repartition(3)
    found = sorted((*r[:4], bytes(r[4])) for r in without_repeats(docs, 40).collect())
    assert found == plain_removal(rows, 40)
    assert without_repeats(docs.limit(0)).count() == 0


def test_long_texts_are_cut_without_loss(spark):
    rng = random.Random(9)
    long = "".join(rng.choice("abcdefgh") for _ in range(5_000_000))
    passage = long[524_000:525_000]
    docs = spark.createDataFrame([(1, long), (2, passage + "!"), (3, long[4_999_000:])], "doc_id bigint, text string")
    rows = {r.doc_id: (r.n_removed, r.n_spans) for r in without_repeats(docs).collect()}
    assert rows == {1: (2000, 2), 2: (1000, 1), 3: (1000, 1)}
