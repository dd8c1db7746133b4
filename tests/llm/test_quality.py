import os
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from heliotel.llm.quality import FEATURES, document_counts, fit_trees, judge_quality, labelled_features

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    """The five counts, one word and line at a time."""
    words, seen, dup = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(hit)]


def measured(texts):
    parts = [t.encode() for t in texts]
    return document_counts(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="ab é漢\x1c\n\r#|", max_size=40), min_size=1, max_size=6))
def test_counts_equal_a_plain_count(texts):
    assert measured(texts)[0].tolist() == [plain_counts(t) for t in texts]


def test_trees_keep_the_direction():
    rng = np.random.default_rng(5)
    x = rng.random((3000, 3))
    good = ((x[:, 0] < 0.6) ^ (rng.random(3000) < 0.1)).astype(float)
    trees = fit_trees(x, good, [-1, 0, -1])
    assert ((trees.score(x) > 0.5) == (x[:, 0] < 0.6)).mean() > 0.95
    for column in (0, 2):
        lines = np.repeat(rng.random((50, 3)), 40, axis=0)
        lines[:, column] = np.tile(np.linspace(0, 1, 40), 50)
        assert (np.diff(trees.score(lines).reshape(50, 40), axis=1) <= 1e-12).all()


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(os.path.dirname(data_dir), "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    x, good = labelled_features(docs, labels)
    fit = np.arange(len(x)) % 4 > 0
    trees = fit_trees(x[fit], good[fit], list(FEATURES.values()))
    scores = trees.score(x[~fit])
    assert ((scores >= 0.3) == good[~fit]).mean() > 0.97
    assert (scores[good[~fit] == 1] >= 0.3).mean() > 0.99


def test_odd_rows(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    rows = [(1, None), (2, ""), (3, clean), (3, clean), (4, "same " * 90), (5, "few words")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, kept int")
    labels = spark.createDataFrame([(3, None), (4, 0)], "doc_id bigint, quality int")
    found = judge_quality(docs, labels).collect()
    assert sorted((r.doc_id, r.base_failed, r.kept) for r in found) == [
        (1, True, False), (2, True, False), (3, False, True), (3, False, True), (4, True, False), (5, True, False)]
    assert judge_quality(docs.limit(0), labels).count() == 0
