"""Preference formatting, archive fixity and licence notices."""

import random

from pyspark.sql import functions as F

from heliotel.llm.fixity import archive_index, damaged_records
from heliotel.llm.licences import IDENTIFIERS, NOTICES, NoticeFinder, aligned, licence_notices
from heliotel.llm.preferences import preference_rows


def test_preferences_share_the_longest_prefix(spark):
    """The turns are made up for this test."""
    talk = {1: ([("system", "s"), ("user", "hi"), ("assistant", "good é"), ("user", "more"), ("assistant", "x")],
                [("system", "s"), ("user", "hi"), ("assistant", "bad")]),
            2: ([("user", "a"), ("assistant", None)], [("user", "a"), ("assistant", None)]),
            3: ([("assistant", "only")], []), 4: ([(None, "a")], [("user", "a")])}
    turns = [(p, side, i, *t) for p, sides in talk.items() for side, said in zip(("chosen", "rejected"), sides) for i, t in enumerate(said)]
    rows = {r.pair_id: r for r in preference_rows(spark.createDataFrame(
        turns + turns[:3], "pair_id int, side string, turn int, role string, text string")).collect()}
    write = lambda said: "".join(f"<|{r or ''}|>\n{t or ''}\n" for r, t in said)
    for pair, sides in talk.items():
        n = next((i for i, (x, y) in enumerate(zip(*sides)) if x != y), min(map(len, sides)))
        row = rows[pair]
        assert (row.n_common, row.prompt) == (n, write(sides[0][:n]))
        for text, mask, said in zip((row.chosen, row.rejected), (row.chosen_mask, row.rejected_mask), sides):
            assert text == write(said[n:])
            assert [text[s.start:s.end] for s in mask] == [t or "" for r, t in said[n:] if r == "assistant"]
    assert preference_rows(spark.createDataFrame([], "pair_id int, side string, turn int, role string, text string")).count() == 0


def test_damage_is_found_where_it_is(spark):
    """The damaged replica is made up for this test."""
    pages = spark.createDataFrame([(i, None if i % 50 == 3 else f"http://x/{i}", "é" * (i * 131 % 9000)) for i in range(1300)] + [(7, None, None)],
                                  "page_id bigint, url string, html string")
    index = archive_index(pages)
    changed = index.withColumn("sha256", F.when(F.col("page_id") % 400 == 9, "0").otherwise(F.col("sha256"))).where("page_id != 700")
    extra = spark.createDataFrame([("pages-00000009.warc", 5, 1, "ab", 1)], index.schema)
    found = {(r.archive, r.offset): r.state for r in damaged_records(index, changed.unionByName(extra)).collect()}
    places = {r.page_id: (r.archive, r.offset) for r in index.collect()}
    assert found == {**{places[i]: "changed" for i in range(9, 1300, 400)}, places[700]: "missing", ("pages-00000009.warc", 5): "added"}
    assert damaged_records(index, index.unionByName(index)).count() == 0
    assert damaged_records(index.limit(0), index.limit(0)).count() == 0


def test_notices_and_their_differences(spark):
    filler = "Anenha anre ly the reheates. " * 30
    rows = [(i, filler + wording + "\n" + filler) for i, (_, wording) in enumerate(NOTICES)]
    rows += [(50, "released under the   MIT\nlicense"), (51, filler + " no license here " + filler), (52, None), (53, ""),
             (54, NOTICES[3][1].replace("except", "unless")), (55, "license " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {}
    for r in licence_notices(docs).collect():
        found.setdefault(r.doc_id, []).append(r)
    assert {i: [r.licence for r in found.get(i, [])] for i, _ in rows} == {
        **{i: [name] for i, (name, _) in enumerate(NOTICES)}, 50: ["MIT"], 51: [], 52: [], 53: [], 54: ["Apache-2.0"], 55: []}
    assert found[54][0].differences == "-except +unless"
    assert dict(rows)[1][found[1][0].start:found[1][0].end] == NOTICES[1][1]
    assert licence_notices(docs.limit(0)).count() == 0


def test_each_notice_of_a_list(spark):
    """Notices that stand close together, in any order, and a slightly changed one before an exact one."""
    changed = NOTICES[3][1].replace("except", "unless")
    rows = [(1, "\n".join(w for _, w in NOTICES)), (2, "\n".join(w for _, w in reversed(NOTICES))), (3, f"{changed}\n{NOTICES[3][1]}"),
            (4, "This work is licensed under the GNU General Public License, version 1."),
            (5, NOTICES[5][1].replace("version 3", "version 2"))]
    found = {}
    for r in licence_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id", "start").collect():
        found.setdefault(r.doc_id, []).append(r.licence)
    names = [name for name, _ in NOTICES]
    assert found == {1: names, 2: names[::-1], 3: ["Apache-2.0"] * 2, 5: ["GPL-2.0"]}


def test_identifier_lines_and_capitals(spark):
    code = "\nint main() { return 0; }\n" * 20
    rows = [(i, f"// {line}{code}") for i, (_, line) in enumerate(IDENTIFIERS)]
    rows += [(100, NOTICES[1][1].upper()), (101, "SPDX-License-Identifier: none")]
    found = {r.doc_id: (r.licence, r.differences) for r in licence_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {**{i: (name, "") for i, (name, _) in enumerate(IDENTIFIERS)}, 100: ("MIT", "")}


def test_ranking_by_saved_bytes_loses_no_notice():
    """Notices with up to a fifth of their words changed, among made-up words: all that agree are ranked."""
    finder, rng = NoticeFinder(NOTICES + IDENTIFIERS), random.Random(5)
    filler = lambda n: ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(n)]
    for _, wording, _ in finder.notices * 5:
        changed = [w if rng.random() > 0.12 else filler(1)[0] for w in wording]
        words = filler(rng.randint(0, 90)) + changed + filler(rng.randint(0, 90))
        agreeing = [w for _, w, _ in finder.notices if list(aligned(w, words))]
        ranked = [w for _, _, w in finder.ranked(words)]
        assert all(w in ranked for w in agreeing)
