import re
from collections import Counter

from pyspark.sql import functions as F

from heliotel.llm.mixing import draw_shards, mixed_blocks, share_out, taken_words


def test_targets_stop_at_the_cap():
    found = {s.name: s.target for s in share_out({"a": 100, "b": 1000, None: 10, "c": 90})}
    assert found == {"a": 200.0, "b": found["b"], "c": 180.0, None: 20.0}
    assert abs(sum(found.values()) - 1800) < 1e-6
    assert [s.target for s in share_out({"x": 0, "y": 0})] == [0.0, 0.0]


def test_draws_meet_the_totals():
    slots = [1000, 10, 0, 333]
    rows = list(draw_shards(slots, 7, 3))
    for source, n in enumerate(slots):
        runs = sorted((first, count) for _, s, first, count in rows if s == source)
        assert sum(count for _, count in runs) == n
        assert all(a[0] + a[1] == b[0] for a, b in zip(runs, runs[1:]))
    sizes = Counter()
    for shard, _, _, count in rows:
        sizes[shard] += count
    assert max(sizes.values()) - min(sizes.values()) <= 1


def made_documents(spark):
    rows = [(i, None if i % 7 == 0 else "hot" if i % 3 else f"s{i % 5}",
             " ".join(f"{i}w{k}" for k in range(i * 37 % 400))) for i in range(300)]
    return spark.createDataFrame(rows + [(900, "hot", None), (901, None, ""), (902, "empty", " \n")],
                                 "doc_id bigint, source string, text string").withColumn("target", F.lit("x"))


def test_taken_words_meet_the_targets(spark):
    docs = made_documents(spark)
    rows = taken_words(docs, block_words=32, shards=5).collect()
    assert len(rows) == 303 and sorted(map(tuple, rows), key=str) == sorted(
        map(tuple, taken_words(docs.repartition(3), block_words=32, shards=5).collect()), key=str)
    taken, sizes = Counter(), Counter()
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        sizes[r.source] += r["size"]
    for r in rows:
        assert r.source_size == sizes[r.source] and taken[r.source] == round(r.target)
    assert taken_words(docs.limit(0)).count() == 0


def test_blocks_hold_the_words_of_their_documents(spark):
    docs = made_documents(spark)
    taken = {r.doc_id: r.taken for r in taken_words(docs, block_words=32, shards=5).collect()}
    blocks = mixed_blocks(docs, block_words=32, shards=5).collect()
    found = Counter()
    for row in blocks:
        words = re.findall(r"\S+", row.text)
        assert len(words) == row.n_words <= 32
        assert {int(w.split("w")[0]) for w in words} == set(row.doc_ids)
        found.update(int(w.split("w")[0]) for w in words)
    assert found == Counter({k: v for k, v in taken.items() if v})
