import random

import pytest
import xxhash

from heliotel.llm.simhash import bit_sets, simhash_groups

SPACE = " \t\n\v\f\r"


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words, word = [], ""
    for c in lowered + " ":
        if c in SPACE:
            words += [word] if word else []
            word = ""
        else:
            word += c
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    find = lambda i: i if group[i] == i else find(group[i])
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                group[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((d, f"{p:016x}", least[find(i)]) for i, ((d, _), p) in enumerate(zip(rows, prints)))


def odd_rows():
    """Invented word salad: texts with few changed words, copies, repeated rows and texts without words."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Été", "ÀB", "Zoo"]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "One"), (5, "a b c"), (6, "a b c d e"), (6, "a b c d e")]
    for _ in range(12):
        base = [pick.choice(words) for _ in range(pick.choice([5, 80, 400]))]
        for _ in range(12):
            changed = [pick.choice(words) if pick.random() < 0.01 else w for w in base]
            rows.append((len(rows) + 10, pick.choice([" ", "  \n"]).join(changed)))
    return rows


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = odd_rows()
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id bigint, text string, print int, component string")
    found = sorted(tuple(r) for r in simhash_groups(docs.repartition(5)).collect())
    assert found == plain_groups(rows)
    assert len({c for _, _, c in found}) < len({p for _, p, _ in found})


def test_small_tiles_and_more_blocks_lose_no_link(spark, monkeypatch):
    from heliotel.llm import simhash

    monkeypatch.setattr(simhash, "TILE", 4)
    monkeypatch.setattr(simhash.links, "__defaults__", (4, 3))
    rows = odd_rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(tuple(r) for r in simhash_groups(docs).collect()) == plain_groups(rows)


def test_long_texts_are_read_in_pieces_without_losing_shingles(monkeypatch):
    import re

    from heliotel.llm import simhash

    text = " ".join(f"Word{i % 97}" for i in range(500))
    whole = simhash.fingerprint(text.encode())
    for size in (1, 7, 100):
        monkeypatch.setattr(simhash, "PIECE", re.compile(rb"(?s).{1,%d}[^\x20\x09-\x0D]*" % size))
        assert simhash.fingerprint(text.encode()) == whole == plain_fingerprint(text).to_bytes(8)


def test_an_empty_table_gives_no_rows(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


@pytest.mark.parametrize("n", [10, 10**8, 10**12])
def test_fingerprints_within_the_radius_agree_on_a_set_of_bits(n):
    pick = random.Random(n)
    for _ in range(300):
        differing = sum(1 << b for b in pick.sample(range(64), 4))
        assert any(differing & mask % (1 << 64) == 0 for mask in bit_sets(4, n))
