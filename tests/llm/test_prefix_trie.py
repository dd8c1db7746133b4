import hashlib
import random

import numpy as np
import pytest

from heliotel.llm.prefix_trie import SlotTable, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    """The same table from a dictionary of all beginnings; conversations maps ids to lists of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        under = [n for n in members if n[:len(node)] == node]
        childless = [n for n in under if not any(len(m) == len(n) + 1 and m[:-1] == n for m in under)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in under if n)
        last = sorted(i for i in ids if len(conversations[i]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                     sum(len(n) == len(node) + 1 for n in under), len(childless), saved,
                     hashlib.sha256(",".join(map(str, last)).encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("part_turns", [1 << 18, 20, 3])
def test_tree_equals_a_dictionary_of_all_beginnings(spark, part_turns):
    # Invented turns from few texts, so that many conversations begin alike.
    pick = random.Random(part_turns)
    texts = ["", " ", "hello there", "a b\tc\n", "yes"]
    conversations = {i: [(pick.choice(["user", ""]), pick.choice(texts[:pick.choice([1, 5])])) for _ in range(pick.choice([0, 1, 2, 3, 6]))]
                     for i in range(0, 240, 2)}
    conversations[9999] = [("user", "hello there")] * 60
    rows = [(c, n, role or None, text or None, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, node string").repartition(5)
    members = spark.createDataFrame([(c,) for c in [*conversations, 0, 9999]], "conv_id bigint")
    found = sorted((tuple(r) for r in prefix_trie(turns, members, part_turns).select(COLUMNS).collect()), key=lambda r: r[:2])
    assert found == plain_trie(conversations)


def test_repeated_rows_are_turns_and_null_turns_come_first(spark):
    rows = [(1, 2, "user", "b"), (1, 2, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a")]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    assert sorted(tuple(r)[:7] for r in found.collect()) == sorted(
        r[:7] for r in plain_trie({1: [("user", "a"), ("user", "b"), ("user", "b")], 2: [("user", "a")]}))


def test_no_conversations_give_no_rows(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).collect() == []


def test_slots_are_minimal_and_strangers_have_none():
    digests = np.random.default_rng(2).integers(0, 1 << 63, size=(5000, 2)).astype(np.uint64)
    table = SlotTable(digests[:4000])
    assert sorted(table.find(digests[:4000])) == list(range(4000))
    assert (table.find(digests[4000:]) == -1).all()
