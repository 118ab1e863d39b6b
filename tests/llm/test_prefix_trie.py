"""The trie of conversations against one built from all their beginnings, on made-up turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from quarry.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth int"


def by_definition(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple, tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = {}
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        childless = [a for a in below if not any(b != a and b[: len(a)] == a for b in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        found[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None, len(ids), len(children), len(childless), saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return found


def made_up_conversations() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(5)
    texts = ["", "hello", "é", "yes", "a longer answer", "\n"]
    found = {i: [(rng.choice(["user", "assistant", ""]), rng.choice(texts)) for _ in range(rng.randint(0, 5))] for i in range(90)}
    shared = [("user", "hello"), ("assistant", "yes"), ("user", "é")]
    found |= {i: list(shared) for i in range(100, 160)}  # a third of all conversations are the same
    found |= {i: shared + [("user", str(i))] for i in range(160, 175)}
    return found | {-3: [("user", "hello")] * 200}


@pytest.mark.parametrize("turns_in_shard", [1, 37, 100_000])
def test_trie_matches_its_definition(spark, monkeypatch, turns_in_shard):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", turns_in_shard)
    conversations = made_up_conversations()
    # An empty role or text may as well be null; rows without a conversation are left out.
    rows = [(i, at, r or None, t or None, "x", 9) for i, turns in conversations.items() for at, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "hello", "x", 9)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = prefix_trie.trie_digests(turns, ids).collect()
    assert {(row[0], row[1]): tuple(row[2:]) for row in found} == by_definition(conversations)
    assert len(found) == len({(row[0], row[1]) for row in found})


def test_order_of_turns(spark):
    """Nulls come first, ties go by role, and repeated rows are repeated turns."""
    rows = [(1, 2, "b", "x"), (1, None, "z", "y"), (1, 2, "a", "w"), (1, 3, "c", "v"), (1, 3, "c", "v")]
    rows += [(2, at, role, text) for at, (role, text) in enumerate([("z", "y"), ("a", "w"), ("b", "x"), ("c", "v"), ("c", "v")])]
    nodes = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).nodes
    assert sorted((row["depth"], row["n_convs"]) for row in nodes.collect()) == [(depth, 2) for depth in range(6)]


def test_no_conversations(spark):
    assert prefix_trie.trie_digests(spark.createDataFrame([], SCHEMA)).count() == 0
