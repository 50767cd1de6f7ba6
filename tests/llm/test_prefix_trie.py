"""The conversation trie against plain dictionaries. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from varejo.llm import prefix_trie
from varejo.llm.double_array import DoubleArray


def plain_trie(conversations: dict[int, list[tuple[str, str]]]):
    """Every prefix with its members, and what follows from them."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    kids: dict[tuple, list[tuple]] = {}
    for prefix in members:
        if prefix:
            kids.setdefault(prefix[:-1], []).append(prefix)

    def below(prefix):
        saved = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        found = [below(k) for k in kids.get(prefix, [])]
        return sum(f[0] for f in found) or 1, saved + sum(f[1] for f in found)

    return sorted((min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), len(kids.get(prefix, [])),
                   *below(prefix), hashlib.sha256(",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(prefix)))).encode()).hexdigest())
                  for prefix, ids in members.items())


def rows_of(df):
    return sorted((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
                  for r in df.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                                     "ends_sha256").collect())


@pytest.mark.parametrize("shard_turns", [7, 60, 100_000])
def test_trie_equals_plain_dictionaries(spark, shard_turns):
    pick = random.Random(shard_turns)
    texts = ["hello", "héllo", "", "1", "long " * 50]
    conversations = {k * 7: [(pick.choice(("user", "bot")), pick.choices(texts, (9, 3, 1, 1, 1))[0]) for _ in range(pick.randrange(7))]
                     for k in range(150)}
    conversations |= {5000 + k: conversations[7][:3] for k in range(40)}  # a common conversation
    conversations[9001] = [("user", "again")] * 60
    conversations[9002] = [("user", "again")] * 59 + [("user", "end")]
    rows = [(c, k, role, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "lost", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert rows_of(prefix_trie.conversation_trie(prefix_trie.turn_marks(table), ids, shard_turns)) == plain_trie(conversations)


def test_order_of_turns(spark):
    rows = [(1, 2, "a", "z"), (1, None, "b", None), (1, 2, None, "y"), (1, 2, "a", "y"), (1, 2, "a", "y"), (2, 0, "b", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ordered = [("b", ""), ("", "y"), ("a", "y"), ("a", "y"), ("a", "z")]
    assert rows_of(prefix_trie.conversation_trie(prefix_trie.turn_marks(table))) == plain_trie({1: ordered, 2: ordered[:1]})


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert rows_of(prefix_trie.conversation_trie(prefix_trie.turn_marks(table))) == []


def test_double_array_keeps_children_apart():
    pick = np.random.default_rng(1)
    trie, level, expected = DoubleArray(), np.zeros(1, np.int64), {}
    for _ in range(6):
        pairs = sorted({(int(p), int(c)) for p in level for c in pick.integers(0, 500, pick.integers(1, 8))})[:800]
        parents, codes = np.array([p for p, _ in pairs]), np.array([c for _, c in pairs])
        level = trie.add_level(parents, codes)
        expected |= dict(zip(pairs, level.tolist(), strict=True))
    assert len(set(expected.values())) == len(expected) > 500
    for (parent, code), slot in expected.items():
        assert trie.base[parent] + code == slot and trie.check[slot] == parent
