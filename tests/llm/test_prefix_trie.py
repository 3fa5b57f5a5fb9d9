"""The trie of conversations against one built turn by turn, on made-up chats."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from settlekit.llm.prefix_trie import NO_ENDS, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(turns, ids=()):
    """Every node's figures, from the list of conversations that begin with it."""
    chats = {c: [] for c in ids}
    for c, turn, role, text in turns:
        if c is not None:
            chats.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    paths = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in chats.items()}
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    out = set()
    for node, own in members.items():
        below = [p for p in members if p[:len(node)] == node]
        ends = sorted(c for c in own if paths[c] == node)
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                 sum(len(p) == len(node) + 1 for p in below),
                 sum(not any(len(q) > len(p) and q[:len(p)] == p for q in below) for p in below),
                 sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def rows(df):
    found = [tuple(r) for r in df.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                         "saved_tokens", "ends_sha256").collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_equals_a_trie_built_turn_by_turn(spark):
    rng = random.Random(2)
    turns = [(c, i, rng.choice("ua"), rng.choice(["", "é", "yes"])) for c in rng.sample(range(5000), 120)
             for i in range(rng.randrange(1, 7))]
    assert rows(prefix_trie(spark.createDataFrame(turns, SCHEMA))) == plain(turns)


def test_long_conversations_with_openings_of_any_length(spark):
    base = [("u", f"turn {i}") for i in range(70)]
    chats = {1: base, 2: base[:16], 3: base[:40] + [("a", "other")] * 30, 4: base[:5] + [("a", "x")] * 60, 5: base,
             6: [("a", "alone")] * 50, 7: [("a", "short")], 8: [("b", "copy")] * 33, 9: [("b", "copy")] * 33,
             10: [("b", "copy")] * 32}
    turns = [(c, i, *turn) for c, chat in chats.items() for i, turn in enumerate(chat)]
    assert rows(prefix_trie(spark.createDataFrame(turns, SCHEMA))) == plain(turns)


def test_odd_turns(spark):
    turns = [(1, None, "u", "first"), (1, 0, None, None), (2, None, "u", "first"), (2, 5, "", ""), (3, 0, "u", "x" * 9000),
             (3, 0, "u", "x" * 9000), (None, 1, "u", "nobody's"), (4, 1, "b", "tie"), (4, 1, "a", "tie")]
    table = spark.createDataFrame(turns, SCHEMA).selectExpr("*", "'x' as path", "1 as first")
    ids = spark.createDataFrame([(1,), (9,), (9,), (None,)], "conv_id long")
    assert rows(prefix_trie(table, ids)) == plain([t for t in turns if t[0] == 1], [1, 9])
    assert rows(prefix_trie(table)) == plain(turns)
    assert prefix_trie(table.where("false")).count() == 0
    root = prefix_trie(table.where("false"), ids).collect()
    assert [(r.conv_id, r.n_convs, r.ends_sha256 == NO_ENDS) for r in root] == [(1, 2, False)]


def test_a_conversation_with_very_many_copies(spark):
    turns = spark.range(3000).selectExpr("id * 7 as conv_id", "0L as turn", "'u' as role", "'same' as text")
    got = prefix_trie(turns).orderBy("depth").collect()
    ids = hashlib.sha256(",".join(str(7 * i) for i in range(3000)).encode()).hexdigest()
    assert [(r.n_convs, r.saved_tokens, r.ends_sha256) for r in got] == [(3000, 4 * 2999, NO_ENDS), (3000, 4 * 2999, ids)]
