"""The conversation trie against one built turn by turn. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from barsentry.llm.conversation_trie import BLOCK_TURNS, conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, words string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node by walking each conversation."""
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, nodes = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        convs = members[path]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = (len(convs) - 1) * words + sum(saved[c] for c in children[path])
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        nodes.append((convs[0], len(path), parent, len(convs), len(children[path]), leaves[path], saved[path],
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=str)


def found(spark, conversations, order=None):
    rows = [(c, i, role, text, "x", None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    (order or random.Random(3)).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, conversation_trie(spark.createDataFrame(rows, TURNS), ids).collect()), key=str)


def test_branching_conversations(spark):
    draw = random.Random(11)
    said = [("user", "hello there"), ("assistant", "hello there"), ("user", ""), ("", "one two\tthree"), ("system", "é è")]
    conversations = {c: [draw.choice(said[: 2 + c % 4]) for _ in range(draw.randint(0, 5))] for c in range(300)}
    assert found(spark, conversations) == plain_trie(conversations)


def test_prefixes_longer_than_a_block(spark):
    draw = random.Random(12)
    long = [("user", f"turn {i}") for i in range(5 * BLOCK_TURNS)]
    conversations = {}
    for c in range(-40, 40):
        shared = draw.choice([0, BLOCK_TURNS - 1, BLOCK_TURNS, BLOCK_TURNS + 1, len(long)])
        conversations[c * 5000] = long[:shared] + [("user", f"own {c} {i}") for i in range(draw.choice([0, 0, 7]))]
    assert found(spark, conversations) == plain_trie(conversations)


def test_one_conversation_and_copies(spark):
    for conversations in ({7: []}, {7: [("user", "a b")]}, {c: [("user", "a b"), ("user", "a b")] for c in range(5, 25)}):
        assert found(spark, conversations) == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [
        (1, None, None, "b", None, None), (1, None, "", "a", None, None), (1, 0, "user", None, None, None),
        (2, 5, "", "a", None, None), (2, 6, None, "b", None, None), (2, 9, "user", "", None, None), (2, 9, "user", "", None, None),
        (None, 1, "user", "lost", None, None),
    ]
    by_content = conversation_trie(spark.createDataFrame(rows, TURNS))
    nodes = {(r["conv_id"], r["depth"]): r for r in by_content.collect()}
    shared = sum(r["n_convs"] == 2 for r in nodes.values())
    assert shared in (1, 4)  # tied turns are ordered by their content, so both or none of them agree
    assert nodes[1, 0]["n_convs"] == 2 and nodes[2, 4]["n_convs"] == 1
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
