"""The conversation trie against one built from whole prefixes."""

import hashlib
import random
from collections import defaultdict

from kestrel.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def brute_force(conversations):
    """``conversations`` maps ids to lists of (role, text)."""
    members, children, found = defaultdict(list), defaultdict(list), {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for path in sorted(members, key=len, reverse=True):
        if path:
            children[path[:-1]].append(path)
        below = [found[child] for child in children[path]]
        ends = sorted(c for c in members[path] if len(conversations[c]) == len(path))
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        found[path] = (min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(below),
                       sum(b[5] for b in below) or 1, own + sum(b[6] for b in below),
                       hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return sorted(found.values(), key=str)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_against_whole_prefixes(spark):
    draw = random.Random(4)
    conversations = {}
    for _ in range(300):  # invented turns
        turns = [(draw.choice("ua"), draw.choice(["hi", "yes", "né", "", "a longer turn"])) for _ in range(draw.choice([0, 1, 2, 3, 5, 9]))]
        conversations[draw.randint(-50, 10**12)] = turns
    conversations |= {10**13 + i: [("u", "hi"), ("a", "same")] for i in range(200)}
    turns = spark.createDataFrame([(c, i, role, text, "x") for c, own in conversations.items() for i, (role, text) in enumerate(own)], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    expected = brute_force(conversations)
    assert rows_of(conversation_trie(turns, ids)) == expected
    assert rows_of(conversation_trie(turns, ids, shard_conversations=7)) == expected


def test_odd_rows(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    turns = [(1, None, None, "b", None), (1, 0, "u", None, None), (1, 0, "u", None, None), (None, 0, "u", "lost", None),
             (2, 5, "", "b", None), (2, 7, "u", "", None)]
    expected = brute_force({1: [("", "b"), ("u", ""), ("u", "")], 2: [("", "b"), ("u", "")]})
    assert rows_of(conversation_trie(spark.createDataFrame(turns, SCHEMA))) == expected


def test_role_and_text_are_kept_apart(spark):
    turns = spark.createDataFrame([(1, 0, "ab", "c", None), (2, 0, "a", "bc", None)], SCHEMA)
    assert conversation_trie(turns).where("depth = 1").count() == 2
