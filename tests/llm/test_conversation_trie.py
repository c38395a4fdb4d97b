"""The tree of shared beginnings against one built turn by turn in plain Python."""

import hashlib
from collections import defaultdict

from flowsight.llm.conversation_trie import conversation_trie, end_digests


def plain_tree(conversations):
    """conversations: id -> list of (role, text)."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += own
    out = []
    for node, ids in members.items():
        ends = ",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(node))))
        out.append((len(node), min(ids), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node],
                    saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(map(str, out))


def built(spark, conversations):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = conversation_trie(turns.repartition(4), ids)
    found = nodes.join(end_digests(ends, per_row=5), ["depth", "h1", "h2"], "left").collect()
    return sorted(str((r.depth, r.conv_id, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars,
                       r.ends_sha256 or hashlib.sha256(b"").hexdigest())) for r in found)


def invented():
    """Made-up chat turns: shared and equal conversations, none at all, and two long ones that part late."""
    say = lambda *texts: [("user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(texts)]
    chats = {3: say("hi", "hello"), 1: say("hi", "hello", "bye"), 7: say("hi", "hello", "bye"), 2: say("hi", "what"),
             4: [], 5: say(""), 6: [("assistant", "hi")], -9: say("é" * 3000, "ok")}
    chats |= {100 + i: say("hi", "hello") for i in range(40)}
    long = [f"turn {i}" for i in range(60)]
    return chats | {200: say(*long), 201: say(*long[:45], "else", *long), 202: say(*long[:45], "else", *long),
                    203: say(*long[:20]), 204: say("alone", *long), 205: say("alone", *long[:12], "x")}


def test_equals_plain_tree(spark):
    chats = invented()
    assert built(spark, chats) == plain_tree(chats)


def test_short_and_odd_rows(spark):
    assert built(spark, {5: []}) == plain_tree({5: []})
    rows = [(1, None, None, "b"), (1, 2, "", None), (1, 2, "", None), (None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes, ends = conversation_trie(turns)
    assert sorted((r.depth, r.n_convs) for r in nodes.collect()) == [(0, 1), (1, 1), (2, 1), (3, 1)]
    assert conversation_trie(turns.limit(0))[0].count() == 0
