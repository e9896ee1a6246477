"""The conversation trie against a trie built in plain Python, on made-up chat turns."""

import hashlib
import random
from collections import Counter, defaultdict

from coppice.llm.conversation_trie import conversation_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def trie(conversations):
    """{(smallest id, depth): (parent, members, children, leaves, saved bytes, hash of ends)}"""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = Counter(node[:-1] for node in members if node)
    out = {}
    for node, ids in members.items():
        below = [x for x in members if x[:len(node)] == node]
        out[ids[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(ids), children[node], sum(not children[x] for x in below),
            sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x),
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
    return out


def nodes(df):
    return {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"],
                                         r["saved_tokens"], r["ends_sha256"]) for r in df.collect()}


def test_trie_equals_brute_force(spark):
    r = random.Random(3)
    conversations = {c: tuple((r.choice(["user", ""]), r.choice(["ä", "b", "", "long " * 40])) for _ in range(r.randint(1, 6)))
                     for c in r.sample(range(5000), 300)}
    conversations |= {c: (("user", "hello"),) for c in range(6000, 9000)}  # one very common conversation
    rows = [(c, k, role or None, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    got = prefix_trie(conversation_turns(spark.createDataFrame(rows, SCHEMA).repartition(5)))
    assert nodes(got) == trie(conversations)


def test_order_of_turns_and_odd_rows(spark):
    rows = [(1, 2, "a", "last", None), (1, None, "a", "first", None), (1, 1, "a", "then", None), (None, 1, "a", "no id", None),
            (2, 5, "a", "first", None), (2, 5, "a", "first", None), (3, 0, "af", "irst", None)]
    got = nodes(prefix_trie(conversation_turns(spark.createDataFrame(rows, SCHEMA))))
    a = lambda *texts: tuple(("a", t) for t in texts)
    assert got == trie({1: a("first", "then", "last"), 2: a("first", "first"), 3: (("af", "irst"),)})


def test_no_turns_and_no_conversations(spark):
    empty = spark.sql("select id as conv_id, cast(array() as array<struct<digest: binary, n_bytes: bigint>>) as turns from range(4)")
    assert nodes(prefix_trie(empty)) == trie({c: () for c in range(4)})
    assert prefix_trie(empty.limit(0)).count() == 0
