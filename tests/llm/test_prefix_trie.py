"""The prefix trie against one built in memory. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from touchline.llm.prefix_trie import list_digests, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth int, conv long"


def by_hand(turns, ids):
    talks = {i: [] for i in ids}
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(talk)) for c, talk in talks.items()}
    members = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        rows.add((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
            sum(n[:-1] == node and n != node for n in members), sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(",".join(str(c) for c in convs if paths[c] == node).encode()).hexdigest(),
        ))
    return rows


def found(spark, turns, ids=()):
    table = spark.createDataFrame([(*t, "x", 1, 2) for t in turns], SCHEMA).repartition(3)
    rows = prefix_trie(table, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


def test_against_a_trie_in_memory(spark):
    rng = random.Random(5)
    turns = [
        (conv, turn, rng.choice(["user", "assistant"]), rng.choice(["hi", "größe 😀", "ok"]))
        for conv in range(120) for turn in range(rng.randint(1, 6))
    ]
    # Copies of one conversation, others that go on from it, and odd turns.
    turns += [(conv, turn, "user", "same") for conv in range(200, 260) for turn in range(3 + conv % 2)]
    turns += [(300, None, None, "first"), (300, 1, "user", None), (300, 1, "user", ""), (301, 0, "", "first"), (302, 0, "user", "w " * 50_000), (None, 0, "user", "lost")]
    order = [(c, t, r, x) for c, t, r, x in turns]
    # Turns with equal numbers come in the order of their hashes, so the test only repeats equal ones.
    assert found(spark, turns, [1, 500, 501]) == by_hand(order, [500, 501])


def test_few_conversations(spark):
    assert found(spark, []) == set()
    assert found(spark, [], [3, 4]) == by_hand([], [3, 4])
    one = [(9, 0, "user", "hello")]
    assert found(spark, one) == by_hand(one, [])


def test_long_lists_are_joined_in_order(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    rows = spark.range(5_000).selectExpr("cast(if(id % 10 = 0, 'b', 'a') as binary) AS key", "id AS item").repartition(7)
    result = {bytes(r.key): r.digest for r in list_digests(rows, "key", "item").collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = {b"b": range(0, 5_000, 10), b"a": (i for i in range(5_000) if i % 10)}
    assert result == {k: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for k, ids in expected.items()}
