"""The trie of conversations against one built node by node. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from daybook.llm import prefix_trie
from daybook.llm.spilling_queue import SpillingQueue

SCHEMA = "conv_id long, turn int, role string, text string, depth string, top int"


def frame(spark, talks):
    return spark.createDataFrame([(c, k or None, role, text, "clash", -1) for c, turns in talks.items()
                                  for k, (role, text) in enumerate(turns)], SCHEMA).repartition(5)


def plain(talks):
    members = defaultdict(list)
    for c, turns in talks.items():
        turns = [(role or "", text or "") for role, text in turns]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((c, d == len(turns)))
    below = defaultdict(list)
    for node in members:
        if node:
            below[node[:-1]].append(node)

    def totals(node):
        parts = [totals(x) for x in below[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(p[0] for p in parts) or 1, saved + sum(p[1] for p in parts)

    return {(min(own)[0], len(node), min(members[node[:-1]])[0] if node else None, len(own), len(below[node]),
             *totals(node), hashlib.sha256(",".join(str(c) for c, last in sorted(own) if last).encode()).hexdigest())
            for node, own in members.items()}


@pytest.mark.parametrize("shard, queue", [(1, 2), (4, 3), (50, 10), (None, 1000)])
def test_trie_equals_a_plain_version(spark, shard, queue):
    dice = random.Random(shard)
    turns = [("user", "hi"), ("user", "hello"), (None, "ö"), ("assistant", None), ("assistant", "yes"), ("assistant", "hi")]
    talks = {k: dice.choices(turns, dice.choices(range(1, 7), k=6), k=dice.randrange(8)) for k in range(300)}
    talks |= {k: turns * 5 for k in range(300, 400)}  # a group of equal ones
    talks[7] = talks[8] = []
    found = prefix_trie.build(frame(spark, talks), spark.createDataFrame([(k,) for k in [*talks, None]], "conv_id long"),
                              shard, queue).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain(talks)


def test_empty_and_null_conversations(spark):
    rows = spark.createDataFrame([(None, 1, "user", "lost", "x", 1)], SCHEMA)
    assert prefix_trie.build(rows).count() == 0
    assert prefix_trie.build(rows.limit(0)).count() == 0


def test_queue_spills_and_keeps_its_order():
    dice, queue, waiting = random.Random(1), SpillingQueue(10), []
    for step in range(5000):
        if waiting and dice.random() < 0.45:
            assert queue.first() == min(waiting)
            waiting.remove(queue.pop())
        else:
            waiting.append((dice.randrange(1000), step))
            queue.push(waiting[-1])
    assert [queue.pop() for _ in waiting] == sorted(waiting) and queue.first() is None
