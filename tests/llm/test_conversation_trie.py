from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from patrolscope.llm.conversation_trie import RangeMinimum, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, block string"


def plain_trie(rows):
    """The nodes from a dictionary of all prefixes; rows of (conv_id, turn, role, text)."""
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv in sorted(turns):
        sequence = tuple((role, text) for _, _, role, text in sorted(turns[conv]))
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append((conv, len(sequence)))
    subtree = {node: [0, 0] for node in members}
    children = defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, convs in members.items():
        saved = (len(convs) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            subtree[node[:depth]][0] += children[node] == 0
            subtree[node[:depth]][1] += saved
    return sorted(
        (
            convs[0][0], len(node), members[node[:-1]][0][0] if node else -1, len(convs), children[node], *subtree[node],
            hashlib.sha256(",".join(str(c) for c, length in convs if length == len(node)).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def found(rows):
    return sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in rows.collect())


@pytest.fixture
def small_batches(spark):
    """Few conversations to a block, so that nodes cross many blocks."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, 5)
    yield
    spark.conf.set(name, before)


def many_conversations():
    """Made-up chats that open alike; a third of them are copies of one."""
    chance = random.Random(3)
    rows = [(None, 0, "user", "no conversation")]
    for conv in range(240):
        if conv % 3 == 0:
            turns = ["Hello there", "General greetings to you", "Bye"]
        else:
            turns = [chance.choice(["Hello there", "a\tb  c", "", None]) for _ in range(chance.randrange(1, 6))]
        rows += [(conv * 7 % 240, at if at else None, "user" if at % 2 == 0 else None, text) for at, text in enumerate(turns)]
    return [(*row, 1, "x") for row in rows]


def test_nodes_across_blocks_equal_a_dictionary_of_prefixes(spark, small_batches):
    rows = many_conversations()
    assert found(conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(4))) == plain_trie(rows)


def test_nodes_in_one_block(spark):
    rows = many_conversations()
    assert found(conversation_trie(spark.createDataFrame(rows, SCHEMA).coalesce(1))) == plain_trie(rows)


def test_repeated_rows_and_long_texts(spark):
    rows = [(5, 0, "user", "word " * 50_000), (5, 0, "user", "word " * 50_000), (4, 0, "user", "word " * 50_000), (9, None, None, None)]
    assert found(conversation_trie(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA))) == plain_trie(rows)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_range_minimum():
    values = np.array([3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5])
    table = RangeMinimum(values)
    pairs = [(a, b) for a in range(len(values)) for b in range(a, len(values))]
    first, last = np.array(pairs).T
    assert table.least(first, last).tolist() == [values[a : b + 1].min() for a, b in pairs]
    for row in range(len(values)):
        for least in range(11):
            right = next(r for r in range(row, len(values)) if r + 1 == len(values) or values[r + 1] < least)
            left = next(r for r in range(row, -1, -1) if r == 0 or values[r] < least)
            assert table.right_end(np.array([row]), np.array([least])) == [right]
            assert table.left_end(np.array([row]), np.array([least])) == [left]
