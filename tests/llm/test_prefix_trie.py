"""The prefix trie of conversations against a plain version.

All turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from wordtally.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, part string, node string"


def plain_trie(turns, ids=()):
    said = {c: [] for c in ids}
    for conv_id, turn, role, text in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0)):
        said.setdefault(conv_id, []).append((role or "", text or ""))
    nodes = {}
    for conv_id, own in said.items():
        for d in range(len(own) + 1):
            nodes.setdefault(tuple(own[:d]), []).append(conv_id)
    smallest = {n: min((c for c in m if c is not None), default=None) for n, m in nodes.items()}
    leaves, saved, children = ({n: 0 for n in nodes} for _ in range(3))
    for n in nodes:
        if n:
            children[n[:-1]] += 1
    for n, members in nodes.items():
        worth = (len(members) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
        for d in range(len(n) + 1):
            leaves[n[:d]] += children[n] == 0
            saved[n[:d]] += worth
    digest = lambda n: hashlib.sha256(",".join(
        "" if c is None else str(c) for c in sorted((c for c in nodes[n] if len(said[c]) == len(n)), key=lambda c: (c is not None, c))).encode()).hexdigest()
    return sorted(((smallest[n], len(n), smallest[n[:-1]] if n else None, len(m), children[n], leaves[n], saved[n], digest(n))
                   for n, m in nodes.items()), key=str)


def found(spark, turns, ids=None, **settings):
    frame = spark.createDataFrame([(*t, "p", "n") for t in turns], SCHEMA).repartition(4)
    ids = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids is not None else None
    return sorted((tuple(r) for r in prefix_trie.prefix_trie(frame, ids, **settings).collect()), key=str)


@pytest.mark.parametrize("walked_links", [100, 100_000])
def test_trie_equals_a_plain_version(spark, walked_links):
    rng = random.Random(4)
    turns = []
    for conv_id in range(60):
        for turn in range(rng.randint(0, 5)):
            turns.append((conv_id, turn or None, rng.choice(["user", None]), rng.choice(["a b", "c", "", None, " é x\ty "])))
    turns += [(100, t, "user", "again") for t in range(300)]  # one conversation with most of all turns, over several partitions
    turns += [(101, t, "user", "again") for t in range(250)] + [(None, 1, "user", "c"), (None, 2, "user", "c")]
    ids = [*range(60), 200, 201, 200]
    assert found(spark, turns, ids, walked_links=walked_links) == plain_trie(turns, ids)


def test_small_and_empty_tables(spark):
    assert found(spark, []) == []
    assert found(spark, [], [3, 3, 4]) == plain_trie([], [3, 4])
    assert found(spark, [(1, 0, "user", "hi there")]) == plain_trie([(1, 0, "user", "hi there")])
    repeated = [(1, 0, "user", "x")] * 3 + [(2, 0, "user", "x")]
    assert found(spark, repeated) == plain_trie(repeated)


@pytest.mark.parametrize("size, walked_links", [(1, 1), (50, 1), (3000, 100)])
def test_positions_of_a_linked_list(spark, size, walked_links):
    order = random.Random(size).sample(range(size), size)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None])), "arc long, next long").repartition(3)
    assert dict(prefix_trie.list_positions(links, walked_links).collect()) == {a: i for i, a in enumerate(order)}
