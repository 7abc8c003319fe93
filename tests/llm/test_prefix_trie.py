"""The prefix trie against one built from whole made-up conversations, for any split into shards."""

import hashlib
import random
from collections import defaultdict

import pytest

from quoteflow.llm.prefix_trie import prefix_trie


def expected_trie(conversations):
    """``conversations`` maps ids to lists of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out, leaves, spared = [], {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        spared[node] = sum(spared[c] for c in children[node]) + (
            (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(children[node]), leaves[node], spared[node],
                    hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(12)
    pool = [("user", "hi"), ("assistant", "é"), (None, "a"), ("user", None), ("us", "era"), ("system", "x" * 30)]
    out = {}
    for i in range(160):
        turns = [rng.choice(pool[:3]) for _ in range(rng.choice([0, 1, 2, 5]))] + rng.choices(pool, k=rng.randint(0, 3))
        out[i * 7 - 40] = [pool[0]] * 4 + [pool[1]] if i % 3 == 0 else turns  # a third are copies
    out[-1000] = [rng.choice(pool) for _ in range(700)]
    out[2000] = out[-1000][:500] + [("user", "other end")]
    return out


@pytest.mark.parametrize("shard_turns", [2_000_000, 300, 20])
def test_equals_the_trie_of_whole_conversations(spark, made_up, shard_turns):
    rows = [(c, i, role, text, 5) for c, turns in made_up.items() for i, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "no id", 5)],
                                  "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in made_up], "conv_id long")
    got = [tuple(r) for r in prefix_trie(turns, ids, shard_turns=shard_turns).collect()]
    whole = {c: [(role or "", text or "") for role, text in turns] for c, turns in made_up.items()}
    assert sorted(got, key=repr) == sorted(expected_trie(whole), key=repr)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(none).count() == 0
