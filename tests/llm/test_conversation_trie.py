"""The tree of shared beginnings against one built from whole conversations.

The chat turns are made up here."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from termshare.llm import conversation_trie as trie_module
from termshare.llm.conversation_trie import conversation_trie, end_digests

TURNS = "conv_id long, turn int, role string, text string, depth string, chars int"
BRANCHES = "conv_id long, base_id long, head int"


def stored_turns(rows) -> dict[int, list[tuple[str, str]]]:
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            found[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    return {conv: [x[1:] for x in sorted(turns)] for conv, turns in found.items()}


def tree(whole: dict[int, list[tuple[str, str]]]):
    """Nodes and ends of the tree, from every beginning of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in whole.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    nodes = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves = sum(nodes[x][5] for x in children[node]) or 1
        saved = own + sum(nodes[x][6] for x in children[node])
        above = min(members[node[:-1]]) if node else None
        nodes[node] = (min(members[node]), len(node), above, len(members[node]), len(children[node]), leaves, saved)
    return set(nodes.values()), {(nodes[x][0], nodes[x][1], c) for x, convs in ends.items() for c in convs}


def made_up(seed: int, size: int):
    rng = random.Random(seed)
    rows = []
    for conv in rng.sample(range(size * 3), size):
        for turn in range(rng.randrange(1, 9)):
            rows.append((conv, rng.choice([turn, turn, turn, None]), rng.choice(["user", "user", "bot", None]), rng.choice(["a", "bé", "", None, "🙂 c"])))
    rows += rng.sample(rows, size)  # repeated rows
    rows += [(1000, k, "user", "a") for k in range(60)]  # one long conversation, and a copy
    rows += [(1001, k, "user", "a") for k in range(60)]
    return [*rows, (None, 1, "user", "a")]


@pytest.mark.parametrize("seed", range(3))
def test_tree_of_stored_and_branched_conversations(spark, seed):
    rows = made_up(seed, 40)
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS).repartition(3)
    stored = stored_turns(rows)
    rng = random.Random(seed)
    branches = [(c, rng.choice([*stored, 9999]), rng.choice([0, 1, 2, 5, 70, None])) for c in stored if rng.random() < 0.7]
    whole = dict(stored)
    for c, base, head in branches:
        whole[c] = stored.get(base, [])[: head or 0] + stored[c][head or 0 :]
    for given, expected in ((None, stored), (spark.createDataFrame(branches, BRANCHES), whole)):
        found = conversation_trie(turns, given)
        nodes, ends = tree(expected)
        got = [tuple(r) for r in found.nodes.collect()]
        assert len(got) == len(nodes) and set(got) == nodes
        assert {tuple(r) for r in found.ends.collect()} == ends


def test_a_conversation_dealt_over_many_tasks(spark):
    """All turns but a few belong to one conversation."""
    rows = [(7, k, "user", f"t{k % 5}") for k in range(3000)] + [(8, k, "user", f"t{k % 5}") for k in range(40)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = conversation_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
        got = {tuple(r) for r in found.nodes.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == tree(stored_turns(rows))[0]


def test_beginnings_with_one_fingerprint_are_told_apart(spark, monkeypatch):
    """Tiny primes make different beginnings collide, until hashes are found that don't."""
    monkeypatch.setattr(trie_module, "LANES", ((53, 2), (59, 2), (5, 2), (3, 2)))
    rows = [(c, t, "user", f"{c * t % 5}") for c in range(12) for t in range(4)]
    found = conversation_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {tuple(r) for r in found.nodes.collect()} == tree(stored_turns(rows))[0]


def test_no_turns(spark):
    found = conversation_trie(spark.createDataFrame([], TURNS))
    assert found.nodes.collect() == [] and found.ends.collect() == []


def test_end_digests(spark):
    rows = [(1, 2, k) for k in (30, 4, 5)] + [(1, 3, 9), (2, 2, 8)]
    got = {tuple(r) for r in end_digests(spark.createDataFrame(rows, "conv_id long, depth long, end_conv_id long")).collect()}
    assert got == {(a, b, hashlib.sha256(x).hexdigest()) for a, b, x in [(1, 2, b"4,5,30"), (1, 3, b"9"), (2, 2, b"8")]}
