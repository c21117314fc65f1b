"""The trie of conversation openings against one built with a dictionary.  All turns are made up for the test."""

import hashlib
import random

import pytest

from loadlens.llm.conversation_trie import opening_nodes

TURNS = "conv_id long, turn long, role string, text string"


def _expected(convs):
    members, below = {}, {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for opening in members:
        if opening:
            below.setdefault(opening[:-1], []).append(opening)
    rows, sums = [], {}
    for opening in sorted(members, key=len, reverse=True):
        children, own = below.get(opening, []), members[opening]
        leaves = sum(sums[c][0] for c in children) or 1
        saved = sum(sums[c][1] for c in children) + ((len(own) - 1) * len(opening[-1][1].encode()) if opening else 0)
        sums[opening] = leaves, saved
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(opening))
        rows.append((min(own), len(opening), min(members[opening[:-1]]) if opening else None, len(own), len(children), leaves,
                     saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("count, longest, seed", [(300, 8, 1), (900, 2, 2), (2, 40, 3)])
def test_nodes_match_a_dictionary_of_openings(spark, count, longest, seed):
    rng = random.Random(seed)
    convs = {i * 3: [(rng.choice(["user", "assistant", ""]), rng.choice(["", "é", "yes"])) for _ in range(rng.randint(0, longest))]
             for i in range(count)}
    rows = [(conv, place or None, role or None, text or None) for conv, turns in convs.items()
            for place, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = opening_nodes(spark.createDataFrame(rows, TURNS).repartition(3), ids)
    assert sorted(map(tuple, found.collect()), key=str) == _expected(convs)


def test_copies_long_conversations_and_odd_rows(spark):
    long = [("user", f"turn {n % 7}") for n in range(700)]
    convs = {n: long for n in range(1, 1300)} | {-5: long[:650], 4000: [("user", "turn 0"), ("user", "turn 0")]}
    some = {c: t for c, t in convs.items() if c in (1, -5, 4000)}
    rows = [(c, n, *turn) for c, turns in some.items() for n, turn in enumerate(turns)]
    rows += [(None, 1, "user", "of no conversation")]
    turns = spark.createDataFrame(rows, TURNS)
    assert sorted(map(tuple, opening_nodes(turns).collect()), key=str) == _expected(some)
    short = {c: turns[:3] for c, turns in convs.items()}
    rows = [(c, n, *turn, "kept apart") for c, turns in short.items() for n, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS + ", n_convs string")
    assert sorted(map(tuple, opening_nodes(turns).collect()), key=str) == _expected(short)


def test_no_conversations(spark):
    assert opening_nodes(spark.createDataFrame([], TURNS)).collect() == []
