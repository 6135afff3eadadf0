"""The prefix trie against one built from dictionaries, turn by turn."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from emlak.llm import prefix_trie as P


def brute_force(conversations):
    """{(smallest member, depth): (parent's, members, children, leaves, saved, ids that end there)} for lists of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = {}
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        leaves = sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = sorted(c for c in convs if len(conversations[c]) == len(prefix))
        out[min(convs), len(prefix)] = (
            min(members[prefix[:-1]]) if prefix else None, len(convs), sum(len(p) == len(prefix) + 1 for p in below), leaves, saved,
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return out


@pytest.mark.parametrize("shard_rows", [500_000, 20, 3])  # 3: most conversations are longer than a shard
def test_nodes_match_brute_force(spark, shard_rows):
    """Made up for the test: shared beginnings, conversations without turns, missing roles and texts, a long one."""
    rng = random.Random(2)
    rows, want = [], {}
    for c in range(60):
        turns = [(i, rng.choice(["user", None]), rng.choice(["a", "bé", "", None])) for i in range(rng.randrange(1, 6))]
        rows += [(c, *t, 7) for t in turns]
        want[c] = [(r or "", t or "") for _, r, t in turns]
    rows += [(70, i, "user", f"t{i}", 7) for i in range(40)] + [(71, None, "user", "t0", 7), (71, 1, "user", "t1", 7), (71, 2, "x", "t2", 7)]
    rows += [(None, 0, "user", "nobody", 7)]
    want |= {70: [("user", f"t{i}") for i in range(40)], 71: [("user", "t0"), ("user", "t1"), ("x", "t2")], 80: [], 81: []}
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(3)
    trie = P.prefix_trie(turns, spark.createDataFrame([(80,), (81,), (71,)], "conv_id long"), shard_rows=shard_rows)
    hashes = {bytes(r.node): r.ids_sha256 for r in P.member_hashes(trie.members).collect()}
    none = hashlib.sha256(b"").hexdigest()
    rows = trie.nodes.collect()
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved, hashes.get(bytes(r.node), none)) for r in rows}
    assert got == brute_force(want) and len(rows) == len(got)


def test_every_digest_has_its_own_slot():
    digests = np.random.default_rng(1).integers(0, 2**64, (5000, 2), dtype=np.uint64)
    table = P.SlotTable(digests)
    assert sorted(table.slots(digests).tolist()) == list(range(5000))
    assert (table.slots(digests + np.uint64(1)) == -1).all()


def test_no_conversations_have_no_nodes(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    trie = P.prefix_trie(none)
    assert trie.nodes.count() == 0 and P.member_hashes(trie.members).count() == 0
